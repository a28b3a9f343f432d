"""Readers and writers: Parquet tables, CSV, JDBC, wide-column cells."""
