"""Operational databases over JDBC.

Queries run inside the database (``query`` option), so a filter written
into the SQL, such as an id above a high-water mark, is evaluated there.
Large tables can be read in parallel ranges of a numeric column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_query(spark: SparkSession, url: str, sql: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Result of a SQL query run by the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """A whole table; with a partition column, read as parallel id ranges."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None) -> None:
    """Append to or overwrite a database table."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
