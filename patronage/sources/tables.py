"""Reading the warehouse's Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a table folder (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream: every file the folder gains is a new batch.

    A table stored as a folder of part files is watched itself. For a table
    that is a single file, the stream watches ``base_dir`` and picks the file
    by name.
    """
    table = read_table(spark, base_dir, name)
    schema: T.StructType = table.schema
    reader = spark.readStream.schema(schema)
    folder = any(f"/{name}.parquet/" in file for file in table.inputFiles())
    if not folder:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(base_dir, name) if folder else base_dir)


def read_snapshot(spark: SparkSession, path: str, period_column: str, period) -> DataFrame:
    """One period (a day or month partition) of a table stored by period.

    The equality on the partition column prunes every other partition's
    files at planning time.
    """
    return spark.read.parquet(path).where(F.col(period_column) == F.lit(period))
