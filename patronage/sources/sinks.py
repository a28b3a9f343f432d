"""Writers: partition overwrite, keyed append, per-period tables, CSV export.

Every writer is safe to rerun: a period is replaced, never appended twice,
and keyed appends skip keys that are already stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def overwrite_period(df: DataFrame, path: str, column: str, value: object) -> None:
    """Replace one named partition with the rows of ``df``, even if it has none."""
    df.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def store_period(df: DataFrame, path: str, **period: object) -> DataFrame:
    """Replace one period's partition with the rows of ``df``, even if it has none, and read it back.

    ``period`` names the partition's columns and values, outermost first.
    Other periods stay as they are. Returns the columns of ``df``.
    """
    folder = "/".join([path.rstrip("/"), *(f"{column}={value}" for column, value in period.items())])
    df.drop(*period).write.mode("overwrite").parquet(folder)
    kinds = dict(df.dtypes)
    return df.sparkSession.read.parquet(folder).select(
        *(F.lit(period[c]).cast(kinds[c]).alias(c) if c in period else F.col(c) for c in df.columns))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole table at ``path`` with the rows of ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions present in ``df`` and keep all others.

    Uses dynamic partition overwrite, so rerunning a period rewrites only
    that period's folder.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _one_file_of_each(spark: SparkSession, path: str, column: str, first: object, last: object) -> dict:
    """Periods stored between ``first`` and ``last``, each with the name of one of its files."""
    stored = try_read_parquet(spark, path)
    if stored is None:
        return {}
    rows = (stored.where(F.col(column).between(F.lit(first), F.lit(last)))
            .select(column, F.col("_metadata.file_name").alias("file")).distinct().groupBy(column).agg(F.min("file").alias("file")))
    return {row[0]: row[1] for row in rows.collect()}


def replace_range(df: DataFrame, path: str, column: str, first: object, last: object,
                  together: bool = False) -> DataFrame:
    """Replace all periods from ``first`` to ``last`` with the rows of ``df`` and read them back.

    ``df`` holds only such periods. They are written in one job; one that was
    stored before and now has no rows becomes empty. Other periods stay.
    ``together`` says that the rows of a period are in few tasks already.
    """
    spark = df.sparkSession
    before = _one_file_of_each(spark, path, column, first, last)
    # Rows of one period come together first; otherwise every task writes a file for every period.
    overwrite_partitions(df if together else df.hint("rebalance", column), path, [column])
    after = _one_file_of_each(spark, path, column, first, last)
    for period in before.keys() & after.keys():
        if before[period] == after[period]:
            overwrite_period(df.limit(0), path, column, period)
    kind = dict(df.dtypes)[column]
    stored = try_read_parquet(spark, path)
    if stored is None:
        return df.limit(0)
    return stored.withColumn(column, F.col(column).cast(kind)).where(
        F.col(column).between(F.lit(first), F.lit(last))).select(*df.columns)


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                    partition_by: list[str] | None = None,
                    stored_filter=None) -> DataFrame:
    """Append only rows whose keys are not stored yet; returns the rows appended.

    A rerun therefore adds nothing. Keys compare NULL-safely (a NULL key
    part equals NULL). The anti join runs against the stored table as it was
    when the write started; ``stored_filter`` (e.g. the partition being
    appended to) limits which stored rows are read.
    """
    stored = try_read_parquet(spark, path)
    if stored is not None and stored_filter is not None:
        stored = stored.where(stored_filter)
    if stored is None:
        new_rows = df
    else:
        old = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
        cond = None
        for k in keys:
            c = df[k].eqNullSafe(old[f"_stored_{k}"])
            cond = c if cond is None else cond & c
        new_rows = df.join(old, cond, "left_anti")
    writer = new_rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return new_rows


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False,
              timestamp_format: str = "yyyy/MM/dd HH:mm:ss", sep: str = ",") -> None:
    """Headerless delimited text export (UTF-8).

    Values with quotes or line breaks are quoted, quotes inside them doubled;
    read them back with ``multiLine`` and ``escape='"'``.
    ``single_file`` gathers the output into one file; use it only for small
    exports, since it funnels the data through one task.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("header", "false").option("sep", sep)
     .option("escape", '"').option("emptyValue", "").option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", timestamp_format).csv(path))


def write_orc(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).orc(path)


def register_table(spark: SparkSession, name: str, path: str, schema_ddl: str,
                   partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Expose files at ``path`` as a catalog table and make new partitions visible.

    An external table of that name is replaced in the catalog, so it always
    shows the store at ``path``; files are not touched.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING {fmt}{parts} "
              f"LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def publish_period_table(spark: SparkSession, df: DataFrame, root: str, prefix: str,
                         period_label: str) -> str:
    """Create or replace the per-period table ``<prefix>_<period_label>``.

    The table's files live in ``<root>/<prefix>_<period_label>``; rerunning a
    period replaces its content. Returns the table name.
    """
    name = f"{prefix}_{period_label}"
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return name


def publish_view(df: DataFrame, name: str) -> None:
    """Expose a DataFrame under a session view name for ad hoc SQL."""
    df.createOrReplaceTempView(name)


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Identical rows removed (NULL equals NULL), as a set union does."""
    return df.distinct()
