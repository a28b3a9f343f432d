"""Every version of the replicated rows, from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stage_table
from ..sources.tables import read_table
from .cdc import DELETE_OP, UPSERT_OPS, cdc_decode

KEY = ["table_name", "row_key"]


def row_versions(records: DataFrame) -> DataFrame:
    """State that each create, update or snapshot record leaves, and the time span in which it held.

    Records apply per row key in offset order, redelivered ones once. An image
    holds every field set since the row's latest delete, a JSON null as the
    empty string. Since commit times may run back, a record's time is the
    latest up to then. Versions go on counting after a delete; the delete ends
    the last span.

    Fields are carried forward by running windows, one per field name of the
    log, so a row with very many versions streams through its window and is
    never held whole. The driver only reads the distinct field names.
    """
    once = records.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    changes = stage_table(records.sparkSession, cdc_decode(once, keep=("ts",)).where(
        F.col("op").isin(*UPSERT_OPS, DELETE_OP)), "changes")
    names = sorted(r[0] for r in changes.select(F.explode(F.map_keys("after"))).distinct().collect())
    in_order = Window.partitionBy(*KEY).orderBy("kafka_offset")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    deleted = F.col("op") == DELETE_OP
    timed = changes.select(
        *KEY, "op", "after", "kafka_offset", F.max("ts").over(so_far).alias("valid_from"),
        F.count(F.when(~deleted, 1)).over(so_far).alias("version"), F.count(F.when(deleted, 1)).over(so_far).alias("life")
    ).withColumn("valid_to", F.lead("valid_from").over(in_order))
    life = Window.partitionBy(*KEY, "life").orderBy("kafka_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(name: str):
        value = F.when(F.map_contains_key("after", F.lit(name)), F.coalesce(F.col("after")[name], F.lit("")))
        return F.struct(F.lit(name).alias("key"), F.last(value, ignorenulls=True).over(life).alias("value"))

    fields = F.array(*map(latest, names)) if names else F.array().cast("array<struct<key:string,value:string>>")
    return timed.withColumn("fields", fields).where(~deleted).select(
        *KEY, "version", F.map_from_entries(F.filter("fields", lambda f: f.value.isNotNull())).alias("image"),
        "valid_from", "valid_to")


def cdc_row_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full history of every replicated row, for audits and as-of reports."""
    return row_versions(read_table(spark, base_dir, "cdc_log"))
