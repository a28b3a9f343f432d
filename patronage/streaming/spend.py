"""Live spend and first purchases while sale lines stream in.

Lines may arrive in any order and batch size, late lines included. Both
jobs keep keyed state in Spark's state store (checkpointed with the
query), emit only the keys a batch changed, and log them with the
idempotent change-log sink, so a restart neither loses nor double-counts
lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lifecycle import tag_ownership
from ..session import checkpoint_root, fresh_folder, storage_root
from ..sources.tables import read_table, read_table_stream
from .changelog import batch_writer, latest_rows, run_to_end

SPEND_KEYS = ["customerid", "is_own", "sdate"]
FIRST_KEYS = ["customerid", "is_own"]


def live_daily_spend(tagged_lines: DataFrame) -> DataFrame:
    """Running spend and line count per customer, side and sale day (update mode)."""
    return tagged_lines.groupBy(*SPEND_KEYS).agg(
        F.sum("amount").cast("decimal(38,4)").alias("amount"),
        F.count(F.lit(1)).alias("lines"))


def first_purchases(days: DataFrame) -> DataFrame:
    """First purchase day per customer and side, with that day's line count, from daily spend."""
    return days.groupBy(*FIRST_KEYS).agg(
        F.min("sdate").alias("first_date"),
        F.coalesce(F.min_by("lines", "sdate"), F.lit(0)).alias("first_day_lines"))


def _run(spark: SparkSession, frame: DataFrame, name: str, root: str | None) -> str:
    run_root = fresh_folder(root or storage_root(spark), name)
    checkpoint = fresh_folder(checkpoint_root(spark), name)
    query = (frame.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(batch_writer(f"{run_root}/changes"))
             .trigger(availableNow=True).start())
    run_to_end(query)
    return f"{run_root}/changes"


def _tagged_stream(spark: SparkSession, base_dir: str, stream_dir: str | None,
                   max_files_per_trigger: int | None) -> DataFrame:
    lines = read_table_stream(spark, stream_dir or base_dir, "sale_fact", max_files_per_trigger)
    return tag_ownership(lines, read_table(spark, base_dir, "goods"))


def stream_daily_spend(spark: SparkSession, base_dir: str, root: str | None = None,
                       stream_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily spend per customer and side kept current from a stream of sale lines."""
    tagged = _tagged_stream(spark, base_dir, stream_dir, max_files_per_trigger)
    changes = _run(spark, live_daily_spend(tagged), "daily-spend", root)
    return latest_rows(spark, changes, SPEND_KEYS).select(*SPEND_KEYS, "amount", "lines")


def stream_first_purchases(spark: SparkSession, base_dir: str, root: str | None = None,
                           stream_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """First purchase per customer and side detected as sale lines stream in.

    The stream keeps line counts per day, so a customer with very many lines
    is summed before the shuffle; the earliest day is taken when reading.
    """
    tagged = _tagged_stream(spark, base_dir, stream_dir, max_files_per_trigger)
    changes = _run(spark, live_daily_spend(tagged), "first-purchases", root)
    return first_purchases(latest_rows(spark, changes, SPEND_KEYS))
