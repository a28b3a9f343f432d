"""Change-log sink shared by the streaming jobs.

Each micro-batch writes the rows it changed into its own folder
``batch_id=<n>``, replacing that folder if the batch is replayed after a
failure, so the sink is idempotent and, with the query's checkpoint,
exactly-once. The current table is the latest row per key over all
batches. A batch only writes what changed, so its cost follows the batch,
not the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str):
    """``foreachBatch`` function writing each batch into its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Latest row per key over all batch folders (``batch_id`` orders the versions)."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(
        *[F.max_by(F.col(c), F.col("batch_id")).alias(c) for c in values])
    return latest


def all_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every row of every batch folder (for append-only outputs)."""
    return spark.read.parquet(path).drop("batch_id")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
