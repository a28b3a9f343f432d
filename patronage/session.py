"""Spark session defaults and the storage locations jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast
# conversion, partition coalescing, skew-join splitting), UTC dates and no
# web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "patronage",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Folder under which jobs keep their tables: Spark's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/patronage"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and lineage cuts.

    Taken from ``spark.checkpoint.dir`` (the cluster's shared folder); when
    the session names none, a folder inside the warehouse is used and
    registered as the checkpoint folder, so ``DataFrame.checkpoint`` works.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured
    else:
        current = spark.sparkContext.getCheckpointDir()
        root = current or storage_root(spark) + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(root: str, name: str) -> str:
    """A new, unique folder path below ``root`` for one run of a job."""
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stage_table(spark: SparkSession, df, name: str, by: str | None = None):
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a plan:
    they then read the staged files instead of each recomputing the
    result, and their lineage starts at the files (which also survives the
    loss of executors). Branches that need one value of the column ``by``
    read only its files.
    """
    path = fresh_folder(checkpoint_root(spark), name)
    df.write.parquet(path, partitionBy=by)
    # Without rows there are no files by value, whose columns could be read.
    return (spark.read.schema(df.schema) if by else spark.read).parquet(path)
