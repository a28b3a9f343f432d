"""Several table writes that count as one step.

Each run of a job writes its rows of every table into its own partition and
only then enters its number in the log. Readers see the runs in the log and no
others, so what a stopped run left behind is invisible, and the next run, which
takes the same number, writes over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sinks import overwrite_period, try_read_parquet


class RunLog:
    """The finished runs of one job, and its tables, below ``root``. One run at a time may write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        log = try_read_parquet(spark, f"{self.root}/log")
        self.last = (log.agg(F.max("run")).first()[0] or 0) if log is not None else 0

    def read(self, table: str, since: int = 1) -> DataFrame | None:
        """Rows that the finished runs from ``since`` on wrote, with their ``run``; None before the first run."""
        if not self.last:
            return None
        return self.spark.read.parquet(f"{self.root}/{table}").where(F.col("run").between(since, self.last))

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Store the next run's rows of a table and read them back; readers don't see them yet."""
        overwrite_period(rows, f"{self.root}/{table}", "run", self.last + 1)
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{table}/run={self.last + 1}")

    def finish(self) -> int:
        """Make all that the run wrote visible at once."""
        done = self.last + 1
        self.spark.range(done, done + 1, 1, 1).select(F.col("id").alias("run")).write.mode("append").parquet(f"{self.root}/log")
        self.last = done
        return done
