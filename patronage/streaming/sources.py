"""Stream sources with the change-record columns the CDC jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_records(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                  starting_offsets: str = "earliest",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Kafka topics as a stream of (topic, kafka_partition, kafka_offset, key, value, ts).

    Needs the Spark Kafka connector on the classpath. Offsets are tracked by
    the query's checkpoint, so a restarted query resumes after the last
    committed micro-batch; ``starting_offsets`` applies to the first run only.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("ts"))


def topics_from_file(spark: SparkSession, path: str) -> list[str]:
    """Topic names listed one per line in a small text file."""
    return [r.value.strip() for r in spark.read.text(path).collect() if r.value.strip()]
