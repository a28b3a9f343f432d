"""Ragged delimited text: lines split on one or more separator characters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_delimited(lines: DataFrame, fields: list[tuple[str, str]], separators: str = ",",
                    column: str = "value") -> DataFrame:
    """Split every line at each separator character into typed columns.

    ``fields`` lists ``(name, type)`` for the leading fields; later fields
    are ignored, missing or empty fields are NULL and a value that does not
    convert to its type is NULL.
    """
    pattern = "[" + "".join("\\" + ch if ch in "\\^]-[" else ch for ch in separators) + "]"
    parts = F.split(F.col(column), pattern, -1)
    cols = []
    for i, (name, dtype) in enumerate(fields):
        raw = F.nullif(F.get(parts, i), F.lit(""))
        cols.append((raw if dtype == "string" else raw.try_cast(dtype)).alias(name))
    return lines.select(*cols)


def read_delimited(spark: SparkSession, path: str, fields: list[tuple[str, str]],
                   separators: str = ",") -> DataFrame:
    """Read text files at ``path`` and parse each line with :func:`parse_delimited`."""
    return parse_delimited(spark.read.text(path), fields, separators)
