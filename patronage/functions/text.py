"""Text cleaning for source data and delimited exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_delimiters(text: Column) -> Column:
    """A full-width comma becomes a space and ASCII commas are removed (safe for CSV)."""
    return F.translate(text, "，,", " ")


def patch_values(column: Column, corrections: dict) -> Column:
    """Replace known wrong values by their corrections; other values pass through."""
    fixed = column
    for wrong, right in corrections.items():
        fixed = F.when(column == F.lit(wrong), F.lit(right)).otherwise(fixed)
    return fixed
