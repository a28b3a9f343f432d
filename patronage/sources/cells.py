"""Wide-column tables as cells.

A wide-column store keeps a row as cells ``(row_key, qualifier, value,
version)`` with byte values. Decoding turns the requested qualifiers into
named string columns, one row per row key: the highest version of a cell
wins, a missing cell is NULL and other qualifiers are ignored. Cells are
filtered to the requested qualifiers before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_SCHEMA = "row_key string, qualifier string, value binary, version bigint"


def decode_cells(cells: DataFrame, qualifiers: list[str]) -> DataFrame:
    """One row per row key with a UTF-8 string column per requested qualifier."""
    wanted = cells.where(F.col("qualifier").isin(*qualifiers))
    text = F.decode(F.col("value"), "UTF-8")
    aggs = [F.max_by(F.when(F.col("qualifier") == q, text),
                     F.when(F.col("qualifier") == q, F.col("version"))).alias(q)
            for q in qualifiers]
    return wanted.groupBy("row_key").agg(*aggs)


def encode_cells(rows: DataFrame, row_key: str, qualifiers: dict[str, str],
                 version: int = 1) -> DataFrame:
    """Unpivot columns into cells (``qualifier -> source column``); NULL makes no cell."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(q).alias("qualifier"), F.col(c).cast("string").alias("text"))
        for q, c in qualifiers.items()]))
    return (rows.select(F.col(row_key).cast("string").alias("row_key"), stacked.alias("_cell"))
            .where(F.col("_cell.text").isNotNull())
            .select("row_key", F.col("_cell.qualifier").alias("qualifier"),
                    F.encode(F.col("_cell.text"), "UTF-8").alias("value"),
                    F.lit(version).cast("bigint").alias("version")))
