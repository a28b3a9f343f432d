"""What customers still owe for settled sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, sale_date_from_text

# Last day of age of each column; older debt goes to ``due_older``.
AGE_BANDS = {"due_30": 30, "due_60": 60, "due_90": 90}


def open_debts(settlements: DataFrame, rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Settlement lines that are not fully paid, with customer, settlement day and debt.

    The debt is the unpaid part of the quantity at the sale line's price. It
    is NULL when quantity, price or the sale line itself is unknown.
    """
    unpaid = settlements.select(
        "saledtlid", sale_date_from_text(F.col("cfr_date")).alias("settled_on"),
        (F.col("goodsqty") - F.coalesce("receiptsumqty", F.lit(0))).alias("open_qty")
    ).where(F.col("open_qty").isNull() | (F.col("open_qty") != 0))
    debt = F.col("open_qty") * F.col("l_money").cast("double") / F.nullif(F.col("goodsqty"), F.lit(0))
    return (unpaid.join(rows.select("saledtlid", "saleid", "source_code", "goodsqty", "l_money"), "saledtlid", "left")
            .join(docs.select("saleid", "source_code", "customerid"), ["saleid", "source_code"], "left")
            .select("source_code", "customerid", "settled_on", debt.alias("debt")))


def age_debts(debts: DataFrame, as_of) -> DataFrame:
    """Debts per customer, split by their age in days at ``as_of``.

    Debts without a valid day are summed apart, and lines of unknown debt are
    counted as ``unpriced``.
    """
    age = F.datediff(F.lit(as_date(as_of)), F.col("settled_on"))
    band = F.when(age.isNull(), "due_undated")
    for name, last in AGE_BANDS.items():
        band = band.when(age <= last, name)

    def due(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("band") == name, F.col("debt"))), F.lit(0.0)).alias(name)

    return debts.withColumn("band", band.otherwise("due_older")).groupBy("source_code", "customerid").agg(
        *map(due, [*AGE_BANDS, "due_older", "due_undated"]),
        F.count(F.when(F.col("debt").isNull(), 1)).alias("unpriced"))
