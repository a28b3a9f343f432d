"""Customer dimensions: labels joined to the tier in force and to customer details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constants import FILL_TEXT
from .lifecycle import label_spans, with_account

DETAIL_COLUMNS = ["customname", "customtype", "address", "contactname", "phone",
                  "provincename", "cityname"]


def attach_details(df: DataFrame, info: DataFrame, fill: str | None = FILL_TEXT,
                   phone_name: str = "phonenum", how: str = "left") -> DataFrame:
    """Join the seven customer-detail columns by ``customerid``.

    With ``fill``, a NULL detail (or a customer without details) becomes the
    filler text; otherwise NULL stays NULL. ``customer_info`` has one row per
    id, so the join never duplicates a row.
    """
    details = info.select(F.col("id").alias("customerid"), *DETAIL_COLUMNS)
    j = df.join(details, "customerid", how)
    cols = []
    for c in DETAIL_COLUMNS:
        value = F.coalesce(F.col(c), F.lit(fill)) if fill is not None else F.col(c)
        cols.append(value.alias(phone_name if c == "phone" else c))
    return j.select(*[c for c in df.columns], *cols)


def customer_dimension(labels: DataFrame, tiers: DataFrame, info: DataFrame,
                       keys: list[str], period_col: str = "as_of") -> DataFrame:
    """Labels with the tier of their ``ever_own`` side and customer details.

    Labels without a matching tier are dropped (inner join on keys and
    ``ever_own = is_own``); a churned customer's tier is forced to 0.
    """
    t = tiers.select(*keys, F.col("is_own").alias("ever_own"), "spend_tier")
    j = labels.join(t, [*keys, "ever_own"], "inner")
    j = j.withColumn("spend_tier",
                     F.when(F.col("is_churned") == 1, 0).otherwise(F.col("spend_tier")))
    base = with_account(j, keys).select(
        "customerid", "accountid", period_col, "first_date", "last_date", "is_new",
        "is_retained", "is_churned", "brand_mix", "ever_own", "spend_tier")
    return attach_details(base, info)


def daily_dimensions(spans: DataFrame, tiers: DataFrame, info: DataFrame, keys: list[str]) -> DataFrame:
    """The :func:`customer_dimension` of every day of the spans of :func:`~.lifecycle.side_spans`.

    Tiers (with the ``month`` they hold in) and details are joined to the spans
    of a month, and days are expanded after that.
    """
    months = F.sequence(F.trunc("_from", "MM"), F.trunc(F.greatest("_from", "_to"), "MM"), F.expr("INTERVAL 1 MONTH"))
    monthly = (spans.withColumn("month", F.explode(months))
               .withColumn("_from", F.greatest("_from", "month")).withColumn("_to", F.least("_to", F.last_day("month")))
               .withColumn("_side", F.when(F.col("own_last_date").isNull(), 0).otherwise(1)))
    rated = monthly.join(tiers.select(*keys, "month", F.col("is_own").alias("_side"), "spend_tier"), [*keys, "month", "_side"])
    detailed = attach_details(rated.drop("month", "_side"), info)
    details = detailed.columns[-len(DETAIL_COLUMNS):]
    return label_spans(detailed, keys, keep=("spend_tier", *details)).select(
        "customerid", "accountid", "as_of", "first_date", "last_date", "is_new", "is_retained", "is_churned", "brand_mix",
        "ever_own", F.when(F.col("is_churned") == 1, 0).otherwise(F.col("spend_tier")).alias("spend_tier"), *details)


def customer_dimension_simple(labels: DataFrame, tiers: DataFrame, info: DataFrame) -> DataFrame:
    """Legacy dimension: simple labels, customer-level tiers, details left as NULL."""
    j = labels.join(tiers.select("customerid", "spend_tier"), "customerid", "inner")
    base = j.select("customerid", "as_of", "first_date", "last_date", "is_new",
                    "is_retained", "is_churned", "spend_tier")
    return attach_details(base, info, fill=None, phone_name="phone")
