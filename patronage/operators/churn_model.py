"""Churn-risk scoring of own-brand-active customers.

For a snapshot date ``t`` every own-brand-active customer (latest own-brand
purchase at most 90 days before ``t``) gets features built only from sales
up to ``t``: days since the latest own purchase, own purchase days and
lines in the trailing 91 and 365 days, trailing own spend, tenure, the gap
between the last two own purchases and whether they bought competitor
goods lately. The outcome is 1 when they make no own-brand purchase in
``(t, t + 91]``.

Training uses month-end snapshots whose outcome window closes on or before
the scoring date, so the model never sees sales after it. The model is a
logistic regression (Spark MLlib), which is distributed and yields
calibrated probabilities. Feature building explodes each purchase day to
the few snapshot dates whose windows hold it, so its cost is a small
multiple of the day-level table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.constants import CHURN_DAYS
from ..functions.dates import add_months, as_date

HORIZON_DAYS = 91
LOOKBACK_DAYS = 365
FEATURES = ["recency", "own_days_91", "own_days_365", "own_lines_91", "log_spend_91",
            "tenure", "last_gap", "comp_days_91"]


def snapshot_dates(as_of, training_months: int = 6) -> list[dt.date]:
    """Month ends whose outcome window ends on or before ``as_of``, newest first."""
    as_of_d = as_date(as_of)
    dates = []
    month = as_of_d.replace(day=1)
    while len(dates) < training_months:
        end = month - dt.timedelta(days=1)
        if end + dt.timedelta(days=HORIZON_DAYS) <= as_of_d:
            dates.append(end)
        month = add_months(month, -1)
    return dates


def features_at(day_totals: DataFrame, dates: list[dt.date], with_outcome: bool) -> DataFrame:
    """Features (and outcome) of own-active customers at each snapshot date.

    ``day_totals`` has ``customerid, is_own, sdate, amount, lines`` plus the
    side's previous purchase day ``own_prev`` and first day ``own_first``,
    with no day after the latest date the caller may use.
    """
    snaps = F.array(*[F.lit(d) for d in dates])
    span_hi = HORIZON_DAYS if with_outcome else 0
    rows = (day_totals.withColumn("t", F.explode(snaps))
            .where(F.col("sdate") <= F.date_add("t", span_hi))
            .where(F.col("sdate") >= F.date_sub("t", LOOKBACK_DAYS - 1)))
    age = F.datediff("t", "sdate")
    past = F.col("sdate") <= F.col("t")
    own = F.col("is_own") == 1
    recent = past & (age <= HORIZON_DAYS - 1)
    agg = rows.groupBy("customerid", "t").agg(
        F.max(F.when(own & past, F.col("sdate"))).alias("own_last"),
        F.max_by(F.col("own_prev"), F.when(own & past, F.col("sdate"))).alias("own_before_last"),
        F.count(F.when(own & recent, 1)).alias("own_days_91"),
        F.count(F.when(own & past, 1)).alias("own_days_365"),
        F.sum(F.when(own & recent, F.col("lines"))).alias("own_lines_91"),
        F.sum(F.when(own & recent, F.col("amount"))).alias("own_spend_91"),
        F.min(F.when(own & past, F.col("own_first"))).alias("own_first_seen"),
        F.count(F.when(~own & recent, 1)).alias("comp_days_91"),
        F.count(F.when(own & ~past, 1)).alias("own_days_after"))
    active = agg.where(F.col("own_last").isNotNull()
                       & (F.datediff("t", "own_last") <= CHURN_DAYS))
    out = active.select(
        "customerid", "t",
        F.datediff("t", "own_last").cast("double").alias("recency"),
        F.col("own_days_91").cast("double").alias("own_days_91"),
        F.col("own_days_365").cast("double").alias("own_days_365"),
        F.coalesce(F.col("own_lines_91"), F.lit(0)).cast("double").alias("own_lines_91"),
        F.log1p(F.greatest(F.coalesce(F.col("own_spend_91").cast("double"), F.lit(0.0)),
                           F.lit(0.0))).alias("log_spend_91"),
        F.datediff("t", "own_first_seen").cast("double").alias("tenure"),
        F.coalesce(F.datediff("own_last", "own_before_last").cast("double"),
                   F.lit(float(LOOKBACK_DAYS))).alias("last_gap"),
        F.col("comp_days_91").cast("double").alias("comp_days_91"),
        F.when(F.col("own_days_after") == 0, 1.0).otherwise(0.0).alias("label"))
    return out if with_outcome else out.drop("label")


def churn_scores(day_totals: DataFrame, as_of, training_months: int = 6,
                 population: DataFrame | None = None) -> DataFrame:
    """Churn probability of each own-active customer on ``as_of``.

    ``day_totals`` (customer, side and day level) is cut at ``as_of`` here,
    so no later sale reaches training or scoring. ``population`` optionally
    restricts the scored customers.
    """
    as_of_d = as_date(as_of)
    side = Window.partitionBy("customerid", "is_own")
    history = (day_totals.where(F.col("sdate") <= F.lit(as_of_d))
               .withColumn("own_prev", F.lag("sdate").over(side.orderBy("sdate")))
               .withColumn("own_first", F.min("sdate").over(side)))
    train = features_at(history, snapshot_dates(as_of_d, training_months), with_outcome=True)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    model = Pipeline(stages=[assembler, scaler,
                             LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    score_rows = features_at(history, [as_of_d], with_outcome=False)
    if population is not None:
        score_rows = score_rows.join(population.select("customerid"), "customerid", "left_semi")
    scored = model.transform(score_rows)
    return scored.select("customerid",
                         vector_to_array("probability")[1].alias("churn_score"))
