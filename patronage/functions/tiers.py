"""Spend tiers.

The warehouse's tier bands are open on both sides, so spend exactly on a
cut (10,000 or 100,000) and NULL spend fall through to the top tier. The
half-open banding is offered as the corrected variant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .constants import TIER_CUTS


def spend_tier(total: Column, divisor: int = 1, cuts=TIER_CUTS) -> Column:
    """Tier 1-4 of ``total / divisor``, compared exactly as ``total`` against ``cut * divisor``."""
    low, mid, high = (F.lit(c * divisor) for c in cuts)
    return (F.when(total < low, 1)
            .when((total > low) & (total < mid), 2)
            .when((total > mid) & (total < high), 3)
            .otherwise(4)).cast("int")


def half_open_tier(total: Column, divisor: int = 1, cuts=TIER_CUTS) -> Column:
    """Tier with bands [-inf, 10k), [10k, 100k), [100k, 1M), [1M, inf); NULL stays NULL."""
    low, mid, high = (F.lit(c * divisor) for c in cuts)
    return (F.when(total.isNull(), F.lit(None))
            .when(total < low, 1)
            .when(total < mid, 2)
            .when(total < high, 3)
            .otherwise(4)).cast("int")
