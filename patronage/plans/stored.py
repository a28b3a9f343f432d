"""Jobs that keep their result: each runs a report and stores it below one folder.

``root`` is the folder of the stored tables; without one, a new folder below
the warehouse is taken. Running a job again with the same ``root`` replaces
what it stored for the same period and leaves other periods as they are. All
return the stored rows; further arguments go to the report of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import cubes, facts, lifecycle, masterdata
from ..session import fresh_folder, storage_root


def _root(spark: SparkSession, root: str | None) -> str:
    return root.rstrip("/") if root else fresh_folder(storage_root(spark), "stored")


def monthly_labels_rollup(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Monthly labels; the month's partition is replaced."""
    root = _root(spark, root)
    return lifecycle.monthly_labels_rollup(spark, base_dir, labels_path=f"{root}/monthly-labels", **options)


def monthly_labels_legacy(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Legacy monthly labels; the month's partition is replaced."""
    root = _root(spark, root)
    return lifecycle.monthly_labels_legacy(spark, base_dir, labels_path=f"{root}/monthly-labels-legacy", **options)


def monthly_tiers(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Spend tiers; the partition of the month they take effect in is replaced."""
    root = _root(spark, root)
    return lifecycle.monthly_tiers(spark, base_dir, tiers_path=f"{root}/tiers", **options)


def newcomer_tiers(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Tiers of a day's new customers, appended to the month's tiers unless stored already."""
    root = _root(spark, root)
    return lifecycle.newcomer_tiers(spark, base_dir, tiers_path=f"{root}/tiers", **options)


def history_monthly_labels(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Monthly labels replayed from history; the month's partition is replaced."""
    root = _root(spark, root)
    return lifecycle.history_monthly_labels(spark, base_dir, labels_path=f"{root}/history-labels", **options)


def history_tiers(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Tiers replayed from history; the month's partition is replaced."""
    root = _root(spark, root)
    return lifecycle.history_tiers(spark, base_dir, tiers_path=f"{root}/history-tiers", **options)


def history_backfill_labels(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Daily labels of a range of days, and the purchase state the nightly job continues from."""
    root = _root(spark, root)
    return lifecycle.history_backfill_labels(spark, base_dir, labels_path=f"{root}/labels", state_path=f"{root}/state", **options)


def daily_customer_dimension(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Daily customer dimension, published as the day's table."""
    root = _root(spark, root)
    return lifecycle.daily_customer_dimension(spark, base_dir, publish_root=f"{root}/dimensions", **options)


def monthly_customer_dimension(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Monthly customer dimension, published as the month's table."""
    root = _root(spark, root)
    return lifecycle.monthly_customer_dimension(spark, base_dir, publish_root=f"{root}/dimensions", **options)


def customer_dim_simple_monthly(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Legacy monthly dimension, published as the month's table with a view of its sale lines."""
    root = _root(spark, root)
    return lifecycle.customer_dim_simple_monthly(spark, base_dir, publish_root=f"{root}/dimensions", **options)


def erp_sale_dates(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Valid sale dates; headers with an invalid date go to a quarantine table."""
    root = _root(spark, root)
    return facts.erp_sale_dates(spark, base_dir, quarantine_path=f"{root}/quarantine", **options)


def sales_fact_load(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """A source's sales of a month; their partition of the sale fact is replaced."""
    root = _root(spark, root)
    return facts.sales_fact_load(spark, base_dir, fact_path=f"{root}/sales-fact", **options)


def settlement_fact_load(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """A source's profit of a month; its partition of the profit fact is replaced."""
    root = _root(spark, root)
    return facts.settlement_fact_load(spark, base_dir, fact_path=f"{root}/settlement-fact", **options)


def product_fact_monthly(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Product sales of a month; the month's partition is replaced."""
    root = _root(spark, root)
    return facts.product_fact_monthly(spark, base_dir, fact_path=f"{root}/product-fact", **options)


def kpi_fact_daily(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Own-brand sales of a day; the day's partition is replaced."""
    root = _root(spark, root)
    return facts.kpi_fact_daily(spark, base_dir, fact_path=f"{root}/kpi-fact", **options)


def purchase_settlement(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Purchase receipts with their settlement, staged as ORC."""
    root = _root(spark, root)
    return facts.purchase_settlement(spark, base_dir, staging_path=f"{root}/purchase-settlement", **options)


def sales_cube_daily(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Cube over the daily snapshot; the stored cube is replaced."""
    root = _root(spark, root)
    return cubes.sales_cube_daily(spark, base_dir, cube_path=f"{root}/cube-daily", **options)


def sales_cube_monthly_account(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Cube over the monthly snapshot; the month's partition is replaced."""
    root = _root(spark, root)
    return cubes.sales_cube_monthly_account(spark, base_dir, cube_path=f"{root}/cube-monthly-account", **options)


def cube_refresh_range(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Cube over a range of sale dates; the range's segment is replaced."""
    root = _root(spark, root)
    return cubes.cube_refresh_range(spark, base_dir, cube_path=f"{root}/cube-segments", **options)


def complete_customer_split(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Customers with all details; they and the others are stored apart."""
    root = _root(spark, root)
    return masterdata.complete_customer_split(spark, base_dir, complete_path=f"{root}/complete", incomplete_path=f"{root}/incomplete", **options)


def customer_discovery_load(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """New customers for review; those without a province are also stored apart."""
    root = _root(spark, root)
    return masterdata.customer_discovery_load(spark, base_dir, staging_path=f"{root}/discovered", review_path=f"{root}/review", **options)


def customer_info_export(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Master customers exported as comma-separated text."""
    root = _root(spark, root)
    return masterdata.customer_info_export(spark, base_dir, export_path=f"{root}/customer-export", **options)


def star_join_sales(spark: SparkSession, base_dir: str, view_name: str = "sales_star", **options) -> DataFrame:
    """Sale lines with customer snapshot and products, published as a session view."""
    return cubes.star_join_sales(spark, base_dir, view_name=view_name, **options)
