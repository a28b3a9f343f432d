"""Sale-fact jobs: costs, profit, monthly loads and KPI facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, month_end, month_start, sale_date_from_text
from ..operators import facts as fx
from ..operators import lifecycle as lc
from ..operators import lots, receivables
from ..sources import sinks
from ..sources.cells import decode_cells
from ..sources.tables import read_table

LINE_QUALIFIERS = ["DANJXH", "DANJBH", "SHANGPID", "SHUL", "HANSJE"]
HEADER_QUALIFIERS = ["DANJBH", "WANGLDWID", "RQ"]


def ledger_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost of goods per ERP sale line from its sale-settlement ledger entries."""
    return fx.ledger_cost(read_table(spark, base_dir, "erp_ledger"))


def gross_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross profit per confirmed ERP sale line."""
    return fx.gross_profit(read_table(spark, base_dir, "erp_sale_rows"),
                           read_table(spark, base_dir, "erp_sale_docs"),
                           read_table(spark, base_dir, "erp_ledger"))


def erp_sale_dates(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Validated ERP headers with sale date and month; rejects go to a quarantine."""
    kept, rejected = fx.validate_sale_dates(read_table(spark, base_dir, "erp_sale_docs"))
    if quarantine_path:
        rejected.write.mode("overwrite").parquet(quarantine_path)
    return kept.select("saleid", "source_code", "sale_date", "sale_month", "valid")


def sales_fact_from_erp(spark: SparkSession, base_dir: str, month, source: str) -> DataFrame:
    lines = fx.erp_lines(read_table(spark, base_dir, "erp_sale_rows"),
                         read_table(spark, base_dir, "erp_sale_docs"), source)
    return fx.conform_sales(lines, read_table(spark, base_dir, "customer_xref"),
                            read_table(spark, base_dir, "goods_xref"), source, month)


def sales_fact_load(spark: SparkSession, base_dir: str, month="2019-06", source: str = "6000",
                    fact_path: str | None = None) -> DataFrame:
    """One source's ERP sales of a month conformed to the shared sale fact.

    With ``fact_path``, the month-and-source partition of the stored fact is
    replaced (other months and sources stay), so a rerun never duplicates.
    """
    fact = sales_fact_from_erp(spark, base_dir, month, source)
    return store_fact_partition(fact, fact_path, source, month) if fact_path else fact


def store_fact_partition(fact: DataFrame, fact_path: str, source: str, month) -> DataFrame:
    """Replace the (pardate, source) partition of a stored fact and read it back."""
    return sinks.store_period(fact, fact_path, pardate=fx.yyyymm_text(month_start(month)), source=source)


def settlement_fact_load(spark: SparkSession, base_dir: str, month="2019-06",
                         source: str = "6000", fact_path: str | None = None) -> DataFrame:
    """Monthly profit fact of the ledger source with default ids for unmapped keys."""
    # Only the month's lines, and their entries of the ledger, are summed.
    sold = sale_date_from_text(F.col("cfr_date")).between(F.lit(month_start(month)), F.lit(month_end(month)))
    docs = read_table(spark, base_dir, "erp_sale_docs").where((F.col("source_code") == source) & sold)
    rows = read_table(spark, base_dir, "erp_sale_rows").join(docs.select("saleid", "source_code"), ["saleid", "source_code"], "left_semi")
    ledger = read_table(spark, base_dir, "erp_ledger").join(rows.select("saledtlid"), "saledtlid", "left_semi")
    fact = fx.settlement_fact(fx.gross_profit(rows, docs, ledger), read_table(spark, base_dir, "customer_xref"),
                              read_table(spark, base_dir, "goods_xref"), source, month)
    return store_fact_partition(fact, fact_path, source, month) if fact_path else fact


def lines_from_cells(header_cells: DataFrame, line_cells: DataFrame, source: str) -> DataFrame:
    """Decode header and line cells and shape them like the ERP line extract."""
    headers = decode_cells(header_cells, HEADER_QUALIFIERS)
    lines = decode_cells(line_cells, LINE_QUALIFIERS)
    j = lines.join(headers.select(F.col("DANJBH"), F.col("WANGLDWID"), F.col("RQ")),
                   "DANJBH", "left")
    shaped = j.select(
        F.col("DANJXH").alias("saledtlid"), F.col("DANJBH").alias("saleid"),
        F.lit(source).alias("source_code"), F.col("WANGLDWID").alias("customerid"),
        F.col("SHANGPID").alias("goodsid"),
        F.col("SHUL").try_cast("decimal(38,0)").cast("bigint").alias("goodsqty"),
        F.col("HANSJE").try_cast("decimal(19,4)").alias("l_money"),
        F.col("RQ").alias("cfr_date"))
    strict = source in fx.TIME_REQUIRED_SOURCES
    if strict:
        shaped = shaped.where(F.col("cfr_date").isNotNull() & (F.length("cfr_date") > 10))
    return shaped.withColumn("sale_date", sale_date_from_text(F.col("cfr_date")))


def sales_fact_from_cells(spark: SparkSession, base_dir: str, header_cells: DataFrame,
                          line_cells: DataFrame, month="2019-06", source: str = "3000",
                          fact_path: str | None = None) -> DataFrame:
    """The monthly sale-fact load reading the source's tables as wide-column cells."""
    lines = lines_from_cells(header_cells, line_cells, source)
    fact = fx.conform_sales(lines, read_table(spark, base_dir, "customer_xref"),
                            read_table(spark, base_dir, "goods_xref"), source, month)
    return store_fact_partition(fact, fact_path, source, month) if fact_path else fact


def product_fact_monthly(spark: SparkSession, base_dir: str, month="2019-06",
                         fact_path: str | None = None) -> DataFrame:
    """A month of the sale fact for product KPIs (gift = unit price at most 0.1)."""
    fact = fx.product_fact(read_table(spark, base_dir, "sale_fact"), month)
    return sinks.store_period(fact, fact_path, month=fx.yyyymm_text(month_start(month))) if fact_path else fact


def kpi_fact_daily(spark: SparkSession, base_dir: str, day="2019-06-12",
                   fact_path: str | None = None) -> DataFrame:
    """One day's own-brand sale lines with product-name id, province and city.

    Stored by day: a rerun replaces the day's rows instead of adding copies.
    """
    fact = fx.kpi_fact(read_table(spark, base_dir, "sale_fact"), read_table(spark, base_dir, "goods"),
                       read_table(spark, base_dir, "customer_info"), as_date(day))
    return sinks.store_period(fact, fact_path, day=as_date(day)) if fact_path else fact


def ownership_tagging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale line with its product's brand side; unknown products drop."""
    return lc.tag_ownership(read_table(spark, base_dir, "sale_fact"),
                            read_table(spark, base_dir, "goods"))


def purchase_settlement(spark: SparkSession, base_dir: str,
                        staging_path: str | None = None) -> DataFrame:
    """Goods-received lines joined to their purchase settlement lines.

    With ``staging_path`` the staged rows are written there as ORC,
    replacing the previous staging.
    """
    staged = lots.settled_purchases(read_table(spark, base_dir, "erp_purchase_receipts"),
                                    read_table(spark, base_dir, "erp_purchase_settlements"))
    if staging_path:
        sinks.write_orc(staged, staging_path)
    return staged


def _settled_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return lots.settled_sales(read_table(spark, base_dir, "erp_sale_settlements"),
                              read_table(spark, base_dir, "erp_shipments"))


def lot_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled sale lines traced through shipments to the purchases of the same product, lot and batch."""
    return lots.trace_lots(_settled_sales(spark, base_dir), purchase_settlement(spark, base_dir))


def lot_collection_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each lot is paid to suppliers, next to how much of it customers have paid for."""
    return lots.lot_rates(purchase_settlement(spark, base_dir), _settled_sales(spark, base_dir))


def sales_load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ERP sale line accounted for: loaded into the sale fact, or why not, per source and month."""
    lines = fx.lines_with_headers(read_table(spark, base_dir, "erp_sale_rows").where(F.col("source_code").isin("6000", "3000")),
                                  read_table(spark, base_dir, "erp_sale_docs"))
    return fx.count_outcomes(fx.map_lines(lines, read_table(spark, base_dir, "customer_xref"),
                                          read_table(spark, base_dir, "goods_xref")))


def gross_margin_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross margin of all ERP sales per month, brand side and product class."""
    return fx.margin_by_class(gross_profit(spark, base_dir), read_table(spark, base_dir, "goods_xref"),
                              read_table(spark, base_dir, "goods"))


def lot_recall_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whom to tell when a maker recalls a lot: its customers, quantities, days and contacts."""
    return lots.recall_register(*(read_table(spark, base_dir, name) for name in (
        "erp_shipments", "erp_sale_rows", "erp_sale_docs", "src_customers")))


def receivables_aging(spark: SparkSession, base_dir: str, as_of="2020-02-29") -> DataFrame:
    """What each customer owes for settled sales at a date, by age, for credit control."""
    return receivables.age_debts(receivables.open_debts(*(read_table(spark, base_dir, name) for name in (
        "erp_sale_settlements", "erp_sale_rows", "erp_sale_docs"))), as_of)
