"""Sale facts: ERP sale lines conformed to the shared fact, costs and profit.

The ERP extracts hold local ids. Conforming them means prefixing each
local id with its source code (``6000`` + ``1000123``), looking the result
up in the crosswalks, converting quantities to group pack units and
flagging gifts. Money stays in exact decimals throughout; ratio tests are
evaluated by cross-multiplying, so no rounding of a quotient can flip a
flag.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import (REVERSAL_ORIGIN, SALE_SETTLEMENT_SUMMARY, SOURCE_ACCOUNTS,
                                   UNMAPPED_CUSTOMER_ID, UNMAPPED_PRODUCT_ID)
from ..functions.dates import month_end, month_start, sale_date_from_text, yyyymm, yyyymmdd

FACT_COLUMNS = ["id", "sdate", "goodsid", "customerid", "accountid", "productnumber",
                "amount", "is_gift", "pardate"]

# Sources whose headers without a time part are rejected (the rest keep all).
TIME_REQUIRED_SOURCES = ("6000",)


def namespace_id(source: Column, local_id: Column) -> Column:
    """Source code followed directly by the local id (NULL when either is NULL)."""
    return F.concat(source, local_id.cast("string"))


def line_id(sale_date: Column, *parts: Column) -> Column:
    """Fact key: sale date as yyyyMMdd, line, document and source joined by '-'."""
    return F.concat_ws("-", yyyymmdd(sale_date), *parts)


def ratio_below(numerator: Column, denominator: Column, bound: float,
                inclusive: bool = False) -> Column:
    """``numerator / denominator < bound`` (or ``<=``) without dividing.

    False when any operand is NULL or the denominator is 0.
    """
    scaled = denominator * F.lit(Decimal(str(bound)))
    if inclusive:
        test = F.when(denominator > 0, numerator <= scaled).when(denominator < 0, numerator >= scaled)
    else:
        test = F.when(denominator > 0, numerator < scaled).when(denominator < 0, numerator > scaled)
    return F.coalesce(test, F.lit(False))


def convert_units(quantity: Column, factor: Column) -> Column:
    """Source-unit quantity times the crosswalk's pack factor, as group pack units."""
    return (quantity * factor).cast("bigint")


def gift_flag_ingest(amount: Column, raw_qty: Column, factor: Column) -> Column:
    """1 when ``amount / raw_qty * factor < 1`` (unit price times pack factor), else 0."""
    return F.when(ratio_below(amount * factor, raw_qty, 1), 1).otherwise(0)


def gift_flag_product(amount: Column, quantity: Column) -> Column:
    """1 when the unit price ``amount / quantity`` is at most 0.1, else 0."""
    return F.when(ratio_below(amount, quantity, 0.1, inclusive=True), 1).otherwise(0)


def ledger_cost(ledger: DataFrame) -> DataFrame:
    """Cost per sale line from its sale-settlement ledger entries.

    Only entries whose summary is exactly the sale-settlement text count;
    each contributes quantity x batch price, negated for a reversal. A line
    whose contributions are all NULL has a NULL cost. Contributions are
    summed per settlement line and per sale line in one aggregation (a
    settlement line settles exactly one sale line, so the two-level sum is
    the same sum).
    """
    value = F.col("creditqty") * F.col("unitprice")
    contribution = F.when(F.col("comefrom") == REVERSAL_ORIGIN, -value).otherwise(value)
    return (ledger.where(F.col("summary") == F.lit(SALE_SETTLEMENT_SUMMARY))
            .groupBy("saledtlid")
            .agg(F.sum(contribution).cast("decimal(38,4)").alias("cost")))


def validate_sale_dates(docs: DataFrame,
                        time_required: tuple[str, ...] = TIME_REQUIRED_SOURCES) -> tuple[DataFrame, DataFrame]:
    """Split ERP headers into kept rows with sale date and month, and rejects.

    Sources in ``time_required`` reject headers whose confirmation time is
    NULL or has no time part (10 characters or fewer). ``sale_date`` is the
    first ten characters read as a date (NULL when invalid); ``sale_month``
    is ``yyyyMM`` or ``000000`` when there is no date.
    """
    strict = F.col("source_code").isin(*time_required)
    short = F.col("cfr_date").isNull() | (F.length("cfr_date") <= 10)
    rejected_cond = strict & short
    sale_date = sale_date_from_text(F.col("cfr_date"))
    kept = docs.where(~rejected_cond).select(
        "saleid", "source_code", "customerid", "cfr_date", sale_date.alias("sale_date"))
    kept = kept.withColumn("sale_month", F.coalesce(yyyymm(F.col("sale_date")), F.lit("000000"))) \
        .withColumn("valid", F.when(F.col("sale_date").isNotNull(), 1).otherwise(0))
    rejected = docs.where(rejected_cond).withColumn(
        "reason", F.when(F.col("cfr_date").isNull(), "missing confirmation time")
        .otherwise("confirmation time without time of day"))
    return kept, rejected


def gross_profit(rows: DataFrame, docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Amount less ledger cost per confirmed sale line; missing cost counts as 0.

    Lines join their header on sale id and source; lines without a header,
    or whose header has no time part, drop.
    """
    headers = docs.where(F.col("cfr_date").isNotNull() & (F.length("cfr_date") > 10)).select(
        "saleid", "source_code", F.col("customerid").alias("_customer"),
        sale_date_from_text(F.col("cfr_date")).alias("sale_date"))
    lines = rows.join(headers, ["saleid", "source_code"], "inner")
    costs = ledger_cost(ledger)
    j = lines.join(costs, "saledtlid", "left")
    cost = F.coalesce(F.col("cost"), F.lit(0).cast("decimal(38,4)"))
    return j.select(
        "saledtlid", "saleid", "source_code", F.col("_customer").alias("customerid"),
        "goodsid", "sale_date", "goodsqty", F.col("l_money").alias("amount"),
        cost.alias("cost"), (F.col("l_money") - cost).cast("decimal(38,4)").alias("gross_profit"))


def margin_by_class(profit_lines: DataFrame, goods_xref: DataFrame, goods: DataFrame) -> DataFrame:
    """Amount, cost and margin of :func:`gross_profit` lines per sale month, brand side and product class.

    Lines without a date or amount drop; lines whose product is unknown stay,
    with NULL side and class. Lines are summed per month and local product
    before the products are looked up. The margin of a zero amount is NULL.
    """
    def total(column: str) -> Column:
        return F.sum(column).cast("decimal(38,4)").alias(column)

    money = [total(c) for c in ("amount", "cost", "gross_profit")]
    sums = (profit_lines.where(F.col("sale_date").isNotNull() & F.col("amount").isNotNull())
            .groupBy(yyyymm(F.col("sale_date")).alias("sale_month"), "source_code", "goodsid")
            .agg(F.count(F.lit(1)).alias("line_count"), *money))
    products = _distinct_xref(goods_xref, "bus_goodsid").select("bus_goodsid", "ownproduct_id").join(
        goods.select(F.col("goodsid").alias("ownproduct_id"), "is_own", "classname"), "ownproduct_id")
    local = sums.withColumn("bus_goodsid", namespace_id(F.col("source_code"), F.col("goodsid")))
    return (local.join(products, "bus_goodsid", "left").groupBy("sale_month", "is_own", "classname")
            .agg(F.sum("line_count").alias("line_count"), *money)
            .withColumn("margin", F.col("gross_profit").cast("double") / F.nullif(F.col("amount"), F.lit(0)).cast("double")))


def _distinct_xref(xref: DataFrame, key: str) -> DataFrame:
    """Crosswalk with repeated rows counted once (rows equal in the key are copies)."""
    return xref.dropDuplicates([key])


def map_lines(lines: DataFrame, customer_xref: DataFrame, goods_xref: DataFrame) -> DataFrame:
    """ERP lines with the ids they map to and what becomes of them in the sale fact.

    Adds ``pcd_id``, ``ownproduct_id``, ``quantity`` (pack factor) and
    ``outcome``, the first that applies: ``no_header`` (where ``has_header``
    is false), ``no_date``, ``no_product`` (not in the crosswalk); these lines
    stay out of the fact. ``no_customer`` lines enter it under the default
    customer, ``loaded`` ones with all ids. Repeated crosswalk rows count once.
    """
    cx = _distinct_xref(customer_xref, "customerid").select(
        F.col("customerid").alias("_cx_key"), F.col("pcd_id"))
    gx = _distinct_xref(goods_xref, "bus_goodsid").select(
        F.col("bus_goodsid").alias("_gx_key"), "ownproduct_id", "quantity")
    j = (lines.withColumn("_cx_key", namespace_id(F.col("source_code"), F.col("customerid")))
         .withColumn("_gx_key", namespace_id(F.col("source_code"), F.col("goodsid")))
         .join(cx, "_cx_key", "left").join(gx, "_gx_key", "left"))
    has_header = F.col("has_header") if "has_header" in lines.columns else F.lit(True)
    outcome = (F.when(~has_header, "no_header").when(F.col("sale_date").isNull(), "no_date")
               .when(F.col("ownproduct_id").isNull(), "no_product").when(F.col("pcd_id").isNull(), "no_customer")
               .otherwise("loaded"))
    return j.drop("_cx_key", "_gx_key").withColumn("outcome", outcome)


def count_outcomes(mapped: DataFrame) -> DataFrame:
    """Lines and amounts per source, sale month and outcome of :func:`map_lines`."""
    return (mapped.groupBy("source_code", yyyymm(F.col("sale_date")).alias("sale_month"), "outcome")
            .agg(F.count(F.lit(1)).alias("line_count"), F.sum("l_money").cast("decimal(38,4)").alias("amount")))


def conform_sales(lines: DataFrame, customer_xref: DataFrame, goods_xref: DataFrame,
                  source: str, month) -> DataFrame:
    """ERP lines with header fields -> shared sale-fact rows of one month.

    ``lines`` has ``saledtlid, saleid, source_code, customerid`` (local),
    ``goodsid`` (local), ``goodsqty, l_money, sale_date``. Customers map
    through the crosswalk (0 when unmapped); unmapped products drop.
    """
    first, last = month_start(month), month_end(month)
    scoped = (lines.where(F.col("source_code") == F.lit(source))
              .where(F.col("sale_date").between(F.lit(first), F.lit(last))))
    j = map_lines(scoped, customer_xref, goods_xref).where(F.col("ownproduct_id").isNotNull())
    return j.select(
        line_id(F.col("sale_date"), F.col("saledtlid"), F.col("saleid"), F.col("source_code"))
        .alias("id"),
        F.col("sale_date").alias("sdate"),
        F.col("ownproduct_id").alias("goodsid"),
        F.coalesce(F.col("pcd_id"), F.lit(UNMAPPED_CUSTOMER_ID)).cast("bigint").alias("customerid"),
        F.lit(SOURCE_ACCOUNTS[source]).cast("bigint").alias("accountid"),
        convert_units(F.col("goodsqty"), F.col("quantity")).alias("productnumber"),
        F.col("l_money").cast("decimal(19,4)").alias("amount"),
        gift_flag_ingest(F.col("l_money"), F.col("goodsqty"), F.col("quantity")).alias("is_gift"),
        F.lit(yyyymm_text(first)).alias("pardate"))


def yyyymm_text(day) -> str:
    return f"{day.year:04d}{day.month:02d}"


def erp_lines(rows: DataFrame, docs: DataFrame, source: str) -> DataFrame:
    """Lines of one source joined to their validated headers (inner)."""
    kept, _ = validate_sale_dates(docs.where(F.col("source_code") == F.lit(source)))
    headers = kept.select("saleid", "source_code", "customerid", "sale_date")
    return rows.where(F.col("source_code") == F.lit(source)).drop("customerid") \
        .join(headers, ["saleid", "source_code"], "inner")


def lines_with_headers(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """All ERP lines with ``has_header``, and customer and sale date of the header where it is valid."""
    kept, rejected = validate_sale_dates(docs)
    headers = kept.select("saleid", "source_code", "customerid", "sale_date").unionByName(
        rejected.select("saleid", "source_code", "customerid", F.lit(None).cast("date").alias("sale_date")))
    return rows.drop("customerid").join(headers.withColumn("has_header", F.lit(True)), ["saleid", "source_code"], "left") \
        .withColumn("has_header", F.coalesce("has_header", F.lit(False)))


def settlement_fact(profit_lines: DataFrame, customer_xref: DataFrame, goods_xref: DataFrame,
                    source: str, month) -> DataFrame:
    """Profit fact of one month: unmapped customers and products keep default ids.

    No unit conversion; ``taxmoney`` and ``checkgrossprofit`` both hold the
    gross profit.
    """
    first, last = month_start(month), month_end(month)
    cx = _distinct_xref(customer_xref, "customerid").select(
        F.col("customerid").alias("_cx_key"), F.col("pcd_id"))
    gx = _distinct_xref(goods_xref, "bus_goodsid").select(
        F.col("bus_goodsid").alias("_gx_key"), "ownproduct_id")
    scoped = (profit_lines.where(F.col("source_code") == F.lit(source))
              .where(F.col("sale_date").between(F.lit(first), F.lit(last)))
              .withColumn("_cx_key", namespace_id(F.col("source_code"), F.col("customerid")))
              .withColumn("_gx_key", namespace_id(F.col("source_code"), F.col("goodsid"))))
    j = scoped.join(cx, "_cx_key", "left").join(gx, "_gx_key", "left")
    return j.select(
        line_id(F.col("sale_date"), F.col("saledtlid"), F.col("saleid"), F.col("source_code"))
        .alias("id"),
        F.col("sale_date").alias("sdate"),
        F.coalesce(F.col("ownproduct_id"), F.lit(UNMAPPED_PRODUCT_ID)).cast("bigint").alias("goodsid"),
        F.coalesce(F.col("pcd_id"), F.lit(UNMAPPED_CUSTOMER_ID)).cast("bigint").alias("customerid"),
        F.lit(SOURCE_ACCOUNTS[source]).cast("bigint").alias("accountid"),
        F.col("goodsqty").cast("bigint").alias("productnumber"),
        F.col("amount").cast("decimal(19,4)").alias("amount"),
        F.col("gross_profit").alias("taxmoney"),
        F.col("gross_profit").alias("checkgrossprofit"),
        F.lit(yyyymm_text(first)).alias("pardate"))


def product_fact(sales: DataFrame, month) -> DataFrame:
    """One month of sale lines by sale date, gift flag redefined as unit price <= 0.1."""
    first, last = month_start(month), month_end(month)
    return (sales.where(F.col("sdate").between(F.lit(first), F.lit(last)))
            .withColumn("is_gift", gift_flag_product(F.col("amount"), F.col("productnumber")))
            .select(*FACT_COLUMNS))


def kpi_fact(sales: DataFrame, goods: DataFrame, info: DataFrame, day) -> DataFrame:
    """One day's own-brand lines with product-name id, province and city."""
    own_goods = goods.where(F.col("is_own") == 1).select("goodsid", "nameid")
    places = info.select(F.col("id").alias("customerid"), "provincename", "cityname")
    day_lines = sales.where(F.col("sdate") == F.lit(day))
    j = day_lines.join(own_goods, "goodsid", "inner").join(places, "customerid", "left")
    return j.select("id", "sdate", "goodsid", "nameid", "customerid", "accountid",
                    "productnumber", "amount", "is_gift", "provincename", "cityname")
