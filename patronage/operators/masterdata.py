"""Customer master data: conforming source customers, types, geography, dedupe.

Source customers arrive stacked in one table with a ``source_code``. The
operators conform them to one shape, harmonise their type codes through a
rule table, resolve province and city from fields, addresses and the area
tree, and find customers the crosswalk does not know yet. Rule and area
tables are fixed-size lookups and are broadcast; everything else is left
to Spark's size-checked join selection.
"""

from __future__ import annotations

import math
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.address import address_city, address_locality
from ..functions.constants import (DISCOVERY_SOURCES, FILL_TEXT, GEO_TRUSTED_SOURCES,
                                   MAX_PROVINCE_ID, MISSING_TYPE_CODE, SOURCE_ACCOUNTS,
                                   TEXT_ID_SOURCES)
from .facts import namespace_id

CONFORMED_COLUMNS = ["id", "accountid", "source_code", "customerid", "customername",
                     "customertype", "address", "contactname", "phone", "provincename",
                     "cityname"]
SOURCE_TEXT_COLUMNS = ["customername", "customertype", "address", "contact", "mobile",
                       "telephone", "provincename", "cityname"]


def account_of(source: Column) -> Column:
    """Account id of a source code (NULL for an unknown source)."""
    mapping = F.create_map(*chain.from_iterable(
        (F.lit(k), F.lit(v).cast("bigint")) for k, v in SOURCE_ACCOUNTS.items()))
    return mapping[source]


def conform_columns(df: DataFrame, mapping: dict[str, str | Column],
                    constants: dict[str, object] | None = None) -> DataFrame:
    """Rename and derive columns into a shared shape, plus constant columns."""
    cols = [(F.col(src) if isinstance(src, str) else src).alias(dst)
            for dst, src in mapping.items()]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def conform_source_customers(src: DataFrame) -> DataFrame:
    """Source customers in the shared shape; repeated rows are kept.

    ``id`` is the source code followed by the local id; a missing type code
    becomes ``-1``; the phone is the mobile number, else the landline.
    Text is not trimmed.
    """
    return conform_columns(src, {
        "id": namespace_id(F.col("source_code"), F.col("customerid")),
        "accountid": account_of(F.col("source_code")),
        "source_code": "source_code",
        "customerid": "customerid",
        "customername": "customername",
        "customertype": F.coalesce(F.col("customertype"), F.lit(MISSING_TYPE_CODE)),
        "address": "address",
        "contactname": F.col("contact"),
        "phone": F.coalesce(F.col("mobile"), F.col("telephone")),
        "provincename": "provincename",
        "cityname": "cityname",
    })


def blank_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Empty strings become NULL in ``columns``; white space is kept."""
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def split_complete(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with every ``required`` column present, and the rest."""
    present = F.lit(True)
    for c in required:
        present = present & F.col(c).isNotNull()
    return df.where(present), df.where(~present)


def harmonise_types(customers: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each source customer's raw type code to the shared category.

    ``''`` when the code is NULL or the source has no rules; the matching
    rule's category for the trimmed code; ``其他`` when no rule matches.
    Expects ``source_code``, ``customerid`` and ``customertype``.
    """
    r = rules.dropDuplicates(["accountid", "source_customertype"]).select(
        F.col("accountid").alias("_acc"), F.col("source_customertype").alias("_code"),
        F.col("customertype").alias("_category"))
    ruled = rules.select(F.col("accountid").alias("_acc")).distinct() \
        .withColumn("_has_rules", F.lit(True))
    c = customers.withColumn("_acc", account_of(F.col("source_code"))) \
        .withColumn("_code", F.trim(F.col("customertype")))
    j = c.join(F.broadcast(ruled), "_acc", "left").join(F.broadcast(r), ["_acc", "_code"], "left")
    category = (F.when(F.col("customertype").isNull() | F.col("_has_rules").isNull(), F.lit(""))
                .otherwise(F.coalesce(F.col("_category"), F.lit(FILL_TEXT))))
    return j.select(*customers.columns, category.alias("category"))


def map_types_strict(conformed: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace type codes by categories; rows whose code has no rule are dropped."""
    r = rules.dropDuplicates(["accountid", "source_customertype"]).select(
        F.col("accountid"), F.col("source_customertype").alias("customertype"),
        F.col("customertype").alias("_category"))
    j = conformed.join(F.broadcast(r), ["accountid", "customertype"], "inner")
    return j.withColumn("customertype", F.col("_category")).select(*conformed.columns)


def rejected_types(conformed: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows that :func:`map_types_strict` drops."""
    r = rules.select("accountid", F.col("source_customertype").alias("customertype")).distinct()
    return conformed.join(F.broadcast(r), ["accountid", "customertype"], "left_anti")


def city_ancestor(areas: DataFrame) -> DataFrame:
    """For every area, the nearest of itself, parent, grandparent whose parent id is below 34.

    A node whose parent is a province (or a province itself) is a city.
    NULL when none of the three qualifies or a parent is missing.
    """
    a = areas.select("id", "pid")
    parent = F.broadcast(a.select(F.col("id").alias("p_id"), F.col("pid").alias("p_pid")))
    grand = F.broadcast(a.select(F.col("id").alias("g_id"), F.col("pid").alias("g_pid")))
    limit = MAX_PROVINCE_ID + 1
    j = (a.join(parent, F.col("pid") == F.col("p_id"), "left")
         .join(grand, F.col("p_pid") == F.col("g_id"), "left"))
    city = (F.when(F.col("pid") < limit, F.col("id"))
            .when(F.col("p_pid") < limit, F.col("p_id"))
            .when(F.col("g_pid") < limit, F.col("g_id")))
    return j.select("id", city.cast("int").alias("city_id"))


def hierarchy_paths(areas: DataFrame, cut=None) -> DataFrame:
    """Ancestry of every area: province id, depth and '/'-joined name path.

    Pointer jumping: each round joins every unfinished chain with the chain
    of its current top node, doubling the depth covered, so about
    log2(number of areas) + 2 rounds settle every chain; the loop also stops
    as soon as no chain is unfinished. A chain that meets a missing id, or
    has not reached a root after the last round (a cycle), gives NULLs.
    ``cut`` cuts the lineage between rounds (``DataFrame.checkpoint`` by
    default). The area tree is a fixed-size lookup, so each round
    broadcasts it.
    """
    cut = cut or (lambda df: df.checkpoint())
    n = areas.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 2
    chains = areas.select("id", F.col("pid").alias("top_pid"), F.col("id").alias("top_id"),
                          F.lit(1).alias("depth"), F.col("name").alias("path"),
                          F.lit(False).alias("dead"))
    for _ in range(rounds):
        done = (F.col("top_pid") == 0) | F.col("dead")
        if chains.where(~done).limit(1).count() == 0:
            break
        s = F.broadcast(chains.select(
            F.col("id").alias("s_id"), F.col("top_pid").alias("s_top_pid"),
            F.col("top_id").alias("s_top_id"), F.col("depth").alias("s_depth"),
            F.col("path").alias("s_path"), F.col("dead").alias("s_dead")))
        j = chains.join(s, chains["top_pid"] == s["s_id"], "left")
        keep = done
        lost = ~done & (F.col("s_id").isNull() | F.col("s_dead"))
        chains = cut(j.select(
            "id",
            F.when(keep | lost, F.col("top_pid")).otherwise(F.col("s_top_pid")).alias("top_pid"),
            F.when(keep | lost, F.col("top_id")).otherwise(F.col("s_top_id")).alias("top_id"),
            F.when(keep | lost, F.col("depth")).otherwise(F.col("depth") + F.col("s_depth"))
             .alias("depth"),
            F.when(keep | lost, F.col("path"))
             .otherwise(F.concat_ws("/", F.col("s_path"), F.col("path"))).alias("path"),
            (F.col("dead") | lost).alias("dead")))
    ok = (F.col("top_pid") == 0) & ~F.col("dead")
    return chains.select(
        "id", F.when(ok, F.col("top_id")).cast("int").alias("province_id"),
        F.when(ok, F.col("depth")).cast("int").alias("depth"),
        F.when(ok, F.col("path")).alias("path"))


def province_of_city(areas: DataFrame) -> DataFrame:
    """City name -> province name, via the lowest-id area of that name under a province."""
    cities = areas.where(F.col("pid").between(1, MAX_PROVINCE_ID))
    first = cities.groupBy("name").agg(F.min_by("pid", "id").alias("_pid"))
    provinces = areas.select(F.col("id").alias("_pid"), F.col("name").alias("province"))
    return first.join(provinces, "_pid", "left").select(F.col("name").alias("_city"), "province")


def city_area_of_name(areas: DataFrame) -> DataFrame:
    """Area name -> city id of the ``citycode`` of the lowest-id area with that name."""
    first = areas.groupBy("name").agg(F.min_by("citycode", "id").alias("_citycode"))
    anc = city_ancestor(areas).select(F.col("id").alias("_citycode"), "city_id")
    return first.join(F.broadcast(anc), "_citycode", "left").select(
        F.col("name").alias("_locality"), F.col("city_id").alias("city_area_id"))


def resolve_geography(customers: DataFrame, areas: DataFrame,
                      keep: tuple[str, ...] = ("source_code", "customerid")) -> DataFrame:
    """Columns ``keep`` of source customers with their province, city and city area id.

    Province and city fields are trusted for some sources only (empty text
    counts as missing). A missing one sends the address through the city
    parser; the province is looked up by city for every row. When that
    fails, the city becomes the address's leading locality and the area
    tree gives its city area id.
    """
    trusted = F.col("source_code").isin(*GEO_TRUSTED_SOURCES)
    p = F.when(trusted, F.nullif(F.col("provincename"), F.lit("")))
    c = F.when(trusted, F.nullif(F.col("cityname"), F.lit("")))
    step1 = customers.withColumn("_p", p).withColumn("_c", c).withColumn(
        "_c", F.when(F.col("_p").isNull() | F.col("_c").isNull(), address_city(F.col("address")))
        .otherwise(F.col("_c")))
    prov = F.broadcast(province_of_city(areas))
    step2 = step1.join(prov, F.col("_c") == F.col("_city"), "left")
    no_province = F.col("province").isNull()
    step3 = step2.withColumn(
        "_c", F.when(no_province, address_locality(F.col("address"))).otherwise(F.col("_c")))
    loc = F.broadcast(city_area_of_name(areas))
    step4 = step3.join(loc, F.col("_c") == F.col("_locality"), "left")
    return step4.select(
        *keep, F.col("province").alias("provincename"),
        F.col("_c").alias("cityname"),
        F.when(no_province, F.col("city_area_id")).cast("int").alias("city_area_id"))


def mark_disagreements(customers: DataFrame, columns: list[str]) -> DataFrame:
    """Mark rows whose master customer has another value in another account: ``<column>_differs`` 0 or 1.

    ``customers`` has ``pcd_id`` (master id), ``accountid`` and text
    ``columns``. Each master id is summarised by the smallest and largest value
    per account. A value differs from some value of another account exactly
    when it differs from one of that account's two, so no row is compared with
    another row, and a master id with very many rows comes down to one entry
    per account. NULL ids, accounts and values disagree with nothing.
    """
    per_account = (customers.where(F.col("pcd_id").isNotNull() & F.col("accountid").isNotNull())
                   .groupBy("pcd_id", "accountid")
                   .agg(*[F.array(F.min(c), F.max(c)).alias(c) for c in columns]))
    summary = per_account.groupBy("pcd_id").agg(F.collect_list(F.struct("accountid", *columns)).alias("_accounts"))

    def differs(column: str) -> Column:
        here, account = F.col(column), F.col("accountid")
        found = F.exists("_accounts", lambda other: (other["accountid"] != account)
                         & F.exists(other[column], lambda value: value != here))
        return F.when(found, 1).otherwise(0).alias(f"{column.removesuffix('name')}_differs")

    return customers.join(summary, "pcd_id", "left").select(*customers.columns, *map(differs, columns))


def dedupe_customers(df: DataFrame, group: list[str], id_col: str = "id") -> DataFrame:
    """One row per ``group`` (NULL equal to NULL): the smallest id in text order.

    ``members`` counts the distinct ids of the group. A large group is
    reduced by partial aggregation before the shuffle.
    """
    return df.groupBy(*group).agg(F.min(id_col).alias(id_col),
                                  F.count_distinct(id_col).alias("members"))


def unknown_customers(src: DataFrame, xref: DataFrame,
                      sources: tuple[str, ...] = DISCOVERY_SOURCES) -> DataFrame:
    """Source customers of ``sources`` whose prefixed id the crosswalk lacks.

    Province and city are kept for trusted sources and empty otherwise.
    Repeated rows are kept.
    """
    trusted = F.col("source_code").isin(*GEO_TRUSTED_SOURCES)
    rows = src.where(F.col("source_code").isin(*sources)).withColumn(
        "id", namespace_id(F.col("source_code"), F.col("customerid")))
    known = xref.select(F.col("customerid").alias("id")).distinct()
    new = rows.join(known, "id", "left_anti")
    return new.select(
        "id", F.col("customername").alias("customname"), F.col("customertype").alias("customtype"),
        "address",
        F.when(trusted, F.col("provincename")).otherwise(F.lit("")).alias("provincename"),
        F.when(trusted, F.col("cityname")).otherwise(F.lit("")).alias("cityname"),
        F.col("contact").alias("contactname"),
        F.coalesce(F.col("mobile"), F.col("telephone")).alias("phone"),
        "source_code", "customerid")


def id_order_key(source: Column, local_id: Column) -> Column:
    """Sortable key of a local id: digits of any length compare as numbers, text ids as text."""
    digits = F.ltrim(local_id, F.lit("0"))
    as_text = source.isin(*TEXT_ID_SOURCES)
    return F.struct(F.when(as_text, 0).otherwise(F.length(digits)).alias("digits"),
                    F.when(as_text, local_id).otherwise(digits).alias("id"))


def above_marks(conformed: DataFrame, marks: DataFrame) -> DataFrame:
    """Distinct conformed rows whose local id exceeds their source's mark.

    ``marks`` has ``source_code, mark``; a source without a mark yields all
    its rows. Ids compare numerically for digit sources, as text otherwise.
    """
    m = F.broadcast(marks.select("source_code", F.col("mark").alias("_mark")))
    j = conformed.join(m, "source_code", "left")
    above = (F.col("_mark").isNull()
             | (id_order_key(F.col("source_code"), F.col("customerid"))
                > id_order_key(F.col("source_code"), F.col("_mark"))))
    return j.where(above).select(*conformed.columns).distinct()


def advance_marks(marks: DataFrame, increment: DataFrame) -> DataFrame:
    """New mark per source: the increment's largest id, else the old mark."""
    order = id_order_key(F.col("source_code"), F.col("customerid"))
    newest = increment.groupBy("source_code").agg(
        F.max_by(F.col("customerid"), order).alias("_new"))
    j = marks.select("source_code", "mark").join(newest, "source_code", "full_outer")
    return j.select("source_code", F.coalesce(F.col("_new"), F.col("mark")).alias("mark"))
