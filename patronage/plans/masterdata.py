"""Customer master-data jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.address import address_city as parse_city
from ..functions.address import address_locality as parse_locality
from ..functions.text import strip_delimiters
from ..operators import masterdata as md
from ..operators.matching import match_by_name, near_name_groups
from ..session import checkpoint_root, stage_table
from ..sources import sinks
from ..sources.delimited import parse_delimited
from ..sources.run_log import RunLog
from ..sources.tables import read_table

CLEANED_COLUMNS = ["source_code", "customerid", *md.SOURCE_TEXT_COLUMNS]


def source_customer_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of all eight source systems in one shared shape, repeats kept."""
    return md.conform_source_customers(read_table(spark, base_dir, "src_customers"))


def distinct_source_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conformed source customers with identical rows removed."""
    return sinks.dedupe_exact(source_customer_union(spark, base_dir))


def blank_text_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source customers with empty text turned into NULL (white space kept)."""
    src = read_table(spark, base_dir, "src_customers").select(*CLEANED_COLUMNS)
    return md.blank_to_null(src, md.SOURCE_TEXT_COLUMNS)


def complete_customer_split(spark: SparkSession, base_dir: str,
                            complete_path: str | None = None,
                            incomplete_path: str | None = None) -> DataFrame:
    """Source customers flagged by whether province and city are both present.

    With paths given, the complete and incomplete rows are also written as
    two separate outputs.
    """
    cleaned = blank_text_cleanup(spark, base_dir).select(
        "source_code", "customerid", "address", "provincename", "cityname")
    if complete_path or incomplete_path:
        complete, incomplete = md.split_complete(cleaned, ["provincename", "cityname"])
        if complete_path:
            complete.write.mode("overwrite").parquet(complete_path)
        if incomplete_path:
            incomplete.write.mode("overwrite").parquet(incomplete_path)
    flag = F.col("provincename").isNotNull() & F.col("cityname").isNotNull()
    return cleaned.withColumn("is_complete", F.when(flag, 1).otherwise(0))


def _distinct_source_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (source_code, customerid); rows equal in that key are copies."""
    return read_table(spark, base_dir, "src_customers").dropDuplicates(["source_code", "customerid"])


def customer_type_harmonise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared customer category of every source customer's raw type code."""
    src = _distinct_source_rows(spark, base_dir).select("source_code", "customerid", "customertype")
    out = md.harmonise_types(src, read_table(spark, base_dir, "type_rules"))
    return out.select("source_code", "customerid", F.col("customertype").alias("raw_type"),
                      "category")


def customer_type_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed source customers with categories; codes without a rule drop."""
    return md.map_types_strict(source_customer_union(spark, base_dir),
                               read_table(spark, base_dir, "type_rules"))


def _addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return (read_table(spark, base_dir, "src_customers").select("address")
            .where(F.col("address").isNotNull()).distinct())


def address_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """City parsed from every distinct source-customer address."""
    return _addresses(spark, base_dir).withColumn("city", parse_city(F.col("address")))


def address_locality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leading locality parsed from every distinct source-customer address."""
    return _addresses(spark, base_dir).withColumn("locality", parse_locality(F.col("address")))


def area_city_ancestor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest city-level ancestor-or-self of every area (at most two levels up)."""
    return md.city_ancestor(read_table(spark, base_dir, "areas"))


def area_hierarchy_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province, depth and name path of every area."""
    checkpoint_root(spark)
    return md.hierarchy_paths(read_table(spark, base_dir, "areas"))


def _geography(spark: SparkSession, base_dir: str, rows: DataFrame) -> DataFrame:
    return md.resolve_geography(rows, read_table(spark, base_dir, "areas"))


def customer_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province, city and city area id of source customers (all but s5000)."""
    rows = _distinct_source_rows(spark, base_dir).where(F.col("source_code") != "s5000")
    return _geography(spark, base_dir, rows)


def customer_geography_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of source customers with their master id, marked where accounts disagree on the place."""
    known = read_table(spark, base_dir, "customer_xref").dropDuplicates(["customerid"]).select(
        F.col("customerid").alias("id"), "pcd_id")
    rows = (customer_geography(spark, base_dir)
            .withColumn("id", F.concat("source_code", "customerid")).join(known, "id", "left")
            .select("source_code", "customerid", md.account_of(F.col("source_code")).alias("accountid"), "pcd_id",
                    "provincename", "cityname", "city_area_id"))
    return md.mark_disagreements(rows, ["provincename", "cityname"])


def customer_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """One source customer per name, province and city: the lowest id in text order."""
    rows = _distinct_source_rows(spark, base_dir).where(F.col("source_code") != "s5000")
    named = md.resolve_geography(rows.withColumn("id", F.concat("source_code", "customerid")),
                                 read_table(spark, base_dir, "areas"), keep=("id", "customername"))
    out = md.dedupe_customers(named, ["customername", "provincename", "cityname"])
    return out.select("id", "customername", "provincename", "cityname", "members")


def new_source_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source customers the customer crosswalk does not know yet (s5000 excluded)."""
    out = md.unknown_customers(read_table(spark, base_dir, "src_customers"),
                               read_table(spark, base_dir, "customer_xref"))
    return out.drop("source_code", "customerid")


def customer_discovery_load(spark: SparkSession, base_dir: str,
                            staging_path: str | None = None,
                            review_path: str | None = None) -> DataFrame:
    """Unmapped source customers, cleaned, typed, placed and deduplicated for review.

    With ``staging_path`` the staging table is replaced by the result; with
    ``review_path`` the rows still lacking a province are written there too.
    All rows are returned.
    """
    new = md.unknown_customers(read_table(spark, base_dir, "src_customers"),
                               read_table(spark, base_dir, "customer_xref")).dropDuplicates(["id"])
    typed = md.harmonise_types(new.withColumnRenamed("customtype", "customertype"),
                               read_table(spark, base_dir, "type_rules"))
    # Places are read from addresses with empty text as missing; the stored text stays in the result.
    placed = md.resolve_geography(
        typed.withColumn("stored_address", F.col("address")).withColumn("address", F.nullif("address", F.lit(""))),
        read_table(spark, base_dir, "areas"),
        keep=("id", "customname", "category", "stored_address", "contactname", "phone"))
    details = F.struct("id", "category", F.col("stored_address").alias("address"), "city_area_id", "contactname", "phone")
    first = placed.groupBy("customname", "provincename", "cityname").agg(F.min_by(details, "id").alias("first"))
    out = first.select("first.id", "customname", "first.category", "first.address", "provincename", "cityname",
                       "first.city_area_id", "first.contactname", "first.phone")
    if staging_path:
        out = sinks.replace_table(out, staging_path)
    if review_path:
        out.where(F.col("provincename").isNull()).write.mode("overwrite").parquet(review_path)
    return out


def customer_match_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master customers that newly discovered ones may already be: near-equal name, same province.

    One row per pair whose names are at most one edit apart, so that reviewers
    do not create a customer twice.
    """
    new = stage_table(spark, customer_discovery_load(spark, base_dir).select("id", "customname", "provincename"), "discovered")
    master = read_table(spark, base_dir, "customer_info").select(
        F.col("id").alias("master_id"), F.col("customname").alias("master_name"), "provincename")
    return match_by_name(new, master, "customname", "master_name", "provincename").select(
        "id", "master_id", "customname", "master_name", "provincename", "distance")


def master_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master customers that are probably one and the same, as whole groups to review and merge.

    Customers of one province whose names are at most one edit apart are
    linked; a group holds all that links connect.
    """
    info = read_table(spark, base_dir, "customer_info").select("id", "customname", "provincename")
    return near_name_groups(info, "id", "customname", "provincename").select(
        "id", "group_id", "members", "customname", "provincename")


def customer_info_export(spark: SparkSession, base_dir: str,
                         export_path: str | None = None) -> DataFrame:
    """Master customers made delimiter-safe for headerless comma-separated export.

    A full-width comma becomes a space and ASCII commas are removed from
    every text column. With ``export_path`` the text files are written
    there, replacing earlier content.
    """
    info = read_table(spark, base_dir, "customer_info")
    cols = [strip_delimiters(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in info.schema.fields]
    safe = info.select(*cols)
    if export_path:
        sinks.write_csv(safe, export_path, mode="overwrite")
    return safe


def read_customer_export(spark: SparkSession, export_path: str, schema) -> DataFrame:
    """Read an export folder back with the table's schema (empty text reads as NULL)."""
    return (spark.read.schema(schema).option("header", "false").option("multiLine", "true")
            .option("escape", '"').csv(export_path))


CUSTOMER_LINE_FIELDS = [("id", "bigint"), ("customname", "string"), ("customtype", "string"),
                        ("cityname", "string"), ("address", "string")]

# Separators of customer text lines: ASCII comma and the Chinese enumeration comma.
CUSTOMER_LINE_SEPARATORS = ",、"


def delimited_customer_read(lines: DataFrame) -> DataFrame:
    """Customer text lines (column ``value``) split into typed customer columns."""
    return parse_delimited(lines, CUSTOMER_LINE_FIELDS, CUSTOMER_LINE_SEPARATORS)


def customer_increment(spark: SparkSession, base_dir: str, marks: DataFrame) -> DataFrame:
    """Distinct conformed source customers above their source's high-water mark."""
    return md.above_marks(source_customer_union(spark, base_dir), marks)


def source_marks_advance(spark: SparkSession, base_dir: str, marks: DataFrame,
                         marks_path: str | None = None) -> DataFrame:
    """New high-water mark per source after the increment above ``marks``.

    With ``marks_path`` the stored marks are replaced; give another folder
    than the one that ``marks`` is read from.
    """
    advanced = md.advance_marks(marks, customer_increment(spark, base_dir, marks))
    return sinks.replace_table(advanced, marks_path) if marks_path else advanced


def assign_master_ids(new_ids: DataFrame, start: int) -> DataFrame:
    """Consecutive master ids for new source ids, in id text order after ``start``.

    The ids are sorted across the cluster and stored with their partition and
    place in it; a partition's first id follows the counts of those before it,
    so no task ever holds all ids. ``start`` is the highest master id in use.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ordered = stage_table(new_ids.sparkSession, new_ids.select("id").distinct().orderBy("id").select(
        "id", F.spark_partition_id().alias("part"), place.alias("place")), "new-ids")
    counts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return ordered.join(offsets, "part").select(
        "id", (F.lit(start) + F.col("offset") + F.col("place") + 1).cast("bigint").alias("pcd_id"))


def highest_master_id(xref: DataFrame) -> int:
    """The highest master id of a crosswalk (0 when it is empty); one number."""
    top = xref.agg(F.max("pcd_id")).first()[0]
    return int(top) if top is not None else 0


def customer_crosswalk_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crosswalk rows for source customers the crosswalk lacks: prefixed id -> new master id.

    New customers are numbered after the highest master id of the existing
    crosswalk, in id order, so a run over the same inputs assigns the same ids.
    """
    xref = read_table(spark, base_dir, "customer_xref")
    new = md.unknown_customers(read_table(spark, base_dir, "src_customers"), xref).select("id")
    return assign_master_ids(new, highest_master_id(xref)).select(
        F.col("id").alias("customerid"), "pcd_id")


def customer_increment_load(spark: SparkSession, base_dir: str, marks: DataFrame,
                            store_root: str | None = None) -> DataFrame:
    """Incremental customer load above each source's mark, types mapped strictly.

    With ``store_root`` the job stores, in order: accepted customers
    (keyed append, a rerun adds nothing), rejected rows as a side output,
    crosswalk rows pairing each new id with its assigned master id, and
    finally the advanced marks, only after the rows are written.
    """
    rules = read_table(spark, base_dir, "type_rules")
    increment = customer_increment(spark, base_dir, marks)
    accepted = md.map_types_strict(increment, rules).distinct()
    if store_root:
        root = store_root.rstrip("/")
        sinks.append_new_keys(spark, accepted, f"{root}/customers", ["id"])
        md.rejected_types(increment, rules).write.mode("overwrite").parquet(f"{root}/rejected")
        stored_xref = sinks.try_read_parquet(spark, f"{root}/crosswalk")
        known = read_table(spark, base_dir, "customer_xref").select("customerid", "pcd_id")
        if stored_xref is not None:
            known = known.unionByName(stored_xref)
        # All stored customers count, so that a run after a stop catches up on their crosswalk rows.
        stored = spark.read.parquet(f"{root}/customers").select("id").distinct()
        fresh = stored.join(known.select(F.col("customerid").alias("id")), "id",
                                        "left_anti")
        xref_rows = assign_master_ids(fresh, highest_master_id(known)).select(
            F.col("id").alias("customerid"), "pcd_id")
        sinks.append_new_keys(spark, xref_rows, f"{root}/crosswalk", ["customerid"])
        new_marks = md.advance_marks(marks, increment)
        new_marks.write.mode("overwrite").parquet(f"{root}/marks")
    return accepted


NO_MARKS = "source_code string, mark string"


def next_customer_increment(spark: SparkSession, customers: DataFrame, rules: DataFrame, crosswalk: DataFrame,
                            root: str) -> DataFrame:
    """One night's load of new source customers, from where the last finished night stopped.

    ``customers`` has the conformed source customers, ``crosswalk`` the ids
    that already have a master id. The stored marks say which customers are
    new; before the first run all are. Stored below ``root``: accepted
    customers, rejected ones (their type has no rule), crosswalk rows and the
    advanced marks. They become visible together when the run is finished, so
    a run repeated after a stop at any point loses and doubles nothing.
    Returns the accepted customers with their ``run``.
    """
    runs = RunLog(spark, root)
    marks = runs.read("marks", since=runs.last)
    marks = marks.drop("run") if marks is not None else spark.createDataFrame([], NO_MARKS)
    increment = stage_table(spark, md.above_marks(customers, marks), "increment")
    accepted = runs.write("customers", md.map_types_strict(increment, rules).distinct())
    runs.write("rejected", md.rejected_types(increment, rules))

    known = crosswalk.select("customerid", "pcd_id")
    earlier = runs.read("crosswalk")
    if earlier is not None:
        known = known.unionByName(earlier.drop("run"))
    fresh = accepted.select("id").join(known.select(F.col("customerid").alias("id")), "id", "left_anti")
    runs.write("crosswalk", assign_master_ids(fresh, highest_master_id(known)).select(
        F.col("id").alias("customerid"), "pcd_id"))
    runs.write("marks", md.advance_marks(marks, increment))
    done = runs.finish()
    return runs.read("customers", since=done).select("run", *customers.columns)
