"""Test items that documents contain, found by size-partitioned MinHash containment search.

Items are short, documents can be very long, so a fixed-length sketch of a
document would miss them. Instead the items are put into partitions by size.
In each partition an item's sketch holds its k smallest shingle hashes, where
k is one more than the number of shingles that the partition's largest item
may lack. A document that contains enough of an item therefore has at least one
hash of its sketch. Documents look up all their shingle hashes among the
sketches; the pairs found are verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from patronage.session import stage_table

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20


def _words(text: Column) -> Column:
    return F.filter(F.split(F.translate(F.lower(text), "\t\n\x0b\x0c\r", " " * 5), " "), lambda w: w != "")


def _places(width: int, words: str = "words") -> Column:
    """Start of every shingle in an array of words; one if there are fewer words than its width."""
    return F.when(F.size(words) > 0, F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - (width - 1)))) \
        .otherwise(F.array().cast("array<int>"))


def _shingles(width: int) -> Column:
    return F.transform(_places(width), lambda i: F.array_join(F.slice("words", i, width), " "))


def _hashes(width: int) -> Column:
    """Hash of every shingle, from the words' hashes in the array column ``codes``."""
    return F.transform(_places(width, "codes"), lambda i: F.xxhash64(F.slice("codes", i, width)))


def _coded(text: Column) -> Column:
    return F.transform(_words(text), lambda w: F.xxhash64(w))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.75, width: int = 5) -> DataFrame:
    """Pairs of a document and an item of which it has at least the given share of word shingles.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Returns ``doc_id, item_id, shared, n_shingles, containment``.
    Words are split at white space and lower-cased; an item of fewer than
    ``width`` words is found wherever a document has all of them in a row.
    Null and blank texts and null ids match nothing; repeated rows count once.
    Documents are searched whole, however long.
    """
    spark = docs.sparkSession
    worded = items.where("item_id is not null").select("item_id", _words(F.col("text")).alias("words"),
                                                       _coded(F.col("text")).alias("codes"))
    # Documents also look up runs of fewer words if there are items of that length.
    short = worded.select(F.size("words").alias("n")).where(F.col("n").between(1, width - 1)).distinct().collect()
    widths = [width, *sorted(row.n for row in short)]
    known = stage_table(spark, worded.select("item_id", F.explode(F.arrays_zip(
        F.transform(_places(width), lambda i: F.array_join(F.slice("words", i, width), " ")).alias("shingle"),
        _hashes(width).alias("hash"))).alias("x")).select("item_id", F.col("x.shingle"), F.col("x.hash")).distinct(), "items")
    # Size partitions: powers of two. Every item of one lacks at most the same number of shingles.
    sizes = known.groupBy("item_id").agg(F.count("*").alias("n_shingles"), F.sort_array(F.collect_set("hash")).alias("hashes"))
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    lacking = F.floor(largest * (1 - containment) + 1e-9).cast("int")
    sketches = stage_table(spark, sizes.select(F.explode(F.slice("hashes", 1, lacking + 1)).alias("hash")).distinct(),
                           "sketches")
    texts = docs.where("doc_id is not null").select("doc_id", _coded(F.col("text")).alias("codes"))
    looked_up = texts.select("doc_id", F.explode(F.concat(*map(_hashes, widths))).alias("hash"))
    found = looked_up.join(_small(sketches), "hash", "left_semi").select("doc_id").distinct()
    candidates = stage_table(spark, found, "candidates")
    exact = (docs.join(_small(candidates), "doc_id", "left_semi").select("doc_id", _words(F.col("text")).alias("words"))
             .select("doc_id", F.explode(F.array_distinct(F.concat(*map(_shingles, widths)))).alias("shingle"))
             .join(_small(known.select("item_id", "shingle")), "shingle").distinct()
             .groupBy("doc_id", "item_id").agg(F.count("*").alias("shared")))
    share = F.col("shared") / F.col("n_shingles")
    return (exact.join(_small(sizes.select("item_id", "n_shingles")), "item_id")
            .select("doc_id", "item_id", "shared", "n_shingles", share.alias("containment"))
            .where(share >= containment))


def _small(table: DataFrame) -> DataFrame:
    """The table, marked for broadcast if its rows and bytes allow; a larger one is joined by shuffling."""
    size = F.sum(F.octet_length(F.concat_ws("", *(F.col(name).cast("string") for name in table.columns))))
    rows, held = table.limit(BROADCAST_ROWS + 1).agg(F.count("*"), size).first()
    return F.broadcast(table) if rows <= BROADCAST_ROWS and (held or 0) <= BROADCAST_BYTES else table


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.75, width: int = 5) -> DataFrame:
    """``docs`` without the rows whose text contains an item; rows without a doc_id stay."""
    return docs.join(contained_items(docs, items, containment, width).select("doc_id").distinct(), "doc_id", "left_anti") \
        .select(docs.columns)
