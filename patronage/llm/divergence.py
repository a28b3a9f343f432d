"""How far the sources of a language differ in their words.

Two passes over the texts. The first counts in how many documents of a
language each term occurs and keeps the frequent ones. These get minimal
perfect hashes in shards of bounded size, which are broadcast; the second pass
looks the words up and counts them in dense arrays, one per source. Shards are
then compared one by one, and their sums added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from patronage.llm.perfect_hash import Shard, TermSlots, build_shard, term_hash
from patronage.session import stage_table

# Letters only: A-Z become a-z, bytes of other alphabets stay, all else separates.
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
PIECE_BYTES = 1 << 23
SHARD_CELLS = 1 << 18
BROADCAST_BYTES = 1 << 26
TASK_CELLS = 1 << 24
BROADCAST_SOURCES = 100_000
SCALE_STEPS = (1000, 1000, 1000)


def _terms(batch: pa.RecordBatch, keys: int) -> Iterator[tuple[tuple, np.ndarray, np.ndarray, pa.Array]]:
    """Terms of the texts, in bounded pieces that share their first column.

    Yields the rows' other columns, the number of terms of each row, the terms
    as numbers, and the distinct terms that the numbers stand for.
    """
    columns = [batch.column(i).to_pylist() for i in range(keys)]
    groups: dict[str, tuple[list, list, list]] = {}
    for row, text in enumerate(batch.column(keys)):
        rows, sizes, words = groups.setdefault(columns[0][row], ([], [], []))
        found = (text.as_py() or "").encode().translate(_LETTERS).split()
        rows.append(tuple(column[row] for column in columns))
        sizes.append(len(found))
        words += found
        if len(words) * 6 > PIECE_BYTES:
            yield rows, np.array(sizes), *_encoded(words)
            del groups[columns[0][row]]
    for rows, sizes, words in groups.values():
        yield rows, np.array(sizes), *_encoded(words)


def _encoded(words: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    encoded = pa.array(words, pa.binary()).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, sizes, codes, terms in _terms(batch, 1):
            if len(terms):
                once = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(terms) + codes)
                yield pa.RecordBatch.from_arrays([
                    pa.array([rows[0][0]] * len(terms), pa.string()), terms.cast(pa.string()), pa.array(term_hash(terms)),
                    pa.array(np.bincount(once % len(terms), minlength=len(terms)))], names=["lang", "term", "hash", "docs"])


def _build(table: pa.Table) -> pa.Table:
    terms = table["term"].combine_chunks().cast(pa.binary()).to_pylist()
    shard = build_shard(terms, table["hash"].to_numpy())
    return pa.table({"lang": table["lang"][:1], "shard": table["shard"][:1], "shards": table["shards"][:1],
                     "sizes": pa.array([shard.sizes], pa.list_(pa.int32())), "bits": pa.array([shard.bits]),
                     "terms": pa.array([shard.terms])})


def _recount(docs: DataFrame, tables: DataFrame) -> DataFrame:
    """Counts of the terms of ``tables`` per source, as rows of slots and counts per shard."""
    slots: dict[str, tuple[int, dict[int, Shard]]] = {}
    for row in tables.toLocalIterator():
        slots.setdefault(row.lang, (row.shards, {}))[1][row.shard] = Shard(row.sizes, bytes(row.bits), bytes(row.terms))
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = {lang: TermSlots(*found) for lang, found in shared.value.items()}
        dense: dict[tuple[str, str], np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in dense.items():
                table = lookup[lang]
                used = np.flatnonzero(counts)
                cuts = np.searchsorted(used, table.bases)
                rows = [(lang, shard, source, table.bases[i + 1] - table.bases[i], (own - table.bases[i]).astype(np.int32).tobytes(),
                         counts[own].tobytes())
                        for i, shard in enumerate(table.shards) if len(own := used[cuts[i]:cuts[i + 1]])]
                if rows:
                    kinds = [pa.string(), pa.int32(), pa.string(), pa.int32(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                                     names=["lang", "shard", "source", "width", "slots", "counts"])
            dense.clear()

        for batch in batches:
            for rows, sizes, codes, terms in _terms(batch, 2):
                if rows[0][0] not in lookup or not len(terms):
                    continue
                table = lookup[rows[0][0]]
                slot = table.find(terms)[codes]
                sources, of = np.unique([source for _, source in rows], return_inverse=True)
                of = np.repeat(of, sizes)
                of, slot = of[slot >= 0], slot[slot >= 0]
                order = np.argsort(of, kind="stable")
                for source, own in zip(sources, np.split(slot[order], np.searchsorted(of[order], np.arange(1, len(sources))))):
                    key = rows[0][0], str(source)
                    if key not in dense:
                        if sum(map(len, dense.values())) + len(table.terms) > TASK_CELLS:
                            yield from flush()
                        dense[key] = np.zeros(len(table.terms), np.int64)
                    np.add.at(dense[key], own, 1)
        yield from flush()

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, shard int, source string, width int, slots binary, counts binary")


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One dense row per language, shard and source, from rows sorted by these."""
    key, total = None, np.zeros(0, np.int64)

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]], pa.int32()), pa.array([key[2]]),
                                           pa.array([total.tobytes()]), pa.array([int(total.sum())])],
                                          names=["lang", "shard", "source", "counts", "total"])
    for batch in batches:
        for *own, width, slots, counts in zip(*(column.to_pylist() for column in batch.columns)):
            if own != key:
                if key:
                    yield row()
                key, total = own, np.zeros(width, np.int64)
            total[np.frombuffer(slots, np.int32)] += np.frombuffer(counts, np.int64)
    if key:
        yield row()


def _shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (counts + 1) / total), digit group by digit group so that nothing overflows."""
    share, rest = np.divmod(counts + 1, total)
    for step in SCALE_STEPS:
        more, rest = np.divmod(rest * step, total)
        share = share * step + more
    return share + 1


def _compare(top: int):
    def compare(counted: pa.Table, about: pa.Table) -> pa.Table:
        """Partial sums of all pairs of sources, and each source's highest terms, within one shard."""
        row = about.to_pylist()[0]
        terms = np.array(row["terms"].split(), object)
        sources = {group["source"]: i for i, group in enumerate(row["groups"])}
        names = np.array(list(sources), object)
        counts = np.zeros((len(sources), len(terms)), np.int64)
        for source, own in zip(counted["source"].to_pylist(), counted["counts"].to_pylist()):
            counts[sources[source]] = np.frombuffer(own, np.int64)
        totals = np.array([group["total"] for group in row["groups"]], np.int64)
        shares = _shares(counts, totals[:, None] + row["kept"])
        out = []
        for i, other in enumerate(shares):
            value = ((shares - other) ** 2 // other).sum(axis=1)
            out += [(names[j], "pair", names[i], int(value[j])) for j in range(len(names)) if i != j]
        whole = _shares(counts.sum(axis=0), totals.sum() + row["kept"])
        place = np.empty(len(terms), np.int64)
        place[np.argsort(terms)] = np.arange(len(terms))
        for name, own, share in zip(names, counts, shares):
            over = np.flatnonzero((own > 0) & (share > whole))
            value = (share[over] - whole[over]) ** 2 // whole[over]
            best = np.lexsort((place[over], -value))[:top]
            out += [(name, "term", terms[over[b]].decode(), int(value[b])) for b in best]
        columns = [pa.array(x, kind) for x, kind in zip(zip(*out), (pa.string(), pa.string(), pa.string(), pa.int64()))] \
            if out else [pa.array([], kind) for kind in (pa.string(), pa.string(), pa.string(), pa.int64())]
        return pa.table([pa.array([row["lang"]] * len(out), pa.string()), *columns],
                        names=["lang", "source", "part", "item", "value"])
    return compare


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    ``docs`` has ``text, lang, source``; nulls count as ''. Terms are runs of
    letters (A-Z lower-cased) and characters beyond ASCII; those in at least
    ``least_docs`` documents of a language are kept. A term's share in a source
    is 1 + floor(10^9 (count + 1) / (n + v)), with n occurrences of kept terms
    and v kept terms; p and q differ by floor((p - q)^2 / q).

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has every
    other source of the language and the sum over all kept terms (0 without
    any). Part ``term`` has up to ``top`` terms that are more frequent in the
    source than in the language, and their value against it. Ranks go by
    falling value, then by item. Repeated rows count as often as they occur;
    an empty table gives no rows.

    The broadcast tables hold at most about BROADCAST_BYTES of terms; more
    terms are counted in several passes over the texts.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("lang", "source", "text")))
    groups = stage_table(spark, docs.select("lang", "source").distinct(), "sources")
    frequent = stage_table(spark, docs.select("lang", "text").mapInArrow(
        _document_counts, "lang string, term string, hash long, docs long").groupBy("lang", "term", "hash")
        .agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs"), "terms")

    # The matrix of a shard, sources by terms, has about SHARD_CELLS cells.
    kept = frequent.groupBy("lang").agg(F.count("*").alias("kept")).join(
        groups.groupBy("lang").agg(F.count("*").alias("sources")), "lang").select(
        "lang", "kept", F.ceil(F.col("kept") * F.col("sources") / SHARD_CELLS).cast("int").alias("shards"))
    # Few sources mean few languages: tables of these are sent along, so that no language's terms meet in one task.
    sent = F.broadcast if groups.count() <= BROADCAST_SOURCES else lambda table: table
    tables = stage_table(spark, frequent.join(sent(kept), "lang").withColumn("shard", (F.col("hash") % F.col("shards")).cast("int"))
                         .groupBy("lang", "shard").applyInArrow(
        _build, "lang string, shard int, shards int, sizes array<int>, bits binary, terms binary"), "hashes")
    size = tables.agg(F.sum(F.length("terms") + F.length("bits"))).first()[0] or 0
    passes = -(-size // BROADCAST_BYTES)
    found = None
    for number in range(passes):
        part = _recount(docs, tables.where(F.col("shard") % passes == number))
        found = part if found is None else found.unionByName(part)

    zero = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    values = zero
    if found is not None:
        counts = stage_table(spark, found.repartition("lang", "shard").sortWithinPartitions("lang", "shard", "source").mapInArrow(
            _add_up, "lang string, shard int, source string, counts binary, total long"), "counts")
        totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("total").alias("total")), ["lang", "source"], "left")
        listed = F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))
        about = tables.select("lang", "shard", "terms").join(
            sent(kept.select("lang", "kept").join(totals.groupBy("lang").agg(listed.alias("groups")), "lang")), "lang")
        values = zero.unionByName(counts.groupBy("lang", "shard").cogroup(about.groupBy("lang", "shard")).applyInArrow(
            _compare(top), "lang string, source string, part string, item string, value long"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top)))
