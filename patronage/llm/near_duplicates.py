"""Near-duplicate documents: an exact Jaccard join on five-word shingles by partition signatures.

Sets are put into size bands, each four times as wide as the one before. A
band divides the hash domain of shingles into as many partitions as its
largest set has elements. Two sets of sizes up to n whose Jaccard similarity
is at least t differ in at most k = floor(n * (1 - t) / t) elements, so they
agree on all but k of the partitions that they occupy; among the k + 1 rarest
occupied partitions of each there is one on which both agree. Its content is
the shared signature. A set near its band's upper end also signs in the next
band, where its larger partners are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from patronage.llm import shingles
from patronage.llm.setjoin import similar, survey
from patronage.operators.components import connected_components

FIRST_BAND = 64
BAND_GROWTH = 4


def partition_signatures(elements: np.ndarray, sizes: np.ndarray, ranks: np.ndarray,
                         threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a run of sets, and the set that each belongs to."""
    band = np.maximum(0, np.ceil(np.log((sizes + 1) / FIRST_BAND) / np.log(BAND_GROWTH) - 1e-9)).astype(np.int64)
    largest = FIRST_BAND * BAND_GROWTH ** band - 1
    above = np.floor(sizes / threshold + 1e-9) > largest
    out = [_sign(elements, sizes, band, np.ones(len(sizes), bool), ranks, threshold),
           _sign(elements, sizes, band + 1, above, ranks, threshold)]
    return np.concatenate([x[0] for x in out]), np.concatenate([x[1] for x in out])


def _sign(elements: np.ndarray, sizes: np.ndarray, band: np.ndarray, chosen: np.ndarray, ranks: np.ndarray,
          threshold: float) -> tuple[np.ndarray, np.ndarray]:
    elements = elements[np.repeat(chosen, sizes)]
    which = np.flatnonzero(chosen)
    if not len(which):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sizes, band = sizes[chosen], band[chosen]
    # Small sets get so many partitions that each element has one of its own.
    partitions = np.where(band == 0, 1 << 16, FIRST_BAND * BAND_GROWTH ** np.minimum(band, 12)).astype(np.uint64)
    of = np.repeat(np.arange(len(sizes)), sizes)
    place = ((elements >> np.uint64(16)) * partitions[of]) >> np.uint64(32)
    fresh = np.append(True, (of[1:] != of[:-1]) | (place[1:] != place[:-1]))
    starts = np.flatnonzero(fresh)
    of = of[starts]
    content = np.add.reduceat(shingles.mix(elements), starts) + band[of].astype(np.uint64)
    signature = shingles.mix(content)
    rarity = np.minimum.reduceat(ranks[(elements & np.uint64(len(ranks) - 1)).astype(np.int64)], starts)
    key = (of.astype(np.uint64) << np.uint64(48)) | (rarity.astype(np.uint64) << np.uint64(40)) \
        | (signature >> np.uint64(24))
    order = np.argsort(key)
    of = of[order]
    position = np.arange(len(of)) - np.searchsorted(of, of)
    differ = np.floor(sizes * (1 - threshold) / threshold + 1e-9).astype(np.int64)
    keep = position <= differ[of]
    return signature[order[keep]], which[of[keep]]


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``threshold``.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id, n_shingles, component_id``, the
    last being the smallest doc_id reachable over links. Null, empty and
    blank texts have no shingles and stand alone; documents of equal sets are
    linked; rows without a doc_id are left out; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    records, ranks = survey(docs, by_line=False)
    links = similar(docs, records, ranks, partition_signatures, by_line=False, threshold=threshold)
    linked = connected_components(links.select(F.col("doc_id").alias("a"), F.col("other_id").alias("b")))
    classes = (records.where("size > 0").groupBy("print").agg(F.min("doc_id").alias("node"))
               .join(linked, "node", "left").select("print", F.coalesce("component", "node").alias("component")))
    return (records.join(classes, "print", "left")
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))
