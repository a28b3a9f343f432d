"""Removal of lines that repeat or nearly repeat an earlier line anywhere in the collection.

An exact set-similarity join on the lines' five-word shingles. The shingles of
a line are ordered from rare to frequent. If two lines of n and m shingles have
a Jaccard similarity of at least t, the first n - ceil(t * n) + 1 shingles of
the one and the corresponding prefix of the other share one (prefix filter);
their sizes lie within the factor t (length filter), and a shared shingle must
leave enough shingles after it to reach the overlap (positional filter, which
sets where each prefix ends). What remains is verified exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from patronage.llm import shingles
from patronage.llm.setjoin import similar, survey


def prefix_signatures(elements: np.ndarray, sizes: np.ndarray, ranks: np.ndarray,
                      threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The rarest elements of each set, as many as the prefix filter asks for."""
    of = np.repeat(np.arange(len(sizes)), sizes)
    rarity = ranks[(elements & np.uint64(len(ranks) - 1)).astype(np.int64)]
    order = np.lexsort((elements, rarity, of))
    of = of[order]
    position = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # A shingle at this position leaves sizes - position for the overlap, itself included.
    keep = sizes[of] - position >= np.ceil(threshold * sizes - 1e-9)[of]
    return shingles.mix(elements[order[keep]]), of[keep]


def repeated_lines(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Lines (``doc_id``, ``part``: line number from 0) that repeat an earlier one.

    Earlier means a smaller (doc_id, line number); lines are judged on the
    input, whether or not the earlier one is itself removed. Lines of fewer
    than five words repeat only if their whole word sequence does.
    """
    records, ranks = survey(docs, by_line=True)
    links = similar(docs, records, ranks, prefix_signatures, by_line=True, threshold=threshold, earliest=True)
    first = (records.where("size > 0").groupBy("print").agg(F.min(F.struct("doc_id", "part")).alias("at"))
             .join(links.select(F.struct("doc_id", "part").alias("at"), F.lit(True).alias("late")).distinct(), "at", "left"))
    return (records.where("size > 0").join(first, "print")
            .where((F.struct("doc_id", "part") != F.col("at")) | F.col("late"))
            .select("doc_id", "part"))


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """``docs`` with every repeated line taken out of ``text``.

    Keeps all rows and columns and adds ``n_lines`` and ``n_removed``, in place
    of columns of these names. Lines
    end at a line feed. A text whose every line repeats becomes empty; blank
    lines, null texts and rows without a doc_id stay as they are. Of lines
    that are repeated within one document the first stays.
    """
    late = repeated_lines(docs, threshold).groupBy("doc_id").agg(F.collect_set("part").alias("late"))
    # Conditions name the side they mean, so any further column of docs may have the same name.
    gone, lines = late["late"], F.split(docs["text"], "\n", -1)
    kept = F.filter(lines, lambda line, i: ~F.array_contains(gone, i.cast("int")))
    return docs.join(late, docs["doc_id"] == late["doc_id"], "left").select(
        *(F.when(gone.isNull(), docs["text"]).otherwise(F.array_join(kept, "\n")).alias("text")
          if name == "text" else docs[f"`{name}`"] for name in docs.columns if name not in ("n_lines", "n_removed")),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_removed"))
