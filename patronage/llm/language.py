"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram binds (by
multiplication) the vectors of its letters, permuted once more for each place,
so that order counts. A text's vector bundles (adds) its trigram vectors, a
language's prototype those of all its texts; texts go to the language whose
prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from patronage.llm.shingles import mix

DIMENSIONS = 512
UNKNOWN = "und"
_WORDS = np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether a code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letter_bits(points: np.ndarray) -> np.ndarray:
    """Random vector of each code point as bits (1 for -1); 0 stands for a gap between words."""
    return mix(mix(points.astype(np.uint64) + np.uint64(1))[:, None] ^ _WORDS)


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter trigrams of a text as rows of code points, and how often each occurs.

    Runs of other characters count as one gap. Empty without letters.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    points = np.where(_letters()[points], points, 0).astype(np.uint64)
    if not points.any():
        return np.zeros((0, 3), np.uint64), np.zeros(0, np.int64)
    points = np.concatenate([[0], points, [0]]).astype(np.uint64)
    points = points[np.append(True, (points[1:] > 0) | (points[:-1] > 0))]
    low, high = np.uint64(21), np.uint64(42)
    grams, counts = np.unique((points[:-2] << high) | (points[1:-1] << low) | points[2:], return_counts=True)
    mask = np.uint64((1 << 21) - 1)
    return np.column_stack([grams >> high, (grams >> low) & mask, grams & mask]), counts


def _bundle(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the trigrams' vectors. Vectors of +1 and -1 are multiplied by the exclusive or of their bits."""
    total = np.zeros(DIMENSIONS, np.float32)
    for low in range(0, len(grams), 4096):
        points, place = np.unique(grams[low:low + 4096], return_inverse=True)
        letter, place = _letter_bits(points), place.reshape(-1, 3)
        bound = np.roll(letter, 2, axis=1)[place[:, 0]] ^ np.roll(letter, 1, axis=1)[place[:, 1]] ^ letter[place[:, 2]]
        count = counts[low:low + 4096].astype(np.float32)
        total += count.sum() - 2 * (count @ np.unpackbits(bound.view(np.uint8), axis=1).astype(np.float32))
    return total


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototype of every language in ``docs`` (text, lang), from all its texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                sums[lang] = sums.get(lang, np.zeros(DIMENSIONS)) + _bundle(*_trigrams(text.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))],
                                         names=["lang", "total"])

    rows = (docs.select("text", "lang").where("text is not null and lang is not null")
            .mapInArrow(run, "lang string, total array<double>")
            .select("lang", F.posexplode("total").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("total")).collect())
    vectors = {row.lang: np.array([x.value for x in row.total]) for row in rows}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(vectors.items()) if v.any()}


def predict_language(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Predicted language of every text of ``docs`` (doc_id, text, lang).

    Learns from the rows where ``learn_from`` holds. Returns ``doc_id,
    lang_pred, score``, the score being the cosine, at least 0. Texts that
    are null or have no letter get ``und`` and 0, as does every text if there
    is nothing to learn from.
    """
    prototypes = learn_prototypes(docs.where(learn_from))
    names = list(prototypes)
    matrix = np.array([prototypes[x] for x in names]).reshape(len(names), DIMENSIONS).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1):
                grams, counts = _trigrams(text.as_py() or "")
                lang, score = UNKNOWN, 0.0
                if len(grams) and names:
                    vector = _bundle(grams, counts)
                    cosines = matrix @ vector / max(float(np.linalg.norm(vector)), 1e-9)
                    best = int(cosines.argmax())
                    lang, score = names[best], min(1.0, max(0.0, float(cosines[best])))
                langs.append(lang)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
