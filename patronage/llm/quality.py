"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts. A text that compresses better with the good one resembles the good
texts. The difference of the two compressed sizes, divided by the text's size, is
turned into a probability by a logistic curve fitted on labelled texts that
neither dictionary has seen. The shorter a text, the less its difference tells
and the more it is taken for an ordinary one: an empty text scores the share of
good labels.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F

SAMPLE_DOCS = 3000
BLOCK_BYTES = 512
LEVEL = 5
PRIOR_BYTES = 32


class Model(NamedTuple):
    """Dictionary contents, the logistic curve, and the log odds of a good label."""
    good: bytes
    bad: bytes
    slope: float
    offset: float
    odds: float

    def probability(self, differences: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Chance that texts are good."""
        evidence = np.column_stack(_evidence(differences, sizes)) @ (self.slope, self.offset - self.odds)
        return _chance(self.odds + evidence)


def _evidence(differences: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Difference per byte, and the weight of a text, both nearing 0 for short texts."""
    return differences / (sizes + PRIOR_BYTES), sizes / (sizes + PRIOR_BYTES)


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


class Meter:
    """Compares texts with a pair of dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.tools = [zstandard.ZstdCompressor(level=LEVEL, dict_data=self._digest(x), write_content_size=False,
                                               write_checksum=False, write_dict_id=False) for x in (good, bad)]

    @staticmethod
    def _digest(content: bytes) -> zstandard.ZstdCompressionDict:
        data = zstandard.ZstdCompressionDict(content or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        return data

    def __call__(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bytes that the good dictionary saves over the bad one, and the size, of each text.

        Texts are measured in blocks, so that the dictionaries count
        throughout and not only until a text has become its own.
        """
        rows = []
        for text in texts:
            data = (text or "").encode()
            good, bad = (sum(len(tool.compress(data[i:i + BLOCK_BYTES])) for i in range(0, len(data), BLOCK_BYTES))
                         for tool in self.tools)
            rows.append((bad - good, len(data)))
        saved, sizes = np.array(rows, float).reshape(-1, 2).T
        return saved, sizes


def learn_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit a model on at most ``sample_docs`` texts of each label.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); the texts with
    the smallest hash of their id are taken. Every other one goes into the
    dictionaries as a whole, lines that several of them share excepted; the
    rest fit the logistic curve. Without usable labels every text scores 0.5.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    held = {row.quality: row["count"] for row in usable.groupBy("quality").count().collect()}
    odds = float(np.log(held[1] / held[0])) if len(held) == 2 else 0.0
    chosen = [row for q in (0, 1) for row in usable.where(F.col("quality") == q)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).collect()]
    if not chosen:
        return Model(b"", b"", 0.0, 0.0, odds)
    picked = docs.sparkSession.createDataFrame(chosen, "doc_id long, quality int")
    rows = (docs.select("doc_id", "text").where("text <> ''")
            .join(F.broadcast(picked), "doc_id")  # twice sample_docs rows at most
            .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").collect())
    # Lines that several texts share say nothing about quality.
    shared = Counter(line for row in rows for line in set(row.text.split("\n")))
    content = [b"\n".join("\n".join(x for x in row.text.split("\n") if shared[x] == 1).encode()
                          for row in rows[::2] if row.quality == q) for q in (1, 0)]
    saved, sizes = Meter(*content)(row.text for row in rows[1::2])
    y = np.array([row.quality for row in rows[1::2]], float)
    # The sample may hold another share of good texts than all labels; each kind counts by its share.
    shares = np.array([1 - _chance(odds), _chance(odds)])[y.astype(int)] / np.maximum(1, np.bincount(y.astype(int), minlength=2))[y.astype(int)]
    return Model(*content, *_logistic(*_evidence(saved, sizes), y, shares * len(y), odds), odds)


def _logistic(x: np.ndarray, weight: np.ndarray, y: np.ndarray, counts: np.ndarray, odds: float) -> tuple[float, float]:
    """Slope and offset of the logistic curve by Newton steps; ``counts`` says how often each text counts."""
    if len(set(y)) < 2:
        return 0.0, odds
    scale = float(x.std()) or 1.0
    design = np.column_stack([x / scale, weight])
    at = np.zeros(2)
    for _ in range(50):
        p = _chance(odds + design @ at)
        slope = design.T @ (counts * (y - p)) - 1e-3 * at
        curve = (design * (counts * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        at += step / max(1.0, float(np.abs(step).max()))
    return float(at[0] / scale), float(at[1] + odds)


def score_quality(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` (all columns) with a column ``name``, the probability that a text is good; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        meter = Meter(shared.value.good, shared.value.bad)
        for texts in columns:
            yield pd.Series(shared.value.probability(*meter(texts)))

    return docs.withColumn(name, score("text"))
