"""Stretches of a text that repeat with a period, such as looping boilerplate or stuck generators.

A run is a stretch of words in which words one period apart are equal, at least
two periods long and extended as far as that holds. Words one period apart are
compared on a grid whose step is the period: every run covers a grid point, and
the points of all periods together number about n log n for n words. From each
pair that agrees, the run's two ends are common extensions, read from a
run-length grammar of the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.llm.recompression import common_extension, grammar, mirrored

BATCH_WORDS = 400_000
GRID_PAIRS = 1 << 21


def _grid(starts: np.ndarray, sizes: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at, in bounded blocks: (place, period) for texts at ``starts``."""
    periods = np.where(sizes >= least, sizes // 2, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    # The places that equal the word one period on form a stretch at least this long.
    step = np.maximum(period, least - period)
    counts = (sizes[text] - period - 1) // step + 1
    before = np.append(0, np.cumsum(counts))
    low = 0
    while low < len(text):
        high = max(low + 1, int(np.searchsorted(before, before[low] + GRID_PAIRS, "right")) - 1)
        cut = slice(low, high)
        number = np.arange(before[high] - before[low]) - np.repeat(before[cut] - before[low], counts[cut])
        yield np.repeat(starts[text[cut]], counts[cut]) + number * np.repeat(step[cut], counts[cut]), \
            np.repeat(period[cut], counts[cut])
        low = high


def find_runs(words: np.ndarray, sizes: np.ndarray, least: int = 12) -> np.ndarray:
    """Runs of at least ``least`` words in texts given as one array of word numbers.

    ``sizes`` holds the number of words of each text. Returns columns text,
    start within the text, length and smallest period, in that order of rows.
    """
    # A word that occurs nowhere else stands before, between and after the texts.
    texts = np.arange(len(sizes))
    fences = np.append(0, np.cumsum(sizes) + texts + 1)
    symbols = np.zeros(len(words) + len(fences), np.int64)
    inner = np.ones(len(symbols), bool)
    inner[fences] = False
    symbols[inner] = words
    symbols[fences] = np.arange(len(fences)) + words.max(initial=-1) + 1

    levels = grammar(symbols)
    back = mirrored(levels)
    found = [np.zeros((0, 3), np.int64)]
    for place, period in _grid(fences[:-1] + 1, sizes, least):
        same = symbols[place] == symbols[place + period]
        place, period = place[same], period[same]
        after = common_extension(levels, place, place + period)
        # Read from the right, the word before a place has this number.
        left = len(symbols) - place
        before = common_extension(back, left, left - period)
        length = before + after + period
        run = length >= np.maximum(least, 2 * period)
        found.append(np.stack([place - before, length, period], axis=1)[run])
    runs = np.concatenate(found)
    # A stretch also has the multiples of its period; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(fences, runs[:, 0], "right") - 1
    return np.column_stack([text, runs[:, 0] - fences[text] - 1, runs[:, 1:]])


def _batches(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Words of consecutive texts, about BATCH_WORDS at a time, with the first text's row."""
    first, total, group = 0, 0, []
    for row, text in enumerate(texts):
        words = (text.as_py() or "").encode().split()
        if group and total + len(words) > BATCH_WORDS:
            yield first, group
            first, total, group = row, 0, []
        group.append(words)
        total += len(words)
    if group:
        yield first, group


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Runs of every whole text of ``docs`` (doc_id, text), and the text without their repetitions.

    Words are separated by ASCII white space and compared exactly. Returns
    ``doc_id, n_words, runs, collapsed``: ``runs`` holds (start, length, period)
    in words, counted from 0, by start and then period; ``collapsed`` joins by
    one space the words that no run contains after its first period. A null or
    empty text has no words and no runs. Every row is judged by itself, so
    repeated rows give repeated results; other columns are ignored. One text
    must fit into a task's memory, at about 200 bytes a word.
    """
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in _batches(batch.column(1)):
                sizes = np.array([len(words) for words in group])
                flat = pa.array([word for words in group for word in words], pa.binary())
                runs = find_runs(flat.dictionary_encode().indices.to_numpy(), sizes, least)
                cuts = np.searchsorted(runs[:, 0], np.arange(len(group) + 1))
                rows = []
                for words, low, high in zip(group, cuts[:-1], cuts[1:]):
                    own = runs[low:high, 1:]
                    if len(own):
                        cover = np.zeros(len(words) + 1, np.int64)
                        np.add.at(cover, own[:, 0] + own[:, 2], 1)
                        np.add.at(cover, own[:, 0] + own[:, 1], -1)
                        words = compress(words, (np.cumsum(cover[:-1]) == 0).tolist())
                    rows.append(b" ".join(words).decode())
                listed = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(run_type))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(group)), pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), listed), pa.array(rows, pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        read, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
