"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import random

import numpy as np

from patronage.llm.periodic_runs import find_runs, periodic_runs


def every_run(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(least, 2 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng: random.Random) -> list[int]:
    """Made-up words, some of which repeat with a period from somewhere on."""
    size, kinds = rng.choice([0, 1, 5, 12, 40, 130]), rng.choice([1, 2, 3, 20])
    words = [rng.randrange(kinds) for _ in range(size)]
    if size and rng.random() < 0.6:
        start = rng.randrange(size)
        period = rng.randint(1, max(1, (size - start) // 2))
        words = [words[i if i < start else start + (i - start) % period] for i in range(size)]
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(1)
    for least in (2, 5, 12):
        for _ in range(80):
            texts = [looping(rng) for _ in range(rng.randint(0, 6))]
            flat = np.array([word for words in texts for word in words], np.int64)
            found = find_runs(flat, np.array([len(words) for words in texts], np.int64), least)
            assert found.tolist() == [[i, *run] for i, words in enumerate(texts) for run in every_run(words, least)]


def test_texts_lose_what_repeats(spark):
    rows = [(1, "a " + "x y z " * 6 + "end", 1), (1, "a " + "x y z " * 6 + "end", 1), (2, None, 2), (3, "", 3),
            (4, " \n\t ", 4), (5, "wörter x " * 12, 5), (6, "the " * 30_000, 6), (7, "one  two\nthree", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted(tuple(row) for row in periodic_runs(docs).collect())
    assert found[0] == found[1] == (1, 20, [(1, 18, 3)], "a x y z end")
    assert found[2:] == [(2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (5, 12, [(0, 12, 1)], "wörter x"),
                         (6, 30_000, [(0, 30_000, 1)], "the"), (7, 3, [], "one two three")]
    assert periodic_runs(docs.limit(0)).count() == 0
