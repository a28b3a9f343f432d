"""Divergence of sources against exact sums over plain counters, and the perfect hash behind it."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from patronage.llm import divergence, perfect_hash

LETTERS = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_documents(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["Wort", "wört", "the", "of", "a1b", "x-y", "日本", "É", "é"] + ["w" + chr(97 + i) * (i % 4 + 1) for i in range(26)]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None]),
             " ".join(words[min(int(rng.paretovariate(0.7)), len(words)) - 1] for _ in range(rng.randint(0, 30)))) for _ in range(60)]
    return [*rows, rows[0], rows[0], ("fr", "s1", None), ("fr", "s2", "seul"), ("fr", "", ""), ("it", "s1", "uno")]


def expected(rows: list[tuple], top: int) -> list[tuple]:
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        found = LETTERS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        counts[lang, source].update(found)
        docs[lang].update(set(found))
        sources[lang].add(source)
    out = []
    for lang in sources:
        kept = [term for term, n in docs[lang].items() if n >= 3]

        def shares(counter: Counter) -> dict[str, int]:
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (counter[t] + 1) // total for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources[lang]}
        whole = shares(sum((counts[lang, s] for s in sources[lang]), Counter()))
        for s, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_divergence_equals_exact_sums(spark, monkeypatch, small):
    if small:  # Several shards, several passes over the texts, and tasks that empty their counters early.
        for name, value in {"SHARD_CELLS": 16, "BROADCAST_BYTES": 60, "TASK_CELLS": 20, "PIECE_BYTES": 300}.items():
            monkeypatch.setattr(divergence, name, value)
    rows = made_up_documents(5)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, value int").repartition(3)
    for top in (200, 2):
        assert sorted(tuple(row) for row in divergence.source_divergence(docs, top=top).collect()) == expected(rows, top)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(docs).count() == 0


def test_every_term_has_its_own_slot_and_strangers_have_none(monkeypatch):
    terms = pa.array([b"t%d" % i for i in range(3000)], pa.binary())
    for levels in (40, 2):  # With two levels many terms stay unsettled and are found by name.
        monkeypatch.setattr(perfect_hash, "LEVELS", levels)
        hashes = perfect_hash.term_hash(terms)
        shards = {s: perfect_hash.build_shard([t.as_py() for t in terms.filter(pa.array(hashes % 5 == s))], hashes[hashes % 5 == s])
                  for s in range(5)}
        slots = perfect_hash.TermSlots(5, shards).find(terms)
        assert np.array_equal(np.sort(slots), np.arange(3000))
        assert (perfect_hash.TermSlots(5, shards).find(pa.array([b"x%d" % i for i in range(3000)], pa.binary())) == -1).all()
        some = perfect_hash.TermSlots(5, {3: shards[3]}).find(terms)
        assert np.array_equal(some >= 0, hashes % 5 == 3)
