"""Near-equal names against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import product

from conftest import data_dir

from patronage.operators.matching import match_by_name
from patronage.plans import masterdata


def one_edit(a: str, b: str) -> int | None:
    """0 for equal texts, 1 if one insertion, deletion or replacement makes them equal."""
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return None
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if a[at + (len(a) == len(b)):] == b[at + 1:] else None


def test_pairs_equal_a_comparison_of_all(spark):
    rng = random.Random(2)
    names = ["", None, "a", "安和堂药店", "安和药店", "安和堂药房", "安和药房", "𠀀𠀁", "𠀀", "x" * 300, "x" * 301] + [
        "".join(rng.choices("ab安", k=rng.randint(1, 5))) for _ in range(90)]

    def rows(seed: int) -> list[tuple]:
        pick = random.Random(seed)
        return [(i, pick.choice(names), pick.choice(["p", "q", "", None])) for i in range(150)]

    left, right = rows(1), rows(2)
    found = match_by_name(spark.createDataFrame(left, "l long, name string, place string"),
                          spark.createDataFrame(right, "r long, other string, place string"), "name", "other", "place")
    expected = [(a, b, d) for (a, n, p), (b, m, q) in product(left, right)
                if p is not None and p == q and n and m and (d := one_edit(n, m)) is not None]
    assert expected and sorted((r.l, r.r, r.distance) for r in found.collect()) == sorted(expected)


def test_discovered_customers_meet_every_near_master(spark, odd):
    for folder in (data_dir("sf0.1"), odd):
        new = masterdata.customer_discovery_load(spark, folder).collect()
        masters: dict[str, list] = {}
        for r in spark.read.parquet(f"{folder}/customer_info.parquet").collect():
            masters.setdefault(r.provincename, []).append(r)
        expected = [(n.id, m.id, n.customname, m.customname, n.provincename, d)
                    for n in new if n.provincename is not None and n.customname
                    for m in masters.get(n.provincename, []) if m.customname
                    if (d := one_edit(n.customname, m.customname)) is not None]
        found = masterdata.customer_match_candidates(spark, folder).collect()
        assert (expected or folder == odd) and sorted(map(tuple, found)) == sorted(expected)
