"""Groups of near-equal names against links between all pairs."""

from __future__ import annotations

import random

from test_matching import one_edit

from patronage.operators.matching import near_name_groups, near_name_links


def expected_groups(rows: list[tuple]) -> set[tuple]:
    group = {key: key for key, _, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, name, place in rows:
            for b, other, there in rows:
                if name and other and place and place == there and group[b] < group[a] and one_edit(name, other) is not None:
                    group[a], changed = group[b], True
    sizes = list(group.values())
    return {(key, group[key], sizes.count(group[key])) for key in group if sizes.count(group[key]) > 1}


def test_groups_equal_links_between_all_pairs(spark):
    rng = random.Random(4)
    names = [None, "", "安和药店", "安和堂药店", "安和堂药房", "𠀀𠀁", "𠀀", "x" * 300, "x" * 301] + [
        "".join(rng.choices("abcd安", k=rng.randint(3, 7))) for _ in range(60)]
    rows = [(i * 7 % 211, rng.choice(names), rng.choice(["p", "q", "", None])) for i in range(200)]
    found = near_name_groups(spark.createDataFrame(rows, "id long, name string, place string"), "id", "name", "place")
    expected = expected_groups(rows)
    assert len(expected) > 20 and {(r.id, r.group_id, r.members) for r in found.collect()} == expected


def test_a_chain_is_one_group_and_an_empty_table_has_none(spark):
    schema = "id long, name string, place string"
    chain = [(i, "x" * (40 - i), "p") for i in range(30)]
    found = near_name_groups(spark.createDataFrame(chain, schema), "id", "name", "place").collect()
    assert {(r.id, r.group_id, r.members) for r in found} == {(i, 0, 30) for i in range(30)}
    assert near_name_groups(spark.createDataFrame([], schema), "id", "name", "place").count() == 0


def test_names_near_very_many_others_have_few_links(spark):
    letters = "abcdefghijklmnopqrst"
    rows = [(i, f"{a}{b}店", "p") for i, (a, b) in enumerate((a, b) for a in letters for b in letters)]
    links = near_name_links(spark.createDataFrame(rows, "node long, name string, within string"))
    # Each of the 400 names has 38 neighbours, so all pairs would be 7,600 links.
    assert links.count() == 2 * 20 * 19
    found = near_name_groups(spark.createDataFrame(rows, "id long, name string, place string"), "id", "name", "place")
    assert {(r.group_id, r.members) for r in found.collect()} == {(0, 400)}
