"""Branches of reply trees against a walk from every last reply, and round trips of the chat template."""

from __future__ import annotations

import random

from hypothesis import given, strategies as st

from patronage.llm import chat_template, jobs, reply_trees

SCHEMA = "tree_id long, message_id long, parent_id long, score double, role string, text string, position int"


def forest(seed: int) -> list[tuple]:
    """Made-up reply trees with unknown parents, missing scores and a circle of replies."""
    rng = random.Random(seed)
    rows = []
    for tree in range(12):
        for message in range(rng.randint(1, 40)):
            parent = None if message == 0 else rng.choice([message - 1, rng.randrange(message), 1000])
            score = rng.choice([None, float("nan"), 0.0, 1.0, 2.0])
            rows.append((tree, message, parent, score, rng.choice(["user", None]), f"t{tree}.{message}", 0))
    rows += [(50, 1, 2, 1.0, "user", "a", 0), (50, 2, 1, 1.0, "user", "b", 0), (50, 3, 2, 1.0, "user", "c", 0),
             (51, 1, 1, 1.0, "user", "answers itself", 0), (None, 1, None, 1.0, "user", "no tree", 0),
             (52, None, None, 1.0, "user", "no id", 0)]
    return rows


def walked(rows: list[tuple], best: int | None) -> list[tuple]:
    trees: dict[int, dict[int, tuple]] = {}
    for tree, message, parent, score, *_ in rows:
        if tree is not None and message is not None:
            trees.setdefault(tree, {})[message] = (parent, score if score == score and score else 0.0)
    out = []
    for tree, nodes in trees.items():
        answered = {parent for message, (parent, _) in nodes.items() if parent != message}
        branches = []
        for leaf in nodes.keys() - answered:
            path = [leaf]
            while (up := nodes[path[-1]][0]) in nodes and up != path[-1] and len(path) <= len(nodes):
                path.append(up)
            if len(path) <= len(nodes):
                branches.append((-sum(nodes[x][1] for x in path) / len(path), leaf, path[::-1]))
        for rank, (_, leaf, path) in enumerate(sorted(branches)[:best], 1):
            out += [(tree, leaf, rank, i, message) for i, message in enumerate(path)]
    return sorted(out)


def test_branches_equal_a_walk_from_every_leaf(spark):
    rows = forest(4)
    messages = spark.createDataFrame(rows, SCHEMA)
    for best in (1, 3, None):
        assert sorted(tuple(row) for row in reply_trees.best_branches(messages, best).collect()) == walked(rows, best)
    assert reply_trees.branch_turns(messages.limit(0)).count() == 0


def test_turns_come_from_the_root_on_with_repeated_rows_side_by_side(spark):
    rows = [(1, 10, None, 0.0, "user", "hi", 0), (1, 11, 10, 1.0, "assistant", None, 0), (1, 11, 10, 1.0, "assistant", None, 0),
            (1, 12, 10, 0.5, None, "worse", 0)]
    turns = reply_trees.branch_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.branch_id, r.rank, [tuple(t) for t in r.turns]) for r in turns] == \
        [(11, 1, [("user", "hi"), ("assistant", ""), ("assistant", "")])]


# Made-up texts full of template marks.
marked = st.lists(st.sampled_from(["<", "\\", "/", "turn", " user>", "</turn>\n", "<turn assistant>", "é"])).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "a>b\n"]), marked)))
def test_formatted_turns_read_back_as_they_were(turns):
    text, spans = chat_template.write_turns(turns)
    assert chat_template.read_turns(text) == turns
    assert chat_template.read_spans(text, spans) == "".join(said for role, said in turns if role == "assistant")


def test_report_counts_every_turn_once(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b</turn>"), (1, 3, "assistant", None), (2, None, None, "x")]
    found = {r.conv_id: r for r in jobs.conversation_report(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns, found[2].loss_chars) == (3, 8, 1, 0)
