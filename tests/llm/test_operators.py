"""The text operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from patronage.llm import (byte_bpe, contamination, html_text, language, line_dedup, near_duplicates, nearest, quality,
                           repeats, secret_scan)

SCHEMA = "doc_id long, text string, score double, id string, spans string"


def texts(seed: int = 3) -> list[str | None]:
    """Invented texts with copies, edited copies, shared lines, and odd ones."""
    rng = random.Random(seed)
    words = ["w%d" % i for i in range(400)]
    out: list[str | None] = [None, "", " \n\t", "one", "One two  three", "\n\n", "é" * 40, "aé" * 900, "x" * 5000]
    for _ in range(40):
        lines = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 6))]
        out.append("\n".join(lines))
        for _ in range(rng.randint(0, 3)):
            edited = "\n".join(lines).split(" ")
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            out.append(" ".join(edited))
        out.append(lines[0] + " " + " ".join(rng.choices(words, k=20)))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 % 997, text, 0.5, "x", None) for i, text in enumerate(texts())]
    return spark.createDataFrame([*rows, (None, "no id at all here", 0.5, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def by_id():
    return {i * 3 % 997: text or "" for i, text in enumerate(texts())}


def shingles(text: str) -> frozenset:
    lowered = "".join(c.lower() if c.isascii() else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def alike(a: frozenset, b: frozenset) -> bool:
    return bool(a) and bool(b) and 100 * len(a & b) >= 75 * len(a | b)


def test_near_duplicate_groups_equal_brute_force(docs, by_id):
    sets = {k: shingles(v) for k, v in by_id.items()}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if group[b] < group[a] and alike(sets[a], sets[b]):
                    group[a] = group[b]
        if all(group[group[k]] == group[k] for k in group):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}


def test_repeated_lines_equal_brute_force(docs, by_id):
    lines = {(k, i): shingles(line) for k, v in by_id.items() for i, line in enumerate(v.split("\n"))}
    late = {a for a in lines if any(b < a and alike(lines[a], lines[b]) for b in lines)}
    result = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert len(result) == len(by_id) + 1 and result[None].text == "no id at all here"
    for k, v in by_id.items():
        kept = "\n".join(line for i, line in enumerate(v.split("\n")) if (k, i) not in late)
        assert (result[k].text or "") == kept


def test_lines_of_a_row_given_twice_stay(spark):
    line = "a b c d e f g h i j k l m n o p q r s t"
    rows = [(1, line + "\nother words"), (1, line + "\nother words"), (2, line + " u\nown words")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(table).collect())
    assert found == [*rows[:2], (2, "own words")]


@pytest.mark.parametrize("common", [None, 1, 3])
def test_repeated_bytes_equal_brute_force(docs, by_id, common, monkeypatch):
    if common:
        monkeypatch.setattr(repeats, "SAMPLED_ONE_IN", 1)
        monkeypatch.setattr(repeats, "COMMON_IN_SAMPLE", common)
    data = {k: v.encode() for k, v in by_id.items()}
    first: dict[bytes, int] = {}
    for k in sorted(data):
        for i in range(len(data[k]) - 49):
            first.setdefault(data[k][i:i + 50], k)
    for row in repeats.drop_repeated_bytes(docs).collect():
        text = data[row.doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < row.doc_id:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        assert (row.n_removed, bytes(row.kept)) == (sum(gone), kept)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_stretches_of_a_common_passage_do_not_meet_in_one_task(spark):
    rng = random.Random(8)
    own = lambda: "".join(rng.choices("abcdefghij", k=60))
    passage = own() + own()
    table = spark.createDataFrame([(i, own() + passage + own()) for i in range(20_000)], "doc_id long, text string")
    common = repeats.common_anchors(table, 50)
    rows = table.limit(2000).selectExpr("doc_id", "text", "cast(null as binary) found").toArrow().to_batches()
    packed = [row for batch in repeats._pack(50, 400, common)(iter(rows)) for row in batch.to_pylist()]
    assert packed and all(row["data"] is None for row in packed)
    windows = [len(row["anchors"]) // 8 for row in packed if row["anchors"]]
    assert len(windows) >= 400 and max(windows) < 3 * sum(windows) / 400
    removed = {r.doc_id: r.n_removed for r in repeats.drop_repeated_bytes(table, keep_text=False).collect()}
    assert removed[0] == 0 and all(removed[i] >= 120 for i in range(1, 20_000))


def test_merges_stay_small_however_many_stretches_meet(monkeypatch):
    rng = np.random.default_rng(5)
    pairs, merged = 3000, []
    merge = repeats.bwt.merge
    monkeypatch.setattr(repeats.bwt, "merge", lambda shards, depth: merged.append(sum(len(s.before) for s in shards)) or merge(shards, depth))
    # Two stretches for each anchor: every second pair shares 90 bytes, the others nothing.
    own = rng.integers(97, 123, (2 * pairs, 160)).astype(np.uint8)
    own[1::4, 35:125] = own[::4, 35:125]
    own[1::4, [34, 125]] = 65
    part = (np.repeat(np.arange(pairs).astype(np.uint64), 2), np.arange(2 * pairs), np.zeros(2 * pairs, np.int32),
            np.full(2 * pairs, 160, np.int32), own.ravel(), np.arange(2 * pairs) % repeats.SHARDS)
    found = {(int(doc), int(start)) for found in repeats._compare([part], 50) for doc, start in zip(*found[:2])}
    assert found == {(doc, start) for doc in range(1, 2 * pairs, 4) for start in range(35, 76)}
    assert sum(merged) < 0.6 * own.size and max(merged) < 0.3 * own.size


def test_anchors_far_into_a_long_text():
    rng = np.random.default_rng(6)
    passage = rng.integers(97, 123, 400).astype(np.uint8)
    long = np.append(rng.integers(97, 123, (1 << 24) + 1000).astype(np.uint8), passage)
    alone, at, first, last = repeats.anchors(passage, np.array([0, 400]), 50)
    found = repeats.anchors(long, np.array([0, len(long)]), 50)
    # The windows before the passage may share its first anchor.
    for got, want in zip(found, (alone, *(x + len(long) - 400 for x in (at, first, last)))):
        assert (got[-len(alone) + 1:] == want[1:]).all()


def test_encoding_in_parts_equals_encoding_at_once(by_id):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        codec = byte_bpe.Codec(file.read(), leaf_chars=5)
    for text in [*by_id.values(), "a  b \n\n c'll  \t", "   ", "1 22  333 !!?"]:
        ids = codec.encode(text)
        assert ids == codec.encoder.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (300, 6))
    vectors[50:150] = vectors[50]
    rows = [(i, v.tolist(), i % 50 == 0) for i, v in enumerate(vectors)]
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.top_products(
        spark.createDataFrame([*rows, (None, [1], True), (999, None, True)],
                              "vec_id long, vector array<long>, is_query boolean")).collect()}
    want = {}
    for q in range(0, 300, 50):
        order = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(300) if i != q)[:5]
        want |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(order, 1)}
    assert found == want


def test_containment_equals_brute_force(spark, docs, by_id):
    items = {i: " ".join(v.split()[:14]) for i, v in enumerate(by_id.values()) if len(v.split()) > 14}
    table = spark.createDataFrame([*items.items(), (None, "a"), (5000, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contained_items(docs, table).collect()}
    assert found == {(k, i) for k, v in by_id.items() for i, item in items.items()
                     if len(shingles(v) & shingles(item)) >= 0.75 * len(shingles(item))}


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["tion", "the", "ing", "wh"], "bb": ["sch", "keit", "ung", "ä"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20)), lang)
            for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame([*rows, (98, None, "aa"), (99, "12 !", None)], "doc_id long, text string, lang string")
    from pyspark.sql import functions as F
    found = {r.doc_id: r.lang_pred for r in language.predict_language(table, F.col("doc_id") < 30).collect()}
    assert all(found[i] == lang for i, _, lang in rows) and found[98] == found[99] == "und"


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices(["an", "er", "th", "on", "ing"], k=3)) for _ in range(300)]
    rows = [(i, " ".join(w + ("%%$" if i % 2 else "") for w in rng.choices(words, k=80))) for i in range(200)]
    table = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)] + [(900, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(table, quality.learn_quality(table, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 0) for i in range(120, 200)]) > 0.95
    assert scores[900] == scores[901]


def test_secrets(spark):
    # The credentials are made up for this test.
    text = 'x é PASSWORD = "abc123" token:abc AKIA' + "Q7" * 9 + " and " + "0af1" * 7 + " end"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "plain words only")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans if s.kind != "tagged"]
             for r in secret_scan.scan(rows, secret_scan.train(rows)).collect()}
    assert found == {1: [("assign", 'PASSWORD = "abc123'), ("access", "AKIA" + "Q7" * 9), ("hex", "0af1" * 7)], 2: [], 3: []}


def test_best_tags_equal_full_search():
    rng = np.random.default_rng(5)
    from itertools import product
    for _ in range(40):
        field = secret_scan.Field(None, None, rng.normal(size=(3, 3)))
        score = rng.normal(size=(6, 3)) * 4
        total = lambda tags: sum(score[i, t] for i, t in enumerate(tags)) + sum(field.moves[a, b] for a, b in zip(tags, tags[1:]))
        assert np.isclose(total(secret_scan.decode(field, score)), max(map(total, product(range(3), repeat=6))))


def test_article_text():
    page = """<html><body class="page"><header>Top</header><div id="cookie-notice">We use cookies</div><nav><a href=x>Home</a></nav>
    <article><h1>Title</h1><p>First &amp; long   paragraph with <a href=y>a link</a>.<p>Second<br>one.<script>var t="</p>";</script>
    <aside>Side</aside></article><div class="comments"><p>A comment, much longer than all of the article together, really.</p></div></body>"""
    assert html_text.main_text(page) == "Title First & long paragraph with a link. Second one."
    assert [html_text.main_text(x) for x in (None, "", "<p", "just text")] == ["", "", "", "just text"]


@pytest.mark.parametrize("wrapper", [
    "<div class='content has-sidebar'>%s</div>", "<main class='no-comments'>%s</main>", "<form id=page>%s</form>",
    "<form><div class='content-sidebar'>%s</div></form>", "<div class='comments-open'><main>%s</main></div>"])
def test_article_text_within_a_wrapper_named_like_other_parts(wrapper):
    article = "<h1>Title</h1><p>The first paragraph of the article.</p><p>The second paragraph of it.</p>"
    page = ("<html><body><nav><a href=x>Home</a></nav>" + wrapper % article
            + "<div class='cookie-notice'>We use cookies</div><footer>Imprint</footer></body></html>")
    assert html_text.main_text(page) == "Title The first paragraph of the article. The second paragraph of it."


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for result in (near_duplicates.near_duplicate_groups(none), line_dedup.drop_repeated_lines(none),
                   repeats.drop_repeated_bytes(none), secret_scan.scan(none, secret_scan.train(none)),
                   contamination.contained_items(none, spark.createDataFrame([], "item_id long, text string"))):
        assert result.count() == 0
