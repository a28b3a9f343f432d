"""Cases in which text, short items or clashing columns are easily lost."""

from __future__ import annotations

import random

import pytest

from patronage.llm import contamination, html_text, line_dedup

FIRST = "The first paragraph of the article has enough words to count."
SECOND = "The second paragraph of it goes on for about as long."


@pytest.mark.parametrize("body", [
    '<article><p class="a"">%s</p><p>%s</p></article>',
    "<article><p title=''x'>%s</p><p data-x=a=\"b>%s</p></article>",
    "<article><div class='search-algorithms'><p>%s</p></div><div id='menu-planning'><p>%s</p></div></article>",
    "<article><p>%s</p><section class='social-history'><p>%s</p></section></article>",
    "<main><article><p>%s</p></article><article><p>%s</p></article></main>",
    "<main><header><h1>%s</h1></header><div><p>%s</p><p></p></div></main>"])
def test_the_whole_article_stays(body):
    around = ("<html><body><header>Site</header><nav><a href=x>Home</a></nav>{}<div class='site-footer'>Imprint</div>"
              "<div class='comment-list'><p>A reader's remark</p></div></body></html>")
    assert html_text.main_text(around.format(body % (FIRST, SECOND))) == f"{FIRST} {SECOND}"


def test_items_of_few_words_are_found_inside_documents(spark):
    docs = spark.createDataFrame([(1, "I bought Forty  two apples in the town today"), (2, "forty two pears"), (3, "forty two apples"),
                                  (4, "w " * 50_000 + "forty two apples"), (1, "I bought forty two apples"), (5, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "forty two apples"), (8, "pears"), (9, "in the town today or tomorrow"), (10, "")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.containment) for r in contamination.contained_items(docs, items).collect()}
    assert found == {(1, 7, 1.0), (3, 7, 1.0), (4, 7, 1.0), (2, 8, 1.0)}


def test_line_dedup_with_columns_of_its_own_names(spark):
    line = "one two three four five six"
    rows = [(1, line, "a", "b", "c", "d", "e"), (2, f"{line}\nown words here", "a", "b", "c", "d", "e")]
    table = spark.createDataFrame(rows, "doc_id long, text string, _id string, _late string, late string, n_removed string, part string")
    found = line_dedup.drop_repeated_lines(table)
    assert found.columns == ["doc_id", "text", "_id", "_late", "late", "part", "n_lines", "n_removed"]
    assert sorted((r.doc_id, r.text, r.late, r.n_removed) for r in found.collect()) == [
        (1, line, "c", 0), (2, "own words here", "c", 1)]


def test_languages_in_other_scripts(spark):
    from pyspark.sql import functions as F

    from patronage.llm import language
    rng = random.Random(3)
    # Invented words from letters outside a-z; each language has its own trigrams over the same letters.
    parts = {"xa": ["при", "вет", "мор"], "xb": ["ирп", "тев", "ром"], "xc": ["かな", "文字"], "xd": ["なか", "字文"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(12)), lang)
            for i in range(80) for lang in [list(parts)[i % 4]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.predict_language(table, F.col("doc_id") < 40).collect()}
    assert found == {i: lang for i, _, lang in rows}
    none = table.limit(0)
    assert language.predict_language(none, F.lit(True)).count() == 0
    assert {r.lang_pred for r in language.predict_language(table, F.lit(False)).collect()} == {"und"}


def test_planted_secrets_that_no_pattern_covers(spark):
    # All credentials and names here are made up for this test.
    from patronage.llm import secret_scan
    rng = random.Random(8)
    signs = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    plain = ["the", "server", "starts", "when", "a", "user", "logs", "in", "and", "reads", "config", "files", "from", "disk"]

    def prose(n: int) -> str:
        return " ".join(rng.choices(plain, k=n))

    def value(n: int) -> str:
        return "".join(rng.choices(signs, k=n)) + "7"

    learned = [(i, f'{prose(30)}\n{rng.choice(["password", "token", "api_key", "secret"])} = "{value(14)}"\n{prose(30)}') for i in range(60)]
    learned += [(100 + i, prose(80)) for i in range(60)]
    planted = {1000 + i: value((8, 12, 30)[i % 3]) for i in range(60)}
    scanned = [(i, f'{prose(20)}\npwd: "{secret}"\n{prose(20)}') for i, secret in planted.items()]
    scanned += [(2000 + i, prose(60)) for i in range(60)]
    schema = "doc_id long, text string"
    field = secret_scan.train(spark.createDataFrame(learned, schema))
    found = {r.doc_id: r.spans for r in secret_scan.scan(spark.createDataFrame(scanned, schema), field).collect()}
    texts = dict(scanned)
    hits = [any(secret in texts[i][s.start:s.end] for s in found[i]) for i, secret in planted.items()]
    assert sum(hits) >= 54 and not any(found[i] for i in found if i >= 2000)


def test_quality_of_empty_texts_and_without_labels(spark):
    from patronage.llm import quality
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["ordinary", "words", "of", "text", "#%&"[i % 2:]], k=60))) for i in range(80)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(80)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()}
    assert scores[900] == scores[901] == pytest.approx(0.75)
    model = quality.learn_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, model).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_secret_shapes_and_training_order(spark):
    """Shapes count characters, not bytes; the order in which rows arrive and repeated, null or empty ones change nothing."""
    import numpy as np

    from patronage.llm import secret_scan

    rng = random.Random(4)
    for _ in range(2000):
        token = "".join(rng.choice("azAZ09+/_.-~#?é漢😀") for _ in range(rng.randint(1, 50)))
        shape = secret_scan._shape(token)
        digits, upper, lower = (sum(a <= c <= b for c in token) for a, b in ("09", "AZ", "az"))
        assert shape >> 6 == sum(len(token) >= n for n in (4, 8, 12, 16, 20, 28, 40))
        assert (shape >> 4) % 4 == (digits > 0) * (1 + (digits * 8 > len(token)) + (digits * 4 > 3 * len(token)))
        assert (shape >> 2) % 4 == 2 * (upper > 1) + (lower > 0)
        assert (shape % 4 == 0) == (digits + upper + lower == len(token))
    # Made-up credentials.
    rows = [(i, f"some words before\nToken: {rng.getrandbits(80):x}\nand after") for i in range(30)] + [(31, None), (32, ""), (None, "token: abcdef")]
    rows += rows[:3]
    one, other = (secret_scan.train(spark.createDataFrame(x, "doc_id long, text string")) for x in (rows, rows[::-1]))
    assert all(np.array_equal(a, b) for a, b in zip(one, other))
