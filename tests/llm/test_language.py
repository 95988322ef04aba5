"""Language identification on invented languages of few syllables."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import language
from tidemark.llm.blocks import text_blocks

SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "unt", "er"], "cc": ["ла", "но", "ми"], "dd": ["天", "地", "人"]}


def made_up_text(draw, lang):
    words = ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 6))) for _ in range(12)]
    return ("" if lang == "dd" else " ").join(words).capitalize()


def test_held_out_accuracy_and_odd_rows(spark):
    draw = random.Random(0)
    rows = [(i, made_up_text(draw, lang), lang, "clash") for i, lang in enumerate(draw.choices("aa bb cc dd".split(), [6, 2, 1, 1], k=800))]
    odd = [(801, None, "aa", ""), (802, "", "aa", ""), (803, "12 !?", "bb", ""), (804, "kalomi", None, ""), (805, "́", "cc", ""), (None, "ЛАНО " * 300_000, None, "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, language string").repartition(3)
    model = language.train(docs.filter("doc_id % 4 <> 2"))
    found = language.predict(docs, model)
    assert found.columns == docs.columns
    found = {r.doc_id: r for r in found.collect()}
    held_out = [r for r in found.values() if r.doc_id is not None and r.doc_id < 800 and r.doc_id % 4 == 2]
    assert np.mean([r.language.lang == r.lang for r in held_out]) > 0.98
    assert {tuple(found[i].language) for i in (801, 802, 803, 805)} == {("und", 0.0)}
    assert found[804].language.lang == "aa" and found[None].language.lang == "cc"
    assert all(0 <= r.language.score <= 1 for r in found.values())


def test_known_words_come_before_characters(spark):
    # "gift" is a word of both; "igig" only ends words of the second.
    docs = spark.createDataFrame([(1, "gift " * 9 + "box", "en"), (2, "gift giftig igig", "de")], "doc_id long, text string, lang string")
    model = language.train(docs)
    texts = spark.createDataFrame([(1, "Gift"), (2, "tigig"), (3, "xob")], "doc_id long, text string")
    assert {r.doc_id: r.language.lang for r in language.predict(texts, model).collect()} == {1: "en", 2: "de", 3: "en"}


def test_scores_equal_a_plain_sum(spark):
    docs = spark.createDataFrame([(1, "one two two", "x"), (2, "two three", "y")], "doc_id long, text string, lang string")
    model = language.train(docs)
    sums = {}
    for lang, counts, total in (("x", {"one": 1, "two": 2}, 3), ("y", {"two": 1, "three": 1}, 2)):
        sums[lang] = np.log(0.5) + sum(np.log((counts.get(w, 0) + 0.5) / (total + 1.5)) for w in ("two", "three"))
    best, score = language._scores(next(text_blocks(pa.array(["Two, three!"]))), model)
    assert model.languages[best[0]] == "y"
    assert score[0] == pytest.approx(1 / (1 + np.exp(sums["x"] - sums["y"])))


def test_without_rows_or_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    texts = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert language.predict(texts, language.train(empty)).first().language.lang == "und"
    assert language.predict(empty, language.train(empty)).count() == 0
