"""Spelling variants against a comparison of every pair, on invented words."""

import random
from collections import Counter

import pytest

from tidemark.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_of(counts, ratio):
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        if others and counts[best := min(others, key=lambda x: (-counts[x], x))] >= ratio * counts[word]:
            form[word] = best
    found = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        found.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return found


@pytest.mark.parametrize(("letters", "cell_words"), [("abé", 20_000), ("abcdefÀ", 10)])
def test_variants_equal_brute_force(spark, letters, cell_words):
    draw = random.Random(1)
    words = ["".join(draw.choices(letters, k=draw.randint(1, 6))) for _ in range(400)]
    occurrences = [word for word in words for _ in range(draw.choice([1, 1, 2, 5, 60]))] + ["x" * 3000] * 2 + ["x" * 3001] * 20
    table = spark.createDataFrame([(word, 1) for word in occurrences] + [(None, 1)], "word string, n int").repartition(3)
    found = spelling.group_variants(table, min_chars=3, ratio=3, cell_words=cell_words)
    counts = {word: n for word, n in Counter(occurrences).items() if len(word) >= 3 and n >= 2}
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(counts) and set(rows) == variants_of(counts, 3)


def test_words_and_forms_of_texts(spark):
    texts = ["Spelling SPELLING, spelling's", None, "", "1 2", "ÀÉ×x"] + ["spelling"] * 20 + ["speling", "speling"]
    words = spelling.words_of(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert Counter(row.word for row in words.collect()) == {"spelling": 23, "s": 1, "ÀÉ×x": 1, "speling": 2}
    found = {row.word: row.form for row in spelling.group_variants(words).collect()}
    assert found == {"spelling": None, "speling": "spelling"}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0
