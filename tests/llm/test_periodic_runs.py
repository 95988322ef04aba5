"""Runs of repeated words against a scan of every period, on texts that the tests make up."""

import random

import pytest

from tidemark.llm import periodic_runs


def runs_of(words, least=6):
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            shorter = any(all(words[x] == words[x + p] for x in range(i, i + length - p)) for p in range(1, period) if period % p == 0)
            if length >= max(least, 4 * period) and not shorter:
                found.append((i, length, period))
            i = max(i + 1, j)
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def periodic_text(draw):
    words = []
    while len(words) < draw.choice([0, 6, 50, 300]):
        part = draw.choices("abcd" if draw.random() < 0.5 else "ab", k=draw.choice([1, 2, 3, 5, 8, 16, 17, 31]))
        repeated = part * draw.choice([1, 1, 4, 5, 9])
        words += repeated[: len(repeated) - draw.randrange(len(part))]
    return draw.choice(["", "\n "]) + draw.choice([" ", " \t", "\n"]).join(words)


def test_runs_equal_brute_force(spark):
    draw = random.Random(0)
    rows = [(i, periodic_text(draw), "clash") for i in range(300)]
    rows += [(300, None, ""), (301, "", ""), (302, " \n", ""), (None, "é é é é é é", ""), (303, "é " * 5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, periodic string").repartition(3)
    found = periodic_runs.with_runs(docs)
    assert found.columns == docs.columns
    for row in found.collect():
        words = (row.text or "").split()
        assert [(r.start, r.length, r.period) for r in row.periodic.runs] == runs_of(words)
        assert row.periodic.collapsed == collapsed(words, runs_of(words))


@pytest.mark.parametrize("part", [["one"], [f"w{i}" for i in range(1000)]])
def test_runs_of_a_text_longer_than_a_block(spark, part):
    words = ["start", *part * (400_000 // len(part)), "end"]
    row = periodic_runs.with_runs(spark.createDataFrame([(" ".join(words),)], "text string")).first()
    assert [tuple(r) for r in row.periodic.runs] == [(1, 400_000, len(part))]
    assert row.periodic.collapsed == " ".join(["start", *part, "end"])


def test_no_rows(spark):
    assert periodic_runs.with_runs(spark.createDataFrame([], "text string")).count() == 0
