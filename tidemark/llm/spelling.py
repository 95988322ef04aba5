"""Spelling variants: words one edit apart, found by how often they use each group of letters.

One inserted, deleted or replaced letter raises the count of one group of
letters by one at most, and lowers that of one other by one at most. Words are
arranged in a trie by the counts of successive groups. A depth-first search takes
all words that still may match down the trie together. Each may spend one surplus
and one deficit on the way; those that reach a leaf are compared with its words.

The top of the trie deals the words to tasks. A cell holds the words that agree
in the counts of a few wide groups, and the words of cells one edit away visit
it. There are as many wide groups as it takes to keep every cell small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import mix, stored

#: Letters are A-Z and a-z, and those from U+00C0 to U+00FF with two signs between them.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Groups of the trie: letters whose code points agree in the last five bits.
GROUPS = 32
LEAF_WORDS = 8
PAIR_BYTES = 1 << 24


def words_of(docs: DataFrame) -> DataFrame:
    """One row (doc_id, word) for each run of letters in the texts, with A-Z in lower case; null texts have none."""
    upper = "".join(map(chr, range(65, 91)))
    runs = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
    return docs.select("doc_id", runs.alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def _cell(wide: int) -> Column:
    """A number for the counts of ``wide`` groups of letters; each group adds its weight for each letter."""
    letters = [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]
    rest = [F.translate("word", "".join(chr(x) for x in letters if x % wide == group), "") for group in range(wide)]
    return sum(((F.length("word") - F.length(x)) * F.lit(weight) for x, weight in zip(rest, _weights(wide))), F.lit(0).cast("long"))


def _weights(wide: int) -> list[int]:
    """Weights below 2 ** 40, so that the sum of a word's stays a long."""
    return (mix(np.arange(1, wide + 1, dtype=np.uint64)) >> np.uint64(24)).tolist()


def _visited(wide: int) -> list[int]:
    """Steps to the cells in which a word may have near words: one letter more, or one of another group.

    Of two cells that differ by a replaced letter, only one visits the other.
    """
    weights = _weights(wide)
    return [*weights, *(weights[i] - weights[j] for j in range(wide) for i in range(j))]


def _leaves(trie: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Search the trie of sorted rows for all ``counts`` at once: first and last row of each leaf, and what reaches it."""
    everyone = np.arange(len(counts))
    todo = [(0, len(trie), 0, everyone, np.zeros(len(counts), np.int8), np.zeros(len(counts), np.int8))]
    while todo:
        first, last, level, asking, surplus, deficit = todo.pop()
        if level == GROUPS or last - first <= LEAF_WORDS:
            yield first, last, asking
            continue
        column, own = trie[first:last, level], counts[asking, level]
        cuts = [0, *(np.flatnonzero(column[1:] != column[:-1]) + 1).tolist(), last - first]
        for low, high in zip(cuts[:-1], cuts[1:]):
            more = own - column[low]
            spent, owed = surplus + np.maximum(more, 0), deficit + np.maximum(-more, 0)
            left = np.flatnonzero((spent <= 1) & (owed <= 1))
            if len(left):
                todo.append((first + low, first + high, level + 1, asking[left], spent[left].astype(np.int8), owed[left].astype(np.int8)))


def _one_edit_apart(short: np.ndarray, long: np.ndarray, size: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether rows of letters, padded with 0, differ by one letter: equal before it and equal after it."""
    differs = short != long
    before = differs.argmax(axis=1)
    moved = np.concatenate([long[:, 1:], np.zeros((len(long), 1), np.uint8)], axis=1)
    shifted = np.where((longer > size)[:, None], short != moved, differs)
    after = np.where(np.arange(short.shape[1]) < size[:, None], shifted, False)[:, ::-1]
    tail = np.where(after.any(axis=1), after.argmax(axis=1) - (short.shape[1] - size), size)
    return before + tail >= longer - 1


def near_words(words: np.ndarray, visitors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one word (as Latin-1 bytes) and another, or a visitor, that are one edit apart, as places in both arrays joined."""
    every = np.concatenate([words, visitors])
    size = np.char.str_len(every)
    letters = every.view(np.uint8).reshape(len(every), -1)
    counts = np.zeros((len(every), GROUPS), np.int32)
    for column in letters.T:
        np.add.at(counts, (np.flatnonzero(column), column[column > 0] % GROUPS), 1)
    counts = counts[:, np.argsort(-counts.var(axis=0), kind="stable")]  # groups that tell most words apart come first
    order = np.lexsort(counts[: len(words)].T[::-1])
    trie, pairs, waiting = counts[order], [], 0

    def verified() -> tuple[np.ndarray, np.ndarray]:
        a, b = (np.concatenate(side) for side in zip(*pairs))
        a, b = np.where(size[a] <= size[b], a, b), np.where(size[a] <= size[b], b, a)
        near = _one_edit_apart(letters[a], letters[b], size[a], size[b])
        return a[near], b[near]

    for first, last, asking in _leaves(trie, counts):
        a, b = np.repeat(asking, last - first), np.tile(order[first:last], len(asking))
        new = (a > b) & (np.abs(size[a] - size[b]) <= 1)  # a pair of two words is met twice
        pairs.append((a[new], b[new]))
        waiting += int(new.sum())
        if waiting * letters.shape[1] > PAIR_BYTES:
            yield verified()
            pairs, waiting = [], 0
    if waiting:
        yield verified()


def _near_in_cell(cell: pa.Table) -> pa.Table:
    """Both directions of each near pair that a cell's own words are part of."""
    at_home = cell["visits"].to_numpy() == 0
    words = np.array([word.encode("latin-1") for word in cell["word"].to_pylist()])
    order = np.concatenate([np.flatnonzero(at_home), np.flatnonzero(~at_home)])
    found = list(near_words(words[at_home], words[~at_home])) if at_home.any() else []
    a, b = (order[np.concatenate([np.empty(0, np.int64), *(pair[i] for pair in found)])] for i in (0, 1))
    cell = cell.select(["word", "n"])
    near = cell.take(np.concatenate([b, a])).rename_columns(["near", "near_n"])
    return cell.take(np.concatenate([a, b])).append_column("near", near["near"]).append_column("near_n", near["near_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one: columns word, root. Each turn doubles the steps taken."""
    roots = forms
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not roots.filter("moved").head(1):
            return roots.drop("moved")
        roots = roots.drop("moved")


def group_variants(words: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10, cell_words: int = 20_000) -> DataFrame:
    """Find for each word the far more frequent word that it is probably a spelling of.

    ``words`` has one row for each occurrence of a ``word`` made of the letters
    that :func:`words_of` finds; other columns are ignored. Words of at least
    ``min_chars`` letters and ``min_count`` occurrences are compared. Two are
    near if they differ by one inserted, deleted or replaced letter. A word's
    form is the most frequent word near it, if that is at least ``ratio`` times
    as frequent; ties go to the first in code-point order.

    Returns word, form (null if none), root (where following forms from word to
    word ends; the word itself if it has no form), n (occurrences), n_near (near
    words) and form_n. Null words are left out; an empty table gives an empty
    table. A task gets at most about ``cell_words`` words and their visitors,
    unless more words than that use all groups of letters equally often.
    """
    counted = words.filter(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)
    counted = stored(counted, "words")
    wide = 3
    while wide < GROUPS and counted.groupBy(_cell(wide)).count().filter(F.col("count") > cell_words).head(1):
        wide += 1

    steps = F.array(*(F.lit(step).cast("long") for step in [0, *_visited(wide)]))
    dealt = counted.withColumn("cell", _cell(wide)).select("word", "n", "cell", F.explode(steps).alias("visits"))
    dealt = dealt.select("word", "n", "visits", (F.col("cell") + F.col("visits")).alias("cell"))
    pairs = dealt.groupBy("cell").applyInArrow(_near_in_cell, "word string, n long, near string, near_n long")

    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = stored(near, "near")
    named = counted.join(near, "word", "left").withColumn("named", -F.col("best.n") >= ratio * F.col("n"))
    named = named.select("word", F.expr("if(named, best.word, null)").alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.expr("if(named, -best.n, null)").alias("form_n"))
    named = stored(named, "forms")
    roots = _roots(named.filter("form is not null").select("word", F.col("form").alias("root")))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
