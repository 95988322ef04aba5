"""Quality rules as a short-circuit cascade.

A sample of documents tells how long each rule takes and how many documents it
rejects. The rules then run in the order of rejections per second, each only on
documents that the ones before it have kept. The order changes the time, never
the verdict: a document is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import BASE, Block, hash_spans, mix, ngram_hashes, text_blocks, word_spans

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Letters, digits and the first bytes of characters outside ASCII.
PLAIN = np.array([chr(i).isalnum() if i < 128 else i >= 0xC0 for i in range(256)])
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 5


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each row's part."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _of_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Values that are equal only where both the value and the row are."""
    return mix(values + rows.astype(np.uint64) * np.uint64(BASE))


def text_counts(block: Block) -> dict[str, np.ndarray]:
    """The counts that the rules start from, one value per row.

    word_chars: characters in words. n_symbols: characters of ``#*$%&|<>``.
    n_dup_lines: lines with a word that equal an earlier line. n_repeat_words:
    words in a window of five words that the text has twice or more. n_echoes:
    words equal to the word before.
    """
    data, n = block.data, len(block)
    starts, ends, words = word_spans(block)
    row = np.repeat(np.arange(n), np.diff(words))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    in_words = np.concatenate([[0], np.cumsum(characters[ends] - characters[starts])])

    cuts = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([block.offsets[:-1], cuts + 1]))
    line_ends = np.sort(np.concatenate([block.offsets[1:], cuts]))
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_row = np.searchsorted(block.offsets, line_starts, "right") - 1
    lines = _of_row(hash_spans(data, line_starts, line_ends), line_row)
    distinct = np.bincount(line_row[np.unique(lines, return_index=True)[1]], minlength=n)

    hashes = hash_spans(data, starts, ends)
    echoes = np.zeros(len(row), bool)
    echoes[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    grams = ngram_hashes(hashes, WINDOW)
    whole = np.flatnonzero(row[: len(grams)] == row[len(row) - len(grams) :])
    _, which, times = np.unique(_of_row(grams[whole], row[whole]), return_inverse=True, return_counts=True)
    repeated = whole[times[which] > 1]
    change = np.bincount(repeated, minlength=len(row) + 1) - np.bincount(repeated + WINDOW, minlength=len(row) + 1)
    return {
        "n_words": np.diff(words),
        "word_chars": np.diff(in_words[words]),
        "n_symbols": _per_row(SYMBOLS[data], block.offsets),
        "n_dup_lines": np.bincount(line_row, minlength=n) - distinct,
        "n_repeat_words": _per_row(np.cumsum(change)[:-1] > 0, words),
        "n_echoes": _per_row(echoes, words),
    }


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


class Rows:
    """Some rows of a block, with their counts; rules read what they need."""

    def __init__(self, block: Block, counts: dict[str, np.ndarray], rows: np.ndarray):
        self.texts = [block.data[block.offsets[i] : block.offsets[i + 1]] for i in rows]
        self.counts = {k: v[rows] for k, v in counts.items()}

    def per_word(self, name: str) -> np.ndarray:
        return self.counts[name] / np.maximum(self.counts["n_words"], 1)


def many_symbols(rows: Rows) -> np.ndarray:
    return rows.per_word("n_symbols") > 0.1


def many_echoes(rows: Rows) -> np.ndarray:
    return rows.per_word("n_echoes") > 0.2


def _long_latin_words(text: np.ndarray) -> bool:
    """Whether words average over 15 characters, those with a letter of a script other than Latin left out."""
    starts, ends, _ = word_spans(Block(0, text, np.array([0, len(text)])))
    # Latin letters start with the bytes C3 to C9 or E1, general punctuation with C2 or E2.
    other = np.concatenate([[0], np.cumsum((text >= 0xCA) & (text != 0xE1) & (text != 0xE2) | _other_e1(text))])
    characters = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
    latin = other[ends] == other[starts]
    return bool(latin.any() and (characters[ends] - characters[starts])[latin].mean() > 15)


def _other_e1(text: np.ndarray) -> np.ndarray:
    """Characters that start with the byte E1 and are not Latin (which are U+1E00 to U+1EFF)."""
    follows = np.append(text[1:], np.uint8(0))
    return (text == 0xE1) & ((follows < 0xB8) | (follows > 0xBB))


def odd_word_length(rows: Rows) -> np.ndarray:
    """Words average under 2 or over 15 characters; scripts without spaces have no upper limit."""
    mean = rows.per_word("word_chars")
    odd = mean < 2
    for i in np.flatnonzero(mean > 15):
        odd[i] = _long_latin_words(rows.texts[i])
    return odd


def many_repeated_lines(rows: Rows) -> np.ndarray:
    return np.array([3 * dup > np.count_nonzero(text == 10) + 1 for text, dup in zip(rows.texts, rows.counts["n_dup_lines"])], bool)


def shouting(rows: Rows) -> np.ndarray:
    """Over half of the characters in words are capitals of A-Z, so a name in capitals in another script is none."""
    capitals = [np.count_nonzero(text - np.uint8(65) < 26) for text in rows.texts]
    return 2 * np.array(capitals, np.int64) > rows.counts["word_chars"]


def many_marks(rows: Rows) -> np.ndarray:
    """Under 60 % of the characters in words are letters or digits; characters outside ASCII count as letters."""
    plain = [np.count_nonzero(PLAIN[text]) for text in rows.texts]
    return np.array(plain, np.int64) < 0.6 * rows.counts["word_chars"]


Rule = Callable[[Rows], np.ndarray]
RULES: tuple[Rule, ...] = (many_symbols, many_echoes, odd_word_length, many_repeated_lines, shouting, many_marks)


def order_rules(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """Order rules by the documents of a sample that each rejects per second."""
    spent, rejected = dict.fromkeys(rules, 1e-9), dict.fromkeys(rules, 0)
    for block in text_blocks(texts):
        counts = text_counts(block)
        rows = Rows(block, counts, np.flatnonzero(~base_failed(counts)))
        for rule in rules:
            began = time.perf_counter()
            rejected[rule] += int(rule(rows).sum())
            spent[rule] += time.perf_counter() - began
    return sorted(rules, key=lambda rule: -rejected[rule] / spent[rule])


def _cascade(rules: list[Rule]):
    @F.arrow_udf(f"{', '.join(f'{name} long' for name in COUNTS)}, base_failed boolean, kept boolean")
    def judged(texts: pa.Array) -> pa.Array:
        found = [pa.array([], pa.struct([*((name, pa.int64()) for name in COUNTS), ("base_failed", pa.bool_()), ("kept", pa.bool_())]))]
        for block in text_blocks(texts):
            counts = text_counts(block)
            failed = base_failed(counts)
            left = np.flatnonzero(~failed)
            for rule in rules:
                if len(left):
                    left = left[~rule(Rows(block, counts, left))]
            kept = np.zeros(len(block), bool)
            kept[left] = True
            columns = [*(pa.array(counts[name], pa.int64()) for name in COUNTS), pa.array(failed), pa.array(kept)]
            found.append(pa.StructArray.from_arrays(columns, fields=list(found[0].type)))
        return pa.concat_arrays(found)

    return judged


def judge(docs: DataFrame, sample_rows: int = 500) -> DataFrame:
    """Count words and symbols of each text and say whether the rules keep it.

    Adds one column, ``quality``, to ``docs`` (which needs text; a column of
    that name is replaced): a struct of n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed and kept. Null, empty and blank
    texts have no words and are not kept; repeated rows are judged alike; an
    empty table gives an empty table. At most ``sample_rows`` texts are read to
    order the rules.
    """
    # head() reads only as many partitions as it needs, where limit() would gather rows of each one in a single task.
    sample = pa.array([row["text"] for row in docs.select("text").head(sample_rows)], pa.string())
    return docs.withColumn("quality", _cascade(order_rules(sample))("text"))
