"""Language identification: words first, character n-grams for the words not known.

A word that the model knows counts with its log frequency in each language. Any
other word is judged by its longest character n-grams that the model knows: those
of five characters, else of four, and so on down to single ones. A text's
language is the one with the highest sum over its words.
"""

from __future__ import annotations

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import BASE, Block, hash_spans, text_blocks

LONGEST_GRAM = 5
#: Added to every count, so that a language without a word gets a small frequency.
SMOOTHING = 0.5


class Frequencies(NamedTuple):
    """Log frequencies of words or of n-grams of one length; key i has the entries ``ends[i - 1]:ends[i]``."""

    keys: np.ndarray
    ends: np.ndarray
    language: np.ndarray
    gain: np.ndarray  # log frequency above that of a key the language lacks
    lacking: np.ndarray  # that log frequency, for each language


class Model(NamedTuple):
    """Languages, the logarithm of each one's share of texts, and frequencies of words (0) and n-grams (by length)."""

    languages: list[str]
    share: np.ndarray
    frequencies: list[Frequencies]


class Words(NamedTuple):
    """Lower-case letters of a block's texts, negative for marks and 0 for all else, and the words in them."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter; combining marks are negative, as they don't make a word on their own."""
    found = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        kind = unicodedata.category(character := chr(point))[0]
        if kind in "LM":
            lower = character.lower()
            found[point] = -point if kind == "M" else ord(lower) if len(lower) == 1 else point
    return found


def _words(block: Block) -> Words:
    points = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), "<u4")
    begins = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))[block.offsets]
    letters = np.insert(_letters()[points], begins, 0)  # one more before each text and at the end
    edges = np.diff((letters != 0).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    return Words(letters, starts, ends, np.searchsorted(begins + np.arange(len(begins)), starts, "right") - 1)


def _grams(words: Words, which: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of some words, with the word of each. Longer ones than a letter may take in the gaps around the word."""
    starts, ends = words.starts[which] - (size > 1), words.ends[which] + (size > 1)
    counts = np.maximum(ends - starts - size + 1, 0)
    owner = np.repeat(which, counts)
    place = np.arange(len(owner)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    letters, keys = words.letters.astype(np.int64).view(np.uint64), np.zeros(len(owner), np.uint64)
    for i in range(size):
        keys = keys * np.uint64(BASE) + letters[place + i]
    return keys, owner


def _counted(batches):
    """Words and n-grams of each batch by language, with their number."""
    for batch in batches:
        for language in pc.unique(batch.column(0)):
            for block in text_blocks(batch.column(1).filter(pc.equal(batch.column(0), language))):
                words = _words(block)
                found = [hash_spans(words.letters, words.starts, words.ends)]
                found += [_grams(words, np.arange(len(words.starts)), size)[0] for size in range(1, LONGEST_GRAM + 1)]
                for size, keys in enumerate(found):
                    keys, times = np.unique(keys, return_counts=True)
                    columns = [pa.array([language.as_py()] * len(keys), pa.string()), pa.array(np.full(len(keys), size, np.int32))]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(keys.view(np.int64)), pa.array(times)], ["lang", "size", "key", "times"])


def train(docs: DataFrame, texts_per_language: int = 2000, entries: int = 2_000_000) -> Model:
    """Learn a model from ``docs`` (text, lang, doc_id); rows with a null lang or text are left out.

    Frequencies come from about ``texts_per_language`` whole texts of each
    language, chosen by a hash of doc_id. The model keeps the most frequent
    words and n-grams of each language, ``entries`` at most over all languages,
    so its size has a bound. Without rows the model knows no language.
    """
    docs = docs.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = docs.groupBy("lang").agg(F.count("*").alias("texts")).orderBy("lang").toArrow()
    languages, texts = sizes["lang"].to_pylist(), sizes["texts"].to_numpy()
    if not languages:
        return Model([], np.empty(0), [])
    chosen = docs.join(F.broadcast(docs.sparkSession.createDataFrame(sizes)), "lang")
    chosen = chosen.filter(F.pmod(F.xxhash64("doc_id"), "texts") < texts_per_language).select("lang", "text")
    counts = chosen.mapInArrow(_counted, "lang string, size int, key long, times long").groupBy("lang", "size", "key").agg(F.sum("times").alias("times"))

    each = max(entries // (len(languages) * (LONGEST_GRAM + 1)), 1)
    group = Window.partitionBy("lang", "size")
    ranked = counts.withColumn("place", F.row_number().over(group.orderBy(F.desc("times"), "key"))).filter(F.col("place") <= each)
    kept = ranked.select("lang", "size", "key", "times").toArrow()
    number = np.searchsorted(np.array(languages), np.array(kept["lang"].to_pylist(), dtype=np.array(languages).dtype))
    return Model(
        languages,
        np.log(texts / texts.sum()),
        [_frequencies(*(x[kept["size"].to_numpy() == size] for x in (number, kept["key"].to_numpy(), kept["times"].to_numpy())), len(languages)) for size in range(LONGEST_GRAM + 1)],
    )


def _frequencies(language: np.ndarray, keys: np.ndarray, times: np.ndarray, languages: int) -> Frequencies:
    order = np.argsort(keys.view(np.uint64), kind="stable")
    language, times = language[order], times[order]
    keys, counts = np.unique(keys.view(np.uint64), return_counts=True)
    totals = np.bincount(language, times, languages) + SMOOTHING * len(keys)
    return Frequencies(keys, np.cumsum(counts), language, np.log((times + SMOOTHING) / SMOOTHING), np.log(SMOOTHING / np.maximum(totals, 1)))


def _add(sums: np.ndarray, known: Frequencies, keys: np.ndarray, owner: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Add to each row the mean log frequency over each owner's known keys; returns the owners that have one."""
    place = np.minimum(np.searchsorted(known.keys, keys), max(len(known.keys) - 1, 0))
    hit = known.keys[place] == keys if len(known.keys) else np.zeros(len(keys), bool)
    place, owner = place[hit], owner[hit]
    weight = 1 / np.bincount(owner, minlength=1)[owner]
    languages = sums.shape[1]
    sums += np.bincount(row[owner], weight, len(sums))[:, None] * known.lacking
    first = np.append(0, known.ends)[place]
    counts = known.ends[place] - first
    entry = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
    cell = np.repeat(row[owner] * languages, counts) + known.language[entry]
    sums += np.bincount(cell, np.repeat(weight, counts) * known.gain[entry], sums.size).reshape(sums.shape)
    return np.unique(owner)


def _scores(block: Block, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Each text's best language and its probability; -1 for a text without letters."""
    words = _words(block)
    sums = np.tile(model.share, (len(block), 1))
    unknown = np.arange(len(words.starts))
    known = _add(sums, model.frequencies[0], hash_spans(words.letters, words.starts, words.ends), unknown, words.row)
    for size in range(LONGEST_GRAM, 0, -1):
        unknown = np.setdiff1d(unknown, known, assume_unique=True)
        known = _add(sums, model.frequencies[size], *_grams(words, unknown, size), words.row)
    best = sums.argmax(axis=1)
    score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
    lettered = np.add.reduceat(np.append(words.letters > 0, False), words.starts) > 0 if len(words.starts) else np.empty(0, bool)
    none = np.bincount(words.row[lettered], minlength=len(block)) == 0
    return np.where(none, -1, best), np.where(none, 0.0, score)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``language`` to ``docs`` (which needs text; a column of that name is replaced): a struct of lang and score.

    ``score`` is the language's probability among those that the model knows.
    Null texts, texts without a letter and all texts of a model without
    languages get ``und`` and a score of 0. Equal texts get equal results, and
    ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        names = pa.array([*shared.value.languages, "und"], pa.string())
        found = [pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64())]))]
        for block in text_blocks(texts):
            best, score = _scores(block, shared.value) if shared.value.languages else (np.full(len(block), -1), np.zeros(len(block)))
            found.append(pa.StructArray.from_arrays([names.take(pa.array(best % len(names))), pa.array(score)], ["lang", "score"]))
        return pa.concat_arrays(found)

    return docs.withColumn("language", predicted("text"))
