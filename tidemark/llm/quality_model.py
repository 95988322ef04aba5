"""A quality classifier: logistic regression on hashed word n-grams.

Weights are learnt with follow-the-regularised-leader updates, which keep most
of them at exactly zero, and a score is a sparse dot product. Features are the
words and the pairs of neighbouring words. A pair is hashed by the difference of
its words' hashes, so every immediate repetition is the same feature.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import Block, hash_spans, list_array, mix, sample_by_hash, text_blocks, word_spans

FEATURES = 1 << 18
PAIR = 0xD6E8FEB86659FD93


def text_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows of unit length: feature numbers, values and the number of features of each row.

    Feature 0 is the intercept, which every row has, so a text without words gets a score too.
    """
    starts, ends, words = word_spans(block)
    hashes = hash_spans(block.data, starts, ends)
    row = np.repeat(np.arange(len(block)), np.diff(words))
    same = np.flatnonzero(row[1:] == row[:-1])
    pairs = mix((hashes[1:] - hashes[:-1])[same] + np.uint64(PAIR))
    feature = np.concatenate([hashes, pairs]) % np.uint64(FEATURES - 1) + np.uint64(1)
    cell = np.concatenate([row, row[same]]).astype(np.int64) * FEATURES + feature.astype(np.int64)
    cell, times = np.unique(np.concatenate([cell, np.arange(len(block)) * FEATURES]), return_counts=True)
    row, value = cell // FEATURES, np.sqrt(times)
    value /= np.sqrt(np.bincount(row, value**2))[row]
    value[cell % FEATURES == 0] = 1
    return (cell % FEATURES).astype(np.int32), value, np.bincount(row, minlength=len(block))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], updates: int = 16_000, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """FTRL-proximal logistic regression over rows of (feature numbers, values, label), in whole passes."""
    z, n, weights = np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(FEATURES)
    for _ in range(-(-updates // max(len(rows), 1)) if rows else 0):
        for features, values, label in rows:
            at = z[features]
            w = np.where(np.abs(at) <= l1, 0.0, -(at - np.sign(at) * l1) / ((beta + np.sqrt(n[features])) / alpha + l2))
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            root = np.sqrt(n[features])
            n[features] += gradient**2
            z[features] += gradient - (np.sqrt(n[features]) - root) / alpha * w
    kept = np.abs(z) > l1
    weights[kept] = -(z[kept] - np.sign(z[kept]) * l1) / ((beta + np.sqrt(n[kept])) / alpha + l2)
    return weights


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 4000) -> np.ndarray:
    """Learn weights from at most ``most_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and a label 0 or 1; rows with a null in either are left
    out. Without labelled documents all weights are 0 and every score is 0.5.
    """
    known = labels.select("doc_id", "label").filter("doc_id is not null and label is not null")
    chosen = sample_by_hash(known, "doc_id", most_rows)

    def sparse(batches):
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                features, values, sizes = text_features(block)
                columns = [batch.column(i).slice(block.first, len(block)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*columns, list_array(features, sizes), list_array(values.astype(np.float32), sizes)], ["doc_id", "label", "features", "values"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("label").cast("int"), "text")
    table = rows.mapInArrow(sparse, "doc_id long, label int, features array<int>, values array<float>").toArrow()
    order = np.random.default_rng(0).permutation(len(table))
    table = table.sort_by("doc_id")
    columns = [table.column(name).combine_chunks() for name in ("features", "values", "label")]
    return fit([(columns[0][i].values.to_numpy(), columns[1][i].values.to_numpy(), columns[2][i].as_py()) for i in order.tolist()])


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the chance that a text has label 1, to ``docs``; a column of that name is replaced.

    Null and empty texts get the score of the intercept alone; equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        found = [np.empty(0)]
        for block in text_blocks(texts):
            features, values, sizes = text_features(block)
            found.append(np.add.reduceat(shared.value[features] * values, np.cumsum(sizes) - sizes))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(found), -35, 35))))

    return docs.withColumn("score", scored("text"))
