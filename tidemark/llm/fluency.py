"""Score texts by masked pseudo-likelihood with a bidirectional window network.

The network predicts each word from the two words on either side of it. A text's
score is the sum of its words' conditional log-probabilities. The probability of
a word is that of its class in this context, times the word's share of its class.
The most frequent words are classes of their own, all others share hash classes.

Each of the network's heads reads two of the four neighbours: both are embedded,
the embeddings are added, and a softmax layer turns the sum into probabilities of
classes. The heads' probabilities are mixed with learnt weights. As the hidden
layers are linear, counts of neighbouring classes over the corpus are all that a
head's training objective needs. They are counted over every text in Spark, so
each head is trained on exact whole-corpus gradients.

The vocabulary grows with the corpus: it has every word that occurs often enough.
Rarer words share what is left of their class, and so does a word never seen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import LOWER, Block, hash_spans, stored, text_blocks, word_spans

#: Classes: 0 stands for what is beyond the ends of a text, then frequent words, then hash classes (a power of two).
CLASSES, HASHED = 256, 128
FREQUENT = CLASSES - HASHED - 1
#: The places of the two neighbours that each head reads, and the furthest of them.
HEADS, WINDOW = ((-1, 1), (-2, -1), (1, 2)), 2
#: Steps in which the heads' shares of a word's probability are counted.
LEVELS = 64


class Head(NamedTuple):
    """Logits by first and second neighbour (with the bias), and each context's log-normaliser."""

    first: np.ndarray
    second: np.ndarray
    normaliser: np.ndarray


class Vocabulary(NamedTuple):
    """Hashes of the frequent words and of the other known words, both in order, and log-shares of their classes.

    ``rare`` has, for each hash class, the log-share of any word that isn't known.
    """

    frequent: np.ndarray
    known: np.ndarray
    shares: np.ndarray
    rare: np.ndarray


class Network(NamedTuple):
    vocabulary: Vocabulary
    heads: list[Head]
    weights: np.ndarray


class Tokens(NamedTuple):
    """A block's words: hashes, rows, and places in ``classes``, which has WINDOW zeros around each text."""

    hashes: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    classes: np.ndarray


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is in the ordered ``values``, and whether it is there."""
    if not len(values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return place, values[place] == wanted


def tokens_of(block: Block, frequent: np.ndarray) -> Tokens:
    starts, ends, firsts = word_spans(block)
    hashes = hash_spans(LOWER[block.data], starts, ends)
    rows = np.repeat(np.arange(len(block)), np.diff(firsts))
    places = np.arange(len(hashes)) + WINDOW * (rows + 1)
    classes = np.zeros(len(hashes) + WINDOW * (len(block) + 1), np.int64)
    place, found = _find(frequent, hashes)
    classes[places] = np.where(found, place + 1, (hashes & np.uint64(HASHED - 1)).astype(np.int64) + FREQUENT + 1)
    return Tokens(hashes, rows, places, classes)


def count_words(docs: DataFrame, min_count: int) -> Vocabulary:
    """Count the words of all texts, A-Z in lower case. Those that occur ``min_count`` times or more are known."""

    def counted(batches):
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                starts, ends, _ = word_spans(block)
                words, counts = np.unique(hash_spans(LOWER[block.data], starts, ends), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], ["word", "n"])

    totals = stored(docs.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    frequent = [row["word"] for row in totals.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    others = totals.filter(~F.col("word").isin(frequent))
    known = others.filter(F.col("n") >= min_count).toArrow()
    words, counts = known.column("word").to_numpy().view(np.uint64), known.column("n").to_numpy()
    order = np.argsort(words)
    words, counts = words[order], counts[order]

    # One more than counted, for words never seen.
    rare, kinds = np.ones(HASHED), np.ones(HASHED)
    by_class = others.filter(F.col("n") < min_count).groupBy(F.col("word").bitwiseAND(F.lit(HASHED - 1)).alias("class"))
    for row in by_class.agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        rare[row["class"]] += row["n"]
        kinds[row["class"]] += row["kinds"]
    classes = (words & np.uint64(HASHED - 1)).astype(np.int64)
    sizes = rare + np.bincount(classes, counts, HASHED)
    return Vocabulary(np.sort(np.array(frequent, np.int64).view(np.uint64)), words, np.log(counts / sizes[classes]).astype(np.float32), np.log(rare / kinds / sizes))


def log_shares(tokens: Tokens, vocabulary: Vocabulary) -> np.ndarray:
    """The log of each word's share of its class."""
    classes = tokens.classes[tokens.places] - FREQUENT - 1
    out, shared = np.zeros(len(classes)), np.flatnonzero(classes >= 0)
    if len(shared):
        place, found = _find(vocabulary.known, tokens.hashes[shared])
        out[shared] = vocabulary.rare[classes[shared]]
        out[shared[found]] = vocabulary.shares[place[found]]
    return out


def neighbour_counts(docs: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """For each head, how often classes meet as (first neighbour, word), (second neighbour, word) and (first, second)."""
    shape = (len(HEADS), 3, CLASSES * CLASSES)

    def counted(batches):
        total = np.zeros(shape, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                tokens = tokens_of(block, frequent)
                word = tokens.classes[tokens.places]
                for head, (a, b) in zip(total, HEADS):
                    first, second = tokens.classes[tokens.places + a], tokens.classes[tokens.places + b]
                    for cells, x, y in zip(head, (first, second, first), (word, word, second)):
                        cells += np.bincount(x * CLASSES + y, minlength=CLASSES**2)
        cells = np.flatnonzero(total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "n"])

    cells = docs.select("text").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(np.prod(shape))
    total[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return total.reshape(len(HEADS), 3, CLASSES, CLASSES)


def fit(counts: np.ndarray, size: int = 32, steps: int = 60, rate: float = 0.05) -> Head:
    """Maximise a head's pseudo-likelihood with Adam, from whole-corpus gradients."""
    by_first, by_second, contexts = counts / max(counts[0].sum(), 1)
    random = np.random.default_rng(0)
    unigram = np.log(by_first.sum(0) + 1e-9)
    unigram[0] = -1e9  # the ends of texts are context, never predicted
    # The first and second neighbours' embeddings, the output layer and its bias.
    weights = [random.normal(0, 0.1, (CLASSES, size)) for _ in range(3)] + [unigram]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))

    def logits() -> tuple[np.ndarray, np.ndarray]:
        first, second, out, bias = weights
        return first @ out.T + bias, second @ out.T

    for step in range(1, steps + 1):
        # Odds multiply over the two neighbours, so sums over all contexts are matrix products.
        of_first, of_second = map(np.exp, logits())
        rates = contexts / (of_first @ of_second.T)
        expected_first, expected_second = of_first * (rates @ of_second), of_second * (rates.T @ of_first)
        first, second, out, _ = weights
        miss_first, miss_second = by_first - expected_first, by_second - expected_second
        gradients = [miss_first @ out, miss_second @ out, miss_first.T @ first + miss_second.T @ second, miss_first.sum(0)]
        for w, g, m, s in zip(weights, gradients, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        weights[3][0] = -1e9
    of_first, of_second = logits()
    return Head(of_first, of_second, np.log(np.exp(of_first) @ np.exp(of_second).T))


def class_chances(tokens: Tokens, heads: list[Head]) -> np.ndarray:
    """The probability that each head gives to each word's class."""
    word, out = tokens.classes[tokens.places], np.empty((len(heads), len(tokens.places)))
    for row, head, (a, b) in zip(out, heads, HEADS):
        first, second = tokens.classes[tokens.places + a], tokens.classes[tokens.places + b]
        np.exp(head.first[first, word] + head.second[second, word] - head.normaliser[first, second], out=row)
    return np.maximum(out, 1e-30)


def mixing_weights(docs: DataFrame, frequent: np.ndarray, heads: list[Head]) -> np.ndarray:
    """The weights of the heads that make the corpus most likely, by expectation maximisation.

    Only the ratios of the heads' probabilities matter. Words are counted by these
    in Spark, in LEVELS steps, so the weights don't depend on how texts are dealt out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(heads)

    def counted(batches):
        total = np.zeros((LEVELS + 1) ** 2, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                chances = class_chances(tokens_of(block, frequent), shared.value)
                first, second = np.rint(LEVELS * chances[:2] / chances.sum(0)).astype(np.int64)
                total += np.bincount(first * (LEVELS + 1) + second, minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    cells = docs.select("text").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toArrow()
    first, second = np.divmod(cells.column("cell").to_numpy(), LEVELS + 1)
    ratios, n = np.stack([first, second, np.maximum(LEVELS - first - second, 0)]), cells.column("n").to_numpy()
    weights = np.full(len(heads), 1 / len(heads))
    for _ in range(100 if len(n) else 0):
        parts = weights[:, None] * ratios + 1e-9
        weights = (parts / parts.sum(0)) @ n / n.sum()
    return weights


def train(docs: DataFrame, min_count: int = 5) -> Network:
    """Train on every text of ``docs``. Null and empty texts add nothing.

    Words that occur ``min_count`` times or more have probabilities of their own.
    """
    vocabulary = count_words(docs, min_count)
    heads = [fit(counts) for counts in neighbour_counts(docs, vocabulary.frequent)]
    return Network(vocabulary, heads, mixing_weights(docs, vocabulary.frequent, heads))


def score(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``fluency`` to ``docs``: a struct of n_tokens, log_likelihood (the sum) and mean_log_likelihood.

    Texts without words have 0 tokens, a sum of 0 and a null mean. Equal texts score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("n_tokens long, log_likelihood double")
    def scored(texts: pa.Array) -> pa.Array:
        net, counts, sums = shared.value, [np.empty(0, np.int64)], [np.empty(0)]
        for block in text_blocks(texts):
            tokens = tokens_of(block, net.vocabulary.frequent)
            chance = np.log(net.weights @ class_chances(tokens, net.heads)) + log_shares(tokens, net.vocabulary)
            counts.append(np.bincount(tokens.rows, minlength=len(block)))
            sums.append(np.bincount(tokens.rows, chance, len(block)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(np.concatenate(sums))], ["n_tokens", "log_likelihood"])

    with_sums = docs.withColumn("fluency", scored("text"))
    mean = F.try_divide("fluency.log_likelihood", "fluency.n_tokens")
    return with_sums.withColumn("fluency", F.col("fluency").withField("mean_log_likelihood", mean))
