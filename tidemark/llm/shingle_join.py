"""Near-duplicate documents by an exact Jaccard join of word n-gram sets.

The method splits the universe of n-grams by hash. Two sets of up to ``hi``
n-grams that are similar enough differ in at most H of them, so with H + 1
segments at least one segment is equal in both, and the equal segments' hashes
meet in one group. Sizes are cut into bands, each with its own number of
segments; a set is indexed in its own band and in the next larger one.

A segment with very few n-grams is shared by many unrelated sets, so matching
on it would cost too much. It is not indexed; its part of the difference budget
goes to other segments of the same set, which are indexed with every single
deletion as well. :func:`index_keys` says why no similar pair is lost.

Equal sets are joined by hash before any pairing. Within a group of sets that
share a segment, sets are first compared with one centre per group and linked;
only sets that are still in different components are then compared in pairs.
Every comparison is an exact intersection.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import BASE, LOWER, hash_spans, list_array, mix, ngram_hashes, stored, text_blocks, word_spans
from tidemark.llm.components import connected_components

#: Segments with at most this many n-grams are not indexed.
FEW = 1
CENTRE_ROUNDS = 2
SKETCH_WORDS = 4


@cache
def size_bands(percent: int, longest: int) -> list[tuple[int, int]]:
    """(largest size, number of segments) of each band, up to the band after the one that holds ``longest``."""
    bands, hi = [], 0
    while len(bands) < 2 or bands[-2][0] < longest:
        hi = max(hi + 1, hi * 100 // percent)
        bands.append((hi, 2 * hi * (100 - percent) // (100 + percent) + 1))
    return bands


def index_keys(grams: np.ndarray, band: int, segments: int) -> np.ndarray:
    """The keys under which a set (sorted, distinct hashes) is indexed in a band.

    Let E be the set's number of segments with at most FEW n-grams. If two sets
    within the budget share no larger segment, then of the c <= E small ones
    that they share, each frees one unit of the budget, so at most c - 1 other
    segments differ by more than one n-gram. Among the first E segments with
    over FEW + 1 n-grams, one therefore differs by exactly one, and the single
    deletions from these segments find the pair. Sets with fewer such segments
    than E are rare and meet under one key of the band.
    """
    if segments == 1:  # only equal sets are similar enough
        return grams[:0]
    segment = (((grams >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)).astype(np.int64)
    counts = np.bincount(segment, minlength=segments)
    filled = np.flatnonzero(counts)
    content = mix(grams ^ np.uint64(BASE))
    sums = np.zeros(segments, np.uint64)
    sums[filled] = np.add.reduceat(content, np.cumsum(counts)[filled] - counts[filled])
    place = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
    keys = [mix(sums + place)[counts > FEW]]
    if few := int((counts <= FEW).sum()):
        large = counts > FEW + 1
        reached = np.cumsum(large) - large < few
        chosen = (large & reached)[segment]
        keys.append(mix((sums + place)[segment[chosen]] - content[chosen]))
        if large.sum() < few:
            keys.append(mix(np.array([band], np.uint64)))
    return np.concatenate(keys)


def _gram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams as sorted hashes; a shorter text is one n-gram, one without words none."""
    for block in text_blocks(texts):
        starts, ends, rows = word_spans(block)
        hashes = hash_spans(LOWER[block.data], starts, ends)
        grams = ngram_hashes(hashes, words)
        for a, b in zip(rows[:-1], rows[1:]):
            if b - a >= words:
                yield np.unique(grams[a : b - words + 1])
            else:
                yield ngram_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def _set_id(grams: np.ndarray) -> int:
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))]))[0].astype(np.int64))


def _fingerprints(words: int):
    def run(batches):
        for batch in batches:
            sizes, ids, sketches = [], [], []
            for grams in _gram_sets(batch.column(2), words):
                sizes.append(len(grams))
                ids.append(_set_id(grams) if len(grams) else None)
                odd = np.bincount((grams & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
                sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                    list_array(np.concatenate(sketches), [SKETCH_WORDS] * len(sketches)),
                ],
                ["doc_id", "text_key", "n_shingles", "set_id", "sketch"],
            ) if len(batch) else pa.RecordBatch.from_pylist([], OUT_FINGERPRINTS)

    return run


OUT_FINGERPRINTS = pa.schema(
    [("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("sketch", pa.list_(pa.int64()))]
)


def _index(words: int, percent: int):
    """Each set's id and the keys that it is indexed under, once a task however many texts have this set."""

    def run(batches):
        seen = set()
        for batch in batches:
            ids, keys = [], []
            for grams in _gram_sets(batch.column(0), words):
                if len(grams) and (set_id := _set_id(grams)) not in seen:
                    seen.add(set_id)
                    bands = size_bands(percent, 1 << len(grams).bit_length())
                    band = next(i for i, (hi, _) in enumerate(bands) if hi >= len(grams))
                    ids.append(set_id)
                    keys.append(np.concatenate([index_keys(grams, i, bands[i][1]) for i in (band, band + 1)]))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), list_array(np.concatenate(keys).view(np.int64), [len(x) for x in keys])], ["set_id", "keys"])

    return run


def _sets_by_id(words: int):
    """Keep the rows whose n-grams are the set asked for; another text may carry the same document id."""

    def run(batches):
        for batch in batches:
            wanted, ids, sets = batch.column(0).to_pylist(), [], []
            for want, grams in zip(wanted, _gram_sets(batch.column(1), words)):
                if len(grams) and _set_id(grams) == want:
                    ids.append(want)
                    sets.append(grams.view(np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), list_array(np.concatenate(sets), [len(x) for x in sets])], ["set_id", "grams"])

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose intersection is at least ``percent`` of their union."""
    left, right = sets.select(F.col("set_id").alias("a"), F.col("grams").alias("left")), sets.select(F.col("set_id").alias("b"), F.col("grams").alias("right"))
    joined = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("left", "right")))
    return joined.filter(100 * F.col("common") >= percent * (F.size("left") + F.size("right") - F.col("common"))).select("a", "b")


def _labelled(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Keys that sets of more than one component still share, with each set's component."""
    roots = connected_components(links).withColumnRenamed("node", "set_id")
    labelled = shared.join(roots, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    key = Window.partitionBy("key")
    return labelled.withColumns({"low": F.min("component").over(key), "high": F.max("component").over(key)}).filter("low < high").drop("low", "high")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams are similar, directly or through others.

    Two documents link when their intersection is at least ``percent`` % of
    their union. A-Z are compared in lower case. ``docs`` needs doc_id and
    text; other columns are ignored. Returns doc_id, n_shingles and
    component_id, the smallest doc_id of the group, one row per input row.

    Null, empty and blank texts have no n-grams and are alone. Repeated texts
    share a group. A row without an id keeps its null and takes its group's
    component_id. An empty table gives an empty table.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    schema = "doc_id long, text_key long, n_shingles long, set_id long, sketch array<long>"
    prints = stored(docs.mapInArrow(_fingerprints(words), schema), "fingerprints")

    key = Window.partitionBy("key")
    # The keys take more room than the texts, so they go straight to the shuffle and are not stored.
    index = docs.select("text").mapInArrow(_index(words, percent), "set_id long, keys array<long>")
    groups = index.select(F.explode("keys").alias("key"), "set_id").withColumns({"low": F.min("set_id").over(key), "high": F.max("set_id").over(key)})
    shared = groups.filter("low < high").select("key", "set_id").distinct()
    # One row stands for each set; its text is found by id and hash, as ids can be missing or repeated.
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    known = prints.filter("set_id is not null").groupBy("set_id").agg(
        F.min(place).alias("place"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")
    )
    shared = stored(shared.join(known, "set_id").select("key", "set_id", "n", "sketch", "place.doc_id", "place.text_key"), "shared")
    wanted = shared.select("set_id", F.col("doc_id").alias("id"), F.col("text_key").alias("hash")).distinct()
    found = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("hash"))).select("set_id", "text")
    sets = stored(found.mapInArrow(_sets_by_id(words), "set_id long, grams array<long>").dropDuplicates(["set_id"]), "sets")

    links = _links(docs.sparkSession, shared, sets, percent)
    roots = connected_components(links).withColumnRenamed("node", "set_id")
    members = prints.select("doc_id", "set_id").filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    members = members.join(roots, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = members.join(smallest, "component").select("set_id", "component_id")
    return prints.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _links(spark: SparkSession, shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets that join everything that similar pairs join."""
    links = spark.createDataFrame([], "a long, b long")
    rest = shared.withColumn("component", F.col("set_id"))
    for turn in range(CENTRE_ROUNDS):
        order = F.struct(F.xxhash64("set_id", F.lit(turn)), "set_id")
        centred = rest.withColumn("b", F.min(order).over(Window.partitionBy("key"))["set_id"])
        pairs = centred.filter("set_id <> b").select(F.col("set_id").alias("a"), "b").distinct()
        links = links.union(stored(_verified(pairs, sets, percent), "links"))
        rest = stored(_labelled(shared, links), "rest")
    left, right = rest.alias("l"), rest.alias("r")
    differing = sum(F.bit_count(F.col("l.sketch")[i].bitwiseXOR(F.col("r.sketch")[i])) for i in range(SKETCH_WORDS))
    # The sketch holds the parity of hashed n-grams, so it differs in no more bits than the sets do in n-grams.
    close = (
        (F.col("l.component") < F.col("r.component"))
        & (100 * F.least("l.n", "r.n") >= percent * F.greatest("l.n", "r.n"))
        & ((100 + percent) * differing <= (100 - percent) * (F.col("l.n") + F.col("r.n")))
    )
    pairs = left.join(right, (F.col("l.key") == F.col("r.key")) & close).select(F.col("l.set_id").alias("a"), F.col("r.set_id").alias("b")).distinct()
    return links.union(stored(_verified(pairs, sets, percent), "links"))
