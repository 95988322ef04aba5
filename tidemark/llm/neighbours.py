"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Vectors are cut into two halves and each half is quantised by its own centroids,
so a pair of centroids names a cell. A query walks the cells in the order of the
summed scores of their two centroids, from a heap, until the cells hold enough
vectors, and these are ranked by their exact inner products.

Centroids are fitted on a bounded sample; every vector is indexed. Equal vectors
are stored once with the smallest ids that any result can need. Cells are cut
into blocks of bounded size that matrix products work on, so one crowded cell is
shared by many tasks.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import sample_by_hash, stored

BLOCK_ROWS = 1024


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from a fixed start."""
    centroids = sample[np.random.default_rng(0).permutation(len(sample))[:count]].copy()
    for _ in range(rounds):
        nearest = _nearest(sample, centroids)
        sums, sizes = np.zeros_like(centroids), np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, sample)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * vectors @ centroids.T, axis=1)


def cells_to_visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells in the order of first[i] + second[j], highest first, until they hold ``wanted`` vectors."""
    order, other = np.argsort(-first), np.argsort(-second)
    heap, found, held = [(-(first[order[0]] + second[other[0]]), 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(order[i] * len(second) + other[j])
        if sizes[cell]:
            found.append(cell)
            held += sizes[cell]
        if j + 1 < len(other):
            heapq.heappush(heap, (-(first[order[i]] + second[other[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(order):
            heapq.heappush(heap, (-(first[order[i + 1]] + second[other[0]]), i + 1, 0))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _leading(found: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Keep what scores no lower than the (k + 1)-th best of its query."""
    query, score = found.column(0).to_numpy(), found.column(2).to_numpy()
    order = np.lexsort((-score, query))
    query, score = query[order], score[order]
    first = np.searchsorted(query, query)
    last = np.minimum(first + k, np.searchsorted(query, query, "right") - 1)
    return found.take(pa.array(order[score >= score[last]]))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, centroids: int = 16, share: float = 0.7, sample_rows: int = 10_000) -> DataFrame:
    """The ``k`` vectors found nearest to each query, the query's own row left out.

    Both tables have vec_id and embedding. Returns query_id, rank from 1, vec_id
    and score, the inner product in double precision; ties go to the smaller
    vec_id. Each query is compared with at least ``share`` of the distinct vectors,
    and with enough of them to find ``k``, or all others if there are fewer.
    The default finds over 0.9 of the true neighbours even among random vectors of
    64 components, which have no clusters to use; embeddings with clusters need less.

    Vectors that are null or all zero, or hold null or non-finite components,
    take no part, and neither do rows without an id. Vectors must have one
    length. Empty tables give an empty table.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    vectors = vectors.filter(usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    queries = queries.filter(usable).select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<double>"))
    schema = "query_id long, rank int, vec_id long, score double"

    sample = sample_by_hash(vectors, "vec_id", sample_rows).select("embedding").toArrow().column(0).combine_chunks()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], schema)
    sample = _matrix(sample)
    half = sample.shape[1] // 2
    books = [fit_centroids(part, centroids) for part in (sample[:, :half], sample[:, half:])]

    @F.arrow_udf("int")
    def cell(rows: pa.Array) -> pa.Array:
        points = _matrix(rows)
        return pa.array((_nearest(points[:, :half], books[0]) * len(books[1]) + _nearest(points[:, half:], books[1])).astype(np.int32))

    # A query's own row may be among a vector's smallest ids, hence k + 1.
    smallest = vectors.withColumn("place", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).filter(F.col("place") <= k + 1)
    distinct = smallest.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    index = stored(distinct.withColumn("cell", cell("embedding")), "index")
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for row in index.groupBy("cell").count().collect():  # one row a cell
        sizes[row["cell"]] = row["count"]

    @F.arrow_udf("array<int>")
    def visits(rows: pa.Array) -> pa.Array:
        points = _matrix(rows)
        first, second = points[:, :half] @ books[0].T, points[:, half:] @ books[1].T
        wanted = max(share * sizes.sum(), k + 1)  # the query's own vector is among them
        return pa.array([cells_to_visit(a, b, sizes, wanted) for a, b in zip(first, second)], pa.list_(pa.int32()))

    def in_blocks(rows: DataFrame, key: str) -> DataFrame:
        """Pack the rows of a cell into blocks of about BLOCK_ROWS rows."""
        counts = F.element_at(F.array(*[F.lit(int(-(-n // BLOCK_ROWS)) or 1) for n in sizes]), F.col("cell") + 1)
        return rows.withColumn("block", F.pmod(F.xxhash64(key), counts))

    blocks = in_blocks(index, "embedding").groupBy("cell", "block").agg(F.collect_list(F.struct("ids", "embedding")).alias("rows"))
    asked = queries.withColumn("cell", F.explode(visits("embedding"))).withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(-(-queries.count() // BLOCK_ROWS) or 1)))
    asked = asked.groupBy("cell", "part").agg(F.collect_list(F.struct("query_id", "embedding")).alias("queries"))

    def best(batches):
        for batch in batches:
            found = []
            for asking, rows in zip(batch.column(0), batch.column(1)):
                asking, rows = asking.values, rows.values
                scores = _matrix(asking.field(1)) @ _matrix(rows.field(1)).T
                # Every vector that ties with the last place stays, as smaller ids win ties.
                place = min(k, scores.shape[1] - 1)
                last = -np.partition(-scores, place, axis=1)[:, place]
                query, vector = np.nonzero(scores >= last[:, None])
                columns = [asking.field(0).take(pa.array(query)), rows.field(0).take(pa.array(vector)), pa.array(scores[query, vector])]
                found.append(pa.RecordBatch.from_arrays(columns, ["query_id", "ids", "score"]))
            if found:
                yield _leading(pa.Table.from_batches(found).combine_chunks().to_batches()[0], k)

    pairs = asked.join(blocks, "cell").select("queries", "rows").mapInArrow(best, "query_id long, ids array<long>, score double")
    found = pairs.select("query_id", F.explode("ids").alias("vec_id"), "score").filter("query_id <> vec_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
