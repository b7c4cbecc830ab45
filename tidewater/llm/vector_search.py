"""Exact top-k search by inner product over sorted lists.

Vectors are dealt into blocks. A block keeps, for every component, the order of
its vectors by that component. For a query these are lists sorted by how much a
component adds to the score (read from the other end where the query's own
component is negative). The lists are only read from the top down. What has been
read of a vector, with the best and the worst that unread components can add,
bounds its score from above and below. Reading stops once all but a short list
of vectors have upper bounds below the k-th lower bound; the short list's scores
are then worked out in full.

All queries of a query block read the lists together, as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import read_table, ship_package, stored

SCALE = 1024
TOP = 10
QUERY_EVERY = 100
VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 512
# Share of each list read before bounds are compared for the first time; it doubles each time.
FIRST_DEPTH = 1 / 16
SHORT_LIST = 64


class SortedLists:
    """One block's vectors with every component's order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self._values = vectors.astype(np.float64)
        order = np.argsort(-vectors, axis=0, kind="stable")
        self._rank = np.empty_like(order)
        np.put_along_axis(self._rank, order, np.arange(len(ids))[:, None], axis=0)
        self._sorted = np.take_along_axis(self._values, order, axis=0)

    def _bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of all scores (vectors x queries) after reading
        ``depth`` entries of every list."""
        count = len(self.ids)
        lower, upper = np.zeros((2, count, len(queries)))
        for weights, read, ahead, last in (
                (np.maximum(queries, 0), self._rank < depth, self._sorted[min(depth, count - 1)], self._sorted[-1]),
                (np.minimum(queries, 0), self._rank >= count - depth, self._sorted[max(0, count - 1 - depth)],
                 self._sorted[0])):
            lower += np.where(read, self._values, last) @ weights.T
            upper += np.where(read, self._values, ahead) @ weights.T
        return lower, upper

    def search(self, query_ids: np.ndarray, queries: np.ndarray, top: int) -> Iterator[tuple[int, int, int]]:
        """``query_id, vec_id, score`` of each query's best vectors in this block,
        without vectors of the query's own id."""
        count = len(self.ids)
        open_queries, depth = np.arange(len(queries)), max(1, int(count * FIRST_DEPTH))
        weights = queries.astype(np.float64)
        # more than what rounding can add to a bound
        slack = 1e-12 * np.abs(weights) @ np.abs(self._values).max(axis=0)
        while len(open_queries):
            depth = min(depth, count)
            lower, upper = self._bounds(weights[open_queries], depth)
            own = self.ids[:, None] == query_ids[open_queries][None, :]
            lower[own] = upper[own] = -np.inf
            kth = np.partition(lower, count - top, axis=0)[count - top] if count > top else np.full(
                len(open_queries), -np.inf)
            possible = (upper >= kth - slack[open_queries]) & ~own
            done = (possible.sum(axis=0) <= max(SHORT_LIST, 2 * top)) | (depth == count)
            for at in np.flatnonzero(done):
                query = open_queries[at]
                rows = np.flatnonzero(possible[:, at])
                scores = self.vectors[rows] @ queries[query]
                for row in np.lexsort((self.ids[rows], -scores))[:top]:
                    yield int(query_ids[query]), int(self.ids[rows[row]]), int(scores[row])
            open_queries, depth = open_queries[~done], 2 * depth


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: each component x as floor(scale * x). Leaves out
    vectors that are null, or hold null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def _blocks(vectors: DataFrame, count: int, size: int, name: str) -> DataFrame:
    """``<name>, ids, components``: the vectors in blocks of about ``size``, as
    binary arrays of longs."""
    blocks = max(1, -(-count // size))

    def pack(table: pa.Table) -> pa.Table:
        return pa.table({name: table[name].slice(0, 1),
                         "ids": pa.array([table["vec_id"].to_numpy().tobytes()], pa.binary()),
                         "components": pa.array([_matrix(table["vector"].to_pylist()).tobytes()], pa.binary())})

    dealt = vectors.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return stored(dealt.groupBy(name).applyInArrow(pack, f"{name} long, ids binary, components binary"), name)


def _matrix(rows: list[list[int]]) -> np.ndarray:
    """The rows side by side; shorter ones are filled up with zeros."""
    matrix = np.zeros((len(rows), max(map(len, rows), default=0)), dtype=np.int64)
    for row, values in zip(matrix, rows):
        row[:len(values)] = values
    return matrix


def best_matches(vectors: DataFrame, query_every: int = QUERY_EVERY, top: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: the highest inner products of every
    vector whose id is divisible by ``query_every`` with all others, ties to the
    smaller ``vec_id``. Takes ``vec_id, vector`` (longs). Rows that repeat an id are
    all found, but an id asks once, with the smallest of its vectors. Vectors of different
    length are compared as if the shorter one went on with zeros."""
    vectors = stored(vectors.where("vec_id is not null"), "whole-vectors")
    queries = vectors.where(F.col("vec_id") % query_every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    candidate_blocks = _blocks(vectors, vectors.count(), VECTORS_PER_BLOCK, "vector_block")
    query_blocks = _blocks(queries, queries.count(), QUERIES_PER_BLOCK, "query_block").select(
        F.col("ids").alias("query_ids"), F.col("components").alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, components, query_ids, asked_for = (
                    np.frombuffer(column[row].as_buffer(), dtype=np.int64) for column in batch.columns)
                left, right = components.reshape(len(ids), -1), asked_for.reshape(len(query_ids), -1)
                width = min(left.shape[1], right.shape[1])
                lists = SortedLists(ids, left[:, :width])
                found = list(zip(*lists.search(query_ids, right[:, :width], top))) or [(), (), ()]
                yield pa.record_batch([pa.array(column, pa.int64()) for column in found],
                                      ["query_id", "vec_id", "score"])

    # Every query block meets every block of vectors. Tasks read both from their files: a
    # broadcast would hold all queries in the driver's memory.
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    pairs = candidate_blocks.select("ids", "components").repartition(tasks).hint("shuffle_replicate_nl").crossJoin(query_blocks)
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    ship_package(spark)
    return best_matches(whole_vectors(read_table(spark, tables_dir, "embeddings")))
