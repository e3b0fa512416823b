"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt out in blocks. A block sorts its vectors once along every
dimension. A query then goes down these lists from the end that suits the sign
of its own component, scores each vector it meets, and stops once its k-th best
score beats the bound: the score of an imagined vector made of the values the
lists have reached. The best of all blocks are ranked at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from abode.llm.common import read_table, store

K = 10
SCALE = 1024
BLOCK = 8_192
QUERY_BLOCK = 2_048
# Integers below this are exact as doubles, so the fast matrix product is too.
_EXACT = 2.0**53


class SortedLists:
    """A block of integer vectors, sorted along each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.down = np.argsort(-self.vectors, axis=0, kind="stable")
        self.peak = float(np.abs(self.vectors).max(initial=0))

    def search(self, query: np.ndarray, k: int, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors, ties to the smaller id,
        leaving out the vector called ``own``."""
        n, dims = self.vectors.shape
        used = np.flatnonzero(query)
        exact = self.peak * float(np.abs(query).max(initial=0)) * dims < _EXACT
        weights = query if exact else np.array([int(x) for x in query], object)
        values = self.vectors if exact else self.vectors.astype(object)
        seen, found, scores = np.zeros(n, bool), np.zeros(0, np.int64), np.zeros(0, weights.dtype)
        if own is not None:
            seen[self.ids == own] = True
        depth, step = 0, 4 * k
        lists = np.where(query[used] > 0, self.down[:, used], self.down[::-1, used])
        while depth < n:
            end = min(n, depth + step) if len(used) else n
            met = np.unique(lists[depth:end]) if len(used) else np.arange(n)
            met = met[~seen[met]]
            seen[met] = True
            found, scores = np.append(found, met), np.append(scores, values[met] @ weights)
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
            depth, step = end, 2 * step
            # An unseen vector may tie with the bound and have a smaller id.
            if depth < n and len(found) == k and scores[-1] > values[lists[depth - 1], used] @ weights[used]:
                break
        return self.ids[found], scores


def nearest(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers as
    doubles. A query never finds the vector of its own id. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and with fewer than ``k`` candidates all are returned.
    Vectors of another length than the query's are no candidates. Repeated
    rows are separate candidates, but a repeated query counts once. Rows
    without an id take no part, since nothing could name them.
    """
    vectors = vectors.where("vec_id is not null")
    queries = queries.where("vec_id is not null").select("vec_id", "vector").distinct()
    blocks = lambda n, size: max(1, -(-n // size))
    across, down = blocks(vectors.count(), BLOCK), blocks(queries.count(), QUERY_BLOCK)
    spread = lambda size, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(size)).cast("int")
    every = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    place = ["block", "queries", "size"]
    size = F.size("vector").alias("size")
    left = vectors.select(spread(across, 0).alias("block"), every(down).alias("queries"), size, "vec_id", "vector")
    right = queries.select(every(across).alias("block"), spread(down, 1).alias("queries"), size, "vec_id", "vector")

    def matrix(table: pa.Table) -> np.ndarray:
        rows = table["vector"].combine_chunks()
        flat = rows.flatten().to_numpy()
        return flat.reshape(len(rows), len(flat) // len(rows))

    def search(some: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if some.num_rows and asked.num_rows:
            lists = SortedLists(some["vec_id"].to_numpy(), matrix(some))
            for query, vector in zip(asked["vec_id"].to_pylist(), matrix(asked)):
                ids, scores = lists.search(vector, k, query)
                out[0] += [query] * len(ids)
                out[1] += ids.tolist()
                out[2] += [int(s) for s in scores]
        return pa.table([pa.array(x, pa.int64()) for x in out], ["query_id", "vec_id", "score"])

    local = left.groupBy(*place).cogroup(right.groupBy(*place)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all ``embeddings`` for every hundredth of them.

    Components are scaled and rounded down to whole numbers. Vectors that are
    null, or hold a null or a number that is not finite, take no part.
    """
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("double"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = store(read_table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & ~bad).select("vec_id", whole.alias("vector")), "vectors")
    return nearest(rows.where("vec_id % 100 = 0"), rows)
