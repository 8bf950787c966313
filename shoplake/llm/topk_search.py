"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into blocks. A block keeps one list per dimension, sorted by
that component. For a query the lists are read from their better end, some rows
at a time; every vector met is scored in full. No vector still unseen can score
more than the query times the components reached, so reading stops once that
bound is below the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
QUERY_ROWS = 2048
READ_ROWS = 32
EXACT = float(2**53)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def to_integers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("bigint"))


class SortedLists:
    """A block of vectors with one sorted list of rows per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.down = np.argsort(-self.vectors, axis=0, kind="stable")
        largest = float(np.abs(self.vectors).max(initial=0))
        self.exact_below = EXACT / max(1.0, largest * self.vectors.shape[1])
        self.floats = self.vectors.astype(np.float64)

    def scores(self, rows: np.ndarray | slice, query: np.ndarray) -> np.ndarray:
        """Exact inner products: in floating point where every sum stays exact, else in whole numbers."""
        if np.abs(query).max(initial=0) < self.exact_below:
            return (self.floats[rows] @ query.astype(np.float64)).astype(np.int64)
        exact = self.vectors[rows].astype(object) @ query.astype(object)
        return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best vectors, equal scores by smaller id."""
        n, used = len(self.ids), np.flatnonzero(query)
        lists = np.where(query[used] > 0, self.down[:, used], self.down[::-1, used])
        seen = self.ids == query_id
        best_rows, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, READ_ROWS
        while not seen.all():
            if depth >= n or not len(used):
                rows = np.flatnonzero(~seen)  # a query of zeros scores all alike
            else:
                met = np.zeros(n, bool)
                met[lists[depth: depth + step]] = True
                rows = np.flatnonzero(met & ~seen)
            seen[rows] = True
            best_rows, best = np.concatenate((best_rows, rows)), np.concatenate((best, self.scores(rows, query)))
            keep = np.lexsort((best_rows, -best))[:k]
            best_rows, best = best_rows[keep], best[keep]
            depth, step = depth + step, 2 * step
            if len(best) == k and len(used) and depth < n:
                reached = self.vectors[lists[depth - 1], used].astype(object) @ query[used].astype(object)
                if reached < int(best[-1]):
                    break
        return self.ids[best_rows], best


def _table(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors; of rows that share an id, the one with the smallest vector."""
    ids, vectors = frame["id"].to_numpy(np.int64), np.stack(frame["vector"].to_list()).astype(np.int64)
    order = np.lexsort((*vectors.T[::-1], ids))
    first = order[np.concatenate(([True], ids[order][1:] != ids[order][:-1]))]
    return ids[first], vectors[first]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS,
          query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, except the query's own id.

    Both tables have ``id`` (long, not null) and ``vector`` (array of longs, all of
    one length). Returns query_id, rank from 1, id and score; equal scores go by
    smaller id, fewer candidates give fewer rows. Of rows that share an id, the one
    with the smallest vector counts. Scores beyond 64 bits are held at their limits.

    Queries meet vectors block by block: every pair of blocks is one task's work
    of bounded size, and sends on at most ``k`` rows per query.
    """
    n_blocks = max(1, -(-vectors.count() // block_rows))
    n_queries = max(1, -(-queries.count() // query_rows))
    deal = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("id", "vector", deal(n_blocks, 1).alias("block"), every(n_queries).alias("part"))
    right = queries.select("id", "vector", deal(n_queries, 2).alias("part"), every(n_blocks).alias("block"))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            lists = SortedLists(*_table(block))
            for query_id, query in zip(*_table(asked), strict=True):
                ids, scores = lists.top(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    best = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInPandas(
        search, "query_id bigint, id bigint, score bigint")
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(embeddings: DataFrame, k: int = 10, scale: int = 1024, query_every: int = 100) -> DataFrame:
    """For each ``query_every``-th vector id, the ``k`` best other vectors by integer inner product."""
    vectors = embeddings.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint").alias("id"), to_integers(F.col("embedding"), scale).alias("vector"))
    found = top_k(vectors, vectors.where(F.col("id") % query_every == 0), k)
    return found.withColumnRenamed("id", "vec_id")
