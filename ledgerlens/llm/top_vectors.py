"""Exact nearest vectors by inner product with Fagin's threshold algorithm.

Vectors and queries are dealt into blocks, and every block of queries meets every block of
vectors once. A block of vectors has a sorted list for each dimension. A query reads all lists
downwards, from the end that its sign favours, and scores what it meets. No vector that is
still unseen can score more than the sum over the values that the lists have come to; once
the k-th result beats that sum, the block is done.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import table_path

VECTOR_BLOCK, QUERY_BLOCK = 8192, 4096


class SortedLists:
    """Lists of one block of vectors, read in steps that double in depth."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        n, dims = vectors.shape
        self.depths = [d for d in (1 << np.arange(4, 40)).tolist() if d < n] + [n]
        ranks = np.argsort(np.argsort(self.vectors, axis=0, kind="stable"), axis=0)
        ordered = np.sort(self.vectors, axis=0)
        self.low = [ordered[d - 1] for d in self.depths]
        self.high = [ordered[n - d] for d in self.depths]
        weights = 1 << np.arange(min(dims, 63), dtype=np.uint64)
        pack = lambda seen: np.stack([(seen[:, at : at + 63] * weights[: dims - at]).sum(1, dtype=np.uint64) for at in range(0, dims, 63)])
        # Bits for the dimensions in whose list a vector stands up to each depth, from either end.
        self.at_low = [pack(ranks < d) for d in self.depths]
        self.at_high = [pack(ranks >= n - d) for d in self.depths]
        self.signs = lambda wanted: pack(wanted[None, :])

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the k best vectors but the query's own, ties to the smaller ID."""
        up, down = self.signs(query > 0), self.signs(query < 0)
        open_, places, scores = self.ids != own, np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        for depth, low, high, at_low, at_high in zip(self.depths, self.low, self.high, self.at_low, self.at_high):
            seen = ((at_high & up) | (at_low & down)).any(0) if depth < len(self.ids) else np.ones(len(self.ids), bool)
            new = np.flatnonzero(seen & open_)
            open_[new] = False
            places, scores = np.concatenate([places, new]), np.concatenate([scores, self.vectors[new] @ query])
            if len(places) > k:
                best = np.lexsort((places, -scores))[:k] if len(places) < 4 * k else self._best(places, scores, k)
                places, scores = places[best], scores[best]
            if len(places) == k and scores.min() > np.where(query > 0, high, low) @ query:
                break
        best = np.lexsort((places, -scores))
        return places[best], scores[best]

    @staticmethod
    def _best(places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        enough = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return enough[np.lexsort((places[enough], -scores[enough]))[:k]]


def _matrix(table: pa.Table) -> np.ndarray:
    """Vectors as doubles where sums of products stay exact, else as Python's integers."""
    values = np.concatenate([np.zeros(0), *(chunk.flatten().to_numpy() for chunk in table.column("vector").chunks)]).reshape(len(table), -1)
    exact = not values.size or np.abs(values).max() ** 2 * values.shape[1] < 2**53
    return values if exact else np.array([[int(x) for x in row] for row in values], object)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers as doubles; a query's own
    ID is no result. Vectors that are null, empty or hold a null, NaN or infinity take no part, and
    vectors meet queries of their own length only. Scores must fit in 64 bits.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = lambda df: df.where("vec_id is not null and size(vector) > 0").where(~F.exists("vector", bad)).select(F.col("vec_id").cast("long"), "vector", F.size("vector").alias("dims"))
    vectors, queries = usable(vectors), usable(queries)
    blocks = [df.count() // size + 1 for df, size in ((vectors, VECTOR_BLOCK), (queries, QUERY_BLOCK))]
    spread = lambda df, own, other: df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])).alias(f"b{own}"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long"))).alias(f"b{other}"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(left) and len(right):
            lists = SortedLists(left.column("vec_id").to_numpy(), _matrix(left))
            for own, query in zip(right.column("vec_id").to_pylist(), _matrix(right)):
                places, scores = lists.top(query, own, k)
                for column, values in zip(found, ([own] * len(places), lists.ids[places].tolist(), map(int, scores))):
                    column.extend(values)
        return pa.table([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    keys = ("dims", "b0", "b1")
    found = spread(vectors, 0, 1).groupBy(*keys).cogroup(spread(queries, 1, 0).groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest stored embeddings for every fiftieth one, on components in steps of 1/256."""
    stored = spark.read.parquet(table_path(folder, "embeddings"))
    whole = stored.select("vec_id", F.transform("embedding", lambda x: F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), None)
                                                .otherwise(F.floor(256 * x.cast("double")).cast("double"))).alias("vector"))
    return top_products(whole, whole.where(F.col("vec_id") % 50 == 0))
