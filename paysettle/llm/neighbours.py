"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order.  Every pivot has an inverted file
that lists the vectors near it with the pivot's place in their order.  A query reads the
files of its own nearest pivots, which gives the footrule distance between its order and
that of every vector; the closest orders are then ranked by true distance.

Vectors lie in blocks of bounded size, each with its own inverted files, and queries come
to every block in groups of bounded size, so memory does not depend on the input.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysettle.sources.tables import read_table

PIVOTS = 256
ORDER_LENGTH = 64
BLOCK_VECTORS = 65_536
BLOCK_QUERIES = 4096
# Orders that are ranked by true distance: so many in each block, and a share of it. All orders
# that are hardly less close than the last of these are ranked too: in a large group of near
# copies the orders are almost the same and say little about who is nearest.
LEAST_RERANKED, RERANKED_SHARE = 256, 0.12
HARDLY_LESS_CLOSE = 8
QUERY_STEP = 100


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) of vectors that can be compared: no null, infinite or missing part, not all zero."""
    parts = F.col("embedding").cast("array<double>")
    return (vectors.select("vec_id", parts.alias("v"))
            .filter(F.col("vec_id").isNotNull() & F.col("v").isNotNull())
            .filter(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                    & F.exists("v", lambda x: x != 0)))


def spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different points, each the farthest from those before it."""
    chosen, distance = [0], np.full(len(points), np.inf)
    while len(chosen) < n:
        distance = np.minimum(distance, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        if distance.max() <= 0:
            break
        chosen.append(int(distance.argmax()))
    return points[chosen]


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """``PIVOTS`` spread-out vectors of eight times as many, which are drawn by a hash of their ids.

    Drawn at random, most pivots would lie in a large group of near copies and tell
    nothing about the rest.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * PIVOTS).select("v").collect()
    return spread_out(np.array([row.v for row in rows]), PIVOTS) if rows else np.empty((0, 0))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    distance = (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :ORDER_LENGTH]


class InvertedFiles:
    """For each pivot, the vectors of a block near it and its place in their order."""

    def __init__(self, orders: np.ndarray, pivots: int):
        n, self.depth = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.vector, self.place = np.divmod(by_pivot, self.depth)
        self.first = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))
        self.n = n

    def closeness(self, order: np.ndarray) -> np.ndarray:
        """Half of what each vector's footrule distance to ``order`` lies below the largest possible.

        A pivot in both orders brings them closer by twice the order's length less its
        later place; pivots missing from an order count as just behind its end.
        """
        total = np.zeros(self.n, dtype=np.int64)
        for place, pivot in enumerate(order.tolist()):
            file = slice(self.first[pivot], self.first[pivot + 1])
            total[self.vector[file]] += self.depth - np.maximum(self.place[file], place)
        return total


def _search_block(pivots: np.ndarray, k: int) -> Callable:
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors = vectors.sort_values("vec_id", ignore_index=True)
        # Of equal vectors only the k + 1 smallest ids can be among a query's k nearest.
        copy = vectors.groupby(vectors["v"].map(np.ndarray.tobytes), sort=False).cumcount()
        vectors = vectors[copy <= k]
        ids, points = vectors["vec_id"].to_numpy(), np.vstack(vectors["v"].to_list())
        files = InvertedFiles(nearest_pivots(points, pivots), len(pivots))
        wanted = np.vstack(queries["v"].to_list())
        reranked = LEAST_RERANKED + int(RERANKED_SHARE * len(ids))
        found = []
        for query, point, order in zip(queries["vec_id"].tolist(), wanted, nearest_pivots(wanted, pivots)):
            closeness = files.closeness(order)
            closeness[ids == query] = -1
            last = np.partition(closeness, -reranked)[-reranked] - HARDLY_LESS_CLOSE if reranked < len(ids) else 0
            near = np.flatnonzero(closeness >= max(last, 0))
            score = np.sqrt(((points[near] - point) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found)
    return search


def nearest_neighbours(vectors: DataFrame, k: int = 10, step: int = QUERY_STEP) -> DataFrame:
    """The ``k`` nearest vectors found for every row of ``vectors`` whose vec_id is divisible by ``step``.

    Distance is Euclidean; a vector is no neighbour of its own id, ties go to the smaller
    id.  Null ids, and vectors that are null, zero or hold a null or non-finite number,
    take no part; of repeated ids one vector stays.  All vectors have the same length.
    """
    usable = usable_vectors(vectors).dropDuplicates(["vec_id"])
    queries = usable.filter(F.pmod("vec_id", F.lit(step)) == 0)
    pivots = choose_pivots(usable)
    vector_blocks = max(1, -(-usable.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def spread(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Put each row into one block and send it to every block of the other side."""
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))))

    asked = spread(queries, "_q", query_blocks, "_v", vector_blocks).groupBy("_q", "_v")
    stored = spread(usable, "_v", vector_blocks, "_q", query_blocks).groupBy("_q", "_v")
    found = asked.cogroup(stored).applyInPandas(
        _search_block(pivots, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours among the embeddings of a folder of tables."""
    return nearest_neighbours(read_table(spark, root, "embeddings"))
