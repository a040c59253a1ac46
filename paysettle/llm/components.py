"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysettle.sources.store import RunStore


def connected_components(edges: DataFrame, store: RunStore, name: str = "components") -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the smallest node it reaches.

    Large-star and small-star steps in turn: every node links its larger neighbours, then
    its smaller ones, to the smallest neighbour, until each component is one star.  Every
    round is written to ``store``; only a row count and a checksum reach the caller.
    """

    def star(rows: DataFrame, larger: bool) -> DataFrame:
        """Rows (v, u): link the neighbours u of v to the smallest node around v."""
        least = rows.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("m"))
        linked = rows.join(least, "v")
        if larger:
            linked = linked.filter("u > v").select(F.col("u").alias("a"), F.col("m").alias("b"))
        else:
            linked = (linked.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b")))
        return linked.filter("a != b").distinct()

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = store.write(f"{name}-0", edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .filter("a != b").distinct())
    before, now, turn = None, state(current), 0
    while now != before:
        turn += 1
        both = current.select(F.col("a").alias("v"), F.col("b").alias("u")).union(
            current.select(F.col("b").alias("v"), F.col("a").alias("u")))
        large = star(both, larger=True)
        current = store.write(f"{name}-{turn}", star(large.select(F.col("a").alias("v"), F.col("b").alias("u")), False))
        before, now = now, state(current)
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
