"""Connected components of a distributed edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlab.llm.scratch import Scratch


class Groups:
    """Union-find over the rows of one task; the smallest member leads."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(self, x: int, y: int) -> bool:
        """Join two groups; False if they were one already."""
        x, y = self.find(x), self.find(y)
        if x == y:
            return False
        self.parent[max(x, y)] = min(x, y)
        return True

    def roots(self) -> np.ndarray:
        return np.array([self.find(x) for x in range(len(self.parent))], np.int64)


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Label every node of ``edges(layer, a, b)`` with its component's smallest
    node: returns ``layer, node, component``.  Layers are separate graphs over
    the same node ids.  Nodes without an edge are not returned.

    Large-star and small-star steps alternate until every edge points from a
    node to the smallest node of its component.  A node of any degree is a
    minimum per key and a join, so no task holds all neighbours of a hub.
    """
    state = edges.where("a <> b").select("layer", F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before, turn = scratch.table(f"{name}-0", state), None, 0
    while True:
        both = state.union(state.select("layer", F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("layer", "a").agg(F.min("b").alias("m")).select("layer", "a", F.least("a", "m").alias("m"))
        large = both.join(least, ["layer", "a"]).where("b > a").select("layer", F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        lower = large.groupBy("layer", "a").agg(F.min("b").alias("m"))
        small = large.join(lower, ["layer", "a"]).select(
            "layer", F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        ).select("layer", "e.a", "e.b").where("a <> b").distinct()
        turn += 1
        state = scratch.table(f"{name}-{turn}", small)
        scratch.drop(f"{name}-{turn - 1}")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("layer", "a", "b").cast("decimal(38,0)")), F.countDistinct("layer", "a")).first()
        if tuple(now) == before or now[0] == 0:
            return state.select("layer", F.col("a").alias("node"), F.col("b").alias("component")).union(
                state.select("layer", F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = tuple(now)
