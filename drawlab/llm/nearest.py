"""Exact top-k search by inner product with a KD-tree in every shard.

Vectors are dealt into shards by hash.  A shard's tree splits at medians and
keeps the tight bounding box of every node.  The greatest inner product that a
box allows bounds what can be found in it; the most promising box is opened
first, and a search ends when no box left can reach the kth score.  Queries
first search the shard that they fall into; the kth score found there goes with
them to all other shards, which then have less to open.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlab.llm.near_vectors import stacked, usable
from drawlab.llm.scratch import Scratch

SHARD = 8_192  # vectors in a shard, about; queries in a block as well
LEAF = 256


class BoxTree:
    """Median splits along the widest side, with a tight box for every node."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        low, high = [], []
        todo = [(0, len(points), -1)]
        while todo:
            begin, end, parent = todo.pop()
            own = points[self.order[begin:end]]
            low.append(own.min(0))
            high.append(own.max(0))
            self.spans.append((begin, end))
            self.children.append(None)
            node = len(self.spans) - 1
            if parent >= 0:
                self.children[parent] = (*(self.children[parent] or ()), node)
            side = high[-1] - low[-1]
            if end - begin > LEAF and side.max() > 0:
                middle = (end - begin) // 2
                self.order[begin:end] = self.order[begin:end][np.argpartition(own[:, side.argmax()], middle)]
                todo += [(begin, begin + middle, node), (begin + middle, end, node)]
        self.low, self.high = np.array(low), np.array(high)
        self.points = points[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The greatest inner product of each query with any point of each box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, own: int, k: int, least: float) -> list[tuple[float, int]]:
        """The k best (score, -id) of at least ``least``, without the id ``own``."""
        best: list[tuple[float, int]] = []
        open_ = [(-bounds[0], 0)]
        while open_ and -open_[0][0] >= least:
            node = heapq.heappop(open_)[1]
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(open_, (-bounds[child], child))
                continue
            begin, end = self.spans[node]
            scores = self.points[begin:end] @ query
            for i in np.flatnonzero(scores >= least):
                found = (float(scores[i]), -int(ids[begin + i]))
                if found[1] == -own or found[0] < least:
                    continue
                (heapq.heappush if len(best) < k else heapq.heappushpop)(best, found)
                if len(best) == k:
                    least = max(least, best[0][0])
        return best


def _searcher(k: int):
    def search(key: tuple, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(queries):
            tree, ids = BoxTree(stacked(rows["vector"])), rows["id"].to_numpy()
            ids = ids[tree.order]
            asked = stacked(queries["vector"])
            for part in np.array_split(np.arange(len(asked)), len(asked) // 1024 + 1):
                for i, bounds in zip(part, tree.bounds(asked[part])):
                    own = int(queries["id"].iat[i])
                    out += [(own, -other, int(score)) for score, other in tree.search(asked[i], bounds, ids, own, k, queries["least"].iat[i])]
        return pd.DataFrame(out, columns=["query_id", "id", "score"]).astype("int64")

    return search


def top_inner_products(rows: DataFrame, is_query: str, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For every row that meets the SQL condition ``is_query``, the ``k`` other
    rows with the greatest inner product.

    Components x count as floor(``scale`` * x), so scores are whole numbers;
    they are exact below 2**53.  Returns ``query_id, rank`` (from 1), the other
    row's id and ``score``; ties go to the smaller id.  A query with fewer than
    ``k`` other rows gets all of them.  Vectors that are null or empty or hold
    null or non-finite components take no part, nor do rows with a null id;
    vectors of different lengths do not meet.
    """
    scratch = Scratch(rows.sparkSession, "nearest")
    id_, vector = F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
    good = rows.where(usable(vector, zero=True) & id_.isNotNull())
    whole = good.select(id_.alias("id"), F.transform(vector, lambda x: F.floor(x * scale).cast("double")).alias("whole"), F.coalesce(F.expr(is_query), F.lit(False)).alias("query"))

    @F.pandas_udf("binary")
    def packed(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda v: np.asarray(v, np.float64).tobytes())

    table = scratch.table("rows", whole.select("id", packed("whole").alias("vector"), "query"))
    count = table.agg(F.count("*"), F.coalesce(F.sum(F.col("query").cast("int")), F.lit(0))).first()
    shards, blocks = max(1, -(-count[0] // SHARD)), max(1, -(-count[1] // SHARD))
    length = F.length("vector").alias("length")
    dealt = table.select("id", "vector", length, F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = table.where("query").select(
        "id", "vector", length, F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("home"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block")
    )
    keys, result = ["length", "shard", "block"], "query_id long, id long, score long"

    def wave(queries: DataFrame) -> DataFrame:
        queries = queries.toDF(*queries.columns)  # both sides come from one table: give this one columns of its own
        return dealt.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(_searcher(k), result)

    first = scratch.table("first", wave(asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(float("-inf")))))
    reached = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("home"))).alias("shard")
    later = asked.join(reached, "id", "left").select("id", "vector", "length", "block", others, F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    found = first.union(wave(later)) if shards > 1 else first
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_column), "score"
    )
