"""Hard negatives: rows of another label that score nearly as high as a true partner.

Vectors are dealt into shards by hash, and every shard builds a tree.  A node
has several split points; each other vector belongs to the nearest one.  For every
split point the node keeps the range of its distances to each of its siblings'
subtrees.  A search wants the vectors in an annulus around the anchor: between the
distances that belong to the highest and the lowest score allowed.  Measured from
any split point, the annulus is a window of distances; a subtree whose range
does not meet the window is left out.  What remains is compared exactly in the leaves.

Inner products are made distances by one more component, which gives all of a
shard's vectors the same length: the greater the product, the smaller the distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlab.llm.near_vectors import stacked, usable
from drawlab.llm.scratch import Scratch

SHARD = 8_192  # vectors in a shard, about; searches in a block as well
LEAF = 256
SPLITS = 8
SLACK = 1e-6  # of the common length, for rounding in distances


class AnnulusTree:
    """Split points with the ranges of their distances to all subtrees of a node."""

    def __init__(self, points: np.ndarray):
        self.points = points
        squares = np.einsum("ij,ij->i", points, points)
        self.square = float(squares.max())
        self.lift = np.sqrt(np.maximum(self.square - squares, 0))
        self.slack = SLACK * np.sqrt(self.square) + 1e-9
        self.nodes: list[tuple] = []
        todo = [(np.arange(len(points)), None, 0)]
        while todo:
            rows, parent, branch = todo.pop()
            node = len(self.nodes)
            if parent is not None:
                self.nodes[parent][3][branch] = node
            split = self._split(rows) if len(rows) > LEAF else None
            if split is None:
                self.nodes.append((rows,))
                continue
            centres, apart, nearest = split
            parts = [np.flatnonzero(nearest == i) for i in range(len(centres))]
            low = np.array([apart[part].min(0) for part in parts]).T  # row: split point, column: subtree
            high = np.array([apart[part].max(0) for part in parts]).T
            self.nodes.append((centres, low, high, [0] * len(parts)))
            todo += [(rows[part], node, i) for i, part in enumerate(parts)]

    def _apart(self, rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        products = self.points[rows] @ self.points[centres].T + self.lift[rows][:, None] * self.lift[centres]
        return np.sqrt(np.maximum(2 * self.square - 2 * products, 0))

    def _split(self, rows: np.ndarray):
        """Split points far from each other, and each row's distances to them.
        None if the rows are all alike or nearly all of them would stay together."""
        some = rows[np.linspace(0, len(rows) - 1, 4 * SPLITS).astype(int)]
        between = self._apart(some, some)
        chosen = [0]
        while len(chosen) < SPLITS:
            far = between[chosen].min(0)
            if far.max() <= self.slack:
                break
            chosen.append(int(far.argmax()))
        centres = some[chosen]
        apart = self._apart(rows, centres)
        nearest = apart.argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        if counts.max() > 0.9 * len(rows) or not counts.all():
            return None
        return centres, apart, nearest


class _Search:
    """All searches of a block in one tree; keeps the best ``k`` of each."""

    def __init__(self, tree: AnnulusTree, ids: np.ndarray, labels: np.ndarray, asked: pd.DataFrame, vectors: np.ndarray, own_labels: np.ndarray, k: int, same: bool):
        self.tree, self.ids, self.labels, self.k, self.same = tree, ids, labels, k, same
        self.vectors, self.own, self.own_labels = vectors, asked["id"].to_numpy(), own_labels
        self.low, self.high = asked["low"].to_numpy(np.float64), asked["high"].to_numpy(np.float64)
        self.base = np.einsum("ij,ij->i", vectors, vectors) + tree.square
        with np.errstate(invalid="ignore"):
            self.near = np.sqrt(np.maximum(self.base - 2 * self.high, 0))
        self.row, self.score = np.full((len(asked), k), -1), np.zeros((len(asked), k))
        self.visit(0, np.arange(len(asked)))

    def visit(self, node: int, asked: np.ndarray) -> None:
        if len(self.tree.nodes[node]) == 1:
            return self.compare(self.tree.nodes[node][0], asked)
        centres, low, high, children = self.tree.nodes[node]
        away = np.sqrt(np.maximum(self.base[asked][:, None] - 2 * self.vectors[asked] @ self.tree.points[centres].T, 0))
        order = away.argsort(1)
        for turn in order.T:  # every search goes to its nearest subtrees first
            for branch in np.unique(turn):
                mine = np.flatnonzero(turn == branch)
                far = np.sqrt(np.maximum(self.base[asked[mine]] - 2 * self.low[asked[mine]], 0))[:, None] + self.tree.slack
                near = self.near[asked[mine]][:, None] - self.tree.slack
                window = away[mine]
                meets = (window - high[:, branch] <= far) & (low[:, branch] - window <= far) & (window + high[:, branch] >= near)
                mine = mine[meets.all(1)]
                if len(mine):
                    self.visit(children[branch], asked[mine])

    def compare(self, rows: np.ndarray, asked: np.ndarray) -> None:
        for part in np.array_split(asked, len(asked) * len(rows) // 4_000_000 + 1):
            scores = self.vectors[part] @ self.tree.points[rows].T
            good = (scores >= self.low[part][:, None]) & (scores <= self.high[part][:, None])
            good &= (self.labels[rows] == self.own_labels[part][:, None]) == self.same
            good &= self.ids[rows] != self.own[part][:, None]
            query, row = np.nonzero(good)
            if not len(query):
                continue
            held, rank = np.nonzero(self.row[part] >= 0)
            query, row, score = (np.concatenate(x) for x in (
                (part[held], part[query]), (self.row[part[held], rank], rows[row]), (self.score[part[held], rank], scores[query, row])
            ))
            order = np.lexsort((self.ids[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            best, last = rank < self.k, rank == self.k - 1
            self.row[query[best], rank[best]], self.score[query[best], rank[best]] = row[best], score[best]
            self.low[query[last]] = score[last]  # ties may still have a smaller id


def _searcher(k: int, same: bool):
    def search(key: tuple, rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({"search": [], "id": [], "score": []}).astype("int64")
        labels = pd.factorize(pd.concat([rows["label"], asked["label"]]))[0]
        ids = rows["id"].to_numpy()
        done = _Search(AnnulusTree(stacked(rows["vector"])), ids, labels[: len(rows)], asked, stacked(asked["vector"]), labels[len(rows) :], k, same)
        query, rank = np.nonzero(done.row >= 0)
        return pd.DataFrame({"search": asked["search"].to_numpy()[query], "id": ids[done.row[query, rank]], "score": done.score[query, rank].astype("int64")})

    return search


def _find(table: DataFrame, asked: DataFrame, shards: int, k: int, same: bool) -> DataFrame:
    """The best ``k`` rows of each search ``(search, id, label, vector, low, high)``."""
    blocks = max(1, -(-asked.count() // SHARD))
    length = F.length("vector").alias("length")
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    dealt = table.select("id", "label", "vector", length, shard, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = asked.select(
        "search", "id", "label", "vector", "low", "high", length,
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.pmod(F.xxhash64("search"), F.lit(blocks)).cast("int").alias("block"),
    )
    keys = ["length", "shard", "block"]
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_searcher(k, same), "search long, id long, score long")
    best = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
) -> DataFrame:
    """For each row that meets the SQL condition ``is_anchor`` and each of its best
    ``positives`` other rows of the same label: the best ``negatives`` rows of other
    labels that score at most as high as the positive, and at least
    ``least_percent`` of it.

    A score is the inner product with the anchor of components x taken as
    floor(``scale`` * x), exact below 2**53; ties go to the smaller id.  Returns
    ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``.  An anchor without positives, or a positive without negatives
    in reach, gives no row.  Rows take no part if their id or label is null, or their
    vector is null or empty or holds null or non-finite components.  Of rows that
    share an id, the one with the smallest label, then vector, counts.  Vectors of
    different lengths do not meet.  Other columns are read by ``is_anchor`` alone.
    """
    scratch = Scratch(rows.sparkSession, "negatives")
    vector = F.col(vector_column).cast("array<double>")
    good = rows.where(usable(vector, zero=True) & F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    whole = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
    chosen = good.groupBy(F.col(id_column).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label_column).cast("string").alias("label"), whole.alias("whole"), F.coalesce(F.expr(is_anchor), F.lit(False)).alias("anchor"))).alias("row")
    )

    @F.pandas_udf("binary")
    def packed(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda v: np.asarray(v, np.float64).tobytes())

    table = scratch.table("rows", chosen.select("id", "row.label", packed("row.whole").alias("vector"), "row.anchor"))
    shards = max(1, -(-table.count() // SHARD))
    anchors = table.where("anchor").select(F.col("id").alias("search"), "id", "label", "vector")
    ends = [F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")]
    partners = scratch.table("positives", _find(table, anchors.select("*", *ends), shards, positives, same=True))
    # Positives of equal score share their negatives.
    windows = partners.select(F.col("search").alias("id"), "score").distinct().join(anchors.drop("search"), "id").select(
        F.monotonically_increasing_id().alias("search"), "id", "label", "vector", "score",
        F.ceil(F.col("score") * least_percent / F.lit(100)).cast("double").alias("low"), F.col("score").cast("double").alias("high"),
    ).where("low <= high")
    windows = scratch.table("windows", windows)
    found = _find(table, windows, shards, negatives, same=False).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    near = found.join(windows.select("search", F.col("id").alias("anchor_id"), F.col("score").alias("positive_score")), "search")
    pairs = partners.select(F.col("search").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(near, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
