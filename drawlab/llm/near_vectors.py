"""Near-duplicate vectors by an exact metric range join.

On the unit sphere, a cosine of c is a distance of sqrt(2 - 2c), so vectors
link if they are within that radius.  Pivot vectors split the space into cells,
one for the vectors nearest to each pivot.  By the triangle inequality, a vector
can have partners in a cell only if it lies within the radius of the cell's
boundary; it is copied there, and every cell then finds all links of its own
vectors independently of the others.  Cells are cut into tiles of bounded size.
Tiles return counts and a spanning forest of their links, never the pairs.

Vectors with few near relatives in many dimensions lie close to most boundaries.
The copies then approach all rows times the number of cells, the price of an
exact answer; cells are therefore as large as a tile can be.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlab.llm.components import connected_components
from drawlab.llm.scratch import Scratch

CELL = 8_192  # vectors in a cell, about, and in each side of a tile
MOST_PIVOTS = 1_024
CLOSEST = 1e-3  # distance that two pivots have at least
BORDER = 1e-9  # more than rounding, of some 1e-15 divided by CLOSEST, can move a vector from a cell's border
ROUNDING = 1e-5  # that single precision may be off by; closer pairs are decided in double precision


def usable(vector: Column, zero: bool = False) -> Column:
    """Whether a vector has components, all finite, and (unless ``zero``) not all 0."""
    wide = vector.cast("array<double>")
    good = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    if not zero:
        good &= F.exists(wide, lambda x: x != 0)
    return F.coalesce((F.size(vector) > 0) & good, F.lit(False))


def stacked(column: pa.Array | pd.Series) -> np.ndarray:
    """Rows of a binary column of doubles as a matrix."""
    raw = list(column)
    return np.frombuffer(b"".join(raw), np.float64).reshape(len(raw), -1) if raw else np.zeros((0, 1))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distinct(pivots: np.ndarray) -> np.ndarray:
    """Pivots without those that nearly coincide with an earlier one: the border
    between two such cells would be lost in rounding."""
    kept: list[int] = []
    for i, pivot in enumerate(pivots):
        if not kept or np.linalg.norm(pivots[kept] - pivot, axis=1).min() > CLOSEST:
            kept.append(i)
    return pivots[kept]


def _cells(pivots: np.ndarray, radius: float):
    """Each vector's own cell, then the cells within the radius of which it lies."""
    pivots = _distinct(pivots)
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)

    def deal(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(np.array(batch.column(1).flatten().to_numpy(zero_copy_only=False), np.float64).reshape(batch.num_rows, -1))
            squares = 2 - 2 * unit @ pivots.T
            own = squares.argmin(1)
            with np.errstate(divide="ignore", invalid="ignore"):
                beyond = (squares - squares[np.arange(len(own)), own][:, None]) / (2 * apart[own])
            near = ~(beyond > radius + BORDER)
            near[np.arange(len(own)), own] = True
            row, cell = np.nonzero(near)
            raw = pa.array([x.tobytes() for x in unit], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(2).take(pa.array(row)), raw.take(pa.array(row)), pa.array(cell, pa.int32()), pa.array(cell == own[row])],
                ["id", "copies", "unit", "cell", "home"],
            )

    return deal


def _spanning(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest member of each row's group under the links a-b."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after


def _tile_links(threshold: float):
    def links(tile: pd.DataFrame) -> pd.DataFrame:
        ids, copies, home = tile["id"].to_numpy(), tile["copies"].to_numpy(), tile["side"].to_numpy() == 0
        unit = stacked(tile["unit"])
        mine, others = np.flatnonzero(home), np.flatnonzero(~home)
        short = unit.astype(np.float32)
        count, a, b = np.zeros(len(tile), np.int64), [], []
        for part in np.array_split(mine, len(mine) // 512 + 1):
            x, y = np.nonzero(short[part] @ short[others].T >= threshold - ROUNDING)
            x, y = part[x], others[y]
            exact = np.concatenate([np.einsum("ij,ij->i", unit[x[i : i + 50_000]], unit[y[i : i + 50_000]]) for i in range(0, len(x), 50_000)] or [np.zeros(0)])
            good = (exact >= threshold) & (ids[x] != ids[y])
            x, y = x[good], y[good]
            count += np.bincount(x, copies[y], len(tile)).astype(np.int64)
            root = _spanning(x, y, len(tile))
            joined = np.flatnonzero(root != np.arange(len(tile)))
            a.append(joined)
            b.append(root[joined])
        a, b = np.concatenate(a), np.concatenate(b)
        root = _spanning(a, b, len(tile))
        linked = np.flatnonzero((count > 0) | (root != np.arange(len(tile))))
        return pd.DataFrame({"id": ids[linked], "other": ids[root[linked]], "n_links": count[linked]})

    return links


def near_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    Returns for every row the id, ``n_links`` (other rows linked to it
    directly), ``component_id`` (the smallest id that links lead to, its own
    included) and ``kept`` (whether the id is that one).  Vectors that are null,
    empty or zero, or hold null or non-finite components, link with nothing, as
    do vectors of different lengths and rows with a null id.  Equal vectors are
    compared once.  Rows that repeat an id with other vectors share all links.
    """
    scratch, spark = Scratch(rows.sparkSession, "near-vectors"), rows.sparkSession
    id_, vector = F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
    table = scratch.table("rows", rows.select(id_.alias("id"), F.when(usable(vector) & id_.isNotNull(), vector).alias("vector")))
    unique = scratch.table("unique", table.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    unique = unique.select("id", "vector", "copies", F.size("vector").alias("length"))
    found = None
    for length, size in sorted(tuple(r) for r in unique.groupBy("length").count().collect()):
        same = unique.where(F.col("length") == length)
        pivots = same.orderBy(F.xxhash64("id"), "id").limit(min(MOST_PIVOTS, -(-size // CELL))).select("vector").collect()
        deal = _cells(_unit(np.array([r.vector for r in pivots], np.float64)), float(np.sqrt(2 - 2 * threshold)))
        dealt = same.select("id", "vector", "copies").mapInArrow(deal, "id long, copies long, unit binary, cell int, home boolean")
        dealt = scratch.table(f"dealt-{length}", dealt)
        sizes = dealt.groupBy("cell").agg(F.sum(F.col("home").cast("int")).alias("own"), F.count("*").alias("all")).selectExpr(
            "cell", f"cast(ceil(own / {CELL}) as int) as owns", f"cast(ceil(all / {2 * CELL}) as int) as alls"
        ).where("owns > 0")
        sided = dealt.join(F.broadcast(sizes), "cell")  # a row for each of MOST_PIVOTS cells at most
        own = sided.where("home").selectExpr("id", "copies", "unit", "cell", "0 as side", "cast(pmod(xxhash64(id), owns) as int) as i", "explode(sequence(0, alls - 1)) as j")
        other = sided.selectExpr("id", "copies", "unit", "cell", "1 as side", "explode(sequence(0, owns - 1)) as i", "cast(pmod(xxhash64(id, 1), alls) as int) as j")
        part = own.union(other).groupBy("cell", "i", "j").applyInPandas(_tile_links(threshold), "id long, other long, n_links long")
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], "id long, other long, n_links long")
    found = scratch.table("found", found)
    groups = connected_components(found.selectExpr("0 as layer", "id as a", "other as b"), scratch, "groups").selectExpr("node as id", "component")
    links = found.groupBy("id").agg(F.sum("n_links").alias("links"))
    known = unique.join(links, "id", "left").join(groups, "id", "left").selectExpr(
        "vector", "coalesce(links, 0) + copies - 1 as n_links", "coalesce(component, id) as component_id"
    )
    return table.join(known, "vector", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
