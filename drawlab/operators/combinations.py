"""How often each subset of numbers has been drawn together.

Two ways to count the in-pool subsets of a game, both on number masks; the
game's own shape decides, never the data:

* Few subsets in a draw: every draw meets a broadcast table of position
  subsets (at most 2^(n+1) rows) and the masks are counted by a
  partial-then-final aggregate.
* Many subsets in a draw of a small pool: a subset's count is the sum over
  all drawn sets that contain it.  The subsets are split by their highest
  numbers; each part holds its drawn sets in one array with a place for every
  subset of the ``LATTICE_NUMBERS`` lowest numbers, and one pass for each
  number adds the sets with it to those without.  The work hardly grows with
  the history, and no draw is expanded into its subsets.

Values outside the pool have no mask bit.  The subsets that hold one are
counted as arrays, from the few draws with such a value.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawlab.functions.masks import bit_of, mask_numbers
from drawlab.operators.frequency import draw_sets, store_positions_sql
from drawlab.spec import GAMES, GameSpec

# Target subset rows per task when spreading draws before the expansion.
ROWS_PER_TASK = 4_000_000
APPROX_RSD = 0.005

# Draws with more subsets than this are counted over the lattice, if 2^pool places are affordable.
EXPANDED_SUBSETS = 1_000
LATTICE_POOL = 30
LATTICE_NUMBERS = 20  # three arrays of 2^20 longs, 24 MB in a task

COUNT_COLUMNS = ["game", "k", "numbers", "frequency", "first_contest", "last_contest"]


def drawn_sets(draws: DataFrame) -> DataFrame:
    """Each draw's set: distinct non-null balls, ascending, with its size ``m``."""
    return draw_sets(draws).withColumn("m", F.size("numbers"))


def position_subsets(spark: SparkSession, ks: tuple[int, ...], spec: GameSpec) -> DataFrame:
    """Per set size m: every position subset ``pm`` of 0..m-1 whose size k is
    wanted.  Generated on Spark from ``range``; at most 2^(n+1) rows."""
    pm = F.col("id")
    return (
        spark.range(1, 1 << spec.n)
        .select(pm.alias("pm"), F.bit_count(pm).cast("int").alias("k"), F.length(F.bin(pm)).alias("top"))
        .where(F.col("k").isin(list(ks)))
        .select("pm", "k", F.explode(F.sequence(F.col("top"), F.lit(spec.n))).alias("m"))
    )


def subset_masks(draws: DataFrame, ks: tuple[int, ...], spec: GameSpec) -> DataFrame:
    """One row per draw and wanted subset of its in-pool numbers: contest, k, mask.

    Each draw first gets one bit column per set position (``b0``..); after
    the join a subset's mask is the sum of ``bit(pm, j) * b_j`` -- plain
    long arithmetic that stays inside whole-stage code generation.
    """
    spark = draws.sparkSession
    inside = F.filter("numbers", lambda x: x.between(1, spec.pool))
    sets = drawn_sets(draws).select("contest", inside.alias("numbers")).select(
        "contest",
        F.size("numbers").alias("m"),
        *[bit_of(F.try_element_at("numbers", F.lit(j + 1)), spec.pool).alias(f"b{j}") for j in range(spec.n)],
    )
    rows = draws.count() * sum(comb(spec.n, k) for k in ks)
    sets = sets.repartition(max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK)))
    # Broadcast: bounded by 2^(n+1) rows, independent of the data.
    joined = sets.join(F.broadcast(position_subsets(spark, ks, spec)), "m")
    mask = F.lit(0).cast("long")
    for j in range(spec.n):
        mask = mask + F.shiftright("pm", j).bitwiseAND(F.lit(1).cast("long")) * F.col(f"b{j}")
    return joined.select("contest", "k", mask.alias("mask"))


def lattice_counts(draws: DataFrame, ks: tuple[int, ...], spec: GameSpec, low: int = LATTICE_NUMBERS) -> DataFrame:
    """Per in-pool subset of a wanted size: k, mask, frequency, first_contest,
    last_contest.  A task holds 2^``low`` places for each of the three."""
    mask = F.aggregate("balls", F.lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(bit_of(x, spec.pool)))
    sets = _counted(draws.select("contest", mask.alias("mask")), "mask")
    n_parts, high = 1 << max(0, spec.pool - low), F.shiftright("mask", low)
    parts = F.sequence(F.lit(0).cast("long"), F.lit(n_parts - 1).cast("long"))
    # The partition count is named because the parts' output is far larger than
    # their input, from which Spark would choose too few; four for each part
    # keep most parts apart.
    cells = (
        sets.withColumn("part", F.explode(F.filter(parts, lambda p: p.bitwiseAND(high) == p)))
        .withColumn("place", F.col("mask").bitwiseAND(F.lit((1 << low) - 1)))
        .repartition(4 * n_parts, "part")
        .groupBy("part", "place")
        .agg(
            F.sum("frequency").alias("frequency"),
            F.min("first_contest").alias("first"),
            F.max("last_contest").alias("last"),
        )
    )

    def supersets(cells: pd.DataFrame) -> pd.DataFrame:
        limits, place = np.iinfo(np.int64), cells["place"].to_numpy()
        frequency = np.zeros(1 << low, np.int64)
        first, last = np.full(1 << low, limits.max), np.full(1 << low, limits.min)
        frequency[place], first[place], last[place] = cells["frequency"], cells["first"], cells["last"]
        for number in range(low):
            for counts, combine in ((frequency, np.add), (first, np.minimum), (last, np.maximum)):
                pairs = counts.reshape(-1, 2, 1 << number)
                combine(pairs[:, 0], pairs[:, 1], out=pairs[:, 0])
        masks = np.arange(1 << low) | (int(cells["part"].iloc[0]) << low)
        k = np.bitwise_count(masks)
        seen = np.flatnonzero((frequency > 0) & np.isin(k, ks))
        return pd.DataFrame(
            {"k": k[seen], "mask": masks[seen], "frequency": frequency[seen],
             "first_contest": first[seen], "last_contest": last[seen]}
        )

    return cells.groupBy("part").applyInPandas(
        supersets, "k int, mask bigint, frequency bigint, first_contest bigint, last_contest bigint"
    )


def _uses_lattice(ks: tuple[int, ...], spec: GameSpec) -> bool:
    return spec.pool <= LATTICE_POOL and sum(comb(spec.n, k) for k in ks) > EXPANDED_SUBSETS


def outside_subsets(draws: DataFrame, ks: tuple[int, ...], spec: GameSpec) -> DataFrame:
    """One row per draw and wanted subset that holds a value outside the pool:
    contest, k, numbers."""
    outside = lambda numbers: F.exists(numbers, lambda x: ~x.between(1, spec.pool))
    sets = drawn_sets(draws).where(outside("numbers"))
    joined = sets.join(F.broadcast(position_subsets(draws.sparkSession, ks, spec)), "m")
    chosen = F.filter("numbers", lambda x, i: F.getbit("pm", i) == 1)
    return joined.select("contest", "k", chosen.alias("numbers")).where(outside("numbers"))


def _counted(subsets: DataFrame, *key: str) -> DataFrame:
    return subsets.groupBy(*key).agg(
        F.count(F.lit(1)).alias("frequency"),
        F.min("contest").alias("first_contest"),
        F.max("contest").alias("last_contest"),
    )


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def subset_counts(draws: DataFrame, sizes: dict[str, tuple[int, ...]], specs=GAMES) -> DataFrame:
    """Per game, size k and observed subset ``numbers``: frequency,
    first_contest, last_contest.  Masks are decoded after the aggregation, so
    the array work runs once for each distinct subset."""
    frames = []
    for spec in specs:
        ks = sizes.get(spec.key)
        if not ks:
            continue
        one_game = draws.where(F.col("game") == spec.key)
        if _uses_lattice(ks, spec):
            inside = lattice_counts(one_game, ks, spec)
        else:
            inside = _counted(subset_masks(one_game, ks, spec), "k", "mask")
        frames.append(inside.withColumn("numbers", mask_numbers(F.col("mask"), spec.pool)).drop("mask"))
        frames.append(_counted(outside_subsets(one_game, ks, spec), "k", "numbers"))
        frames[-2:] = [f.select(F.lit(spec.key).alias("game"), *COUNT_COLUMNS[1:]) for f in frames[-2:]]
    return _stack(frames)


def configured_sizes(specs=GAMES) -> dict[str, tuple[int, ...]]:
    return {s.key: s.combination_sizes for s in specs}


def refresh_combinations(draws: DataFrame, specs=GAMES) -> DataFrame:
    """Counts of every observed subset for each game's configured sizes."""
    return subset_counts(draws, configured_sizes(specs), specs)


def combination_frequency(draws: DataFrame, k: int = 2, min_count: int = 1, specs=GAMES) -> DataFrame:
    """Counts of every observed k-subset with at least ``min_count`` draws."""
    return subset_counts(draws, {s.key: (k,) for s in specs}, specs).where(F.col("frequency") >= min_count)


def update_combinations(stored: DataFrame, before: DataFrame, after: DataFrame, specs=GAMES) -> DataFrame:
    """The counts of the history ``after``, from those stored for ``before``.

    A game that only gained draws expands these alone and adds them to its
    stored counts.  A game in which a contest now has other numbers, or is
    gone, is recounted, since a count cannot forget old numbers or old first
    and last contests.  New dates or another order of the balls change no set.
    """
    old = drawn_sets(before).select("game", "contest", F.col("numbers").alias("old"))
    new = drawn_sets(after).select("game", "contest", F.col("numbers").alias("new"))
    other = old.join(new, ["game", "contest"], "left").where(~F.col("old").eqNullSafe(F.col("new")))
    recounted = [r.game for r in other.select("game").distinct().collect()]  # at most one row per game
    kept = ~F.col("game").isin(recounted)
    added = after.join(before.select("game", "contest"), ["game", "contest"], "left_anti").where(kept)
    folded = (
        stored.where(kept).select(*COUNT_COLUMNS)
        .unionByName(refresh_combinations(added, specs))
        .groupBy("game", "k", "numbers")
        .agg(
            F.sum("frequency").alias("frequency"),
            F.min("first_contest").alias("first_contest"),
            F.max("last_contest").alias("last_contest"),
        )
    )
    again = [s for s in specs if s.key in recounted]
    return folded.unionByName(refresh_combinations(after, again)) if again else folded


def approx_distinct_combinations(draws: DataFrame, specs=GAMES, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct subsets per game and size.  The lattice holds each
    subset once, so its rows are simply counted; the others go through
    HyperLogLog++ without a shuffle of the distinct subsets themselves."""
    counted, repeated = [], []
    for spec in specs:
        ks, one_game, game = spec.combination_sizes, draws.where(F.col("game") == spec.key), F.lit(spec.key).alias("game")
        if _uses_lattice(ks, spec):
            counted.append(lattice_counts(one_game, ks, spec).groupBy(game, "k").agg(F.count(F.lit(1)).alias("n")))
        else:
            repeated.append(subset_masks(one_game, ks, spec).select(game, "k", "mask"))
        repeated.append(outside_subsets(one_game, ks, spec).select(game, "k", F.xxhash64("numbers").alias("mask")))
    counted.append(_stack(repeated).groupBy("game", "k").agg(F.approx_count_distinct("mask", rsd).alias("n")))
    return _stack(counted).groupBy("game", "k").agg(F.sum("n").cast("double").alias("distinct_estimate"))


def top_combinations(draws: DataFrame, sizes=(1, 2, 3, 4), limit: int = 20, specs=GAMES) -> DataFrame:
    """Per game and size, the ``limit`` most frequent subsets (ties: numbers
    ascending), ranked from 1."""
    counts = subset_counts(draws, {s.key: tuple(sizes) for s in specs}, specs)
    w = Window.partitionBy("game", "k").orderBy(F.col("frequency").desc(), F.col("numbers").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("game", "k", "rank", "numbers", "frequency", "last_contest")
    )


_SETS_SQL = f"""
WITH cells AS (
  {store_positions_sql()}
), sets AS (
  SELECT DISTINCT game, contest, number FROM cells WHERE number IS NOT NULL
)"""

# Reference SQL (DuckDB) for combination_frequency with K = 2.
COMBINATION_FREQUENCY_SQL = _SETS_SQL + """
SELECT a.game, 2 AS k, [CAST(a.number AS INTEGER), CAST(b.number AS INTEGER)] AS numbers,
       CAST(count(*) AS BIGINT) AS frequency,
       CAST(min(a.contest) AS BIGINT) AS first_contest, CAST(max(a.contest) AS BIGINT) AS last_contest
FROM sets a JOIN sets b ON a.game = b.game AND a.contest = b.contest AND a.number < b.number
GROUP BY a.game, a.number, b.number
"""

# Reference SQL (DuckDB) for top_combinations (sizes 1 to 4, top 20).
TOP_COMBINATIONS_SQL = _SETS_SQL + """
, c1 AS (
  SELECT game, 1 AS k, [number] AS numbers, count(*) AS frequency, max(contest) AS last_contest
  FROM sets GROUP BY game, number
), c2 AS (
  SELECT a.game, 2 AS k, [a.number, b.number] AS numbers, count(*) AS frequency, max(a.contest) AS last_contest
  FROM sets a JOIN sets b ON a.game = b.game AND a.contest = b.contest AND a.number < b.number
  GROUP BY a.game, a.number, b.number
), c3 AS (
  SELECT a.game, 3 AS k, [a.number, b.number, c.number] AS numbers, count(*) AS frequency,
         max(a.contest) AS last_contest
  FROM sets a JOIN sets b ON a.game = b.game AND a.contest = b.contest AND a.number < b.number
              JOIN sets c ON c.game = a.game AND c.contest = a.contest AND b.number < c.number
  GROUP BY a.game, a.number, b.number, c.number
), c4 AS (
  SELECT a.game, 4 AS k, [a.number, b.number, c.number, d.number] AS numbers, count(*) AS frequency,
         max(a.contest) AS last_contest
  FROM sets a JOIN sets b ON a.game = b.game AND a.contest = b.contest AND a.number < b.number
              JOIN sets c ON c.game = a.game AND c.contest = a.contest AND b.number < c.number
              JOIN sets d ON d.game = a.game AND d.contest = a.contest AND c.number < d.number
  GROUP BY a.game, a.number, b.number, c.number, d.number
), allc AS (
  SELECT * FROM c1 UNION ALL SELECT * FROM c2 UNION ALL SELECT * FROM c3 UNION ALL SELECT * FROM c4
)
SELECT game, CAST(k AS INTEGER) AS k,
       CAST(row_number() OVER (PARTITION BY game, k ORDER BY frequency DESC, numbers) AS INTEGER) AS rank,
       CAST(numbers AS INTEGER[]) AS numbers, CAST(frequency AS BIGINT) AS frequency,
       CAST(last_contest AS BIGINT) AS last_contest
FROM allc
QUALIFY rank <= 20
"""
