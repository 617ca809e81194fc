"""How long each number of a pool has been overdue, and its longest absence.

Draws are cut into blocks of contests.  For every number a block gives its first
and last draw with it and the longest run without it in between.  Blocks
combine like single draws: the runs that cross a border lie between one
block's last draw with the number and the next one's first.  So no task sees more
than a block of draws, or a row for each block and number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlab.spec import GAMES, per_game

BLOCK_SIZE = 65_536


def number_delays(draws: DataFrame, block_size: int = BLOCK_SIZE, specs=GAMES) -> DataFrame:
    """One row per game and pool number: ``last_contest`` holding it in any position
    (null if never drawn), ``current_delay`` = draws since then, and ``longest_delay``
    = most draws in a row without it, the stretches at both ends included.  Numbers
    never drawn are absent in all draws; gaps in the numbering are no draws."""
    block = F.floor(F.col("contest") / F.lit(block_size)).alias("block")
    placed = draws.select("game", "contest", "balls", block).withColumn(
        "place", F.row_number().over(Window.partitionBy("game", "block").orderBy("contest"))
    )
    sizes = placed.groupBy("game", "block").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("game").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("game", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))

    held = placed.select("game", "block", "contest", "place", F.explode(F.array_distinct("balls")).alias("number"))
    held = held.where(F.col("number").between(F.lit(1), per_game(F.col("game"), "pool", specs)))
    run = F.col("place") - F.lag("place").over(Window.partitionBy("game", "block", "number").orderBy("place")) - 1
    in_block = held.withColumn("run", run).groupBy("game", "block", "number").agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.max("run").alias("inside"), F.max("contest").alias("contest")
    )
    placed_blocks = in_block.join(offsets, ["game", "block"]).withColumns(
        {"first": F.col("first") + F.col("offset"), "last": F.col("last") + F.col("offset")}
    )
    earlier = F.lag("last", 1, 0).over(Window.partitionBy("game", "number").orderBy("block"))
    known = placed_blocks.withColumn("ahead", F.col("first") - earlier - 1).groupBy("game", "number").agg(
        F.max("contest").alias("last_contest"), F.max("last").alias("last"), F.max(F.greatest("inside", "ahead")).alias("longest")
    )

    pools = draws.sparkSession.createDataFrame([(s.key, s.pool) for s in specs], "game string, pool int")
    every = pools.select("game", F.explode(F.sequence(F.lit(1), F.col("pool"))).alias("number"))
    totals = sizes.groupBy("game").agg(F.sum("size").alias("total"))
    joined = every.join(totals, "game", "left").join(known, ["game", "number"], "left")
    current = F.coalesce("total", F.lit(0)) - F.coalesce("last", F.lit(0))
    return joined.select(
        "game", "number", "last_contest", current.cast("long").alias("current_delay"), F.greatest(F.coalesce("longest", F.lit(0)), current).cast("long").alias("longest_delay")
    )


# Reference SQL (DuckDB) for number_delays.
NUMBER_DELAYS_SQL = """
WITH d AS (
  SELECT 'six' AS game, nummega AS contest, [bl1, bl2, bl3, bl4, bl5, bl6] AS balls FROM six_draws
  UNION ALL
  SELECT 'fifteen', numfacil, [bl01, bl02, bl03, bl04, bl05, bl06, bl07, bl08, bl09, bl10, bl11, bl12, bl13, bl14, bl15] FROM fifteen_draws
), p AS (SELECT *, row_number() OVER (PARTITION BY game ORDER BY contest) AS place FROM d),
n AS (
  SELECT 'six' AS game, CAST(unnest(range(1, 61)) AS INTEGER) AS number UNION ALL SELECT 'fifteen', CAST(unnest(range(1, 26)) AS INTEGER)
), t AS (SELECT n.game, count(p.game) AS total FROM (SELECT DISTINCT game FROM n) n LEFT JOIN p USING (game) GROUP BY ALL),
h AS (
  SELECT n.game, n.number, p.contest, p.place FROM n JOIN p ON p.game = n.game AND list_contains(p.balls, n.number)
), e AS (  -- a mark before the first draw and one after the last
  SELECT game, number, place FROM h
  UNION ALL SELECT game, number, 0 FROM n
  UNION ALL SELECT game, number, total + 1 FROM n JOIN t USING (game)
), r AS (SELECT game, number, place - lag(place) OVER (PARTITION BY game, number ORDER BY place) - 1 AS run FROM e)
SELECT n.game, n.number, max(h.contest) AS last_contest,
       CAST(any_value(t.total) - coalesce(max(h.place), 0) AS BIGINT) AS current_delay,
       CAST((SELECT max(run) FROM r WHERE r.game = n.game AND r.number = n.number) AS BIGINT) AS longest_delay
FROM n JOIN t USING (game) LEFT JOIN h ON h.game = n.game AND h.number = n.number
GROUP BY n.game, n.number
"""
