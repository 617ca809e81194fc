"""Stored-ticket checks, rendering and summaries.

All of these are narrow projections or partial-then-final aggregations over
the ticket table: no step holds a whole game or request in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlab.spec import GAMES, per_game

# HyperLogLog++ relative standard deviation: 0.5% keeps estimates well
# inside a 2% error bound (4 standard deviations) at 48 KB per group.
APPROX_RSD = 0.005


def ticket_error(numeros, game, strict: bool = False, specs=GAMES):
    """First failing check of a ticket, or null when valid."""
    n = per_game(game, "n", specs)
    pool = per_game(game, "pool", specs)
    err = (
        F.when(n.isNull(), F.lit("unknown_game"))
        .when(numeros.isNull(), F.lit("null_ticket"))
        .when(F.size(numeros) != n, F.lit("wrong_length"))
        .when(F.exists(numeros, lambda x: x.isNull()), F.lit("null_item"))
    )
    if strict:
        err = err.when(
            F.exists(numeros, lambda x: (x < 1) | (x > pool)), F.lit("out_of_range")
        ).when(F.size(F.array_distinct(numeros)) != F.size(numeros), F.lit("duplicate"))
    return err


def validate_tickets(bets: DataFrame, strict: bool = False) -> DataFrame:
    """Flag each ticket valid or invalid, with the first reason it fails:
    null_ticket, wrong_length, null_item; with ``strict`` also out_of_range
    and duplicate.  Order, ball count and request are never checked."""
    error = ticket_error(F.col("numeros"), F.col("game"), strict)
    return bets.select("bet_id", "game", error.isNull().alias("is_valid"), error.alias("error"))


def valid_tickets(bets: DataFrame, strict: bool = False, specs=GAMES) -> DataFrame:
    """The bets that pass validation (all columns kept)."""
    return bets.where(ticket_error(F.col("numeros"), F.col("game"), strict, specs).isNull())


def format_tickets(bets: DataFrame) -> DataFrame:
    """Render tickets as id, ball count and ' - ' joined numbers, skipping
    null and 0 items and adding no padding."""
    kept = F.filter("numeros", lambda x: x.isNotNull() & (x != 0))
    dezenas = F.coalesce(F.array_join(F.transform(kept, lambda x: x.cast("string")), " - "), F.lit(""))
    return bets.select(F.col("bet_id").alias("id"), "numbolas", dezenas.alias("dezenas"))


def latest_per_game(df: DataFrame, order_col: str, limit: int) -> DataFrame:
    """The ``limit`` rows with the highest ``order_col`` per game, newest first.

    ``row_number() <= limit`` is planned as a per-partition group limit before
    the shuffle, so at most ``limit`` rows per game leave each task.
    """
    w = Window.partitionBy("game").orderBy(F.col(order_col).desc())
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= limit)
        .drop("_rank")
        .orderBy("game", F.col(order_col).desc())
    )


def latest_tickets(bets: DataFrame, limit: int = 150) -> DataFrame:
    """Each game's most recently stored tickets by id, newest first."""
    return latest_per_game(bets.select("game", "bet_id", "numbolas", "numeros"), "bet_id", limit)


def ticket_identity(numeros):
    """A ticket's identity: its numbers sorted ascending."""
    return F.array_sort(numeros)


def request_ticket_check(bets: DataFrame) -> DataFrame:
    """Per generation request (hand-entered tickets: one group per game):
    stored tickets, valid ones, and valid ones repeating a lower id's numbers.

    Counting per (group, identity) first makes the repeat count a sum of
    ``count - 1`` and spreads a hot request over its many identities.
    """
    error = ticket_error(F.col("numeros"), F.col("game"))
    ident = F.when(error.isNull(), ticket_identity(F.col("numeros")))
    per_identity = bets.groupBy("request_id", "game", ident.alias("ident")).agg(
        F.count(F.lit(1)).alias("c")
    )
    valid = F.col("ident").isNotNull()
    return per_identity.groupBy("request_id", "game").agg(
        F.sum("c").alias("n_bets"),
        F.coalesce(F.sum(F.when(valid, F.col("c"))), F.lit(0)).cast("bigint").alias("n_valid"),
        F.coalesce(F.sum(F.when(valid, F.col("c") - 1)), F.lit(0)).cast("bigint").alias("n_repeated"),
    )


def approx_distinct_tickets(bets: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated number of different valid tickets per game, a ticket counted
    by its sorted numbers (HyperLogLog++, no shuffle of the identities)."""
    return (
        valid_tickets(bets)
        .groupBy("game")
        .agg(F.approx_count_distinct(ticket_identity(F.col("numeros")), rsd).cast("double").alias("distinct_estimate"))
    )


_N_CASE = "CASE game WHEN 'six' THEN 6 WHEN 'fifteen' THEN 15 END"

# Reference SQL (DuckDB) for validate_tickets with the default checks.
VALIDATE_TICKETS_SQL = f"""
SELECT bet_id, game, error IS NULL AS is_valid, error
FROM (
  SELECT bet_id, game,
    CASE WHEN numeros IS NULL THEN 'null_ticket'
         WHEN len(numeros) <> {_N_CASE} THEN 'wrong_length'
         WHEN len(list_filter(numeros, lambda x: x IS NULL)) > 0 THEN 'null_item'
    END AS error
  FROM bets
)
"""

# Reference SQL (DuckDB) for format_tickets.
FORMAT_TICKETS_SQL = """
SELECT bet_id AS id, numbolas,
  coalesce(array_to_string(list_transform(
      list_filter(numeros, lambda x: x IS NOT NULL AND x <> 0), lambda x: CAST(x AS VARCHAR)), ' - '), '') AS dezenas
FROM bets
"""

# Reference SQL (DuckDB) for latest_tickets.
LATEST_TICKETS_SQL = """
SELECT game, bet_id, numbolas, numeros
FROM bets
QUALIFY row_number() OVER (PARTITION BY game ORDER BY bet_id DESC) <= 150
"""

# Reference SQL (DuckDB) for request_ticket_check.
REQUEST_TICKET_CHECK_SQL = f"""
WITH v AS (
  SELECT bet_id, request_id, game,
    numeros IS NOT NULL AND len(numeros) = {_N_CASE}
      AND len(list_filter(numeros, lambda x: x IS NULL)) = 0 AS ok,
    list_sort(numeros) AS ident
  FROM bets
), r AS (
  SELECT *, ok AND row_number() OVER (PARTITION BY request_id, game, ok, ident ORDER BY bet_id) > 1 AS rep
  FROM v
)
SELECT request_id, game, CAST(count(*) AS BIGINT) AS n_bets,
  CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n_valid,
  CAST(count(*) FILTER (WHERE rep) AS BIGINT) AS n_repeated
FROM r
GROUP BY request_id, game
"""
