"""What stored tickets won, and whether suggestions or generated tickets would have hit more."""

from __future__ import annotations

import datetime as dt
from math import comb

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlab.operators import compare, generate, hits
from drawlab.operators.tickets import valid_tickets
from drawlab.spec import GAMES, per_game

CUT = dt.date(2024, 1, 1)


def next_draws(draws: DataFrame) -> DataFrame:
    """Per game and calendar day, the contest that a ticket stored on that day
    plays in: the earliest later draw, and the lowest contest among equals.

    Each draw date covers the days since the date before it, so the table is
    bounded by the calendar and the tickets need a plain equi-join.  The first
    date covers the day before it only; move tickets stored earlier to that day.
    """
    dated = draws.where(F.col("draw_date").isNotNull()).groupBy("game", "draw_date").agg(
        F.min_by(F.struct("contest", "balls"), "contest").alias("draw")
    )
    before = F.lag("draw_date").over(Window.partitionBy("game").orderBy("draw_date"))
    since = F.coalesce(before, F.date_sub("draw_date", 1))
    return dated.select("game", "draw_date", "draw", since.alias("since")).select(
        "game", F.explode(F.sequence("since", F.date_sub("draw_date", 1))).alias("day"), "draw.*"
    )


def settle_tickets(bets: DataFrame, draws: DataFrame, prizes: DataFrame, specs=GAMES) -> DataFrame:
    """Each valid ticket's first draw after the day it was stored, its hits
    there in any position, and the published prize.

    The contest is null while no such draw exists, and hits and payout with
    it.  The payout is 0 below the lowest tier and null where none is known.
    """
    first_dates = draws.groupBy("game").agg(F.min("draw_date").alias("d")).where("d IS NOT NULL").collect()
    day = F.to_date("created_at")
    for first in first_dates:  # one row for each game
        opening = F.lit(first.d - dt.timedelta(days=1))
        day = F.when((F.col("game") == first.game) & (F.to_date("created_at") < opening), opening).otherwise(day)
    tiers = prizes.groupBy("game", "contest").agg(
        F.map_from_entries(F.collect_list(F.struct("hits", "payout"))).alias("payouts")
    )
    played = next_draws(draws).join(tiers, ["game", "contest"], "left")
    tickets = valid_tickets(bets, specs=specs).select("bet_id", "game", "numeros", day.alias("day"))
    joined = tickets.join(played, ["game", "day"], "left").withColumn(
        "hits", F.when(F.col("contest").isNotNull(), F.size(F.array_intersect("numeros", "balls")))
    )
    payout = F.when(F.col("hits") < per_game(F.col("game"), "lowest_tier", specs), F.lit(0)).otherwise(
        F.try_element_at("payouts", F.col("hits"))
    )
    return joined.select("bet_id", "game", "contest", "hits", payout.cast("decimal(18,2)").alias("payout"))


def backtest_suggestions(bets: DataFrame, draws: DataFrame, cut: dt.date = CUT) -> DataFrame:
    """Hits in the draws since ``cut`` of tickets rated by the draws before it:
    as they are ('original') and with every suggestion followed ('revised').

    Only tickets with a suggestion count.  One row per game, version and
    number of hits, zeros included.
    """
    # Written once, as both versions are counted.  Only the numbers are kept of a rating.
    rated = compare.rate_tickets(bets, draws.where(F.col("draw_date") < F.lit(cut)))
    versions = rated.where(F.size("suggestions") > 0).select(
        "bet_id", "game", F.col("items.numero").alias("original"), "revised"
    ).checkpoint()
    tests = draws.where(F.col("draw_date") >= F.lit(cut))
    original, revised = (
        hits.hit_distribution(versions.select("bet_id", "game", F.col(version).alias("numeros")), tests, any_number=True)
        .select("game", F.lit(version).alias("version"), "hits", "n_pairs")
        for version in ("original", "revised")
    )
    return original.unionByName(revised)


def backtest_generator(
    requests: DataFrame, draws: DataFrame, cut: dt.date = CUT, seed: int = 0, specs=GAMES
) -> DataFrame:
    """Hits, in the draws since ``cut``, of tickets generated from the draws before
    it, beside the hits that as many random tickets can expect.

    One row per game and number of hits, zeros included.  A random ticket's hits
    follow from how many balls of the pool a draw holds, so the draws are counted by
    that number and meet a fixed table of probabilities.
    """
    history, tests = draws.where(F.col("draw_date") < F.lit(cut)), draws.where(F.col("draw_date") >= F.lit(cut))
    made = generate.game_tickets(requests, history, seed, specs)
    found = hits.hit_distribution(
        made.select(F.col("ticket_index").cast("bigint").alias("bet_id"), "game", F.col("numbers").alias("numeros")),
        tests, specs, any_number=True,
    )
    chances = draws.sparkSession.createDataFrame(
        [
            (s.key, m, h, comb(m, h) * comb(s.pool - m, s.n - h) / comb(s.pool, s.n))
            for s in specs for m in range(s.n + 1) for h in range(s.n + 1)
        ],
        "game string, m int, hits int, chance double",
    )
    pool = per_game(F.col("game"), "pool", specs)
    drawn = F.size(F.array_distinct(F.filter("balls", lambda x: x.between(F.lit(1), pool))))
    n_tests = tests.groupBy("game", drawn.alias("m")).agg(F.count(F.lit(1)).alias("n_tests"))
    n_made = generate.ticket_requests(requests, specs).groupBy("game").agg(F.sum("n_tickets").alias("n_made"))
    expected = chances.join(n_tests, ["game", "m"]).join(n_made, "game").groupBy("game", "hits").agg(
        F.sum(F.col("n_made") * F.col("n_tests") * F.col("chance")).alias("expected")
    )
    return found.join(expected, ["game", "hits"], "left").select(
        "game", "hits", "n_pairs", F.coalesce("expected", F.lit(0.0)).alias("expected_pairs")
    )
