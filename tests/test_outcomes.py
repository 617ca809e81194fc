"""Settled tickets and the suggestions' backtest on rows made up for these tests."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from drawlab.operators import generate, outcomes

DRAWS = "game string, contest bigint, draw_date date, balls array<int>, location string"


def test_tickets_settle_in_the_first_later_draw(spark):
    day = lambda d: dt.date(2024, 1, d)
    draws = spark.createDataFrame(
        [("six", 7, day(5), [1, 2, 3, 4, 5, 6], None), ("six", 8, day(9), [1, 2, 3, 4, None, 61], None),
         ("six", 9, day(9), [7, 8, 9, 10, 11, 12], None), ("six", 10, None, [1, 2, 3, 4, 5, 6], None)], DRAWS)
    prizes = spark.createDataFrame(
        [("six", 7, 6, 1, Decimal("99.50")), ("six", 7, 5, 0, None)],
        "game string, contest bigint, hits int, winners bigint, payout decimal(18,2)")
    same = [6, 5, 4, 3, 2, 1]
    bets = spark.createDataFrame(
        [(1, "six", same, dt.datetime(2020, 5, 5)), (2, "six", same, dt.datetime(2024, 1, 4, 23, 59)),
         (3, "six", same, dt.datetime(2024, 1, 5)), (4, "six", same, dt.datetime(2024, 1, 9)),
         (5, "six", [1, 1, 1, 2, 3, 50], dt.datetime(2024, 1, 1)), (6, "six", [1, 2, 3, 4, 5, 50], dt.datetime(2024, 1, 1)),
         (7, "six", [1, 2], dt.datetime(2024, 1, 1)), (8, "fifteen", list(range(15)), dt.datetime(2024, 1, 1))],
        "bet_id bigint, game string, numeros array<int>, created_at timestamp_ntz")
    got = {r.bet_id: tuple(r)[2:] for r in outcomes.settle_tickets(bets, draws, prizes).collect()}
    assert got == {
        1: (7, 6, Decimal("99.50")), 2: (7, 6, Decimal("99.50")), 3: (8, 4, None), 4: (None, None, None),
        5: (7, 3, Decimal(0)), 6: (7, 5, None), 8: (None, None, None),
    }


def test_generated_tickets_against_random_ones(spark):
    old, new = dt.date(2023, 1, 1), dt.date(2024, 1, 1)
    history = [("six", c, old, [1, 2, 3, 4, 5, 6], None) for c in range(1, 300)]
    tests = [("six", 400, new, [1, 2, 3, 4, 5, 6], None), ("six", 401, new, [60, 1, 1, None, 99, 7], None)]
    draws = spark.createDataFrame([*history, *tests, ("six", 500, None, [1, 2, 3, 4, 5, 6], None)], DRAWS)
    requests = spark.createDataFrame(
        [(1, "six", "baixo", None), (2, "six", None, "7"), (3, "six", None, "0"), (4, "fifteen", None, "5")],
        "request_id bigint, game string, nivel_risco string, njogos string")
    rows = outcomes.backtest_generator(requests, draws).collect()
    got = {r.hits: (r.n_pairs, r.expected_pairs) for r in rows if r.game == "six"}
    made = [set(r.numbers) for r in generate.generate_tickets(requests, spark.createDataFrame(history, DRAWS)).collect() if r.request_id < 3]
    assert len(made) == 157 and len(rows) == 7 + 16
    for h in range(7):
        assert got[h][0] == sum(len(t & set(balls)) == h for t in made for _, _, _, balls, _ in tests)
    assert sum(n for n, _ in got.values()) == 314 == pytest.approx(sum(e for _, e in got.values()))
    # A ball seen 299 times has a weight of 300 beside at most 59 others of 1.
    assert got[6][0] > 157 * (300 / 359) ** 6 / 2 > 1 > got[6][1]
    assert all(r.n_pairs == r.expected_pairs == 0 for r in rows if r.game == "fifteen")


def _gathers_tickets(spark, backtest):
    """Whether a backtest brings a game's tickets together by block of draws."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = backtest()._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    return re.search(r"SortMergeJoin \[game#\d+, block#", plan) is not None


def _two_draws(spark):
    return spark.createDataFrame(
        [("six", 1, dt.date(2020, 1, 1), [1, 2, 3, 4, 5, 6], None), ("six", 2, dt.date(2024, 5, 1), [1, 2, 3, 4, 5, 7], None)], DRAWS)


def test_the_backtest_of_suggestions_keeps_tickets_in_place(spark):
    bets = spark.createDataFrame([(1, "six", [1, 2, 3, 4, 5, 9])], "bet_id bigint, game string, numeros array<int>")
    assert not _gathers_tickets(spark, lambda: outcomes.backtest_suggestions(bets, _two_draws(spark)))


def test_the_backtest_of_the_generator_keeps_tickets_in_place(spark):
    requests = spark.createDataFrame([(1, "six", None, "3")], "request_id bigint, game string, nivel_risco string, njogos string")
    assert not _gathers_tickets(spark, lambda: outcomes.backtest_generator(requests, _two_draws(spark)))


def test_the_backtest_of_suggestions_writes_numbers_only(spark, monkeypatch):
    bets = spark.createDataFrame([(1, "six", [1, 2, 3, 4, 5, 9])], "bet_id bigint, game string, numeros array<int>")
    written, checkpoint = [], type(bets).checkpoint
    monkeypatch.setattr(type(bets), "checkpoint", lambda df: written.append(df.schema.simpleString()) or checkpoint(df))
    outcomes.backtest_suggestions(bets, _two_draws(spark))
    assert written and all(schema.count("string") == 1 for schema in written)  # the game


def test_the_backtest_of_suggestions_writes_each_ticket_once(spark, monkeypatch):
    bets = spark.createDataFrame([(1, "six", [1, 2, 3, 4, 5, 9])], "bet_id bigint, game string, numeros array<int>")
    written, checkpoint = [], type(bets).checkpoint
    monkeypatch.setattr(type(bets), "checkpoint", lambda df: written.append(df.columns) or checkpoint(df))
    outcomes.backtest_suggestions(bets, _two_draws(spark))
    assert written == [["bet_id", "game", "original", "revised"]]
