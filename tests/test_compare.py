"""Ticket rating against a small hand-built history."""

from drawlab.operators import frequency, tickets

HISTORY = [
    (1, [1, 10, 20, 30, 40, 50]),
    (2, [1, 10, 20, 31, 41, 51]),
    (3, [1, 10, 21, 30, 42, 52]),
    (4, [1, 11, 22, 32, 40, 53]),
    (5, [2, 12, 23, 33, 43, 50]),
]


def _draws(spark, rows=HISTORY):
    return spark.createDataFrame(
        [("six", c, None, b, None) for c, b in rows],
        "game string, contest bigint, draw_date date, balls array<int>, location string",
    )


def _bets(spark, tickets_):
    return spark.createDataFrame(
        [(i + 1, "six", None, 6, t, None) for i, t in enumerate(tickets_)],
        "bet_id bigint, game string, request_id bigint, numbolas int, numeros array<int>, created_at timestamp",
    )


def test_position_frequency_sums_to_draws(spark):
    pf = frequency.position_frequency(_draws(spark)).collect()
    assert len(pf) == 21
    assert sum(r.frequency for r in pf) == 30
    assert {r.label for r in pf} == {f"coluna0{i}" for i in range(1, 7)}


def test_validation_reasons(spark):
    bets = spark.createDataFrame(
        [
            (1, "six", None),
            (2, "six", [1, 2, 3, 4, 5]),
            (3, "six", [1, 2, 3, 4, 5, 6, 7]),
            (4, "six", [1, 2, None, 4, 5, 6]),
            (5, "six", [1, 1, 1, 1, 1, 99]),
            (6, "fifteen", list(range(1, 16))),
        ],
        "bet_id bigint, game string, numeros array<int>",
    )
    loose = {r.bet_id: r.error for r in tickets.validate_tickets(bets).collect()}
    assert loose == {1: "null_ticket", 2: "wrong_length", 3: "wrong_length", 4: "null_item", 5: None, 6: None}
    strict = {r.bet_id: r.error for r in tickets.validate_tickets(bets, strict=True).collect()}
    assert strict[5] == "out_of_range"


def test_format_tickets_skips_null_and_zero(spark):
    bets = spark.createDataFrame(
        [(1, 4, [1, None, 0, 7]), (2, None, None)], "bet_id bigint, numbolas int, numeros array<int>"
    )
    out = {r.id: r.dezenas for r in tickets.format_tickets(bets).collect()}
    assert out == {1: "1 - 7", 2: ""}
