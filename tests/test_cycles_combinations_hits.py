"""Cycles, subset counts, hit counts and generation against brute force."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from drawlab.operators import combinations, cycles, generate, hits
from drawlab.spec import GameSpec

TINY = GameSpec(
    key="tiny", n=2, pool=4, draws_table="tiny_draws", contest_column="c", ball_columns=("bl1", "bl2"),
    staging_table="tiny_staging", staging_fields=("concurso", "b1", "b2"), ball_fields=("b1", "b2"),
    prize_tiers=(2, 1), workbook_prefix="Tiny", combination_sizes=(1, 2),
)
SMALL = GameSpec(
    key="small", n=5, pool=12, draws_table="small_draws", contest_column="c",
    ball_columns=tuple(f"bl{i}" for i in range(1, 6)), staging_table="small_staging",
    staging_fields=("concurso",) + tuple(f"b{i}" for i in range(1, 6)), ball_fields=tuple(f"b{i}" for i in range(1, 6)),
    prize_tiers=(5, 4, 3), workbook_prefix="Small", combination_sizes=(1, 2, 3, 4),
)


def _draws(spark, game, rows):
    return spark.createDataFrame(
        [(game, c, None, b, None) for c, b in rows],
        "game string, contest bigint, draw_date date, balls array<int>, location string",
    )


def _brute_cycles(rows, pool):
    full = set(range(1, pool + 1))
    out, seen, start, n = [], set(), None, 0
    for c, balls in rows:
        if start is None:
            start = c
        seen |= {b for b in balls if b is not None and 1 <= b <= pool}
        n += 1
        if seen == full:
            out.append((start, c, n, True, []))
            seen, start, n = set(), None, 0
    if start is not None:
        out.append((start, rows[-1][0], n, False, sorted(full - seen)))
    return out


def test_cycles_worked_example(spark):
    rows = list(enumerate([[1, 2], [2, 3], [1, 4], [1, 2], [3, 4], [1, 3]], start=1))
    got = cycles.coverage_cycles(_draws(spark, "tiny", rows), block_size=2, specs=[TINY]).orderBy("cycle").collect()
    assert [(r.cycle, r.start_contest, r.end_contest, r.n_draws, r.closed, r.missing) for r in got] == [
        (1, 1, 3, 3, True, []),
        (2, 4, 5, 2, True, []),
        (3, 6, 6, 1, False, [2, 4]),
    ]


def test_cycles_do_not_depend_on_block_size(spark):
    rnd = random.Random(7)
    rows, c = [], 0
    for _ in range(300):
        c += rnd.choice([1, 1, 1, 2])  # gaps in numbering
        rows.append((c, rnd.sample(range(1, 13), 5) + ([None] if rnd.random() < 0.05 else [])))
    rows = [(c, b[:5]) for c, b in rows]
    expected = _brute_cycles(rows, 12)
    draws = _draws(spark, "small", rows)
    for block in (1, 7, 100, 4096):
        got = cycles.coverage_cycles(draws, block_size=block, specs=[SMALL]).orderBy("cycle").collect()
        assert [(r.start_contest, r.end_contest, r.n_draws, r.closed, r.missing) for r in got] == expected, block
    labels = cycles.cycle_draw_labels(draws, block_size=7, specs=[SMALL]).collect()
    per_cycle = {}
    for r in labels:
        per_cycle.setdefault(r.cycle, []).append(r.position_in_cycle)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_cycle.values())


def test_subset_counts_match_itertools(spark):
    rnd = random.Random(3)
    rows = [(c, rnd.sample(range(1, 13), 5)) for c in range(1, 60)]
    rows.append((60, [1, 2, None, 2, 5]))  # made-up odd row: a null and a repeated ball
    expected = {}
    for c, balls in rows:
        s = sorted({b for b in balls if b is not None})
        for k in SMALL.combination_sizes:
            for sub in itertools.combinations(s, k):
                f, lo, hi = expected.get(sub, (0, c, c))
                expected[sub] = (f + 1, min(lo, c), max(hi, c))
    got = combinations.refresh_combinations(_draws(spark, "small", rows), specs=[SMALL]).collect()
    assert {tuple(r.numbers): (r.frequency, r.first_contest, r.last_contest) for r in got} == expected
    assert all(r.k == len(r.numbers) for r in got)


def _counts(df):
    return sorted((r.game, r.k, tuple(r.numbers), r.frequency, r.first_contest, r.last_contest) for r in df.collect())


def test_subsets_with_numbers_outside_the_pool_are_counted(spark):
    rows = [(1, [1, 2, 3, 4, 5]), (2, [1, 2, 3, 4, 99]), (3, [0, 2, 99, None, 99])]  # made-up odd balls
    got = {tuple(r.numbers): (r.frequency, r.first_contest, r.last_contest)
           for r in combinations.refresh_combinations(_draws(spark, "small", rows), specs=[SMALL]).collect()}
    assert got[(99,)] == (2, 2, 3) and got[(2, 99)] == (2, 2, 3) and got[(0, 2, 99)] == (1, 3, 3)
    assert got[(1, 2, 3, 4)] == (2, 1, 2) and got[(2,)] == (3, 1, 3)
    assert sum(f for f, _, _ in got.values()) == 30 + 30 + 7


def test_both_ways_to_count_subsets_agree(spark):
    rnd = random.Random(8)
    rows = [(c, rnd.sample(range(1, 13), 5)) for c in range(1, 60)] + [(60, [1, 1, None, 2, 40]), (61, [None] * 5)]
    draws, ks = _draws(spark, "small", rows), SMALL.combination_sizes
    expanded = combinations._counted(combinations.subset_masks(draws, ks, SMALL), "k", "mask")
    for low in (5, 12, 14):
        lattice = combinations.lattice_counts(draws, ks, SMALL, low)
        assert sorted(map(tuple, lattice.collect())) == sorted(map(tuple, expanded.collect())), low


def test_update_equals_recount(spark):
    rnd = random.Random(5)
    rows = [(c, rnd.sample(range(1, 13), 5)) for c in range(1, 41)]
    before = _draws(spark, "small", rows[:30])
    stored = combinations.refresh_combinations(before, specs=[SMALL])
    reordered = [(c, b[::-1]) for c, b in rows]
    changed = [(1, [8, 9, 10, 11, 12]), *rows[1:]]
    for history in (rows, reordered, changed, rows[:30], rows[1:]):
        after = _draws(spark, "small", history)
        updated = combinations.update_combinations(stored, before, after, [SMALL])
        assert _counts(updated) == _counts(combinations.refresh_combinations(after, specs=[SMALL]))


def test_update_reads_the_stored_counts_unless_numbers_changed(spark):
    before, after = _draws(spark, "tiny", [(1, [1, 2])]), _draws(spark, "tiny", [(1, [2, 1]), (2, [2, 3])])
    # Made-up stored count that no recount would give.
    stored = spark.createDataFrame([("tiny", 1, [2], 100, 1, 1)], combinations.refresh_combinations(before, [TINY]).schema)
    assert ("tiny", 1, (2,), 101, 1, 2) in _counts(combinations.update_combinations(stored, before, after, [TINY]))


def test_hits_match_brute_force(spark):
    rnd = random.Random(11)
    draws = [(c, rnd.sample(range(1, 13), 5)) for c in range(1, 80)]
    tickets = [(i, rnd.sample(range(1, 13), 5)) for i in range(1, 40)]
    tickets.append((99, [1, 1, 2, 3, 40]))  # made-up odd ticket: a repeat and an out-of-pool number
    bets = spark.createDataFrame(
        [(i, "small", t) for i, t in tickets], "bet_id bigint, game string, numeros array<int>"
    )
    expected, pairs = {}, dict.fromkeys(range(6), 0)
    for i, t in tickets:
        ts = {x for x in t if 1 <= x <= 12}
        for _, d in draws:
            h = len(ts & set(d))
            pairs[h] += 1
            if h >= 3:
                expected[(i, h)] = expected.get((i, h), 0) + 1
    for chunk, block in ((256, 512), (3, 5)):
        scored = hits.score_tickets(bets, _draws(spark, "small", draws), [SMALL], chunk, block)
        assert sorted(map(tuple, scored.collect())) == sorted((i, h, c) for (i, h), c in expected.items())
        spread = hits.hit_distribution(bets, _draws(spark, "small", draws), [SMALL], chunk, block)
        assert {r.hits: r.n_pairs for r in spread.collect()} == pairs


def test_refreshed_cycles_equal_a_full_recount_and_keep_unchanged_blocks(spark):
    rnd, size = random.Random(6), 10
    rows = [(c, rnd.sample(range(1, 13), 5)) for c in range(1, 75) if c != 33]
    steps = [
        rows[:60], rows, [*rows, (33, [1, 2, 3, 4, 5])], [(1, [7, 7, None, 50, 8]), *rows[1:]], rows[20:50], [], rows]
    summaries = parts = None
    for history in steps:
        draws = _draws(spark, "small", history)
        masks = cycles.draw_masks(draws, size, [SMALL])
        summaries = cycles.block_summaries(masks, summaries, [SMALL]).checkpoint()
        parts = cycles.cycle_parts(masks, summaries, parts, size, [SMALL]).checkpoint()
        got = cycles.join_parts(parts, summaries, [SMALL])
        want = cycles.coverage_cycles(draws, size, [SMALL])
        assert got.schema.simpleString() == want.schema.simpleString()
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    # A made-up length that no recount would give stays while the block's draws do.
    marked = parts.withColumn("n_draws", F.lit(1000).cast("bigint"))
    masks = cycles.draw_masks(_draws(spark, "small", [*rows, (90, [1, 2, 3, 4, 5])]), size, [SMALL])
    summaries = cycles.block_summaries(masks, summaries, [SMALL])
    again = {r.block for r in cycles.cycle_parts(masks, summaries, marked, size, [SMALL]).collect() if r.n_draws != 1000}
    assert again == {9}


def test_ticket_combinations_equal_a_count_of_every_subset(spark):
    rnd = random.Random(3)
    draws = [(c, rnd.sample(range(1, 13), 5)) for c in range(1, 40)]
    # Made-up odd rows: values outside the pool, repeats and nulls.
    draws += [(90, [1, 2, 3, 40, 0]), (91, [1, 1, 40, None, 0]), (92, [None] * 5)]
    tickets = [(i, rnd.sample(range(1, 13), 5)) for i in range(1, 12)]
    tickets += [(50, [40, 0, 1, 2, 3]), (51, [40, 40, 1, 1, 99]), (52, [7] * 5), (53, [3, 2, 1, 0, 40])]
    bets = spark.createDataFrame(
        [(i, "small", t) for i, t in [*tickets, (60, None), (61, [1, 2])]], "bet_id bigint, game string, numeros array<int>")
    want = {}
    for i, t in tickets:
        for k in range(1, min(4, len(set(t))) + 1):
            found = [sum(set(c) <= set(d) for _, d in draws) for c in itertools.combinations(set(t), k)]
            want[i, k] = (sum(found), sum(found) / len(found))
    for chunk, block in ((256, 512), (3, 5)):
        got = hits.rate_ticket_combinations(bets, _draws(spark, "small", draws), [SMALL], chunk, block).collect()
        assert len(got) == len(want)
        assert {(r.bet_id, r.k): (r.total_frequency, r.mean_frequency) for r in got} == want
    unseen = hits.rate_ticket_combinations(bets, _draws(spark, "small", []), [SMALL]).collect()
    assert {(r.bet_id, r.k): r.total_frequency for r in unseen} == dict.fromkeys(want, 0)


def _plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_tickets_stay_where_they_are_whatever_spark_takes_the_draws_for(spark):
    bets = spark.createDataFrame([(1, "small", [1, 2, 3, 4, 5])], "bet_id bigint, game string, numeros array<int>")
    draws = _draws(spark, "small", [(1, [1, 2, 3, 4, 6])])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for operator in (hits.rate_ticket_combinations, hits.score_tickets):
            assert "SortMergeJoin" not in _plan(operator(bets, draws, [SMALL]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_history_too_long_to_broadcast_gives_the_same_hits(spark, monkeypatch):
    rnd = random.Random(5)
    draws = _draws(spark, "small", [(c, rnd.sample(range(0, 14), 5)) for c in range(40)])
    bets = spark.createDataFrame(
        [(i, "small", rnd.sample(range(0, 14), 5)) for i in range(30)], "bet_id bigint, game string, numeros array<int>")
    want = sorted(hits.rate_ticket_combinations(bets, draws, [SMALL], 4, 7).collect())
    monkeypatch.setattr(hits, "DRAWS_BROADCAST", 0)
    monkeypatch.setattr(hits, "COPIES", 3)
    shuffled = hits.rate_ticket_combinations(bets, draws, [SMALL], 4, 7)
    assert "BroadcastHashJoin" not in _plan(shuffled)
    assert sorted(shuffled.collect()) == want


def test_generated_tickets_are_never_broadcast_to_their_requests(spark):
    requests = spark.createDataFrame(
        [(1, "small", None, "3"), (2, "small", None, "0")], "request_id bigint, game string, nivel_risco string, njogos string")
    made = generate.generate_tickets(requests, _draws(spark, "small", [(1, [1, 2, 3, 4, 5])]), 0, [SMALL])
    report = generate.generation_report(requests, made)
    assert "BroadcastHashJoin" not in _plan(report)
    assert {r.request_id: len(r.apostas) for r in report.collect()} == {1: 3, 2: 0}


def test_generation_matches_python_loop(spark):
    import hashlib

    rows = [(c, sorted(random.Random(c).sample(range(1, 13), 5))) for c in range(1, 30)]
    draws = _draws(spark, "small", rows)
    requests = spark.createDataFrame(
        [(1, "small", "baixo", None), (2, "small", None, "3"), (3, "small", None, "0")],
        "request_id bigint, game string, nivel_risco string, njogos string",
    )
    got = {(r.request_id, r.ticket_index): list(r.numbers) for r in generate.generate_tickets(requests, draws, 7, [SMALL]).collect()}
    assert len(got) == 153
    freq = {}
    for _, b in rows:
        for p, x in enumerate(b, start=1):
            freq[(p, x)] = freq.get((p, x), 0) + 1
    for (rid, idx), numbers in list(got.items())[:40]:
        prev, picks = 0, []
        for p in range(1, 6):
            cands = list(range(prev + 1, 12 - (5 - p) + 1))
            weights = [freq.get((p, x), 0) + 1 for x in cands]
            h = int(hashlib.md5(f"7:{rid}:{idx}:{p}".encode()).hexdigest()[:15], 16) % sum(weights)
            run = 0
            for x, w in zip(cands, weights):
                run += w
                if run > h:
                    prev = x
                    break
            picks.append(prev)
        assert numbers == picks


@pytest.mark.parametrize("any_number", [False, True])
def test_tickets_without_values_outside_the_pool_hold_empty_lists(spark, any_number):
    bets = spark.createDataFrame([(1, "six", [1, 2, 3, 4, 5, 6])], "bet_id bigint, game string, numeros array<int>")
    assert [r.others for r in hits.ticket_masks(bets, any_number=any_number).collect()] == [[]]


def test_generated_tickets_stay_in_arrow(spark):
    requests = spark.createDataFrame([(1, "small", None, "3")], "request_id bigint, game string, nivel_risco string, njogos string")
    plan = _plan(generate.game_tickets(requests, _draws(spark, "small", [(1, [1, 2, 3, 4, 5])]), 0, [SMALL]))
    assert "MapInArrow" in plan and "MapInPandas" not in plan and "lambda" not in plan
