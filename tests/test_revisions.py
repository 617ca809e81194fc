"""Versions of published results, on rows made up for these tests and on whole tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from drawlab import jobs
from drawlab.operators import revisions
from drawlab.spec import SIX

BALLS, OTHER = [1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 5, 7]
DAY = dt.date(2020, 1, 1)


def test_versions_follow_the_files(spark):
    rows = [  # file, row, contest, day, balls, reason, winners and payout of six hits
        ("late", 1, 1, DAY, BALLS, None, "2", "R$1.000,50"),
        ("early", 1, 1, None, OTHER, None, "1", "-"),  # replaced by the file's next row
        ("early", 2, 1, None, BALLS, None, " 2 ", "-"),  # date and payout come from a later file
        ("unlisted", 9, 1, None, OTHER, None, None, None),
        ("later", 3, 1, None, OTHER, None, "x", "7"),
        ("last", 1, 1, None, BALLS, None, "2", "1000.50"),
        ("last", 2, 1, None, None, "bad_balls", "5", "5"),
        ("last", 3, 2, None, BALLS, None, None, None),
    ]
    parsed = spark.createDataFrame(
        [("six", *r) for r in rows],
        "game string, source_file string, row_index bigint, contest bigint, draw_date date, balls array<int>, "
        "reject_reason string, g6 string, rt6 string",
    ).withColumns({f: F.lit(None).cast("string") for f in ("g5", "rt5", "g4", "rt4")})
    order = spark.createDataFrame(
        [(f, dt.datetime(2020, 1, i)) for i, f in enumerate(("early", "late", "later", "last"), start=1)],
        "source_file string, modified_at timestamp_ntz")
    got = revisions.result_versions(revisions.file_results(parsed, order, SIX), SIX).orderBy("contest", "version").collect()
    brief = [(r.contest, r.version, r.draw_date, r.balls, r.prizes[0].winners, r.prizes[0].payout, r.first_file, r.last_file, r.n_files) for r in got]
    thousand = Decimal("1000.50")
    assert brief == [
        (1, 1, DAY, OTHER, 2, thousand, "unlisted", "unlisted", 1),
        (1, 2, DAY, BALLS, 2, thousand, "early", "late", 2),
        (1, 3, DAY, OTHER, 2, Decimal(7), "later", "later", 1),
        (1, 4, DAY, BALLS, 2, thousand, "last", "last", 1),
        (2, 1, None, BALLS, None, None, "last", "last", 1),
    ]
    assert [p.hits for p in got[0].prizes] == [6, 5, 4]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_versions_are_the_imported_draws(spark, tables_root, folder):
    tables = os.path.join(tables_root, folder)
    versions = jobs.result_versions(spark, tables).collect()
    last = {(r.game, r.contest): r.balls for r in sorted(versions, key=lambda r: r.version)}
    imported = {(r.game, r.contest): r.balls for r in jobs.import_all_files(spark, tables).collect()}
    assert last and last == {k: imported[k] for k in last}
    valid = jobs.parse_staged_draws(spark, tables).where("reject_reason is null")
    assert sum(r.n_files for r in versions) == valid.select("game", "contest", "source_file").distinct().count()
