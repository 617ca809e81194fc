"""Import jobs: reruns, ledger publication and the delimited round trip."""

import tempfile

from pyspark.sql import functions as F

from drawlab.plans import imports
from drawlab.sources import delimited
from drawlab.sources.tables import read_staging
from drawlab.spec import FIFTEEN, SIX


def test_refresh_twice_skips_and_changes_nothing(spark, small_tables):
    wsp = imports.Workspace(spark, small_tables, job="test-refresh")
    first = {r.game: r for r in imports.refresh_draw_history(wsp).collect()}
    assert set(first) == {"six", "fifteen"}
    assert {r.status for r in first.values()} <= {"SUCCESS", "SKIP", "ERROR"}
    versions = {s.key: wsp.store_table(s).versions() for s in (SIX,)}
    second = {r.game: r for r in imports.refresh_draw_history(wsp).collect()}
    for game, row in first.items():
        if row.status == "SUCCESS":
            assert second[game].status == "SKIP"
            assert second[game].draw_rows == row.draw_rows
    assert {s.key: wsp.store_table(s).versions() for s in (SIX,)} == versions


def test_import_all_files_is_idempotent(spark, small_tables):
    wsp = imports.Workspace(spark, small_tables, job="test-import")
    merged = imports.import_all_files(wsp)
    assert merged.groupBy("game", "contest").count().where("count > 1").count() == 0
    # The published snapshot is now the store: importing again changes nothing.
    again = imports.import_all_files(wsp)
    assert again.where(F.col("status") != "unchanged").count() == 0


def test_delimited_round_trip(spark, small_tables):
    staged = read_staging(spark, small_tables, SIX)
    # Made-up text with the characters that force quoting.
    tricky = spark.createDataFrame(
        [("/srv/x/odd.xlsx", 1, 'a|b', 'say "hi"', "line\nbreak", "back\\slash")],
        "source_file string, row_index bigint, concurso string, dta string, local string, obs string",
    )
    for f in SIX.staging_fields:
        if f not in tricky.columns:
            tricky = tricky.withColumn(f, F.lit(None).cast("string"))
    tricky = tricky.select(F.lit("six").alias("game"), "source_file", "row_index", *SIX.staging_fields)
    rows = staged.unionByName(tricky)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    delimited.write_delimited(rows, SIX, out)
    back = delimited.read_delimited(spark, out, SIX)
    got = {(r.source_file, r.row_index): r for r in back.collect()}
    odd = got[("/srv/x/odd.xlsx", 1)]
    assert (odd.concurso, odd.dta, odd.local, odd.obs) == ("a|b", 'say "hi"', "line\nbreak", "back\\slash")
    expected = {}
    for r in rows.dropDuplicates(["source_file", "row_index"]).collect():
        expected.setdefault(r.source_file, []).append(r)
    for source, items in expected.items():
        items.sort(key=lambda r: r.row_index)
        for k, r in enumerate(items, start=1):
            b = got[(source, k)]
            for f in SIX.staging_fields:
                want = getattr(r, f)
                assert getattr(b, f) == (None if want == "" else want)


def test_refresh_after_a_stop_rebuilds_statistics_and_repeats_nothing(spark, small_tables, monkeypatch):
    wsp, counted = imports.Workspace(spark, small_tables, job="test-stop"), []

    def stop(*_):
        raise RuntimeError("stopped " * 500)

    monkeypatch.setattr(imports, "refresh_combination_table_for", stop)
    failed = {r.game: r for r in imports.refresh_draw_history(wsp, [FIFTEEN]).collect()}["fifteen"]
    rejected = spark.read.parquet(f"{wsp.root}/quarantine/fifteen").count()
    assert failed.status == "ERROR" and failed.draw_rows == wsp.store(FIFTEEN).count()
    assert spark.read.parquet(f"{wsp.root}/errors").first().message == "stopped " * 500

    monkeypatch.setattr(imports, "refresh_combination_table_for", lambda wsp, store, spec: counted.append(store.count()))
    again = imports.refresh_draw_history(wsp, [FIFTEEN]).first()
    assert again.status == "SUCCESS" and counted == [again.draw_rows]
    assert spark.read.parquet(f"{wsp.root}/quarantine/fifteen").count() == rejected > 0
    assert not wsp.statistics_lag(FIFTEEN)
    assert imports.refresh_draw_history(wsp, [FIFTEEN]).first().status == "SKIP"
