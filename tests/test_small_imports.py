"""Import jobs on a few staged rows made up for these tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from drawlab.operators import combinations, staging
from drawlab.plans import imports
from drawlab.spec import SIX
from drawlab.streaming import jobs as streaming

INBOX = "/srv/lottery/inbox/"
OLD, NEW = INBOX + "Six-Draws-1.xlsx", INBOX + "Six-Draws-2.xlsx"
STORE = [(1, "2020-01-01", [1, 2, 3, 4, 5, 6], "Old Hall"), (2, "2020-01-08", [7, 8, 9, 10, 11, 12], "Old Hall")]
STAGED = [
    (OLD, 1, "1", "01/01/2020", "1 2 3 4 5 6", "Old Hall"),
    (OLD, 2, "3", "15/01/2020", "1 2 3 4 5 7", "First Hall"),
    (NEW, 1, "2", "08/01/2020", "7 8 9 10 11 13", " New \n Hall "),
    (NEW, 2, "3", "15/01/2020", "1 2 3 4 5 8", "Wrong row"),
    (NEW, 3, "3", "15/01/2020", "1 2 3 4 5 9", "Last Hall"),
    (NEW, 4, "x", "22/01/2020", "1 2 3 4 5 6", None),
    (NEW, 5, "4", "22/01/2020", "1 2 3 4 5 5", None),
    (NEW, 6, " ", None, "", ""),
    (NEW, 6, " ", None, "", ""),
]


def write_tables(spark, folder, staged, mode="overwrite"):
    """The staged rows as one more file of the tables folder."""
    fields = ", ".join(f"{f} string" for f in SIX.staging_fields)
    rows = []
    for source, index, contest, date, balls, place in staged:
        values = dict.fromkeys(SIX.staging_fields) | {"concurso": contest, "dta": date, "local": place}
        values |= dict(zip(SIX.ball_fields, balls.split()))
        rows.append((source, index, *values.values()))
    df = spark.createDataFrame(rows, f"source_file string, row_index bigint, {fields}")
    df.coalesce(1).write.mode(mode).parquet(f"{folder}/six_staging.parquet")


@pytest.fixture
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    balls = ", ".join(f"{c} int" for c in SIX.ball_columns)
    store = [(c, dt.date.fromisoformat(d), *b, place) for c, d, b, place in STORE]
    spark.createDataFrame(store, f"nummega bigint, dta date, {balls}, local string").write.parquet(f"{folder}/six_draws.parquet")
    listing = [("six", i, p.removeprefix(INBOX), p, dt.datetime(2020, 2, i)) for i, p in enumerate((OLD, NEW), start=1)]
    listed = spark.createDataFrame(listing, "game string, file_id bigint, file_name string, path string, modified_at timestamp_ntz")
    listed.write.parquet(f"{folder}/draw_files.parquet")
    listed.select("game", "file_name", "modified_at").where("false").write.parquet(f"{folder}/import_ledger.parquet")
    write_tables(spark, folder, STAGED)
    return folder


def _workspace(spark, tables):
    return imports.Workspace(spark, tables, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_merge_takes_the_pending_file_with_its_places(spark, tables):
    wsp = _workspace(spark, tables)
    merged = {r.contest: (r.balls[-1], r.status) for r in imports.merge_pending(wsp, [SIX]).collect()}
    assert merged == {1: (6, "unchanged"), 2: (13, "changed"), 3: (9, "inserted")}
    assert {r.contest: r.location for r in wsp.store(SIX).collect()} == {1: "Old Hall", 2: "New Hall", 3: "Last Hall"}
    typed = spark.read.parquet(f"{wsp.root}/typed/*")
    assert {r.source_file for r in typed.select("source_file").distinct().collect()} == {NEW}
    assert imports.merge_pending(wsp, [SIX]).where("status <> 'unchanged'").isEmpty()


def test_reject_reasons_and_file_audit(spark, tables):
    wsp = _workspace(spark, tables)
    parsed = staging.parse_staged_draws(wsp.staging(SIX), SIX).where(F.col("source_file") == NEW).collect()
    assert {r.row_index: r.reject_reason for r in parsed} == {1: None, 2: None, 3: None, 4: "bad_contest", 5: "bad_balls"}
    audit = {r.source_file: tuple(r)[2:] for r in staging.staged_file_audit(wsp.staging(SIX), SIX).collect()}
    assert audit == {OLD: (2, 0, 0, 2, 2, "SUCCESS"), NEW: (7, 1, 2, 3, 2, "SUCCESS")}


def test_replay_goes_on_after_the_last_recorded_file(spark, tables, monkeypatch):
    wsp = _workspace(spark, tables)
    write_tables(spark, tables, STAGED[:2])
    first = [("six", OLD, 1, 1, 0, 1)]
    assert [tuple(r) for r in imports.replay_imports(wsp, [SIX]).collect()] == first
    write_tables(spark, tables, STAGED[2:], "append")
    with monkeypatch.context() as stopped:
        stopped.setattr(imports.history, "replay_files", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            imports.replay_imports(wsp, [SIX])
    both = [*first, ("six", NEW, 2, 0, 2, 0)]
    assert sorted((tuple(r) for r in imports.replay_imports(wsp, [SIX]).collect()), key=lambda r: r[2]) == both
    fresh = imports.replay_imports(_workspace(spark, tables), [SIX]).collect()
    assert sorted((tuple(r) for r in fresh), key=lambda r: r[2]) == both
    monkeypatch.setattr(imports, "parsed_all", lambda *_: 1 / 0)  # nothing is left to parse
    assert imports.replay_imports(wsp, [SIX]).count() == 2


def test_stored_combinations_follow_the_import(spark, tables):
    wsp = _workspace(spark, tables)
    key = lambda df: sorted((tuple(r.numbers), r.frequency, r.first_contest, r.last_contest) for r in df.collect())
    updated = imports.import_and_update_combinations(wsp, [SIX])
    assert key(updated) == key(combinations.refresh_combinations(wsp.store(SIX), [SIX]))
    assert key(imports.import_and_update_combinations(wsp, [SIX])) == key(updated)


def test_streamed_import_in_mixed_order_equals_the_import_of_all_files(spark, tables, monkeypatch):
    monkeypatch.setattr(streaming, "GAMES", (SIX,))
    expected = sorted(map(str, imports.import_all_files(_workspace(spark, tables), [SIX]).collect()))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_tables(spark, tables, STAGED[4:])
    streaming.stream_import_staged_rows(spark, tables, root)
    for rows in (STAGED[:2], STAGED[2:4], STAGED[4:]):  # older rows arrive late, the last ones again
        write_tables(spark, tables, rows, "append")
    assert sorted(map(str, streaming.stream_import_staged_rows(spark, tables, root).collect())) == expected


def test_two_importers_lose_no_draw(spark, tables):
    wsp = _workspace(spark, tables)
    table, started = wsp.store_table(SIX), []

    def fold(store, spec):
        if not started:  # another importer publishes while this one is at work
            started.append(1)
            other = store.limit(1).withColumn("contest", F.lit(77).cast("bigint"))
            table.publish(store.unionByName(other))
        return store.unionByName(store.limit(1).withColumn("contest", F.lit(78).cast("bigint")))

    merged = imports.update_stores(wsp, fold, [SIX])
    assert {r.contest for r in merged.collect()} == {1, 2, 77, 78} and table.versions() == [1, 2]


def test_a_late_older_file_changes_no_newer_result(spark, tables):
    once = {r.contest: r.balls for r in imports.import_all_files(_workspace(spark, tables), [SIX]).collect()}
    folder = f"{tables}/six_staging.parquet"
    everything = spark.read.parquet(folder).collect()
    schema = spark.read.parquet(folder).schema
    wsp = _workspace(spark, tables)
    spark.createDataFrame([r for r in everything if r.source_file == NEW], schema).write.mode("overwrite").parquet(folder)
    imports.replay_imports(wsp, [SIX])
    spark.createDataFrame(everything, schema).write.mode("overwrite").parquet(folder)
    report = {r.source_file: (r.seq, r.inserted, r.changed, r.unchanged) for r in imports.replay_imports(wsp, [SIX]).collect()}
    assert report[OLD] == (2, 0, 0, 1)
    replayed = spark.read.parquet(f"{wsp.root}/replayed/v=000002")
    assert {r.contest: r.balls for r in replayed.collect()} == once


def test_a_file_issued_again_is_quarantined_again(spark, tables):
    wsp = _workspace(spark, tables)
    imports.merge_pending(wsp, [SIX])
    first = spark.read.parquet(f"{wsp.root}/quarantine/six").count()
    later = dt.datetime(2021, 1, 1)
    listing = spark.read.parquet(f"{tables}/draw_files.parquet").collect()
    schema = spark.read.parquet(f"{tables}/draw_files.parquet").schema
    again = [r if r.path != NEW else (*r[:4], later) for r in listing]
    spark.createDataFrame(again, schema).write.mode("overwrite").parquet(f"{tables}/draw_files.parquet")
    imports.merge_pending(wsp, [SIX])
    assert spark.read.parquet(f"{wsp.root}/quarantine/six").count() == 2 * first > 0
