"""A backlog of many small files is streamed in few micro-batches."""

import datetime as dt
import os

from drawlab.operators.files import INBOX
from drawlab.sources.workspace import list_dirs
from drawlab.spec import SIX
from drawlab.streaming import jobs as streaming

N_FILES = 5


def _batches(root, name):
    return len([f for f in os.listdir(f"{root}/_checkpoints/{name}/commits") if f.isdigit()])


def _write_bets(spark, folder):
    """Made-up tickets in N_FILES files, and one draw for each game's store."""
    bets = spark.range(20).selectExpr(
        "id AS bet_id", "'six' AS game", "array(1, 2, 3, 4, 5, if(id = 7, NULL, 6)) AS numeros")
    bets.repartition(N_FILES).write.parquet(f"{folder}/bets.parquet")
    for table, key, columns in (("six_draws", "nummega", [f"bl{i}" for i in range(1, 7)]),
                                ("fifteen_draws", "numfacil", [f"bl{i:02d}" for i in range(1, 16)])):
        balls = [f"{i} AS {c}" for i, c in enumerate(columns, start=1)]
        spark.range(1).selectExpr(f"id AS {key}", "date'2020-01-01' AS dta", *balls, "'here' AS local").write.parquet(
            f"{folder}/{table}.parquet")


def test_tickets_of_many_files_are_rated_in_one_batch(spark, tmp_path):
    _write_bets(spark, tmp_path)
    root = f"{tmp_path}/kept"
    assert streaming.stream_compare_bets(spark, str(tmp_path), root).count() == 19
    assert _batches(root, "comparisons") == 1


def _write_listing(spark, folder):
    """Made-up listing of workbooks in N_FILES files, the newest last, and an empty ledger."""
    names = [f"{SIX.workbook_prefix} ({i}).xlsx" for i in range(10)]
    files = [(i, "six", name, INBOX + name, dt.datetime(2024, 1, 1 + i), 9) for i, name in enumerate(names)]
    schema = "file_id bigint, game string, file_name string, path string, modified_at timestamp_ntz, size_bytes bigint"
    spark.createDataFrame(files, schema).repartition(N_FILES).write.parquet(f"{folder}/draw_files.parquet")
    spark.createDataFrame([], "game string, file_name string, modified_at timestamp_ntz").write.parquet(f"{folder}/import_ledger.parquet")


def test_staged_rows_of_many_files_are_imported_in_one_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streaming, "GAMES", (SIX,))
    _write_bets(spark, tmp_path)
    # Made-up result rows: contests 1 to 20 with the same balls.
    fields = {"concurso": "string(id + 1)", "dta": "'2021-01-01'"} | {f"b{i}": f"'{i}'" for i in range(1, 7)}
    rows = [f"{fields.get(f, 'string(NULL)')} AS {f}" for f in SIX.staging_fields]
    spark.range(20).selectExpr("'/in/a.xlsx' AS source_file", "id AS row_index", *rows).repartition(N_FILES).write.parquet(
        f"{tmp_path}/six_staging.parquet")
    _write_listing(spark, tmp_path)
    root = f"{tmp_path}/kept"
    assert streaming.stream_import_staged_rows(spark, str(tmp_path), root).where("status = 'inserted'").count() == 20
    assert _batches(root, "import-six") == 1


def test_tickets_of_many_files_are_counted_in_one_snapshot(spark, tmp_path):
    _write_bets(spark, tmp_path)
    root = f"{tmp_path}/kept"
    counts = streaming.stream_ticket_checks(spark, str(tmp_path), root).collect()
    assert {(r.error, r.n_bets) for r in counts} == {(None, 19), ("null_item", 1)}
    assert len([d for d in list_dirs(spark, f"{root}/ticket_checks") if d.startswith("v=")]) == 1


def test_a_listing_of_many_files_is_watched_in_one_batch(spark, tmp_path):
    _write_listing(spark, tmp_path)
    root = f"{tmp_path}/kept"
    assert [r.file_id for r in streaming.stream_pending_files(spark, str(tmp_path), root).collect()] == [9]
    assert _batches(root, "pending") == 1
