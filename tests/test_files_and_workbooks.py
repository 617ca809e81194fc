"""Workbooks, delimited text and JSON documents, with files made up for these tests."""

import datetime as dt
import io
import os
import tempfile
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from drawlab import jobs
from drawlab.operators import delays
from drawlab.plans import imports
from drawlab.sources import delimited, jsonout
from drawlab.spec import SIX

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"
INBOX = "/srv/lottery/inbox/"


def inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def workbook(rows, shared=(), break_sheet=False):
    """A workbook whose first sheet is stored under the second name."""
    sheet = "".join(f'<row r="{n}">{cells}</row>' for n, cells in rows)
    parts = {
        "_rels/.rels": f'<Relationships xmlns="{PACKAGE}"><Relationship Id="a" Type="{LINKS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}"><Relationship Id="r1" Type="{LINKS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="r2" Type="{LINKS}/worksheet" Target="/xl/worksheets/sheet2.xml"/><Relationship Id="r3" Type="{LINKS}/styles" Target="styles.xml"/>'
        f'<Relationship Id="r4" Type="{LINKS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="A" r:id="r2"/><sheet name="B" r:id="r1"/></sheets></workbook>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode="&quot;day&quot; 0"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">' + "".join(f"<si>{s}</si>" for s in shared) + "</sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"/></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData>' + ("" if break_sheet else "</worksheet>"),
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, body in parts.items():
            archive.writestr(name, body)
    return out.getvalue()


def draw(row, contest, balls, day="45000", place=""):
    """A contest with its day as a date cell and its balls as numbers."""
    cells = f'<c r="A{row}"><v>{contest}</v></c><c r="B{row}" s="1"><v>{day}</v></c>'
    return cells + "".join(f'<c r="{c}{row}"><v>{b}</v></c>' for c, b in zip("CDEFGH", balls)) + (inline(f"J{row}", place) if place else "")


HEAD = (1, inline("A1", "Concurso"))
FULL = workbook(
    [
        HEAD,
        (2, '<c r="A2"><v>7</v></c><c r="B2" s="2"><v>45000</v></c><c r="C2" t="s"><v>0</v></c><c r="D2"><v>1.5E3</v></c><c r="J2" t="s"><v>1</v></c>'
            '<c r="K2"><v>2768679.2599999998</v></c><c r="L2" s="3"><v>3</v></c><c r="M2" t="e"><v>#N/A</v></c><c r="AB2"><v>9</v></c>'),
        (4, '<c s="0"><v>8</v></c><c><v>45001</v></c>' + inline("T4", " a|b&#9; &quot;c&quot;\nd\x7f ")),
        (5, '<c r="A5"/>'),
    ],
    shared=["<t>07</t>", "<r><t>Town </t></r><r><t>Hall</t></r><rPh><t>x</t></rPh>"],
)
BOOKS = "file_id bigint, game string, path string, content binary"


@pytest.fixture
def inbox(spark):
    """Three files of one game; the newest one is damaged."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = workbook([HEAD, (2, draw(2, 1, [1, 2, 3, 4, 5, 6], place="Old")), (3, draw(3, 2, [1, 2, 3, 4, 5, 7])), (4, draw(4, 3, [1, 1, 2, 3, 4, 5]))])
    second = workbook([HEAD, (2, draw(2, 2, [1, 2, 3, 4, 5, 8], place=" New\n Hall ")), (3, draw(3, 2, [1, 2, 3, 4, 5, 9]))])
    books = [("Six-Draws (2).xlsx", second), ("Six-Draws (1).xlsx", first), ("Six-Draws (3).xlsx", second[:200]), ("other.xlsx", first)]
    rows = [(i, "six", INBOX + name, bytearray(content)) for i, (name, content) in enumerate(books)]
    spark.createDataFrame(rows, BOOKS).write.parquet(f"{folder}/workbooks.parquet")
    days = [dt.datetime(2024, 1, d) for d in (2, 1, 3, 4)]
    listed = [("six", i, path.removeprefix(INBOX), path, day) for (i, _, path, _), day in zip(rows, days)]
    listing = spark.createDataFrame(listed, "game string, file_id bigint, file_name string, path string, modified_at timestamp_ntz")
    listing.write.parquet(f"{folder}/draw_files.parquet")
    listing.select("game", "file_name", "modified_at").where("false").write.parquet(f"{folder}/import_ledger.parquet")
    balls = ", ".join(f"{c} int" for c in SIX.ball_columns)
    store = [(1, dt.date(2023, 3, 15), 1, 2, 3, 4, 5, 6, "Store"), (9, None, 1, 2, 3, 4, 5, None, "Store")]
    spark.createDataFrame(store, f"nummega bigint, dta date, {balls}, local string").write.parquet(f"{folder}/six_draws.parquet")
    return folder


def test_import_from_workbooks(spark, inbox):
    wsp = imports.Workspace(spark, inbox, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    books = spark.read.parquet(f"{inbox}/workbooks.parquet")
    got = {r.contest: (r.balls[-1], r.location, r.file_id, r.status) for r in imports.import_workbooks(wsp, books, [SIX]).collect()}
    assert got == {1: (6, "Old", 1, "unchanged"), 2: (9, "", 0, "inserted"), 9: (None, "Store", None, "unchanged")}
    assert [r.reject_reason for r in spark.read.parquet(f"{wsp.root}/quarantine/six").collect()] == ["bad_balls"]
    assert [r.message.split(":")[0] for r in spark.read.parquet(f"{wsp.root}/errors").collect()] == [INBOX + "Six-Draws (3).xlsx"]
    assert wsp.ledger().first().file_name == "Six-Draws (2).xlsx"


def test_every_listed_workbook_is_read_or_logged(spark, odd_tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = jobs.convert_workbooks(spark, odd_tables, root)
    books = spark.read.parquet(os.path.join(odd_tables, "workbooks.parquet"))
    failed = spark.read.parquet(f"{root}/errors").count()
    assert failed > 0 and lines.select("file_id").distinct().count() == books.count() - failed
    assert lines.count() == jobs.read_workbooks(spark, odd_tables).count()


def test_delimited_text_of_any_form_is_cut_into_records(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("007", n, f"#{n}", 'two\nlines "a|b"' if n % 3 == 0 else "x", "\\ back" if n % 2 else None) for n in range(1, 400)]
    staged = spark.createDataFrame(rows, "source_file string, row_index bigint, concurso string, local string, obs string")
    staged = staged.select("source_file", "row_index", *[F.col(f) if f in staged.columns else F.lit(None).cast("string").alias(f) for f in SIX.staging_fields])
    delimited.write_delimited(staged, SIX, f"{folder}/out")
    written = next(Path(folder).glob("out/*/*.txt"))
    assert written.read_text().splitlines()[1] == "#1" + "|" * 9 + "x" + "|" * 10 + "\\ back"
    # The same text without its last line end, read in many small pieces.
    cut = Path(folder) / "cut" / "source_file=007"
    cut.mkdir(parents=True)
    (cut / "a.txt").write_text(written.read_text()[:-1])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        back = delimited.read_delimited(spark, f"{folder}/cut", SIX)
        got = sorted((r.source_file, r.row_index, r.concurso, r.local, r.obs) for r in back.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == rows
    assert delimited.read_delimited(spark, f"{folder}/cut", SIX, skip_rows=2).agg(F.min("row_index")).first()[0] == 2
    delimited.write_delimited(staged.limit(0), SIX, f"{folder}/none")
    assert delimited.read_delimited(spark, f"{folder}/none", SIX).count() == 0


def test_documents_keep_the_column_that_splits_them(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([(1, "six", []), (2, "fifteen", [3])], "bet_id int, game string, n array<int>")
    for name, df in (("some", rows), ("none", rows.limit(0))):
        jsonout.write_json(df, f"{folder}/{name}", split_by="game")
        back = jsonout.read_json(spark, f"{folder}/{name}", "bet_id int, game string, n array<int>")
        assert back.columns == df.columns and sorted(back.collect()) == sorted(df.collect())
    assert next(Path(folder).glob("some/by_game=six/*.json")).read_text() == '{"bet_id":1,"game":"six","n":[]}\n'


def test_delays_over_blocks_equal_a_plain_loop(spark):
    draws = [(c, [c % 7 + 1, c * c % 11 + 5, None]) for c in range(3, 90, 2)]
    table = spark.createDataFrame([("six", c, b) for c, b in draws], "game string, contest bigint, balls array<int>")
    got = {r.number: tuple(r)[2:] for r in delays.number_delays(table, block_size=16, specs=[SIX]).collect()}
    for number in range(1, 61):
        last, run, longest = None, 0, 0
        for contest, balls in draws:
            last, run = (contest, 0) if number in balls else (last, run + 1)
            longest = max(longest, run)
        assert got[number] == (last, run, longest)


def test_json_documents_are_compressed_and_read_back(spark, tmp_path):
    rows = spark.range(2000).selectExpr("id", "if(id % 2 = 0, 'six', 'fifteen') AS game", "array(named_struct('coluna', 'bl01')) AS numeros")
    jsonout.write_json(rows, f"{tmp_path}/out", split_by="game", compression="gzip")
    size = sum(f.stat().st_size for f in (tmp_path / "out").rglob("part-*"))
    assert size < 2000 * len('{"id":1000,"game":"six","numeros":[{"coluna":"bl01"}]}') / 4
    back = jsonout.read_json(spark, f"{tmp_path}/out", "id bigint, game string, numeros array<struct<coluna:string>>")
    assert sorted(back.collect()) == sorted(rows.collect())


def test_exported_rows_move_once_and_copies_are_written_once(spark, tmp_path, monkeypatch):
    rows = [("a", 2, "y"), ("a", 1, "x"), ("a", 2, "y"), ("b", 7, "z")]
    staged = spark.createDataFrame(rows, "source_file string, row_index bigint, concurso string")
    staged = staged.select("source_file", "row_index", *[F.col(f) if f in staged.columns else F.lit(None).cast("string").alias(f) for f in SIX.staging_fields])
    plans, partition_by = [], type(staged.write).partitionBy
    monkeypatch.setattr(type(staged.write), "partitionBy", lambda writer, *keys: plans.append(
        writer._df._jdf.queryExecution().executedPlan().toString()) or partition_by(writer, *keys))
    delimited.write_delimited(staged, SIX, f"{tmp_path}/out")
    assert [plan.count("Exchange") for plan in plans] == [1]
    rest = "|" * (len(SIX.staging_fields) - 1)
    files = {f.parent.name: f.read_text().splitlines()[1:] for f in tmp_path.glob("out/*/*.txt")}
    assert files == {"source_file=a": ["x" + rest, "y" + rest], "source_file=b": ["z" + rest]}
