"""Pipe-delimited result text: one file for each result file, and loading such
files back by position.

Dialect: UTF-8, '|' separated, one header row, a field holding '|', a double
quote, CR or LF is quoted with inner quotes doubled, no other field is
quoted, null and empty are written as nothing, backslash is literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawlab.functions import text
from drawlab.sources.workbooks import sheet_fields
from drawlab.sources.workspace import list_dirs
from drawlab.spec import GameSpec

_READ_OPTIONS = {"sep": "|", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "mode": "PERMISSIVE"}


def record(fields: list[Column]) -> Column:
    """One record of the dialect, without its line end."""
    written = []
    for field in fields:
        value = F.coalesce(field, F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        written.append(F.when(value.rlike('[|"\r\n]'), quoted).otherwise(value))
    return F.concat_ws("|", *written)


def header(spec: GameSpec) -> str:
    return "|".join(spec.staging_fields)


def write_lines(lines: DataFrame, key: str, out_dir: str) -> None:
    """Write ``(key, row_index, line)`` as it is, in the order of ``row_index``: one
    folder with one file for each ``key``.  A repeated task writes its files anew, and
    only one attempt's files are kept."""
    _write_in_place(lines.repartition(key).sortWithinPartitions(key, "row_index"), key, out_dir)


def _write_in_place(together: DataFrame, key: str, out_dir: str) -> None:
    """Write lines that lie together by ``key`` and in order already."""
    together.select(key, "line").write.partitionBy(key).option("lineSep", "\n").mode("errorifexists").text(out_dir)


def write_delimited(staging: DataFrame, spec: GameSpec, out_dir: str) -> None:
    """Write one delimited file per staged file under
    ``out_dir/source_file=<path>/``: the header, then one line per distinct
    row_index in ascending order.

    Rows become text first and move once, to their file's task; there, copies of a row
    stand side by side, and the header goes before the first."""
    rows = staging.select("source_file", "row_index", record([F.col(f) for f in spec.staging_fields]).alias("line"))
    in_file = Window.partitionBy("source_file").orderBy("row_index")
    placed = rows.select("*", F.row_number().over(in_file).alias("place"), F.lag("row_index").over(in_file).alias("before"))
    first = F.col("place") == 1
    lines = placed.where(first | ~F.col("row_index").eqNullSafe(F.col("before"))).select(
        "source_file", F.when(first, F.concat(F.lit(header(spec) + "\n"), "line")).otherwise(F.col("line")).alias("line")
    )
    _write_in_place(lines, "source_file", out_dir)


def workbook_lines(sheets: DataFrame, spec: GameSpec) -> DataFrame:
    """Sheets as read by ``read_sheets`` in clean delimited text: ``file_id, row_index,
    line``, the header as row 0.

    Place and note become single-line text, never null; delete characters and
    controls other than tab and line ends are taken out of every field.
    """
    clean = [text.normalize_text(text.ensure_text(F.col(f))) if f in ("local", "obs") else F.col(f) for f in spec.staging_fields]
    fields = [F.regexp_replace(c, r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]", "") for c in clean]
    line = F.when(F.col("row_index") == 0, F.lit(header(spec))).otherwise(record(fields))
    return sheet_fields(sheets, spec).select("file_id", "row_index", line.alias("line"))


def read_records(spark: SparkSession, path: str, key: str = "source_file") -> DataFrame:
    """Cut the delimited files under ``path/<key>=<value>/`` into records:
    ``<key>, number`` (0 for the header), ``record``.

    Files of any size are read in pieces.  A line starts a record if an even number
    of quotes stands before it in its file; each piece counts its quotes, and, for
    either case, the records that start in it, so that all pieces then know
    where they stand.  Only the lines of one record ever come together, and a line
    that is a record of its own stays where it is.
    """
    if not any(folder.startswith(f"{key}=") for folder in list_dirs(spark, path)):
        return spark.createDataFrame([], f"`{key}` string, number bigint, record string")
    lines = spark.read.schema(f"value string, `{key}` string").option("lineSep", "\n").text(path).select(
        F.col(key).alias("key"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("at"), "value", (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )
    inside = Window.partitionBy("file", "piece").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    odd_before = (F.sum("quotes").over(inside) - F.col("quotes")) % 2
    lines = lines.withColumn("odd", odd_before.cast("int"))
    pieces = lines.groupBy("file", "piece").agg(
        (F.sum("quotes") % 2).alias("odd_quotes"), F.count_if(F.col("odd") == 0).alias("starts_0"), F.count_if(F.col("odd") == 1).alias("starts_1")
    )
    before = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("open", (F.coalesce(F.sum("odd_quotes").over(before), F.lit(0)) % 2).cast("int"))
    starts = F.when(F.col("open") == 0, F.col("starts_0")).otherwise(F.col("starts_1"))
    pieces = pieces.withColumn("starts", starts).withColumn("earlier", F.coalesce(F.sum("starts").over(before), F.lit(0)))
    placed = lines.join(pieces.select("file", "piece", "open", "earlier"), ["file", "piece"])
    begins = (F.col("odd") == F.col("open")).cast("int")
    follows = F.lead(begins).over(Window.partitionBy("file", "piece").orderBy("at"))
    placed = placed.select(
        "key", "file", "piece", "at", "value", (F.col("earlier") + F.sum(begins).over(inside) - 1).alias("number"),
        F.coalesce((begins == 1) & (follows == 1), F.lit(False)).alias("whole"),
    )
    parts = F.array_sort(F.collect_list(F.struct("piece", "at", "value")))
    joined = placed.where(~F.col("whole")).groupBy("key", "file", "number").agg(parts.alias("parts"))
    return placed.where("whole").select(F.col("key").alias(key), "number", F.col("value").alias("record")).unionByName(
        joined.select(F.col("key").alias(key), "number", F.array_join(F.col("parts.value"), "\n").alias("record"))
    )


def read_delimited(spark: SparkSession, path: str, spec: GameSpec, skip_rows: int = 1) -> DataFrame:
    """Load delimited files by position into the game's staging fields.

    The first ``skip_rows`` records are skipped and ``row_index`` is the record
    number after the header line.  Surplus trailing fields are dropped and
    missing or empty ones are null.  A last line without a line end counts.
    """
    schema = ", ".join(f"`{f}` string" for f in spec.staging_fields)
    parsed = read_records(spark, path).where(F.col("number") >= skip_rows).select(
        F.lit(spec.key).alias("game"), "source_file", F.col("number").cast("bigint").alias("row_index"),
        F.from_csv("record", schema, _READ_OPTIONS).alias("r"),
    )
    return parsed.select("game", "source_file", "row_index", *[F.col(f"r.`{f}`").alias(f) for f in spec.staging_fields])
