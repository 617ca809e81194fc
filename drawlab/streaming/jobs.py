"""Streaming versions of the import, rating, validation and file-watch jobs.

Every job reads its growing table with ``readStream`` (explicit schema, about
``BYTES_PER_BATCH`` per micro-batch, however many files hold them), keeps progress
in a checkpoint under its workspace, and publishes results either through the
exactly-once file sink (appends) or as a new snapshot per micro-batch
(aggregates in complete mode, so replaying a batch rewrites the same
snapshot contents).  ``run`` drives a job until the currently available input
is consumed (``availableNow``), which is how a scheduled incremental run
behaves; the same queries also run continuously with another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlab.operators import compare, files, history, staging, tickets
from drawlab.plans.imports import Workspace, stack
from drawlab.sources import workspace as ws
from drawlab.sources.tables import load_table, read_all_draws, store_draws
from drawlab.spec import GAMES

# A micro-batch has fixed costs and must keep the whole cluster busy, so a backlog of
# many small files is taken together.
BYTES_PER_BATCH = 2 * 1024**3
WINNER_FIELDS = [*history.DRAW_FIELDS, "order_key"]


def stream_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A table of the tables folder read as a stream of Parquet files."""
    schema = load_table(spark, tables, name).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # The file source needs a folder or a glob: "{name.parquet}" is a glob
    # matching exactly the table's file (or folder).
    return reader.parquet(f"{tables.rstrip('/')}/{{{name}.parquet}}")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def publish_each_batch(df: DataFrame, table: ws.VersionedTable, checkpoint: str, mode: str = "complete"):
    """Start a query that publishes every micro-batch result as a snapshot."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.publish(batch)

    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_ticket_checks(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Running counts of stored tickets per game and validation outcome."""
    root = root or ws.new_workspace(spark, "stream-ticket-checks")
    bets = stream_table(spark, tables, "bets")
    counts = tickets.validate_tickets(bets).groupBy("game", "error").agg(F.count(F.lit(1)).alias("n_bets"))
    table = ws.VersionedTable(spark, f"{root}/ticket_checks")
    _run(publish_each_batch(counts, table, f"{root}/_checkpoints/ticket_checks"))
    return table.read().select("game", "error", "n_bets")


def stream_compare_bets(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Rate each arriving valid ticket; results are appended through the
    exactly-once file sink."""
    root = root or ws.new_workspace(spark, "stream-compare")
    draws = read_all_draws(spark, tables)
    lookup = compare.position_lookup(draws)
    bets = stream_table(spark, tables, "bets")
    rated = compare.compare_tickets_with(bets, lookup)
    out = f"{root}/comparisons"
    query = (
        rated.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{root}/_checkpoints/comparisons")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(out)


def stream_pending_files(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Watch the download listing: per game the newest qualifying workbook,
    kept as streaming state; each batch checks it against the ledger."""
    root = root or ws.new_workspace(spark, "stream-pending")
    listing = stream_table(spark, tables, "draw_files")
    ledger = load_table(spark, tables, "import_ledger")
    candidates = files.qualifying_files(listing)
    # Latest modification time first, then lowest name: the smallest
    # (-time, name) pair.
    order = F.struct((-F.unix_micros(F.col("modified_at").cast("timestamp"))).alias("t"), F.col("file_name"))
    newest = candidates.groupBy("game").agg(
        F.min_by(F.struct("file_id", "file_name", "path", "modified_at"), order).alias("f")
    )
    table = ws.VersionedTable(spark, f"{root}/pending")

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("game", "f.file_id", "f.file_name", "f.path", "f.modified_at")
        table.publish(files.pending_files(rows, ledger))

    query = (
        newest.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/_checkpoints/pending")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return table.read().select(*files.FILE_COLUMNS)


def stream_import_staged_rows(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Import result rows as staged files arrive.

    Each micro-batch is typed once; its rejected rows go to the quarantine and
    its winning row per (game, contest) -- latest file, then highest row -- is
    appended to the winners, so a batch's work does not grow with the history.
    The winners are reduced by the same rule when they are read: a late row
    from an older file never overrides a newer one, and neither copies nor a
    batch replayed after a restart change anything.
    """
    wsp = Workspace(spark, tables, root, "stream-import")
    order = files.file_order(wsp.listing())
    for spec in GAMES:

        def process(batch: DataFrame, batch_id: int, spec=spec) -> None:
            rows = batch.select(F.lit(spec.key).alias("game"), "source_file", "row_index", *spec.staging_fields)
            typed = staging.classify_rows(rows, spec).where(~F.col("is_empty")).persist()
            wsp.quarantine(typed.dropDuplicates(staging.KEY), spec, f"batch-{batch_id}")
            ordered = history.with_file_order(staging.draw_rows(typed), order)
            wsp.append("winners", history.winning_rows(ordered, WINNER_FIELDS))
            typed.unpersist()

        query = (
            stream_table(spark, tables, spec.staging_table)
            .writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{wsp.root}/_checkpoints/import-{spec.key}")
            .trigger(availableNow=True)
            .start()
        )
        _run(query)
    store = stack([store_draws(load_table(spark, tables, s.draws_table), s) for s in GAMES])
    if not ws.exists(spark, f"{wsp.root}/winners"):
        return store.select(*history.MERGED_COLUMNS[:-1], F.lit("unchanged").alias("status"))
    winners = spark.read.parquet(f"{wsp.root}/winners").withColumn("reject_reason", F.lit(None))
    return history.merge_into_store(store, history.winning_rows(winners)).select(*history.MERGED_COLUMNS)
