"""Importing staged result files into the draw store.

All writes go to a workspace folder (see :mod:`drawlab.sources.workspace`):

* ``store/<game>``       versioned snapshots of the draw store
* ``ledger``             versioned snapshots of the import ledger
* ``quarantine/<game>``  rejected staged rows with their reason (one folder for each source)
* ``audit``              one row per game or file, a folder for each run
* ``replay``             the report of replayed files and, in ``replayed``, the store after them
* ``combinations``       subset counts, split by game and k (versioned)
* ``cycles``             coverage cycles, split by game (versioned); ``cycle_blocks`` and
                         ``cycle_parts`` keep what each contest block adds to them
* ``staging/<game>``     the working staging table of a game (versioned)

A snapshot is published before anything that depends on it (the ledger is
written last), and every read names a published snapshot, so a run that
stops half-way is simply re-run: it starts from the last published state and
cannot count a draw twice.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from drawlab.functions import text
from drawlab.operators import combinations, cycles, files, history, staging
from drawlab.sources import workspace as ws
from drawlab.sources.tables import load_table, read_staging, store_draws
from drawlab.sources.workbooks import read_sheets, sheet_fields
from drawlab.spec import GAMES, GameSpec

STORE_COLUMNS = ["game", "contest", "draw_date", "balls", "location"]


class Workspace:
    """The tables one deployment of the importer owns."""

    def __init__(self, spark: SparkSession, tables: str, root: str | None = None, job: str = "imports"):
        self.spark = spark
        self.tables = tables
        self.root = (root or ws.new_workspace(spark, job)).rstrip("/")

    def store_table(self, spec: GameSpec) -> ws.VersionedTable:
        return ws.VersionedTable(self.spark, f"{self.root}/store/{spec.key}")

    def store(self, spec: GameSpec) -> DataFrame:
        """The last published store snapshot, else the input store table."""
        return self.store_table(spec).read(self.first_store(spec)).select(*STORE_COLUMNS)

    def first_store(self, spec: GameSpec) -> DataFrame:
        return store_draws(load_table(self.spark, self.tables, spec.draws_table), spec)

    def stores(self, specs=GAMES) -> DataFrame:
        return stack([self.store(spec) for spec in specs])

    @property
    def ledger_table(self) -> ws.VersionedTable:
        return ws.VersionedTable(self.spark, f"{self.root}/ledger")

    def ledger(self) -> DataFrame:
        return self.ledger_table.read(self.first_ledger())

    def first_ledger(self) -> DataFrame:
        return load_table(self.spark, self.tables, "import_ledger").select("game", "file_name", "modified_at")

    def record(self, imported: DataFrame) -> str:
        """Publish the ledger with the files just imported."""
        return self.ledger_table.update(lambda ledger: files.record_imports(ledger, imported), self.first_ledger())

    def listing(self) -> DataFrame:
        return load_table(self.spark, self.tables, "draw_files")

    def staging(self, spec: GameSpec) -> DataFrame:
        return read_staging(self.spark, self.tables, spec)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self.root}/{name}")

    def audit(self, df: DataFrame) -> DataFrame:
        """Add a run's rows to the audit table; returns these rows alone."""
        path = f"{self.root}/audit/run={uuid.uuid4().hex}"
        df.withColumn("run_at", F.current_timestamp()).write.parquet(path)
        return self.spark.read.parquet(path).drop("run_at")

    def quarantine(self, parsed_with_text: DataFrame, spec: GameSpec, source: str) -> None:
        """Keep the rejected rows of a source, once however often it is read."""
        table = ws.VersionedTable(self.spark, f"{self.root}/quarantine/{spec.key}/source={source}")
        if not table.versions():
            table.publish(staging.quarantine_rows(parsed_with_text, spec).withColumn("quarantined_at", F.current_timestamp()))

    def statistics_table(self, spec: GameSpec) -> ws.VersionedTable:
        """Names the store snapshot that a game's derived tables come from."""
        return ws.VersionedTable(self.spark, f"{self.root}/statistics/{spec.key}")

    def statistics_lag(self, spec: GameSpec) -> bool:
        """Whether a store snapshot exists that the derived tables do not reflect."""
        snapshot, of = self.store_table(spec).latest_path(), self.statistics_table(spec).read()
        return snapshot is not None and (of is None or of.first().snapshot != snapshot)

    def statistics_are_current(self, spec: GameSpec) -> None:
        """Record that the derived tables reflect the last store snapshot."""
        snapshot = self.store_table(spec).latest_path()
        self.statistics_table(spec).publish(self.spark.createDataFrame([(snapshot,)], "snapshot string"))


def parsed_all(
    wsp: Workspace, specs=GAMES, quarantine: bool = False, issues: dict[str, Row] | None = None,
    recorded: DataFrame | None = None,
) -> DataFrame:
    """Typed staged rows of every game, written once to the workspace and
    read back, so the several steps that use them share one parse and start
    from a plain scan.  ``issues`` (listing rows by game) reads one file of each
    game it names and none of the others; the files in ``recorded`` are left out.  ``quarantine``
    also keeps the rejected rows with their original text, which is written
    for no other purpose."""
    frames = []
    run = uuid.uuid4().hex[:8]
    for spec in specs:
        rows, source = wsp.staging(spec), f"all-{run}"
        if issues is not None:
            issue = issues.get(spec.key)
            rows = rows.where(F.col("source_file") == F.lit(issue and issue.path))
            source = issue_key(issue) if issue else "none"
        if recorded is not None:
            rows = rows.join(recorded.select("game", "source_file"), ["game", "source_file"], "left_anti")
        typed, path = staging.parse_staged_draws(rows, spec, keep_text=True), f"{wsp.root}/typed/{spec.key}-{run}"
        if quarantine:
            typed.write.parquet(path)
            typed = wsp.spark.read.parquet(path)
            wsp.quarantine(typed, spec, source)
            frames.append(staging.draw_rows(typed))
        else:
            staging.draw_rows(typed).write.parquet(path)
            frames.append(wsp.spark.read.parquet(path))
    return stack(frames)


def issue_key(issue: Row) -> str:
    """A staged file's folder name in the quarantine; a file that is issued again
    under its name is another one."""
    return hashlib.sha1(f"{issue.path}|{issue.modified_at}".encode()).hexdigest()


def stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def update_stores(wsp: Workspace, fold: Callable[[DataFrame, GameSpec], DataFrame], specs=GAMES) -> DataFrame:
    """Publish a store snapshot per game that ``fold`` makes from the last one, made
    again if another importer published first, so that neither loses a draw; returns
    the merged rows (with status) read back from the snapshots."""
    frames = []
    for spec in specs:
        path = wsp.store_table(spec).update(lambda store: fold(store.select(*STORE_COLUMNS), spec), wsp.first_store(spec))
        frames.append(wsp.spark.read.parquet(path))
    return stack(frames)


def of_game(df: DataFrame, spec: GameSpec) -> DataFrame:
    return df.where(F.col("game") == spec.key)


def import_all_files(wsp: Workspace, specs=GAMES) -> DataFrame:
    """Fold every staged file, oldest first, into the store; publish the new
    snapshots and quarantine rejected rows."""
    parsed, order = parsed_all(wsp, specs, quarantine=True), files.file_order(wsp.listing())
    merged = update_stores(wsp, lambda store, spec: history.fold_files(store, of_game(parsed, spec), order), specs)
    return merged.select(*history.MERGED_COLUMNS)


def pending(wsp: Workspace, specs=GAMES) -> DataFrame:
    return files.pending_files(files.newest_files(wsp.listing(), specs=specs), wsp.ledger())


def merge_pending(wsp: Workspace, specs=GAMES) -> DataFrame:
    """Merge each game's pending file into its store and publish the new
    snapshots (games without a pending file keep their store).  Only the
    pending files are read and parsed."""
    todo = pending(wsp, specs)
    issues = {r.game: r for r in todo.collect()}  # at most one for each game
    parsed = parsed_all(wsp, specs, quarantine=True, issues=issues)
    merged = update_stores(wsp, lambda store, spec: history.merge_file(store, of_game(parsed, spec), todo), specs)
    return merged.select(*history.MERGED_COLUMNS)


def record_imports(wsp: Workspace, specs=GAMES) -> DataFrame:
    """Import the pending files, then publish the ledger -- only after the
    store snapshots are written."""
    todo = pending(wsp, specs).cache()
    try:
        todo.count()
        merge_pending(wsp, specs)
        path = wsp.record(todo)
    finally:
        todo.unpersist()
    return wsp.spark.read.parquet(path)


def sheets(wsp: Workspace, workbooks: DataFrame, spec: GameSpec) -> DataFrame:
    """A game's workbooks read once into the workspace; unreadable ones are logged
    as errors and do not stop the others."""
    path = f"{wsp.root}/sheets/{spec.key}-{uuid.uuid4().hex[:8]}"
    read_sheets(workbooks.where(F.col("game") == spec.key), len(spec.staging_fields)).write.parquet(path)
    rows = wsp.spark.read.parquet(path)
    failed = rows.where("error is not null").join(workbooks.select("file_id", "path"), "file_id")
    wsp.append("errors", failed.select(F.lit(spec.key).alias("game"), F.concat_ws(": ", "path", "error").alias("message")))
    return rows


def import_workbooks(wsp: Workspace, workbooks: DataFrame, specs=GAMES) -> DataFrame:
    """Fold every result workbook of the download folder, oldest first, into the
    store, straight from its bytes; publish the new snapshots, quarantine rejected
    rows and record each game's newest readable workbook in the ledger, last.

    Per contest the last usable row by (file time, path, file, row) wins; its
    ``file_id`` is kept in the snapshot, null where the store's row stays.
    """
    listed = files.qualifying_files(wsp.listing(), specs=specs)
    incoming, imported = [], []
    for spec in specs:
        own = listed.where(F.col("game") == spec.key).select("file_id", "file_name", "path", "modified_at")
        read = sheets(wsp, workbooks.join(own.select("file_id"), "file_id", "left_semi"), spec)
        rows = sheet_fields(read, spec).where("row_index > 0").join(own.withColumnRenamed("path", "source_file"), "file_id")
        folder = ws.new_folder(wsp.root, f"typed-{spec.key}")
        rows.withColumn("game", F.lit(spec.key)).write.parquet(f"{folder}/rows")
        staging.classify_rows(wsp.spark.read.parquet(f"{folder}/rows"), spec).write.parquet(f"{folder}/typed")
        typed = wsp.spark.read.parquet(f"{folder}/typed").where("not is_empty")
        wsp.quarantine(typed, spec, f"workbooks-{uuid.uuid4().hex[:8]}")
        place = text.strip_control_chars(text.normalize_text(text.ensure_text(F.col("local")))).alias("location")
        incoming.append(typed.where("reject_reason is null").select("game", "contest", "draw_date", "balls", place, "file_id", "modified_at", "source_file", "row_index"))
        readable = read.where("row_index = 0 and error is null").join(own, "file_id")
        imported.append(readable.select(F.lit(spec.key).alias("game"), "file_name", "modified_at", "path", "file_id"))
    payload = [*history.DRAW_FIELDS, "file_id"]
    last = F.max_by(F.struct(*payload), F.struct("modified_at", "source_file", "file_id", "row_index"))
    winners = stack(incoming).groupBy("game", "contest").agg(last.alias("w")).select("game", "contest", "w.*")
    merged = update_stores(wsp, lambda store, spec: history.merge_into_store(store, of_game(winners, spec), marks=("file_id",)), specs)
    newest = stack(imported).groupBy("game").agg(F.max(F.struct("modified_at", "path", "file_id", "file_name")).alias("f"))
    wsp.record(newest.select("game", "f.file_name", "f.modified_at"))
    return merged.select("game", "contest", "draw_date", "balls", "location", "file_id", "status")


def stage_pending_file(wsp: Workspace, specs=GAMES) -> DataFrame:
    """Replace each game's working staging table with its pending file's
    rows (exact copies kept); a game without a pending file stages nothing."""
    todo = pending(wsp, specs).select("game", F.col("path").alias("source_file"))
    frames = []
    for spec in specs:
        rows = wsp.staging(spec).join(todo, ["game", "source_file"], "left_semi")
        path = ws.VersionedTable(wsp.spark, f"{wsp.root}/staging/{spec.key}").publish(rows)
        frames.append(staging.common_text(wsp.spark.read.parquet(path)))
    return stack(frames)


def refresh_combination_table(wsp: Workspace, draws: DataFrame, specs=GAMES) -> DataFrame:
    """Recount subsets per game and publish them split by k, replacing the
    previous counts; returns the published counts."""
    return stack([refresh_combination_table_for(wsp, draws.where(F.col("game") == s.key), s) for s in specs])


def refresh_cycle_table(wsp: Workspace, draws: DataFrame, specs=GAMES) -> DataFrame:
    """Recompute coverage cycles per game and publish them, replacing the
    previous ones; returns the published cycles."""
    return stack([refresh_cycle_table_for(wsp, draws.where(F.col("game") == s.key), s) for s in specs])


def replay_imports(wsp: Workspace, specs=GAMES) -> DataFrame:
    """Apply every staged file in turn and report what each changed.

    A workspace remembers the files it has replayed and the store after them:
    a later run reads only the others and goes on from there.  A file that comes
    late changes no contest that a newer file has set.  The report is published
    last and names its store, so a stopped run leaves no half step.
    """
    record = ws.VersionedTable(wsp.spark, f"{wsp.root}/replay")
    done, store = record.read(), wsp.stores(specs).withColumn("set_by", F.lit(None).cast(history.ORDER_KEY))
    staged = stack([wsp.staging(s).select("game", "source_file") for s in specs]).distinct()
    if done is not None:
        staged = staged.join(done, ["game", "source_file"], "left_anti")
        if staged.isEmpty():
            return done.drop("store")
        store = wsp.spark.read.parquet(done.agg(F.max_by("store", "seq")).first()[0]) if not done.isEmpty() else store
    order, parsed = files.file_order(wsp.listing()), parsed_all(wsp, specs, recorded=done)
    merged, parsed = history.fold_late_files(store, parsed, order)
    after = ws.VersionedTable(wsp.spark, f"{wsp.root}/replayed").publish(merged)
    report = history.replay_files(store, parsed, order, staged).withColumn("store", F.lit(after))
    if done is not None:
        last = done.groupBy("game").agg(F.max("seq").alias("last"))
        later = report.join(last, "game", "left").withColumn("seq", F.col("seq") + F.coalesce("last", F.lit(0)))
        report = done.withColumn("store", F.lit(after)).unionByName(later.drop("last"))
    return wsp.spark.read.parquet(record.publish(report)).drop("store")


AUDIT_SCHEMA = "game string, file_name string, status string, staged_rows bigint, draw_rows bigint"


def refresh_draw_history(wsp: Workspace, specs=GAMES) -> DataFrame:
    """Per game: import the newest unimported result file into the store,
    refresh its derived statistics and record the import.

    Status is ERROR when no candidate file exists, SKIP when the ledger
    already records it, else SUCCESS.  Each game runs on its own: a failure
    leaves the other game's result intact and is reported as ERROR.  The
    ledger is published last, so a rerun after a stop resumes from the last
    published snapshot; a rerun after success is all SKIP and writes no
    table except the audit.
    """
    spark = wsp.spark
    newest = {r.game: r for r in files.newest_files(wsp.listing(), specs=specs).collect()}
    waiting = {r.game for r in pending(wsp, specs).collect()}
    results = []
    imported = []
    for spec in specs:
        cand = newest.get(spec.key)
        store_before = wsp.store(spec)
        if cand is None:
            results.append((spec.key, None, "ERROR", 0, store_before.count()))
            continue
        if spec.key not in waiting:
            results.append((spec.key, cand.file_name, "SKIP", 0, store_before.count()))
            continue
        try:
            rows = wsp.staging(spec).where(F.col("source_file") == cand.path)
            staged_rows = rows.count()
            parsed = parsed_all(wsp, [spec], quarantine=True, issues={spec.key: cand})
            lag = wsp.statistics_lag(spec)
            chosen = spark.createDataFrame([(spec.key, cand.path)], "game string, path string")
            before = []  # the store that the published one was made from is the last

            def merge(store: DataFrame, spec: GameSpec) -> DataFrame:
                before.append(store)
                return history.merge_file(store, parsed, chosen)

            snapshot = update_stores(wsp, merge, [spec])
            new_store = snapshot.select(*STORE_COLUMNS)
            if lag or snapshot.where(F.col("status") != "unchanged").limit(1).count() > 0:
                if lag or not combination_table(wsp, spec).versions():
                    refresh_combination_table_for(wsp, new_store, spec)
                else:
                    update_combination_table_for(wsp, before[-1], new_store, spec)
                refresh_cycle_table_for(wsp, new_store, spec)
            wsp.statistics_are_current(spec)
            imported.append((spec.key, cand.file_name, cand.modified_at))
            results.append((spec.key, cand.file_name, "SUCCESS", staged_rows, new_store.count()))
        except Exception as exc:  # one game's failure must not stop the others
            results.append((spec.key, cand.file_name, "ERROR", 0, wsp.store(spec).count()))
            wsp.append("errors", spark.createDataFrame([(spec.key, str(exc))], "game string, message string"))
    if imported:
        done = spark.createDataFrame(imported, "game string, file_name string, modified_at timestamp_ntz")
        wsp.record(done)
    report = spark.createDataFrame(results, AUDIT_SCHEMA)
    return wsp.audit(report)


def combination_table(wsp: Workspace, spec: GameSpec) -> ws.VersionedTable:
    return ws.VersionedTable(wsp.spark, f"{wsp.root}/combinations/game={spec.key}")


def stored_combinations(wsp: Workspace, spec: GameSpec) -> DataFrame:
    """The subset counts last published for a game."""
    return combination_table(wsp, spec).read().select(F.lit(spec.key).alias("game"), *combinations.COUNT_COLUMNS[1:])


def refresh_combination_table_for(wsp: Workspace, store: DataFrame, spec: GameSpec) -> DataFrame:
    """Replace a game's subset counts by a recount of its store."""
    combination_table(wsp, spec).publish(combinations.refresh_combinations(store, [spec]).drop("game"), ["k"])
    return stored_combinations(wsp, spec)


def update_combination_table_for(wsp: Workspace, before: DataFrame, after: DataFrame, spec: GameSpec) -> DataFrame:
    """Bring a game's subset counts, which reflect ``before``, up to ``after``."""
    updated = combinations.update_combinations(stored_combinations(wsp, spec), before, after, [spec])
    combination_table(wsp, spec).publish(updated.drop("game"), ["k"])
    return stored_combinations(wsp, spec)


def import_and_update_combinations(wsp: Workspace, specs=GAMES) -> DataFrame:
    """Import every staged file and fold the new draws into the stored subset
    counts.  Counts that do not reflect the store, as before the first run or
    after a stop, are first made from it."""
    before = {s.key: wsp.store(s) for s in specs}
    for spec in specs:
        if wsp.statistics_lag(spec) or not combination_table(wsp, spec).versions():
            refresh_combination_table_for(wsp, before[spec.key], spec)
    import_all_files(wsp, specs)
    frames = []
    for spec in specs:
        frames.append(update_combination_table_for(wsp, before[spec.key], wsp.store(spec), spec))
        refresh_cycle_table_for(wsp, wsp.store(spec), spec)
        wsp.statistics_are_current(spec)
    return stack(frames)


def refresh_cycle_table_for(wsp: Workspace, store: DataFrame, spec: GameSpec) -> DataFrame:
    """Publish a game's cycles.  The workspace keeps what each contest block adds to
    them, so that only blocks with other draws than before are worked through."""

    def republish(name: str, change: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        table = ws.VersionedTable(wsp.spark, f"{wsp.root}/{name}/{spec.key}")
        return wsp.spark.read.parquet(table.publish(change(table.read())))

    masks = cycles.draw_masks(store, specs=[spec])
    summaries = republish("cycle_blocks", lambda old: cycles.block_summaries(masks, old, [spec]))
    parts = republish("cycle_parts", lambda old: cycles.cycle_parts(masks, summaries, old, specs=[spec]))
    path = ws.VersionedTable(wsp.spark, f"{wsp.root}/cycles/game={spec.key}").publish(
        cycles.join_parts(parts, summaries, [spec]).drop("game")
    )
    return wsp.spark.read.parquet(path).select(F.lit(spec.key).alias("game"), "*")
