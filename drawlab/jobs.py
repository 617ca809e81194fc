"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``six_draws``, ``fifteen_draws``, ``six_staging``, ``fifteen_staging``,
``draw_files``, ``import_ledger``, ``bet_requests``, ``bets``) and returns a
DataFrame.  They wire the operators of :mod:`drawlab.operators` to the tables.
Jobs that write take an optional ``root``, a shared folder that keeps their
tables and progress between runs; without it each call starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlab.operators import combinations, compare, cycles, delays, files, frequency, generate, history, hits, outcomes, revisions, staging, tickets
from drawlab.operators.tickets import latest_per_game
from drawlab.plans import imports
from drawlab.sources import delimited, jsonout, workbooks
from drawlab.sources import workspace as ws
from drawlab.sources.tables import load_table, read_all_draws, read_staging
from drawlab.sources.tables import read_draws as read_one_store
from drawlab.spec import COMMON_FIELDS, GAMES
from drawlab.streaming import jobs as streaming_jobs


def _bets(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "bets")


def position_frequency(spark: SparkSession, tables: str) -> DataFrame:
    return frequency.position_frequency(read_all_draws(spark, tables))


def number_frequency(spark: SparkSession, tables: str) -> DataFrame:
    return frequency.number_frequency(read_all_draws(spark, tables))


def number_delays(spark: SparkSession, tables: str) -> DataFrame:
    return delays.number_delays(read_all_draws(spark, tables))


def latest_draws(spark: SparkSession, tables: str) -> DataFrame:
    return latest_per_game(read_all_draws(spark, tables), "contest", 50)


def validate_tickets(spark: SparkSession, tables: str) -> DataFrame:
    return tickets.validate_tickets(_bets(spark, tables))


def format_tickets(spark: SparkSession, tables: str) -> DataFrame:
    return tickets.format_tickets(_bets(spark, tables))


def latest_tickets(spark: SparkSession, tables: str) -> DataFrame:
    return tickets.latest_tickets(_bets(spark, tables))


def request_ticket_check(spark: SparkSession, tables: str) -> DataFrame:
    return tickets.request_ticket_check(_bets(spark, tables))


def approx_distinct_tickets(spark: SparkSession, tables: str) -> DataFrame:
    return tickets.approx_distinct_tickets(_bets(spark, tables))


def compare_tickets(spark: SparkSession, tables: str) -> DataFrame:
    return compare.compare_tickets(_bets(spark, tables), read_all_draws(spark, tables))


def lookup_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    return compare.lookup_frequencies(_bets(spark, tables), read_all_draws(spark, tables))


def ticket_mean(spark: SparkSession, tables: str) -> DataFrame:
    return compare.ticket_mean(_bets(spark, tables), read_all_draws(spark, tables))


def classify_temperature(spark: SparkSession, tables: str) -> DataFrame:
    return compare.classify_temperature(_bets(spark, tables), read_all_draws(spark, tables))


def suggest_replacements(spark: SparkSession, tables: str) -> DataFrame:
    return compare.suggest_replacements(_bets(spark, tables), read_all_draws(spark, tables))


# --- staged rows -----------------------------------------------------------



def _stack(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _staging(spark: SparkSession, tables: str):
    return [(spec, read_staging(spark, tables, spec)) for spec in GAMES]


def drop_empty_rows(spark: SparkSession, tables: str) -> DataFrame:
    return _stack([staging.common_text(staging.drop_empty_rows(df, spec)) for spec, df in _staging(spark, tables)])


def normalize_text(spark: SparkSession, tables: str) -> DataFrame:
    return _stack([staging.normalize_text(df) for _, df in _staging(spark, tables)])


def strip_control_chars(spark: SparkSession, tables: str) -> DataFrame:
    return _stack([staging.strip_control_chars(df) for _, df in _staging(spark, tables)])


def ensure_text_columns(spark: SparkSession, tables: str) -> DataFrame:
    return _stack(
        [staging.ensure_text_columns(df).select(*staging.KEY, "local", "obs") for _, df in _staging(spark, tables)]
    )


def parse_staged_draws(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Typed staged rows of both games; rejected rows are also written to the
    quarantine table of a new workspace."""
    parsed = imports.parsed_all(imports.Workspace(spark, tables, root, "parse"), quarantine=True)
    return parsed.select(*staging.PARSED_COLUMNS)


def staged_file_audit(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Per-file audit of both games, also appended to the audit table."""
    wsp = imports.Workspace(spark, tables, root, "staged-audit")
    return wsp.audit(_stack([staging.staged_file_audit(df, spec) for spec, df in _staging(spark, tables)]))


def conflicting_contests(spark: SparkSession, tables: str) -> DataFrame:
    return staging.conflicting_contests(imports.parsed_all(imports.Workspace(spark, tables, job="conflicts")))


def prize_tiers(spark: SparkSession, tables: str) -> DataFrame:
    """Winners and payout per contest and tier, from the row each contest's
    import lets win."""
    order = files.file_order(load_table(spark, tables, "draw_files"))
    frames = []
    for spec, df in _staging(spark, tables):
        typed = staging.parse_staged_draws(df, spec, keep_text=True)
        fields = [f for h in spec.prize_tiers for f in (f"g{h}", f"rt{h}")]
        winners = history.winning_rows(history.with_file_order(typed, order), fields)
        frames.append(staging.prize_rows(winners, spec))
    return _stack(frames)


def result_versions(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """How each contest's published date, balls and prizes were revised between files.
    The typed rows are written once, so that the comparison starts from a plain scan."""
    wsp = imports.Workspace(spark, tables, root, "versions")
    order, frames = files.file_order(wsp.listing()), []
    for spec, df in _staging(spark, tables):
        path = ws.new_folder(wsp.root, f"typed-{spec.key}")
        prizes = [f"{field}{h}" for h in spec.prize_tiers for field in ("g", "rt")]
        typed = staging.parse_staged_draws(df, spec, keep_text=True)
        typed.select(*staging.PARSED_COLUMNS, *prizes).write.parquet(path)
        results = revisions.file_results(spark.read.parquet(path), order, spec)
        frames.append(revisions.result_versions(results, spec))
    return _stack(frames)


# --- draw store ------------------------------------------------------------


def read_draws(spark: SparkSession, tables: str) -> DataFrame:
    """Both stores through the single-game reader."""
    return _stack([read_one_store(spark, tables, spec.key) for spec in GAMES])


def newest_files(spark: SparkSession, tables: str) -> DataFrame:
    return files.newest_files(load_table(spark, tables, "draw_files"))


def pending_files(spark: SparkSession, tables: str) -> DataFrame:
    return files.pending_files(newest_files(spark, tables), load_table(spark, tables, "import_ledger"))


def record_imports(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return imports.record_imports(imports.Workspace(spark, tables, root, "record-imports"))


def stage_pending_file(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return imports.stage_pending_file(imports.Workspace(spark, tables, root, "stage-pending"))


def merge_draws(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return imports.merge_pending(imports.Workspace(spark, tables, root, "merge"))


def import_all_files(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return imports.import_all_files(imports.Workspace(spark, tables, root, "import-all"))


def refresh_draw_history(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return imports.refresh_draw_history(imports.Workspace(spark, tables, root, "refresh"))


def replay_imports(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Per-file report of a replay of every staged file; with a lasting
    ``root``, a later run goes on after the last file recorded there."""
    return imports.replay_imports(imports.Workspace(spark, tables, root, "replay"))


def contest_gaps(spark: SparkSession, tables: str) -> DataFrame:
    wsp = imports.Workspace(spark, tables, job="gaps")
    merged = history.fold_files(wsp.stores(), imports.parsed_all(wsp), files.file_order(wsp.listing()))
    return history.contest_gaps(spark, merged)


# --- statistics ------------------------------------------------------------


def refresh_combinations(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    wsp = imports.Workspace(spark, tables, root, "combinations")
    return imports.refresh_combination_table(wsp, read_all_draws(spark, tables))


def combination_frequency(spark: SparkSession, tables: str) -> DataFrame:
    return combinations.combination_frequency(read_all_draws(spark, tables), k=2, min_count=1)


def top_combinations(spark: SparkSession, tables: str) -> DataFrame:
    return combinations.top_combinations(read_all_draws(spark, tables))


def approx_distinct_combinations(spark: SparkSession, tables: str) -> DataFrame:
    return combinations.approx_distinct_combinations(read_all_draws(spark, tables))


def update_combinations(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Import every staged file and fold the new draws into the stored counts."""
    return imports.import_and_update_combinations(imports.Workspace(spark, tables, root, "update-combinations"))


def coverage_cycles(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    wsp = imports.Workspace(spark, tables, root, "cycles")
    return imports.refresh_cycle_table(wsp, read_all_draws(spark, tables))


def cycle_draw_labels(spark: SparkSession, tables: str) -> DataFrame:
    return cycles.cycle_draw_labels(read_all_draws(spark, tables))


# --- tickets against the history ---------------------------------------------


def score_tickets(spark: SparkSession, tables: str) -> DataFrame:
    return hits.score_tickets(_bets(spark, tables), read_all_draws(spark, tables))


def hit_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return hits.hit_distribution(_bets(spark, tables), read_all_draws(spark, tables))


def rate_ticket_combinations(spark: SparkSession, tables: str) -> DataFrame:
    """How often the numbers of every stored ticket have been drawn together."""
    return hits.rate_ticket_combinations(_bets(spark, tables), read_all_draws(spark, tables))


def settle_tickets(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """What every stored ticket won in its draw, once all staged files are imported."""
    wsp = imports.Workspace(spark, tables, root, "settle")
    imports.import_all_files(wsp)
    return outcomes.settle_tickets(_bets(spark, tables), wsp.stores(), prize_tiers(spark, tables))


def backtest_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    return outcomes.backtest_suggestions(_bets(spark, tables), read_all_draws(spark, tables))


def backtest_generator(spark: SparkSession, tables: str) -> DataFrame:
    """Whether generated tickets hit more in later draws than random ones would."""
    return outcomes.backtest_generator(load_table(spark, tables, "bet_requests"), read_all_draws(spark, tables))


def resolve_requests(spark: SparkSession, tables: str) -> DataFrame:
    return generate.resolve_requests(load_table(spark, tables, "bet_requests"))


def generate_tickets(spark: SparkSession, tables: str) -> DataFrame:
    return generate.generate_tickets(load_table(spark, tables, "bet_requests"), read_all_draws(spark, tables), seed=0)


def generation_report(spark: SparkSession, tables: str) -> DataFrame:
    requests = load_table(spark, tables, "bet_requests")
    made = generate.generate_tickets(requests, read_all_draws(spark, tables), seed=0)
    return generate.generation_report(requests, made)


# --- exports -----------------------------------------------------------------


def write_delimited(spark: SparkSession, tables: str) -> DataFrame:
    """Export every staged file as delimited text, then read the files back."""
    wsp = imports.Workspace(spark, tables, job="delimited")
    frames = []
    for spec, df in _staging(spark, tables):
        out = f"{wsp.root}/export/{spec.key}"
        delimited.write_delimited(df, spec, out)
        frames.append(staging.common_text(delimited.read_delimited(spark, out, spec, skip_rows=1)))
    return _stack(frames)


def read_delimited(spark: SparkSession, tables: str) -> DataFrame:
    """Load the delimited export of the staged files (skipping the header)."""
    return write_delimited(spark, tables)


def read_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """The rows of every readable result workbook, with the fields that all games share."""
    books = load_table(spark, tables, "workbooks")
    frames = [workbooks.read_workbooks(books.where(F.col("game") == spec.key), spec) for spec in GAMES]
    return _stack([df.select("game", "file_id", "source_file", "row_index", *COMMON_FIELDS) for df in frames])


def convert_workbooks(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Write every readable result workbook as clean delimited text, one file each;
    returns the written records."""
    wsp, books, frames = imports.Workspace(spark, tables, root, "convert"), load_table(spark, tables, "workbooks"), []
    for spec in GAMES:
        out = ws.new_folder(wsp.root, f"converted-{spec.key}")
        delimited.workbook_lines(imports.sheets(wsp, books, spec), spec).write.parquet(f"{out}/lines")
        lines = spark.read.parquet(f"{out}/lines")
        delimited.write_lines(lines, "file_id", f"{out}/text")
        frames.append(lines.where("row_index > 0"))
    return _stack(frames)


def import_workbooks(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Every game's draw history after importing all result workbooks from their bytes."""
    return imports.import_workbooks(imports.Workspace(spark, tables, root, "import-workbooks"), load_table(spark, tables, "workbooks"))


COMPARE_SCHEMA = (
    "bet_id bigint, game string, mediaFrequencia string, "
    "numeros array<struct<numero:int,coluna:string,frequencia:bigint,status:string>>, "
    "sugestoes array<struct<coluna:string,numeroOriginal:int,numeroSugerido:int,frequencia:bigint,status:string>>"
)


def export_comparisons_json(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ticket comparisons as gzipped JSON lines split by game and read the
    documents back."""
    wsp = imports.Workspace(spark, tables, job="compare-json")
    out = f"{wsp.root}/comparisons"
    jsonout.write_json(compare_tickets(spark, tables), out, split_by="game", compression="gzip")
    return jsonout.read_json(spark, out, COMPARE_SCHEMA)


# --- streams -----------------------------------------------------------------


def stream_ticket_checks(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return streaming_jobs.stream_ticket_checks(spark, tables, root)


def stream_compare_bets(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return streaming_jobs.stream_compare_bets(spark, tables, root)


def stream_pending_files(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return streaming_jobs.stream_pending_files(spark, tables, root)


def stream_import_staged_rows(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return streaming_jobs.stream_import_staged_rows(spark, tables, root)
