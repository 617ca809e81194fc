"""Typing, cleaning and auditing of staged result rows.

Staged rows are text exactly as read from result files; a row is identified
by ``(source_file, row_index)`` and rows sharing that key are exact copies,
so de-duplication is a partial-then-final aggregate on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlab.functions import parse, text
from drawlab.spec import COMMON_FIELDS, GAMES, GameSpec, game_spec

KEY = ["game", "source_file", "row_index"]


def _spec_of(df: DataFrame, spec: GameSpec | None) -> GameSpec:
    if spec is not None:
        return spec
    games = [g for g in GAMES if set(g.staging_fields) <= set(df.columns)]
    if len(games) != 1:
        raise ValueError("pass the GameSpec of the staged rows")
    return games[0]


def drop_empty_rows(staging: DataFrame, spec: GameSpec) -> DataFrame:
    """Remove rows whose file fields are all null (an empty string is not
    null); copies stay copies."""
    return staging.dropna(how="all", subset=list(spec.staging_fields))


def ensure_text_columns(df: DataFrame, columns=("local", "obs")) -> DataFrame:
    """Add each missing column as '' and turn null into '' in existing ones."""
    return df.withColumns(
        {c: text.ensure_text(F.col(c)) if c in df.columns else F.lit("") for c in columns}
    )


def distinct_rows(staging: DataFrame) -> DataFrame:
    """One row per (game, source_file, row_index), plus ``copies``."""
    fields = [c for c in staging.columns if c not in KEY]
    return staging.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c, ignorenulls=False).alias(c) for c in fields]
    )


def normalize_text(staging: DataFrame, columns=("local", "obs")) -> DataFrame:
    """Single-line trimmed place and note text, one row per staged row."""
    return staging.dropDuplicates(KEY).select(*KEY, *[text.normalize_text(F.col(c)).alias(c) for c in columns])


def strip_control_chars(staging: DataFrame, columns=("local", "obs")) -> DataFrame:
    """Byte-order mark and control characters removed, one row per staged row."""
    return staging.dropDuplicates(KEY).select(
        *KEY, *[text.strip_control_chars(F.col(c)).alias(c) for c in columns]
    )


def classify_rows(rows: DataFrame, spec: GameSpec) -> DataFrame:
    """Type de-duplicated staged rows; adds ``is_empty``, ``contest``,
    ``draw_date``, ``balls`` and ``reject_reason`` to the original text.

    Fields are trimmed of Unicode white space and blank means null.  A row is
    empty when every file field is then null.  Integer text is digits with an
    optional '.' and zeros.  Balls must be n in-pool integers without repeats,
    else 'bad_balls'; a bad contest ('bad_contest') takes precedence.

    The trimmed fields are projected once and the typed columns read them,
    so each field is cleaned a single time.
    """
    trimmed = rows.select("*", *[text.blank_to_null(F.col(f)).alias(f"_t_{f}") for f in spec.staging_fields])
    t = {f: F.col(f"_t_{f}") for f in spec.staging_fields}
    is_empty = F.lit(True)
    for f in spec.staging_fields:
        is_empty = is_empty & t[f].isNull()
    balls = F.array(*[parse.integer_text(t[b], "int", trimmed=True) for b in spec.ball_fields])
    typed = trimmed.select(
        *rows.columns,
        is_empty.alias("is_empty"),
        parse.integer_text(t["concurso"], "bigint", trimmed=True).alias("contest"),
        parse.draw_date(t["dta"], trimmed=True).alias("draw_date"),
        balls.alias("_balls"),
    )
    b = F.col("_balls")
    ok = F.forall(b, lambda x: x.isNotNull() & x.between(1, spec.pool)) & (
        F.size(F.array_distinct(b)) == F.lit(spec.n)
    )
    reason = F.when(F.col("contest").isNull(), F.lit("bad_contest")).when(~ok, F.lit("bad_balls"))
    return typed.select(
        *rows.columns, "is_empty", "contest", "draw_date", F.when(ok, b).alias("balls"), reason.alias("reject_reason")
    )


PARSED_COLUMNS = ["game", "source_file", "row_index", "contest", "draw_date", "balls", "reject_reason"]


def draw_rows(parsed_with_text: DataFrame) -> DataFrame:
    """The typed columns, and the place as the draw store keeps it."""
    return parsed_with_text.select(*PARSED_COLUMNS, text.normalize_text(F.col("local")).alias("location"))


def parse_staged_draws(staging: DataFrame, spec: GameSpec | None = None, keep_text: bool = False) -> DataFrame:
    """Typed staged rows, one per (game, source_file, row_index); empty rows
    are dropped and unusable ones carry a ``reject_reason``."""
    spec = _spec_of(staging, spec)
    classified = classify_rows(staging.dropDuplicates(KEY), spec).where(~F.col("is_empty"))
    if keep_text:
        return classified.drop("is_empty")
    return classified.select(*PARSED_COLUMNS)


def quarantine_rows(parsed_with_text: DataFrame, spec: GameSpec) -> DataFrame:
    """Rejected rows with their reason and original text fields."""
    return parsed_with_text.where(F.col("reject_reason").isNotNull()).select(
        "game", "source_file", "row_index", "reject_reason", *spec.staging_fields
    )


def staged_file_audit(staging: DataFrame, spec: GameSpec | None = None) -> DataFrame:
    """Per staged file: rows received (copies included), empty, rejected and
    usable distinct rows, and distinct usable contests."""
    spec = _spec_of(staging, spec)
    rows = classify_rows(distinct_rows(staging), spec)
    usable = ~F.col("is_empty") & F.col("reject_reason").isNull()
    rejected = ~F.col("is_empty") & F.col("reject_reason").isNotNull()
    audit = rows.groupBy("game", "source_file").agg(
        F.sum("copies").alias("staged_rows"),
        F.count(F.when(F.col("is_empty"), 1)).alias("empty_rows"),
        F.count(F.when(rejected, 1)).alias("rejected_rows"),
        F.count(F.when(usable, 1)).alias("valid_rows"),
        F.count_distinct(F.when(usable, F.col("contest"))).alias("contests"),
    )
    return audit.withColumn("status", F.when(F.col("valid_rows") > 0, "SUCCESS").otherwise("ERROR"))


def conflicting_contests(parsed: DataFrame) -> DataFrame:
    """Contests whose usable rows disagree on the date or the balls.

    Versions and files are counted by two plain distinct-then-count
    aggregations joined on the contest, rather than one aggregate with two
    distinct counts (which would replicate every row through an Expand).
    """
    valid = parsed.where(F.col("reject_reason").isNull())
    versions = (
        valid.select("game", "contest", "draw_date", "balls").distinct()
        .groupBy("game", "contest").agg(F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_versions") > 1)
    )
    n_files = valid.select("game", "contest", "source_file").distinct().groupBy("game", "contest").agg(
        F.count(F.lit(1)).alias("n_files")
    )
    return versions.join(n_files, ["game", "contest"]).select("game", "contest", "n_versions", "n_files")


def common_text(staging: DataFrame) -> DataFrame:
    """The key plus the fields every game shares."""
    return staging.select(*KEY, *COMMON_FIELDS)


def prize_rows(winners: DataFrame, spec: GameSpec) -> DataFrame:
    """Per winning staged row and prize tier: winners and payout."""
    tiers = F.array(
        *[
            F.struct(
                F.lit(h).alias("hits"),
                parse.integer_text(F.col(f"g{h}"), "bigint").alias("winners"),
                parse.money(F.col(f"rt{h}")).alias("payout"),
            )
            for h in spec.prize_tiers
        ]
    )
    return winners.select("game", "contest", F.inline(tiers))


__all__ = [
    "KEY",
    "classify_rows",
    "common_text",
    "conflicting_contests",
    "distinct_rows",
    "draw_rows",
    "drop_empty_rows",
    "ensure_text_columns",
    "game_spec",
    "normalize_text",
    "parse_staged_draws",
    "prize_rows",
    "quarantine_rows",
    "staged_file_audit",
    "strip_control_chars",
]
