"""How the published result of a contest changed from one result file to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlab.functions import parse
from drawlab.operators.history import with_file_order
from drawlab.spec import GameSpec


def file_results(parsed_with_text: DataFrame, order: DataFrame, spec: GameSpec) -> DataFrame:
    """Each file's result for a contest, from its last valid row: date, balls, and
    winners (``g<hits>``) and payout (``rt<hits>``) of every prize tier."""
    fields = ["draw_date", "balls", *[f"{f}{h}" for f in ("g", "rt") for h in spec.prize_tiers]]
    prizes = [parse.integer_text(F.col(f"g{h}"), "bigint").alias(f"g{h}") for h in spec.prize_tiers]
    prizes += [parse.money(F.col(f"rt{h}")).alias(f"rt{h}") for h in spec.prize_tiers]
    valid = parsed_with_text.where(F.col("reject_reason").isNull())
    last = valid.groupBy("game", "contest", "source_file").agg(
        F.max("row_index").alias("row_index"),
        F.max_by(F.struct(*fields), "row_index").alias("r"),
    ).select("game", "contest", "source_file", "row_index", "r.*")
    return with_file_order(last, order).select("game", "contest", "source_file", "order_key", "draw_date", "balls", *prizes)


def result_versions(results: DataFrame, spec: GameSpec) -> DataFrame:
    """Runs of files, oldest first, that agree on a contest's date, balls and prizes.

    A date, winners or payout that a file leaves out is the last one known from an
    earlier file, or else the first from a later one.  A return to an earlier result
    is a new version.  All steps partition by contest, so the results are shuffled
    once, and the windows only run forwards or over the whole contest.
    """
    files = Window.partitionBy("game", "contest").orderBy("order_key")
    so_far = files.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = files.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gaps = ["draw_date", *[f"g{h}" for h in spec.prize_tiers], *[f"rt{h}" for h in spec.prize_tiers]]
    # Where nothing earlier is known, the first value of the contest comes from a later file.
    known = {c: F.coalesce(F.last(c, True).over(so_far), F.first(c, True).over(whole)).alias(c) for c in gaps}
    tiers = F.array(
        *[F.struct(F.lit(h).alias("hits"), F.col(f"g{h}").alias("winners"), F.col(f"rt{h}").alias("payout"))
          for h in sorted(spec.prize_tiers, reverse=True)]
    )
    filled = results.select("game", "contest", "source_file", "order_key", "balls", *known.values()).select(
        "game", "contest", "source_file", "order_key", F.struct("draw_date", "balls", tiers.alias("prizes")).alias("result")
    )
    changed = ~F.col("result").eqNullSafe(F.lag("result").over(files))
    numbered = filled.withColumn("changed", changed).withColumn("version", F.sum(F.col("changed").cast("int")).over(so_far))
    return numbered.groupBy("game", "contest", F.col("version").cast("int").alias("version")).agg(
        F.first("result").alias("r"),
        F.min_by("source_file", "order_key").alias("first_file"),
        F.max_by("source_file", "order_key").alias("last_file"),
        F.count(F.lit(1)).alias("n_files"),
    ).select("game", "contest", "version", "r.*", "first_file", "last_file", "n_files")
