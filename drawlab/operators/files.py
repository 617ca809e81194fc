"""Choosing which downloaded result file to import, and the import ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawlab.spec import GAMES

INBOX = "/srv/lottery/inbox/"
FILE_COLUMNS = ["game", "file_id", "file_name", "path", "modified_at"]


def qualifying_files(listing: DataFrame, folder: str = INBOX, specs=GAMES) -> DataFrame:
    """Listing rows that are a game's workbook directly in ``folder``: the
    name starts with the game's prefix and ends with '.xlsx' (both
    case-sensitive).  The listing's own game column is not trusted."""
    direct = F.col("path") == F.concat(F.lit(folder), F.col("file_name"))
    frames = []
    for spec in specs:
        frames.append(
            listing.where(
                direct & F.col("file_name").startswith(spec.workbook_prefix) & F.col("file_name").endswith(".xlsx")
            ).select(F.lit(spec.key).alias("game"), "file_id", "file_name", "path", "modified_at")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def newest_files(listing: DataFrame, folder: str = INBOX, specs=GAMES) -> DataFrame:
    """Per game, the most recently modified workbook directly in ``folder``
    whose name starts with the game's prefix and ends with '.xlsx' (both
    case-sensitive); ties go to the lowest file name.  The listing's own
    game column is not trusted.

    The per-game window is planned as a group limit of 1 before the shuffle.
    """
    candidates = qualifying_files(listing, folder, specs)
    w = Window.partitionBy("game").orderBy(F.col("modified_at").desc(), F.col("file_name").asc())
    return candidates.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def pending_files(newest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop a game's newest file when the ledger records the same name and
    modification time for that game (a null ledger time matches nothing)."""
    seen = ledger.select("game", "file_name", "modified_at").where(F.col("modified_at").isNotNull())
    return newest.join(seen, ["game", "file_name", "modified_at"], "left_anti").select(*FILE_COLUMNS)


def record_imports(ledger: DataFrame, imported: DataFrame) -> DataFrame:
    """Upsert the ledger: one row per game with an imported file, plus the
    rows of every other game unchanged.  Idempotent."""
    done = imported.select("game", "file_name", "modified_at")
    return ledger.select("game", "file_name", "modified_at").join(done, "game", "left_anti").unionByName(done)


def file_order(listing: DataFrame) -> DataFrame:
    """Per path, the sort key of its file: listed files by modification
    time, unlisted files first (``listed`` false)."""
    return listing.groupBy("path").agg(F.max("modified_at").alias("modified_at")).select(
        F.col("path").alias("source_file"), "modified_at"
    )


# Reference SQL (DuckDB) for newest_files.
NEWEST_FILES_SQL = """
WITH c AS (
  SELECT 'six' AS game, file_id, file_name, path, modified_at FROM draw_files
  WHERE path = '/srv/lottery/inbox/' || file_name AND starts_with(file_name, 'Six-Draws') AND ends_with(file_name, '.xlsx')
  UNION ALL
  SELECT 'fifteen', file_id, file_name, path, modified_at FROM draw_files
  WHERE path = '/srv/lottery/inbox/' || file_name AND starts_with(file_name, 'Fifteen-Draws') AND ends_with(file_name, '.xlsx')
)
SELECT game, file_id, file_name, path, modified_at FROM c
QUALIFY row_number() OVER (PARTITION BY game ORDER BY modified_at DESC, file_name) = 1
"""

# Reference SQL (DuckDB) for pending_files.
PENDING_FILES_SQL = f"""
WITH n AS ({NEWEST_FILES_SQL})
SELECT n.* FROM n
WHERE NOT EXISTS (SELECT 1 FROM import_ledger l
                  WHERE l.game = n.game AND l.file_name = n.file_name AND l.modified_at = n.modified_at)
"""

# Reference SQL (DuckDB) for record_imports.
RECORD_IMPORTS_SQL = f"""
WITH p AS ({PENDING_FILES_SQL})
SELECT game, file_name, modified_at FROM import_ledger WHERE game NOT IN (SELECT game FROM p)
UNION ALL
SELECT game, file_name, modified_at FROM p
"""
