"""Per-position and per-number draw counts.

Both aggregate the store with a partial (map-side) hash aggregate; the
result is bounded by positions x distinct values, so it is tiny whatever the
history size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlab.spec import GAMES


def position_frequency(draws: DataFrame) -> DataFrame:
    """Count draws per game, ball position and value.

    One scan of the store: ``posexplode`` keeps null balls, which form their
    own group.  Labels are 'coluna' plus the two-digit position.
    """
    exploded = draws.select("game", F.posexplode("balls").alias("pos", "number"))
    return (
        exploded.groupBy("game", (F.col("pos") + 1).cast("int").alias("position"), "number")
        .agg(F.count(F.lit(1)).alias("frequency"))
        .select(
            "game",
            "position",
            F.format_string("coluna%02d", F.col("position")).alias("label"),
            F.col("number").cast("int").alias("number"),
            "frequency",
        )
    )


def draw_sets(draws: DataFrame) -> DataFrame:
    """Each draw's number set: the distinct non-null balls, ascending."""
    return draws.select(
        "game",
        "contest",
        F.array_sort(F.array_distinct(F.filter("balls", lambda x: x.isNotNull()))).alias("numbers"),
    )


def number_frequency(draws: DataFrame) -> DataFrame:
    """Count draws holding each number in any position, with the first and
    last contest holding it."""
    return (
        draw_sets(draws)
        .select("game", "contest", F.explode("numbers").alias("number"))
        .groupBy("game", "number")
        .agg(
            F.count(F.lit(1)).alias("frequency"),
            F.min("contest").alias("first_contest"),
            F.max("contest").alias("last_contest"),
        )
    )


def store_positions_sql(specs=GAMES) -> str:
    """DuckDB text unpivoting every store into (game, contest, position, number)."""
    parts = []
    for spec in specs:
        for i, col in enumerate(spec.ball_columns, start=1):
            parts.append(
                f"SELECT '{spec.key}' AS game, {spec.contest_column} AS contest, "
                f"{i} AS position, {col} AS number FROM {spec.draws_table}"
            )
    return "\n  UNION ALL ".join(parts)


# Reference SQL (DuckDB) for position_frequency over the store tables.
POSITION_FREQUENCY_SQL = f"""
WITH cells AS (
  {store_positions_sql()}
)
SELECT game, CAST(position AS INTEGER) AS position,
       printf('coluna%02d', position) AS label,
       CAST(number AS INTEGER) AS number, CAST(count(*) AS BIGINT) AS frequency
FROM cells
GROUP BY game, position, number
"""

# Reference SQL (DuckDB) for number_frequency over the store tables.
NUMBER_FREQUENCY_SQL = f"""
WITH cells AS (
  {store_positions_sql()}
), sets AS (
  SELECT DISTINCT game, contest, number FROM cells WHERE number IS NOT NULL
)
SELECT game, CAST(number AS INTEGER) AS number, CAST(count(*) AS BIGINT) AS frequency,
       CAST(min(contest) AS BIGINT) AS first_contest, CAST(max(contest) AS BIGINT) AS last_contest
FROM sets
GROUP BY game, number
"""
