"""Loading the input tables and shaping the wide draw store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlab.spec import GAMES, GameSpec, game_spec

DRAW_COLUMNS = ["game", "contest", "draw_date", "balls", "location"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def store_draws(wide: DataFrame, spec: GameSpec) -> DataFrame:
    """Shape a wide store (contest key, dta, ball columns, local) into
    ``game, contest, draw_date, balls, location``; ball order and nulls kept."""
    return wide.select(
        F.lit(spec.key).alias("game"),
        F.col(spec.contest_column).cast("bigint").alias("contest"),
        F.col("dta").cast("date").alias("draw_date"),
        F.array(*[F.col(c).cast("int") for c in spec.ball_columns]).alias("balls"),
        F.col("local").cast("string").alias("location"),
    )


def read_draws(spark: SparkSession, tables_dir: str, game: str) -> DataFrame:
    """Scan one game's wide draw store into contest, date and a ball array."""
    spec = game_spec(game)
    return store_draws(load_table(spark, tables_dir, spec.draws_table), spec)


def read_all_draws(spark: SparkSession, tables_dir: str, specs=GAMES) -> DataFrame:
    """Every game's store, stacked (one scan per store table)."""
    frames = [read_draws(spark, tables_dir, s.key) for s in specs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_staging(spark: SparkSession, tables_dir: str, spec: GameSpec) -> DataFrame:
    """A game's staged result rows with a leading ``game`` column."""
    df = load_table(spark, tables_dir, spec.staging_table)
    return df.select(F.lit(spec.key).alias("game"), "source_file", "row_index", *spec.staging_fields)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has
    cores (for example one unsplittable row group), so the narrow work after
    it runs in parallel.  Scans that are already split are left alone: no
    extra shuffle at scale."""
    if df.isStreaming:
        return df
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
