"""JSON-lines export of nested report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_json(df: DataFrame, path: str, split_by: str | None = None, compression: str = "none") -> None:
    """Write one UTF-8 JSON object per row (arrays keep their order, an
    empty array is written as []), optionally split into folders
    ``by_<column>=<value>``; the column stays in the documents as well.
    Field names repeat in every document, so large exports are better compressed (``gzip``)."""
    folders = [f"by_{split_by}"] if split_by else []
    for folder in folders:
        df = df.withColumn(folder, F.col(split_by))
    df.write.partitionBy(*folders).mode("errorifexists").option("encoding", "UTF-8").option("compression", compression).json(path)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON lines back with an explicit schema (no inference)."""
    documents = spark.read.schema(schema).json(path)
    return documents.drop(*[c for c in documents.columns if c.startswith("by_")])
