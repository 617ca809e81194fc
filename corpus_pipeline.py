"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before has left, and the folder of the tables, and returns the
next step's documents; the last returns the packing.  ``run`` writes every
step's result to the cluster's shared checkpoint folder, so a lost executor
never costs more than the step it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlab.llm.mixing import mix_sources, word_count
from drawlab.llm.near_text import near_duplicates
from drawlab.llm.packing import pack_documents
from drawlab.llm.queries import cyclic_weights
from drawlab.llm.scratch import Scratch
from drawlab.llm.toxicity import held_out, toxicity_score, train_toxicity
from drawlab.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = train_toxicity(docs, load_table(spark, sf_dir, "labels").where(~held_out()))
    scored = toxicity_score(docs.withColumn("_text", F.col("text")), model, "_text", "_toxicity")
    return scored.where("_toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows without an id stay, but for repeats of one text.
    """
    copies = near_duplicates(docs.select("doc_id", "text")).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of all sources uses it."""
    mixed = mix_sources(docs, F.array("source"), cyclic_weights, mix_column="_mix").where("_mix.uses > 0")
    return mixed.withColumn("_use", F.explode(F.sequence(F.lit(1), F.col("_mix.uses")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 512 to 8192 words that hold every document."""
    return pack_documents(docs, word_count(F.col("text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder."""
    docs, scratch = load_table(spark, sf_dir, "documents"), Scratch(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.table(f"stage-{number}", stage(spark, docs, sf_dir))
    return docs
