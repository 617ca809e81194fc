"""The operators of this package over whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlab.llm.extraction import extract_text
from drawlab.llm.language import score_documents
from drawlab.llm.licenses import scan_licenses
from drawlab.llm.mixing import mix_sources, word_count
from drawlab.llm.near_text import near_duplicates
from drawlab.llm.near_vectors import near_vectors
from drawlab.llm.nearest import top_inner_products
from drawlab.llm.negatives import hard_negatives
from drawlab.llm.packing import pack_documents
from drawlab.llm.phrases import collocations
from drawlab.llm.subwords import encode_texts
from drawlab.llm.toxicity import held_out, toxicity_score, train_toxicity
from drawlab.sources.tables import load_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their distinct 4-word shingles."""
    return near_duplicates(load_table(spark, tables_dir, "documents"), shingle_words=4, threshold=0.8)


def cyclic_weights(sources: list[str | None]) -> list[float]:
    """1, 2, 3 and so on again, in the order of the sources."""
    return [1.0 + i % 3 for i in range(len(sources))]


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mixed = mix_sources(load_table(spark, tables_dir, "documents"), F.array("source"), cyclic_weights)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.uses")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 512 to 8192 words that hold every document."""
    return pack_documents(load_table(spark, tables_dir, "documents"), word_count(F.col("text")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is kept from training."""
    docs, labels = load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")
    model = train_toxicity(docs, labels.where(~held_out()))
    scored = toxicity_score(docs.select("doc_id", "text"), model, score_column="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License mentions of every document."""
    found = scan_licenses(load_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
    joined = lambda c: F.array_join(c, ",").alias(c)
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", joined("base_labels"), joined("labels"), "score")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.9 or more."""
    return near_vectors(load_table(spark, tables_dir, "embeddings"), threshold=0.9)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    return top_inner_products(load_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0", k=5)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_text(load_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well every document's words follow from the rest of the corpus."""
    return score_documents(load_table(spark, tables_dir, "documents"))


def document_subwords(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's subword ids and of the text decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_texts(load_table(spark, tables_dir, "documents"), model_file)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "agrees",
    )


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.  Every seventh row is moved to the
    next of ten labels, so that near relatives with another label exist."""
    rows = load_table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), "vec_id % 100 = 0")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of every language."""
    return collocations(load_table(spark, tables_dir, "documents"))
