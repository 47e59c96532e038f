"""Stages of a corpus pipeline.

Each takes (spark, docs, folder) and returns the documents that go on, with the
columns of `documents`; `folder` holds tables that a stage learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letralake.llm import chunk_dedup, minhash_dedup, mixing, packing, quality
from letralake.llm.queries import SEQUENCE_TOKENS, SOURCE_WEIGHTS, held_out, vocabulary_path, word_count


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely of low quality than not."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = quality.score_quality(docs, labels, ~held_out(3, 1))
    rejected = scores.where("score < 0.5").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (five-word shingles, 80 % alike)."""
    found = minhash_dedup.near_duplicates(docs)
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents without any other text go."""
    cut = chunk_dedup.without_repeated_passages(docs)
    spans = cut.columns[-1]
    left = (F.size(spans) == 0) | (F.length(F.trim("text")) > 0)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.where(left).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources by weight to one and a half times the size of the corpus, each document once or twice or not at all."""
    mixed = mixing.mix_sources(docs, F.col("source"), word_count(), F.col("doc_id"), SOURCE_WEIGHTS, volume=1.5, passes=2)
    return mixing.draw_mix(mixed)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences; one row per piece, with its ids."""
    return packing.pack_pieces(packing.tokenized_pieces(docs, vocabulary_path(), SEQUENCE_TOKENS, keep_ids=True), SEQUENCE_TOKENS)
