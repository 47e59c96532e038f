"""Corpus preparation over a folder of tables: `documents` (doc_id, text, source, ...) and `embeddings` (vec_id, embedding).

Every function takes (spark, folder) and applies one operation of this package
to all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letralake.llm import chunk_dedup, context_tree, embedding_dedup, minhash_dedup, mixing, packing, quality, sharding, suffix_dedup, toxicity, vector_search

SEQUENCE_TOKENS = 2048
# Weights that sources take in turn, in code point order of their names.
SOURCE_WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count() -> F.Column:
    """Words of `text`; 0 for a null one."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))


def held_out(folds: int, fold: int) -> F.Column:
    """Whether a document is in the fold that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens; one row per piece with its sequence and offset."""
    pieces = packing.tokenized_pieces(_table(spark, folder, "documents"), vocabulary_path(), SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources by weight to 150 % of the corpus, at most twice each; one row per document with the words taken."""
    documents = _table(spark, folder, "documents")
    mixed = mixing.mix_sources(documents, F.col("source"), word_count(), F.col("doc_id"), SOURCE_WEIGHTS, volume=1.5, passes=2)
    taken = F.col("size") * F.size("shards")
    return mixed.select("record.doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the corpus in random order to 40 shards of equal row counts; one row per document with its place."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    dealt = sharding.shuffle_into_shards(_table(spark, folder, "documents"), 40, size)
    text = F.col("record.text")
    return dealt.select(
        "record.doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Link documents whose 3-word shingles are 85 % alike; the first of each group is kept."""
    found = minhash_dedup.near_duplicates(_table(spark, folder, "documents"), words=3, similarity_percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings with a cosine of 0.95 or more; the first of each group is kept."""
    found = embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"), least=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one, by cosine."""
    embeddings = _table(spark, folder, "embeddings")
    return vector_search.nearest(embeddings, embeddings.where("vec_id % 50 = 0"), neighbours=5)


def cut_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every byte inside a 100-byte string that also starts earlier; one row per document with what is left."""
    judged = suffix_dedup.without_repeated_strings(_table(spark, folder, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return judged.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def cut_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; one row per document with its remaining text."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    cut = chunk_dedup.without_repeated_passages(documents)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "text", removed.alias("n_removed"), "removed")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a byte-level language model and a unigram baseline, both learned from six of seven."""
    is_held_out = held_out(7, 2)
    scored = context_tree.score_texts(_table(spark, folder, "documents"), ~is_held_out)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes", "bits_per_byte"]
    return scored.select("doc_id", is_held_out.alias("held_out"), *columns)


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Grade the quality of every document by rules learned from the labels of two of three."""
    is_held_out = held_out(3, 1)
    scored = quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~is_held_out)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def grade_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of every document by a tagger learned from the labels of four of five, with its offending spans."""
    is_held_out = held_out(5, 0)
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~is_held_out)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
