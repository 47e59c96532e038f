"""Turn a `documents` table into packed training sequences.

The stages run in order.  Each one takes (spark, docs, folder) and returns a
DataFrame, which is written as Parquet and read back as the next stage's
documents; all but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letralake.llm import stages
from letralake.session import workspace

STAGES = [
    ("quality classifier", stages.keep_good_documents),
    ("near-duplicate documents", stages.keep_one_of_each_group),
    ("repeated passages", stages.cut_repeated_passages),
    ("source mix", stages.mix_by_source),
    ("packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    root = workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
