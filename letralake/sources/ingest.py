"""Copy an external Parquet table into Bronze, named after its file."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

from letralake.sources.lake import BRONZE, Lake


def table_name_of(uri: str) -> str:
    """The last path element without its last extension: '.../meta.2024.parquet' gives 'meta.2024'."""
    last = posixpath.basename(uri.rstrip("/"))
    return posixpath.splitext(last)[0]


def ingest_parquet_uri(spark: SparkSession, uri: str, lake: Lake) -> str:
    """Land the Parquet table at `uri` (any Spark-readable location) in Bronze.

    Copying the same location again replaces the Bronze table with the same
    content.  Returns the Bronze table name.
    """
    name = table_name_of(uri)
    lake.write(spark.read.parquet(uri), BRONZE, name)
    return name
