"""Cut a corpus into shards of equal row counts, in random order.

A two-pass external shuffle: records are scattered into memory-sized buckets by
a seeded hash, then each bucket is shuffled in memory (Fisher-Yates) and written.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letralake.llm.tables import stored


def shuffle_into_shards(records: DataFrame, shards: int, size: Column, bucket_bytes: int = 16 << 20, seed: int = 17) -> DataFrame:
    """All records in random order, dealt to `shards` shards.

    Returns `record` (a struct of all input columns, so no name can clash),
    `shard` from 0, and `slot`, the gapless place in the shard from 0.  Shard
    sizes differ by one row at most, whatever keys or texts repeat: the
    scattering hash is of a record's place in the input, not of its content.
    Null texts are ordinary records; an empty table gives an empty result.

    `size` estimates a record's bytes and sets the number of buckets.
    """
    total = records.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    scattered = records.select(
        F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets)).alias("bucket"), F.struct("*").alias("record")
    )
    piles = scattered.groupBy("bucket").agg(F.collect_list("record").alias("pile"))
    written = stored(piles.select("bucket", F.posexplode(F.shuffle("pile", seed)).alias("place", "record")), "shuffled-buckets")

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = written.groupBy("bucket").agg(F.count("*").alias("rows"))
    offsets = counts.select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    place = F.col("before") + F.col("place")
    return written.join(offsets, "bucket").select(
        "record", F.pmod(place, F.lit(shards)).cast("int").alias("shard"), F.floor(place / shards).cast("long").alias("slot")
    )


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write each shard of `shuffle_into_shards` to a folder of its own, in slot order."""
    dealt.select("record.*", "shard", "slot").repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
