"""Mix the sources of a corpus to target weights.

Records of a source are permuted by a seeded hash into blocks of about equal
size.  Each source gives an exact quota of blocks (several passes if its target
exceeds its size), and the drawn blocks are split among output shards down a
binary tree: each node deals a random half of its blocks to either side, so a
source's quota splits hypergeometrically at every node and adds up exactly.
Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letralake.llm.tables import numbered, stored


def source_targets(sizes: DataFrame, weights: tuple[float, ...], volume: float, passes: float) -> DataFrame:
    """(source, source_size, target) from rows of `source` and `size`.

    Sources in code point order, null last, take the weights in turn and share
    `volume` times the whole size.  No target exceeds `passes` times its
    source's size; the excess is shared again by weight until none does.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.select("source", "source_size", weight.cast("double").alias("weight"), (F.col("source_size") * F.lit(float(passes))).alias("cap"))
    # Sources that reach their cap at the lowest level come first; the level is what one unit of weight gets if they are capped.
    everyone = Window.partitionBy()
    first = Window.orderBy(F.col("cap") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) * F.lit(float(volume)) - F.coalesce(F.sum("cap").over(first), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(first), F.lit(0.0))
    levels = sources.withColumn("level", left / open_weight)
    return levels.select("source", "source_size", F.least("cap", F.col("weight") * F.max("level").over(everyone)).alias("target"))


def _split_among_shards(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal drawn blocks to shards 0 .. shards - 1 down a binary tree over the shards.

    Each node numbers its blocks in random order, in as many tasks as they need, and the first ones go left.
    """
    dealt = blocks.select("source", "block", "pass", F.lit(0).alias("low"), F.lit(shards).alias("high"))
    for level in range(math.ceil(math.log2(shards))):
        dealt = stored(dealt.withColumn("mark", F.xxhash64(F.lit(seed), F.lit(level), "source", "block", "pass")), "mix-nodes")
        nodes = dealt.groupBy("low").agg(F.count("*").alias("blocks"))
        placed = numbered(dealt, "low", ["mark", "source", "block", "pass"], "place").join(F.broadcast(nodes), "low")  # a row for each node
        width = F.col("high") - F.col("low")
        middle = F.col("low") + F.floor(width / 2).cast("int")
        goes_left = F.col("place") < F.round(F.col("blocks") * (middle - F.col("low")) / width)
        low, high = F.when(goes_left, F.col("low")).otherwise(middle), F.when(goes_left, middle).otherwise(F.col("high"))
        dealt = placed.select("source", "block", "pass", low.alias("low"), high.alias("high"))
    return dealt.select("source", "block", "pass", F.col("low").alias("shard"))


def mix_sources(
    records: DataFrame,
    source: Column,
    size: Column,
    key: Column,
    weights: tuple[float, ...],
    volume: float = 1.0,
    passes: int = 1,
    shards: int = 8,
    block_size: int = 100_000,
    seed: int = 29,
) -> DataFrame:
    """Every record with the output shards that its copies go to.

    Returns `record` (a struct of all input columns), `size`, `source_size`,
    `target` and `shards`, an array with one entry for each copy the mix takes:
    empty for records left out, never longer than `passes`.  Records are taken
    whole, so a source's taken size misses its target by half a record at most.  `key` identifies a record;
    records that share it are taken or left together.  A null source is a source
    of its own; null sizes count as 0.  Reruns over the same rows agree.
    """
    mark = F.xxhash64(F.lit(seed), key)
    rows = records.select(source.alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), mark.alias("mark"), F.struct("*").alias("record"))
    slim = stored(rows.select("source", "size", "mark"), "mix-sizes")
    targets = source_targets(slim, weights, volume, passes)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    quotas = targets.select(
        "*",
        F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_size)).cast("long").alias("blocks"),
        whole.alias("whole"),
        (F.col("target") - whole * F.col("source_size")).alias("rest"),
    )
    quotas = stored(quotas, "mix-quotas")

    def with_block(frame: DataFrame, plan: DataFrame) -> DataFrame:
        joined = frame.join(plan.withColumnRenamed("source", "plan_source"), F.col("source").eqNullSafe(F.col("plan_source")))
        return joined.drop("plan_source").withColumn("block", F.pmod("mark", F.col("blocks")))

    # Blocks in order of their number are a random order of the source: draw them until the rest is reached.
    so_far = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = with_block(slim, quotas).groupBy("source", "block", "whole", "rest").agg(F.sum("size").alias("words"))
    blocks = stored(blocks.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0))), "mix-blocks")
    last = blocks.where("before <= rest and rest < before + words").select("source", F.col("block").alias("cut"), (F.col("rest") - F.col("before")).alias("room"))

    # The last block gives whole records, in random order, as long as each brings it closer to the target.
    # Empty ones can't, so it holds at most one record for each word of a block.
    cut = with_block(slim, quotas).join(last.withColumnRenamed("source", "cut_source"), F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("block") == F.col("cut")))
    cut = cut.groupBy("source", "cut", "room", "mark").agg(F.sum("size").alias("size")).where("size > 0")
    cut = cut.groupBy("source", "cut", "room").agg(F.sort_array(F.collect_list(F.struct("mark", "size"))).alias("marks"))
    start = F.struct(F.col("room").alias("room"), F.array().cast("array<bigint>").alias("chosen"))
    fill = F.aggregate(
        "marks",
        start,
        lambda held, one: F.when(
            one["size"] < 2 * held["room"], F.struct((held["room"] - one["size"]).alias("room"), F.concat(held["chosen"], F.array(one["mark"])).alias("chosen"))
        ).otherwise(held),
    )
    chosen = cut.select(F.col("source").alias("cut_source"), "cut", fill["chosen"].alias("chosen"))
    plan = quotas.join(chosen, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source", "rest")
    plan = stored(plan, "mix-plan")

    drawn = blocks.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("whole")))).where("pass < whole or before <= rest")
    dealt = _split_among_shards(drawn, shards, seed)
    dealt = dealt.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard")))["shard"].alias("block_shards"))
    dealt = stored(dealt.withColumnRenamed("source", "dealt_source").withColumnRenamed("block", "dealt_block"), "mix-shards")

    placed = with_block(rows, plan).join(dealt, F.col("source").eqNullSafe(F.col("dealt_source")) & (F.col("block") == F.col("dealt_block")), "left")
    extra = (F.col("block") < F.coalesce("cut", F.lit(0))) | F.coalesce(F.array_contains("chosen", F.col("mark")), F.lit(False))
    copies = F.col("whole") + extra.cast("int")
    shards_of = F.when(F.col("block_shards").isNull(), F.array().cast("array<int>")).otherwise(F.slice("block_shards", F.lit(1), copies))
    return placed.select("record", "size", "source_size", "target", shards_of.alias("shards"))


def draw_mix(mixed: DataFrame, seed: int = 31) -> DataFrame:
    """The mix itself: each taken copy as a row of the original columns, every shard shuffled."""
    copies = mixed.select("record", F.posexplode("shards").alias("copy", "shard"))
    shuffled = copies.repartition("shard", F.pmod(F.xxhash64("record"), F.lit(64)))
    return shuffled.sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "record", "copy")).select("record.*")
