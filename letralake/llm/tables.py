"""Shared steps: stored intermediate tables, sweeps over groups, numbering, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letralake.session import workspace


def stored(frame: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    That cuts its lineage, survives lost executors, and tells Spark its real
    size, so later joins broadcast it only if it is small.  `compression` is a
    Parquet codec other than the session's.
    """
    path = workspace(frame.sparkSession, name)
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def sweep_groups(rows: DataFrame, keys: list[str], work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str, least: int = 2) -> DataFrame:
    """Run `work` on the rows of each key, for keys with `least` rows or more.

    Sorted partitions are swept from end to end, so millions of small groups
    cost no call into Spark each.  A group has to fit into memory: callers
    split the large ones with `meeting_blocks`.
    """

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def close() -> Iterator[pa.RecordBatch]:
            if sum(len(x) for x in held) >= least:
                yield from work(pa.Table.from_batches(held))
            held.clear()

        last = None
        for batch in batches:
            if not len(batch):
                continue
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
            changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
            edges = [0, *changes.tolist(), len(batch)]
            if held and last != tuple(c[0] for c in columns):
                yield from close()
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if held and start:
                    yield from close()
                if end - start >= least or start == 0 or end == len(batch):
                    held.append(batch.slice(start, end - start))
            last = tuple(c[-1] for c in columns)
        yield from close()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(sweep, schema)


def meeting_blocks(rows: DataFrame, key: str, most: int, name: str, weight: Column | None = None) -> DataFrame:
    """Add `block_a` and `block_b`, so that groups of (key, block_a, block_b) stay small.

    A key with up to `most` rows is one group.  A larger one is cut into blocks
    of about that many rows, and every pair of blocks is a group, so any two
    rows of a key still meet; `own_block` says which block a row is of.  With a
    `weight`, it is what rows weigh together that counts, not their number.
    """
    total = F.count("*") if weight is None else F.sum(weight)
    counts = rows.groupBy(key).agg(total.alias("rows_of_key")).where(F.col("rows_of_key") > most)
    large = stored(counts.select(key, F.ceil(F.col("rows_of_key") / most).cast("int").alias("blocks")), name)
    spread = rows.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    spread = spread.withColumn("own_block", F.pmod(F.xxhash64(F.lit(7), *[c for c in rows.columns if c != key]), F.col("blocks")).cast("int"))
    others = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return others.select(
        *rows.columns, "own_block", F.least("own_block", "other").alias("block_a"), F.greatest("own_block", "other").alias("block_b")
    )


def numbered(rows: DataFrame, group: str, order: list[str], number: str, rows_a_task: int = 200_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large a group is.

    Groups are salted by a hash of the order columns; each salted part is
    numbered by itself and shifted by the sizes of the parts before it.
    """
    parts = max(1, -(-rows.count() // rows_a_task))
    salted = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = salted.groupBy(group, "_part").agg(F.count("*").alias("_size"))
    sizes = sizes.select(group, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return salted.withColumn("_own", own).join(sizes, [group, "_part"]).withColumn(number, F.col("_own") + F.col("_before")).drop("_part", "_own", "_before")


def _edge_sum(links: DataFrame) -> tuple:
    mark: Column = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(mark)).first())


def components(links: DataFrame, name: str) -> DataFrame:
    """(id, component): for each linked id the smallest id that links reach.

    `links` holds pairs `a`, `b` of longs.  Alternates the large-star and
    small-star steps, which hang every neighbour on the smallest known one,
    until the links stop changing; each round is a written table.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    current = stored(ordered, name)
    seen = _edge_sum(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(smallest.select("a", F.col("least").alias("b")))
        current = stored(small.where("a != b").distinct(), name)
        now = _edge_sum(current)
        if now == seen:
            return current.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
        seen = now
