"""Hard negatives: for an anchor and each of its nearest relatives, the rows of other labels that score almost as high.

Anchors meet all rows in blocks, which keep only what can still be an answer.
The kept pairs are sorted by anchor and falling score on their way through one
shuffle; reading them in that order, a positive opens a window of scores and the
negatives after it fill it, so no anchor's pairs are ever held together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letralake.llm.tables import stored, sweep_groups
from letralake.llm.vectors import matrix

# Components become whole numbers of this many parts of 1, at most LARGEST of them either way.
PARTS = 256
LARGEST = 1 << 23
ROWS_A_BLOCK = 4096
ANCHORS_A_BLOCK = 8192
# Scores that a task holds at once.
SCORES_AT_ONCE = 2_000_000

PAIRS = "anchor_id long, vec_id long, score long"


def whole_components(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector) with whole components, for the rows that take part: one for each vec_id.

    Leaves out rows with a null vec_id, label or vector, with null or non-finite
    components, and with another length than most vectors have.  Of several rows
    with one vec_id the one with the smallest label and vector stays.
    """
    double = F.col("embedding").cast("array<double>")
    finite = F.forall(double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    sound = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    parts = F.transform(double, lambda x: F.floor(F.greatest(F.least(x * PARTS, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    one = sound.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("double").alias("label"), parts.alias("vector")).alias("row"))
    one = stored(one.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "whole-vectors")
    length = one.agg(F.mode(F.size("vector"))).first()[0] or 0
    return one.where(F.size("vector") == length)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of two sets of whole vectors."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if most < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def _first_of_each(group: np.ndarray, most: int) -> np.ndarray:
    """Whether an entry is among the first `most` of its group, for sorted groups."""
    begins = np.flatnonzero(np.diff(group, prepend=-1))
    return np.arange(len(group)) - np.repeat(begins, np.diff(begins, append=len(group))) < most


def _meet(rows: DataFrame, anchors: DataFrame, most: int, least_percent: int) -> DataFrame:
    """(anchor_id, vec_id, score): what each block of rows can add to the answers of each anchor.

    `anchors` has an array `positives`, either empty, which asks for the first `most`
    rows of the anchor's label, or of scores, which asks for the first `most`
    rows of other labels in the window of each score.
    """
    row_blocks = max(1, math.ceil(rows.count() / ROWS_A_BLOCK))
    anchor_blocks = max(1, math.ceil(anchors.count() / ANCHORS_A_BLOCK))

    def block(number: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    columns = ["vec_id", "label", "vector", "positives"]
    met = rows.withColumn("positives", F.lit(None).cast("array<long>")).select(*columns, block(row_blocks).alias("rows_of"), every(anchor_blocks).alias("anchors_of"))
    asking = anchors.select(*columns, every(row_blocks).alias("rows_of"), block(anchor_blocks).alias("anchors_of"))

    def work(group: pa.Table) -> Iterator[pa.RecordBatch]:
        asks = group["positives"].is_valid()
        row, anchor = group.filter(pc.invert(asks)), group.filter(asks)
        if not len(row) or not len(anchor):
            return
        vectors, ids, labels = matrix(row["vector"]), row["vec_id"].to_numpy(), row["label"].to_numpy()
        step = max(1, SCORES_AT_ONCE // len(row))
        for start in range(0, len(anchor), step):
            some = anchor.slice(start, step)
            names, high = some["vec_id"].to_numpy(), matrix(some["positives"])
            scores = _products(matrix(some["vector"]), vectors)
            alike = some["label"].to_numpy()[:, None] == labels
            if high.shape[1]:
                low = window_start(high, least_percent)
                wanted = ~alike & (scores <= high.max(1)[:, None]) & (scores >= low.min(1)[:, None])
            else:
                wanted = alike & (names[:, None] != ids)
            asked, found = np.nonzero(wanted)
            score = scores[asked, found]
            order = np.lexsort((ids[found], -score, asked))
            asked, found, score = asked[order], found[order], score[order]
            kept = np.zeros(len(score), bool)
            for place in range(high.shape[1]):
                inside = np.flatnonzero((score <= high[asked, place]) & (score >= low[asked, place]))
                kept[inside[_first_of_each(asked[inside], most)]] = True
            if not high.shape[1]:
                kept = _first_of_each(asked, most)
            columns = [names[asked[kept]], ids[found[kept]], score[kept]]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["anchor_id", "vec_id", "score"])

    return sweep_groups(met.unionByName(asking), ["rows_of", "anchors_of"], work, "anchor_id long, vec_id long, score long")


def window_start(score: np.ndarray | int, least_percent: int) -> np.ndarray | int:
    """The smallest whole score that is least_percent of `score` or more; above `score` if that is negative."""
    return score - score * (100 - least_percent) // 100


def _fill_windows(pairs: DataFrame, negatives: int, least_percent: int) -> DataFrame:
    """Read each anchor's pairs by falling score, positives first among equals, and deal the negatives to the open windows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []  # a window: id and score of its positive, lowest score, negatives so far
        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                if key["anchor_id"] != anchor:
                    anchor, windows = key["anchor_id"], []
                score = -key["falling"]
                if not key["negative"]:
                    windows.append([key["vec_id"], score, window_start(score, least_percent), 0])
                    continue
                windows = [window for window in windows if window[2] <= score and window[3] < negatives]
                for window in windows:
                    window[3] += 1
                    found.append((anchor, window[0], window[3], key["vec_id"], window[1], score))
            columns = zip(*found, strict=True) if found else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names)

    key = F.struct("anchor_id", (-F.col("score")).alias("falling"), "negative", "vec_id").alias("key")
    ordered = pairs.select(key).repartition("key.anchor_id").sortWithinPartitions("key")
    return ordered.mapInArrow(read, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and positive, up to `negatives` rows of other labels that score nearly as high.

    `rows` holds `vec_id`, `label` and `embedding`; `is_anchor` is a column over
    `vec_id`.  Components x count as floor(256 * x), held between -2**23 and
    2**23, and a row's score is its inner product with the anchor.  Higher scores
    come first and smaller vec_ids among equal ones.  An anchor's positives are
    its first `positives` other rows of the same label.  A negative scores at
    most as high as the positive and at least `least_percent` of that; a positive with a
    score below 0 has none.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.  `whole_components` says which
    rows take no part; without anchors or relatives there is no result.
    """
    sound = whole_components(rows)
    anchors = sound.where(is_anchor)
    near = _meet(sound, anchors.withColumn("positives", F.array().cast("array<long>")), positives, least_percent)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    relatives = stored(near.withColumn("place", place).where(F.col("place") <= positives).drop("place"), "positives")
    # Missing positives count as -1, whose window is empty.
    scores = relatives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("scores"))
    filled = F.slice(F.concat("scores", F.array_repeat(F.lit(-1).cast("long"), positives)), 1, positives)
    close = _meet(sound, anchors.join(scores, "vec_id").withColumn("positives", filled), negatives, least_percent)
    pairs = relatives.withColumn("negative", F.lit(False)).unionByName(close.withColumn("negative", F.lit(True)))
    return _fill_windows(pairs, negatives, least_percent)
