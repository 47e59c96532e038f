"""Approximate nearest neighbours with an inverted multi-index.

The halves of a vector are quantised separately, so `codewords` centres for each
half make codewords ** 2 cells.  A query visits cells in order of the summed
distance of its halves, and the entries found are ranked by exact cosine.  It does so in
rounds of ten times as many entries each: later cells return only what beats
the answers so far, so the number of candidates hardly grows with the table.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letralake.llm.tables import stored, sweep_groups
from letralake.llm.vectors import fit_centres, matrix, usable

MOST_CODEWORDS = 128
# Entries of a cell on average, and those that a query sees in its first round.
CELL_ENTRIES, FIRST_ENTRIES = 200, 1_000
# Entries that a task compares at once with the queries of their cell.
GROUP_ROWS = 20_000


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centres in order of the sum of their distances."""
    order_a, order_b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, pushed = [(first[order_a[0]] + second[order_b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, a, b = heapq.heappop(heap)
        yield int(order_a[a]), int(order_b[b])
        for pair in ((a + 1, b), (a, b + 1)):
            if pair[0] < len(order_a) and pair[1] < len(order_b) and pair not in pushed:
                pushed.add(pair)
                heapq.heappush(heap, (first[order_a[pair[0]]] + second[order_b[pair[1]]], *pair))


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * vectors @ centres.T + (vectors**2).sum(axis=1)[:, None]


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, share: float = 0.85) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the nearest rows of `vectors` by cosine.

    Both frames hold `vec_id` (long) and `embedding`; a query is not its own
    neighbour.  Every row is indexed.  A query visits the closest cells until
    they hold `share` of all entries: the less structure the vectors have, the
    more of them it takes to find the nearest.  Ties go to the smaller vec_id.
    Vectors without a direction take no part.
    """
    columns = [F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")]
    entries = stored(usable(vectors.select(*columns).where("vec_id is not null"), "embedding"), "index-vectors")
    asked = stored(usable(queries.select(*columns).where("vec_id is not null"), "embedding"), "asked-vectors")
    total = entries.count()
    number = min(MOST_CODEWORDS, max(1, round(math.sqrt(total / CELL_ENTRIES))))
    middle = F.ceil(F.size("unit") / 2).cast("int")
    halves = [F.slice("unit", F.lit(1), middle), F.slice("unit", middle + 1, F.size("unit") - middle)]
    centres = [fit_centres(entries, half, number, "euclidean") for half in halves]
    split = centres[0].shape[1]
    width = len(centres[1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                units = matrix(batch.column(2))
                a, b = (_distances(part, own).argmin(axis=1) for part, own in zip((units[:, :split], units[:, split:]), centres, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a * width + b, pa.int64()), *batch.columns[:2]], ["cell", "vec_id", "embedding"])

    placed = stored(entries.select("vec_id", "embedding", "unit").mapInArrow(place, "cell long, vec_id long, embedding array<double>"), "index-cells")
    held = {row["cell"]: row["count"] for row in placed.groupBy("cell").count().collect()}  # at most MOST_CODEWORDS ** 2 rows

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = matrix(batch.column(2)) if len(batch) else np.zeros((0, 0))
            for at in range(len(batch)):
                first, second = (_distances(part, own)[0] for part, own in zip((units[at : at + 1, :split], units[at : at + 1, split:]), centres, strict=True))
                cells, parts, turns, seen, turn = [], [], [], 0, 0
                for a, b in cells_by_distance(first, second):
                    if rows := held.get(a * width + b, 0):
                        while seen >= FIRST_ENTRIES * 10**turn:
                            turn += 1
                        blocks = math.ceil(rows / GROUP_ROWS)
                        cells += [a * width + b] * blocks
                        parts += range(blocks)
                        turns += [turn] * blocks
                        seen += rows
                    if seen >= share * total and seen > neighbours:
                        break
                columns = [pa.array(turns, pa.int32()), pa.array(cells, pa.int64()), pa.array(parts, pa.int32()), batch.column(0).take(pa.array([at] * len(cells), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["turn", "cell", "part", "vec_id"])

    visits = stored(asked.select("vec_id", "embedding", "unit").mapInArrow(visit, "turn int, cell long, part int, vec_id long"), "cell-visits")
    # A cell with many entries is split; each part gets all queries of the cell.
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
    kept = placed.join(parts, "cell").select(
        "cell", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"), "vec_id", "embedding", F.lit(None).cast("double").alias("beat")
    )

    def rank(group: pa.Table) -> Iterator[pa.RecordBatch]:
        beat = group.column("beat").to_numpy()
        asks = ~np.isnan(beat)
        ids, rows = group.column("vec_id").to_numpy(), matrix(group.column("embedding"))
        norms = np.sqrt((rows * rows).sum(axis=1))
        found, asking = np.flatnonzero(~asks), np.flatnonzero(asks)
        if not len(found):
            return
        out: list[tuple[np.ndarray, ...]] = []
        for start in range(0, len(asking), 256):
            part = asking[start : start + 256]
            scores = (rows[part] / norms[part, None]) @ (rows[found] / norms[found, None]).T
            scores[ids[part][:, None] == ids[found][None]] = -np.inf
            most = min(neighbours, len(found))
            limits = np.partition(scores, len(found) - most, axis=1)[:, len(found) - most]
            for query, own, limit in zip(part, scores, np.maximum(limits, beat[part]), strict=True):
                close = found[own >= max(limit - 1e-12, -2)]
                exact = (rows[close] * rows[query]).sum(axis=1) / (norms[close] * norms[query])
                best = np.lexsort((ids[close], -exact))[:neighbours]
                out.append((np.full(len(best), ids[query]), ids[close][best], exact[best]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double, rank int")
    for turn in range(1 + (visits.agg(F.max("turn")).first()[0] or 0)):
        # A query with all its answers has only use for better ones.
        beat = best.where(F.col("rank") == neighbours).select(F.col("query_id").alias("vec_id"), F.col("score").alias("beat"))
        asking = visits.where(F.col("turn") == turn).join(asked.select("vec_id", "embedding"), "vec_id").join(beat, "vec_id", "left")
        asking = asking.select("cell", "part", "vec_id", "embedding", F.coalesce("beat", F.lit(-2.0)).alias("beat"))
        found = sweep_groups(kept.unionByName(asking), ["cell", "part"], rank, "query_id long, vec_id long, score double")
        ranked = best.drop("rank").unionByName(found).withColumn("rank", F.row_number().over(order))
        best = stored(ranked.where(F.col("rank") <= neighbours), "best-answers")
    return best.select("query_id", "rank", "vec_id", "score")
