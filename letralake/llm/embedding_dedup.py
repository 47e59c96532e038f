"""Near-duplicate embeddings: spherical k-means cells, and cosine products within cells."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letralake.llm.tables import components, meeting_blocks, stored, sweep_groups
from letralake.llm.vectors import fit_centres, matrix, usable

# Vectors for each cell on average, the most cells, and the most vectors that a task compares at once.
CELL_ROWS, MOST_CELLS, GROUP_ROWS = 4_000, 4_096, 8_000

# How far across a border two near vectors are expected to lie at most, in standard deviations.
BORDER_ERRORS = 3.0


def _with_cells(members: DataFrame, centres: np.ndarray, least: float) -> DataFrame:
    """One row per member and cell it is compared in: its nearest cell, and any whose border is close.

    Of two vectors with cosine `least` or more in different cells, one lies
    within half their distance of the border between the cells, so it visits
    the cell of the other.  In many dimensions that is far more than it takes: the
    way from one to the other hardly ever points straight across a border, and what
    it covers in a given direction has a standard deviation of their distance by the
    root of the dimensions.  BORDER_ERRORS of these are enough.
    """
    distance = math.sqrt(max(0.0, 2 - 2 * least))
    reach = distance * min(0.5, BORDER_ERRORS / 2 / math.sqrt(max(1, centres.shape[1]))) + 1e-9
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) < 512 else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            near = matrix(batch.column(2)) @ centres.T
            home = near.argmax(axis=1)
            between = apart[home] if apart is not None else np.stack([np.linalg.norm(centres - centres[h], axis=1) for h in home])
            visits = near[np.arange(len(home)), home][:, None] - near <= reach * between
            rows, cells = np.nonzero(visits)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(visits.sum(axis=1))]).astype(np.int32), pa.array(cells, pa.int32()))
            own = pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32()), lists], ["member", "copies", "unit", "home", "visits"])
            for start in range(0, len(rows), 8192):
                part = slice(start, start + 8192)
                taken = own.take(pa.array(rows[part]))
                yield pa.RecordBatch.from_arrays([pa.array(cells[part], pa.int32()), *taken.columns], ["cell", *own.schema.names])

    schema = "cell int, member long, copies long, unit array<double>, home int, visits array<int>"
    return members.select("member", "copies", "unit").mapInArrow(assign, schema)


def _links(group: pa.Table, least: float) -> Iterator[pa.RecordBatch]:
    """For each vector of a group with links: how many, and the first vector that they reach."""
    cell = group.column("cell")[0].as_py()
    ids, copies, home, block = (group.column(c).to_numpy() for c in ("member", "copies", "home", "own_block"))
    units = matrix(group.column("unit"))
    one_block = group.column("block_a")[0] == group.column("block_b")[0]
    visits = group.column("visits").combine_chunks()
    visited = np.zeros((len(ids), max(int(home.max()), int(visits.flatten().to_numpy().max())) + 1), bool)
    visited[np.repeat(np.arange(len(ids)), np.diff(visits.offsets.to_numpy())), visits.flatten().to_numpy()] = True

    linked = np.zeros((len(ids), len(ids)), bool)
    for start in range(0, len(ids), 512):
        part = slice(start, start + 512)
        linked[part] = units[part] @ units.T >= least
    np.fill_diagonal(linked, False)
    rows, others = np.nonzero(linked) if linked.any() else (np.zeros(0, int), np.zeros(0, int))
    # A pair belongs to the lower of its home cells if both meet there, else to the higher one.
    low = np.where(home[rows] <= home[others], rows, others)
    high = np.where(home[rows] <= home[others], others, rows)
    owner = np.where(visited[high, home[low]], home[low], home[high])
    mine = (owner == cell) & (one_block | (block[rows] != block[others]))
    rows, others = rows[mine], others[mine]
    if not len(rows):
        return
    number = np.bincount(rows, weights=copies[others], minlength=len(ids)).astype(np.int64)
    reached = np.arange(len(ids))
    while True:  # the smallest place reachable, one step further each time
        further = reached.copy()
        np.minimum.at(further, rows, reached[others])
        further = further[further]
        if (further == reached).all():
            break
        reached = further
    has = np.flatnonzero(number)
    yield pa.RecordBatch.from_arrays([pa.array(ids[has]), pa.array(ids[reached[has]]), pa.array(number[has])], ["a", "b", "links"])


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id) for each row of `vectors` (`vec_id` long, `embedding`).

    Vectors with a cosine of `least` or more are linked; `n_links` counts the
    other rows linked directly, `component_id` is the smallest vec_id that links
    reach.  Vectors without a direction (null, zero, or with null or non-finite
    components) are linked with nothing.  Equal vectors are compared once.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = usable(rows.where("vec_id is not null"), "embedding")
    members = stored(sound.groupBy("embedding").agg(F.min("vec_id").alias("member"), F.count("*").alias("copies"), F.first("unit").alias("unit")), "vectors")
    cells = min(MOST_CELLS, math.ceil(members.count() / CELL_ROWS))
    centres = fit_centres(members, F.col("unit"), cells, "cosine")

    compared = meeting_blocks(_with_cells(members, centres, least), "cell", GROUP_ROWS, "large-cells")
    links = stored(sweep_groups(compared, ["cell", "block_a", "block_b"], lambda group: _links(group, least), "a long, b long, links long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("member")).agg(F.sum("links").alias("links"))
    found = components(links.select("a", "b"), "vector-groups").withColumnRenamed("id", "member")

    grouped = members.select("embedding", "member", "copies").join(counts, "member", "left").join(found, "member", "left")
    labelled = rows.join(grouped, "embedding", "left")
    return labelled.select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "member", "vec_id")).alias("component_id"),
    )
