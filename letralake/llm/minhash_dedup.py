"""Near-duplicate documents by word shingles.

A document's signature has one min-hash for each coordinate, and an inverted
index lists the documents of every (coordinate, value) pair.  Pairs of documents
that collide in enough coordinates are found by merging only some of the lists:

* Prefix: two signatures that collide `least` times also do so outside the
  `least` - 1 commonest values of either one, so a document is posted under its
  rarest values only, and not at all if too few of its values recur.
* Skipping: lists of the same documents are merged once, and documents that a
  list has already linked are not compared with each other again.

Within a merged list, collisions are counted over the whole signature.  The
groups found that way are then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letralake.llm.hashing import scramble, shingle_ids
from letralake.llm.tables import components, meeting_blocks, stored, sweep_groups

# Min-hashes of a signature.
COORDINATES = 64
# Documents of one posting list, or of one group to confirm, that a task compares at once.
LIST_ROWS, GROUP_ROWS = 16_000, 4_000
# Text in a group to confirm that weighs as much as a document, so that groups stay small in bytes too.
BYTES_A_ROW = 16_000

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NUMBERS = np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of the shingles under each seed."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        hashed = shingles[start : start + 4096] * _SEEDS[:, None]
        np.minimum(least, (hashed ^ (hashed >> np.uint64(31))).min(axis=1), out=least)
    return least


def _signatures(documents: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, marks, coordinates = [], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_ids(text or b"", words)
                sizes.append(len(shingles))
                least = signature(shingles)
                whole = int(scramble(np.bitwise_xor.reduce(scramble(shingles * np.uint64(3)), keepdims=True))[0]) if len(shingles) else 0
                sets.append(whole - (1 << 63))
                marks.append((least >> np.uint64(32)).astype(np.uint8).tobytes())
                coordinates.append(scramble(least + _NUMBERS).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(marks, pa.binary()), pa.array(coordinates, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "marks", "coordinates"],
            )

    schema = "doc_id long, n_shingles long, set_id long, marks binary, coordinates array<long>"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(sign, schema)


def least_collisions(similarity_percent: int) -> int:
    """Collisions that sets of this similarity have but for one pair in some 100,000: 4.5 standard deviations below the mean."""
    share = similarity_percent / 100
    return max(1, int(COORDINATES * share - 4.5 * (COORDINATES * share * (1 - share)) ** 0.5))


def posted_lists(members: DataFrame, least: int) -> DataFrame:
    """(member, lists) for members that may collide `least` times with another one.

    `members` has `member` and its `coordinates`, one value for each coordinate.
    A list is named by a digest of all its members, so values that the same
    members share name one list.
    """
    values = members.select("member", F.explode("coordinates").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("holders"), F.bit_xor(F.xxhash64("member")).alias("list")).where("holders > 1")
    found = values.join(shared, "value").groupBy("member").agg(F.sort_array(F.collect_list(F.struct("holders", "list"))).alias("found"))
    rarest = F.slice("found", F.lit(1), F.size("found") - (least - 1))
    return found.where(F.size("found") >= least).select("member", F.array_distinct(rarest["list"]).alias("lists"))


def linked_pairs(marks: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (rows, row) that join all rows connected by `least` collisions or more.

    `marks` has a byte for each coordinate.  Each row is linked once and then
    compared only with rows that nothing has linked yet.
    """
    left, marks_left = np.arange(len(marks)), marks
    reached: list[int] = []
    while len(left):
        if not reached:
            reached.append(int(left[0]))
            left, marks_left = left[1:], marks_left[1:]
        at = reached.pop()
        # Equal bytes are counted eight at a time: no byte of the sum exceeds 8, and the product adds them up in its top byte.
        equal = (marks_left == marks[at]).view(np.uint64).sum(axis=1, dtype=np.uint64)
        close = (equal * np.uint64(0x0101010101010101)) >> np.uint64(56) >= least
        if close.any():
            yield left[close], np.full(int(close.sum()), at)
            reached.extend(left[close].tolist())
            left, marks_left = left[~close], marks_left[~close]


def _similar_sets(sets: list[np.ndarray], similarity_percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that join all sets connected by links of that similarity, by exact counts.

    An inverted index of the group's shingles gives the intersections of one set
    with all others; every set is looked up once.
    """
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, codes = np.unique(shingles, return_inverse=True)
    order = np.argsort(codes, kind="stable")
    lists = np.concatenate([[0], np.cumsum(np.bincount(codes))])
    posted = owners[order]
    first = np.concatenate([[0], np.cumsum(sizes)])
    waiting = np.ones(len(sets), bool)
    for start in range(len(sets)):
        if not waiting[start]:
            continue
        waiting[start] = False
        reached = [start]
        while reached:
            at = reached.pop()
            shared = np.zeros(len(sets), np.int64)
            for code in codes[first[at] : first[at + 1]]:
                shared[posted[lists[code] : lists[code + 1]]] += 1
            linked = np.flatnonzero(waiting & (100 * shared >= similarity_percent * (sizes + sizes[at] - shared)))
            waiting[linked] = False
            reached.extend(linked.tolist())
            yield from ((int(other), start) for other in linked)


def near_duplicates(documents: DataFrame, words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of `documents` (`doc_id` long, `text`).

    Documents whose sets of distinct `words`-word shingles (ASCII lower-cased)
    have at least that Jaccard similarity are linked; `component_id` is the
    smallest doc_id that links reach, the document itself included.  A text with
    fewer words counts as one shingle.  Null texts and texts without words are
    linked with nothing.  Rows that repeat a doc_id share its component; a null
    doc_id stays a component of its own (null).
    """
    signed = stored(_signatures(documents, words), "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one member of the search, whatever their number.
    members = stored(filled.groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("member"), F.min("marks").alias("marks"), F.min("coordinates").alias("coordinates")), "shingle-sets")
    copies = filled.join(members.select("set_id", "n_shingles", "member"), ["set_id", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("member").alias("b"))

    least = least_collisions(similarity_percent)
    posted = stored(posted_lists(members, least).join(members.select("member", "marks"), "member"), "posted-lists")
    posted = posted.select(F.explode("lists").alias("list"), "member", "marks")

    def match(group: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = group.column("member").to_numpy()
        marks = np.frombuffer(b"".join(group.column("marks").to_pylist()), np.uint8).reshape(len(ids), COORDINATES)
        for rows, row in linked_pairs(marks, least):
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(ids[row])], ["a", "b"])

    lists = meeting_blocks(posted, "list", LIST_ROWS, "long-lists")
    candidates = components(sweep_groups(lists, ["list", "block_a", "block_b"], match, "a long, b long"), "candidates")

    # All members of a candidate group bring their texts together once.
    grouped = candidates.select(F.col("id").alias("doc_id"), F.col("component").alias("candidate"))
    grouped = stored(grouped.unionByName(grouped.select(F.col("candidate").alias("doc_id"), "candidate").distinct()).distinct(), "candidate-groups")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).join(grouped, "doc_id")

    def confirm(group: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = group.column("doc_id").to_numpy()
        pairs = list(_similar_sets([shingle_ids(t or b"", words) for t in group.column("text").to_pylist()], similarity_percent))
        if pairs:
            left, right = np.array(pairs).T
            yield pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right])], ["a", "b"])

    blocks = meeting_blocks(texts, "candidate", GROUP_ROWS, "large-groups", 1 + F.octet_length("text") / BYTES_A_ROW)
    confirmed = sweep_groups(blocks, ["candidate", "block_a", "block_b"], confirm, "a long, b long")
    found = components(confirmed.unionByName(copies), "near-duplicates")
    labelled = signed.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return labelled.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
