"""Find every repeated string of a given length in a corpus, byte by byte.

Suffixes are put into buckets by a q-gram, and buckets are refined by the ids of
the buckets at later offsets, as in suffix-array construction by bucket
pointers; an id of 25 bytes at offsets 0 and 25 gives one of 50, and those one
of 100.  Only order within a bucket of equal strings matters here, so ids are
hashes rather than ranks and no global sort is needed.

Neighbouring strings are handled together: each string of 100 bytes belongs to
its least q-gram, which it shares with the strings around it.  A run of such
strings that occurs as a whole in an earlier document needs no refinement, nor
does a q-gram with one run.  Only what is left is refined to single strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letralake.llm.hashing import gram_ids, prefix_table, scramble, span_ids
from letralake.llm.tables import stored


class Runs:
    """The strings of `length` bytes in one text, in runs that share their least q-gram."""

    def __init__(self, text: bytes, length: int):
        self.data = np.frombuffer(text, np.uint8)
        self.length, self.gram = length, length // 4
        self.strings = max(0, len(self.data) - length + 1)
        self.starts = self.ends = np.zeros(0, np.int64)
        self.grams = self.ids = np.zeros(0, np.int64)
        if not self.strings:
            return
        table = prefix_table(self.data)
        self.buckets = gram_ids(table, self.gram)
        least, width, wanted = self.buckets, 1, length - self.gram + 1
        while 2 * width <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: self.strings], least[wanted - width : wanted - width + self.strings])
        self.starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        self.ends = np.concatenate([self.starts[1:], [self.strings]])
        self.grams = least[self.starts].view(np.int64)
        self.ids = span_ids(table, self.starts, self.ends + (length - 1)).view(np.int64) & ~np.int64(1)

    def refined(self) -> np.ndarray:
        """The id of each string: its q-gram's bucket refined by those at later offsets."""
        ids, offset = self.buckets, self.gram
        for _ in range(2):
            ids = scramble(ids[:-offset] * np.uint64(0x9E3779B97F4A7C15) + ids[offset:])
            offset *= 2
        if self.length % 4:
            ids = scramble(ids[: self.strings] * np.uint64(0x9E3779B97F4A7C15) + self.buckets[-self.strings :])
        return ids[: self.strings].view(np.int64)

    def places(self, chosen: np.ndarray) -> np.ndarray:
        """The starts of all strings in the chosen runs."""
        starts, sizes = self.starts[chosen], (self.ends - self.starts)[chosen]
        return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def unsure(self, owned: np.ndarray) -> np.ndarray:
        """The owned runs that share their q-gram with other runs, which the last bit of an owned id says."""
        return np.isin(self.ids | 1, owned)

    def repeated(self, owned: np.ndarray, taken: np.ndarray) -> np.ndarray:
        """Which strings start earlier too, in this text or an earlier document.

        `owned` names the runs that no earlier document has as a whole, and
        `taken` the strings in unsure ones that an earlier document has.
        """
        found = np.zeros(self.strings, bool)
        found[self.places(~np.isin(self.ids, owned & ~np.int64(1)))] = True
        unsure = self.unsure(owned)
        # Within the text, a string recurs only if its q-gram does.
        ordered = np.sort(self.buckets)
        recurring = ordered[1:][ordered[1:] == ordered[:-1]].view(np.int64)
        again = np.isin(self.grams, recurring)
        if again.any() or unsure.any():
            ids = self.refined()
            inside = self.places(unsure)
            found[inside[np.isin(ids[inside], taken)]] = True
            inside = self.places(again)
            later = np.ones(len(inside), bool)
            later[np.unique(ids[inside], return_index=True)[1]] = False
            found[inside[later]] = True
        return found


def _by_owner(keys: list[np.ndarray], owners: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Sort by key and owner; tells which rows are the first of their key."""
    order = np.lexsort((owners, *keys))
    keys, owners = [k[order] for k in keys], owners[order]
    first = np.ones(len(owners), bool)
    first[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return first, keys, owners


def _array(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy() if values.values is not None else np.zeros(0, np.int64)


def first_owners(texts: DataFrame, length: int, runs_a_task: int) -> DataFrame:
    """(gram, part, run, owner, is_mixed): the least `owner` of each run, and whether its q-gram has other runs.

    The runs of a q-gram meet in one task.  A common line has a q-gram with as
    many runs as texts around it, so q-grams that are seen with over
    `runs_a_task` runs are dealt to several tasks, in parts.  They are seen by
    having two runs or more in a batch, which also tells that they are mixed.
    """

    def distinct_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [(runs.ids, runs.grams) for runs in (Runs(text, length) for text in batch.column(1).to_pylist())]
        owners = np.repeat(batch.column(0).to_numpy(), [len(ids) for ids, _ in found])
        first, (run, gram), owners = _by_owner([np.concatenate(x) for x in zip(*found, strict=True)], owners)
        return run[first], gram[first], owners[first]

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in distinct_runs(batch)], ["run", "gram", "owner"])

    def mixed_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            grams, runs = np.unique(distinct_runs(batch)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x[runs > 1]) for x in (grams, runs)], ["gram", "runs"])

    crowded = texts.mapInArrow(mixed_grams, "gram long, runs long").groupBy("gram").agg(F.ceil(F.sum("runs") / runs_a_task).alias("parts"))
    crowded = stored(crowded.where("parts > 1"), "crowded-grams")
    runs = texts.mapInArrow(runs_of, "run long, gram long, owner long").join(crowded, "gram", "left")
    # The last bit of a run's id is always 0.
    runs = runs.withColumn("part", F.coalesce(F.pmod(F.shiftright("run", 1), F.col("parts")), F.lit(0)))
    runs = runs.repartition("gram", "part").groupBy("gram", "part", "run").agg(F.min("owner").alias("owner"), F.first("parts").alias("parts"))
    is_mixed = F.col("parts").isNotNull() | (F.count("*").over(Window.partitionBy("gram", "part")) > 1)
    return runs.select("gram", "part", "run", "owner", is_mixed.alias("is_mixed"))


def without_repeated_strings(documents: DataFrame, length: int = 100, runs_a_task: int = 200_000) -> DataFrame:
    """(doc_id, n_bytes, kept, removed) for each row of `documents` (`doc_id` long, `text`).

    Every byte goes that is covered by a string of `length` bytes which also
    starts earlier: in a document with a smaller doc_id, or further ahead in the
    same one.  All strings are judged on the input.  `kept` holds the other bytes
    and `removed` the maximal spans that went.  Null texts count as empty; texts
    below `length` bytes stay whole.  Rows that share a doc_id are versions of
    one document, none earlier than another; a null doc_id is before all others.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("owner"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))

    runs = first_owners(texts.where(F.octet_length("text") >= length), length, runs_a_task)
    runs = runs.select("owner", (F.col("run") + F.col("is_mixed").cast("int")).alias("run"))
    owned = stored(runs.groupBy("owner").agg(F.collect_list("run").alias("owned")), "owned-runs")

    # Used twice below; Spark shuffles the texts once.
    known = texts.repartition("owner").join(owned, "owner", "left")

    def strings_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners = [], []
            for owner, text, owned in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), map(_array, batch.column(2)), strict=True):
                if (owned & 1).any():
                    own = Runs(text, length)
                    found.append(np.unique(own.refined()[own.places(own.unsure(owned))]))
                    owners.append(np.full(len(found[-1]), owner))
            if found:
                first, (string,), owner = _by_owner([np.concatenate(found)], np.concatenate(owners))
                # Rows of one document name a string once; it is late only for documents after the first.
                new = first.copy()
                new[1:] |= owner[1:] != owner[:-1]
                first, string, owner = first[new], string[new], owner[new]
                meets = np.where(first, string, owner)
                yield pa.RecordBatch.from_arrays([pa.array(meets), pa.array(owner), pa.array(string, mask=first)], ["meets", "owner", "late"])

    # A string meets its other owners, but those that its batch already found late stay with their document.
    strings = known.select("owner", "text", "owned").mapInArrow(strings_of, "meets long, owner long, late long")
    earliest = F.min("owner").over(Window.partitionBy("meets", F.col("late").isNull()))
    taken = strings.withColumn("earliest", earliest).where("late is not null or owner > earliest")
    taken = taken.groupBy("owner").agg(F.collect_list(F.coalesce("late", "meets")).alias("taken"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, spans = [], [], []
            for text, *lists in zip(batch.column(1).to_pylist(), *batch.columns[2:], strict=True):
                own = Runs(text, length)
                depth = np.zeros(len(text) + 1, np.int32)
                if own.strings:
                    places = np.flatnonzero(own.repeated(*map(_array, lists)))
                    depth[places] += 1
                    depth[places + length] -= 1
                gone = np.cumsum(depth)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(own.data[~gone].tobytes() if len(edges) else text)
                sizes.append(len(text))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, kind)], ["doc_id", "n_bytes", "kept", "removed"]
            )

    judged = known.join(taken, "owner", "left").select("owner", "text", "owned", "taken")
    result = judged.mapInArrow(cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start: bigint, end: bigint>>")
    return result.withColumn("doc_id", F.when(F.col("doc_id") != F.lit(-(1 << 63)), F.col("doc_id")))
