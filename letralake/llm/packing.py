"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for the packing, so a table of
at most `capacity` counts is solved on the driver and its bins are dealt to the
pieces by their rank within their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letralake.llm.tables import numbered, stored
from letralake.llm.tokens import load_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(documents: DataFrame, vocabulary: str, capacity: int, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Token ids of each `text`, then `end_id`, in pieces of at most `capacity` ids.

    Only documents over `capacity` are cut; all of their pieces but the first
    are full.  A null or empty text is the end id alone.  `keep_ids` adds the
    ids themselves as little-endian 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary)
        end = int(end_id).to_bytes(4, "little")
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode(text or "") + end
                total = len(ids) // 4
                first = (total - 1) % capacity + 1
                edges = [0, *range(first, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    own = ids[4 * start : 4 * stop]
                    out.append((doc_id, piece, start, stop - start, zlib.crc32(own), own)[: 5 + keep_ids])
            columns = list(zip(*out, strict=True))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names[: len(columns)])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES + (", ids binary" if keep_ids else ""))


def dominating_bins(counts: np.ndarray, capacity: int) -> Iterator[tuple[list[int], int]]:
    """Martello-Toth reduction: (lengths of one bin, number of such bins) that some best packing has.

    For a length and what still fits beside it, a set of up to three pieces
    dominates if every other set could be exchanged for it without using more
    bins.  `counts[l]` is the number of pieces of length l; fixed pieces are
    taken out of it, which shrinks the instance until nothing more dominates.
    """

    def largest_fitting(left: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))

    def smallest(left: np.ndarray, above: int, number: int) -> int:
        """Sum of the `number` smallest pieces longer than `above`; over capacity if there are fewer."""
        found = np.flatnonzero(left[above + 1 :])[:number] + above + 1
        each = np.repeat(found, np.minimum(left[found], number))[:number]
        return int(each.sum()) if len(each) == number else capacity + 1

    def dominating(length: int) -> list[int] | None:
        left = counts.copy()
        left[length] -= 1
        room = capacity - length
        fits = largest_fitting(left)
        best = int(fits[room])
        if not best:
            return [length]
        if best == room or smallest(left, 0, 2) > room:
            return [length, best]
        if smallest(left, 0, 3) <= room:
            return None  # three more may fit: no small set is sure to dominate
        ones = np.flatnonzero(left[: room + 1])
        twos = fits[np.minimum(ones, room - ones)]
        alone = (twos == ones) & (left[ones] < 2)
        twos[alone] = fits[np.maximum(ones[alone] - 1, 0)]
        pairs = np.where(twos > 0, ones + twos, 0)
        most = int(pairs.max())
        if best >= most:
            return [length, best]
        second = int(twos[-1])  # beside the largest that fits
        if second and best + second == most and smallest(left, second, 2) > room:
            return [length, best, second]
        return None

    fixed = True
    while fixed:
        fixed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (bin_of := dominating(length)):
                lengths, needs = np.unique(bin_of, return_counts=True)
                times = int((counts[lengths] // needs).min())
                counts[lengths] -= needs * times
                fixed = True
                yield bin_of, times


def plan_bins(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pack `counts[l]` pieces of each length l.

    Returns runs (length, rank, bins, each, sequence, offset): from `rank` on,
    the pieces of that length fill `bins` sequences from number `sequence` on,
    `each` in every one, starting at `offset`.  Dominating bins are fixed first;
    the rest goes, longest first, where it leaves the least room.  Equal bins
    are handled together, so the work depends on `capacity`, not on the pieces.
    """
    counts = counts.copy()
    ranks = np.zeros(capacity + 1, np.int64)
    runs, sequences = [], 0

    def put(length: int, bins: int, each: int, sequence: int, offset: int) -> None:
        runs.append((length, int(ranks[length]), bins, each, sequence, offset))
        ranks[length] += bins * each

    for lengths, times in dominating_bins(counts, capacity):
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            put(length, times, each, sequences, offset)
            offset += length * each
        sequences += times

    open_bins: list[tuple[int, int, int]] = []  # (room, first sequence, bins), least room first
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect_left(open_bins, (length, -1, -1))
            if at < len(open_bins):
                room, sequence, bins = open_bins.pop(at)
            else:
                room, sequence, bins = capacity, sequences, -(-left // (capacity // length))
                sequences += bins
            each = room // length
            full = min(bins, left // each)
            if full:
                put(length, full, each, sequence, capacity - room)
                insort(open_bins, (room - each * length, sequence, full))
                left -= full * each
            if full < bins and left:
                put(length, 1, left, sequence + full, capacity - room)
                insort(open_bins, (room - left * length, sequence + full, 1))
                full, left = full + 1, 0
            if full < bins:
                insort(open_bins, (room, sequence + full, bins - full))
    return runs


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (`doc_id`, `piece`, `length`, ...).

    Lengths are 1 to `capacity`.  Sequences have no gaps and hold no piece in
    part.  Repeated rows are pieces of their own; no pieces give no sequences.
    Token ids (any binary columns) stay where they are while pieces are numbered
    by length: most pieces of long documents have the same one.  Half the bytes of an
    id are zeros, of which zstd leaves less than Spark's usual codec.
    """
    bulky = [name for name, kind in pieces.dtypes if kind == "binary"]
    if bulky:
        whole = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "token-pieces", compression="zstd")
        placed = pack_pieces(whole.drop(*bulky), capacity).select("_row", "sequence_id", "offset")
        return whole.join(placed, "_row").drop("_row")
    pieces = stored(pieces, "token-pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        counts[length] = number
    columns = list(zip(*plan_bins(counts, capacity), strict=True)) or [[]] * 6
    names = ["length", "rank", "bins", "each", "sequence", "from"]
    runs = pieces.sparkSession.createDataFrame(pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)}))

    ranked = numbered(pieces, "length", [c for c in pieces.columns if c != "length"], "place")
    # A few runs for each length, whatever the number of pieces.
    placed = ranked.join(F.broadcast(runs), (ranked["length"] == runs["length"]) & F.expr("place >= rank and place < rank + bins * each"))
    nth = F.col("place") - F.col("rank")
    return placed.select(
        *[ranked[c] for c in pieces.columns],
        (F.col("sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("from") + F.pmod(nth, F.col("each")) * ranked["length"]).cast("long").alias("offset"),
    )
