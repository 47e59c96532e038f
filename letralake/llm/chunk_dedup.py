"""Cut passages that an earlier document already has, by content-defined chunks.

A gear rolling hash over the last bytes decides where a chunk ends, so the same
passage falls into the same chunks wherever it stands, and text inserted before
it shifts nothing.  Phrases of a few words recur in any large corpus, so chunks
are never looked up alone: what is known by its digest is a window, the chunks
that together reach the least length of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letralake.llm.hashing import prefix_table, span_ids

_GEAR = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)
# The hash bits that end a chunk; bit 15 depends on the last 16 bytes. Two bits end every fourth word.
_END_BITS = np.uint64(0b11 << 14)


def chunk_edges(data: np.ndarray) -> np.ndarray:
    """Start of each chunk of a text, then its end.

    Chunks end after white space or between characters of three bytes or more,
    so no word and no character is ever cut.
    """
    gear = _GEAR[data]
    for step in (1, 2, 4, 8):
        shifted = gear.copy()
        shifted[step:] += gear[:-step] << np.uint64(step)
        gear = shifted
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    can_end = space[:-1] & ~space[1:]
    can_end |= data[1:] >= 0xE0
    ends = np.flatnonzero(can_end & ((gear[:-1] & _END_BITS) == 0)) + 1
    return np.concatenate([[0], ends, [len(data)]])


def _windows(text: bytes, least_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and digests of the windows, by start.

    From each chunk on, the fewest chunks that have `least_bytes`; where none of
    these windows ends with a chunk, also the fewest up to its end.  So windows
    cover every run of chunks of that length, and none reaches out of it.
    """
    data = np.frombuffer(text, np.uint8)
    edges = chunk_edges(data)
    ends = np.searchsorted(edges, edges + least_bytes)
    starts = np.flatnonzero(ends < len(edges))
    ends = ends[starts]
    is_end = edges < least_bytes
    is_end[ends] = True
    others = np.flatnonzero(~is_end)
    starts = np.concatenate([edges[starts], edges[np.searchsorted(edges, edges[others] - least_bytes, "right") - 1]])
    ends = np.concatenate([edges[ends], edges[others]])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    return starts, ends, span_ids(prefix_table(data), starts, ends).view(np.int64)


def cut_repeats(text: bytes, owned: np.ndarray, least_bytes: int) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without its repeated windows, and the spans that they cover."""
    starts, ends, digests = _windows(text, least_bytes)
    repeated = np.ones(len(digests), bool)
    repeated[np.unique(digests, return_index=True)[1]] = False
    repeated |= ~np.isin(digests, owned)
    depth = np.bincount(starts[repeated], minlength=len(text) + 1) - np.bincount(ends[repeated], minlength=len(text) + 1)
    changes = np.flatnonzero(np.diff(np.concatenate([[0], (np.cumsum(depth) > 0).astype(np.int8)])))
    spans = [(int(a), int(b)) for a, b in changes.reshape(-1, 2)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), spans


def _spare(name: str, taken: list[str]) -> str:
    """`name`, with underscores at its end while `taken` has it."""
    while name.lower() in {other.lower() for other in taken}:
        name += "_"
    return name


def without_repeated_passages(documents: DataFrame, least_bytes: int = 128) -> DataFrame:
    """`documents` with repeated passages cut from `text`, and `removed`, their spans in UTF-8 bytes.

    A passage of `least_bytes` or more goes if it stands as a whole in a document
    with a smaller `doc_id`, or earlier in the same one; the words at its edges,
    up to the next chunk, stay.  All other columns pass through; if one is called
    `removed`, the spans, always the last column, get underscores added to their name.  Null
    texts stay null and short or empty ones stay as they are, as do rows with a
    null doc_id.  Rows that share a doc_id are versions of one document and
    don't count as earlier than one another.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = [np.unique(_windows(text, least_bytes)[2]) for text in batch.column(1).to_pylist()]
            if found:
                # A batch names each digest once, with its first document.
                digests, owners = np.concatenate(found), np.repeat(ids, [len(x) for x in found])
                order = np.lexsort((owners, digests))
                digests, owners = digests[order], owners[order]
                first = np.concatenate([[True], digests[1:] != digests[:-1]])
                yield pa.RecordBatch.from_arrays([pa.array(digests[first]), pa.array(owners[first])], ["digest", "doc_id"])

    filled = documents.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= max(least_bytes, 1)))
    digests = filled.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(digest, "digest long, doc_id long")
    names = documents.columns
    owner, owned_name, spans_name = (_spare(name, names) for name in ("owner", "owned", "removed"))
    owners = digests.groupBy("digest").agg(F.min("doc_id").alias(owner))
    owned = owners.groupBy(owner).agg(F.collect_list("digest").alias(owned_name))

    at = names.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, known = batch.column(len(names)), batch.column(len(names) + 1).to_pylist()
            texts, spans = [], []
            for row, text in enumerate(batch.column(at).to_pylist()):
                removed: list[tuple[int, int]] = []
                if text and known[row]:
                    own = lists[row].values
                    kept, removed = cut_repeats(text.encode(), own.to_numpy() if own is not None else np.zeros(0, np.int64), least_bytes)
                    text = kept.decode()
                texts.append(text)
                spans.append([{"start": a, "end": b} for a, b in removed])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [*batch.columns[: len(names)], pa.array(spans, kind)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*names, spans_name])

    joined = documents.join(owned, F.col("doc_id") == F.col(owner), "left")
    spans_field = StructType.fromDDL(f"{spans_name} array<struct<start: bigint, end: bigint>>")
    schema = StructType([*documents.schema.fields, *spans_field.fields])
    return joined.select(*[documents[c] for c in names], owned_name, F.col("doc_id").isNotNull()).mapInArrow(rewrite, schema)
