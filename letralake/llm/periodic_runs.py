"""Periodic runs of words inside a text: where they are, and the text without their repeats.

A run is a stretch of words that repeats with some period and can't be made
longer.  Suffix trees of the words and of their reversal tell in constant time
how far two places agree to the right and to the left.  Every run holds a Lyndon
root, the longest Lyndon word at its first place in one of the two alphabet
orders, so extending two candidates for each word finds all runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letralake.llm.hashing import prefix_table, scramble, span_ids, word_spans

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class CommonExtensions:
    """How many symbols any two suffixes of a sequence have in common, in constant time.

    The sequence holds whole numbers above 0; its end counts as the symbol 0.
    """

    def __init__(self, symbols: list[int]):
        word = [*symbols, 0]
        leaves, forks = _tour(word, *_suffix_tree(word))
        self.rank = np.empty(len(word), np.int64)
        self.rank[leaves] = np.arange(len(word))
        self._least = [np.array(forks, np.int32)]
        while (width := 1 << (len(self._least) - 1)) * 2 <= len(forks):
            last = self._least[-1]
            self._least.append(np.minimum(last[:-width], last[width:]))

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Symbols that the suffixes at `one` and at `other`, two different places, share."""
        ranks = self.rank[one], self.rank[other]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self._least[k][low[at]], self._least[k][high[at] - (1 << k)])
        return found


def _suffix_tree(word: list[int]) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's suffix tree of a word whose last symbol is unique.

    Returns the nodes by parent * (largest symbol + 1) + first symbol, and where
    the label of the edge to each node begins and ends in the word.
    """
    width, size = max(word) + 1, len(word)
    children: dict[int, int] = {}
    begin, finish, link = [0], [0], [0]
    node = edge = length = pending = 0
    for end, symbol in enumerate(word):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = end
            key = node * width + word[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(begin)
                begin.append(end)
                finish.append(size)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                first = begin[child]
                label = min(finish[child], end + 1) - first
                if length >= label:
                    edge += label
                    length -= label
                    node = child
                    continue
                middle = first + length
                if word[middle] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                fork = len(begin)
                children[key] = fork
                children[fork * width + symbol] = fork + 1
                children[fork * width + word[middle]] = child
                begin += [first, end]
                finish += [middle, size]
                link += [0, 0]
                begin[child] = middle
                if unlinked:
                    link[unlinked] = fork
                unlinked = fork
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = end - pending + 1
    return children, begin, finish


def _tour(word: list[int], children: dict[int, int], begin: list[int], finish: list[int]) -> tuple[list[int], list[int]]:
    """The Euler tour of a suffix tree: its leaves in order, and between each two the depth of their lowest common ancestor."""
    keys = np.fromiter(children.keys(), np.int64, len(children))
    order = np.argsort(keys)[::-1]
    parents = (keys[order] // (max(word) + 1)).tolist()
    below: list[list[int]] = [[] for _ in begin]
    for parent, child in zip(parents, np.fromiter(children.values(), np.int64, len(children))[order].tolist(), strict=True):
        below[parent].append(child)
    depth = [0] * len(begin)
    leaves, forks = [], []
    waiting = [(0, 0)]  # nodes with the depth at which they leave the path before them
    while waiting:
        node, above = waiting.pop()
        if leaves and len(forks) < len(leaves):
            forks.append(above)
        down = above + finish[node] - begin[node]
        if below[node]:
            waiting += [(child, down) for child in below[node]]
        else:
            leaves.append(len(word) - down)
    return leaves, forks


def _next_below(rank: list[int]) -> np.ndarray:
    """For each place the next one with a smaller rank, or the number of places."""
    found = [len(rank)] * len(rank)
    open_places: list[int] = []
    for place, value in enumerate(rank):
        while open_places and rank[open_places[-1]] > value:
            found[open_places.pop()] = place
        open_places.append(place)
    return np.array(found)


def find_runs(words: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """(start, length, period) of every run of a sequence, by start and period."""
    size = len(words)
    symbols = np.unique(words, return_inverse=True)[1] + 1
    onward, backward = CommonExtensions(symbols.tolist()), CommonExtensions(symbols[::-1].tolist())
    starts, periods = [], []
    for rank in (onward.rank, -onward.rank):  # both orders of the alphabet
        after = _next_below(rank.tolist())[:size]
        period = after - np.arange(size)
        fits = np.flatnonzero((after <= size) & (period * least_repeats <= size))
        starts.append(fits)
        periods.append(period[fits])
    start, period = np.concatenate(starts), np.concatenate(periods)
    left = backward.common(size - start, size - start - period)
    length = left + period + onward.common(start, start + period)
    long = (length >= least_words) & (length >= least_repeats * period)
    found = np.unique(np.stack([start - left, period, length], 1)[long], axis=0)
    return found[:, [0, 2, 1]]


def repeating_stretches(words: np.ndarray, least_words: int, least_repeats: int) -> list[tuple[int, int]]:
    """The stretches [start, end) of a text that can hold runs; no run crosses their ends.

    In a run of least_repeats periods or more, every group of `size` words comes
    again within the run, at a distance of one period.
    """
    size = least_words * (least_repeats - 2) // least_repeats + 1
    count = len(words) - size + 1
    if len(words) < least_words:
        return []
    groups = np.zeros(count, np.uint64)
    for place in range(size):
        groups = scramble(groups * np.uint64(0x9E3779B97F4A7C15) + words[place : place + count])
    order = np.argsort(groups, kind="stable")
    near = (groups[order[1:]] == groups[order[:-1]]) & (np.diff(order) * least_repeats <= len(words))
    again = np.zeros(count + 2, np.int8)
    again[order[1:][near] + 1] = again[order[:-1][near] + 1] = 1
    edges = np.diff(again)
    stretches = zip(np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) + size - 1).tolist(), strict=True)
    return [(start, end) for start, end in stretches if end - start >= least_words]


def runs_of_text(text: bytes, least_words: int, least_repeats: int) -> tuple[int, np.ndarray, bytes]:
    """The number of words, the runs by start and period, and the kept words joined by single spaces."""
    words = text.split()
    if len(words) < least_words:
        return len(words), np.zeros((0, 3), np.int64), b" ".join(words)
    data = np.frombuffer(text, np.uint8)
    ids = span_ids(prefix_table(data), *word_spans(data))
    found = [find_runs(ids[start:end], least_words, least_repeats) + [start, 0, 0] for start, end in repeating_stretches(ids, least_words, least_repeats)]
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    if len(runs):
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        repeats = np.zeros(len(words) + 1, np.int64)
        np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
        words = [words[place] for place in np.flatnonzero(np.cumsum(repeats[:-1]) == 0).tolist()]
    return len(ids), runs, b" ".join(words)


def collapse_runs(documents: DataFrame, least_words: int = 24, least_repeats: int = 3) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row of `documents` (`doc_id`, `text`).

    `runs` lists (start, length, period) in words, by start and period: each
    longest stretch of `least_words` words or more that repeats its first `period`
    words, `least_repeats` (2 or more) times at least.  `collapsed` is the text with only the
    first period of each run, words joined by single spaces.  Words are what
    ASCII white space separates.  Null and empty texts have no words; rows are
    judged one by one, so equal rows give equal results; other columns are not
    read.  Time grows with the length of a text, and memory with its longest
    repetitive stretch.
    """
    if least_repeats < 2 or least_words < 2:
        raise ValueError("a run has two words and two repeats at least")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, offsets, runs, texts = [], [0], [], []
            for text in batch.column(1).to_pylist():
                count, found, collapsed = runs_of_text(text or b"", least_words, least_repeats)
                counts.append(count)
                offsets.append(offsets[-1] + len(found))
                runs.append(found)
                texts.append(collapsed)
            parts = [pa.array(part) for part in np.concatenate([np.zeros((0, 3), np.int64), *runs]).T.copy()]
            listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(parts, fields=list(RUN)))
            columns = [batch.column(0), pa.array(counts, pa.int64()), listed, pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
