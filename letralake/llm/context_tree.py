"""Score texts with a byte-level language model: context-tree weighting.

A byte is eight binary decisions.  Each has a tree of contexts, the bytes before
it, with a Krichevsky-Trofimov estimate at every depth; weighting mixes the
estimates of all depths by how well they coded the training text.

Every context that training saw LEAST_SEEN times or more has its own node,
however large the corpus is; rarer ones of the same parent are pooled.  The tree
stays in Spark: the contexts that share their last BRANCH bytes are a branch,
whose nodes one task builds, and only the levels above, whose size the alphabet
bounds, are sent to all.  The counts of a byte string are summed before that, so a
branch holds each string once, however many texts have it.  Its score then goes
back to the parts of the corpus that hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letralake.llm.hashing import lower_ascii, prefix_table, span_ids, word_spans
from letralake.llm.tables import stored, sweep_groups

# Bytes of context, those that a branch shares, and how often a context must be seen.
DEPTH, BRANCH, LEAST_SEEN = 5, 3, 2
# Words with at least this share of all tokens are looked up in memory, the others by a join.
WORD_SHARE = 2e-7
# The token after the last word of a text.
END = -1
_SLICE_BYTES = 1_000_000
# Texts that look up their strings together, and strings whose branches are built together.
_PART_BYTES = 16_000_000
_BLOCK_ROWS = 250_000


def byte_strings(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the DEPTH bytes before it, and where each text starts.

    A text is preceded by zero bytes and followed by 0xFF, which ends it.
    """
    parts = [np.concatenate([np.zeros(DEPTH, np.uint8), text, np.full(1, 255, np.uint8)]) for text in texts]
    joined = np.concatenate(parts).astype(np.int64)
    strings = np.zeros(len(joined) - DEPTH, np.int64)
    for place in range(DEPTH + 1):
        strings = (strings << 8) | joined[place : place + len(strings)]
    sizes = np.array([len(text) + 1 for text in texts])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    inside = np.arange(sizes.sum()) + np.repeat(np.arange(len(texts)) * DEPTH, sizes)
    return strings[inside], starts


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The lower-cased texts of a batch, a few megabytes at a time, with the row they start at."""
    first, size, held = 0, 0, []
    for row, text in enumerate(batch.column(1).to_pylist()):
        held.append(lower_ascii(text or b""))
        size += len(held[-1])
        if size >= _SLICE_BYTES:
            yield first, held
            first, size, held = row + 1, 0, []
    if held:
        yield first, held


def _words(text: np.ndarray) -> np.ndarray:
    starts, ends = word_spans(text)
    return span_ids(prefix_table(text), starts, ends).view(np.int64)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its counts."""
    distinct, back = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(back, np.concatenate(counts)).astype(np.int64)


def _part_counts(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Count the words and byte strings of one part; strings that only texts without `learns` hold count 0."""
    words: tuple[list, list] = ([], [])
    strings: tuple[list, list] = ([], [])
    for batch in table.to_batches():
        learns = batch.column(2).to_pylist()
        for first, texts in _slices(batch):
            learned = [text for text, own in zip(texts, learns[first:], strict=False) if own]
            others = [text for text, own in zip(texts, learns[first:], strict=False) if not own]
            if learned:
                found = np.concatenate([np.full(len(learned), END), *map(_words, learned)])
                for parts, more in zip(words, np.unique(found, return_counts=True), strict=True):
                    parts.append(more)
                for parts, more in zip(strings, np.unique(byte_strings(learned)[0], return_counts=True), strict=True):
                    parts.append(more)
            if others:
                strings[0].append(np.unique(byte_strings(others)[0]))
                strings[1].append(np.zeros(len(strings[0][-1]), np.int64))
    part = table.column("part")[0].as_py()
    for is_word, (keys, counts) in ((True, words), (False, strings)):
        if keys:
            distinct, number = _merged(keys, counts)
            columns = [np.full(len(distinct), part), np.full(len(distinct), is_word), distinct, number]
            yield from pa.table(dict(zip(["part", "is_word", "key", "n"], columns, strict=True))).to_batches(200_000)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after shifting small arguments up."""
    x = np.array(x, float)
    shift = np.zeros_like(x)
    for _ in range(8):
        small = x < 8
        shift[small] -= np.log(x[small])
        x[small] += 1
    return shift + (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a bit sequence with these counts under the Krichevsky-Trofimov estimate."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _chances(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The chance of a one after these counts, less 1 where a one is likelier.

    So 32 bits hold both a very small chance and one very near to 1, which would
    round to 1 and make a zero impossible.
    """
    return np.where(ones > zeros, -(zeros + 0.5), ones + 0.5) / (zeros + ones + 1)


def _of_one(chances: np.ndarray) -> np.ndarray:
    """The chance of a one in 64 bits, from a number of _chances()."""
    return chances.astype(float) + (chances < 0)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted values in sorted keys, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return places, keys[places] == wanted


def _bits_of(strings: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of these strings, and how often a zero and a one followed each."""
    prefixes = [(strings >> 8 << 8) | (1 << bit) | ((strings & 255) >> (8 - bit)) for bit in range(8)]
    bits = np.concatenate([(strings >> (7 - bit)) & 1 for bit in range(8)])
    nodes, back = np.unique(np.concatenate(prefixes), return_inverse=True)
    weights = np.tile(counts, 8).astype(float)
    return nodes, np.bincount(back, weights * (1 - bits), len(nodes)), np.bincount(back, weights * bits, len(nodes))


class ContextTree:
    """Weighted levels of the tree, from counts of (context, next byte) at each depth.

    `strings[i]` holds `top + i` bytes of context and the next byte, sorted, for
    the contexts kept at that depth; `counts[i]` how often each occurs.  A node
    is a context and the bits of the next byte so far, as `context << 8 | 1 bits`.
    `below` is what the levels under the last one sum up to, as `above` of their
    trees: node, log weighted probability, zeros and ones.
    """

    def __init__(self, strings: list[np.ndarray], counts: list[np.ndarray], top: int = 0, below: tuple[np.ndarray, ...] | None = None):
        self.nodes, self.estimates, self.pooled, self.stops = [], [], [], []
        for depth in range(top + len(strings) - 1, top - 1, -1):
            nodes, zeros, ones = _bits_of(strings[depth - top], counts[depth - top])
            estimates = _chances(zeros, ones)
            weighted = own = _log_kt(zeros, ones)
            pooled, stops = estimates, np.ones(len(nodes))
            if below is not None:
                parents, _ = _find(nodes, below[0])
                split, *deeper = (np.bincount(parents, sums, len(nodes)) for sums in below[1:])
                rest = [np.maximum(n - d, 0) for n, d in zip((zeros, ones), deeper, strict=True)]
                weighted = np.logaddexp(own, split + _log_kt(*rest)) - np.log(2)
                stops = np.exp(own - np.log(2) - weighted)
                pooled = _chances(*rest)
            for levels, level in ((self.nodes, nodes), (self.estimates, estimates), (self.pooled, pooled), (self.stops, stops)):
                levels.insert(0, level if level is nodes else level.astype(np.float32))
            if depth:
                above, back = np.unique(((nodes >> 8) & ((1 << 8 * (depth - 1)) - 1)) << 8 | (nodes & 255), return_inverse=True)
                below = (above, *(np.bincount(back, sums, len(above)) for sums in (weighted, zeros, ones)))
        self.above = below

    def with_branches(self, branches: ContextTree) -> ContextTree:
        """This tree with the levels of `branches` under its own."""
        whole = copy(self)
        for name in ("nodes", "estimates", "pooled", "stops"):
            setattr(whole, name, getattr(self, name) + getattr(branches, name))
        return whole

    def _by_bits(self, strings: np.ndarray, deepest: int) -> np.ndarray:
        """log10 probability of the last byte, mixed over depths 0 to `deepest`, which must be kept."""
        total = np.zeros(len(strings))
        for bit in range(8):
            prefix = (1 << bit) | ((strings & 255) >> (8 - bit))
            is_one = ((strings >> (7 - bit)) & 1).astype(bool)
            chance = None
            for depth in range(deepest, -1, -1):
                places, found = _find(self.nodes[depth], ((strings >> 8) & ((1 << 8 * depth) - 1)) << 8 | prefix)
                if not found.any():
                    chance = np.full(len(strings), 0.5)
                    continue
                if chance is None:
                    chance = _of_one(self.pooled[depth][places])
                stop = self.stops[depth][places].astype(float)
                chance = np.where(found, stop * _of_one(self.estimates[depth][places]) + (1 - stop) * chance, 0.5)
            total += np.log10(np.where(is_one, chance, 1 - chance))
        return total

    def log10(self, strings: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each string after the bytes before it."""
        result = np.full(len(strings), -8 * np.log10(2))  # stays if nothing was learned at all
        left = np.arange(len(strings))
        for depth in range(len(self.nodes) - 1, -1, -1):
            own = strings[left] & ((1 << 8 * (depth + 1)) - 1)
            _, kept = _find(self.nodes[depth], own >> 8 << 8 | 1)
            if kept.any():
                result[left[kept]] = self._by_bits(own[kept], depth)
            left = left[~kept]
        return result


def _levels(strings: np.ndarray, counts: np.ndarray, depths: range) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Strings and counts at each depth, for contexts seen LEAST_SEEN times or more."""
    kept, numbers = [], []
    for depth in depths:
        own, number = _merged([strings & ((1 << 8 * (depth + 1)) - 1)], [counts])
        _, context = np.unique(own >> 8, return_inverse=True)
        common = np.bincount(context, number)[context] >= LEAST_SEEN if len(own) else np.zeros(0, bool)
        kept.append(own[common])
        numbers.append(number[common])
    return kept, numbers


def _branches(strings: np.ndarray, counts: np.ndarray) -> ContextTree:
    return ContextTree(*_levels(strings, counts, range(BRANCH, DEPTH + 1)), top=BRANCH)


def _by_branch(strings: DataFrame, work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run `work` on blocks of whole branches; `strings` has `key` among its columns."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            branch = batch.column(0).to_numpy()
            if size >= _BLOCK_ROWS:
                last = held[-1].column(0)[-1].as_py()
                same = int(np.searchsorted(branch, last, "right"))
                if same < len(batch):
                    yield from work(pa.Table.from_batches([*held, batch.slice(0, same)]))
                    held, size, batch = [], 0, batch.slice(same)
            if len(batch):
                held.append(batch)
                size += len(batch)
        if held:
            yield from work(pa.Table.from_batches(held))

    branch = F.expr(f"shiftright(key, 8) & {(1 << 8 * BRANCH) - 1}L").alias("branch")
    return strings.select(branch, *strings.columns).repartition("branch").sortWithinPartitions("branch").mapInArrow(blocks, schema)


def _learn_top(strings: DataFrame) -> ContextTree:
    """The levels above the branches: at most 256 ** BRANCH strings, whatever the corpus."""

    def sums(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, counts = _merged([table.column("key").to_numpy()], [table.column("n").to_numpy()])
        short, number = _merged([keys & ((1 << 8 * BRANCH) - 1)], [counts])
        none = np.zeros(len(short))
        for is_node, columns in ((False, (short, none, number.astype(float), none)), (True, _branches(keys, counts).above)):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), is_node)), *map(pa.array, columns)], ["is_node", "key", "log", "zeros", "ones"])

    found = _by_branch(strings.where("n > 0").select("key", "n"), sums, "is_node boolean, key long, log double, zeros double, ones double")
    found = found.groupBy("is_node", "key").agg(*[F.sum(c).alias(c) for c in ("log", "zeros", "ones")]).toArrow()
    is_node = found.column("is_node").to_numpy()
    key, log, zeros, ones = (found.column(c).to_numpy() for c in ("key", "log", "zeros", "ones"))
    levels = _levels(key[~is_node], zeros[~is_node], range(BRANCH))
    return ContextTree(*levels, below=(key[is_node], log[is_node], zeros[is_node], ones[is_node]))


def _score_strings(strings: DataFrame) -> DataFrame:
    """(part, keys, logs): the strings of each part with their log10 probabilities, packed as 64-bit and 32-bit numbers."""
    summed = stored(strings.groupBy("key").agg(F.sum("n").alias("n")), "string-counts")
    top = strings.sparkSession.sparkContext.broadcast(_learn_top(summed))

    def score(table: pa.Table) -> Iterator[pa.RecordBatch]:
        key, counts = table.column("key").to_numpy(), table.column("n").to_numpy()
        order = np.argsort(key)
        key, counts = key[order], counts[order]
        seen = counts > 0
        logs = top.value.with_branches(_branches(key[seen], counts[seen])).log10(key)
        yield from pa.table({"key": key, "log": logs.astype(np.float32)}).to_batches(200_000)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(len(x) for x in held) >= _BLOCK_ROWS:
                yield packed(pa.Table.from_batches(held))
                held = []
        if held:
            yield packed(pa.Table.from_batches(held))

    def packed(table: pa.Table) -> pa.RecordBatch:
        part, key, logs = (table.column(c).to_numpy() for c in ("part", "key", "log"))
        order = np.argsort(part, kind="stable")
        part, key, logs = part[order], key[order], logs[order]
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)] if len(part) else [0]
        spans = list(zip(edges[:-1], edges[1:], strict=True))
        columns = [pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (key, logs)]
        return pa.RecordBatch.from_arrays([pa.array(part[edges[:-1]]), *columns], ["part", "keys", "logs"])

    scored = _by_branch(summed, score, "key long, log float")
    return strings.select("part", "key").join(scored, "key").select("part", "key", "log").mapInArrow(pack, "part long, keys binary, logs binary")


def score_texts(documents: DataFrame, learns: Column) -> DataFrame:
    """Score every row of `documents` (`doc_id` long, `text`) by a model of those where `learns` is true.

    Returns doc_id; n_bytes; score, the model's log10 probability of the
    lower-cased text and its end; bits_per_byte, the code length that comes to;
    and a unigram baseline: n_tokens (words and one end), n_known (seen in
    training), train_tokens, and base_score, the log10 probability with one
    added to each count.  A null or empty text is an end alone.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    parts = 1 + (documents.agg(F.sum(size.cast("long"))).first()[0] or 0) // _PART_BYTES
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
        F.coalesce(learns, F.lit(False)).alias("learns"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part"),
    )
    counts = stored(sweep_groups(rows, ["part"], _part_counts, "part long, is_word boolean, key long, n long", least=1), "corpus-counts")
    words = stored(counts.where("is_word").groupBy(F.col("key").alias("word")).agg(F.sum("n").alias("n")), "word-counts")
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.where(F.col("n") >= max(1.0, WORD_SHARE * tokens)).toArrow()  # at most 1 / WORD_SHARE rows
    order = np.argsort(common.column("word").to_numpy())
    common_words, common_counts = common.column("word").to_numpy()[order], common.column("n").to_numpy()[order]
    held = documents.sparkSession.sparkContext.broadcast((common_words, np.log10(common_counts + 1.0)))

    def score(table: pa.Table) -> Iterator[pa.RecordBatch]:
        known, logs = held.value
        is_text = table.column("row").is_valid()
        packed = table.filter(pc.invert(is_text))
        keys, chances = (np.frombuffer(b"".join(packed.column(c).to_pylist()), kind) for c, kind in (("keys", np.int64), ("logs", np.float32)))
        order = np.argsort(keys)
        keys, chances = keys[order], chances[order].astype(float)
        for batch in table.filter(is_text).select(["doc_id", "text", "row"]).to_batches():
            for first, texts in _slices(batch):
                strings, starts = byte_strings(texts)
                scores = np.add.reduceat(chances[np.searchsorted(keys, strings)], starts)
                out = []
                for text in texts:
                    own = np.append(_words(text), END)
                    places, found = _find(known, own)
                    out.append((len(text), len(own), int(found.sum()), float(logs[places[found]].sum()) if found.any() else 0.0, own[~found]))
                sizes, numbers, seen, sums, rare = zip(*out, strict=True)
                same = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [same.column(0), same.column(2), pa.array(sizes, pa.int64()), pa.array(scores), pa.array(numbers, pa.int64()), pa.array(seen, pa.int64()), pa.array(sums), pa.array(rare, pa.list_(pa.int64()))],
                    ["doc_id", "row", "n_bytes", "score", "n_tokens", "n_common", "log_common", "rare"],
                )

    schema = "doc_id long, row long, n_bytes long, score double, n_tokens long, n_common long, log_common double, rare array<long>"
    both = rows.select("part", "doc_id", "text", F.monotonically_increasing_id().alias("row"))
    both = both.unionByName(_score_strings(counts.where("not is_word")), allowMissingColumns=True)
    scored = stored(sweep_groups(both, ["part"], score, schema, least=1), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("log_rare"))
    none = F.lit(0)
    smoothed = F.log10(F.lit(float(max(tokens + types + 1, 1))))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_bytes",
        "score",
        (F.col("score") * F.lit(-float(np.log2(10))) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", none)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_common") + F.coalesce("log_rare", none) - F.col("n_tokens") * smoothed).alias("base_score"),
    )
