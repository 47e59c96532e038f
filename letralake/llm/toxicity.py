"""Toxic spans and document scores by a linear-chain conditional random field.

Each word is tagged as offending or not, from its own letters and from the tags
beside it.  Labels exist for whole documents only, so the tokens to learn from
are labelled first: in a toxic document the words and stems that such documents
have far more often than clean ones.  The forward-backward marginals of all words
add up to a document's score, and stretches of likely ones are its offending spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letralake.llm.hashing import prefix_table, scramble, span_ids
from letralake.llm.tables import stored

# Labelled documents that are learned from, at most, of either label; drawn by a hash of doc_id.
FIT_ROWS = 4_000
# A word or stem gets a weight if so many toxic documents have it.
LEAST_DOCUMENTS = 5
# It marks tokens as offending if toxic documents have it so many times as often as clean ones.
LIFT = 20.0
# Stems are the first bytes of longer words.
STEMS = (4, 5, 6, 8)
STEPS = 25
# Bytes of text that are judged at once.
TEXT_AT_ONCE = 1 << 19

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_FILTER_BITS = np.uint64((1 << 22) - 1)


@dataclass
class Words:
    """The words of several texts: their bytes [start, end), the text each is of, and the ids of word and stems (0: none)."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    ids: np.ndarray


def read_words(texts: list[bytes]) -> Words:
    """Words are runs of letters and digits, with A-Z in lower case."""
    data = np.frombuffer(b" ".join(texts).lower(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _LETTER[data]
    edges = np.diff(inside)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    table = prefix_table(data)
    ids = np.zeros((1 + len(STEMS), len(start)), np.uint64)
    ids[0] = span_ids(table, start, end)
    for row, size in enumerate(STEMS, 1):
        longer = np.flatnonzero(end - start > size)
        ids[row, longer] = span_ids(table, start[longer], start[longer] + size)
    begins = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
    text = np.searchsorted(begins, start, side="right") - 1
    return Words(start - begins[text], end - begins[text], text, ids)


def _in_parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """A batch of (key, text, ...) in parts of bounded size, with the words of each."""
    texts = [text or b"" for text in batch.column(1).to_pylist()]
    parts = np.cumsum([len(text) for text in texts]) // TEXT_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)]
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if end > start:
            yield batch.slice(start, end - start), read_words(texts[start:end])


class Lexicon:
    """Places of known ids in a sorted list."""

    def __init__(self, known: np.ndarray):
        self.known = np.sort(known)
        self.filter = np.zeros(int(_FILTER_BITS) + 1, bool)
        self.filter[self.known & _FILTER_BITS] = True

    def places(self, ids: np.ndarray) -> np.ndarray:
        """The place of each id; that after the last one for unknown ids."""
        found = np.full(ids.shape, len(self.known), np.int32)
        likely = np.nonzero(self.filter[ids & _FILTER_BITS])
        place = np.searchsorted(self.known, ids[likely])
        place[self.known[np.minimum(place, len(self.known) - 1)] != ids[likely]] = len(self.known)
        found[likely] = place
        return found


def _follow(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + d[t]), starting from 0.

    The steps are 2 x 2 matrices.  Their products are taken in many stretches at
    once, and each stretch then starts from where the one before it ends.
    """
    size = len(a)
    width = max(1, int(size**0.5))
    rows = -(-size // width)
    step = np.zeros((4, width, rows))
    step[0], step[3] = 1.0, 1.0
    for place, values in enumerate((a, b, c, d)):
        padded = np.full(width * rows, float(place in (0, 3)))
        padded[:size] = values
        step[place] = padded.reshape(rows, width).T
    for t in range(1, width):
        a1, b1, c1, d1 = step[:, t - 1]
        a2, b2, c2, d2 = step[:, t]
        product = np.stack([a2 * a1 + b2 * c1, a2 * b1 + b2 * d1, c2 * a1 + d2 * c1, c2 * b1 + d2 * d1])
        step[:, t] = product / product.sum(0)
    x, firsts = 0.0, []
    for a1, b1, c1, d1 in step[:, -1].T.tolist():
        firsts.append(x)
        x = (a1 * x + b1) / (c1 * x + d1)
    first = np.array(firsts)
    return ((step[0] * first + step[1]) / (step[2] * first + step[3])).T.reshape(-1)[:size]


@dataclass
class TagChain:
    """A conditional random field with the tags 0 and 1; all scores are relative to tag 0 after tag 0."""

    weights: np.ndarray  # of each known id, then 0 for unknown ones
    bias: float = -3.0
    start: float = 0.0  # tag 1 at the first word
    enter: float = 0.0  # 0, then 1
    leave: float = 0.0  # 1, then 0
    stay: float = 0.0  # 1, then 1

    def marginals(self, places: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of tag 1 for each word, and those of (0, 1), (1, 0) and (1, 1) for each word and the one before it."""
        if not len(text):
            return np.zeros(0), np.zeros((3, 0))
        own = np.exp(np.clip(self.weights[places].sum(0) + self.bias, -30, 30))
        enter, leave, stay, start = np.exp([self.enter, self.leave, self.stay, self.start])
        first = np.diff(text, prepend=-1) != 0
        last = np.roll(first, -1)
        before = _follow(np.where(first, 0, own * stay), own * np.where(first, start, enter), np.where(first, 0, leave), np.ones(len(own)))
        # The same from behind: what follows a word depends on the next word's own score.
        after = np.roll(own, -1)
        behind = _follow(*(values[::-1] for values in (np.where(last, 0, after * stay), np.where(last, 1, leave), np.where(last, 0, after * enter), np.ones(len(own)))))[::-1]
        tagged = before * behind
        come, gone = own * behind, np.roll(before, 1)
        pairs = np.stack([enter * come, leave * gone, stay * gone * come])
        return tagged / (1 + tagged), np.where(first, 0, pairs / (1 + pairs.sum(0)))

    def moved(self, change: np.ndarray) -> TagChain:
        """The chain with all numbers changed, in the order of `slope`."""
        rest = np.array([self.bias, self.start, self.enter, self.leave, self.stay]) + change[-5:]
        return TagChain(np.append(self.weights[:-1] + change[:-5], 0.0), *rest.tolist())

    def slope(self, places: np.ndarray, text: np.ndarray, tags: np.ndarray) -> np.ndarray:
        """How the log-probability of the tags rises with each weight, and with bias, start, enter, leave and stay."""
        marginal, pairs = self.marginals(places, text)
        error = tags - marginal
        weights = np.bincount(places.reshape(-1), np.tile(error, len(places)), len(self.weights))[:-1]
        first = np.diff(text, prepend=-1) != 0
        earlier = np.where(first, 0, np.roll(tags, 1)).astype(bool)
        now = tags.astype(bool)
        seen = [(~earlier & now & ~first).sum(), (earlier & ~now & ~first).sum(), (earlier & now).sum()]
        return np.array([*weights, error.sum(), error[first].sum(), *(np.array(seen) - pairs.sum(1))])


def _count_documents(texts: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """(id, documents): how many of `texts` (key, text) have each word or stem, of the known ones if given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = None if known is None else Lexicon(known)
        for batch in batches:
            for _, words in _in_parts(batch):
                ids, text = words.ids.reshape(-1), np.tile(words.text, len(words.ids))
                wanted = ids != 0 if lexicon is None else lexicon.places(ids) < len(known)
                ids, text = ids[wanted], text[wanted].astype(np.uint64)
                _, once = np.unique(scramble(ids + text * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
                found, documents = np.unique(ids[once], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(documents)], ["id", "documents"])

    return texts.select("doc_id", "text").mapInArrow(count, "id long, documents long").groupBy("id").agg(F.sum("documents").alias("documents"))


def _ids(rows: list) -> np.ndarray:
    return np.array([row["id"] for row in rows], np.int64).view(np.uint64)


def learn_tags(examples: DataFrame) -> tuple[Lexicon, TagChain]:
    """Learn from the texts of `examples` (doc_id, text, label); label 1 means toxic.

    Every step is a Spark job that adds up the slopes of all examples.
    """
    sizes = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    toxic = {row["id"]: row["documents"] for row in _count_documents(examples.where("label = 1")).where(F.col("documents") >= LEAST_DOCUMENTS).collect()}
    known = np.array(sorted(toxic), np.int64).view(np.uint64)
    if not len(known) or len(sizes) < 2:
        return Lexicon(np.ones(1, np.uint64)), TagChain(np.zeros(2))
    clean = {row["id"]: row["documents"] for row in _count_documents(examples.where("label = 0"), known).collect()}
    marks = [name for name, documents in toxic.items() if documents / sizes[1] >= LIFT * (clean.get(name, 0) + 0.5) / sizes[0]]
    lexicon = Lexicon(known)
    offending = np.append(np.isin(lexicon.known, np.array(marks, np.int64).view(np.uint64)), False)

    def label_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in _in_parts(batch):
                places = lexicon.places(words.ids)
                labels = part.column(2).to_numpy(zero_copy_only=False)
                tags = offending[places].any(0) & (labels[words.text] == 1)
                arrays = [places.astype("<i4").tobytes(), words.text.astype("<i4").tobytes(), tags.astype("u1").tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([value], pa.binary()) for value in arrays], ["places", "text", "tags"])

    tokens = stored(examples.select("doc_id", "text", "label").mapInArrow(label_tokens, "places binary, text binary, tags binary"), "labelled-tokens")
    return lexicon, _fit(tokens, len(known))


def _fit(tokens: DataFrame, known: int) -> TagChain:
    """Climb the likelihood of the tags by Adam steps over all tokens."""
    chain = TagChain(np.zeros(known + 1))
    mean, spread = np.zeros(known + 5), np.zeros(known + 5)
    for step in range(1, STEPS + 1):

        def slopes(batches: Iterator[pa.RecordBatch], chain: TagChain = chain) -> Iterator[pa.RecordBatch]:
            total = np.zeros(known + 5)
            for batch in batches:
                for places, text, tags in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    total += chain.slope(np.frombuffer(places, "<i4").reshape(1 + len(STEMS), -1), np.frombuffer(text, "<i4"), np.frombuffer(tags, "u1"))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["slope"])

        slope = sum(np.frombuffer(row["slope"]) for row in tokens.mapInArrow(slopes, "slope binary").collect())
        slope = slope - 0.1 * np.append(chain.weights[:-1], np.zeros(5))
        mean, spread = 0.8 * mean + 0.2 * slope, 0.95 * spread + 0.05 * slope**2
        change = 0.5 * (mean / (1 - 0.8**step)) / (np.sqrt(spread / (1 - 0.95**step)) + 1e-3)
        chain = chain.moved(change)
    return chain


def tag_documents(documents: DataFrame, lexicon: Lexicon, chain: TagChain) -> DataFrame:
    """(doc_id, offending, likeliest, share, spans) of each row of `documents`.

    `offending` is the expected number of offending words, `likeliest` the largest
    marginal and `share` the offending part of all words; `spans` lists where words
    are offending more likely than not, as bytes [start, end) of the UTF-8 text.
    """

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in _in_parts(batch):
                marginal, _ = chain.marginals(lexicon.places(words.ids), words.text)
                size = len(part)
                offending = np.bincount(words.text, marginal, size)
                likeliest = np.zeros(size)
                np.maximum.at(likeliest, words.text, marginal)
                share = offending / np.maximum(np.bincount(words.text, minlength=size), 1)
                likely = np.flatnonzero(marginal >= 0.5)
                begins = np.flatnonzero((np.diff(likely, prepend=-2) > 1) | (np.diff(words.text[likely], prepend=-1) != 0))
                ends = np.append(begins[1:], len(likely))[: len(begins)] - 1
                offsets = np.searchsorted(words.text[likely[begins]], np.arange(size + 1)).astype(np.int32)
                spans = pa.StructArray.from_arrays([pa.array(words.start[likely[begins]]), pa.array(words.end[likely[ends]])], ["start", "end"])
                columns = [part.column(0), pa.array(offending), pa.array(likeliest), pa.array(share), pa.ListArray.from_arrays(pa.array(offsets), spans)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "offending", "likeliest", "share", "spans"])

    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(tag, f"doc_id {kind}, offending double, likeliest double, share double, spans array<struct<start: long, end: long>>")


def draw_examples(documents: DataFrame, labels: DataFrame, learns: Column) -> DataFrame:
    """(doc_id, text, label): up to FIT_ROWS labelled documents of either label, equal texts once."""
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.min("toxic").cast("int").alias("label")).where(learns)
    drawn = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS) for label in (0, 1)]
    chosen = stored(drawn[0].unionByName(drawn[1]), "toxicity-labels")
    found = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    return stored(found.groupBy(F.coalesce("text", F.lit(b"")).alias("text")).agg(F.min("doc_id").alias("doc_id"), F.min("label").alias("label")), "toxicity-examples")


def score_toxicity(documents: DataFrame, labels: DataFrame, learns: Column) -> DataFrame:
    """(doc_id, score, spans) for each row of `documents`: the probability that its label is toxic, and its offending spans.

    `labels` holds `doc_id` and `toxic` (0 or 1; other values and nulls are left
    out).  The model learns from labelled documents for which `learns`, a column over
    `doc_id`, is true, and from their text alone.  Null and empty texts have no
    words and the score of a text without offending ones; other columns are
    not read.  With one label only every score is near it, without labels it is 0.5.
    """
    examples = draw_examples(documents, labels, learns)
    lexicon, chain = learn_tags(examples)
    tagged = tag_documents(documents, lexicon, chain)
    features = F.array(F.log1p("offending"), "likeliest", F.sqrt("share"))
    seen = stored(tag_documents(examples, lexicon, chain).join(examples.select("doc_id", "label"), "doc_id").select("label", features.alias("features")), "toxicity-sums")
    classes = [row["label"] for row in seen.select("label").distinct().collect()]
    if len(classes) < 2:
        total = F.lit({0: -3.0, 1: 3.0}.get(next(iter(classes), None), 0.0))
    else:
        model = LogisticRegression(regParam=0.001, maxIter=50, labelCol="label").fit(seen.select("label", array_to_vector("features").alias("features")))
        total = F.lit(float(model.intercept))
        for place, weight in enumerate(model.coefficients.toArray().tolist()):
            total = total + features[place] * weight
    return tagged.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"), "spans")
