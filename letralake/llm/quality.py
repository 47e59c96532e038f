"""Document quality by a sparse ensemble of rules.

Paths of shallow trees over text statistics become rules ("many symbols and few
distinct words"), a lasso keeps the few that matter and weighs them, and the
result is an ordinary Spark column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letralake.llm.hashing import prefix_table, span_ids, word_spans
from letralake.llm.tables import stored

STATISTICS = [
    "words",  # logarithm of the number of words
    "word_length",  # mean bytes of a word
    "distinct_words",  # share of words that are not repeats
    "common_word",  # share of the most frequent word
    "capitals",  # share of bytes that are A-Z
    "digits",  # share of bytes that are 0-9
    "signs",  # share of bytes that are other printable ASCII characters
    "line_words",  # mean words of a line
    "distinct_lines",  # share of lines that are not repeats
    "bare_signs",  # share of words without letters or digits
]
# Labelled rows that rules are learned from, at most; they are drawn by a hash of doc_id.
FIT_ROWS = 20_000

_KIND = np.zeros(256, np.uint8)  # 1 capital, 2 digit, 3 sign, 4 small letter or part of a longer character
_KIND[0x21:0x7F] = 3
_KIND[0x41:0x5B], _KIND[0x30:0x3A], _KIND[0x61:0x7B], _KIND[0x80:] = 1, 2, 4, 4


def text_statistics(text: bytes) -> list[float]:
    """The STATISTICS of a whole text; all 0 without words."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return [0.0] * len(STATISTICS)
    table = prefix_table(data)
    words = len(starts)
    _, repeats = np.unique(span_ids(table, starts, ends), return_counts=True)
    kinds = _KIND[data]
    number = np.bincount(kinds, minlength=5)
    breaks = np.flatnonzero(data == 0x0A)
    line_starts, line_ends = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(data)]])
    filled = line_ends > line_starts
    lines = span_ids(table, line_starts[filled], line_ends[filled])
    speaking = np.concatenate([[0], np.cumsum((kinds != 3) & (kinds != 0))])
    bare = (speaking[ends] == speaking[starts]).sum()
    return [
        float(np.log1p(words)), float((ends - starts).mean()), len(repeats) / words, float(repeats.max()) / words,
        number[1] / len(data), number[2] / len(data), number[3] / len(data), words / len(lines), len(np.unique(lines)) / len(lines), float(bare) / words,
    ]


def with_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, STATISTICS...) of each row of `documents` (`doc_id` long, `text`)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([text_statistics(text or b"") for text in batch.column(1).to_pylist()]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, values.T)], ["doc_id", *STATISTICS])

    schema = "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(measure, schema)


Condition = tuple[str, str, float]


@dataclass
class RuleEnsemble:
    """Weighted rules; a rule is a conjunction of (statistic, "<=" or ">", threshold)."""

    intercept: float
    rules: list[tuple[tuple[Condition, ...], float]] = field(default_factory=list)

    def score(self) -> Column:
        """Probability of label 1, as a column over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule_column(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def rule_column(rule: tuple[Condition, ...]) -> Column:
    """Whether all conditions of a rule hold."""
    holds = F.lit(True)
    for name, sign, threshold in rule:
        holds = holds & (F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold)
    return holds


def tree_rules(description: str) -> list[tuple[Condition, ...]]:
    """The paths from the root to every node of the trees that Spark ML describes."""
    rules: dict[tuple[Condition, ...], None] = {}
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        if "Tree" in line:
            path = []
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, (STATISTICS[int(found[2])], found[3], float(found[4])))]
            rules[tuple(condition for _, condition in path)] = None
    return list(rules)


def learn_rules(examples: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 1) -> RuleEnsemble:
    """Learn from rows of STATISTICS and `label` (0 or 1).

    With one label only, every score is near it; without rows it is 0.5.
    """
    seen = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    if len(seen) < 2:
        return RuleEnsemble({0: -3.0, 1: 3.0}.get(next(iter(seen), None), 0.0))
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="statistics").transform(examples)
    forest = RandomForestClassifier(featuresCol="statistics", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed).fit(vectors)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleEnsemble(float(np.log(seen[1] / seen[0])))
    held = examples.select("label", F.array(*[rule_column(rule).cast("double") for rule in rules]).alias("held"))
    weights = LogisticRegression(featuresCol="features", labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60)
    model = weights.fit(held.select("label", array_to_vector("held").alias("features")))
    kept = [(rule, float(weight)) for rule, weight in zip(rules, model.coefficients.toArray(), strict=True) if weight]
    return RuleEnsemble(float(model.intercept), kept)


def score_quality(documents: DataFrame, labels: DataFrame, learns: Column) -> DataFrame:
    """(doc_id, score) for each row of `documents`: the probability that its quality is 1.

    `labels` holds `doc_id` and `quality` (0 or 1; other values and nulls are
    left out).  Rules are learned from labelled documents for which `learns`, a
    column over `doc_id`, is true, and from their text alone.  Null and empty
    texts have statistics of 0 and a score like any other.
    """
    measured = stored(with_statistics(documents), "text-statistics")
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").cast("int").alias("label"))
    drawn = measured.where(learns).join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", *STATISTICS).limit(FIT_ROWS)
    examples = stored(drawn.select("label", *STATISTICS), "quality-examples")
    return measured.select("doc_id", learn_rules(examples).score().alias("score"))
