"""Periodic runs, hard negatives and toxicity against brute force and held-out labels, with odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from letralake.llm import chunk_dedup, hard_negatives, mixing, periodic_runs, queries, stages, toxicity


def _all_runs(words, least_words, least_repeats):
    size, found = len(words), []
    for period in range(1, size // least_repeats + 1):
        same = [words[i] == words[i + period] for i in range(size - period)] + [False]
        start = 0
        for i, alike in enumerate(same):
            if alike:
                continue
            length = i - start + period
            smaller = any(all(words[k] == words[k + d] for k in range(start, start + length - d)) for d in range(1, period))
            if i > start and length >= max(least_words, least_repeats * period) and not smaller:
                found.append((start, length, period))
            start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize(("least_words", "least_repeats"), [(24, 3), (6, 3), (4, 2)])
def test_runs_equal_brute_force(least_words, least_repeats):
    rng = random.Random(7)
    for _ in range(400):
        size, period = rng.randint(0, 70), rng.randint(1, 9)
        words = [str(rng.randint(0, rng.choice([1, 3]))) for _ in range(size)]
        tail = rng.randint(0, size)
        words = [word if i < tail else words[tail + (i - tail) % period] for i, word in enumerate(words)]
        count, runs, collapsed = periodic_runs.runs_of_text(" \n".join(words).encode(), least_words, least_repeats)
        expected = _all_runs(words, least_words, least_repeats)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert (count, [tuple(run) for run in runs.tolist()]) == (size, expected)
        assert collapsed.decode() == " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_runs_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000)) + " again" * 50_000
    rows = [(1, None, 0), (2, "", 1), (3, "a b " * 12, 2), (3, "a b " * 12, 2), (None, " \t\n", 3), (4, long, 4)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    short = {(row["doc_id"], row["n_words"], row["collapsed"]) for row in found if row["doc_id"] != 4}
    assert short == {(1, 0, ""), (2, 0, ""), (3, 24, "a b"), (None, 0, "")}
    assert [tuple(run) for row in found if row["doc_id"] == 4 for run in row["runs"]] == [(30_000, 50_000, 1)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.collapse_runs(empty).count() == 0


def _hard_negatives(rows, anchors, positives, negatives, percent):
    found = set()
    for anchor, own, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-int(np.dot(vector, other)), name, label) for name, label, other in rows if name != anchor)
        for falling, positive, _ in [entry for entry in scored if entry[2] == own][:positives]:
            close = [entry for entry in scored if entry[2] != own and percent * -falling <= 100 * -entry[0] <= 100 * -falling]
            found |= {(anchor, positive, rank, name, -falling, -score) for rank, (score, name, _) in enumerate(close[:negatives], 1)}
    return found


@pytest.mark.parametrize("values", [3, 1000])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, values):
    monkeypatch.setattr(hard_negatives, "ROWS_A_BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS_A_BLOCK", 7)
    rng = np.random.default_rng(values)
    rows = [(i, int(rng.integers(3)), (rng.integers(-values // 3, values, 6) / 256).tolist()) for i in range(300)]
    odd = [(900, None, [1.0] * 6), (901, 1, None), (902, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, 1, [float("nan")] * 6), (904, 1, [1.0]), rows[5]]
    table = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, label long, embedding array<double>, score string")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0, positives=3, negatives=4, least_percent=70)
    whole = [(name, label, np.floor(256 * np.array(vector)).astype(int)) for name, label, vector in rows]
    expected = _hard_negatives(whole, set(range(0, 300, 20)), 3, 4, 70)
    assert expected
    assert {tuple(row) for row in found.collect()} == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_marginals_equal_brute_force():
    rng = np.random.default_rng(0)
    chain = toxicity.TagChain(np.append(rng.normal(size=6), 0.0), *rng.normal(size=5).tolist())
    text, places = np.array([0, 0, 0, 2, 3, 3, 3, 3]), rng.integers(0, 7, (1 + len(toxicity.STEMS), 8))
    own = chain.weights[places].sum(0) + chain.bias
    total, tagged = 0.0, np.zeros(8)
    for tags in itertools.product((0, 1), repeat=8):
        score = float(np.dot(own, tags))
        for t in range(8):
            first = t == 0 or text[t] != text[t - 1]
            score += chain.start * tags[t] if first else [[0, chain.enter], [chain.leave, chain.stay]][tags[t - 1]][tags[t]]
        total += np.exp(score)
        tagged += np.exp(score) * np.array(tags)
    np.testing.assert_allclose(chain.marginals(places, text)[0], tagged / total)


def test_toxic_documents_are_found_with_their_spans(spark, medium):
    found = queries.grade_toxicity(spark, medium)
    documents, labels = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels"))
    judged = found.join(labels, "doc_id").join(documents.select("doc_id", "text"), "doc_id").where("held_out and quality = 1").collect()
    assert sum(row["predicted"] == row["toxic"] for row in judged) >= 0.95 * len(judged)
    toxic = [row for row in judged if row["predicted"]]
    assert toxic and all(row["spans"] for row in toxic)
    words = {row["text"].encode()[span["start"] : span["end"]].decode().lower() for row in toxic for span in row["spans"]}
    assert words and not words & {"the", "and", "that"}


def test_toxicity_of_odd_rows(spark):
    # Made up for the test: "zounds" stands for an insult.
    texts = [f"word{i} and word{i % 7} zounds you" if i % 4 == 0 else f"word{i} and word{i % 7} for you" for i in range(80)]
    documents = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(900, None, "x"), (901, "", "x"), (902, "Zounds " * 20_000, "x"), (902, "Zounds " * 20_000, "x")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)] + [(3, None), (61, 7)], "doc_id long, toxic int")
    scores = {row["doc_id"]: row["score"] for row in toxicity.score_toxicity(documents, labels, F.lit(True)).collect()}
    assert len(scores) == 83
    assert min(scores[i] for i in (60, 64, 68, 72, 76, 902)) > 0.5 > max(scores[i] for i in (61, 62, 63, 900, 901))
    unlabelled = toxicity.score_toxicity(documents, labels.limit(0), F.lit(True))
    assert {row["score"] for row in unlabelled.collect()} == {0.5}
    assert toxicity.score_toxicity(documents.limit(0), labels, F.lit(True)).count() == 0


def test_passages_are_cut_whatever_other_columns_are_called(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, passage, "a", 1, True), (2, f"before {passage} after it", "b", 2, False)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, owner string, owned int, removed boolean")
    cut = chunk_dedup.without_repeated_passages(documents)
    assert cut.columns == [*documents.columns, "removed_"]
    found = sorted(tuple(row) for row in cut.collect())
    assert found[0][:5] == rows[0] and found[1][2:5] == ("b", 2, False) and len(found[1][1]) < 100
    assert stages.cut_repeated_passages(spark, documents, "").columns == documents.columns


def test_mixing_many_empty_records_takes_little_time(spark):
    rows = spark.range(400_000).select("id", F.lit("a").alias("source"), F.when(F.col("id") % 10 == 0, 3).otherwise(0).alias("size"))
    rows = rows.unionByName(spark.range(400_000, 410_000).select("id", F.lit("b").alias("source"), F.lit(5).alias("size")))
    mixed = mixing.mix_sources(rows, F.col("source"), F.col("size"), F.col("id"), (5, 2), volume=0.5)
    taken = mixed.groupBy("record.source").agg(F.sum(F.col("size") * F.size("shards")).alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(row["taken"] - row["target"]) <= 5 for row in taken)
