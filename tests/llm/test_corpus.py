"""Corpus operations on small tables, against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from letralake.llm import chunk_dedup, context_tree, embedding_dedup, minhash_dedup, mixing, packing, quality, sharding, stages, suffix_dedup, tokens, vector_search
from letralake.llm.tables import components

SCHEMA = "doc_id long, text string, source string, record int, size string"


def _prose(rng: random.Random, words: int) -> str:
    """Invented words, so that texts share nothing by chance."""
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(4)
    passage = _prose(rng, 60)
    found: dict[int, str | None] = {n: _prose(rng, rng.randint(5, 200)) for n in range(1, 60)}
    found |= {60: None, 61: "", 62: " \n", 63: "one", 64: "One", 65: found[3], 66: found[3], 67: "a" * 400, 68: "ab " * 150}
    found |= {n: f"{_prose(rng, 20)} {passage} {_prose(rng, 30)}" for n in (70, 71, 72)}
    long = found[80] = _prose(rng, 400)
    found |= {81: long.replace(long.split()[7], "x"), 82: long.upper(), 83: " ".join(long.split()[:380]), 84: "ação 日本語 🎉 " * 40}
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Extra columns carry names that the operations use themselves."""
    rows = [(n, text, None if n % 9 == 0 else f"s{n % 4}", n, "x") for n, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_packing_round_trip(documents, texts):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    reference = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    pieces = packing.tokenized_pieces(documents, os.path.join(folder, "byte_bpe_50k.tiktoken"), 256, keep_ids=True)
    rows = packing.pack_pieces(pieces, 256).collect()
    sequences: dict[int, list] = {}
    joined: dict[int, bytes] = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(joined.get(row.doc_id, b"")) // 4 and zlib.crc32(row.ids) == row.ids_crc32
        joined[row.doc_id] = joined.get(row.doc_id, b"") + bytes(row.ids)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for n, text in texts.items():
        assert np.frombuffer(joined[n], "<u4").tolist() == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_end_of_text_inside_a_text_is_one_token():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    reference = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = tokens.load_encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for text in ("one <|endoftext|> two", "<|endoftext|><|endoftext|>\n", "a  <|endoftext|>b", "<|endoftext"):
        assert np.frombuffer(encode(text), "<u4").tolist() == reference.encode(text).ids


def test_packed_sequences_hold_the_texts(spark, documents, texts):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    joined: dict[int, list[int]] = {}
    for row in sorted(stages.pack_into_sequences(spark, documents, "").collect(), key=lambda r: (r.doc_id, r.piece)):
        joined.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    assert {n: reference.decode(ids[:-1], skip_special_tokens=False) for n, ids in joined.items()} == {n: text or "" for n, text in texts.items()}


def test_token_ids_are_stored_small(spark, documents):
    files = stages.pack_into_sequences(spark, documents, "").inputFiles()
    groups = [pq.ParquetFile(name.removeprefix("file://")).metadata.row_group(0) for name in files]
    columns = [group.column(n) for group in groups for n in range(group.num_columns)]
    assert {column.compression for column in columns if column.path_in_schema == "ids"} == {"ZSTD"}


def test_packing_plan_is_optimal_on_small_instances():
    """Compares with an exhaustive search over all packings."""
    rng = random.Random(1)

    def fewest(left: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not left:
            return len(rooms)
        tried = {room for room in rooms if room >= left[0]}
        used = [fewest(left[1:], tuple(sorted([*rooms[: rooms.index(r)], *rooms[rooms.index(r) + 1 :], r - left[0]]))) for r in tried]
        return min([*used, fewest(left[1:], tuple(sorted([*rooms, 12 - left[0]])))])

    extra = 0
    for _ in range(60):
        lengths = sorted((rng.randint(1, 12) for _ in range(7)), reverse=True)
        counts = np.bincount(lengths, minlength=13)
        fixed = counts.copy()
        sure = sum(times for _, times in packing.dominating_bins(fixed, 12))
        rest = tuple(np.repeat(np.arange(13), fixed)[::-1].tolist())
        best = fewest(tuple(lengths), ())
        assert sure + fewest(rest, ()) == best
        extra += max(s + b for *_, b, _, s, _ in packing.plan_bins(counts, 12)) - best
    assert extra <= 2


def test_mix_meets_targets_and_repeats(documents, texts):
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
    mixed = mixing.mix_sources(documents, F.col("source"), words, F.col("doc_id"), (5, 2, 1), volume=1.5, passes=2, shards=3, block_size=500)
    rows = mixed.select("record.doc_id", "record.source", *[c for c in mixed.columns if c != "record"]).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    taken: dict[str | None, int] = {}
    targets, sizes = {}, {}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + r["size"] * len(r.shards)
        targets[r.source], sizes[r.source] = r.target, r.source_size
        assert len(r.shards) <= 2 and set(r.shards) <= {0, 1, 2}
    total = sum(sizes.values())
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    capped: set = set()
    while True:  # share again what sources can't take
        left = 1.5 * total - sum(2 * sizes[s] for s in capped)
        unit = left / sum(w for s, w in weights.items() if s not in capped)
        more = {s for s, w in weights.items() if s not in capped and w * unit > 2 * sizes[s]}
        if not more:
            break
        capped |= more
    for s in sizes:
        assert targets[s] == pytest.approx(2 * sizes[s] if s in capped else weights[s] * unit)
        assert abs(taken[s] - targets[s]) <= 200  # half of the longest document
    drawn = mixing.draw_mix(mixed)
    assert drawn.columns == documents.columns and drawn.count() == sum(len(r.shards) for r in rows)


def test_shards_are_even_and_complete(documents, texts):
    doubled = documents.unionByName(documents)
    rows = sharding.shuffle_into_shards(doubled, 7, F.lit(100), bucket_bytes=2000).select("record.doc_id", "shard", "slot").collect()
    assert sorted(r.doc_id for r in rows) == sorted([*texts, *texts])
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_merging_few_lists_finds_all_signatures_that_collide_often(spark):
    rng = np.random.default_rng(3)
    # Families of signatures at every distance from their first member, beside values that half of all share.
    base = rng.integers(0, 1 << 40, (12, minhash_dedup.COORDINATES))
    base[:, :20] = np.where(rng.random((12, 20)) < 0.5, np.arange(20), base[:, :20])
    drawn = np.repeat(base, 8, axis=0)
    changed = rng.random(drawn.shape) < np.tile(np.linspace(0, 0.6, 8), 12)[:, None]
    values = np.where(changed, rng.integers(0, 1 << 40, drawn.shape), drawn) * 64 + np.arange(minhash_dedup.COORDINATES)
    least = 36
    members = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "member long, coordinates array<long>")
    lists = {r.member: set(r.lists) for r in minhash_dedup.posted_lists(members, least).collect()}
    close = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] == values[b]).sum() >= least]
    assert len(close) > 50
    assert all(lists[a] & lists[b] for a, b in close)

    marks = (values % 251).astype(np.uint8)
    collide = (marks[:, None] == marks[None]).sum(axis=2) >= least
    group = list(range(len(marks)))
    for rows, row in minhash_dedup.linked_pairs(marks, least):
        for a, b in zip(rows.tolist(), row.tolist(), strict=True):
            assert collide[a, b]
            group = [group[b] if g == group[a] else g for g in group]
    assert all(group[a] == group[b] for a, b in zip(*np.nonzero(collide), strict=True))


def test_near_duplicates_match_all_pairs(documents, texts):
    found = {r.doc_id: r for r in minhash_dedup.near_duplicates(documents, words=3, similarity_percent=85).collect()}
    sets = {}
    for n, text in texts.items():
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets[n] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    label = {n: n for n in texts}
    for _ in range(5):
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert {n: (r.n_shingles, r.component_id) for n, r in found.items()} == {n: (len(sets[n]), label[n]) for n in texts}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(20)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components(links, "chain").collect()}
    assert found == {n: 0 for n in range(1, 21)} | {95: 90, 100: 90}


@pytest.mark.parametrize("runs_a_task", [200_000, 2])
def test_repeated_strings_match_a_scan(documents, texts, runs_a_task):
    found = {r.doc_id: r for r in suffix_dedup.without_repeated_strings(documents, 100, runs_a_task).collect()}
    seen: set[bytes] = set()
    for n in sorted(texts):
        data = (texts[n] or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                gone[start : start + 100] = True
            seen.add(string)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert hashlib.sha256(found[n].kept).digest() == hashlib.sha256(kept).digest(), n
        assert sum(s.end - s.start for s in found[n].removed) == gone.sum() and found[n].n_bytes == len(data)


def test_runs_around_a_common_line_are_dealt_to_several_tasks(spark):
    rng = random.Random(12)
    line = _prose(rng, 12)
    rows = [(n, f"{_prose(rng, 20)} {line} {_prose(rng, 20)}".encode()) for n in range(400)]
    texts = spark.createDataFrame(rows, "owner long, text binary").coalesce(2)
    whole, dealt = (suffix_dedup.first_owners(texts, 100, most).collect() for most in (200_000, 50))
    largest = [max(Counter((r.gram, r.part) for r in runs).values()) for runs in (whole, dealt)]
    assert largest[0] >= 400 and largest[1] < 100
    assert {(r.run, r.owner, r.is_mixed) for r in whole} == {(r.run, r.owner, r.is_mixed) for r in dealt}


def test_versions_of_a_document_keep_their_strings(spark):
    """Two equal rows of one document, beside a later one that shares part of their text."""
    rng = random.Random(6)
    text = _prose(rng, 100)
    other = f"{_prose(rng, 30)} {text[200:420]} {_prose(rng, 30)}"
    rows = spark.createDataFrame([(1, text), (1, text), (2, other)], "doc_id long, text string").coalesce(1)
    found = suffix_dedup.without_repeated_strings(rows, 100).collect()
    assert [bytes(r.kept).decode() for r in found if r.doc_id == 1] == [text, text]
    assert [sum(s.end - s.start for s in r.removed) >= 220 for r in found if r.doc_id == 2] == [True]


def test_repeated_passages_go_and_other_text_stays(documents, texts):
    cut = chunk_dedup.without_repeated_passages(documents)
    assert cut.columns == [*documents.columns, "removed"]
    found = {r.doc_id: r for r in cut.collect()}
    for n, text in texts.items():
        if n <= 64 or n in (70, 80):
            assert found[n].text == text and not found[n].removed
    assert found[65].text == found[66].text == ""
    for n in (71, 72):
        assert len(texts[n]) - len(found[n].text) > 200
        assert found[n].text.split()[:15] == texts[n].split()[:15]


def test_new_text_of_known_phrases_stays(spark):
    rng = random.Random(8)
    earlier = [_prose(rng, 60) for _ in range(60)]
    phrases = []
    for text in earlier:
        edges = chunk_dedup.chunk_edges(np.frombuffer(text.encode(), np.uint8)).tolist()
        phrases.append(next(text[a:b] for a, b in zip(edges[1:-2], edges[2:-1], strict=True) if 16 <= b - a < 100))
    new = "".join(phrases)
    rows = [*enumerate(earlier), (100, new), (101, f"{earlier[0]} {new}")]
    found = {r.doc_id: r for r in chunk_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[100].text == new and not found[100].removed
    assert len(found[101].text) < 100  # both halves stood together before


def test_all_repeated_runs_of_chunks_go_and_no_new_text():
    rng = random.Random(9)
    parts = [_prose(rng, rng.randint(3, 40)) + " " for _ in range(12)]
    runs: set[tuple[bytes, ...]] = set()
    strings: set[bytes] = set()
    known = np.zeros(0, np.int64)
    for _ in range(40):
        text = "".join(rng.choices(parts, k=5)).encode()
        edges = chunk_dedup.chunk_edges(np.frombuffer(text, np.uint8)).tolist()
        chunks = [text[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        must_go, may_go, gone = np.zeros((3, len(text)), bool)
        for a, start in enumerate(edges):
            own = {end: tuple(chunks[a : a + n]) for n, end in enumerate(edges[a + 1 :], 1) if end - start >= 128}
            for end, run in own.items():
                must_go[start:end] |= run in runs
            runs.update(own.values())
        for start in range(len(text) - 127):
            may_go[start : start + 128] |= text[start : start + 128] in strings
            strings.add(text[start : start + 128])
        digests = chunk_dedup._windows(text, 128)[2]
        for start, end in chunk_dedup.cut_repeats(text, np.setdiff1d(digests, known), 128)[1]:
            gone[start:end] = True
        assert not (must_go & ~gone).any() and not (gone & ~may_go).any()
        known = np.union1d(known, digests)


def _vectors() -> dict[int, list | None]:
    rng = np.random.default_rng(2)
    found: dict[int, list | None] = {n: rng.normal(size=16).tolist() for n in range(300)}
    for n in range(300, 360):
        found[n] = (np.array(found[n % 20]) + rng.normal(size=16) * 0.12).tolist()
    return found | {400: found[5], 401: found[5], 402: None, 403: [0.0] * 16, 404: [math.nan] * 16, 405: [None, *[1.0] * 15], 406: []}


def test_vector_links_and_search_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 40)
    monkeypatch.setattr(embedding_dedup, "GROUP_ROWS", 60)
    monkeypatch.setattr(embedding_dedup, "BORDER_ERRORS", 4.0)  # exact at 16 dimensions
    monkeypatch.setattr(vector_search, "CELL_ENTRIES", 8)
    monkeypatch.setattr(vector_search, "FIRST_ENTRIES", 20)
    vectors = _vectors()
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    sound = [n for n, v in vectors.items() if n < 402]
    units = np.array([vectors[n] for n in sound])
    units /= np.linalg.norm(units, axis=1)[:, None]
    scores = units @ units.T
    np.fill_diagonal(scores, -1)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(frame, 0.95).collect()}
    assert len(found) == len(vectors)
    label = np.arange(len(sound))
    for _ in range(10):
        for row in range(len(sound)):
            near = np.append(np.flatnonzero(scores[row] >= 0.95), row)
            label[near] = label[near].min()
    for row, n in enumerate(sound):
        assert (found[n].n_links, found[n].component_id) == ((scores[row] >= 0.95).sum(), sound[label[row]])
    assert all(found[n].n_links == 0 and found[n].component_id == n for n in range(402, 407))

    asked = vector_search.nearest(frame, frame.where("vec_id % 10 = 0"), neighbours=5).collect()
    hits = 0
    for n in range(0, 401, 10):
        if n in sound:
            own = scores[sound.index(n)]
            best = [sound[i] for i in np.lexsort((sound, -np.round(own, 12)))[:5]]
            answer = sorted((r.rank, r.vec_id, r.score) for r in asked if r.query_id == n)
            assert [rank for rank, *_ in answer] == [1, 2, 3, 4, 5]
            assert all(score == pytest.approx(own[sound.index(other)]) for _, other, score in answer)
            hits += len(set(best) & {other for _, other, _ in answer})
    assert hits / (5 * sum(n in sound for n in range(0, 401, 10))) >= 0.9


def test_quality_rules_hold_on_unseen_documents(spark):
    rng = random.Random(8)
    good = {n: _prose(rng, rng.randint(30, 90)) + "." for n in range(0, 400, 2)}
    # Made-up junk: shouted words with signs, and one word over and over.
    bad = {n: "!! ".join(_prose(rng, 40).upper().split()) if n % 4 == 1 else "same " * 60 for n in range(1, 400, 2)}
    frame = spark.createDataFrame([*good.items(), *bad.items(), (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n in good)) for n in range(400)] + [(3, None)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality.score_quality(frame, labels, F.col("doc_id") % 3 != 0).collect()}
    assert len(found) == 402 and all(0 <= s <= 1 for s in found.values())
    unseen = [n for n in range(0, 400, 3)]
    assert sum((found[n] >= 0.5) == (n in good) for n in unseen) / len(unseen) > 0.95


def test_language_model_is_a_distribution():
    texts = [np.frombuffer(_prose(random.Random(n), 300).encode(), np.uint8) for n in range(5)]
    strings, number = np.unique(context_tree.byte_strings(texts)[0], return_counts=True)
    parts, counts = [], []
    for depth in range(context_tree.DEPTH + 1):
        own, back = np.unique(strings & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        total = np.bincount(back, number).astype(np.int64)
        _, context = np.unique(own >> 8, return_inverse=True)
        common = np.bincount(context, total)[context] >= 3
        parts.append(own[common])
        counts.append(total[common])
    tree = context_tree.ContextTree(parts, counts)
    for context in (b"\0\0\0\0", b"ab c", b"zzzz", bytes(texts[0][:4]), b"\x01\x02\x03 "):
        after = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert (10 ** tree.log10(after)).sum() == pytest.approx(1, abs=1e-4)


def test_no_byte_is_impossible_after_a_large_corpus():
    """However often one byte followed a context, the others keep a small chance."""
    strings, counts = np.unique(context_tree.byte_strings([np.frombuffer(b"ab" * 50, np.uint8)])[0], return_counts=True)
    tree = context_tree.ContextTree(*context_tree._levels(strings, counts * 10**7, range(context_tree.DEPTH + 1)))
    scores = tree.log10((int.from_bytes(b"babab", "big") << 8) + np.arange(256))
    assert np.isfinite(scores).all() and scores.min() > -20
    assert (10**scores).sum() == pytest.approx(1, abs=1e-6)


def test_text_scores(documents, texts):
    rows = {r.doc_id: r for r in context_tree.score_texts(documents, F.col("doc_id") % 5 != 0).collect()}
    tokens = {n: [*(text or "").translate({c: c + 32 for c in range(65, 91)}).split(), None] for n, text in texts.items()}
    seen: dict[str | None, int] = {}
    for n, own in tokens.items():
        for token in own if n % 5 else []:
            seen[token] = seen.get(token, 0) + 1
    total = sum(seen.values())
    for n, own in tokens.items():
        assert (rows[n].n_tokens, rows[n].n_known, rows[n].train_tokens) == (len(own), sum(t in seen for t in own), total)
        assert rows[n].base_score == pytest.approx(sum(math.log10((seen.get(t, 0) + 1) / (total + len(seen) + 1)) for t in own))
        assert rows[n].score < 0


def test_rare_contexts_are_kept_in_a_large_corpus(spark):
    """What a small source says often enough is learned, however much text stands beside it."""
    rng = random.Random(5)
    words = _prose(rng, 60).split()
    rows = [(n, " ".join(rng.choices(words, k=25_000))) for n in range(20)] + [(n, "7041829536") for n in range(100, 111)]
    scored = context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") != 110)
    assert scored.where("doc_id = 110").first().bits_per_byte < 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    results = [
        packing.pack_pieces(packing.tokenized_pieces(none, vocabulary, 64), 64),
        mixing.mix_sources(none, F.col("source"), F.lit(1), F.col("doc_id"), (5, 2, 1)),
        sharding.shuffle_into_shards(none, 4, F.lit(1)),
        minhash_dedup.near_duplicates(none),
        suffix_dedup.without_repeated_strings(none),
        chunk_dedup.without_repeated_passages(none),
        embedding_dedup.near_duplicate_vectors(vectors),
        vector_search.nearest(vectors, vectors),
        quality.score_quality(none, labels, F.lit(True)),
        context_tree.score_texts(none, F.lit(True)),
    ]
    assert [frame.count() for frame in results] == [0] * len(results)
