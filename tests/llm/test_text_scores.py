"""Language-model and quality scores, word pieces and packed tokens."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brokerlane.llm import jobs, language_model, packing, piece_counts, quality
from brokerlane.llm.common import doc_bucket
from tests.llm.rows import documents, texts


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def fold(doc_id: int, n: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n


def check_base_scores(rows, values) -> None:
    seen = Counter(t for i, v in values if fold(i, 10) for t in [*tokens(v), None])
    total, kinds = sum(seen.values()), len(seen)
    assert len(rows) == len(values)
    of = dict(values)
    for r in rows:
        own = [*tokens(of[r.doc_id]), None]
        base = sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(r.doc_id, 10) == 0, len(own), sum(seen[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)


def test_word_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MIN_SHARE", 0.01)  # so that many words are rare
    values = list(enumerate(texts()))
    check_base_scores(language_model.score_texts(documents(spark, [t for _, t in values]), doc_bucket(F.col("doc_id"), 10) == 0).collect(), values)


def test_suffix_tree_beats_single_words_on_held_out_texts(spark, sf_mid):
    rows = jobs.language_scores(spark, sf_mid).collect()
    check_base_scores(rows, [tuple(r) for r in spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "text").collect()])
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


@pytest.mark.parametrize("share", [2e-7, 1e-3, 1.0])
def test_rare_contexts_count_wherever_their_windows_are_held(spark, monkeypatch, share):
    monkeypatch.setattr(language_model, "MIN_SHARE", share)
    monkeypatch.setattr(language_model, "PART", 500)  # so that the tree has many parts
    monkeypatch.setattr(language_model, "ASKED", 20_000)
    values = texts()
    sample = [tokens(v) for i, v in enumerate(values) if fold(i, 10)]
    keys, _ = language_model.windows(sample)
    sized = [(s, k, n) for s in range(1, language_model.DEPTH + 2) for k, n in zip(*np.unique(keys & np.uint64((1 << 8 * s) - 1), return_counts=True), strict=True)]
    size, key, n = (np.array(c) for c in zip(*sized, strict=True))
    tree = language_model.SuffixTree.fit(size, key.astype(np.uint64), n)
    for r in language_model.score_texts(documents(spark, values), doc_bucket(F.col("doc_id"), 10) == 0).collect():
        assert r.score == pytest.approx(tree.log10(language_model.windows([tokens(values[r.doc_id])])[0]).sum(), rel=1e-9)


def test_suffix_tree_is_a_distribution():
    sample = [tokens("the cat sat on the mat and the dog sat on the cat " * 20), tokens("a dog and a cat")]
    keys, _ = language_model.windows(sample)
    sized = [(s, k, n) for s in range(1, language_model.DEPTH + 2) for k, n in zip(*np.unique(keys & np.uint64((1 << 8 * s) - 1), return_counts=True), strict=True) if n > 2]
    size, key, n = (np.array(c) for c in zip(*sized, strict=True))
    tree = language_model.SuffixTree.fit(size, key.astype(np.uint64), n)
    assert any(len(c) for c, _ in tree.contexts[2:])
    for context in np.unique(keys >> np.uint64(8)):
        every = (context << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        assert (10 ** tree.log10(every)).sum() == pytest.approx(1, abs=1e-6)
        np.testing.assert_allclose(language_model.Remembered(tree, 4).log10(every), tree.log10(every))


def test_scores_without_anything_to_learn_from(spark):
    docs = documents(spark, ["some text", None])
    rows = language_model.score_texts(docs, F.lit(True)).collect()
    assert [(r.n_known, r.train_tokens) for r in rows] == [(0, 0)] * 2 and all(r.score < 0 for r in rows)
    assert language_model.score_texts(docs.where("false"), F.lit(False)).count() == 0


def test_quality_on_held_out_labels(spark, sf_mid):
    rows = jobs.quality_scores(spark, sf_mid)
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    held_out = rows.where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in held_out]) > 0.95
    assert rows.where("score not between 0 and 1 or score is null or predicted != cast(score >= 0.7 as int)").count() == 0
    assert rows.count() == 1000


def test_quality_without_labels_accepts_all(spark):
    docs = documents(spark, texts())
    rows = quality.score_quality(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"), F.lit(False))
    assert rows.where("predicted = 1").count() == docs.count()


def test_quality_is_learnt_from_every_label(spark, monkeypatch):
    rows = spark.range(25_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), (F.col("id") % 2).cast("int").alias("quality"))
    seen = []
    fit = quality.fit
    monkeypatch.setattr(quality, "fit", lambda labelled: seen.append(labelled) or fit(labelled))
    quality.score_quality(rows, rows, F.lit(False))
    assert seen[0].count() == 25_000


def longest_match(word: bytes, starts: set[bytes], rest: set[bytes]) -> int:
    at = count = 0
    while at < len(word):
        sizes = [n for n in range(len(word) - at, 0, -1) if word[at : at + n] in (rest if at else starts)]
        if not sizes:
            return -1
        at, count = at + sizes[0], count + 1
    return count


def test_piece_counter():
    rng = np.random.default_rng(4)
    for _ in range(400):
        starts, rest = ({bytes(rng.choice(list(b"abc"), rng.integers(1, 6)).tolist()) for _ in range(7)} for _ in range(2))
        counter = piece_counts.PieceCounter(starts, rest)
        for _ in range(12):
            word = bytes(rng.choice(list(b"abc"), rng.integers(1, 10)).tolist())
            assert counter[word] == longest_match(word, starts, rest)


def test_piece_counts(spark):
    path = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    starts, rest = map(set, piece_counts.rank_file_pieces(path))
    values = texts()
    for r in piece_counts.count_pieces(documents(spark, values), path).collect():
        counts = [longest_match(w, starts, rest) for w in tokens(values[r.doc_id])]
        assert (r.n_words, r.n_pieces, r.n_unknown) == (len(counts), sum(map(abs, counts)), counts.count(-1))


@pytest.mark.parametrize("block", [packing.BLOCK, 16])
def test_packing_is_a_round_trip(spark, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK", block)
    path, capacity = jobs.tokenizer_file("word_bpe_49k.json"), 256
    tokenizer, values = Tokenizer.from_file(path), [*texts(), "don't STOP 1234 ... ΑΣ İx é"]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(documents(spark, values), path, capacity=capacity).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(pieces) == len(values)
    for i, text in enumerate(values):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))] and sum(n for _, n in own) <= capacity


def test_added_tokens_are_single_ids():
    path = jobs.tokenizer_file("word_bpe_49k.json")
    ids, tokenizer = packing.word_ids(path), Tokenizer.from_file(path)
    for text in ("one <|endoftext|> two", "one<|startoftext|>Two <|endoftext|>", "<|ENDOFTEXT|> x", "<| endoftext |>", "plain Words, é"):
        assert np.frombuffer(ids.of(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(ids.of(b"<|endoftext|>")) == 4


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(1).integers(1, 1500, 3000)
    filled = np.bincount(packing.balanced_windows(sizes, 4096), sizes)
    assert filled.max() <= 4096 and filled.min() > 0.94 * 4096
    assert list(packing.balanced_windows(np.array([5]), 5)) == [0]


def test_packing_an_empty_table(spark):
    assert packing.pack(documents(spark, ["x"]).where("false"), jobs.tokenizer_file("word_bpe_49k.json")).count() == 0
