"""Document quality by Bradley-Terry pairwise ranking.

Labelled documents give preference pairs (a good one over a bad one). Logistic loss
on the difference of their features learns a score for single documents, and the
quantile of that score at the share of bad labels is the threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlane.llm.common import byte_texts, map_batches, words
from brokerlane.session import written

#: Labelled rows that are compared with each other in one task, about.
GROUP_ROWS = 5000
#: Rows of the other kind that each labelled row is compared with.
PARTNERS = 32
PENALTY = 1e-3
#: The score at the threshold quantile.
ACCEPT = 0.7

FEATURES = (
    "log_words", "word_length", "long_words", "upper_share", "digit_share", "symbol_share", "wide_share", "symbol_ends",
    "bare_symbols", "repeats_last", "distinct_words", "top_word", "log_lines", "repeated_lines", "sentence_ends",
)


def features(text: bytes) -> list[float]:
    """Numbers about the form of a text, never about its language, source or id; all 0 for a text without words."""
    tokens = words(text)
    n = len(tokens)
    if not n:
        return [0.0] * len(FEATURES)
    chars = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower, digits, wide = chars[65:91].sum(), chars[97:123].sum(), chars[48:58].sum(), chars[128:].sum()
    marks = sum(int(chars[ord(c)]) for c in ".,;:?'\"-()")
    symbols = chars[33:127].sum() - upper - lower - digits - marks
    printed = chars[33:].sum() or 1
    counts = Counter(tokens)
    last = bytes(t[-1] for t in tokens)
    plain = sum(map(last.count, b"abcdefghijklmnopqrstuvwxyz0123456789.,;:?'\")")) + sum(b > 127 for b in last)
    lines = [x for x in text.split(b"\n") if x.strip()]
    return [
        np.log1p(n),
        min(printed / n, 30.0),
        sum(len(t) > 30 for t in tokens) / n,
        upper / max(upper + lower, 1),
        digits / printed,
        symbols / printed,
        wide / printed,
        1 - plain / n,
        sum(len(t) == 1 and not t.isalnum() and t[0] < 128 for t in tokens) / n,
        sum(map(bytes.__eq__, tokens, tokens[1:])) / n,
        len(counts) / n**0.8,
        counts.most_common(1)[0][1] / n if n > 20 else 0.1,
        np.log1p(len(lines)),
        1 - len(set(lines)) / len(lines),
        min((chars[46] + chars[63]) / n, 1.0),
    ]


@dataclass
class Ranking:
    """A linear score: ``weights`` on standardised features, less the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1 per row of features; ``ACCEPT`` at the threshold."""
        raw = ((x - self.mean) / self.scale) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)) * (1 - ACCEPT) / ACCEPT)


def _differences(rows: pd.DataFrame, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Good less bad standardised features: every row of the group with ``PARTNERS`` of the other kind, if there are any."""
    rows = rows.sort_values("place")
    z = np.clip((np.array(rows["features"].to_list(), float).reshape(-1, len(mean)) - mean) / scale, -10, 10)
    good, bad = z[rows["quality"] == 1], z[rows["quality"] != 1]
    if not len(good) or not len(bad):
        return np.zeros((0, len(mean)))
    turn = np.arange(max(len(good), len(bad)))
    return np.concatenate([good[turn % len(good)] - bad[(turn + shift) % len(bad)] for shift in range(min(PARTNERS, len(bad)))])


def _slopes(weights: np.ndarray, mean: np.ndarray, scale: np.ndarray):
    """Number of pairs, gradient and curvature of the logistic loss over the pairs of one group."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        d = _differences(rows, mean, scale)
        miss = 1 / (1 + np.exp(np.clip(d @ weights, -30, 30)))
        sums = np.concatenate([[len(d)], -(d * miss[:, None]).sum(axis=0), ((d * (miss * (1 - miss))[:, None]).T @ d).ravel()])
        return pd.DataFrame({"place": np.arange(len(sums)), "part": sums})

    return run


def fit(labelled: DataFrame) -> Ranking:
    """Learn from all rows of ``labelled`` (doc_id, quality, features). Without one of the two kinds nothing is learnt and every document is accepted.

    Newton's method: a step adds up one gradient and curvature over all groups of rows.
    """
    size = len(FEATURES)
    each = [F.col("features")[i] for i in range(size)]
    n, good, *moments = labelled.agg(F.count(F.lit(1)), F.count_if(F.col("quality") == 1), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if not good or good == n:
        return Ranking(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    mean, scale = np.array(moments[:size]), np.array(moments[size:]) + 1e-3
    place = F.xxhash64("doc_id", F.lit("compared"))
    groups = labelled.withColumns({"place": place, "group": F.pmod(place, F.lit(-(-n // GROUP_ROWS)))}).groupBy("group")
    weights = np.zeros(size)
    for _ in range(25):
        parts = groups.applyInPandas(_slopes(weights, mean, scale), "place int, part double").groupBy("place").agg(F.sum("part").alias("total"))
        sums = np.array([r["total"] for r in parts.orderBy("place").collect()])
        pairs = max(sums[0], 1)
        slope, curve = sums[1 : size + 1] / pairs + PENALTY * weights, sums[size + 1 :].reshape(size, size) / pairs + PENALTY * np.eye(size)
        step = np.linalg.solve(curve, slope)
        weights = weights - step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    raw = sum((c - float(m)) / float(s) * float(w) for c, m, s, w in zip(each, mean, scale, weights))
    # Rounded, so that the exact quantile holds few distinct values.
    threshold = labelled.agg(F.percentile(F.round(raw, 4), 1 - good / n)).first()[0]
    return Ranking(mean, scale, weights, threshold)


def _features_of(texts: pa.Array) -> np.ndarray:
    return np.array([features(t) for t in byte_texts(texts)], float).reshape(-1, len(FEATURES))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, features) of every row of ``docs``, stored: later steps move these few numbers, never the texts."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(list(_features_of(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], ["doc_id", "features"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return written(map_batches(rows, extract, "doc_id long, features array<double>"), "text-features")


def learn(features_of: DataFrame, labels: DataFrame, held_out: Column) -> Ranking:
    """Fit the ranking on all documents with a label; ``features_of`` comes from ``measured``.

    ``labels`` has doc_id and quality (1: good). Rows where ``held_out``, a condition
    on ``doc_id``, is true are never learnt from; labels that are null or contradict
    each other are left out.
    """
    known = labels.where(~held_out & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    return fit(written(features_of.join(known.select("doc_id", "quality"), "doc_id").dropDuplicates(["doc_id"]), "labelled-features"))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1, higher: better) and predicted (1: accepted).

    All rows are scored, those without words too; see ``learn`` for ``labels`` and ``held_out``.
    """
    rows = measured(docs, id_col, text_col)
    ranking = learn(rows, labels, held_out)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ranking.scores(x))], ["doc_id", "score"])

    scored = map_batches(rows, score, "doc_id long, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that a ranking learnt from all ``labels`` rejects; all columns as they were."""
    ranking = learn(measured(docs, id_col, text_col), labels, F.lit(False))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = ranking.scores(_features_of(batch.column("_text"))) >= ACCEPT
            yield batch.select(["_row"]).filter(pa.array(good))

    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text_col).alias("_text"))
    return map_batches(rows, keep, rows.select("_row").schema).select("_row.*")
