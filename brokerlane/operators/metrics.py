"""Exact classification metrics over scored rows, computed as aggregates.

ROC area and average precision come from counts per distinct score and
range-bucketed prefix sums over those counts (``functions.ordering``), so ties
get half credit and no task holds the whole score list. The threshold sweep
bins each score once into its threshold band instead of re-scanning per
threshold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlane.functions.expr import r4
from brokerlane.functions.ordering import exclusive_running_sums
from brokerlane.functions.stats import one_row
from brokerlane.session import written

THRESHOLD_LOW, THRESHOLD_HIGH = 5, 89  # thresholds i/100 for i in 5..89


def labelled_exposures(exposures: DataFrame, conversions: DataFrame) -> DataFrame:
    """Each exposure row as an example: score (NULL/NaN counted 0.5), raw probability and label.

    The label is 1 when the exposed pair has any conversion report with converted true.
    """
    converted = conversions.filter(F.col("converted")).select("lead_id", "broker_id").distinct().withColumn("_pos", F.lit(1))
    ex = exposures.join(converted, ["lead_id", "broker_id"], "left")
    raw = F.nanvl(F.col("predicted_probability"), F.lit(None).cast("double"))
    return ex.select(
        "event_id", "lead_id", "broker_id", "model_version", "assigned_at",
        raw.alias("probability"),
        F.coalesce(raw, F.lit(0.5)).alias("score"),
        F.coalesce(F.col("_pos"), F.lit(0)).cast("int").alias("label"),
    )


def score_counts(scored: DataFrame, by: list[str] | None = None, score: str = "score", label: str = "label") -> DataFrame:
    return scored.groupBy(*(by or []), score).agg(
        F.sum(label).cast("long").alias("pos"), F.count(F.lit(1)).cast("long").alias("cnt")
    ).withColumn("neg", F.col("cnt") - F.col("pos"))


def roc_auc(scored: DataFrame, by: list[str] | None = None, score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC area per group (ties count half); NULL without both classes. Columns: by, auc, n, positives."""
    by = list(by or [])
    counts = score_counts(scored, by, score, label)
    sums = exclusive_running_sums(counts, score, ["neg"], partition_cols=by)
    per = sums.groupBy(*by).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("_num"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("_negs"), F.sum("cnt").alias("n"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("_negs") > 0), F.col("_num") / (F.col("positives").cast("double") * F.col("_negs")))
    return per.select(*by, auc.alias("auc"), "n", "positives")


def average_precision(scored: DataFrame, by: list[str] | None = None, score: str = "score", label: str = "label") -> DataFrame:
    """Step-wise sum of recall gain x precision over distinct scores, descending; NULL without positives."""
    by = list(by or [])
    counts = score_counts(scored, by, score, label)
    sums = exclusive_running_sums(counts, score, ["pos", "cnt"], partition_cols=by, descending=True)
    precision = (F.col("pos_before") + F.col("pos")) / (F.col("cnt_before") + F.col("cnt"))
    per = sums.groupBy(*by).agg(F.sum(F.col("pos") * precision).alias("_num"), F.sum("pos").alias("_p"))
    return per.select(*by, F.when(F.col("_p") > 0, F.col("_num") / F.col("_p")).alias("average_precision"))


def ranking_measures(scored: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """``roc_auc`` and ``average_precision`` per group from one pass over the distinct scores. Columns: by, auc, average_precision."""
    counts = written(score_counts(scored, by, score, label).drop("neg"), "score-counts")
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("_p"), F.sum("cnt").alias("_n"))
    sums = exclusive_running_sums(counts, score, ["pos", "cnt"], partition_cols=by).join(F.broadcast(totals), by)
    pos, neg = F.col("pos").cast("double"), F.col("cnt") - F.col("pos")
    precision = (F.col("_p") - F.col("pos_before")) / (F.col("_n") - F.col("cnt_before"))
    per = sums.groupBy(*by, "_p", "_n").agg(
        F.sum(pos * (F.col("cnt_before") - F.col("pos_before") + neg * 0.5)).alias("_area"), F.sum(pos * precision).alias("_gain"),
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > F.col("_p")), F.col("_area") / (F.col("_p").cast("double") * (F.col("_n") - F.col("_p"))))
    return per.select(*by, auc.alias("auc"), F.when(F.col("_p") > 0, F.col("_gain") / F.col("_p")).alias("average_precision"))


#: Scores that one task ranks at a time, about.
PART_ROWS = 250_000
SCORE_PARTS = "part int, n long, positives long, loss double, counts binary"
_COUNTS = np.dtype([("score", "f8"), ("n", "i4"), ("positives", "i4")])


def score_parts(scores: np.ndarray, labels: np.ndarray, cuts: np.ndarray) -> pd.DataFrame:
    """Rows and positives of each distinct score, as one binary value for each part of the score range between ``cuts``.

    ``loss`` is the sum of the part's ``focal_loss``. ``measures_of_parts`` takes the parts of many such calls with equal cuts.
    """
    order = np.argsort(scores)
    ranked, y = scores[order], labels[order]
    first = np.flatnonzero(np.diff(ranked, prepend=-np.inf))
    counts = np.empty(len(first), _COUNTS)
    counts["score"], counts["n"] = ranked[first], np.diff(first, append=len(ranked))
    counts["positives"] = np.add.reduceat(y, first) if len(first) else 0
    p = np.clip(counts["score"], 1e-7, 1 - 1e-7)
    loss = -0.85 * (1 - p) ** 3 * np.log(p) * counts["positives"] - 0.15 * p**3 * np.log1p(-p) * (counts["n"] - counts["positives"])
    edges = [0, *np.searchsorted(counts["score"], cuts), len(counts)]
    rows = [(i, int(counts["n"][a:b].sum()), int(counts["positives"][a:b].sum()), float(loss[a:b].sum()), counts[a:b].tobytes())
            for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
    return pd.DataFrame(rows, columns=["part", "n", "positives", "loss", "counts"])


def measures_of_parts(parts: DataFrame, by: list[str]) -> DataFrame:
    """Exact ROC area, average precision and mean focal loss per group of ``score_parts``. Columns: by, auc, average_precision, focal_loss.

    Each part is ranked on its own, from the totals of the parts below it.
    """
    keys = [*by, "part"]
    totals = parts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"), F.sum("loss").alias("loss"))
    every = Window.partitionBy(*by)
    below = every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *keys, "loss", *[F.sum(c).over(every).alias(f"{c}_all") for c in ("n", "positives")],
        *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("n", "positives")],
    )

    def rank(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        counts = np.frombuffer(b"".join(pdf["counts"]), _COUNTS)
        counts = counts[np.argsort(counts["score"])]
        first = np.flatnonzero(np.diff(counts["score"], prepend=-np.inf))
        n, pos = (np.add.reduceat(counts[c].astype(float), first) for c in ("n", "positives"))
        one = pdf.iloc[0]
        n_before, pos_before = one["n_below"] + np.cumsum(n) - n, one["positives_below"] + np.cumsum(pos) - pos
        area = (pos * (n_before - pos_before + (n - pos) / 2)).sum()
        gain = (pos * (one["positives_all"] - pos_before) / (one["n_all"] - n_before)).sum()
        return pd.DataFrame([(*key, area, gain)])

    types = {f.name: f.dataType.simpleString() for f in parts.schema}
    schema = ", ".join(f"`{c}` {types[c]}" for c in keys) + ", area double, gain double"
    ranked = parts.select(*keys, "counts").join(F.broadcast(totals), keys).groupBy(*keys).applyInPandas(rank, schema)
    per = ranked.join(F.broadcast(totals), keys).groupBy(*by, "n_all", "positives_all").agg(*[F.sum(c).alias(c) for c in ("area", "gain", "loss")])
    pos, n = F.col("positives_all").cast("double"), F.col("n_all")
    return per.select(
        *by, F.when((pos > 0) & (n > pos), F.col("area") / (pos * (n - pos))).alias("auc"),
        F.when(pos > 0, F.col("gain") / pos).alias("average_precision"), (F.col("loss") / n).alias("focal_loss"),
    )


def _f1(precision: Column, recall: Column) -> Column:
    return F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def threshold_band(score: Column) -> Column:
    """Largest i in 5..89 with score >= i/100 (4 when below 0.05), exact at band edges."""
    i0 = F.floor(score * 100).cast("int")
    i1 = F.when(score >= (i0 + 1) / F.lit(100.0), i0 + 1).when(score < i0 / F.lit(100.0), i0 - 1).otherwise(i0)
    return F.least(F.greatest(i1, F.lit(THRESHOLD_LOW - 1)), F.lit(THRESHOLD_HIGH))


def threshold_sweep(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision, recall and F1 at thresholds 0.05..0.89; ``best`` marks the lowest threshold of maximal F1.

    Every threshold's counts come from one aggregate of at most 86 bands.
    """
    spark = scored.sparkSession
    bands = scored.groupBy(threshold_band(F.col(score)).alias("i")).agg(
        F.sum(label).cast("long").alias("pos"), F.count(F.lit(1)).cast("long").alias("cnt")
    )
    grid = spark.range(THRESHOLD_LOW - 1, THRESHOLD_HIGH + 1).select(F.col("id").cast("int").alias("i"))
    full = grid.join(bands, "i", "left").fillna(0, ["pos", "cnt"])
    w_up = Window.orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, 0)  # at most 86 rows
    w_all = Window.partitionBy()
    full = full.withColumns(
        {"tp": F.sum("pos").over(w_up), "pred": F.sum("cnt").over(w_up), "P": F.sum("pos").over(w_all)}
    ).filter(F.col("i") >= THRESHOLD_LOW)
    precision, recall = _ratio(F.col("tp"), F.col("pred")), _ratio(F.col("tp"), F.col("P"))
    out = full.select((F.col("i") / F.lit(100.0)).alias("threshold"), "i", precision.alias("precision"), recall.alias("recall"))
    out = out.withColumn("f1", _f1(F.col("precision"), F.col("recall")))
    best_f1 = F.max("f1").over(w_all)
    first_best = F.min(F.when(F.col("f1") == best_f1, F.col("i"))).over(w_all)
    best = F.when(best_f1 > 0, F.col("i") == first_best).otherwise(F.col("i") == 50)
    return out.withColumn("best", best).drop("i")


def best_threshold(sweep: DataFrame) -> float:
    row = sweep.filter("best").select("threshold").first()
    return float(row[0]) if row else 0.5


def confusion_counts(scored: DataFrame, thresholds: list[float], score: str = "score", label: str = "label") -> DataFrame:
    """(threshold, tp, fp, fn, tn) for each threshold, from one aggregate."""
    s, y = F.col(score), F.col(label)
    aggs = []
    for i, t in enumerate(thresholds):
        pred = s >= F.lit(t)
        aggs += [
            F.count_if(pred & (y == 1)).alias(f"tp{i}"), F.count_if(pred & (y == 0)).alias(f"fp{i}"),
            F.count_if(~pred & (y == 1)).alias(f"fn{i}"), F.count_if(~pred & (y == 0)).alias(f"tn{i}"),
        ]
    wide = scored.agg(*aggs)
    rows = [
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                 F.col(f"fn{i}").alias("fn"), F.col(f"tn{i}").alias("tn"))
        for i, t in enumerate(thresholds)
    ]
    return wide.select(F.inline(F.array(*rows)))


def classification_report(scored: DataFrame, thresholds: list[float], score: str = "score", label: str = "label") -> DataFrame:
    """Per class precision/recall/F1/support, macro and weighted means, and accuracy, per threshold."""
    cm = confusion_counts(scored, thresholds, score, label)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = (tp + fn).cast("long"), (tn + fp).cast("long")
    total = s0 + s1
    acc = _ratio(tp + tn, total)

    def wmean(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, total)

    def row(name: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
        return F.struct(F.lit(name).alias("label"), precision.alias("precision"), recall.alias("recall"),
                        f1.alias("f1"), support.alias("support"))

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", wmean(p0, p1), wmean(r0, r1), wmean(f1_0, f1_1), total),
        row("accuracy", acc, acc, acc, total),
    )
    return cm.select("threshold", F.inline(rows))


def evaluate_predictions(scored: DataFrame, threshold: float = 0.63, score: str = "score", label: str = "label") -> DataFrame:
    """One row: n, positives, and ROC AUC, F1, precision and recall at the threshold (4 places)."""
    auc = roc_auc(scored, None, score, label)
    cm = confusion_counts(scored, [threshold], score, label)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    p, r = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    m = cm.select(r4(_f1(p, r)).alias("f1"), r4(p).alias("precision"), r4(r).alias("recall"))
    auc = auc.select("n", F.col("positives").cast("long"), r4("auc").alias("auc"))
    out = one_row(auc, m)
    return out.select("n", "positives", "auc", "f1", "precision", "recall")


def score_separation(scored: DataFrame, probability: str = "probability", label: str = "label") -> DataFrame:
    return scored.filter(F.col(probability).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), F.avg(probability).alias("mean_probability")
    )


def focal_loss(scored: DataFrame, alpha: float = 0.85, gamma: float = 3.0, probability: str = "probability", label: str = "label",
               by: list[str] | None = None) -> DataFrame:
    """Mean focal loss, per group if ``by`` is given, over rows with a probability; the logit is taken from the clipped probability."""
    rows = scored.filter(F.col(probability).isNotNull())
    eps = 1e-7
    p = F.least(F.greatest(F.col(probability), F.lit(eps)), F.lit(1 - eps))
    z = F.log(p / (1 - p))
    y = F.col(label).cast("double")
    bce = F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
    a_t = F.when(y == 1, F.lit(alpha)).otherwise(F.lit(1 - alpha))
    loss = a_t * F.pow(1 - F.exp(-bce), gamma) * bce
    return rows.groupBy(*(by or [])).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("focal_loss"))


def promote_versions(scored: DataFrame, champion: str) -> DataFrame:
    """Per version ROC AUC (4 places) and whether a challenger strictly beats the champion."""
    per = roc_auc(scored, ["model_version"]).select("model_version", "n", r4("auc").alias("auc"))
    w = Window.partitionBy()  # one row per model version
    champ_auc = F.max(F.when(F.col("model_version") == champion, F.col("auc"))).over(w)
    is_champ = F.col("model_version") == champion
    promote = F.when(is_champ, F.lit(False)).when(champ_auc.isNull(), F.lit(True)).otherwise(
        F.coalesce(F.col("auc") > champ_auc, F.lit(False))
    )
    return per.select("model_version", "n", "auc", is_champ.alias("is_champion"), promote.alias("promote"))


def calibration_table(scored: DataFrame, by: list[str] | None = None, bins: int = 10, score: str = "score",
                      label: str = "label") -> DataFrame:
    """Predicted against observed conversion per equal-width score bin, with the expected calibration error.

    Scores fall into ``bins`` bins of width 1/bins (a score of 1 or above joins
    the top bin, below 0 the bottom one). Per group and bin: rows, positives, mean
    score, observed rate and their gap; ``ece`` is the row-weighted mean absolute
    gap of the group's bins. One grouped pass; the per-group step sees at most
    ``bins`` rows.
    """
    by = list(by or [])
    b = F.floor(F.col(score) * F.lit(bins)).cast("int")
    b = F.when(b < 0, F.lit(0)).when(b > bins - 1, F.lit(bins - 1)).otherwise(b)
    per_bin = scored.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.sum(label).cast("long").alias("positives"),
        F.avg(score).alias("_pred"),
    ).withColumn("_obs", F.col("positives") / F.col("n"))
    w = Window.partitionBy(*by)  # at most ``bins`` rows per group
    weighted = F.sum(F.col("n") * F.abs(F.col("_obs") - F.col("_pred"))).over(w) / F.sum("n").over(w)
    return per_bin.select(
        *by, "bin",
        (F.col("bin") / F.lit(float(bins))).alias("bin_low"), ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_high"),
        "n", "positives", r4("_pred").alias("mean_predicted"), r4("_obs").alias("observed_rate"),
        r4(F.col("_obs") - F.col("_pred")).alias("gap"), r4(weighted).alias("ece"),
    )
