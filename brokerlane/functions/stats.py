"""Exact, interpolated quantiles and correlation sums computed without one-task groups.

``exact_quantiles`` follows the linear-interpolation rule (position q*(n-1) in
the sorted non-null values, the pandas/NumPy default). Instead of the
``percentile`` aggregate, which holds every value of a group in one task, it
counts each distinct value (partial aggregation collapses repeated values
before the shuffle, so a value held by a third of the rows costs one row),
takes range-bucketed running sums of those counts, and keeps only the distinct
values whose position span covers a wanted position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlane.functions.ordering import exclusive_running_sums
from brokerlane.session import written


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    qs: list[float],
    by: list[str] | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """One row per ``by`` group with ``n`` and one column per quantile (``names`` or ``q<i>``).

    Rows whose ``by`` values are NULL form no group.
    """
    by = list(by or [])
    names = names or [f"q{i}" for i in range(len(qs))]
    groups = by or ["_all"]
    vals = df.select(*[F.col(c) for c in by], *([] if by else [F.lit(0).alias("_all")]),
                     F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    # Counted, sampled and summed below: stored, so that the input is read once.
    counts = written(vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")), "value-counts")
    spans = exclusive_running_sums(counts, "_v", ["_c"], partition_cols=groups)
    totals = counts.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    ranked = spans.join(totals, groups)
    n1 = F.col("_n") - 1

    def covers(pos: Column) -> Column:
        return (F.col("_c_before") < pos) & (pos <= F.col("_c_before") + F.col("_c"))

    lows = [F.floor(F.lit(q) * n1).cast("long") + 1 for q in qs]
    highs = [F.least(lo + 1, F.col("_n")) for lo in lows]
    wanted = covers(lows[0]) | covers(highs[0])
    for lo, hi in zip(lows[1:], highs[1:]):
        wanted = wanted | covers(lo) | covers(hi)
    aggs = [F.first("_n").cast("long").alias("n")]
    for q, lo, hi, name in zip(qs, lows, highs, names):
        v_lo = F.max(F.when(covers(lo), F.col("_v")))
        v_hi = F.max(F.when(covers(hi), F.col("_v")))
        frac = F.first(F.lit(q) * n1 - F.floor(F.lit(q) * n1))
        aggs.append((v_lo + frac * (v_hi - v_lo)).alias(name))
    out = ranked.filter(wanted).groupBy(*groups).agg(*aggs)
    return out if by else out.drop("_all")


def pearson(x: str, y: str) -> Column:
    """Pearson r over rows where both are non-null; NULL for fewer than 2 rows or a constant side."""
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def one_row(*frames: DataFrame) -> DataFrame:
    """Place several one-row aggregates side by side without a join.

    The frames must have distinct column names; their rows are unioned and each
    column keeps its one non-null value.
    """
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in merged.columns])
