"""Global order without a single-partition window.

Positions and running totals over a whole table are computed the way a sort
does it at scale: rows are cut into key ranges (bounds drawn from a sample), each
range is numbered in its own task, and the per-range counts - a table of at most
a few hundred rows - give every range its offset. No task ever holds more than
one range, and the driver only sees the sampled bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_PER_BUCKET = 64
ROWS_PER_RANGE = 10_000_000


def range_count(n_rows: int) -> int:
    """Ranges that a table is cut into: one per ``ROWS_PER_RANGE`` rows, and enough to keep the cores busy on a small table."""
    return max(32, -(-n_rows // ROWS_PER_RANGE))


def range_bucket(c: Column, bounds: list) -> Column:
    """Number of ``bounds`` (sorted ascending) that are <= c, by binary search in a constant array; 0 for NULL."""
    # Without bounds every row is in range 0; the expression stays a column so joins on it remain equi-joins.
    if not bounds:
        return F.coalesce(F.length(c.cast("string")) * F.lit(0), F.lit(0))
    ordered = F.array(*map(F.lit, bounds))
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda passed, step: F.when(F.get(ordered, passed + step - 1) <= c, passed + step).otherwise(passed))


def sample_bounds(df: DataFrame, key: Column, n_rows: int, n_buckets: int, seed: int = 17) -> list:
    """Approximate equal-frequency cut points of ``key`` from a bounded sample."""
    if n_rows <= 0 or n_buckets <= 1:
        return []
    fraction = min(1.0, float(SAMPLE_PER_BUCKET) * n_buckets / n_rows)
    sample = sorted(r[0] for r in df.select(key.alias("k")).sample(fraction=fraction, seed=seed).collect() if r[0] is not None)
    if not sample:
        return []
    step = len(sample) / n_buckets
    cuts = sorted({sample[min(len(sample) - 1, int(step * i))] for i in range(1, n_buckets)})
    return cuts


def global_positions(
    df: DataFrame,
    order: list[Column],
    key: Column,
    partition_cols: list[str] | None = None,
    n_buckets: int | None = None,
    position_col: str = "position",
    total_col: str | None = None,
) -> DataFrame:
    """Add a 1-based position in ``order`` within each ``partition_cols`` group.

    ``key`` must be a non-null scalar whose ascending order agrees with ``order``
    (for several sort columns, a composite text key); equal keys may share a
    range. ``total_col``, if given, receives the group's row count.
    """
    parts = list(partition_cols or [])
    keyed = df.withColumn("_range_key", key)
    n_rows = df.count()
    n_buckets = n_buckets or range_count(n_rows)
    bounds = sample_bounds(keyed, F.col("_range_key"), n_rows, n_buckets)
    bucketed = keyed.withColumn("_range", range_bucket(F.col("_range_key"), bounds)).drop("_range_key")
    counts = bucketed.groupBy(*parts, "_range").agg(F.count(F.lit(1)).alias("_range_rows"))
    w_off = Window.partitionBy(*parts).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_range_rows").over(w_off), F.lit(0)))
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_range_rows").over(Window.partitionBy(*parts)))
    offsets = offsets.drop("_range_rows")
    w_in = Window.partitionBy(*parts, "_range").orderBy(*order)
    numbered = bucketed.withColumn("_rn", F.row_number().over(w_in))
    # The window has already shuffled the rows by these keys, so the join moves only the offsets.
    out = numbered.join(offsets, on=[*parts, "_range"], how="inner")
    return out.withColumn(position_col, (F.col("_offset") + F.col("_rn")).cast("long")).drop("_offset", "_rn", "_range")


def exclusive_running_sums(
    df: DataFrame,
    order_col: str,
    value_cols: list[str],
    partition_cols: list[str] | None = None,
    n_buckets: int | None = None,
    descending: bool = False,
) -> DataFrame:
    """For rows with unique ``order_col`` per group, add ``<v>_before``: the sum of v over earlier rows.

    Used for prefix sums over distinct scores (ROC and precision-recall curves).
    """
    parts = list(partition_cols or [])
    key = F.col(order_col)
    sort_key = -key if descending else key
    n_rows = df.count()
    n_buckets = n_buckets or range_count(n_rows)
    bounds = sample_bounds(df, sort_key, n_rows, n_buckets)
    bucketed = df.withColumn("_range", range_bucket(sort_key, bounds))
    totals = bucketed.groupBy(*parts, "_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    w_off = Window.partitionBy(*parts).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, "_range", *[F.coalesce(F.sum(f"_t_{v}").over(w_off), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    w_in = Window.partitionBy(*parts, "_range").orderBy(sort_key).rowsBetween(Window.unboundedPreceding, -1)
    within = bucketed.withColumns({f"_w_{v}": F.coalesce(F.sum(v).over(w_in), F.lit(0)) for v in value_cols})
    # The window has already shuffled the rows by these keys, so the join moves only the offsets.
    out = within.join(offsets, on=[*parts, "_range"], how="inner")
    return out.withColumns({f"{v}_before": F.col(f"_o_{v}") + F.col(f"_w_{v}") for v in value_cols}).drop(
        "_range", *[f"_o_{v}" for v in value_cols], *[f"_w_{v}" for v in value_cols]
    )


def sortable_text(*parts: Column) -> Column:
    """Join already order-preserving text pieces with a separator below any printable character."""
    return F.concat_ws("\u0001", *parts)


def fixed_width_int(c: Column, width: int = 12, offset: int = 0) -> Column:
    """Non-negative integers as zero-padded text, so text order equals numeric order."""
    return F.lpad((c + F.lit(offset)).cast("long").cast("string"), width, "0")


def timestamp_text(c: Column, null_last: bool = True) -> Column:
    """Timestamp as fixed-width text in time order; NULL sorts after every time when ``null_last``."""
    fallback = "~" if null_last else " "
    return F.coalesce(F.date_format(c, "yyyyMMddHHmmssSSSSSS"), F.lit(fallback))
