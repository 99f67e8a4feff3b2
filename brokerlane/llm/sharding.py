"""Shards along a Hilbert curve through several metadata dimensions.

Rows are sorted by their position on the curve and cut into runs, so each shard
covers a small box in every dimension and its minimum and maximum values let a
reader skip it. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlane.llm.common import stored

BITS = 5


def transitions(dims: int) -> tuple[list[int], list[int]]:
    """The curve as a state machine: for state * 2**dims + corner, the corner's rank on the curve and the next state.

    A state is the corner where the curve enters a cell and the axis it leaves along.
    """
    corners, mask = 1 << dims, (1 << dims) - 1

    def turn(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & mask

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    rank_of = {gray(i): i for i in range(corners)}
    enter = [0] + [gray(2 * ((i - 1) // 2)) for i in range(1, corners)]
    odd = [i - 1 + i % 2 for i in range(corners)]
    axis = [0] + [(~i & (i + 1)).bit_length() - 1 for i in odd[1:]]  # trailing one bits
    ranks, following = [], []
    for entry in range(corners):
        for leave in range(dims):
            for corner in range(corners):
                rank = rank_of[turn(corner ^ entry, -(leave + 1))]
                ranks.append(rank)
                following.append((entry ^ turn(enter[rank], leave + 1)) * dims + (leave + axis[rank] % dims + 1) % dims)
    return ranks, following


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell, given by one integer of ``bits`` bits per dimension."""
    dims = len(cells)
    ranks, following = (F.array(*map(F.lit, t)) for t in transitions(dims))

    levels = F.array(*[sum((F.shiftright(c, level).bitwiseAND(1) * (1 << k) for k, c in enumerate(cells)), F.lit(0)) for level in reversed(range(bits))])
    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))

    def descend(at: Column, corner: Column) -> Column:
        entry = at["state"] * (1 << dims) + corner
        return F.struct(F.get(following, entry).alias("state"), (at["index"] * (1 << dims) + F.get(ranks, entry)).alias("index"))

    return F.aggregate(levels, start, descend, lambda at: at["index"])


def numeric_cuts(rows: DataFrame, dims: list[str], bits: int) -> dict[str, list]:
    """Approximate quantiles of each column, so that cells hold about equally many rows."""
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = rows.agg(*[F.percentile_approx(d, steps, 1000).alias(d) for d in dims]).first()
    return {d: sorted(set(cuts[d] or [])) for d in dims}


def string_cuts(rows: DataFrame, dim: str, bits: int) -> list[str]:
    """The last value of each of 2**bits ranges of distinct strings, whole strings in byte order."""
    ranges = rows.select(dim).where(F.col(dim).isNotNull()).distinct().repartitionByRange(1 << bits, dim)
    last = ranges.select(F.spark_partition_id().alias("_range"), dim).groupBy("_range").agg(F.max(dim).alias("last"))
    return sorted((r["last"] for r in last.collect()), key=str.encode)[:-1]


def quantised(rows: DataFrame, dims: list[str], bits: int = BITS) -> list[Column]:
    """Each column, numeric or string, as the number of its cut points below the value, spread over 2**bits cells; null is 0."""
    strings = [d for d, kind in rows.select(*dims).dtypes if kind == "string"]
    cuts = {d: string_cuts(rows, d, bits) for d in strings}
    if numbers := [d for d in dims if d not in strings]:
        cuts |= numeric_cuts(rows, numbers, bits)

    def cell(dim: str) -> Column:
        if not cuts[dim]:
            return F.lit(0)
        below = F.size(F.filter(F.array(*map(F.lit, cuts[dim])), lambda cut: cut < F.col(dim)))
        return F.floor(below * (1 << bits) / (len(cuts[dim]) + 1)).cast("int")

    return [cell(d) for d in dims]


def curve_positions(rows: DataFrame, dims: list[str], ties: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with ``position``, from 0 without gaps along the curve, and their number.

    Rows of one cell are ordered by ``ties``, so a cell that holds most rows is still
    spread over many tasks. Each task numbers its own range; the ranges' sizes, one
    number per task, give the offsets.
    """
    placed = rows.withColumn("_curve", hilbert_index(quantised(rows, dims)))
    order = ["_curve", *ties]
    numbered = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "curve")
    task = F.shiftright("_at", 33)
    ranges = numbered.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = ranges.select("_task", before.alias("_before"))
    position = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    joined = numbered.withColumn("_task", task).join(F.broadcast(offsets), "_task")
    return joined.withColumn("position", position).drop("_task", "_at", "_before", "_curve"), numbered.count()


def shard(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text", extra: tuple[str, ...] = ()) -> DataFrame:
    """Cut the curve through source, language and size into ``shards`` runs whose row counts differ by one at most.

    One row per row of ``docs``: doc_id, size (UTF-8 bytes of the text and 8 more),
    text_crc32, shard, slot (from 0 without gaps in each shard), and the ``extra``
    columns, the text itself for instance. Null texts have no bytes; null metadata
    sorts first. Fewer rows than shards leave the last shards empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.col("source").alias("_source"),
        F.col("lang").alias("_lang"),
        *[F.col(c).alias(f"_extra_{i}") for i, c in enumerate(extra)],
    )
    placed, total = curve_positions(rows, ["_source", "_lang", "size"], ["size", "doc_id", "text_crc32"])
    least, larger = divmod(total, shards)  # the first `larger` shards have one row more
    edge, at = larger * (least + 1), F.col("position")
    in_larger = at < edge
    cut = F.when(in_larger, F.expr(f"position div {least + 1}")).otherwise(F.expr(f"{larger} + (position - {edge}) div {max(least, 1)}"))
    slot = F.when(in_larger, at % (least + 1)).otherwise((at - edge) % max(least, 1))
    return placed.select("doc_id", "size", "text_crc32", cut.cast("int").alias("shard"), slot.cast("long").alias("slot"), *[F.col(f"_extra_{i}").alias(c) for i, c in enumerate(extra)])


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> None:
    """Write ``docs`` under ``path``, one folder of files in slot order per shard, with all columns as they were.

    The folders are named ``shard=0`` and so on, with underscores after ``shard`` if ``docs`` has such a column itself.
    """
    folder = "shard"
    while folder in map(str.lower, docs.columns):
        folder += "_"
    placed = shard(docs.withColumn("_document", F.struct(*docs.columns)), shards, extra=("_document",))
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.select("_document.*", F.col("shard").alias(folder)).write.partitionBy(folder).parquet(path)
