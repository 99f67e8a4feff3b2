"""Exact copies of texts, found by a two-pass Bloom filter.

The first pass marks each text's hash in a bit filter that also remembers which
bits were marked twice. In the second pass, a text with a bit that was marked
once only has no copy and passes straight through; only the others are shuffled
and compared by their full digest.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlane.llm.common import byte_texts, join_groups, map_batches, stored

BITS_PER_ROW = 16
HASHES = 3
#: The filter's largest size, 64 MB. Over more rows than 2**29 / BITS_PER_ROW it lets more texts without copies through to the shuffle; results stay the same.
MAX_BITS = 1 << 29
SEGMENT_BITS = 1 << 20


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, a row number unique in the table, and the SHA-256 of the text with A-Z in lower case (null: empty)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shas = [hashlib.sha256(t.lower()).digest() for t in byte_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shas, pa.binary())], ["doc_id", "sha"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, digest, "doc_id long, sha binary").withColumn("row", F.monotonically_increasing_id())


def _positions(shas: pa.Array, bits: int) -> np.ndarray:
    """``HASHES`` bit positions per digest, from separate parts of it."""
    parts = np.frombuffer(b"".join(shas.to_pylist()), np.uint64).reshape(-1, 4)[:, :HASHES]
    return parts & np.uint64(bits - 1)


def _all_marked(filled: np.ndarray, shas: pa.Array) -> np.ndarray:
    at = _positions(shas, len(filled) * 8)
    return ((filled[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1).all(axis=1)


def repeated_bits(hashed: DataFrame, rows: int, max_bits: int = MAX_BITS) -> np.ndarray:
    """First pass: the packed bits that more than one row marked, ``BITS_PER_ROW`` per row, ``max_bits`` at most.

    Every task marks its rows in packed segments of its own, twice the filter's size at
    most; the segments of all tasks are then merged, one group per segment.
    """
    bits = 1 << min(max(rows * BITS_PER_ROW, 1024).bit_length(), max_bits.bit_length() - 1)
    segment = min(bits, SEGMENT_BITS)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = {}, {}
        for batch in batches:
            for column in _positions(batch.column("sha"), bits).T:
                # A row may mark the same bit twice by itself: that only lets it through to the comparison.
                where, count = np.unique(column, return_counts=True)
                for s in np.unique(where // segment):
                    own = where // segment == s
                    at = (where[own] % segment).astype(np.int64)
                    byte, bit = at >> 3, (128 >> (at & 7)).astype(np.uint8)
                    if s not in once:
                        once[s], twice[s] = np.zeros((2, segment // 8), np.uint8)
                    before = (once[s][byte] & bit > 0) | (count[own] > 1)
                    np.bitwise_or.at(twice[s], byte[before], bit[before])
                    np.bitwise_or.at(once[s], byte, bit)
        for s in once:
            pack = [[zlib.compress(x[s].tobytes(), 1)] for x in (once, twice)]
            yield pa.RecordBatch.from_arrays([pa.array([s], pa.int64()), *(pa.array(x, pa.binary()) for x in pack)], ["segment", "once", "twice"])

    def merge(parts: pa.Table) -> pa.Table:
        seen = again = np.zeros(segment // 8, np.uint8)
        for once, twice in zip(parts["once"].to_pylist(), parts["twice"].to_pylist(), strict=True):
            new = np.frombuffer(zlib.decompress(once), np.uint8)
            again = again | np.frombuffer(zlib.decompress(twice), np.uint8) | (seen & new)
            seen = seen | new
        return pa.table({"segment": parts["segment"][:1], "bits": pa.array([zlib.compress(again.tobytes(), 1)], pa.binary())})

    marked = map_batches(hashed.select("sha"), mark, "segment long, once binary, twice binary")
    merged = marked.groupBy("segment").applyInArrow(merge, "segment long, bits binary")
    out = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        out[row["segment"] * segment // 8 :][: segment // 8] = np.frombuffer(zlib.decompress(bytes(row["bits"])), np.uint8)
    return out


def maybe_repeated(hashed: DataFrame, repeated: np.ndarray) -> DataFrame:
    """Second pass: adds ``maybe``, false for rows that surely have no copy."""
    shared = hashed.sparkSession.sparkContext.broadcast(repeated)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = shared.value
        for batch in batches:
            hit = _all_marked(filled, batch.column("sha"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hit)], [*batch.schema.names, "maybe"])

    return map_batches(hashed, test, "doc_id long, sha binary, row long, maybe boolean")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty. Of equal texts the row with the largest id stays. Among rows that repeat
    id and text, exactly one is kept. An empty table gives an empty result.
    """
    hashed = stored(digests(docs, id_col, text_col), "digests")
    total = hashed.count()
    tested = stored(maybe_repeated(hashed, repeated_bits(hashed, total)), "tested")
    maybe = tested.where("maybe").drop("maybe")
    groups = stored(maybe.groupBy("sha").agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep")), "copies")
    alone = tested.where(~F.col("maybe")).select("doc_id", "sha", F.lit(1).cast("long").alias("group_size"), F.struct("doc_id", "row").alias("keep"), "row")
    together = join_groups(maybe, groups, ["sha"], "group_size", total).select(alone.columns)
    return alone.unionByName(together).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text, the one with the largest id; all columns as they were.

    Rows that surely have no copy are passed on by the scan itself. The others are
    grouped by digest, with one row per text and task before the shuffle.
    """
    hashed = stored(digests(docs, id_col, text_col), "digests")
    shared = docs.sparkSession.sparkContext.broadcast(repeated_bits(hashed, hashed.count()))

    def split(copied: bool):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filled = shared.value
            for batch in batches:
                shas = pa.array([hashlib.sha256(t.lower()).digest() for t in byte_texts(batch.column("_text"))], pa.binary())
                hit = _all_marked(filled, shas)
                yield pa.RecordBatch.from_arrays([batch.column("_row"), shas], ["_row", "_sha"]).filter(pa.array(hit == copied))

        return keep

    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text_col).alias("_text"))
    schema = T.StructType([rows.schema["_row"], T.StructField("_sha", T.BinaryType())])
    alone = map_batches(rows, split(False), schema)
    copied = map_batches(rows, split(True), schema).groupBy("_sha").agg(F.max_by("_row", F.coalesce(F.col("_row")[id_col], F.lit(-(1 << 63)))).alias("_row"))
    return alone.select("_row.*").unionByName(copied.select("_row.*"))
