"""What the text operators share: reading tables, stored intermediates, Arrow batches, words, skewed joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlane.session import ship_package, work_path

#: A group with more than this share of all rows is joined by broadcast; there are fewer than 1/share such groups.
HEAVY_SHARE = 1e-3

CHUNK_BYTES = 4 << 20


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read again: it is computed once and survives lost executors."""
    spark = df.sparkSession
    path = work_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function, schema: str | T.StructType) -> DataFrame:
    """``mapInArrow`` in slices of about ``CHUNK_BYTES``, with this package available to the Python workers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(_slices(batches))

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, len(batch) * CHUNK_BYTES // max(batch.nbytes, CHUNK_BYTES))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null is empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def text_chunks(batches: Iterator[pa.RecordBatch], text: str, limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches whose texts hold about ``limit`` bytes together, one text at least, with those texts."""
    for batch in batches:
        texts = byte_texts(batch.column(text))
        start, size = 0, 0
        for i, t in enumerate(texts):
            if size and size + len(t) > limit:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(t)
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case: ``bytes`` methods leave all other characters alone."""
    return text.lower().split()


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words seen lately."""

    def __init__(self, limit: int = 250_000):
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens))


#: Shared by the operators of a Python worker.
WORD_HASHES = WordHashes()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def doc_bucket(doc_id: Column, buckets: int) -> Column:
    """A fixed pseudo-random fold of a document: the CRC-32 of its id as text, modulo ``buckets``; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % buckets, F.lit(0))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to one row per group, safe when a few groups hold most rows.

    ``size`` names the group's row count in ``groups``. Groups above
    ``HEAVY_SHARE`` of ``total`` rows - fewer than 1/HEAVY_SHARE of them, by
    arithmetic - are broadcast, so their rows stay where they are; the others are
    joined by a shuffle in which no key is large.
    """
    bound = max(1.0, total * HEAVY_SHARE)
    heavy = F.broadcast(groups.where(F.col(size) > bound))
    light = groups.where(F.col(size) <= bound)
    rest = rows.join(F.broadcast(groups.where(F.col(size) > bound).select(*keys)), keys, "left_anti")
    return rows.join(heavy, keys).unionByName(rest.join(light, keys))
