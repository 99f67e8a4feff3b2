"""Lines that many documents repeat, such as menus, licences and notices: all but one document lose them.

Long lines are hashed and the hashes range-partitioned, sorted by hash, then by
document and position. One pass over the sorted rows meets the occurrence to keep
first and marks the later ones. No text moves until then: the result is one
compressed bitmap for each document that loses lines.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlane.llm.common import byte_texts, map_batches, stored, text_chunks

#: Lines with shorter keys are never dropped: they carry structure, such as headings and list marks.
MIN_CHARS = 20
#: A line has to be in this many documents.
MIN_DOCS = 3

LINES = "line binary, doc long, version long, at int"


def _document(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc")


def _version(text_col: str) -> Column:
    """Tells texts under one id apart."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("version")


def line_hashes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """A row for each line of at least ``min_chars`` code points: 128-bit hash of its key, document, position.

    A line's key is the line without ASCII white space at both ends, A-Z in lower case.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, "text"):
            hashes, rows, positions = [], [], []
            for row, text in enumerate(texts):
                for at, line in enumerate(text.lower().split(b"\n")):
                    key = line.strip()
                    if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                        hashes.append(xxhash.xxh3_128_digest(key))
                        rows.append(row)
                        positions.append(at)
            of = batch.select(["doc", "version"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.binary()), *of.columns, pa.array(positions, pa.int32())], ["line", "doc", "version", "at"])

    return map_batches(docs.select(_document(id_col), _version(text_col), F.col(text_col).alias("text")), split, LINES)


def _mark_repeats(min_docs: int):
    """Over rows sorted by line and falling document: the repeats to drop, as (row, open).

    The first document of a line keeps it. Rows of the next documents wait until
    ``min_docs`` documents have been seen; after that, rows pass as they come. The
    first and the last line of a task may go on in its neighbours, so their rows
    are returned as open, without a decision.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = ((*row, undecided) for row, undecided in decide(groupby(rows, itemgetter(0))))
        while part := list(islice(found, 50_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), (pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.bool_()), strict=True)], ["line", "doc", "version", "at", "open"])

    def decide(lines) -> Iterator[tuple[tuple, bool]]:
        waiting: list[tuple] = []
        for number, (_, group) in enumerate(lines):
            if number == 0:
                yield from ((row, True) for row in group)
                continue
            waiting, docs = [], 0
            for doc, own in groupby(group, itemgetter(1)):
                docs += 1
                if docs <= min_docs:
                    waiting.extend(own)
                    if docs == min_docs:
                        yield from ((row, False) for row in waiting if row[1] != waiting[0][1])
                else:
                    yield from ((row, False) for row in own)
        # What still waits belongs to the last line. It counts there, even where its rows were marked above.
        yield from ((row, True) for row in waiting)

    return mark


def repeated_lines(lines: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc, version, at) of each line to drop, from the rows of ``line_hashes``.

    A line that fills several tasks is settled by its documents over all of them. There
    are at most two such lines a task, so the table of them is broadcast.
    """
    ordered = lines.repartitionByRange("line", F.desc("doc"), "at", "version").sortWithinPartitions("line", F.desc("doc"), "at", "version")
    marked = stored(map_batches(ordered, _mark_repeats(min_docs), LINES + ", open boolean"), "repeated-lines")
    undecided = marked.where("open")
    settled = undecided.groupBy("line").agg(F.countDistinct("doc").alias("docs"), F.max("doc").alias("keeper")).where(F.col("docs") >= min_docs)
    rest = undecided.join(F.broadcast(settled), "line").where("doc != keeper")
    # A row can be marked by its own task and be open as well.
    return marked.where("not open").select("doc", "version", "at").unionByName(rest.select("doc", "version", "at"))


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc, version, keep) for each document that loses lines.

    ``keep`` holds a bit for each line, packed and compressed by zlib: 1 stays, 0 goes. Lines
    behind its last bit stay, and so do all lines of documents without a row here.
    ``doc`` is the id (null: the least long) and ``version`` the hash of the text.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for positions in batch.column("dropped"):
                at = np.asarray(positions.values)
                keep = np.ones((int(at.max()) // 8 + 1) * 8, bool)
                keep[at] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("version"), pa.array(maps, pa.binary())], ["doc", "version", "keep"])

    dropped = repeated_lines(line_hashes(docs, id_col, text_col, min_chars), min_docs)
    return map_batches(dropped.groupBy("doc", "version").agg(F.collect_set("at").alias("dropped")), pack, "doc long, version long, keep binary")


def kept_lines(text: bytes, keep: bytes | None) -> list[bytes]:
    """The lines of ``text`` that its bitmap keeps."""
    lines = text.split(b"\n")
    if keep is None:
        return lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)].tolist()
    return [line for line, bit in zip(lines, bits, strict=False) if bit] + lines[len(bits) :]


def _with_bitmaps(docs: DataFrame, id_col: str, text_col: str, columns: list[Column]) -> DataFrame:
    bitmaps = stored(keep_bitmaps(docs, id_col, text_col), "keep-bitmaps")
    return docs.select(*columns, _document(id_col), _version(text_col)).join(bitmaps, ["doc", "version"], "left").drop("doc", "version")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines removed from the texts; all rows and other columns as they were.

    Lines of 20 code points or more, found in at least three documents, stay only in the
    document with the largest id. Null texts stay null. Rows that repeat an id count as
    one document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keeps = batch.column("keep").to_pylist()
            texts = [None if null else b"\n".join(kept_lines(t, k)) for t, k, null in zip(byte_texts(batch.column("text")), keeps, batch.column("text").is_null().to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string())], ["row", "cut"])

    rows = _with_bitmaps(docs, id_col, text_col, [F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text")])
    done = map_batches(rows, cut, T.StructType([rows.schema["row"], T.StructField("cut", T.StringType())]))
    return done.select(*(F.col("cut").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_lines before dropping, n_dropped, and kept_sha256 of the text that is left.

    A null or empty text is one empty line. An empty table gives an empty result.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, "text"):
            total = [t.count(b"\n") + 1 for t in texts]
            left = [kept_lines(t, k) for t, k in zip(texts, batch.column("keep").to_pylist(), strict=True)]
            dropped = [n - len(lines) for n, lines in zip(total, left, strict=True)]
            shas = [hashlib.sha256(b"\n".join(lines)).hexdigest() for lines in left]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(shas)], ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    rows = _with_bitmaps(docs, id_col, text_col, [F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")])
    return map_batches(rows, digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
