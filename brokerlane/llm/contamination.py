"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes the words at fixed positions of a window and ignores the others, so
it still matches where an ignored word was replaced. Seeds that a document shares
with a benchmark item give an alignment of the two, which is then compared word by
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlane.llm.common import WORD_HASHES, map_batches, mix, text_chunks, words

#: 1: the word counts, 0: it is ignored.
MASKS = ("11010111", "1100101011", "10110010011")
#: A passage of so many equal words, with at most one in five replaced, is an overlap; of shorter items, four in five words.
MIN_WORDS = 12
MIN_SHARE = 0.8
#: Items shorter than the shortest mask have to occur word for word, and those of fewer than this many words as a whole text.
MIN_PASSAGE = 5
#: Words of the benchmark that are held in memory at once; a larger benchmark is searched for in several blocks.
BLOCK_WORDS = 2_000_000
TABLE_BITS = 22
#: Shared seeds that are held at once; a word repeated in both texts matches itself everywhere.
MAX_PAIRS = 1_000_000


def masks_for(n: int) -> tuple[str, ...]:
    """The masks that find an item of ``n`` words: an item shorter than all of ``MASKS`` is one seed."""
    return MASKS if n >= len(MASKS[0]) else ("1" * n,) * (n > 0)


def seeds(h: np.ndarray, mask: str) -> np.ndarray:
    """One hash per window of ``mask``'s length."""
    if len(h) < len(mask):
        return np.zeros(0, np.uint64)
    out = np.zeros(len(h) - len(mask) + 1, np.uint64)
    for k, counts in enumerate(mask):
        if counts == "1":
            out = (out + h[k : k + len(out)]) * np.uint64(0x9E3779B97F4A7C15 + 2 * len(mask))
    return mix(out)


@dataclass
class Benchmark:
    """The word hashes of the items of a block, one after the other, and their seeds in order."""

    items: np.ndarray
    starts: np.ndarray  # one more than items
    hashes: np.ndarray
    seeds: np.ndarray
    at: np.ndarray  # the word where a seed begins
    known: np.ndarray  # by the leading bits of a seed
    masks: list[str]

    @staticmethod
    def of(items: list[int], texts: list[bytes]) -> Benchmark:
        rows = [WORD_HASHES.of(words(t)) for t in texts]
        starts = np.cumsum([0, *map(len, rows)])
        found = [(seeds(r, m), s) for r, s in zip(rows, starts, strict=False) for m in masks_for(len(r))]
        every = np.concatenate([np.zeros(0, np.uint64), *(f for f, _ in found)])
        at = np.concatenate([np.zeros(0, np.int64), *(s + np.arange(len(f)) for f, s in found)])
        order = np.argsort(every, kind="stable")
        known = np.zeros(1 << TABLE_BITS, bool)
        known[every >> np.uint64(64 - TABLE_BITS)] = True
        return Benchmark(np.array(items, np.int64), starts, np.concatenate([np.zeros(0, np.uint64), *rows]), every[order], at[order], known, sorted({m for r in rows for m in masks_for(len(r))}))

    def alignments(self, h: np.ndarray) -> np.ndarray:
        """Distinct (word of ``h`` less word of the benchmark, item) of all shared seeds."""
        found = [np.zeros(0, np.int64)]
        for mask in self.masks:
            own = seeds(h, mask)
            where = np.flatnonzero(self.known[own >> np.uint64(64 - TABLE_BITS)])
            low, high = np.searchsorted(self.seeds, own[where]), np.searchsorted(self.seeds, own[where], "right")
            ends = np.cumsum(high - low)
            cuts = np.searchsorted(ends, np.arange(MAX_PAIRS, ends[-1] if len(ends) else 0, MAX_PAIRS))
            for part in np.split(np.arange(len(where)), cuts):
                times = (high - low)[part]
                at = self.at[np.repeat(low[part] - np.cumsum(times) + times, times) + np.arange(times.sum())]
                item = np.searchsorted(self.starts, at, "right") - 1
                found.append(np.unique((np.repeat(where[part], times) - at) * len(self.items) + item))
        return np.stack(np.divmod(np.unique(np.concatenate(found)), max(len(self.items), 1)), axis=1)

    def overlap(self, h: np.ndarray, low: int, high: int, shift: int, item: int) -> tuple[int, int, int] | None:
        """Start in ``h``, length and equal words of the best passage within [low, high) on one alignment, if it is an overlap."""
        first, last = max(self.starts[item] + shift, low), min(self.starts[item + 1] + shift, high)
        same = h[first:last] == self.hashes[first - shift : last - shift]
        if not len(same):
            return None
        size = self.starts[item + 1] - self.starts[item]
        if size < len(MASKS[0]):
            whole = len(same) == size and same.all() and (size >= MIN_PASSAGE or high - low == size)
            return (int(first - low), int(size), int(size)) if whole else None
        for loss in (1, 2, 4):  # a replaced word costs so many equal ones: the longer passage first, then the purer
            total = np.concatenate([[0], np.cumsum(np.where(same, 1, -loss))])
            end = int((total - np.minimum.accumulate(total)).argmax())
            begin = end - int(np.argmin(total[: end + 1][::-1]))
            equal = int(same[begin:end].sum())
            if equal >= min(MIN_WORDS, int(np.ceil(MIN_SHARE * size))) and equal >= MIN_SHARE * (end - begin):
                return int(first + begin - low), end - begin, equal
        return None


def blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The items in blocks of about ``BLOCK_WORDS`` words, each small enough to be sent to every task."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.length("text") / 4)).first()[0] or 0
    n = int(total // BLOCK_WORDS) + 1
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k).toArrow()
        yield Benchmark.of(block["item_id"].to_pylist(), [t.encode() for t in block["text"].to_pylist()])


def find(benchmark: Benchmark, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, start, length, equal words) of the best overlap of each text and item."""
    rows = [WORD_HASHES.of(words(t)) for t in texts]
    ends = np.cumsum([len(r) for r in rows])
    h = np.concatenate(rows)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for shift, item in benchmark.alignments(h):
        low, high = benchmark.starts[item] + shift, benchmark.starts[item + 1] + shift
        for text in range(int(np.searchsorted(ends, max(low, 0), "right")), len(texts)):
            begin = int(ends[text] - len(rows[text]))
            if begin >= high:
                break
            hit = benchmark.overlap(h, begin, int(ends[text]), shift, item)
            if hit and hit[2] > best.get((text, item), (0, 0, 0))[2]:
                best[text, item] = hit
    for (text, item), hit in sorted(best.items()):
        yield text, int(benchmark.items[item]), *hit


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that share a passage: doc_id, item_id, start and length in words, equal_words.

    Words stand between ASCII white space, with A-Z in lower case. Null and empty
    texts share nothing. Items of fewer than eight words are found word for word, and
    those of fewer than five only where they are the whole text, since so few words
    occur by chance. Repeated rows are reported as often as they occur.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    names = ["doc_id", "item_id", "start", "length", "equal_words"]

    def search(shared):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in text_chunks(batches, "text"):
                if hits := list(find(shared.value, texts)):
                    which, *rest = zip(*hits, strict=True)
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(which)), *(pa.array(c, pa.int64()) for c in rest)], names)

        return map_batches(rows, scan, ", ".join(f"{n} long" for n in names))

    found = [search(docs.sparkSession.sparkContext.broadcast(b)) for b in blocks(benchmark)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that share a passage with the benchmark; all columns as they were, and no shuffle."""

    def clean(shared):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in text_chunks(batches, "_text"):
                keep = np.ones(len(texts), bool)
                keep[[hit[0] for hit in find(shared.value, texts)]] = False
                yield batch.select(["_row"]).filter(pa.array(keep))

        return scan

    for block in blocks(benchmark):
        rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text_col).alias("_text"))
        docs = map_batches(rows, clean(docs.sparkSession.sparkContext.broadcast(block)), rows.select("_row").schema).select("_row.*")
    return docs
