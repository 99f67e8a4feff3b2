"""Packing tokenised documents into training sequences by Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlane.llm.common import byte_texts, map_batches, stored

#: Pieces that are balanced against each other at once.
BLOCK = 2048

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"

#: How word_bpe_49k.json splits normalised text.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit bytes, by a lower-casing BPE file that drops white space.

    Such a tokenizer treats the words between white space independently, so each
    is encoded once and remembered for a while. Texts with one of its added tokens,
    which stand for themselves wherever they are, are encoded as a whole.
    """

    def __init__(self, path: str, limit: int = 700_000):
        from tokenizers import Tokenizer

        self.tokenizer = tokenizer = Tokenizer.from_file(path)
        # Some tokens are looked for in lower-cased text.
        self.added = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.model, self.normalizer, self.pre_tokenizer, self.limit = tokenizer.model, tokenizer.normalizer, tokenizer.pre_tokenizer, limit
        self.short: dict[str, bytes] = {}  # parts of one or two characters, mostly marks after words

    def part(self, part: str) -> bytes:
        ids = self.short.get(part)
        if ids is None:
            ids = np.array([t.id for t in self.model.tokenize(part)], "<u4").tobytes()
            if len(part) < 3:
                self.short[part] = ids
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isascii() and text.isprintable():
            parts = SPLIT.findall(text.lower())
        else:
            parts = [p for p, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))]
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = b"".join(map(self.part, parts))
        return value


    def of(self, text: bytes) -> bytes:
        lower = text.lower()
        if any(token in lower for token in self.added):
            return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.split()))


_WORD_IDS: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The tokenizer of this Python worker, which keeps the words it has seen from task to task."""
    if path not in _WORD_IDS:
        _WORD_IDS[path] = WordIds(path)
    return _WORD_IDS[path]


def pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids, closed by ``end_id``, cut every ``capacity`` ids: where each piece starts, its length and CRC-32."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_ids(tokenizer_path).of, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), byte_texts(batch.column("text")), strict=True):
                ids = encode(text) + end
                rows += [(doc, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4) for at in range(0, len(ids), 4 * capacity) if (part := ids[at : at + 4 * capacity])]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, PIECE_SCHEMA.replace(" long", "").split(", "))

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), cut, PIECE_SCHEMA)


def difference(sizes: np.ndarray, ways: int) -> np.ndarray:
    """Split items into ``ways`` windows of near-equal sums; the window of each item.

    Every item starts as a partial partition with one filled window. The two
    partitions with the largest imbalance are merged again and again, the fullest
    windows of one with the emptiest of the other; what all windows have in common
    is subtracted, so only differences count.
    """
    heap = [(-int(n), i) for i, n in enumerate(sizes)]
    heapq.heapify(heap)
    state = {i: (np.array([n]), np.array([i])) for i, n in enumerate(sizes)}  # loads in falling order, and the tree of items in each window
    joins, trees, number = [], len(sizes), len(sizes)
    while len(heap) > 1:
        a, ta = state.pop(heapq.heappop(heap)[1])
        b, tb = state.pop(heapq.heappop(heap)[1])
        free = ways - len(a)  # windows that a has not filled take the fullest of b; the rest of b joins filled windows, its emptiest the fullest
        loads, tree = np.concatenate([a, b[:free]]), np.concatenate([ta, tb[:free]])
        if len(b) > free:
            into = np.arange(ways - len(b), len(a))
            new = np.arange(trees, trees + len(into))
            joins.append((new, ta[into], tb[free:][::-1]))
            loads[into] += b[free:][::-1]
            tree[into] = new
            trees += len(into)
        order = np.argsort(-loads, kind="stable")
        loads, tree = loads[order], tree[order]
        if len(loads) == ways:
            loads = loads - loads[-1]
        state[number] = loads, tree
        heapq.heappush(heap, (-int(loads[0] - (loads[-1] if len(loads) == ways else 0)), number))
        number += 1
    window = np.zeros(trees, np.int64)
    for _, tree in state.values():
        window[tree] = np.arange(len(tree))
    for new, left, right in reversed(joins):
        window[left] = window[right] = window[new]
    return window[: len(sizes)]


def balanced_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, in near-equal windows of at most ``capacity``: their number rises whenever one is too full."""
    ways = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, ways)
        fullest = np.bincount(window, sizes, ways).max()
        if fullest <= capacity:
            return window
        ways = max(ways + 1, int(ways * fullest / capacity))


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset in the sequence. A null or empty text is its end token alone. Pieces that
    fill a sequence have it to themselves; the others are balanced in blocks of about
    ``BLOCK``, so no task grows with the input. Repeated rows are packed as often as
    they occur.
    """
    cut = stored(pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col), "pieces")
    blocks = max(1, cut.where(F.col("length") < capacity).count() // BLOCK)
    names = [*cut.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, waiting, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch)
            if held >= 2 * BLOCK:  # leaves a block at least for the end
                table = pa.Table.from_batches(waiting)
                placed, first = _placed(table[:BLOCK], first, capacity, names)
                yield placed
                waiting, held = table[BLOCK:].to_batches(), held - BLOCK
        if held:
            yield _placed(pa.Table.from_batches(waiting), first, capacity, names)[0]

    dealt = cut.repartition(blocks, "doc_id", "start").sortWithinPartitions("doc_id", "start", "ids_crc32")
    return map_batches(dealt, place, PIECE_SCHEMA + ", sequence_id long, offset long")


def _placed(block: pa.Table, first: int, capacity: int, names: list[str]) -> tuple[pa.RecordBatch, int]:
    """The block with its sequences, numbered from ``first``, and the next free number."""
    length = block["length"].to_numpy()
    full = length == capacity
    window = np.zeros(len(length), np.int64)
    window[full] = np.arange(full.sum())
    if not full.all():
        window[~full] = full.sum() + balanced_windows(length[~full], capacity)
    order = np.argsort(window, kind="stable")
    ends = np.cumsum(length[order])
    starts = ends - length[order]
    new = np.flatnonzero(np.diff(window[order], prepend=-1))
    offset = np.empty(len(length), np.int64)
    offset[order] = starts - np.repeat(starts[new], np.diff(np.append(new, len(length))))
    columns = [c.combine_chunks() for c in block.columns]
    return pa.RecordBatch.from_arrays([*columns, pa.array(first + window), pa.array(offset)], names), first + int(window.max()) + 1
