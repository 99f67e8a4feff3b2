"""Greedy word-piece counts by a linear longest-match automaton.

The vocabulary is a trie over bytes. Where the trie has no continuation, a failure
link leads to the state that stands for the rest of the text read since the last
longest match, and the number of pieces popped on the way is stored with the link.
A word is thus counted in one pass over its bytes, and no piece is ever built.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlane.llm.common import byte_texts, map_batches, words


def rank_file_pieces(path: str) -> tuple[list[bytes], list[bytes]]:
    """Word starts and continuations from a rank file (base64 token and rank per line).

    Tokens with a leading space start a word; tokens without one continue it.
    """
    with open(path, "rb") as lines:
        tokens = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    return [t[1:] for t in tokens if t[:1] == b" " and len(t) > 1], [t for t in tokens if b" " not in t]


class PieceCounter(dict):
    """Number of greedy longest-match pieces per word; words seen lately are remembered.

    A word with a part that no piece covers counts as one unknown piece, given as -1.
    """

    def __init__(self, starts: Iterable[bytes], continuations: Iterable[bytes], limit: int = 300_000):
        self.limit = limit
        self.next: list[dict[int, int]] = [{}, {}]  # state 0 begins a word, state 1 continues it
        final = {1}
        for root, pieces in ((0, starts), (1, continuations)):
            for piece in pieces:
                state = root
                for byte in piece:
                    following = self.next[state].get(byte)
                    if following is None:
                        following = self.next[state][byte] = len(self.next)
                        self.next.append({})
                    state = following
                if piece:
                    final.add(state)
        size = len(self.next)
        self.link, self.popped = [-1] * size, [0] * size
        queue = deque([(0, following, byte) for byte, following in self.next[0].items()] + [(1, following, byte) for byte, following in self.next[1].items()])
        while queue:
            parent, state, byte = queue.popleft()
            if state in final:  # the whole path is one piece, and the next piece begins
                self.link[state], self.popped[state] = 1, 1
            else:
                back, popped = self.link[parent], self.popped[parent]
                while back >= 0 and byte not in self.next[back]:
                    popped += self.popped[back]
                    back = self.link[back]
                if back >= 0:
                    self.link[state], self.popped[state] = self.next[back][byte], popped
            queue.extend((state, following, b) for b, following in self.next[state].items())

    def __missing__(self, word: bytes) -> int:
        if not word:
            return 0
        follow, link, popped = self.next, self.link, self.popped
        state, count = 0, 0
        for byte in word:
            while byte not in follow[state]:
                count += popped[state]
                state = link[state]
                if state < 0:
                    return self._keep(word, -1)
            state = follow[state][byte]
        while state != 1:
            count += popped[state]
            state = link[state]
            if state < 0:
                return self._keep(word, -1)
        return self._keep(word, count)

    def _keep(self, word: bytes, count: int) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = count
        return count


_COUNTERS: dict[str, PieceCounter] = {}


def piece_counter(path: str) -> PieceCounter:
    """The automaton of this Python worker for a rank file, kept from task to task."""
    if path not in _COUNTERS:
        _COUNTERS[path] = PieceCounter(*rank_file_pieces(path))
    return _COUNTERS[path]


def count_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, n_pieces and n_unknown.

    Words stand between ASCII white space, with A-Z in lower case. An unknown word
    counts as one piece. A null or empty text has no words. ``vocabulary`` is the
    path of a rank file, the same on every node.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = piece_counter(vocabulary).__getitem__
        for batch in batches:
            n_words, n_pieces, n_unknown = [], [], []
            for text in byte_texts(batch.column("text")):
                counts = list(map(of, words(text)))
                unknown = counts.count(-1)
                n_words.append(len(counts))
                n_pieces.append(sum(counts) + 2 * unknown)
                n_unknown.append(unknown)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (n_words, n_pieces, n_unknown))], ["doc_id", "n_words", "n_pieces", "n_unknown"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, count, "doc_id long, n_words long, n_pieces long, n_unknown long")
