"""Scores of texts by a probabilistic suffix tree.

The tree predicts the next byte of a text from the longest suffix of what stands
before it that is one of its contexts. A context is kept if its next
bytes diverge from what its own suffix predicts, however rare it is, so the tree grows
with the corpus. It is fitted in parts: contexts with the same last bytes are in one part, and
every part has the short contexts. Each task holds the predictions of frequent windows
of bytes; those of all others stay in a table and meet the texts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlane.llm.common import WORD_HASHES, map_batches, stored, text_chunks, words

#: Bytes of the longest context.
DEPTH = 6
#: Contexts of up to so many bytes are in every part of the tree; longer ones with these last bytes are in one part.
SHORT = 2
#: Every task holds the windows and the words with this share of all bytes or words: there are fewer than 1/MIN_SHARE of each. The others are joined.
MIN_SHARE = 2e-7
#: Nats per kind of next byte that a context must gain over its suffix.
GAIN = 2.0
#: Counts are handed on when a task holds so many.
HELD = 2_000_000
#: Counts that are merged at once.
MERGED = 200_000
#: Windows in a part of the tree, on average.
PART = 250_000
#: Windows that a task holds before it hands them on to be joined.
ASKED = 500_000

WORD, WINDOW, TEXT = 0, 1, 2

#: Scored texts, and between them rows with the windows that are still to be joined: their slot, keys, and the places of their texts after ``row``.
SCORED = pa.schema(
    {
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "row": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base": pa.float64(),
        "score": pa.float64(),
        "rare": pa.list_(pa.int64()),
        "slot": pa.int32(),
        "keys": pa.binary(),
        "places": pa.binary(),
    }
)

def windows(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts, its window of DEPTH + 1 bytes, and where each text begins.

    The words of a text are joined by spaces and closed by a zero byte; zero bytes
    stand before it too. The byte itself is the lowest of its window, and what came
    just before is next to it.
    """
    pad = bytes(DEPTH)
    bodies = [b" ".join(t) + b"\0" for t in texts]
    sizes = np.array([len(b) for b in bodies])
    x = np.frombuffer(b"".join(pad + b for b in bodies), np.uint8).astype(np.uint64)
    key = x.copy()
    for back in range(1, DEPTH + 1):
        key[back:] |= x[:-back] << np.uint64(8 * back)
    own = np.ones(len(x), bool)
    starts = np.cumsum(sizes + DEPTH) - sizes
    own[(starts[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    return key[own], np.cumsum(sizes) - sizes


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up counts by key. Keys are in order, so they are merged range by range, with little memory beside the result."""
    longest = max((k for k, _ in parts), key=len)
    ranges = sum(len(k) for k, _ in parts) // MERGED + 1
    cuts = longest[np.arange(1, ranges) * len(longest) // ranges]
    edges = [[0, *np.searchsorted(k, cuts).tolist(), len(k)] for k, _ in parts]
    merged = []
    for i in range(ranges):
        own = [(k[e[i] : e[i + 1]], n[e[i] : e[i + 1]]) for (k, n), e in zip(parts, edges, strict=True)]
        keys, place = np.unique(np.concatenate([k for k, _ in own]), return_inverse=True)
        merged.append((keys, np.bincount(place, np.concatenate([n for _, n in own]), len(keys)).astype(np.int64)))
    return np.concatenate([k for k, _ in merged]), np.concatenate([n for _, n in merged])


def corpus_counts(texts: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word, each window of bytes and the end of a text occur in ``texts`` (learnt, text).

    Only texts with ``learnt`` count; windows that only others have are there with n = 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {WORD: [], WINDOW: []}
        ends = 0

        def rows(kind: int) -> pa.RecordBatch:
            keys, n = _merged(held[kind])
            held[kind] = []
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)], ["kind", "key", "n"])

        for batch, chunk in text_chunks(batches, "text", 2 << 20):
            learnt, others = [], []
            for own, text in zip(batch.column("learnt").to_pylist(), chunk, strict=True):
                (learnt if own else others).append(words(text))
            ends += len(learnt)
            if others:
                keys = np.unique(windows(others)[0])
                held[WINDOW].append((keys, np.zeros(len(keys), np.int64)))
            if learnt:
                held[WORD].append(np.unique(np.concatenate([WORD_HASHES.of(t) for t in learnt]), return_counts=True))
                held[WINDOW].append(np.unique(windows(learnt)[0], return_counts=True))
            for kind in held:
                if sum(len(k) for k, _ in held[kind]) > HELD:
                    held[kind] = [_merged(held[kind])]
                    if len(held[kind][0][0]) > HELD // 2:
                        yield rows(kind)
        yield from (rows(kind) for kind in held if held[kind])
        if ends:
            yield pa.RecordBatch.from_arrays([pa.array([TEXT], pa.int32()), pa.array([0]), pa.array([ends])], ["kind", "key", "n"])

    return map_batches(texts, count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is in the ordered ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _low(keys: np.ndarray, size: int) -> np.ndarray:
    return keys & np.uint64((1 << (8 * size)) - 1)


@dataclass
class SuffixTree:
    """By context length: the windows seen after kept contexts with their log10 probability, and the contexts with that of leaving them."""

    root: np.ndarray
    seen: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def fit(size: np.ndarray, key: np.ndarray, n: np.ndarray) -> SuffixTree:
        """From the counts of windows of 1 to DEPTH + 1 bytes."""
        levels = []
        for length in range(1, DEPTH + 2):
            own = size == length
            order = np.argsort(key[own])
            levels.append((key[own][order], n[own][order].astype(float)))
        root = np.ones(256)
        root[levels[0][0].astype(np.int64)] += levels[0][1]
        root /= root.sum()
        chance, seen, contexts = root[levels[0][0].astype(np.int64)], [], []
        for depth in range(1, DEPTH + 1):
            keys, counts = levels[depth]
            context, first, kinds = np.unique(keys >> np.uint64(8), return_index=True, return_counts=True)
            if not len(context):
                break
            group = np.repeat(np.arange(len(context)), kinds)
            stored_sum = np.add.reduceat(counts, first)
            at, there = _find(levels[depth - 1][0], context)
            all_next = np.maximum(stored_sum, np.where(there, levels[depth - 1][1][at], 0))
            shorter = chance[_find(levels[depth - 1][0], _low(keys, depth))[0]]
            gain = np.add.reduceat(counts * np.log(counts / all_next[group] / shorter), first)
            kept = gain >= GAIN * kinds
            # What was not stored, and one count for each kind of next byte, goes to the shorter context's prediction.
            rest = all_next - stored_sum + kinds
            leave = rest / (all_next + kinds)
            chance = np.where(kept[group], counts / (all_next + kinds)[group] + leave[group] * shorter, shorter)
            seen.append((keys[kept[group]], np.log10(chance[kept[group]])))
            contexts.append((context[kept], np.log10(leave[kept])))
        return SuffixTree(np.log10(root), seen, contexts)

    def log10(self, key: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each window."""
        out = self.root[_low(key, 1).astype(np.int64)]
        for depth, ((keys, chance), (contexts, leave)) in enumerate(zip(self.seen, self.contexts, strict=True), 1):
            window = _low(key, depth + 1)
            at, there = _find(contexts, window >> np.uint64(8))
            out = np.where(there, out + leave[at], out) if len(contexts) else out
            at, there = _find(keys, window)
            out = np.where(there, chance[at], out) if len(keys) else out
        return out


def _sized(key: np.ndarray, n: np.ndarray, sizes: range) -> list[np.ndarray]:
    """Sizes, keys and counts of the windows of these sizes that end the given ones."""
    levels = []
    for size in sizes:
        keys, place = np.unique(_low(key, size), return_inverse=True)
        levels.append((np.full(len(keys), size), keys, np.bincount(place, n, len(keys))))
    return [np.concatenate(c) for c in zip(*levels, strict=True)]


def window_chances(counts: DataFrame, kinds: int) -> DataFrame:
    """(key, n, chance): the tree's log10 probability of the last byte of each of the ``kinds`` windows in ``counts`` (key, n)."""
    # There are at most 256 ** (SHORT + 1) short windows, and far fewer in UTF-8.
    short = counts.groupBy(F.col("key").bitwiseAND((1 << 8 * (SHORT + 1)) - 1).alias("key")).agg(F.sum("n").alias("n")).where("n > 0").toArrow()
    shared = counts.sparkSession.sparkContext.broadcast(_sized(short["key"].to_numpy().view(np.uint64), short["n"].to_numpy(), range(1, SHORT + 2)))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if own := list(batches):
            key, n = (np.concatenate([b.column(c).to_numpy() for b in own]) for c in ("key", "n"))
            windows = key.view(np.uint64)
            long = _sized(windows[n > 0], n[n > 0], range(SHORT + 2, DEPTH + 2))
            tree = SuffixTree.fit(*map(np.concatenate, zip(shared.value, long, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n), pa.array(tree.log10(windows))], ["key", "n", "chance"])

    last = F.shiftright("key", 8).bitwiseAND((1 << 8 * (SHORT + 1)) - 1)
    return map_batches(counts.select("key", "n").repartition(kinds // PART + 1, last), fit, "key long, n long, chance double")


@dataclass
class Frequent:
    """log10 probabilities of frequent windows, by ordered keys."""

    keys: np.ndarray
    chance: np.ndarray

    def log10(self, key: np.ndarray) -> np.ndarray:
        """NaN for windows that are not frequent."""
        at, there = _find(self.keys, key)
        return np.where(there, self.chance[at], np.nan) if len(self.keys) else np.full(len(key), np.nan)


def _slot(key, slots: int):
    """The slot in which a window that is not frequent meets its probability; for columns and arrays."""
    return key % 1_000_003 % slots


def asked_windows(asked: list[tuple[np.ndarray, np.ndarray]], slots: int) -> tuple[list[int], list[bytes], list[bytes]]:
    """Slots, and for each the windows in it and the places of their texts, in the order of the texts."""
    key, text = (np.concatenate(c) for c in zip(*asked, strict=True))
    slot = _slot(key, slots).astype(np.int32)
    order = np.argsort(slot, kind="stable")
    used, first = np.unique(slot[order], return_index=True)
    return used.tolist(), *([p.tobytes() for p in np.split(c[order], first[1:])] for c in (key, text.astype(np.int32)))


def joined_chances(asked: DataFrame, chances: DataFrame) -> DataFrame:
    """(row, chance): summed log10 probabilities of the windows in ``asked`` (slot, row, keys, places) by ``chances`` (slot, key, chance)."""

    def look_up(left: pa.Table, right: pa.Table) -> pa.Table:
        key = right["key"].to_numpy().view(np.uint64)
        order = np.argsort(key)
        key, chance = key[order], right["chance"].to_numpy()[order]
        places, sums = [], []
        for keys, texts in zip(left["keys"].to_pylist(), left["places"].to_pylist(), strict=True):
            text = np.frombuffer(texts, np.int32)
            first = np.flatnonzero(np.diff(text, prepend=-1))
            places.append(text[first].tobytes())
            sums.append(np.add.reduceat(chance[np.searchsorted(key, np.frombuffer(keys, np.uint64))], first).tobytes())
        return pa.table({"row": left["row"], "places": pa.array(places, pa.binary()), "sums": pa.array(sums, pa.binary())})

    def add(parts: pa.Table) -> pa.Table:
        place, total = (np.frombuffer(b"".join(parts[c].to_pylist()), t) for c, t in (("places", np.int32), ("sums", float)))
        own, at = np.unique(place, return_inverse=True)
        return pa.table({"row": parts["row"][0].as_py() + own.astype(np.int64), "chance": np.bincount(at, total)})

    found = asked.groupBy("slot").cogroup(chances.groupBy("slot")).applyInArrow(look_up, "row long, places binary, sums binary")
    return found.groupBy("row").applyInArrow(add, "row long, chance double")


class Remembered:
    """Answers for windows seen lately, in a table of fixed size."""

    def __init__(self, tree: SuffixTree | Frequent, bits: int = 20):
        self.tree, self.bits = tree, bits
        self.keys, self.values = np.full(1 << bits, (1 << 64) - 1, np.uint64), np.zeros(1 << bits)

    def log10(self, key: np.ndarray) -> np.ndarray:
        slot = (key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)
        out, missed = self.values[slot], np.flatnonzero(self.keys[slot] != key)
        if len(missed):
            new, place = np.unique(key[missed], return_inverse=True)
            value = self.tree.log10(new)
            out[missed] = value[place]
            slot = (new * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)
            slot, last = np.unique(slot, return_index=True)
            self.keys[slot], self.values[slot] = new[last], value[last]
        return out


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``, with log10 probabilities of its text.

    Learns from the rows where ``held_out``, a condition on ``doc_id``, is false.
    ``score`` is the suffix tree's; ``base_score`` that of single words: n_tokens words
    and one end, n_known of them among the train_tokens of the corpus. Words stand
    between ASCII white space, with A-Z in lower case. A null text is empty: its end
    alone is scored. Without rows to learn from all bytes are equally likely.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn("held_out", held_out)
    counts = stored(corpus_counts(rows.select(F.coalesce(~F.col("held_out"), F.lit(False)).alias("learnt"), "text")), "counts")
    totals = {r["kind"]: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).toLocalIterator()}
    ends = totals[TEXT]["n"] if TEXT in totals else 0
    n_words, kinds = (totals[WORD]["n"], totals[WORD]["kinds"]) if WORD in totals else (0, 0)
    tokens, n_bytes = n_words + ends, totals[WINDOW]["n"] if WINDOW in totals else 0
    per_token = tokens + 0.1 * (kinds + bool(ends) + 1)

    table = counts.where((F.col("kind") == WORD) & (F.col("n") > tokens * MIN_SHARE)).select("key", "n").toArrow()
    order = np.argsort(known := table["key"].to_numpy().view(np.uint64))
    frequent = known[order], np.log10((table["n"].to_numpy()[order] + 0.1) / per_token)

    chances = stored(window_chances(counts.where(F.col("kind") == WINDOW), totals[WINDOW]["kinds"] if WINDOW in totals else 0), "chances")
    common = chances.where(F.col("n") > n_bytes * MIN_SHARE).select("key", "chance").toArrow()
    order = np.argsort(key := common["key"].to_numpy().view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast((Frequent(key[order], common["chance"].to_numpy()[order]), frequent))
    slots = 64 + (n_bytes >> 28)
    end_score = float(np.log10((ends + 0.1) / per_token))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, (known, chance) = shared.value
        memory, row = Remembered(common), TaskContext.get().partitionId() << 33
        asked, first = [], row

        def handed_on() -> pa.RecordBatch:
            slot, keys, places = asked_windows(asked, slots)
            own = {"row": pa.array([first] * len(slot)), "slot": pa.array(slot, pa.int32()), "keys": pa.array(keys, pa.binary()), "places": pa.array(places, pa.binary())}
            return pa.RecordBatch.from_arrays([own.get(f.name, pa.nulls(len(slot), f.type)) for f in SCORED], schema=SCORED)

        for batch, chunk in text_chunks(batches, "text", 2 << 20):
            tokens = [words(t) for t in chunk]
            key, starts = windows(tokens)
            sizes = np.array([len(t) for t in tokens])
            hashes = np.concatenate([WORD_HASHES.of(t) for t in tokens])
            at, there = _find(known, hashes)
            text = np.repeat(np.arange(len(chunk)), sizes)
            base = np.bincount(text[there], chance[at[there]], len(chunk)) + end_score
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(text[~there], minlength=len(chunk)))]).astype(np.int32)), pa.array(hashes[~there].view(np.int64)))
            value = memory.log10(key)
            missed = np.flatnonzero(np.isnan(value))
            value[missed] = 0
            asked.append((key[missed], np.searchsorted(starts, missed, "right") - 1 + row - first))
            columns = [np.arange(row, row + len(chunk)), sizes + 1, np.bincount(text[there], minlength=len(chunk)) + bool(ends), base, np.add.reduceat(value, starts)]
            row += len(chunk)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *map(pa.array, columns), rare, *(pa.nulls(len(chunk), f.type) for f in list(SCORED)[-3:])], schema=SCORED)
            if sum(len(k) for k, _ in asked) > ASKED:
                yield handed_on()
                asked, first = [], row
        if any(len(k) for k, _ in asked):
            yield handed_on()

    both = stored(map_batches(rows, score, "doc_id long, held_out boolean, row long, n_tokens long, n_known long, base double, score double, rare array<long>, slot int, keys binary, places binary"), "scores")
    scored = both.where("slot is null").drop("slot", "keys", "places")
    others = chances.where(F.col("n") <= n_bytes * MIN_SHARE).select(_slot(F.col("key"), slots).cast("int").alias("slot"), "key", "chance")
    joined = joined_chances(both.where("slot is not null").select("slot", "row", "keys", "places"), others)
    # Words that are not frequent meet their counts in a join; those without a count were never seen.
    rare = scored.select("row", F.explode("rare").alias("key")).join(counts.where(F.col("kind") == WORD).select("key", "n"), "key")
    parts = rare.select("row", F.lit(1).alias("known"), F.log10((F.col("n") + 0.1) / per_token).alias("base"), F.lit(0.0).alias("chance"))
    parts = parts.unionByName(joined.select("row", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "chance"))
    rest = parts.groupBy("row").agg(F.sum("known").alias("rare_known"), F.sum("base").alias("rare_base"), F.sum("chance").alias("rare_score"))
    found = F.coalesce("rare_known", F.lit(0))
    unseen = (F.size("rare") - found) * float(np.log10(0.1 / per_token))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + found).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + unseen).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
