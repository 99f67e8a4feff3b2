"""Jaccard join of texts on word shingles, with size-banded tiles and bitmap signatures.

Texts with equal shingle sets are one node. Min-hash bands bring nodes together that
may be similar; each such group is cut into tiles of similar set size and bounded
weight. In a tile, the bit counts of hashed bitmaps bound the overlap of two sets
from above, and only pairs that the bound lets through are intersected exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlane.llm.common import WORD_HASHES, join_groups, map_batches, mix, stored, text_chunks, words
from brokerlane.llm.graph import connected_components

SHINGLE = 5
#: Two texts link at this percentage of common shingles.
PERCENT = 80
#: Min-hash bands. A pair at the threshold shares none with probability (1 - 0.8**ROWS)**BANDS = 1e-8, a more similar pair with less.
BANDS, ROWS = 44, 5
BITMAP_WORDS = 32
#: Shingles per block of a tile, 16 MB of hashes.
BLOCK_SHINGLES = 2_000_000
#: What a set weighs in a block at least, so that a block holds 8,000 sets at most and a tile's pairs are bounded too.
LEAST_WEIGHT = 250
#: Bits that ``bitmap_construct_agg`` gathers in one value.
SEGMENT_BITS = 1 << 15

_ODD = np.random.default_rng(5).integers(0, 1 << 31, (2, BANDS * ROWS), np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_set(text: bytes) -> np.ndarray:
    """Distinct shingle hashes in order: of ``SHINGLE`` words each, or of the whole text if it has fewer."""
    h = WORD_HASHES.of(words(text))
    n = len(h)
    size = min(n, SHINGLE)
    if not n:
        return h
    out = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        out = (out + h[k : k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mix(out))


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit name for a shingle set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BANDS`` keys per non-empty set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    h = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band, np.uint64)
        for flip, factor in _ODD[:, band * ROWS : (band + 1) * ROWS].T:
            key = mix(key * np.uint64(31) + np.minimum.reduceat((h ^ flip) * factor, starts))
        keys[:, band] = key
    return keys


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: doc_id, text_hash, n_shingles, node and the keys of its bands, of which texts without words have none."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, "text"):
            sets = [shingle_set(t) for t in texts]
            sizes = np.array([len(s) for s in sets])
            filled = [s for s in sets if len(s)]
            keys = band_keys(filled).view(np.int64).ravel() if filled else np.zeros(0, np.int64)
            ends = np.concatenate([[0], np.cumsum(BANDS * (sizes > 0))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array([node_of(s) for s in sets], pa.int64()), lists], ["doc_id", "text_hash", "n_shingles", "node", "bands"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return map_batches(rows, sign, "doc_id long, text_hash long, n_shingles long, node long, bands array<long>")


def candidate_groups(nodes: DataFrame) -> DataFrame:
    """(node, component) of nodes that share a band with another, directly or through others."""
    keyed = nodes.select("node", F.explode("bands").alias("key"))
    buckets = keyed.groupBy("key").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = join_groups(keyed, stored(buckets, "buckets"), ["key"], "n", nodes.count())
    return connected_components(edges.select(F.col("node").alias("a"), F.col("least").alias("b")))


def sets_of(docs: DataFrame, groups: DataFrame, text_col: str) -> DataFrame:
    """(node, shingles) of the nodes in ``groups``: a bit filter picks them during the scan, each once per task."""
    n = groups.count()
    bits = 1 << min(max(16 * n, 1024).bit_length(), 29)
    marks = np.zeros(max(bits, SEGMENT_BITS) // 8, np.uint8)
    at = F.col("node").bitwiseAND(bits - 1)
    segments = groups.groupBy(F.shiftright(at, 15).alias("segment")).agg(F.bitmap_construct_agg(at.bitwiseAND(SEGMENT_BITS - 1)).alias("bits"))
    for segment, filled in segments.toLocalIterator():  # 4 KB each, 64 MB in all at most
        marks[segment * SEGMENT_BITS // 8 :][: SEGMENT_BITS // 8] = np.frombuffer(bytes(filled), np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, seen = shared.value, set()
        for _, texts in text_chunks(batches, "text"):
            found = []
            for text in texts:
                shingles = shingle_set(text)
                node = node_of(shingles)
                place = node & (bits - 1)
                if marks[place >> 3] >> (place & 7) & 1 and node not in seen:
                    seen.add(node)
                    found.append((node, shingles.tobytes()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary())], ["node", "shingles"])

    return map_batches(docs.select(F.col(text_col).alias("text")), pick, "node long, shingles binary")


def tiles(members: DataFrame) -> DataFrame:
    """(node, tile) for ``members`` (node, component, n_shingles): all similar pairs of a component meet in a tile.

    A component that weighs ``BLOCK_SHINGLES`` at most is one tile. A larger one is cut into bands
    whose set sizes span a factor of 100/``PERCENT``, and these into blocks; similar
    sets lie in the same band or in neighbours, so tiles are pairs of such blocks.
    """
    total = F.sum(F.greatest("n_shingles", F.lit(LEAST_WEIGHT)))
    whole = members.groupBy("component").agg(total.alias("weight"), F.count(F.lit(1)).alias("members"))
    count = members.count()
    sized = join_groups(members, whole, ["component"], "members", count)
    band = F.when(F.col("weight") <= BLOCK_SHINGLES, 0).otherwise(F.floor(F.log(F.col("n_shingles")) / float(np.log(100 / PERCENT)) + 1e-9))
    banded = stored(sized.select("node", "component", "n_shingles", band.cast("long").alias("band")), "bands")
    weights = banded.groupBy("component", "band").agg(F.ceil(total / BLOCK_SHINGLES).alias("blocks"), F.count(F.lit(1)).alias("members"))
    blocks = weights.select("component", "band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    a, b = blocks.alias("a"), blocks.alias("b")
    near = (F.col("a.component") == F.col("b.component")) & (F.col("b.band") - F.col("a.band")).isin(0, 1) & ((F.col("a.band") < F.col("b.band")) | (F.col("a.block") <= F.col("b.block")))
    pairs = a.join(b, near).select("a.component", F.explode(F.array_distinct(F.array(F.struct("a.band", "a.block"), F.struct("b.band", "b.block")))).alias("part"), F.xxhash64("a.component", "a.band", "a.block", "b.band", "b.block").alias("tile"))
    dealt = join_groups(banded, weights, ["component", "band"], "members", count)
    dealt = dealt.select("node", "component", "band", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
    return dealt.join(pairs.select("component", "part.*", "tile"), ["component", "band", "block"]).select("node", "tile")


def links(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs of positions that connect all sets which similar pairs connect; sets come in order of size."""
    sizes = np.array([len(s) for s in sets])
    bitmaps = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    for row, s in zip(bitmaps, sets, strict=True):
        parity = (np.bincount((s & np.uint64(64 * BITMAP_WORDS - 1)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1).astype(np.uint8)
        row[:] = np.packbits(parity).view(np.uint64)
    label = np.arange(len(sets))
    for i, own in enumerate(sets):
        end = int(np.searchsorted(sizes, sizes[i] * 100 // PERCENT, "right"))
        # An element of one set only changes one bit at most, so the differing bits bound the overlap from above.
        differing = np.bitwise_count(bitmaps[i] ^ bitmaps[i + 1 : end]).sum(axis=1, dtype=np.int64)
        both = sizes[i] + sizes[i + 1 : end]
        most = (both - differing) // 2
        for j in i + 1 + np.flatnonzero(100 * most >= PERCENT * (both - most)):
            if label[i] == label[j]:
                continue
            at = np.searchsorted(sets[j], own)
            common = int((sets[j][np.minimum(at, len(sets[j]) - 1)] == own).sum())
            if 100 * common >= PERCENT * (len(own) + len(sets[j]) - common):
                label[label == label[j]] = label[i]
                yield i, int(j)


def _tile_links(tile: pa.Table) -> pa.Table:
    rows = sorted(((len(s), n, s) for n, s in zip(tile["node"].to_pylist(), tile["shingles"].to_pylist(), strict=True)), key=lambda r: r[:2])
    nodes = [r[1] for r in rows]
    found = list(links([np.frombuffer(r[2], np.uint64) for r in rows]))
    return pa.table({"a": pa.array([nodes[i] for i, _ in found], pa.int64()), "b": pa.array([nodes[j] for _, j in found], pa.int64())})


def classes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: doc_id, text_hash, n_shingles, component_id, and ``kept`` for the row of the least id and hash in its component."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    signed = stored(signatures(docs, id_col, text_col), "signatures")
    filled = signed.where("n_shingles > 0")
    nodes = stored(filled.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.min(row).alias("least"), F.count(F.lit(1)).alias("copies")), "nodes")
    groups = stored(candidate_groups(nodes), "groups")
    placed = tiles(groups.join(nodes.select("node", "n_shingles"), "node"))
    sets = sets_of(docs, groups, text_col).groupBy("node").agg(F.first("shingles").alias("shingles"))
    ship = sets.join(placed, "node")
    found = ship.groupBy("tile").applyInArrow(_tile_links, "a long, b long")
    linked = nodes.select("node", "least", "copies").join(connected_components(found), "node", "left").withColumn("component", F.coalesce("component", "node"))
    linked = stored(linked, "components")
    named = linked.groupBy("component").agg(F.min("least").alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = join_groups(linked, named, ["component"], "n", nodes.count()).select("node", "copies", "first")
    known = join_groups(filled.select("node", "doc_id", "text_hash", "n_shingles"), firsts, ["node"], "copies", signed.count())
    known = known.select("doc_id", "text_hash", "n_shingles", F.col("first.doc_id").alias("component_id"), (row == F.col("first")).alias("kept"))
    alone = signed.where("n_shingles = 0").select("doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return known.unionByName(alone)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id, the least id that links lead to.

    Two texts link when their shingle sets have ``PERCENT`` of their union in common.
    A null text, or one without words, has no shingles and no links; its component is
    its own id. Null ids name a component only if it has no other.
    """
    return classes(docs, id_col, text_col).select("doc_id", "n_shingles", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row from each group of linked texts, that of the least id; texts without words stay. All columns as they were.

    Rows are told apart by id and text, so an id that stands for several texts loses
    only the copies among them. Of rows that repeat both, one stays.
    """
    rows = stored(classes(docs, id_col, text_col).where("n_shingles > 0").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "kept"), "rows")
    gone = stored(rows.where(~F.col("kept")).drop("kept").distinct(), "gone")
    repeated = stored(rows.where("kept").groupBy("_id", "_hash").count().where("count > 1").drop("count"), "repeated")

    def same(keys: DataFrame) -> Column:
        return docs[id_col].cast("long").eqNullSafe(keys["_id"]) & (F.xxhash64(docs[text_col]) == keys["_hash"])

    once = docs.join(repeated, same(repeated), "left_semi").groupBy(F.col(id_col), F.xxhash64(text_col)).agg(F.first(F.struct(*docs.columns)).alias("_row"))
    return docs.join(gone, same(gone), "left_anti").join(repeated, same(repeated), "left_anti").unionByName(once.select("_row.*"))
