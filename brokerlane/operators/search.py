"""Similarity search over unit-length embeddings through a saved inverted-file index.

The items are clustered, and each cluster's items are stored together. A query is
compared with the clusters nearest to it only. Neighbouring clusters share a shelf of
bounded size, and a query goes once to each shelf with clusters near it, so few copies
of it are moved.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlane.session import ship_package, written

#: Items that the clusters are fitted on, at most; every item is indexed.
FIT_ROWS = 200_000
MAX_CELLS = 4096
#: A query is compared with the items of its nearest cells: so many cells and so many items at least.
NEAR_CELLS, NEAR_ITEMS = 12, 1000
#: Items of a shelf, and queries that meet them in one task.
BLOCK = 20_000
#: Dot products that a task holds at once.
HELD = 4_000_000


@dataclass(frozen=True)
class SimilarityIndex:
    """``cells`` (cell, centre, items) and ``items`` (id, embedding), stored by cell, in one folder."""

    spark: SparkSession
    path: str

    @classmethod
    def build(cls, items: DataFrame, path: str, seed: int = 7) -> "SimilarityIndex":
        """Cluster ``items`` (id, embedding) into about the square root of their number, and save them by cluster."""
        spark = items.sparkSession
        vectors = items.select("id", "embedding", array_to_vector("embedding").alias("features"))
        n = items.count()
        cells = max(2, min(MAX_CELLS, math.isqrt(n)))
        if n:
            sample = vectors.sample(min(1.0, FIT_ROWS / n), seed)
            model = KMeans(k=cells, seed=seed, maxIter=10).fit(vectors if sample.isEmpty() else sample)
            centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
            placed = model.transform(vectors).select(F.col("prediction").alias("cell"), "id", "embedding")
        else:
            centres, placed = [], vectors.select(F.lit(0).alias("cell"), "id", "embedding")
        items_path = posixpath.join(path, "items")
        placed.repartition("cell").write.partitionBy("cell").mode("errorifexists").parquet(items_path)
        sizes = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("items"))
        spark.createDataFrame(centres, "cell int, centre array<double>").join(sizes, "cell").coalesce(1).write.parquet(posixpath.join(path, "cells"))
        return cls(spark, path)

    def cells(self) -> DataFrame:
        return self.spark.read.schema("cell int, centre array<double>, items long").parquet(posixpath.join(self.path, "cells"))

    def items(self) -> DataFrame:
        return self.spark.read.schema("id string, embedding array<float>, cell int").parquet(posixpath.join(self.path, "items"))

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """(query, rank, id, similarity): the ``k`` items with the greatest dot product for each of ``queries`` (id, embedding).

        Every query gets ``k`` items, or all if there are fewer. Items outside the query's
        nearest cells are not seen, so a few of the best can be missing.
        """
        cells = self.cells().orderBy("cell").collect()  # MAX_CELLS rows at most
        if not cells or queries.isEmpty():
            return self.spark.createDataFrame([], "query string, rank int, id string, similarity double")
        ship_package(self.spark)
        centres, sizes = np.array([r["centre"] for r in cells]), np.array([r["items"] for r in cells])
        first, parts = _shelves(centres, sizes)
        names = np.array([r["cell"] for r in cells], np.int32)
        asking = queries.select("id", "embedding").mapInArrow(_route(names, centres, sizes, first, parts), "id string, embedding array<float>, shelf int, cells array<int>")
        routed = written(asking, "routed-queries")
        blocks = {r["shelf"]: -(-r["count"] // BLOCK) for r in routed.groupBy("shelf").count().collect()}

        # The queries of a shelf are dealt to blocks, and its items are repeated for each.
        dealt = F.broadcast(self.spark.createDataFrame(list(blocks.items()), "shelf int, blocks long"))
        places = F.broadcast(self.spark.createDataFrame(list(zip(names.tolist(), first.tolist(), parts.tolist())), "cell int, first int, parts int"))
        left = routed.join(dealt, "shelf").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop("blocks")
        shelved = self.items().join(places, "cell").withColumn("shelf", (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).cast("int"))
        right = shelved.join(dealt, "shelf").select("id", "embedding", "cell", "shelf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
        found = left.groupBy("shelf", "block").cogroup(right.groupBy("shelf", "block")).applyInArrow(_nearest(k), FOUND)
        best = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k)
        ranked = found.groupBy("query").agg(best.alias("best")).select("query", F.posexplode("best").alias("place", "item"))
        return ranked.select("query", (F.col("place") + 1).alias("rank"), F.col("item.id").alias("id"), (-F.col("item.less")).alias("similarity"))


#: A query with items of a shelf; ``less`` is the negative similarity, so that the best come first in order.
FOUND = "query string, found array<struct<less: double, id: string>>"


def _shelves(centres: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first shelf of each cell, and over how many shelves its items are dealt: one, unless it has more than ``BLOCK``."""
    offsets = centres - centres.mean(axis=0)
    main = np.linalg.svd(offsets, full_matrices=False)[2][0]
    first, parts = np.zeros(len(sizes), np.int64), -(-sizes // BLOCK)
    shelf = held = 0
    for cell in np.argsort(offsets @ main):
        if held and held + sizes[cell] > BLOCK:
            shelf, held = shelf + 1, 0
        first[cell] = shelf
        shelf, held = shelf + parts[cell] - 1, held + sizes[cell]
    return first, parts


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(float)


def _route(names: np.ndarray, centres: np.ndarray, sizes: np.ndarray, first: np.ndarray, parts: np.ndarray):
    """Send each query to the shelves of its nearest cells, with the names of those cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            distance = (centres**2).sum(axis=1) - 2 * _matrix(batch.column("embedding")) @ centres.T
            order = np.argsort(distance, axis=1)
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            row, place = np.nonzero((before < NEAR_ITEMS) | (np.arange(len(centres)) < NEAR_CELLS))
            cell = order[row, place]
            copies = parts[cell]
            part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            row, cell = np.repeat(row, copies), np.repeat(cell, copies)
            shelf = first[cell] + part
            together = np.lexsort((shelf, row))
            row, cell, shelf = row[together], cell[together], shelf[together]
            new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(shelf, prepend=-1) != 0))
            cells = pa.ListArray.from_arrays(pa.array(np.append(new, len(row)), pa.int32()), pa.array(names[cell]))
            sent = batch.take(pa.array(row[new]))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(shelf[new], pa.int32()), cells], ["id", "embedding", "shelf", "cells"])

    return run


def _nearest(k: int):
    """The ``k`` items most similar to each query among those of its cells on one shelf."""

    def run(queries: pa.Table, items: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(items):
            items = items.sort_by("cell")
            cell, matrix = items["cell"].to_numpy(), _matrix(items["embedding"])
            ids = items["id"].combine_chunks()
            longest = int(np.max([len(c) for c in queries["cells"]]))
            step = max(1, HELD // (k * longest))
            found = [_best(queries.slice(i, step), cell, matrix, ids, k) for i in range(0, len(queries), step)]
        kind = pa.list_(pa.struct({"less": pa.float64(), "id": pa.string()}))
        return pa.concat_tables(found) if found else pa.table({"query": pa.array([], pa.string()), "found": pa.array([], kind)})

    return run


def _best(queries: pa.Table, cell: np.ndarray, matrix: np.ndarray, ids: pa.Array, k: int) -> pa.Table:
    """``matrix`` holds the items' vectors in order of their ``cell``."""
    lists, vectors = queries["cells"].combine_chunks(), _matrix(queries["embedding"])
    asked, counts = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(asked)) - np.repeat(np.cumsum(counts) - counts, counts)
    less, item = np.full((len(counts), counts.max(), k), np.inf), np.zeros((len(counts), counts.max(), k), np.int64)
    order = np.argsort(asked, kind="stable")
    used, starts = np.unique(asked[order], return_index=True)
    begins, ends = np.searchsorted(cell, used), np.searchsorted(cell, used, "right")
    for begin, end, own in zip(begins, ends, np.split(order, starts[1:])):
        most = min(k, end - begin)
        step = max(1, HELD // max(1, end - begin))
        for some in (own[i:i + step] for i in range(0, len(own) if most else 0, step)):
            products = -vectors[row[some]] @ matrix[begin:end].T
            top = np.argpartition(products, most - 1, axis=1)[:, :most]
            less[row[some], place[some], :most] = np.take_along_axis(products, top, axis=1)
            item[row[some], place[some], :most] = begin + top
    less, item = less.reshape(len(counts), -1), item.reshape(len(counts), -1)
    top = np.argpartition(less, k - 1, axis=1)[:, :k]
    less, item = np.take_along_axis(less, top, axis=1), np.take_along_axis(item, top, axis=1)
    there = np.isfinite(less)
    pairs = pa.StructArray.from_arrays([pa.array(less[there]), ids.take(pa.array(item[there]))], ["less", "id"])
    ends = np.append(0, np.cumsum(there.sum(axis=1)))
    return pa.table({"query": queries["id"], "found": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)})
