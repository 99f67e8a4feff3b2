"""Whitening of embeddings on MLlib's distributed matrices.

The distinct vectors are centred, indexed and cut into a BlockMatrix. Its product
with its own transpose is the scatter matrix, small enough for a local
eigendecomposition; a second product projects every row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlane.llm.common import map_batches, stored

#: Vectors are compared and measured in steps of 1/SCALE.
SCALE = 256
#: Rows of a block: 2 MB at 64 dimensions.
BLOCK_ROWS = 4096
#: Pairs of blocks that one task multiplies.
BLOCKS_PER_TASK = 32
#: Directions with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-12

LONG = np.iinfo(np.int64)


def _usable(vector: Column) -> Column:
    """Neither null nor empty, and without null, NaN or infinite entries."""
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~broken


def _indexed(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, stored, with ``index`` counting from 0 without gaps."""
    at = stored(rows.withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftrightunsigned("at", 33)
    counts = sorted((r["part"], r["count"]) for r in at.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *(n for _, n in counts)]).tolist()
    # One row for each task that wrote the table.
    starts = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(counts, before, strict=False)], "part long, before long")
    return at.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("index", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("part", "before", "at")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def column_sums(rows: DataFrame, dimension: int) -> list[int]:
    """The exact sum of each position of the arrays ``x``: every task adds up its own rows first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [0] * dimension
        for batch in batches:
            x = _matrix(batch.column("x"))
            # In two halves, so that no sum of a batch leaves 64 bits.
            sums = [s + (int(a) << 32) + int(b) for s, a, b in zip(sums, (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(range(dimension), pa.int32()), pa.array(map(str, sums))], ["position", "total"])

    parts = map_batches(rows.select("x"), add, "position int, total string")
    sums = parts.groupBy("position").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return [int(r["total"]) for r in sums.orderBy("position").collect()] or [0] * dimension


def _blocks(rows: DataFrame, centre: np.ndarray) -> BlockMatrix:
    centred = F.zip_with("x", F.array(*map(F.lit, centre.tolist())), lambda x, c: x - c)
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(vectors).toBlockMatrix(BLOCK_ROWS, len(centre))


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    The result is a single block, for which ``multiply`` would bring all blocks into one
    task. Its Scala form can split the inner dimension; Python has no method for that.
    """
    left = matrix.transpose()
    splits = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    product = left._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _deviations(rows: DataFrame, n: int, sums: list[int]) -> DataFrame:
    """Adds ``deviation``: the squared distance from ``x`` to the mean, times n squared; null beyond 64 bits."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_sums = sum(s * s for s in sums)
        reach = max(map(abs, sums), default=0)
        for batch in batches:
            x = _matrix(batch.column("x"))
            largest = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
            # Python's whole numbers where 64 bits could overflow.
            kind = np.int64 if largest * max(largest, reach) * len(sums) < LONG.max else object
            wide = x.astype(kind)
            squares, products = (wide * wide).sum(axis=1).tolist(), (wide * np.array(sums, kind)).sum(axis=1).tolist()
            exact = [n * n * a - 2 * n * b + of_sums for a, b in zip(squares, products, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("index"), batch.column("vec_id"), pa.array([e if e <= LONG.max else None for e in exact], pa.int64())], ["index", "vec_id", "deviation"])

    return map_batches(rows.select("index", "vec_id", "x"), measure, "index long, vec_id long, deviation long")


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per usable vector and component: the vector's whitened coordinate, and how the components were fitted.

    Vectors count in whole steps of 1/256 (``x``, rounded down). Null and empty vectors and
    those with null, NaN or infinite entries are left out; shorter ones are filled up with 0
    to the longest. The fit takes each distinct ``x`` once: ``n`` of them. Components are
    numbered by falling variance, of which ``explained`` is the share; ``whitened`` is null
    where a component has no variance. ``deviation`` is n squared times the squared distance
    to the mean. ``identity_error`` is how far the covariance of the whitened vectors is from
    the identity. Rows that repeat an id stay apart. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v")).where(_usable(F.col("v")))
    dimension = usable.agg(F.max(F.size("v"))).first()[0]
    if dimension is None:
        return spark.createDataFrame([], schema)
    full = F.when(F.size("v") == dimension, F.col("v")).otherwise(F.concat("v", F.array_repeat(F.lit(0).cast("float"), F.lit(dimension) - F.size("v"))))
    rows = _indexed(usable.select("vec_id", F.transform(full, lambda c: F.floor(c.cast("double") * SCALE)).alias("x")), "vectors")
    distinct = _indexed(rows.select("x").distinct(), "distinct-vectors")
    n, sums = distinct.count(), column_sums(distinct, dimension)
    centre = np.array([s / n for s in sums])

    fitted = _blocks(distinct, centre)
    values, directions = np.linalg.eigh(scatter(fitted) / n)
    order = np.argsort(-values)[:components]
    values, trace = np.maximum(values, 0), float(np.maximum(values, 0).sum())
    order = [i for i in order if values[i] > LEAST_SHARE * trace]
    explained = [float(values[i] / trace) for i in order]
    if not order:
        return _deviations(rows, n, sums).select("vec_id", F.lit(1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", F.lit(None).cast("double").alias("whitened"), F.lit(None).cast("double").alias("explained"), F.lit(None).cast("double").alias("identity_error"))

    weights = directions[:, order] / np.sqrt(values[order])
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(*weights.shape, weights.ravel(order="F").tolist()))], 1), dimension, len(order))
    error = float(np.abs(scatter(fitted.multiply(whitening)) / n - np.eye(len(order))).max())
    projected = _blocks(rows, centre).multiply(whitening).toIndexedRowMatrix().rows.map(lambda row: (row.index, row.vector.toArray().tolist()))
    coordinates = spark.createDataFrame(projected, "index long, coordinates array<double>")
    return (
        _deviations(rows, n, sums)
        .join(coordinates, "index")
        .select("vec_id", "deviation", F.posexplode("coordinates").alias("at", "whitened"))
        .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.array(*map(F.lit, explained))[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
    )
