"""Whitening of embeddings with distributed block matrices.

The centred vectors become the rows of a block matrix A. Its product with its own transpose is the
scatter matrix, whose size depends on the dimensions alone; that one is decomposed on the driver. A
second product, with the whitening matrix, projects every row onto the strongest components, each
scaled to variance 1.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcheck.llm.storage import corpus_table, numbered, stored
from spendcheck.sources.tables import parallelism

BLOCK_VALUES = 1 << 16
MOST_BLOCKS = 200_000  # the driver keeps a list of the blocks' places
GRID_STEPS, GRID_ORIGIN = 1024, 100_000


def _blocks(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """``rows`` (row, values: array of doubles), numbered from 0, as blocks over the whole width."""
    vectors = rows.select("row", array_to_vector("values").alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), n, width)
    return matrix.toBlockMatrix(max(1, BLOCK_VALUES // width, n // MOST_BLOCKS), width)


def _scatter(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """The transpose of ``matrix`` times ``matrix``.

    The result is a single block, so the products behind it are dealt to ``tasks`` tasks and then added.
    """
    factor = matrix._java_matrix_wrapper._java_model
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", factor, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _project(matrix: BlockMatrix, weights: np.ndarray) -> DataFrame:
    """(row, values) of ``matrix`` times ``weights``."""
    spark = SparkSession.active()
    local = Matrices.dense(*weights.shape, weights.ravel(order="F").tolist())
    other = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), *weights.shape)
    rows = callMLlibFunc("getIndexedRows", matrix.multiply(other).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias("row"), vector_to_array("vector").alias("values"))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each of ``vectors`` (vec_id, vector: array of longs) in ``whitened``, its strongest components.

    Whole numbers make the sums exact in any order. With the n vectors and their sums S, ``deviation`` is
    the sum of (n * x - S) squared over the dimensions (null beyond a long), ``explained`` holds each
    component's share of the variance, and ``identity_error`` the largest entry by which the covariance
    of all whitened vectors differs from the identity. Components without variance are left out, so equal
    vectors, or a single one, give empty lists. Null vectors, those with null entries, and those whose
    length isn't the most frequent one (of equals the longest) are left out. Repeated ids are kept, other
    columns ignored.
    """
    whole = vectors.where(F.forall("vector", lambda x: x.isNotNull())).select("vec_id", "vector")
    usual = whole.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, n = tuple(usual) if usual else (0, 0)
    rows = numbered(whole.where(F.size("vector") == width), "row")
    sums = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos")
    sums = F.lit([r["sum"] for r in sums.collect()]).cast("array<long>")
    shifted = F.transform("vector", lambda x, i: x * F.lit(n) - F.get(sums, i))
    deviation = F.aggregate(shifted, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    told = rows.select("row", "vec_id", F.lit(n).cast("long").alias("n"), deviation.alias("deviation"))

    explained = []
    if n and width:
        matrix = _blocks(rows.select("row", F.transform(shifted, lambda x: x / F.lit(float(n))).alias("values")), n, width)
        tasks = parallelism(rows.sparkSession)
        values, directions = np.linalg.eigh(_scatter(matrix, tasks) / n)
        strong = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * max(1.0, values[-1])]
        weights = directions[:, strong] / np.sqrt(values[strong])
        explained = (values[strong] / values.sum()).tolist() if strong else []
    if not explained:
        nothing = F.array().cast("array<double>")
        return told.select("vec_id", "n", "deviation", nothing.alias("whitened"), nothing.alias("explained"), F.lit(0.0).alias("identity_error"))
    projected = stored(_project(matrix, weights), "whitened")
    covariance = _scatter(_blocks(projected, n, len(explained)), tasks) / n
    error = float(np.abs(covariance - np.eye(len(explained))).max())
    return told.join(projected, "row").select(
        "vec_id", "n", "deviation", F.col("values").alias("whitened"),
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )


def on_grid(vector: str) -> Column:
    """A vector's entries as whole numbers, GRID_STEPS to the unit; null for a vector with an entry that is null or not finite."""
    entries = F.col(vector).cast("array<double>")
    finite = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(entries, lambda x: F.floor(x * GRID_STEPS) + GRID_ORIGIN))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for every usable embedding and each of its eight strongest components."""
    embeddings = corpus_table(spark, tables_dir, "embeddings")
    found = whiten(embeddings.select("vec_id", on_grid("embedding").alias("vector")))
    parts = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")))
    return parts.select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation",
        F.col("col.whitened").alias("whitened"), F.col("col.explained").alias("explained"), "identity_error",
    )
