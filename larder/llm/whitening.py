"""Whitening of embeddings with distributed block matrices.

1. Entries are put on a grid of whole numbers, so that sums over all vectors are exact.
2. Each distinct vector is counted once. The centred vectors become the rows of an indexed matrix, cut into
   blocks; its transpose times itself is the scatter matrix, summed over groups of blocks.
3. The scatter matrix is as wide as a vector, so one machine finds its eigenvectors. All centred vectors
   are projected by multiplying their blocks with the eigenvectors, scaled to unit variance.

* Vectors that are null, or have null, infinite or undefined entries, are left out. So are entries too large
  for the grid (2**40), and vectors of another length than most.
* Repeated rows and ids are projected like any other row. Other columns are not read.
* An empty table, or one without usable vectors, gives an empty result. Where vectors don't vary along a
  component, whitened and explained are 0; identity_error covers the components that vary.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.storage import written

STEPS = 64
SHIFT = 1_000_000
LARGEST = float(1 << 40)
BLOCK_ENTRIES = 1 << 18
# Blocks that one task multiplies and adds up.
BLOCKS_PER_TASK = 16
# Components that vary less than this share of the first one count as constant.
LEAST_VARIANCE = 1e-12


def on_grid(embeddings: DataFrame, key: str, vector: str) -> DataFrame:
    """``key, x``: usable vectors of the most frequent length, with whole numbers as entries."""
    usable = embeddings.select(F.col(key).alias("key"), F.col(vector).alias("v")).where(
        F.forall("v", lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
        & (F.size("v") > 0))
    common = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return usable.where(F.size("v") == (common["length"] if common else 0)).select(
        "key", F.transform("v", lambda c: (F.floor(c.cast("double") * STEPS) + SHIFT).cast("bigint"))
        .alias("x"))


def numbered(df: DataFrame, label: str) -> DataFrame:
    """``df``, written once, with ``index``: 0, 1, 2 and so on over all rows."""
    rows = written(df.withColumn("_at", F.monotonically_increasing_id()), label)
    # The upper bits of the written number tell the partition, the lower 33 the row within it.
    part = F.shiftright("_at", 33)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition.
    starts = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_start"))
    return rows.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(
        "index", F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_part", "_at", "_start")


def centred_blocks(rows: DataFrame, mean: list[float], count: int) -> BlockMatrix:
    """The vectors ``x`` minus ``mean``, at their ``index``, as a matrix of blocks as wide as a vector."""
    centre = F.array(*map(F.lit, mean))
    vectors = rows.select("index", array_to_vector(
        F.zip_with("x", centre, lambda x, m: x - m)).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), count, len(mean)) \
        .toBlockMatrix(max(1, BLOCK_ENTRIES // len(mean)), len(mean))


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times itself. Groups of blocks are summed before they meet."""
    groups = math.ceil(matrix.numRows() / (matrix.rowsPerBlock * BLOCKS_PER_TASK))
    # Only the Java method takes the number of groups; without it, all blocks go to one task.
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, matrix.numCols(), matrix.numCols()).toLocalMatrix().toArray()


def projected(matrix: BlockMatrix, spark: SparkSession, directions: np.ndarray) -> BlockMatrix:
    """The rows of a tall matrix in terms of the columns of ``directions``."""
    height, width = directions.shape
    block = Matrices.dense(height, width, directions.ravel(order="F").tolist())
    one = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), height, width)
    return matrix.multiply(one)


def principal_components(scattered: np.ndarray, count: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled eigenvectors of the covariance, their share of the variance, and which of them vary."""
    values, vectors = np.linalg.eigh(scattered / count)
    values, vectors = np.maximum(values[::-1][:most], 0), vectors[:, ::-1][:, :most]
    varies = values > LEAST_VARIANCE * max(values[0], np.finfo(float).tiny)
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, values, 1)), 0)
    total = np.trace(scattered) / count
    return vectors * scale, np.where(varies, values / (total or 1), 0), varies


def whiten(embeddings: DataFrame, components: int = 16, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """Every usable vector in terms of the principal components, each with variance 1.

    One row per vector and component: ``n`` distinct vectors; ``deviation``, the sum of squares of n times
    the vector minus the sum of all (null where it exceeds 64 bits); ``whitened``; ``explained``, the
    component's share of the variance; ``identity_error``, the largest difference of the whitened vectors'
    covariance from the identity.
    """
    spark = embeddings.sparkSession
    rows = numbered(on_grid(embeddings, key, vector), "grid-vectors")
    distinct = numbered(rows.select("x").distinct(), "distinct-vectors")
    sums = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(
        F.sum(F.col("value") - SHIFT).alias("sum"), F.count(F.lit(1)).alias("n")).orderBy("at").collect()
    if not sums:
        kind = embeddings.schema[key].dataType.simpleString()
        return spark.createDataFrame([], f"{key} {kind}, component int, n bigint, deviation bigint, "
                                         "whitened double, explained double, identity_error double")
    n, total = sums[0]["n"], [r["sum"] for r in sums]
    mean = [s / n + SHIFT for s in total]
    fitted = centred_blocks(distinct, mean, n)
    directions, explained, varies = principal_components(scatter(fitted), n, components)
    covariance = scatter(projected(fitted, spark, directions)) / n
    error = float(np.abs(covariance - np.diag(varies.astype(float))).max())

    white = projected(centred_blocks(rows, mean, rows.count()), spark, directions).toIndexedRowMatrix()
    white = callMLlibFunc("getIndexedRows", white._java_matrix_wrapper._java_model).select(
        "index", vector_to_array("vector").alias("white"))
    whole = "decimal(38,0)"
    apart = F.zip_with("x", F.array(*map(F.lit, total)), lambda x, s: (
        (x - SHIFT) * F.lit(n) - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast(whole), lambda so_far, d: (so_far + d * d).cast(whole))
    shares = F.array(*map(F.lit, explained.tolist()))
    return rows.select("index", "key", deviation.try_cast("bigint").alias("deviation")).join(
        white, "index").select("key", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"),
        "deviation", "whitened", shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
