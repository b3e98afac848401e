"""Whitens embeddings: uncorrelated components of unit variance, largest first.

The vectors become the rows of a distributed block matrix.  Its product with its own
transpose is the scatter of the dimensions, which is as small as one vector is long
and is decomposed on Spark's driver.  Another product projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, functions as F

from sensorium.llm.scan import cut_lineage

ROWS_PER_BLOCK, BLOCKS_PER_TASK = 2048, 8
#: Entries of this size and more would leave no room for exact sums of squares.
LARGEST = 2.0 ** 40
SCHEMA = "vec_id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"


def grid_vectors(embeddings: DataFrame, steps: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``, the embedding in whole steps of 1 / ``steps``, plus ``shift``.

    On the grid, sums are exact and vectors that differ by rounding only are equal.
    Vectors that are null, or hold null, non-finite or huge entries (2^40 and
    more), are left out.  Where vectors differ in length, those of the most common
    length stay (of equally common ones, the longest).
    """
    usable = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda c: c.cast("double")).alias("c"))
    usable = usable.where(F.forall("c", lambda c: c.isNotNull() & (F.abs(c) < LARGEST)) & (F.size("c") > 0))  # NaN is the largest
    lengths = usable.groupBy(F.size("c").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    on_grid = F.transform("c", lambda c: F.floor(c * steps) + shift)
    return usable.where(F.size("c") == (lengths["length"] if lengths else 0)).select("vec_id", on_grid.alias("x"))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows``, stored, with an ``index`` from 0 without gaps; only the sizes of partitions pass through the driver."""
    rows = cut_lineage(rows).withColumn("part", F.spark_partition_id())
    sizes = {r["part"]: r["n"] for r in rows.groupBy("part").agg(F.count("*").alias("n")).collect()}
    starts, at = [], 0
    for part in range(max(sizes, default=-1) + 1):
        starts.append((part, at))
        at += sizes.get(part, 0)
    before = rows.sparkSession.createDataFrame(starts, "part INT, before BIGINT")
    within = F.monotonically_increasing_id() - F.shiftleft(F.col("part").cast("long"), 33)
    return (rows.withColumn("within", within).join(F.broadcast(before), "part")  # one row for each partition
            .withColumn("index", F.col("before") + F.col("within")).drop("part", "within", "before"))


def block_matrix(rows: DataFrame, values: Column, width: int) -> BlockMatrix:
    """The distributed matrix with the given values in row ``index``; missing rows are zero.

    Its blocks are kept until nothing refers to the matrix, as a product reads them several times.
    """
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(values).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, 0, width).toBlockMatrix(ROWS_PER_BLOCK, width).persist(StorageLevel.MEMORY_AND_DISK)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """Sums of products of all pairs of columns, added up over groups of blocks before they meet."""
    own, transposed = matrix._java_matrix_wrapper._java_model, matrix.transpose()._java_matrix_wrapper
    splits = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)  # without splits, all blocks would go to the one task of the result
    return BlockMatrix(transposed.call("multiply", own, splits), matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row for each row of ``vectors`` (``vec_id``, ``x``) and component, numbered from 1.

    The covariance is that of the ``n`` different vectors, so copies do not weigh
    more.  ``whitened`` is the projection of the centred vector on the component,
    in standard deviations; ``explained`` is the component's share of the variance;
    ``deviation`` is the squared distance from the mean, times n squared (null
    beyond the range of a long).  ``identity_error`` is how far the covariance of the
    results is from that of independent unit variables, at the worst entry.
    Directions without variance have null in ``whitened``.  Rows that repeat an id
    count as rows of their own; an empty table gives no rows.
    """
    rows = numbered(vectors.select("vec_id", "x"))
    fit = cut_lineage(rows.groupBy("x").agg(F.min("index").alias("index")))
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    n, width = sums[0]["n"], len(sums)
    apart = F.zip_with("x", F.array(*[F.lit(r["sum"]).cast("long") for r in sums]), lambda x, total: x * n - total)
    centred = F.transform(apart, lambda d: d / F.lit(float(n)))
    fitted = block_matrix(fit, centred, width)

    covariance = scatter(fitted) / n
    variances, directions = (side[..., ::-1][..., :components] for side in np.linalg.eigh(covariance))
    total = float(np.trace(covariance))
    varied = variances > 1e-12 * max(total, 0.0)
    turn = np.where(varied, directions / np.sqrt(np.where(varied, variances, 1.0)), 0.0)
    whitening = BlockMatrix(rows.sparkSession.sparkContext.parallelize(
        [((0, 0), Matrices.dense(*turn.shape, turn.flatten(order="F")))]), width, turn.shape[1])
    error = np.abs(scatter(fitted.multiply(whitening)) / n - np.diag(varied)).max()

    projected = block_matrix(rows, centred, width).multiply(whitening).toIndexedRowMatrix()
    # the rows as a DataFrame; the public attribute would pass each of them through Python
    found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).toDF("index", "vector")
    about = F.array(*[F.struct(F.lit(i + 1).alias("component"), F.lit(bool(v)).alias("varied"),
                               F.lit(max(float(e), 0.0) / total if total else 0.0).alias("explained"))
                      for i, (e, v) in enumerate(zip(variances, varied))])
    squares = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    return (rows.select("index", "vec_id", squares.alias("deviation"))
            .join(found.select("index", F.inline(F.arrays_zip(vector_to_array("vector").alias("value"), about.alias("about")))), "index")
            .select("vec_id", "about.component", F.lit(n).cast("long").alias("n"), "deviation",
                    F.when(F.col("about.varied"), F.col("value")).alias("whitened"), "about.explained",
                    F.lit(float(error)).alias("identity_error")))
