"""Embedding whitening with distributed block matrices.

The distinct vectors, centred, are the rows of a BlockMatrix. Its transpose times
itself is the scatter matrix, whose eigenvectors are found locally, as its size is
that of one vector squared. A second multiplication, by the whitening matrix,
projects the rows.
"""

from __future__ import annotations

import dataclasses

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import persisted
from starmart.operators.keys import assign_keys

#: Rows in a block, and blocks whose products are summed in one task.
BLOCK_ROWS = 1024
BLOCKS_A_TASK = 32

#: Components with less than this share of the largest variance are noise of the arithmetic.
LEAST_VARIANCE = 1e-12


@dataclasses.dataclass
class Whitening:
    """What was learned from the distinct vectors, and the rows that it was applied to."""

    rows: DataFrame  # the given columns but the vector, then ``whitened``, an array with one number per component
    fitted: int  # distinct vectors
    sums: list  # of each dimension over the distinct vectors
    variances: np.ndarray  # of each component, falling
    explained: np.ndarray  # the share of each component in the variance of all dimensions
    identity_error: float  # largest difference between the covariance of the whitened vectors and the identity


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times itself, for a matrix of one column of blocks.

    The product is one block, whose task would gather all rows. MLlib can split
    the dimension summed over, so that each task multiplies a bounded part and
    only the parts' sums meet; its Python class doesn't pass that option on.
    """
    splits = -(-matrix.numRows() // (matrix.rowsPerBlock * BLOCKS_A_TASK))
    right = matrix._java_matrix_wrapper._java_model
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", right, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 16, column: str = "embedding") -> Whitening:
    """Whiten the array ``column`` of all rows by the covariance (divisor n) of its distinct values.

    Component k is the projection of a centred vector on the k-th eigenvector,
    over the root of its variance. There are at most ``components``, and fewer
    where the vectors vary in fewer directions.

    Vectors that are NULL or empty, or that hold a NULL or a number that isn't
    finite, are left out, as are those shorter than the longest. Repeated rows come
    out as often as they went in and count once in the fit. Without any usable
    vector, or with a single distinct one, there are no components. Other columns
    come back unchanged.
    """
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    usable = vectors.where((F.size(column) > 0) & finite)
    width = usable.agg(F.max(F.size(column))).first()[0] or 0
    usable = usable.where(F.size(column) == width)
    # Two hashes of 64 bits name a distinct vector, so that only they need to be matched later.
    names = [F.xxhash64(F.col(column)).alias("__high"), F.xxhash64(F.lit("second half"), F.col(column)).alias("__low")]
    distinct = persisted(usable.select(F.col(column).alias("vector"), *names).dropDuplicates(["__high", "__low"]), "distinct-vectors")
    totals = distinct.agg(F.count("*"), *[F.sum(F.get("vector", F.lit(i))) for i in range(width)]).first()
    fitted, sums = totals[0], list(totals[1:])
    indexed = persisted(assign_keys(distinct, ["__high", "__low"], "row", -1), "indexed-vectors")

    mean = [float(s) / fitted for s in sums]
    centred = F.zip_with("vector", F.array(*[F.lit(m) for m in mean]), lambda v, m: v - m)
    rows = indexed.select(F.col("row").alias("index"), array_to_vector(centred).alias("vector"))
    variances, axes, total = np.zeros(0), np.zeros((width, 0)), 1.0
    if fitted > 1:
        matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows, "vector"), fitted, width).toBlockMatrix(BLOCK_ROWS, width)
        matrix.persist(StorageLevel.MEMORY_AND_DISK)  # used three times; lost blocks are made again
        covariance = scatter(matrix) / fitted
        variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
        total = np.trace(covariance)
        keep = np.argsort(variances)[::-1][:components]
        keep = keep[variances[keep] > LEAST_VARIANCE * variances.max()]
        variances, axes = variances[keep], axes[:, keep]
    if not len(variances):
        none = usable.drop(column).withColumn("whitened", F.array().cast("array<double>"))
        return Whitening(none, fitted, sums, variances, variances, 0.0)

    weights = Matrices.dense(width, len(variances), (axes / np.sqrt(variances)).ravel(order="F"))
    context = vectors.sparkSession.sparkContext
    whitened = matrix.multiply(BlockMatrix(context.parallelize([((0, 0), weights)], 1), width, len(variances)))
    whitened.persist(StorageLevel.MEMORY_AND_DISK)
    projected = whitened.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    projected = persisted(projected.toDF("row long, whitened array<double>"), "whitened-vectors")
    error = float(np.abs(scatter(whitened) / fitted - np.eye(len(variances))).max())
    named = indexed.select("row", "__high", "__low").join(projected, "row").drop("row")
    out = usable.select(*[F.col(f"`{c}`") for c in vectors.columns if c != column], *names).join(named, ["__high", "__low"]).drop("__high", "__low")
    return Whitening(out, fitted, sums, variances, variances / total, error)
