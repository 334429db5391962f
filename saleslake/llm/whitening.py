"""Whitening of vectors: their strongest components, uncorrelated and with variance 1.

The centred vectors become the blocks of a distributed matrix.  Its transpose times
itself is the scatter of the vectors, a matrix as small as one vector is wide, whose
eigenvectors are found on the driver; a second block multiplication projects every
vector on them.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.staging import stage
from saleslake.llm.vectors import is_finite

BLOCK_ROWS = 4_096  # vectors in a block
TASK_BLOCKS = 8  # blocks that one task multiplies for the scatter


@dataclass(frozen=True)
class Whitening:
    """Whitened vectors and what they were fitted on.

    ``rows`` has the columns of the input and ``whitened``, an array with one value for each
    component.  ``variances`` are all eigenvalues of the covariance, the largest first.
    """

    rows: DataFrame
    n: int
    sums: list[int | float]
    variances: np.ndarray


def _numbered(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """The rows, written once, with numbers from 0 without gaps in a column; and how many they are."""
    rows = stage(rows.withColumn(name, F.monotonically_increasing_id()), "numbered")  # partition and place in it
    partition = F.shiftright(name, 33)
    sizes = sorted(tuple(r) for r in rows.groupBy(partition).count().collect())
    starts = itertools.accumulate((size for _, size in sizes), initial=0)
    moves = [(part, start - (part << 33)) for (part, _), start in zip(sizes, starts)]
    moved = rows.sparkSession.createDataFrame(moves, "_part long, _move long")
    rows = rows.join(F.broadcast(moved), partition == F.col("_part"))
    return rows.withColumn(name, F.col(name) + F.col("_move")).drop("_part", "_move"), sum(size for _, size in sizes)


def _times(left: BlockMatrix, right: BlockMatrix, parts: int) -> BlockMatrix:
    """A product whose inner dimension is dealt to several tasks, not all of it to the task of a result block."""
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _strongest(scatter: np.ndarray, n: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All variances, the largest first, and as columns the components that have any, divided by their deviation."""
    values, vectors = np.linalg.eigh((scatter + scatter.T) / (2 * n))
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(most, int((values > len(values) * np.finfo(float).eps * values[0]).sum()))
    vectors = vectors[:, :kept]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(kept)])
    return values, vectors * signs / np.sqrt(values[:kept])


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening:
    """Project vectors on their strongest components, each scaled to variance 1.

    Vectors that are null, empty or hold null or non-finite values are left out, as are those
    of another length than most.  Repeated rows count as often as they occur.  Components
    without variance are left out, so that a table of equal vectors gives empty arrays; an
    empty table gives an empty one.  Columns named ``whitened`` or starting with ``_`` are replaced.
    """
    spark = vectors.sparkSession
    kept = vectors.drop("whitened", "_row", "_part", "_move").where(is_finite(F.col(vector)))
    rows, n = _numbered(kept, "_row")
    widths = rows.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").take(2)
    if len(widths) > 1:
        rows, n = _numbered(rows.where(F.size(vector) == widths[0]["width"]), "_row")
    if not n:
        return Whitening(rows.select("*", F.array().cast("array<double>").alias("whitened")).drop("_row"), 0, [], np.empty(0))
    each = rows.select(F.posexplode(vector).alias("place", "value"))
    sums = [r[1] for r in each.groupBy("place").agg(F.sum("value")).orderBy("place").collect()]
    width = len(sums)

    centred = F.zip_with(vector, F.array(*map(F.lit, sums)), lambda x, total: (x * n - total) / F.lit(float(n)))
    indexed = rows.select(F.col("_row").alias("index"), array_to_vector(centred).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), n, width).toBlockMatrix(BLOCK_ROWS, width)
    scatter = _times(matrix.transpose(), matrix, -(-matrix.numRowBlocks // TASK_BLOCKS)).toLocalMatrix().toArray()
    variances, projection = _strongest(scatter, n, components)
    if not projection.size:
        return Whitening(rows.select("*", F.array().cast("array<double>").alias("whitened")).drop("_row"), n, sums, variances)

    block = Matrices.dense(*projection.shape, projection.ravel(order="F"))
    local = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), width, projection.shape[1])
    projected = _times(matrix, local, 1).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    found = found.select(F.col("index").alias("_row"), vector_to_array("vector").alias("whitened"))
    return Whitening(stage(rows.join(found, "_row").drop("_row"), "whitened"), n, sums, variances)


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    pairs = list(itertools.combinations_with_replacement(range(components), 2))
    if not pairs:
        return 0.0
    value = lambda k: F.get("whitened", F.lit(k))
    found = whitened.agg(*[F.covar_pop(value(i), value(j)).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest components of all embeddings, one row for each embedding and component.

    Embeddings are taken in whole steps of 1/1024 above -100000/1024, so that their sums are exact.
    ``deviation`` is the squared distance from the mean times n squared; it is null if it
    exceeds a long.  ``explained`` is the component's share of all variance.
    """
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    usable = embeddings.where(is_finite(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    found = whiten(usable.select("vec_id", steps.alias("steps")), "steps")
    shares = (found.variances / found.variances.sum()).tolist() if found.n and found.variances.sum() > 0 else []
    count = min(8, len(shares)) and len(found.rows.select("whitened").first()[0])
    whole = lambda x: x.cast("decimal(19,0)")
    far = F.aggregate(
        F.zip_with("steps", F.array(*map(F.lit, found.sums)).cast("array<long>"), lambda x, total: whole(x * found.n - total)),
        F.lit(0).cast("decimal(38,0)"),
        lambda total, x: (total + x * x).cast("decimal(38,0)"),
    )
    each = found.rows.select("vec_id", far.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(identity_error(found.rows, count)).alias("identity_error"),
    )
