"""Whitening of embeddings with MLlib's distributed block matrices.

Centred rows are numbered and packed into blocks of a tall matrix X.  The
product of X transposed with X is their scatter, a small square matrix whose
eigenvectors and eigenvalues give the whitening matrix; X times that matrix
gives the whitened rows.

MLlib deals the blocks of a product over tasks by their place in its grid, and
a matrix with a single column of blocks would keep few tasks busy.  Blocks are
therefore placed in several columns, which changes no entry: places without a
block count as zero.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.llm.common import fresh_name, read_table, saved
from keypool.llm.numbering import numbered

BLOCK_ROWS = 1024
TASK_BLOCKS = 32  # blocks that one task of a product holds, about
STEPS = 1024  # whole steps that the registered report counts between 0 and 1
SHIFT = 100_000  # added to them, which whitening takes away again
LARGEST = 2.0**30  # beyond it, numbers count as this many


@dataclass(frozen=True)
class Totals:
    """Row count and sum of each dimension."""

    n: int
    sums: list[float]


@dataclass(frozen=True)
class Whitened:
    """The whitened rows, each component's share of the variance, and the error.

    ``identity_error`` is the largest entry, without sign, of the whitened
    rows' covariance minus the identity.
    """

    rows: DataFrame
    explained: list[float]
    identity_error: float


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors`` whose ``embedding`` holds finite numbers only, as doubles.

    Vectors that are null or empty, hold a null or non-finite number, or
    differ in length from most others are left out.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.withColumn("embedding", value).where((F.size("embedding") > 0) & finite)
    common = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    return rows.where(F.size("embedding") == (common.dims if common else 0))


def totals(rows: DataFrame) -> Totals:
    """Row count and sums of ``embedding``, exact for whole numbers."""
    entries = rows.select(F.posexplode("embedding").alias("at", "entry")).groupBy("at").agg(F.count("*").alias("n"), F.sum("entry").alias("total"))
    found = entries.orderBy("at").collect()  # one row per dimension
    return Totals(found[0].n if found else 0, [r.total for r in found])


def matrix(blocks: RDD, place, rows: int, columns: int) -> BlockMatrix:
    """A matrix of ``blocks`` (number, array), each at the row and column ``place(number)``."""
    return BlockMatrix(blocks.map(lambda b: (place(b[0]), DenseMatrix(rows, columns, b[1], True))), rows, columns)


def scatter(blocks: RDD, side: int, columns: int) -> np.ndarray:
    """X transposed times X for the tall matrix X of ``blocks``.

    The product has ``side`` by ``side`` blocks, each the scatter of its own
    part of the rows; they are added up.
    """
    left = matrix(blocks, lambda k: (k, k % side), BLOCK_ROWS, columns)
    right = matrix(blocks, lambda k: (k, k // side % side), BLOCK_ROWS, columns)
    return left.transpose().multiply(right).blocks.map(lambda b: b[1].toArray()).treeReduce(np.add)


def whiten(rows: DataFrame, components: int = 8, fitted: Totals | None = None) -> Whitened:
    """Project ``embedding`` on its main components, each scaled to variance 1.

    ``rows`` are those of :func:`usable_vectors`; ``fitted`` are their totals,
    if known.  In the result, ``whitened`` takes the place of ``embedding`` and
    all other columns stay but an earlier ``whitened``; repeated rows all count.
    The covariance divides by the number of rows.  Components are ordered by falling variance, and those
    without any (fewer different rows than components) are left out.
    """
    spark = rows.sparkSession
    fitted = fitted or totals(rows)
    n, size = fitted.n, len(fitted.sums)
    others = [c for c in rows.columns if c not in ("embedding", "whitened")]
    schema = "block long, whitened array<array<double>>"
    empty = rows.select(*others, F.array().cast("array<double>").alias("whitened")).limit(0)
    if not n:
        return Whitened(empty, [], 0.0)

    number = fresh_name(rows, "number")
    sums = F.array(*map(F.lit, fitted.sums))
    centred = F.transform("embedding", lambda x, i: (x * n - F.get(sums, i)) / n)
    row = F.struct(F.col(number).alias("number"), F.struct(*others).alias("row"), centred.alias("centred"))
    packed = numbered(rows, [], number).groupBy(F.floor(F.col(number) / BLOCK_ROWS).alias("block"))
    packed = packed.agg(F.array_sort(F.collect_list(row), lambda a, b: (a["number"] - b["number"]).cast("int")).alias("rows"))
    blocks = saved(packed.select("block", F.col("rows.row").alias("rows"), F.flatten("rows.centred").alias("entries")), "vector-blocks")

    tasks = -(-n // (BLOCK_ROWS * TASK_BLOCKS))
    tasks = max(tasks, min(spark.sparkContext.defaultParallelism, -(-n // BLOCK_ROWS)))
    side = math.isqrt(tasks - 1) + 1

    def padded(block) -> tuple[int, np.ndarray]:
        entries = np.zeros((BLOCK_ROWS, size))
        entries.flat[: len(block.entries)] = block.entries
        return block.block, entries.ravel()

    tall = blocks.select("block", "entries").repartition(tasks, "block").rdd.map(padded)
    covariance = scatter(tall, side, size) / n
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, axes = variances[::-1], axes[:, ::-1]
    real = variances > max(variances[0], 0) * size * np.finfo(float).eps
    kept = min(components, int(real.sum()))
    if not kept:
        return Whitened(empty, [], 0.0)

    scaled = axes[:, :kept] / np.sqrt(variances[:kept])
    factor = spark.sparkContext.parallelize([((g, g), DenseMatrix(size, kept, scaled.ravel(), True)) for g in range(side)])
    product = matrix(tall, lambda k: (k, k % side), BLOCK_ROWS, size).multiply(BlockMatrix(factor, size, kept))
    made = product.blocks.map(lambda b: (b[0][0], b[1].toArray().tolist()))
    projected = saved(spark.createDataFrame(made, schema), "whitened-blocks")

    again = projected.repartition(tasks, "block").rdd.map(lambda b: (b.block, np.ravel(b.whitened)))
    error = np.abs(scatter(again, side, kept) / n - np.eye(kept)).max()
    pairs = blocks.join(projected, "block").select(F.inline(F.arrays_zip("rows", F.slice("whitened", F.lit(1), F.size("rows")).alias("whitened"))))
    return Whitened(pairs.select("rows.*", "whitened"), (variances[:kept] / np.trace(covariance)).tolist(), float(error))


def whole_steps(value: Column) -> Column:
    """Numbers as whole steps of 1/1024, shifted; beyond 2**30 they count as 2**30."""
    return F.floor(STEPS * F.greatest(F.least(value, F.lit(LARGEST)), F.lit(-LARGEST))) + SHIFT


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 8 main components of all ``embeddings``, measured in whole steps.

    Columns: vec_id, component (from 1), n (vectors in the fit), deviation (sum
    over dimensions of the square of n times the entry minus the dimension's
    total, null where it exceeds a long), whitened, explained (share of the
    variance) and identity_error.
    """
    steps = F.transform("embedding", whole_steps)
    rows = saved(usable_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding")).withColumn("embedding", steps.cast("array<double>")), "vector-steps")
    fitted = totals(rows)
    sums = F.array(*(F.lit(int(s)) for s in fitted.sums)).cast("array<decimal(20,0)>")
    apart = F.zip_with(F.col("embedding").cast("array<decimal(15,0)>"), sums, lambda x, s: (x * fitted.n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x * x).cast("decimal(38,0)"))
    found = whiten(rows.withColumn("deviation", deviation.try_cast("long")), fitted=fitted)
    return found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, found.explained)).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )
