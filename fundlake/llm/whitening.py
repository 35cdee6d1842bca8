"""Embedding whitening with distributed block matrices.

The distinct vectors are centred and packed into blocks of rows. The transposed matrix times
the matrix itself is the scatter, whose eigenvectors, scaled by their deviations, are the
whitening matrix. Multiplying the blocks of all rows by it gives coordinates that are
uncorrelated and have variance 1.

A matrix of many rows and few columns is one column of blocks, which Spark multiplies in
few, large tasks. So the scatter is summed in many splits of the shared dimension. For the
projection the blocks are laid out as a square, with the whitening matrix repeated along the
diagonal: the same products, spread over all tasks.
"""

from __future__ import annotations

from functools import partial
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fundlake.operators.order_stats import add_surrogate_key
from fundlake.session import materialize, new_run_dir

#: Numbers in a block (2 MB), and blocks that a task of the scatter multiplies.
BLOCK_VALUES, TASK_BLOCKS = 1 << 18, 16
#: An eigenvalue below this share of their sum is rounding, and its component is left out.
SMALLEST_SHARE = 1e-12


class Whitening(NamedTuple):
    """``rows`` holds (id, x, whitened), ``sums`` the sum of the ``fitted`` distinct vectors per dimension."""

    rows: DataFrame
    fitted: int
    sums: list[int]
    #: Share of the total variance per component, and the largest departure of the result's covariance from the identity.
    explained: list[float]
    identity_error: float


def _blocks(rows: DataFrame, mean: np.ndarray, height: int, label: str) -> DataFrame:
    """(block, matrix): ``rows`` (row from 0, x) minus ``mean``, ``height`` of them in a block."""
    centred = F.zip_with("x", F.lit(mean), lambda x, m: x - m)
    packed = (rows.groupBy(F.expr(f"row div {height}").alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("row", centred.alias("x")))).alias("packed")))
    dense = F.struct(
        F.lit(1).cast("tinyint").alias("type"), F.size("packed").alias("numRows"), F.lit(len(mean)).alias("numCols"),
        F.lit(None).cast("array<int>").alias("colPtrs"), F.lit(None).cast("array<int>").alias("rowIndices"),
        F.flatten("packed.x").alias("values"), F.lit(True).alias("isTransposed"))
    path = new_run_dir(rows.sparkSession, label)
    packed.select("block", dense.alias("matrix")).write.mode("errorifexists").parquet(path)
    # Only reading turns the stored fields into a matrix; there is no cast for it.
    return rows.sparkSession.read.schema(StructType([StructField("block", LongType()), StructField("matrix", MatrixUDT())])).parquet(path)


def _block_matrix(places: Column, blocks: DataFrame, height: int, width: int, across: int, down: int) -> BlockMatrix:
    """``blocks`` at ``places`` (row and column of blocks) of a grid."""
    return BlockMatrix(callMLlibFunc("createBlockMatrix", blocks.select(places, "matrix"), height, width, down * height, across * width),
                       height, width)


def _scatter(blocks: DataFrame, n_blocks: int, height: int, width: int) -> np.ndarray:
    tall = _block_matrix(F.struct("block", F.lit(0).cast("bigint")), blocks, height, width, across=1, down=n_blocks)
    splits = ceil(n_blocks / TASK_BLOCKS)
    product = tall.transpose()._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def _diagonal_block(at: int, matrix: DenseMatrix) -> tuple[tuple[int, int], DenseMatrix]:
    return (at, at), matrix


def _project(blocks: DataFrame, n_blocks: int, height: int, matrix: np.ndarray) -> DataFrame:
    """(row, whitened): the rows in ``blocks`` times ``matrix``."""
    width, kept = matrix.shape
    side = isqrt(n_blocks - 1) + 1
    places = F.struct(F.expr(f"block div {side}"), F.expr(f"block % {side}"))
    square = _block_matrix(places, blocks, height, width, across=side, down=side)
    repeated = blocks.sparkSession.sparkContext.range(side).map(
        partial(_diagonal_block, matrix=DenseMatrix(width, kept, matrix.flatten("F"))))
    product = square.multiply(BlockMatrix(repeated, width, kept, side * width, side * kept))
    found = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model).toDF("place", "matrix")
    return (found.select((F.col("place._1") * side + F.col("place._2")).alias("block"), F.unwrap_udt("matrix").alias("m"))
            .select("block", "m", F.explode(F.sequence(F.lit(0), F.col("m.numRows") - 1)).alias("at"))
            .select((F.col("block") * height + F.col("at")).alias("row"),
                    F.array(*[F.get("m.values", F.col("at") + c * F.col("m.numRows")) for c in range(kept)]).alias("whitened")))


def _identity_error(whitened: DataFrame, count: int, kept: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity."""
    part = [F.col("whitened")[c] for c in range(kept)]
    pairs = [(a, b) for a in range(kept) for b in range(a + 1)]
    sums = whitened.agg(*[F.sum(p) for p in part], *[F.sum(part[a] * part[b]) for a, b in pairs]).first()
    mean = [s / count for s in sums[:kept]]
    return max(abs(total / count - mean[a] * mean[b] - (a == b)) for total, (a, b) in zip(sums[kept:], pairs))


def whiten(vectors: DataFrame, components: int) -> Whitening:
    """Whitened coordinates of ``vectors`` (id, x array<bigint>) along up to ``components`` principal axes.

    The fit takes each distinct vector once, so copies don't pull the axes towards them. Rows
    that repeat an id stay, as do rows without one. Shorter vectors are filled up with zeros; null vectors and null
    entries must be gone. Components without variance are left out, so equal vectors get none.
    """
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), width - F.size("x")))
    rows = materialize(vectors.select("id", filled.alias("x")), "whitening_vectors")
    rows = materialize(add_surrogate_key(rows, "row").withColumn("row", F.col("row") - 1), "whitening_rows")
    distinct = materialize(rows.groupBy("x").agg(F.min("row").alias("first")), "distinct_vectors")
    totals = dict(distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())
    sums = [totals[d] for d in range(width)] if totals else []
    count, n_rows = distinct.count(), rows.count()
    empty = rows.select("id", "x", F.array().cast("array<double>").alias("whitened"))
    if count < 2 or not width:
        return Whitening(empty, count, sums, [], 0.0)

    mean = np.array([s / count for s in sums])
    height = max(1, BLOCK_VALUES // width)
    fit_rows = add_surrogate_key(distinct, "row").select(F.col("row") - 1, "x").toDF("row", "x")
    covariance = _scatter(_blocks(fit_rows, mean, height, "fit_blocks"), ceil(count / height), height, width) / count
    values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    values, axes = values[::-1], axes[:, ::-1]
    kept = min(components, int((values > SMALLEST_SHARE * values.sum()).sum()))
    matrix = axes[:, :kept] / np.sqrt(values[:kept])

    found = materialize(_project(_blocks(rows.select("row", "x"), mean, height, "row_blocks"),
                                 ceil(n_rows / height), height, matrix), "whitened_rows")
    fitted = found.join(distinct.select(F.col("first").alias("row")), "row", "left_semi")
    return Whitening(rows.join(found, "row").select("id", "x", "whitened"), count, sums,
                     (values[:kept] / covariance.trace()).tolist(), _identity_error(fitted, count, kept))


def deviation(x: Column, count: int, sums: list[int]) -> Column:
    """Sum over all dimensions of (count * x - sum)^2; null where it exceeds a long."""
    off = F.zip_with(x, F.array(*[F.lit(s).cast("bigint") for s in sums]),
                     lambda value, total: F.try_subtract(F.try_multiply(value, F.lit(count).cast("bigint")), total))
    return F.aggregate(off, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
