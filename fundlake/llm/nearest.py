"""Exact top-k search by inner product, as a Voronoi join.

Queries and data are grouped by their nearest pivot. Within a query group no vector is
farther from the pivot than the group's radius, which bounds every score from both sides.
The lower bounds say which score each query of the group reaches for certain k times; data
whose upper bound stays below it is not sent to the group. What is sent is packed into
blocks of bounded size, and each pair of blocks is solved on its own. So neither a crowded
group nor a vector repeated many times meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.texts import batches_of
from fundlake.session import materialize

#: The number of pivots is the square root of the number of queries, and at most this.
MAX_PIVOTS = 512
#: Vectors in a packed block of queries and of data.
QUERY_BLOCK, DATA_BLOCK = 512, 2048
#: Sums of whole numbers are exact in a double up to here.
_EXACT = 2.0 ** 53


def integer_vectors(table: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """``table`` with ``vector`` as floor(scale * x) per component, held in doubles.

    Rows whose vector is null or has a null, infinite or NaN component are left out.
    """
    real = F.col(vector).cast("array<double>")
    finite = F.forall(real, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(real.isNotNull() & finite).withColumn(
        vector, F.transform(real, lambda x: F.floor(x * scale).cast("double")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


class Cells(NamedTuple):
    """The pivots with their query groups' radii, and what the data's summaries say."""

    pivots: np.ndarray
    radius: np.ndarray
    reached: np.ndarray        # per query group: a score that k candidates reach for certain
    data_radius: np.ndarray    # per data group


def _nearest(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest pivot, and the distance to it."""
    squares = (vectors ** 2).sum(1)[:, None] - 2 * vectors @ pivots.T + (pivots ** 2).sum(1)
    cell = squares.argmin(1)
    return cell, np.linalg.norm(vectors - pivots[cell], axis=1)


def _assign(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell, distance = _nearest(_matrix(batch.column("vector"), pivots.shape[1]), pivots)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(distance)],
                                         names=["id", "vector", "cell", "distance"])


def _summaries(batches: Iterator[pa.RecordBatch], cells: Cells, wanted: int) -> Iterator[pa.RecordBatch]:
    """Per query group the largest lower bounds (kind 0), per data group the largest distance (kind 1)."""
    best = np.full((wanted, len(cells.pivots)), -np.inf)
    far = np.zeros(len(cells.pivots))
    for batch in batches:
        vectors = _matrix(batch.column("vector"), cells.pivots.shape[1])
        lower = vectors @ cells.pivots.T - np.linalg.norm(vectors, axis=1)[:, None] * cells.radius
        best = np.sort(np.concatenate([best, lower]), axis=0)[-wanted:]
        np.maximum.at(far, batch.column("cell").to_numpy(), batch.column("distance").to_numpy())
    kinds = [(0, cell, float(v)) for row in best for cell, v in enumerate(row)]
    kinds += [(1, cell, float(v)) for cell, v in enumerate(far)]
    yield from batches_of(kinds, pa.schema([("kind", pa.int32()), ("cell", pa.int32()), ("value", pa.float64())]))


def _replicate(batches: Iterator[pa.RecordBatch], cells: Cells) -> Iterator[pa.RecordBatch]:
    """A row for each query group in which a data vector may be among the best."""
    pivots, norms = cells.pivots, np.linalg.norm(cells.pivots, axis=1)
    # A bound for whole data groups first; rounding is covered by a small allowance.
    group = (pivots @ pivots.T + cells.data_radius[:, None] * norms
             + (norms + cells.data_radius)[:, None] * cells.radius)
    open_ = group >= cells.reached - 1e-9 * (1 + np.abs(group))
    for batch in batches:
        vectors = _matrix(batch.column("vector"), pivots.shape[1])
        upper = vectors @ pivots.T + np.linalg.norm(vectors, axis=1)[:, None] * cells.radius
        sent = (upper >= cells.reached - 1e-9 * (1 + np.abs(upper))) & open_[batch.column("cell").to_numpy()]
        row, cell = np.nonzero(sent)
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), batch.column("vector").take(pa.array(row)),
                                          pa.array(cell, pa.int32())], names=["id", "vector", "cell"])


def _blocks(vectors: DataFrame, blocks: int, name: str) -> DataFrame:
    """Pack the vectors of each cell into ``blocks`` rows, in order of id."""
    return (vectors.groupBy("cell", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("packed"))
            .select("cell", F.col("packed.id").alias(f"{name}_ids"), F.col("packed.vector").alias(name)))


def _solve(batches: Iterator[pa.RecordBatch], k: int, width: int) -> Iterator[pa.RecordBatch]:
    """The k best data vectors of a block for each query of a block; ties go to the smaller id."""
    names = ["query_id", "vec_id", "score"]
    for batch in batches:
        for i in range(batch.num_rows):
            query_ids, ids = (batch.column(c)[i].values.to_numpy() for c in ("query_ids", "data_ids"))
            queries, data = (_matrix(batch.column(c)[i].values, width) for c in ("query", "data"))
            if np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * width < _EXACT:
                scores = queries @ data.T
            else:  # whole numbers of any size, held to the range of a long
                exact = [[min(max(sum(int(a) * int(b) for a, b in zip(q, x)), -2 ** 63 + 1), 2 ** 63 - 1) for x in data]
                         for q in queries]
                scores = np.array(exact, np.int64).reshape(len(queries), len(data))
            own = query_ids[:, None] == ids
            order_scores = np.where(own, -np.inf if scores.dtype == float else -2 ** 63, scores)
            last = np.partition(order_scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))][:, None]
            above, level = order_scores > last, order_scores == last
            chosen = (above | (level & (level.cumsum(1) <= k - above.sum(1)[:, None]))) & ~own
            row, column = np.nonzero(chosen)
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(ids[column]),
                                              pa.array(scores[row, column].astype(np.int64))], names=names)


def top_k(queries: DataFrame, data: DataFrame, k: int, max_pivots: int = MAX_PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` data vectors with the largest inner product per query.

    Both tables hold (id long, vector array<double>) of whole numbers. Ties go to the smaller
    id, and a vector is no candidate for the query with its own id. A repeated id counts once,
    with its smallest vector; rows without id take no part. Shorter vectors are filled up with
    zeros. Queries without any candidate have no rows.
    """
    spark = data.sparkSession
    queries, data = (t.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector")) for t in (queries, data))
    data, queries = materialize(data, "search_data"), materialize(queries, "search_queries")
    n_queries, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_data, data_width = data.agg(F.count("*"), F.max(F.size("vector"))).first()
    result = "query_id bigint, vec_id bigint, score bigint"
    if not n_queries or not n_data:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    width = max(query_width, data_width, 1)
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(min(max_pivots, isqrt(n_queries - 1) + 1)).collect()
    pivots = np.unique(np.array([list(r.vector) + [0.0] * (width - len(r.vector)) for r in sample]), axis=0)

    kind = "id bigint, vector array<double>, cell int, distance double"
    grouped = queries.mapInArrow(partial(_assign, pivots=pivots), kind)
    radius = np.zeros(len(pivots))
    for row in grouped.groupBy("cell").agg(F.max("distance").alias("far")).collect():
        radius[row.cell] = row.far
    data = data.mapInArrow(partial(_assign, pivots=pivots), kind)
    cells = Cells(pivots, radius, np.full(len(pivots), -np.inf), np.zeros(len(pivots)))
    # One more than k, since a query is no candidate for itself.
    summaries = data.mapInArrow(partial(_summaries, cells=cells, wanted=k + 1), "kind int, cell int, value double")
    place = F.row_number().over(Window.partitionBy("kind", "cell").orderBy(F.desc("value")))
    for row in summaries.withColumn("place", place).where(f"place <= {k + 1}").groupBy("kind", "cell").agg(
            F.min("value").alias("low"), F.max("value").alias("high")).collect():
        if row.kind:
            cells.data_radius[row.cell] = row.high
        else:
            cells.reached[row.cell] = row.low

    sent = data.mapInArrow(partial(_replicate, cells=cells), "id bigint, vector array<double>, cell int")
    pairs = _blocks(grouped, ceil(n_queries / QUERY_BLOCK), "query").join(
        _blocks(sent, ceil(n_data / DATA_BLOCK), "data"), "cell")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")  # a row is a pair of blocks
    found = pairs.mapInArrow(partial(_solve, k=k, width=width), result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
