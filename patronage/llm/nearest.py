"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it. Vectors
of one pivot, in order of distance, form annuli. Vectors are first lifted by
one coordinate to a common length, after which a larger inner product means a
smaller Euclidean distance, so the triangle inequality bounds what an annulus
can hold. A query visits annuli from the best bound down and stops at the
first that cannot reach its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

PIVOTS = 16
CELL_ROWS = 8192
ANNULUS_ROWS = 512
QUERY_ROWS = 16_384
_NONE = -(1 << 62)  # below every score


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled with zeros."""
    lengths = column.value_lengths() if isinstance(column, pa.Array) else column.combine_chunks().value_lengths()
    lengths = lengths.to_numpy(zero_copy_only=False)
    flat = (column if isinstance(column, pa.Array) else column.combine_chunks()).flatten().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.repeat(np.arange(len(lengths)), lengths),
        np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products, by floating-point multiplication where that is exact."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2 ** 53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def top_products(vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of largest inner product with each query row, the row itself excepted.

    ``vectors`` has ``vec_id`` (long), ``vector`` (array of long, no nulls)
    and ``is_query`` (boolean). Returns ``query_id, rank, vec_id, score``;
    ties go to the smaller vec_id. Rows with a null vec_id or vector take no
    part; shorter vectors count as filled up with zeros; products must fit
    into a long. Pivots come from a fixed number of rows, chosen by hash of
    the id; every row is indexed.
    """
    rows = vectors.select("vec_id", "vector", F.coalesce("is_query", F.lit(False)).alias("is_query")) \
        .where("vec_id is not null and vector is not null")
    shape = rows.agg(F.max(F.size("vector")), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))),
        F.count_if("is_query")).first()
    if not shape[2]:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width, top = max(1, shape[0]), float(shape[1])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    pivots = _lift(_matrix(sample.column("vector"), width), top)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lifted = _lift(_matrix(batch.column(1), width), top)
            distance = _distances(lifted, pivots)
            near = distance.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(near, pa.int32()), pa.array(distance[np.arange(len(near)), near])],
                names=["vec_id", "vector", "is_query", "pivot", "distance"])

    keyed = rows.mapInArrow(key, "vec_id long, vector array<long>, is_query boolean, pivot int, distance double")
    sizes = keyed.groupBy("pivot").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("cells"))
    groups = -(-int(shape[2]) // QUERY_ROWS)
    cells = sizes.select("pivot", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"))
    index = (keyed.join(F.broadcast(sizes), "pivot")  # one row per pivot
             .withColumn("cell", F.pmod(F.xxhash64("vec_id"), "cells").cast("int"))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
             .select("pivot", "cell", "group", "vec_id", "vector", "distance"))
    queries = (rows.where("is_query")
               .withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
               .join(cells.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))), "group")
               .select(F.col("pivot").alias("to_pivot"), F.col("cell").alias("to_cell"),
                       F.col("group").alias("to_group"), "vec_id", "vector"))

    def search(key: tuple, held: pa.Table, asked: pa.Table) -> pa.Table:
        found = _search(held, asked, pivots[key[0].as_py()], width, top, k)
        return pa.table(found, names=["query_id", "vec_id", "score"])

    partial = index.groupBy("pivot", "cell", "group").cogroup(queries.groupBy("to_pivot", "to_cell", "to_group")) \
        .applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _lift(vectors: np.ndarray, top: float) -> np.ndarray:
    """Vectors with one more coordinate that makes them all of squared length ``top``."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(0, top - squares))])


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = (left ** 2).sum(axis=1)[:, None] + (right ** 2).sum(axis=1)[None, :] - 2 * left @ right.T
    return np.sqrt(np.maximum(0, squares))


def _search(held: pa.Table, asked: pa.Table, pivot: np.ndarray, width: int, top: float, k: int) -> list[np.ndarray]:
    """Best k of a cell for each query: query ids, vector ids and scores."""
    if not held.num_rows or not asked.num_rows:
        return [np.zeros(0, np.int64)] * 3
    held = held.sort_by([("distance", "ascending"), ("vec_id", "ascending")])
    ids, vectors = held.column("vec_id").to_numpy(), _matrix(held.column("vector"), width)
    distance = held.column("distance").to_numpy()
    query_ids, queries = asked.column("vec_id").to_numpy(), _matrix(asked.column("vector"), width)
    starts = np.arange(0, len(ids), ANNULUS_ROWS)
    inner, outer = distance[starts], distance[np.append(starts[1:], len(ids)) - 1]
    # A query has 0 in the added coordinate: |q - v|^2 = |q|^2 + top - 2 <q, v>.
    lifted = np.column_stack([queries, np.zeros(len(queries))])
    away = _distances(lifted, pivot[None, :])
    gap = np.maximum(0, np.maximum(inner[None, :] - away, away - outer[None, :]))
    squares = (lifted ** 2).sum(axis=1)[:, None]
    bound = (squares + top - gap ** 2) / 2
    bound += 1e-9 * (squares + top) + 1e-6
    order = np.argsort(-bound, axis=1)
    best = np.full((len(queries), k), _NONE)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(starts)):
        active = active[bound[active, order[active, step]] >= best[active, -1]]
        if not len(active):
            break
        ring = order[active, step]
        for annulus in np.unique(ring):
            who = active[ring == annulus]
            part = slice(starts[annulus], starts[annulus] + ANNULUS_ROWS)
            scores = _products(queries[who], vectors[part])
            other = np.broadcast_to(ids[part], scores.shape)
            scores = np.where(other == query_ids[who][:, None], _NONE, scores)
            scores, other = np.hstack([best[who], scores]), np.hstack([best_ids[who], other])
            rank = np.lexsort((other, -scores), axis=1)[:, :k]
            best[who] = np.take_along_axis(scores, rank, axis=1)
            best_ids[who] = np.take_along_axis(other, rank, axis=1)
    real = best > _NONE
    return [np.repeat(query_ids, k)[real.ravel()], best_ids[real], best[real]]
