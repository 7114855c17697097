"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are cut into blocks of consecutive rows.  A block keeps its rows as a
matrix (the forward index) and the largest and smallest value of each component.
For a query, the products with those extremes add up to a bound on every score in
the block.  Blocks are scored in falling order of that bound, until it lies below
the k-th best score found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block; blocks of a search task; queries of a search task.
BLOCK_ROWS, TASK_BLOCKS, TASK_QUERIES = 256, 32, 1024


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """(dims, ids, data): up to ``rows`` consecutive vectors of one length in a row, as int64 bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = batch.column(0).to_numpy(), batch.column(1)
            flat, lengths = values.flatten().to_numpy(), values.value_lengths().to_numpy()
            begins = np.cumsum(lengths) - lengths
            for dims in np.unique(lengths):
                of = np.flatnonzero(lengths == dims)
                matrix, cuts = flat[begins[of][:, None] + np.arange(dims)], range(0, len(of), rows)
                yield pa.record_batch({
                    "dims": pa.array([dims] * len(cuts), pa.int64()),
                    "ids": pa.array([ids[of[i : i + rows]].tobytes() for i in cuts], pa.binary()),
                    "data": pa.array([matrix[i : i + rows].tobytes() for i in cuts], pa.binary()),
                })

    return vectors.mapInArrow(run, "dims long, ids binary, data binary")


def best_of_blocks(queries: np.ndarray, own: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the k best rows for each query, best first; missing ones have the lowest possible score."""
    limit = max(int(np.abs(queries).max(initial=0)), 1) * max(max(int(np.abs(m).max(initial=0)) for _, m in blocks), 1)
    # Products of floats are exact while every sum stays below 2**53.
    kind = np.float64 if limit * queries.shape[1] < 1 << 53 else np.int64
    high = np.stack([m.max(axis=0) for _, m in blocks]).astype(kind)
    low = np.stack([m.min(axis=0) for _, m in blocks]).astype(kind)
    left = queries.astype(kind)
    bounds = np.maximum(left, 0) @ high.T + np.minimum(left, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = np.iinfo(np.int64).min
    scores, ids = np.full((len(queries), k), none), np.zeros((len(queries), k), np.int64)
    matrices = [m.astype(kind) for _, m in blocks]
    todo = np.arange(len(queries))
    for step in range(len(blocks)):
        at = order[todo, step]
        # A block whose bound equals the k-th score may hold the same score with a smaller id.
        going = bounds[todo, at] >= scores[todo, -1]
        todo, at = todo[going], at[going]
        for block in np.unique(at):
            rows = todo[at == block]
            found = (left[rows] @ matrices[block].T).astype(np.int64)
            names = np.broadcast_to(blocks[block][0], found.shape)
            found = np.where(names == own[rows][:, None], none, found)
            found, names = np.concatenate([scores[rows], found], axis=1), np.concatenate([ids[rows], names], axis=1)
            best = np.lexsort((names, ~found), axis=1)[:, :k]
            scores[rows], ids[rows] = np.take_along_axis(found, best, 1), np.take_along_axis(names, best, 1)
    return scores, ids


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k other rows with the highest inner product with each query.

    ``vectors`` has vec_id (long) and vector (array<long> without nulls).  Ties go
    to the smaller vec_id.  Vectors of another length than the query, and rows
    with the query's own id, are not compared with it.  A query id that occurs
    twice is answered once, for its smallest vector; other repeated rows are
    results of their own.  Rows without an id take no part.

    The queries are a stated part of the table.  They meet all rows in blocks: one
    task takes up to TASK_QUERIES queries and TASK_BLOCKS blocks.
    """
    vectors = vectors.where("vec_id is not null").select("vec_id", "vector")
    asked = vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    count = vectors.agg(F.count("vec_id"), F.count_if(is_query)).first()
    parts, chunks = math.ceil(count[0] / (BLOCK_ROWS * TASK_BLOCKS)) or 1, math.ceil(count[1] / TASK_QUERIES) or 1
    rows = packed(vectors, BLOCK_ROWS).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    rows = rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    asked = asked.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    asked = asked.withColumn("dims", F.size("vector").cast("long"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        own = left["vec_id"].to_numpy()
        blocks = [
            (ids := np.frombuffer(r.ids, np.int64), np.frombuffer(r.data, np.int64).reshape(len(ids), -1)) for r in right.itertuples()
        ]
        scores, ids = best_of_blocks(np.stack(left["vector"].to_numpy()), own, blocks, k)
        query, place = np.nonzero(scores != np.iinfo(np.int64).min)
        return pd.DataFrame({"query_id": own[query], "vec_id": ids[query, place], "score": scores[query, place]})

    found = asked.groupBy("dims", "chunk", "part").cogroup(rows.groupBy("dims", "chunk", "part")).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
