"""Exact top-k of integer inner products by reading sorted lists, without random access.

Every component of a shard's vectors is a list sorted by value, read from its
top for queries with a positive weight there and from its bottom for negative
ones.  After ``depth`` entries of each list, a vector's score lies between two
bounds: entries read count with their value; an entry not yet read is no better
than the last one read and no worse than the end of its list.  Vectors whose
upper bound is below the k-th best lower bound are outsiders and leave.
Reading goes on, twice as deep each time, until few enough vectors are left;
their final scores are then resolved.

The bounds of a whole block of queries are two matrix products, because an
unread entry enters as its list's frontier: max(x, frontier) read from the top,
min(x, frontier) from the bottom.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.vectors import best_rows, packed, search_pairs, usable_vectors

SHARD_ROWS = 4096
QUERY_ROWS = 256


def top_of_lists(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int) -> tuple:
    """(query row, vector id, score) with each query's ``k`` best rows of a shard."""
    n = len(ids)
    lists = np.sort(matrix, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    least = up @ lists[0] + down @ lists[-1]
    left = np.arange(n)
    depth = max(1, n // 8)
    while depth < n and len(left) > 4 * k:
        top, bottom = lists[n - depth], lists[depth - 1]
        rows = matrix[left]
        upper = up @ np.maximum(rows, top).T + down @ np.minimum(rows, bottom).T
        read_top, read_bottom = rows >= top, rows <= bottom
        # An entry not read counts as the far end of its list.
        gain_top = np.where(read_top, rows - lists[0], 0)
        gain_bottom = np.where(read_bottom, rows - lists[-1], 0)
        lower = least[:, None] + up @ gain_top.T + down @ gain_bottom.T
        lower[own[:, None] == ids[None, left]] = -np.inf
        if len(left) > k:
            bar = np.partition(lower, len(left) - k, axis=1)[:, len(left) - k]
            left = left[(upper >= bar[:, None]).any(axis=0)]
        depth *= 2
    score = queries @ matrix[left].T
    score[own[:, None] == ids[None, left]] = -np.inf
    if len(left) > k:
        bar = np.partition(score, len(left) - k, axis=1)[:, len(left) - k]
        query, found = np.nonzero((score >= bar[:, None]) & (score > -np.inf))
    else:
        query, found = np.nonzero(score > -np.inf)
    return best_rows(query, ids[left[found]], score[query, found], k)


def top_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    steps: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` highest integer scores: query_id, rank, vec_id, score.

    Components become floor(steps * x); the score is the integer inner product,
    exact while every product sum stays below 2^53.  A query never finds the
    row with its own id; ties go to the smaller id.  Vectors that are null,
    empty, or hold null or non-finite components take no part, nor do rows with
    a null id; zero vectors do.  Of rows sharing an id the smallest vector
    counts; only vectors of equal width are compared; other columns are
    ignored.  Empty tables give an empty result.
    """

    def whole(table: DataFrame) -> DataFrame:
        floors = F.transform("vector", lambda x: F.floor(x * F.lit(float(steps))).cast("double"))
        return usable_vectors(table, id_col, vector_col).withColumn("vector", floors)

    shards, n_shards = packed(whole(candidates), SHARD_ROWS)
    blocks, _ = packed(whole(queries), QUERY_ROWS)

    def search(query_ids: np.ndarray, matrix: np.ndarray, shard: dict) -> tuple:
        ids = np.frombuffer(shard["ids"], np.int64)
        rows = np.frombuffer(shard["matrix"], np.float64).reshape(len(ids), -1)
        query, found, score = top_of_lists(matrix, query_ids, ids, rows, k)
        return query_ids[query], found, score.astype(np.int64)

    return search_pairs(blocks, shards, n_shards, search, k, "long")
