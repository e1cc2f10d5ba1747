"""Vectors in packed blocks, so that searches can pair blocks of queries with shards.

A block is one row that holds the ids and the matrix of a bounded number of
vectors.  Every query block meets every shard once; what a task holds is one
block and one shard, however large the table is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SCHEMA = "width int, block int, ids binary, matrix binary"


def usable_vectors(
    table: DataFrame, id_col: str, vector_col: str, keep_zero: bool = True
) -> DataFrame:
    """(id, vector, width) of every row that can take part in a search.

    Rows with a null id and vectors that are null, empty, or hold null or
    non-finite components are left out; so are all-zero vectors unless
    ``keep_zero``.  Of rows that share an id, the smallest vector counts.
    """
    vector = F.col("vector")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(F.col("id").isNotNull() & (F.size(vector) > 0) & ~odd)
    if not keep_zero:
        rows = rows.where(F.exists(vector, lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector"))


def packed(vectors: DataFrame, rows_per_block: int, pack: Callable | None = None, schema: str = BLOCK_SCHEMA) -> tuple[DataFrame, int]:
    """The vectors as blocks of about ``rows_per_block`` rows, and the number of blocks.

    Ids are dealt to blocks by their hash.  ``pack`` turns (width, block, ids,
    matrix) into the row of a block; by default it stores both arrays as they are.
    """
    blocks = max(1, math.ceil(vectors.count() / rows_per_block))
    make = pack or stored

    def one_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids = rows["id"].to_numpy(np.int64)
        matrix = np.array(rows["vector"].tolist(), dtype=np.float64)
        return pd.DataFrame([make(int(rows["width"].iloc[0]), int(rows["block"].iloc[0]), ids, matrix)])

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return dealt.groupBy("width", "block").applyInPandas(one_block, schema), blocks


def stored(width: int, block: int, ids: np.ndarray, matrix: np.ndarray) -> dict:
    return {"width": width, "block": block, "ids": ids.tobytes(), "matrix": matrix.tobytes()}


def search_pairs(
    queries: DataFrame, shards: DataFrame, n_shards: int, search: Callable, k: int, score_type: str
) -> DataFrame:
    """Each query's ``k`` best rows over all shards: query_id, rank, vec_id, score.

    ``search(query_ids, query_matrix, shard_row)`` returns (query id, vector id,
    score) arrays with at least the ``k`` best of one shard for each query.
    Best first, ties to the smaller vector id.
    """

    def each_pair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                ids = np.frombuffer(row["query_ids"], np.int64)
                matrix = np.frombuffer(row["query_matrix"], np.float64).reshape(len(ids), -1)
                query, found, score = search(ids, matrix, row)
                yield pd.DataFrame({"query_id": query, "vec_id": found, "score": score})

    sent = queries.select(
        "width",
        F.col("ids").alias("query_ids"),
        F.col("matrix").alias("query_matrix"),
        F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("block"),
    )
    # Spark takes `sent` for as small as the query blocks themselves and would broadcast all their copies.
    found = sent.hint("merge").join(shards, ["width", "block"]).mapInPandas(
        each_pair, f"query_id long, vec_id long, score {score_type}"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_rows(query: np.ndarray, found: np.ndarray, score: np.ndarray, k: int) -> tuple:
    """The ``k`` best (query, found, score) per query; ties to the smaller id."""
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    first = np.searchsorted(query, query, side="left")
    keep = np.arange(len(query)) - first < k
    return query[keep], found[keep], score[keep]
