"""Nearest vectors by inner product, with a vantage-point tree in every shard.

Largest inner product becomes nearest in Euclidean distance once every vector
gets one more component that lifts it to the shard's largest norm M, and every
query gets a zero there: |q - x|^2 = |q|^2 + M^2 - 2 q.x.  Each inner node of a
tree holds a vantage point and, for both halves of its rows, the range of their
distances to it.  By the triangle inequality a half can hold nothing nearer
than the gap between that range and the query's own distance.

``relax`` multiplies that gap before it is compared with the distance of the
k-th best row so far: 1 prunes only what cannot qualify and gives exact
results, larger values prune more and may miss neighbours.
"""

from __future__ import annotations

import io

import numpy as np
from pyspark.sql import DataFrame

from tablelearn.llm.vectors import best_rows, packed, search_pairs, usable_vectors

SHARD_ROWS = 4096
QUERY_ROWS = 512
LEAF_ROWS = 128
INDEX_SCHEMA = "width int, block int, ids binary, matrix binary, tree binary"


def build_tree(matrix: np.ndarray, leaf_rows: int = LEAF_ROWS) -> tuple[np.ndarray, dict]:
    """The order of the rows in the tree's leaves, and the tree as arrays.

    A node covers rows ``start:end`` of that order.  ``left`` and ``right`` are
    node numbers (0 in a leaf); ``reach`` holds the least and largest distance
    to the vantage point in the left and in the right half.
    """
    norms = np.einsum("ij,ij->i", matrix, matrix)
    lifted = np.column_stack([matrix, np.sqrt(np.maximum(norms.max() - norms, 0))])
    order = np.arange(len(matrix))
    spans, children, points, reach = [], [], [], []

    def grow(start: int, end: int) -> int:
        node = len(spans)
        spans.append((start, end))
        children.append((0, 0))
        points.append(order[start])
        reach.append((0.0, 0.0, 0.0, 0.0))
        if end - start <= leaf_rows:
            return node
        rows = order[start:end]
        # A point far from an arbitrary one lies at the rim, where distances vary most.
        rim = rows[np.argmax(np.linalg.norm(lifted[rows] - lifted[rows[0]], axis=1))]
        away = np.linalg.norm(lifted[rows] - lifted[rim], axis=1)
        by_distance = np.argsort(away, kind="stable")
        half = len(rows) // 2
        order[start:end], away = rows[by_distance], away[by_distance]
        points[node] = rim
        reach[node] = (away[0], away[half - 1], away[half], away[-1])
        children[node] = (grow(start, start + half), grow(start + half, end))
        return node

    grow(0, len(matrix))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    tree = {
        "spans": np.array(spans),
        "children": np.array(children),
        "points": place[np.array(points)],
        "reach": np.array(reach),
        "top_norm": np.array(norms.max()),
    }
    return order, tree


def search_tree(
    queries: np.ndarray, own: np.ndarray, ids: np.ndarray, matrix: np.ndarray, tree: dict, k: int, relax: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector id, score) with each query's ``k`` best rows of a shard.

    ``own`` holds the queries' ids: a row with the same id is never returned.
    All queries of a block go down the tree together and part where their
    nearer halves differ.
    """
    spans, children, points, reach = (tree[x] for x in ("spans", "children", "points", "reach"))
    top_norm = float(tree["top_norm"])
    norms = np.einsum("ij,ij->i", matrix, matrix)
    lift = np.sqrt(np.maximum(top_norm - norms, 0))
    query_norms = np.einsum("ij,ij->i", queries, queries)
    slack = 1e-9 * (1 + np.sqrt(query_norms * top_norm))  # rounding of a matrix product
    best = np.full((len(queries), k), -np.inf)
    kept: list[tuple[np.ndarray, np.ndarray]] = []

    def leaf(node: int, rows: np.ndarray) -> None:
        start, end = spans[node]
        score = queries[rows] @ matrix[start:end].T
        score[own[rows, None] == ids[None, start:end]] = -np.inf
        best[rows] = -np.partition(-np.hstack([best[rows], score]), k - 1, axis=1)[:, :k]
        near = (score >= best[rows].min(axis=1)[:, None] - slack[rows, None]) & (score > -np.inf)
        query, found = np.nonzero(near)
        kept.append((rows[query], found + start))

    def visit(node: int, rows: np.ndarray) -> None:
        if not len(rows):
            return
        left, right = children[node]
        if not left:
            leaf(node, rows)
            return
        point = points[node]
        squared = query_norms[rows] + norms[point] - 2 * (queries[rows] @ matrix[point]) + lift[point] ** 2
        away = np.sqrt(np.maximum(squared, 0))
        least_left, most_left, least_right, most_right = reach[node]
        gap_left = np.maximum(np.maximum(least_left - away, away - most_left), 0)
        gap_right = np.maximum(np.maximum(least_right - away, away - most_right), 0)
        left_first = gap_left <= gap_right
        for first, second, gap, chosen in (
            (left, right, gap_right, left_first),
            (right, left, gap_left, ~left_first),
        ):
            group = rows[chosen]
            visit(first, group)
            reached = query_norms[group] + top_norm - 2 * (best[group].min(axis=1) - slack[group])
            visit(second, group[relax * gap[chosen] <= np.sqrt(np.maximum(reached, 0)) + 1e-9])

    visit(0, np.arange(len(queries)))
    query = np.concatenate([x for x, _ in kept])
    found = np.concatenate([x for _, x in kept])
    still = np.einsum("ij,ij->i", queries[query], matrix[found]) >= best[query].min(axis=1) - slack[query]
    query, found = query[still], found[still]
    score = np.zeros(len(query))
    for component in range(matrix.shape[1]):  # in a fixed order, so that equal vectors tie exactly
        score += queries[query, component] * matrix[found, component]
    return best_rows(query, ids[found], score, k)


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, int]:
    """One row per shard with its vectors in tree order and the tree; and their number."""

    def pack(width: int, block: int, ids: np.ndarray, matrix: np.ndarray) -> dict:
        order, tree = build_tree(matrix)
        np.savez(out := io.BytesIO(), **tree)
        return {
            "width": width,
            "block": block,
            "ids": ids[order].tobytes(),
            "matrix": matrix[order].tobytes(),
            "tree": out.getvalue(),
        }

    return packed(vectors, shard_rows, pack, INDEX_SCHEMA)


def nearest_by_product(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    relax: float = 1.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Each query's ``k`` rows of largest inner product: query_id, rank, vec_id, score.

    Both tables carry ``id_col`` and ``vector_col``; other columns are ignored.
    A query never finds the row with its own id.  Vectors that are null, empty,
    all zero, or hold null or non-finite components take no part, nor do rows
    with a null id; of rows sharing an id the smallest vector counts.  Only
    vectors of equal width are compared.  Ties go to the smaller id.  An empty
    table gives an empty result; fewer than ``k`` candidates give as many rows.
    ``relax`` = 1 is exact (see the module's description).
    """
    index, n_shards = build_index(usable_vectors(candidates, id_col, vector_col, keep_zero=False), shard_rows)
    blocks, _ = packed(usable_vectors(queries, id_col, vector_col, keep_zero=False), QUERY_ROWS)

    def search(query_ids: np.ndarray, matrix: np.ndarray, shard: dict) -> tuple:
        ids = np.frombuffer(shard["ids"], np.int64)
        rows = np.frombuffer(shard["matrix"], np.float64).reshape(len(ids), -1)
        tree = dict(np.load(io.BytesIO(shard["tree"])))
        query, found, score = search_tree(matrix, query_ids, ids, rows, tree, k, relax)
        return query_ids[query], found, score

    return search_pairs(blocks, index, n_shards, search, k, "double")
