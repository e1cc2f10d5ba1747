"""Vector searches against brute force, on small random vectors."""

import numpy as np
import pytest

from tablelearn.llm.sorted_lists import top_products
from tablelearn.llm.vantage_trees import build_tree, nearest_by_product, search_tree

SCHEMA = "vec_id long, embedding array<float>, rank string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in vectors], SCHEMA)


def brute(vectors, queries, k, whole=False):
    rows = {i: np.array(v, np.float32).astype(float) for i, v in vectors}
    if whole:
        rows = {i: np.floor(256 * v) for i, v in rows.items()}
    best = {}
    for q in queries:
        scores = sorted((-float(sum(rows[q] * v)), i) for i, v in rows.items() if i != q)
        best[q] = [(i, -s) for s, i in scores[:k]]
    return best


def found(result):
    out = {}
    for row in sorted(result.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    return out


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(3)
    centers = random.normal(size=(5, 8))
    rows = [(i, (centers[i % 5] + random.normal(size=8)).tolist()) for i in range(600)]
    return rows + [(1000 + i, rows[7][1]) for i in range(40)]  # copies, so that scores tie


def test_exact_search_finds_what_brute_force_finds(spark, vectors):
    df = table(spark, vectors)
    got = found(nearest_by_product(df, df.where("vec_id % 50 = 0"), 6, shard_rows=150))
    want = brute(vectors, [i for i, _ in vectors if i % 50 == 0], 6)
    assert {q: [i for i, _ in r] for q, r in got.items()} == {q: [i for i, _ in r] for q, r in want.items()}
    assert all(np.allclose([s for _, s in got[q]], [s for _, s in want[q]]) for q in want)


def test_relaxed_pruning_visits_less_and_keeps_most_neighbours():
    random = np.random.default_rng(5)
    matrix = random.normal(size=(4000, 16)) + 3 * random.normal(size=(20, 16))[np.arange(4000) % 20]
    order, tree = build_tree(matrix)
    ids, rows = order.astype(np.int64), matrix[order]
    queries, own = matrix[:200], np.arange(200)
    exact = search_tree(queries, own, ids, rows, tree, 10, 1.0)
    relaxed = search_tree(queries, own, ids, rows, tree, 10, 1.5)
    pairs = [set(zip(q.tolist(), i.tolist())) for q, i, _ in (exact, relaxed)]
    assert len(pairs[0] & pairs[1]) >= 0.9 * len(pairs[0])
    scores = queries @ matrix.T
    scores[np.arange(200), np.arange(200)] = -np.inf
    assert pairs[0] == {(q, int(i)) for q in range(200) for i in np.argsort(-scores[q])[:10]}


def test_integer_scores_are_exact_with_ties_by_id(spark, vectors):
    df = table(spark, vectors)
    got = found(top_products(df, df.where("vec_id % 50 = 0"), 5))
    assert got == brute(vectors, [i for i, _ in vectors if i % 50 == 0], 5, whole=True)


@pytest.mark.parametrize("search", [nearest_by_product, top_products])
def test_odd_vectors_take_no_part(spark, search):
    rows = [
        (0, [1.0, 0.0]), (1, [2.0, 1.0]), (1, [2.0, 1.0]), (2, None), (3, [None, 1.0]),
        (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, []), (None, [9.0, 9.0]), (7, [5.0, 1.0, 1.0]),
    ]
    df = table(spark, rows)
    assert {q: [i for i, _ in r] for q, r in found(search(df, df, 3)).items()} == {0: [1], 1: [0]}
    assert search(df.where("false"), df, 3).count() == 0
    assert search(df, df.where("false"), 3).count() == 0


@pytest.mark.parametrize("search", [nearest_by_product, top_products])
def test_copies_of_queries_are_never_broadcast(spark, search):
    df = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(100)], "vec_id long, embedding array<double>")
    result = search(df, df.where("vec_id % 50 = 0"), 5)
    assert len(result.collect()) == 10
    final_plan = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "SortMergeJoin" in final_plan and "BroadcastHashJoin" not in final_plan
