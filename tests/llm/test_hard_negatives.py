"""Hard negatives against brute force, on small random vectors."""

import numpy as np
import pytest

from tablelearn.llm import hard_negatives
from tablelearn.llm.hard_negatives import bit_planes, mine_hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, label int, embedding array<double>, rank string, shard int"


def brute(rows, anchors, k=5, least=80):
    whole = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows}
    out = set()
    for a in anchors:
        label, own = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in whole.items() if i != a)
        for ps, p, _ in [x for x in scored if x[2] == label][:k]:
            near = [(n, -ns) for ns, n, other in scored if other != label and -least * ps <= -100 * ns <= -100 * ps]
            out |= {(a, p, rank + 1, n, -ps, ns) for rank, (n, ns) in enumerate(near[:k])}
    return out


def frame(spark, rows):
    return spark.createDataFrame([(i, label, v, "x", 1) for i, label, v in rows], SCHEMA)


@pytest.mark.parametrize("width", [1, 8, 13])
def test_lookups_give_exact_products(width):
    random = np.random.default_rng(width)
    left, right = random.integers(-300, 300, (7, width)), random.integers(-1000, 70, (50, width))
    assert (scores(subset_sums(left), bit_planes(right)) == right @ left.T).all()
    assert (scores(subset_sums(left), bit_planes(right * 0)) == 0).all()


def test_every_negative_is_found_in_order(spark, monkeypatch):
    random = np.random.default_rng(5)
    rows = [(i, int(random.integers(3)), (random.normal(size=5) + 1).tolist()) for i in range(400)]
    rows += [(1000 + i, i % 3, rows[7][2]) for i in range(60)]  # copies, so that scores tie
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 8)
    table = frame(spark, rows)
    got = mine_hard_negatives(table, table.where("vec_id % 20 = 0")).collect()
    want = brute(rows, [i for i, _, _ in rows if i % 20 == 0])
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_odd_rows_take_no_part(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.0]), (2, 2, [0.8, 0.0]), (2, 2, [0.8, 0.0])]
    odd = [(3, None, [0.8, 0.0]), (4, 2, None), (5, 2, []), (6, 2, [0.8, None]), (7, 2, [float("nan"), 1.0]),
           (8, 2, [float("inf"), 1.0]), (None, 2, [0.8, 0.0]), (9, 2, [0.8])]
    table = frame(spark, rows + odd)
    got = mine_hard_negatives(table, table).where("anchor_id = 0").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 256 * 230, 256 * 204)]
    assert mine_hard_negatives(table.limit(0), table.limit(0)).collect() == []
