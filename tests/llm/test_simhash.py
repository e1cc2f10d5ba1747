"""Fingerprints, the trie join and groups of near copies against plain versions."""

import numpy as np
import pytest
import xxhash

from tablelearn.llm.links import components
from tablelearn.llm.simhash import fingerprint, join_trie, keep_one_of_each, near_duplicate_groups, shared_bits

WORDS = [f"w{i}" for i in range(400)]


def plain_fingerprint(text, n=3):
    words = [w for w in text.translate({i: i + 32 for i in range(65, 91)}).replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


@pytest.mark.parametrize("text", ["", " \n", "One", "One two", "ÄB c D e", "a b c a b c a b c", " x\ty  z\nw " * 50, "\xa0a b c d"])
def test_fingerprint(text):
    assert fingerprint(text, 3) == plain_fingerprint(text)


def test_linked_numbers_share_the_bits_of_a_mask():
    random = np.random.default_rng(1)
    masks = shared_bits(3)
    for _ in range(500):
        flipped = sum(1 << int(b) for b in set(random.integers(0, 64, 3).tolist()))
        assert any(flipped & (mask % (1 << 64)) == 0 for mask in masks)


def test_trie_join_links_exactly_what_is_near():
    random = np.random.default_rng(2)
    prints = set()
    for base in random.integers(0, 2**63, 12).tolist():
        for _ in range(12):
            prints.add(base ^ sum(1 << int(b) for b in set(random.integers(0, 64, random.integers(0, 6)).tolist())))
    prints = sorted(prints)
    least = smallest_reachable(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = join_trie(np.array(prints, np.uint64), np.zeros(len(prints), int), 3)
    assert got.tolist() == [least[i] for i in range(len(prints))]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)} | {201: 200}
    assert {n: c for n, c in got.items() if n != c} == want


@pytest.fixture(scope="module")
def documents():
    random = np.random.default_rng(4)
    rows = []
    for group in range(6):
        words = random.choice(WORDS, 300).tolist()
        for copy in range(6):
            changed = list(words)
            for at in random.integers(0, 300, copy):
                changed[at] = "other"
            rows.append((100 - 6 * group - copy, " ".join(changed), "x"))
    return rows + [(200, None, "x"), (201, "", "x"), (202, " ", None), (100, rows[0][1], "x"), (None, rows[0][1], "x")]


def test_groups_of_near_copies(spark, documents):
    df = spark.createDataFrame(documents, "doc_id long, text string, component string")
    rows = near_duplicate_groups(df, 3, 3).collect()
    prints = {i: plain_fingerprint(t or "") for i, t, _ in documents if i is not None}
    least = smallest_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert sorted((r["doc_id"], r["component_id"]) for r in rows if r["doc_id"] is not None) == sorted(
        (i, least[i]) for i, _, _ in documents if i is not None
    )
    assert [r["component_id"] for r in rows if r["doc_id"] is None] == [least[100]]
    kept = [r["doc_id"] for r in keep_one_of_each(df, 3, 3).collect()]
    assert sorted(kept, key=str) == sorted([*set(least.values()), None], key=str)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string"), 3, 3).count() == 0
