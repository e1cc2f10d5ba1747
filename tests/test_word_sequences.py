"""Frequent word sequences against counting every sequence of every line."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tablelearn.operators.sequences import frequent_sequences
from tablelearn.plans.text import line_tokens
from tablelearn.plans.word_sequences import frequent_word_sequences


def counted(lines, min_share, max_length):
    lines = [x for x in lines if x]
    held = Counter()
    for tokens in lines:
        held.update({c for n in range(1, max_length + 1) for c in combinations(tokens, n)})
    held = {c: n for c, n in held.items() if n >= min_share * len(lines)}
    return {c: (n, n / len(lines), n / held.get(c[:-1], len(lines))) for c, n in held.items()}


def found(df):
    return {tuple(r["sequence"]): tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("min_share, max_length", [(0.1, 3), (0.3, 2), (1.0, 4)])
def test_sequences_are_those_of_a_plain_count(spark, min_share, max_length):
    pick = random.Random(3)
    lines = [[pick.choice("aaabbcdefg") for _ in range(pick.randrange(1, 9))] for _ in range(80)]
    odd = [None, [], [], ["a"], lines[0], lines[0]]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines + odd)], "n_rows int, tokens array<string>")
    assert found(frequent_sequences(df, min_share, max_length)) == counted(lines + odd, min_share, max_length)


def test_no_lines(spark):
    assert frequent_sequences(spark.createDataFrame([], "tokens array<string>"), 0.1, 3).count() == 0


def test_pairs_of_the_text_lines(spark, sf_small):
    lines = [r["tokens"] for r in line_tokens(spark, sf_small).collect()]
    common = {c[0] for c in counted(lines, 0.01, 1)}
    pairs = Counter()
    for tokens in lines:
        ahead, seen = set(), set()
        for t in tokens:
            if t in common:
                ahead.update((s, t) for s in seen)
                seen.add(t)
        pairs.update(ahead)
    n = sum(map(bool, lines))
    got = found(frequent_word_sequences(spark, sf_small))
    assert max(map(len, got)) == 3
    assert {c: x[0] for c, x in got.items() if len(c) == 2} == {c: k for c, k in pairs.items() if k >= 0.01 * n}
