"""Repeated passages planted in random texts."""

import numpy as np
import pytest

from tablelearn.llm.compact_windows import (
    exact_keys,
    repeated_passages,
    running_min,
    shared_passages,
    shingles,
    windows,
    without_passages,
)

SCHEMA = "doc_id long, text string, start string"


def words(random, n):
    return [f"w{i}" for i in random.integers(0, 3000, n)]


def test_windows_are_those_of_all_passages():
    hashes = np.random.default_rng(1).integers(0, 2**63, 300, dtype=np.uint64)
    assert running_min(hashes, 46).tolist() == [min(hashes[i : i + 46]) for i in range(255)]
    key, first, last = windows(hashes, 46)
    assert (last - first + 1).sum() == 4 * 255
    assert len(key) < 4 * 4 * 300 / 46
    assert len(windows(hashes[:45], 46)[0]) == 0


def test_case_and_spacing_do_not_matter():
    assert shingles("A b  c\nd e f").tolist() == shingles("a B c d E F").tolist()
    assert len(shingles("a b c d")) == 0


def test_similar_passages_are_found_and_others_are_not():
    random = np.random.default_rng(2)
    passage = words(random, 200)
    changed = [w if i % 60 else "new" for i, w in enumerate(passage)]
    a = shingles(" ".join(words(random, 80) + changed))
    b = shingles(" ".join(passage + words(random, 80)))
    ((start, end, other, similarity),) = shared_passages(a, b, 46, 0.8)
    assert (start, end, other) == (81, 276, 1) and similarity >= 0.8
    assert list(shared_passages(shingles(" ".join(words(random, 200))), b, 46, 0.8)) == []


def test_texts_that_repeat_themselves_are_matched_whole():
    random = np.random.default_rng(5)
    line = words(random, 20)
    # Made-up junk: one word over and over, then another, then a line several times.
    junk = ["x"] * 40 + ["y"] * 30 + line * 4
    a, b = shingles(" ".join(words(random, 9) + junk)), shingles(" ".join(junk + words(random, 30)))
    ((start, end, other, similarity),) = shared_passages(a, b, 46, 0.8)
    assert (start, end, other, similarity) == (9, len(a), 0, 1)


def test_equal_passages_share_an_exact_key_in_any_surroundings():
    random = np.random.default_rng(6)
    for _ in range(50):
        passage = words(random, 50)
        a, b = (shingles(" ".join(words(random, 40) + passage + words(random, 40))) for _ in range(2))
        assert len(np.intersect1d(exact_keys(a, 46), exact_keys(b, 46))) >= 1


def test_equal_copies_are_found_behind_a_less_similar_one(spark):
    random = np.random.default_rng(7)
    passage = words(random, 150)
    earlier = [w if i % 12 else "other" for i, w in enumerate(passage)]
    texts = [(1, " ".join(earlier)), (2, " ".join(passage)), (3, " ".join(passage))]
    rows = repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["first_doc_id"], r["similarity"]) for r in rows} == {(3, 2, 1.0)}


def test_near_copies_are_found_behind_ten_less_similar_versions(spark):
    random = np.random.default_rng(8)
    texts = []
    for group in range(20):
        passage = words(random, 60)
        for version in range(10):
            changed = [w if (i + version) % 25 else f"other{version}" for i, w in enumerate(passage)]
            texts.append((100 * group + version, " ".join(words(random, 30) + changed + words(random, 30))))
        edited = [*passage[:30], "edited", *passage[31:]]
        texts += [(100 * group + 10 + i, " ".join(words(random, 30) + x + words(random, 30))) for i, x in enumerate((passage, edited))]
    rows = repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in rows if r["first_doc_id"] % 100 == 10} == {100 * group + 11 for group in range(20)}


@pytest.fixture(scope="module")
def planted():
    random = np.random.default_rng(3)
    passage, short = words(random, 60), words(random, 30)
    rows = []
    for i in range(60):
        text = words(random, 150)
        if i % 3 == 0:
            text[50:50] = passage
        if i % 3 == 1:
            text[20:20] = short
        rows.append((i, " ".join(text), "x"))
    twice = " ".join(words(random, 60)) + "\n"
    return [*rows, (100, None, "x"), (101, "", "x"), (None, rows[0][1], "x"), (102, twice * 2, "x"), (103, rows[1][1], "x"), (103, rows[1][1], "x")]


def test_passages_of_many_documents(spark, planted):
    df = spark.createDataFrame(planted, SCHEMA)
    passages = repeated_passages(df)
    rows = passages.collect()
    assert {r["doc_id"] for r in rows} == {*range(3, 60, 3), 103}
    for row in rows:
        if row["doc_id"] < 100:
            assert (row["first_doc_id"], row["start_word"], row["words"]) == (0, 50, 60)
        else:
            assert (row["first_doc_id"], row["start_word"], row["words"]) == (1, 0, 180)
    left = {r["doc_id"]: r["text"] for r in without_passages(df, passages).collect()}
    for doc_id, text, _ in planted:
        if doc_id is not None and doc_id % 3 == 0 and 0 < doc_id < 60:
            assert left[doc_id].split() == text.split()[:50] + text.split()[110:]
        elif doc_id is not None and doc_id != 103:
            assert left[doc_id] == text
    assert not left[103]


def test_rows_that_share_an_id_lose_their_own_passages_only(spark):
    random = np.random.default_rng(11)
    passage, start, other = words(random, 60), words(random, 10), words(random, 200)
    texts = [" ".join(x) for x in (passage, start + passage, other)]
    df = spark.createDataFrame([(1, texts[0], "x"), (2, texts[1], "y"), (2, texts[2], "z"), (2, "short", None)], "doc_id long, text string, _spans string")
    got = without_passages(df, repeated_passages(df)).collect()
    assert {r["_spans"]: r["text"].split() for r in got} == {"x": passage, "y": start, "z": other, None: ["short"]}


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
