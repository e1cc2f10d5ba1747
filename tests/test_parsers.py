"""Line parsers: good rows, quarantined rows and their reasons, on invented lines."""

from __future__ import annotations


from tablelearn.sources import points as PT


def _lines(spark, lines):
    # The lines in these tests are made up to exercise each parsing rule.
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_id long, line string")


def test_libsvm_rules(spark):
    lines = [
        "1 1:5 3:0 4:2.5",      # zero value dropped
        "0.0  2:1\t5:3 \r",     # doubled space, tab, trailing CR
        "",                     # blank: skipped, not quarantined
        "   ",
        "1 0:4 2:1",            # index 0
        "1 3:1 2:1",            # not ascending
        "1 3:1 3:2",            # repeated index
        "1 17:x40",             # bad value
        "x 1:1",                # bad label
        "1",                    # label only
    ]
    parsed = PT.parse_libsvm(_lines(spark, lines))
    good = {r["line_id"]: r for r in parsed.rows.collect()}
    bad = {r["line_id"]: r["reason"] for r in parsed.quarantine.collect()}
    assert set(good) == {1, 2, 10}
    assert good[1]["indices"] == [0, 3] and good[1]["values"] == [5.0, 2.5]
    assert good[2]["label"] == 0.0 and good[2]["indices"] == [1, 4]
    assert good[10]["indices"] == [] and good[1]["size"] == 5
    assert bad == {5: "index_below_one", 6: "not_ascending", 7: "not_ascending", 8: "bad_entry", 9: "bad_label"}


def test_indices_beyond_any_width(spark):
    parsed = PT.parse_libsvm(_lines(spark, ["1 2:1 99999999999:1", "1 1:2"]))
    assert [tuple(r) for r in parsed.quarantine.collect()] == [(1, "index_above_size")]
    assert [r["size"] for r in parsed.rows.collect()] == [1]


def test_only_blanks_part_tokens(spark):
    parsed = PT.parse_dense(_lines(spark, ["\t \r", "\f", "1\t2 \r"]), width=1, keep=True)
    assert [tuple(r) for r in parsed.quarantine.collect()] == [(2, "bad_number")]
    assert [tuple(r) for r in parsed.rows.collect()] == [(3, 1.0, [2.0])]


def test_dense_and_comma_layouts(spark):
    dense = PT.parse_dense(_lines(spark, ["1 1 2 3", "0  4 5 6 ", "1 1 ? 3", "1 1 2", "", "1 1 2 3 4"]), width=3)
    assert {r["line_id"]: r["features"] for r in dense.rows.collect()} == {1: [1.0, 2.0, 3.0], 2: [4.0, 5.0, 6.0]}
    assert {r["line_id"]: r["reason"] for r in dense.quarantine.collect()} == {3: "bad_number", 4: "bad_width", 6: "bad_width"}
    comma = PT.parse_dense(_lines(spark, ["2.5,1 2", "3.5, 3 4", "1,,5 6", "1,7"]), width=2, comma_separated=True)
    assert {r["line_id"]: (r["label"], r["features"]) for r in comma.rows.collect()} == {
        1: (2.5, [1.0, 2.0]), 2: (3.5, [3.0, 4.0]), 3: (1.0, [5.0, 6.0])}


def test_positional_ignores_indices(spark):
    parsed = PT.parse_positional(_lines(spark, ["0 1:1.5 3:2.5", "1 0:1 1:2 2:3", "2", "3 1:a", "4 5"]))
    assert {r["line_id"]: r["features"] for r in parsed.rows.collect()} == {1: [1.5, 2.5], 2: [1.0, 2.0, 3.0]}
    assert {r["line_id"]: r["reason"] for r in parsed.quarantine.collect()} == {3: "no_values", 4: "bad_entry", 5: "bad_entry"}


def test_term_counts_keep_empty_documents(spark):
    parsed = PT.parse_term_counts(_lines(spark, ["7 1:2 4:0 5:3", "8 2:0"]))
    rows = {r["doc_no"]: r for r in parsed.rows.collect()}
    assert rows[7]["indices"] == [0, 4] and rows[7]["tokens"] == 5.0 and rows[7]["size"] == 5
    assert rows[8]["indices"] == [] and rows[8]["tokens"] == 0.0


def test_dense_expansion_round_trip(spark):
    df = spark.createDataFrame([(5, [1, 3], [2.0, 4.0]), (3, [], []), (4, [0, 3], [1.0, 2.0])],
                               "size int, indices array<int>, values array<double>")
    got = [r[0] for r in df.select(PT.dense_from_sparse("size", "indices", "values")).collect()]
    assert got == [[0.0, 2.0, 0.0, 4.0, 0.0], [0.0, 0.0, 0.0], [1.0, 0.0, 0.0, 2.0]]


def test_sparse_vectors_match_dense_expansion(spark):
    from pyspark.ml.functions import vector_to_array

    lines = ["1 1:5 3:0 4:2.5", "0 2:1e-3 5:3", "1"]
    parsed = PT.parse_libsvm(_lines(spark, lines)).rows
    vec = PT.sparse_vectors(parsed, 5)
    got = sorted((r["label"], r["x"]) for r in vec.select("label", vector_to_array("features").alias("x")).collect())
    want = sorted(
        (r["label"], r["x"])
        for r in parsed.select("label", PT.dense_from_sparse("size", "indices", "values").alias("x")).collect()
    )
    assert got == want


def test_supplied_rows_keep_nulls_and_repeats(spark, scratch):
    from tablelearn.sources.rows import SCENARIO_SCHEMA, read_supplied_rows

    # Made-up trips to price.
    rows = [(1, 2.5, None), (1, 2.5, None), (2, None, 0.1), (3, float("inf"), -1.0)]
    spark.createDataFrame(rows, SCENARIO_SCHEMA).write.json(f"{scratch}/supplied")
    assert sorted(map(tuple, read_supplied_rows(spark, f"{scratch}/supplied").collect()), key=str) == sorted(rows, key=str)
