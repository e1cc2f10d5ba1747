"""Document quality on held-out rows, and URL verdicts.  Texts and URLs are made up."""

import random

import corpus_pipeline
from tablelearn.llm.pairwise_quality import QualityModel, fit_quality, preferences, text_features, with_quality
from tablelearn.llm.url_rules import judge_urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def documents():
    pick = random.Random(1)
    rows = []
    for i in range(400):
        text = [pick.choice(["river", "stone", "walks", "under", "light", "of", "the"]) for _ in range(pick.randrange(5, 200))]
        if i % 5 == 0:
            text = [w.upper() + "!!" for w in text] if i % 2 else [w + " |" for w in text]
        rows.append((i, " ".join(text), int(i % 5 != 0), "x"))
    return rows


def test_held_out_documents_are_ranked_right(spark):
    df = spark.createDataFrame(documents(), "doc_id long, text string, quality int, features string")
    labels = df.where("doc_id % 3 != 0").select("doc_id", "quality")
    odd = spark.createDataFrame([(None, 0), (1, None), (9999, 1)], "doc_id long, quality int")
    scored = with_quality(df, fit_quality(df.drop("quality"), labels.union(odd)), 0.3).where("doc_id % 3 = 0").collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert sum((r["score"] >= 0.3) == (r["quality"] == 1) for r in scored) >= 0.97 * len(scored)


def test_odd_texts_get_a_score_and_one_kind_of_label_passes_all(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (3, "a b " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, quality int")
    for known in (labels, labels.where("quality = 1"), labels.where("false")):
        rows = with_quality(df, fit_quality(df, known), 0.3).collect()
        assert len(rows) == 4 and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["score"] >= 0.3 for r in rows)


def test_every_labelled_document_is_in_a_preference(spark):
    rated = spark.createDataFrame([(i, int(i % 20 != 0), [float(i)]) for i in range(2000)], "doc_id long, quality int, features array<double>")
    for groups in (1, 4):
        pairs = preferences(rated, 0, groups).collect()
        assert {r["doc_id"] for r in pairs} == set(range(0, 2000, 20))
        assert {r["rival_id"] for r in pairs} == {i for i in range(2000) if i % 20}


def test_pipeline_learns_from_every_label(spark, tmp_path):
    df = spark.createDataFrame(documents(), "doc_id long, text string, quality int, features string")
    # All poor documents with a label are among those that an evaluation would hold out.
    labels = df.where("quality = 1 OR crc32(cast(doc_id AS string)) % 5 = 0").select("doc_id", "quality")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r["doc_id"] for r in corpus_pipeline.good_documents(spark, df.select("doc_id", "text"), str(tmp_path)).collect()}
    assert sum(i % 5 == 0 for i in kept) < 40 and sum(i % 5 != 0 for i in kept) > 280


def test_curated_rules(spark):
    urls = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "https://EXAMPLE.com/en/1?q=/": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://www.example.com/en/1#x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://a.com": ("a.com", "", None, "allow"),
        "x://b.net/es/a://c": ("b.net", "/es/a://c", "net/es/", "block"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, "x") for i, url in enumerate(urls)] + [(None, None, "x")]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in got} == dict(enumerate(urls.values())) | {None: urls[None]}
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_mined_rules_judge_what_the_list_leaves_open(spark):
    urls = [f"http://shop{i % 7}.spam.net/es/{i}" for i in range(95)] + [f"http://shop1.spam.net/de/{i}" for i in range(5)]
    urls += [f"http://news.fine.org/de/{i}" for i in range(100)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(df, RULES, min_support=0.05).collect()}
    assert all(got[i] == ("net/es/", "block") for i in range(95))
    assert all(got[i] == (None, "block") for i in range(95, 100))
    assert all(got[i] == (None, "allow") for i in range(100, 200))


def test_rules_are_mined_from_long_shared_paths_and_any_label(spark):
    # Made-up spam: a path of 18 segments that all of it shares, and a host label with an equals sign.
    path = "/".join(f"part{i}" for i in range(18))
    urls = [f"http://a{i}.net/es/{path}/{i}" for i in range(20)] + ["http://=blocked.net/es/x"] * 3
    urls += [f"http://b{i}.info/{path}/{i}" for i in range(2)] + [f"http://c{i}.org/{i}" for i in range(40)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [r["verdict"] for r in judge_urls(df, RULES, min_support=0.05).orderBy("page_id").collect()]
    assert got == ["block"] * 25 + ["allow"] * 40


def test_columns_of_any_name_stay(spark):
    df = spark.createDataFrame([(1, "a b", "kept")], "doc_id long, text string, _features string")
    row = with_quality(df, QualityModel((1.0,) * len(text_features("")), 0.0), 0.3).first()
    assert row["_features"] == "kept" and 0 <= row["score"] <= 1
