"""License detection on short texts, and its phrase places against a plain search."""

import random
import re

from tablelearn.llm.license_scan import license_report, read_rules, scan_licenses, scan_text
from tablelearn.llm.queries import LICENSE_PHRASES, document_licenses

RULES = read_rules()


def labels(text, phrases={}):
    return [x["label"] for x in scan_text(text, phrases, RULES)["found"]]


def plain_report(doc_id, text):
    """The phrases of a text, found word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for phrase, label in LICENSE_PHRASES.items():
        want = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(want)] == want]
    starts = [i for i, _ in places]
    base = ",".join(sorted({label for _, label in places}))
    return doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), base


def test_rules_are_many_and_hold_their_keyword():
    assert len(RULES) > 200 and len({r.pattern.pattern for r in RULES}) == len(RULES)
    for rule in RULES:
        always, optional = rule.pattern.pattern, 1
        while optional:
            always, optional = re.subn(rb"\(\?:[^()]*\)\?", b"", always)
        assert re.search(rb"\b" + rule.keyword + rb"\b", always), rule


def test_the_wider_or_stronger_detection_stays():
    assert labels("Licensed under the Apache License, Version 2.0.") == ["apache-2"]
    assert labels("under the terms of the GNU Lesser General Public License") == ["lgpl"]
    assert labels("This work is licensed under the GNU General Public License, version 3.") == ["gpl-3"]
    assert labels("Photos: CC BY-NC-SA 4.0, text: CC-BY 3.0") == ["cc-by-nc-sa", "cc-by"]
    assert labels("SPDX-License-Identifier: BSD-3-Clause") == ["bsd-3-clause"]
    assert labels("Er kam mit dem Zug, und mit ihr.") == []


def test_given_phrases_never_give_way():
    text = "Released under the MIT License. Photos: CC BY-NC-SA 4.0"
    assert labels(text, LICENSE_PHRASES) == ["mit", "mit", "cc-by-nc-sa", "cc-by-nc"]
    assert scan_text("a b a b a", {"a b a": "x"}, [])["found"] == [
        {"label": "x", "strength": 4, "first_word": 0, "words": 3}, {"label": "x", "strength": 4, "first_word": 2, "words": 3}]


def test_reports_agree_with_a_plain_search(spark):
    random.seed(2)
    pieces = ["under", "the", "MIT", "License", "apache", "version", "2", "cc", "BY-NC", "Straße", "4.0", "\n", "ÀB", "\x00"]
    texts = [" ".join(random.choices(pieces, k=random.randrange(60))) for _ in range(300)]
    texts += [None, "", " .. ", "under the mit license " * 5000, "Under\tthe MIT-license", "K cc by nc"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "cc by nc", "y"), (0, texts[0], "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = license_report(scan_licenses(table, LICENSE_PHRASES)).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted((plain_report(i, t) for i, t, _ in rows), key=str)
    for row in got:
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == (row["labels"] != "")
    assert license_report(scan_licenses(table.limit(0), LICENSE_PHRASES)).collect() == []


def test_every_document_is_scanned(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    got = document_licenses(spark, sf_small).collect()
    assert {tuple(r)[:6] for r in got} == {plain_report(d["doc_id"], d["text"]) for d in documents}
    assert len(got) == len(documents)
