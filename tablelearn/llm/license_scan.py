"""Licenses named in texts, by ordered signature rules.

A text is taken as its lower-case words.  A signature is tried only on texts that
hold its keyword, so that texts without license words cost one set lookup for each
word.  Where detections overlap, one that lies inside another of equal or greater
strength gives way: "apache license" says nothing beside the "licensed under the
apache license version 2" around it.  Phrases that the caller gives are all found
and never give way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.license_rules import SIGNATURES

GIVEN = 4
CONFIDENCE = {GIVEN: 1.0, 3: 0.95, 2: 0.9, 1: 0.5}
FOUND_TYPE = "struct<n_words: long, found: array<struct<label: string, strength: int, first_word: long, words: long>>>"

# A-Z become lower case; other ASCII characters that are no digits or letters part words.
WORD_BYTES = bytes(x + 32 if 65 <= x <= 90 else x if x > 127 or 48 <= x <= 57 or 97 <= x <= 122 else 32 for x in range(256))


class Rule(NamedTuple):
    label: str
    strength: int
    keyword: bytes
    pattern: re.Pattern


class Detection(NamedTuple):
    start: int
    end: int
    strength: int
    label: str


def read_rules(signatures: str = SIGNATURES) -> list[Rule]:
    """The rules of a text in the form of ``SIGNATURES``."""
    rules, label = [], ""
    for line in signatures.splitlines():
        if line.startswith(" "):
            strength, keyword, pattern = line.split(maxsplit=2)
            whole_words = re.compile(b"(?<= )(?:" + pattern.encode() + b")(?= )")
            rules.append(Rule(label, int(strength), keyword.encode(), whole_words))
        elif line.strip():
            label = line.strip()
    return rules


def phrase_places(words: bytes, phrase: bytes) -> Iterator[int]:
    """Every place where the phrase begins, overlapping ones included."""
    at = words.find(phrase)
    while at >= 0:
        yield at + 1
        at = words.find(phrase, at + 1)


def unsuppressed(detections: list[Detection]) -> list[Detection]:
    """Detections that lie in no other of equal or greater strength; the first of equal ones stays."""
    kept = []
    reach = dict.fromkeys(range(1, GIVEN + 1), -1)  # strength -> where the furthest detection so far ends
    for found in sorted(detections, key=lambda x: (x.start, -x.end, -x.strength)):
        if found.strength == GIVEN or all(reach[s] < found.end for s in range(found.strength, GIVEN + 1)):
            kept.append(found)
        reach[found.strength] = max(reach[found.strength], found.end)
    return kept


def scan_text(text: str, phrases: Mapping[str, str], rules: list[Rule]) -> dict:
    """n_words, and what was found in order of place, as in ``FOUND_TYPE``."""
    parts = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    words, present = b" " + b" ".join(parts) + b" ", set(parts)
    found = []
    for phrase, label in phrases.items():
        looked_for = phrase.encode()
        for at in phrase_places(words, b" " + looked_for + b" "):
            found.append(Detection(at, at + len(looked_for), GIVEN, label))
    for rule in rules:
        if rule.keyword in present:
            found += (Detection(*m.span(), rule.strength, rule.label) for m in rule.pattern.finditer(words))
    rows, place, at = [], 0, 1
    for x in unsuppressed(found):
        place, at = place + words.count(b" ", at, x.start), x.start
        rows.append({"label": x.label, "strength": x.strength, "first_word": place, "words": words.count(b" ", x.start, x.end) + 1})
    return {"n_words": len(parts), "found": rows}


def licenses_in(text: str | Column, phrases: Mapping[str, str]) -> Column:
    """The words of a text and the licenses found in it, as ``FOUND_TYPE``; null counts as empty."""

    @F.arrow_udf(FOUND_TYPE)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = read_rules()
        item = pa.struct({"label": pa.string(), "strength": pa.int32(), "first_word": pa.int64(), "words": pa.int64()})
        for texts in batches:
            yield pa.array((scan_text(x.as_py() or "", phrases, rules) for x in texts), pa.struct({"n_words": pa.int64(), "found": pa.list_(item)}))

    return scan(text)


def scan_licenses(documents: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """doc_id, n_words and the licenses found in every text: label, strength, first_word and words.

    Words are runs of ASCII letters and digits and of all other characters beyond
    ASCII; places count them from 0.  ``phrases`` maps phrases, as lower-case words
    with single spaces, to labels; all their places are found, with strength 4.
    Null texts are empty.  Repeated rows and null ids are kept as they are, other
    columns are ignored.
    """
    scanned = documents.select("doc_id", licenses_in(F.col("text").cast("string"), phrases).alias("scan"))
    return scanned.select("doc_id", "scan.n_words", "scan.found")


def license_report(scanned: DataFrame) -> DataFrame:
    """One row per document of ``scan_licenses``: its phrases' places, all labels, and how sure they are.

    The score is the confidence in the strongest detection, 0 where there is none.
    """
    given = F.filter("found", lambda x: x["strength"] == GIVEN)
    starts = given["first_word"]
    surest = F.array_max(F.col("found")["strength"])
    score = F.lit(0.0)
    for strength, confidence in CONFIDENCE.items():
        score = F.when(surest == strength, confidence).otherwise(score)

    def listed(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(given).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(given).alias("base_labels"),
        listed(F.col("found")).alias("labels"),
        score.alias("score"),
    )
