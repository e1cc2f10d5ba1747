"""The jobs over whole tables, against plain Python over the same tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tablelearn.llm import queries
from tablelearn.sources.tables import read_table


@pytest.fixture(scope="module")
def documents(spark, sf_small):
    return {r["doc_id"]: r["text"] or "" for r in read_table(spark, sf_small, "documents").collect()}


@pytest.fixture(scope="module")
def pages(spark, sf_small):
    return {r["page_id"]: r for r in read_table(spark, sf_small, "pages").collect()}


@pytest.fixture(scope="module")
def vectors(spark, sf_small):
    rows = read_table(spark, sf_small, "embeddings").collect()
    column = next(x for x, value in rows[0].asDict().items() if isinstance(value, list))
    return {r["vec_id"]: np.array(r[column], np.float64) for r in rows if r[column] and None not in r[column] and np.isfinite(r[column]).all()}


def best(vectors, query_id, k):
    """The k highest inner products with a query, ties to smaller ids."""
    scores = [(-float(vectors[query_id] @ x), i) for i, x in vectors.items() if i != query_id]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def by_query(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found[r["query_id"]].append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_nearest_vectors(spark, sf_small, vectors):
    vectors = {i: x for i, x in vectors.items() if x.any()}
    got = by_query(queries.nearest_vectors(spark, sf_small).collect())
    assert set(got) == {i for i in vectors if i % 20 == 0}
    hits = 0
    for query_id, found in got.items():
        assert len(found) == min(20, len(vectors) - 1)
        assert all(abs(score - vectors[query_id] @ vectors[i]) < 1e-9 for i, score in found)
        hits += len({i for i, _ in found} & {i for i, _ in best(vectors, query_id, 20)})
    assert hits >= 0.9 * sum(map(len, got.values()))


def test_top_vectors(spark, sf_small, vectors):
    whole = {i: np.floor(256 * x) for i, x in vectors.items()}
    got = by_query(queries.top_vectors(spark, sf_small).collect())
    assert got == {i: best(whole, i, 5) for i in whole if i % 50 == 0}


def test_document_quality(spark, sf_mid):
    rows = queries.document_quality(spark, sf_mid).collect()
    documents = Counter(r["doc_id"] for r in read_table(spark, sf_mid, "documents").select("doc_id").collect())
    assert Counter(r["doc_id"] for r in rows) == documents
    labels = {r["doc_id"]: r["quality"] for r in read_table(spark, sf_mid, "labels").collect()}
    right = {0: [], 1: []}
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)
        if r["held_out"] and labels.get(r["doc_id"]) is not None:
            right[labels[r["doc_id"]]].append(r["predicted"] == labels[r["doc_id"]])
    assert all(sum(x) >= 0.9 * len(x) > 0 for x in right.values())


def fingerprint(text):
    lower = text.translate({c: c + 32 for c in range(65, 91)})
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, sf_small, documents):
    prints = {i: fingerprint(text) for i, text in documents.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= least < group[a]
            group[a] = min(group[a], least)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.near_duplicates(spark, sf_small).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_packed_documents(spark, sf_small, documents):
    library = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    rows = queries.packed_documents(spark, sf_small).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(documents)
    for doc_id, parts in pieces.items():
        ids = np.array([*library.encode(documents[doc_id], add_special_tokens=False).ids, 2], "<u4")
        parts.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in parts] == list(range(-(-len(ids) // 1024)))
        assert [r["start"] for r in parts] == [sum(x["length"] for x in parts[:i]) for i in range(len(parts))]
        assert sum(r["length"] for r in parts) == len(ids)
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in parts)
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 1024
    assert len(sequences) <= 1.02 * -(-sum(r["length"] for r in rows) // 1024) + 1


def test_encoded_documents(spark, sf_small, documents):
    library = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = queries.encoded_documents(spark, sf_small).collect()
    assert len(rows) == len(documents)
    for r in rows:
        ids = library.encode(documents[r["doc_id"]], add_special_tokens=False).ids
        want = (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == want


def test_archived_pages(spark, sf_small, pages):
    payloads = {i: (r["html"] or "").encode() for i, r in pages.items()}
    last = {}
    for i in sorted(payloads):
        last[payloads[i]] = i
    rows = queries.archived_pages(spark, sf_small).collect()
    assert len(rows) == len(pages)
    for r in rows:
        data = payloads[r["page_id"]]
        again = len(data) >= 1000 and last[data] != r["page_id"]
        want = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last[data] if again else None)
        assert tuple(r)[1:] == want


def test_passages_repeated_word_for_word(spark, sf_small, documents):
    first, repeats = {}, defaultdict(set)
    for doc_id in sorted(documents):
        words = documents[doc_id].lower().split()
        for i in range(len(words) - 49):
            passage = tuple(words[i : i + 50])
            if first.setdefault(passage, doc_id) != doc_id:
                repeats[doc_id].update(range(i, i + 50))
    found = defaultdict(set)
    for r in queries.passages_in_several_documents(spark, sf_small).collect():
        # Every 50 words of a longer passage are similar enough; the whole can lie a little below.
        assert r["similarity"] >= (0.8 if r["words"] <= 50 else 0.65) and r["first_doc_id"] < r["doc_id"]
        found[r["doc_id"]].update(range(r["start_word"], r["start_word"] + r["words"]))
    covered = sum(len(places & found[i]) for i, places in repeats.items())
    assert repeats and covered >= 0.99 * sum(map(len, repeats.values()))


def test_judged_urls(spark, sf_small, pages):
    rows = queries.judged_urls(spark, sf_small).collect()
    assert Counter(r["page_id"] for r in rows) == Counter(list(pages))
    for r in rows:
        host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", pages[r["page_id"]]["url"] or "://").groups()
        host = host.lower()
        fits = [x for x in queries.URL_RULES if f".{host}".endswith("." + x.partition("/")[0]) and path.startswith("/" + x.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == queries.URL_RULES[rule] if rule else r["verdict"] in ("allow", "block")
