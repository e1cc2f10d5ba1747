"""Packing and byte-pair encoding against the tokenizers library and plain checks."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablelearn.llm.packing import byte_encoder, order_part, pack_pieces, plan_slots, token_pieces
from tablelearn.llm.rank_array_bpe import WordEncoder, decode_ids, encode_texts
from tablelearn.sources.tables import checkpointed

FILES = {x: os.path.join(os.environ["TOKENIZER_DIR"], f"{x}.json") for x in ("byte_bpe_50k", "word_bpe_49k")}


def word_ids(settings):
    encode = WordEncoder(settings).encode
    return lambda text: np.frombuffer(encode(text), "<i4").tolist()


def texts():
    chars = random.Random(1)
    ranges = [(9, 14), (32, 127), (32, 127), (0xA0, 0x250), (0x391, 0x3CA), (0x2010, 0x2040), (0x4E00, 0x4F00), (0x1F600, 0x1F640)]
    mixed = ["".join(chr(chars.randrange(*chars.choice(ranges))) for _ in range(60)) for _ in range(400)]
    named = ["", " ", "\n\n x", "don't I'LL We'Ve", "ΟΔΟΣ İstanbul", "é", "a<|endoftext|>B <|startoftext|>", "<|", "x" * 3000, "word " * 1500]
    return named + mixed


@pytest.mark.parametrize("name, encoder", [("byte_bpe_50k", byte_encoder), ("word_bpe_49k", word_ids)])
def test_ids_are_those_of_the_tokenizers_library(name, encoder):
    with open(FILES[name], encoding="utf-8") as file:
        encode = encoder(file.read())
    library = Tokenizer.from_file(FILES[name])
    for text in texts():
        assert encode(text) == library.encode(text, add_special_tokens=False).ids


def test_round_trip_as_columns(spark):
    library = Tokenizer.from_file(FILES["word_bpe_49k"])
    rows = [(i, t, 1) for i, t in enumerate([None, *texts()[:40]])]
    df = spark.createDataFrame(rows, "doc_id long, text string, settings int")
    got = decode_ids(encode_texts(df, FILES["word_bpe_49k"]), FILES["word_bpe_49k"]).collect()
    for row in got:
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)


def test_very_long_blank_runs_and_words(spark):
    pick = random.Random(4)
    long_word = "".join(pick.choice("aeionrst") for _ in range(40_000))
    for name, encoder, long_texts in (
        ("byte_bpe_50k", byte_encoder, [" " * 1_000_000, "a" + "\n " * 40_000 + "b"]),
        ("word_bpe_49k", word_ids, [long_word, long_word[:600] + "é" + long_word[600:1300], "x" * 5000]),
    ):
        with open(FILES[name], encoding="utf-8") as file:
            encode = encoder(file.read())
        library = Tokenizer.from_file(FILES[name])
        for text in long_texts:
            assert encode(text) == library.encode(text, add_special_tokens=False).ids


def test_parts_follow_the_order_of_any_longs(spark):
    for ids in ([-9 * 10**18, -5, 0, 7, 9 * 10**18], [2**63 - 3, 2**63 - 2, 2**63 - 1], [-(2**63), 2**63 - 1], [-3, 2]):
        df = spark.createDataFrame([(i,) for i in ids], "id long")
        parts = [r[0] for r in df.orderBy("id").select(order_part("id", ids[0], ids[-1])).collect()]
        assert parts == sorted(parts) and parts[0] == 0 and parts[-1] <= 1025 and len(set(parts)) > 1


@pytest.mark.parametrize("capacity", [1, 7, 100])
def test_plan_fills_sequences_without_overlap(capacity):
    counts = {n: random.Random(n).randrange(1, 60) for n in range(1, capacity + 1)}
    used, ranks = defaultdict(list), defaultdict(int)
    for length, first, end, each, sequence, offset in plan_slots(counts, capacity):
        assert first == ranks[length]
        ranks[length] = end
        for rank in range(end - first):
            used[sequence + rank // each].append((offset + rank % each * length, length))
    assert ranks == counts
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    least = -(-sum(n * c for n, c in counts.items()) // capacity)
    assert len(used) <= 1.05 * least + 1
    assert sorted(used) == list(range(len(used)))


def test_documents_take_their_slots(spark):
    rows = [(i, t, -1) for i, t in enumerate([None, *texts()])] + [(3, texts()[2], -1)] * 2 + [(None, "x", 0)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, rank int")
    pieces = checkpointed(token_pieces(df, FILES["byte_bpe_50k"], 2, 64).withColumnRenamed("ids", "rank_ids"))
    packed = pack_pieces(pieces, 64, ["doc_id", "piece", "start", "rank_ids"]).collect()
    assert len(packed) == pieces.count()
    library = Tokenizer.from_file(FILES["byte_bpe_50k"])
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in packed:
        assert len(row["rank_ids"]) == 4 * row["length"]
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        if row["doc_id"] not in (None, 3):
            documents[row["doc_id"]].append(row)
    for doc_id, text, _ in rows[:-4]:
        if doc_id in documents:
            parts = sorted(documents[doc_id], key=lambda r: r["piece"])
            ids = b"".join(r["rank_ids"] for r in parts)
            want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
            assert ids == b"".join(x.to_bytes(4, "little") for x in want)
            assert all(r["length"] == 64 for r in parts[1:])
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64


def test_empty_table(spark):
    empty = token_pieces(spark.createDataFrame([], "doc_id long, text string"), FILES["byte_bpe_50k"], 2, 64)
    assert pack_pieces(empty, 64, ["doc_id", "piece"]).count() == 0
