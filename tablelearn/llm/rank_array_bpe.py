"""Byte-pair encoding with a contiguous array of ranks per word, and decoding.

Words are short, so no heap or linked list is kept: two arrays hold where the
parts of a word begin and the rank of joining each part with the next.  The
lowest rank is found by a scan, the boundary behind it deleted, and the ranks
on both sides of it refreshed, until no two neighbours can be joined.  Only words
too long for repeated scans keep their ranks in a heap.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from tablelearn.llm.packing import byte_letters

NO_MERGE = 1 << 30
KEPT = 200_000
LONG_WORD = 500
TEXTS_AT_ONCE = 500


class Remembered(dict):
    """Results of ``find`` by argument; emptied when full, so that memory stays bounded."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        if len(self) >= KEPT:
            self.clear()
        found = self[key] = self.find(key)
        return found


class WordEncoder:
    """Ids of texts under a lower-casing word-end BPE file of the tokenizers library.

    Ids are held as little-endian 32-bit bytes, which join into a text's ids.
    """

    def __init__(self, tokenizer_json: str) -> None:
        settings = json.loads(tokenizer_json)
        model = settings["model"]
        vocab: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        self.special = {x["content"]: x["id"] for x in settings["added_tokens"]}
        self.tokens = {i: token for token, i in (vocab | self.special).items()}
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.joined = [vocab[a + b] for a, b in model["merges"]]
        letters = {byte: letter for letter, byte in byte_letters().items()}
        self.inner = [vocab[letters[byte]] for byte in range(256)]
        self.final = [vocab[letters[byte] + end] for byte in range(256)]
        split = next(x for x in settings["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.split_words = regex.compile(split["pattern"]["Regex"]).findall
        self.lower = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str
        self.split_like_library = pre_tokenizers.Split(
            Regex(split["pattern"]["Regex"]), split["behavior"].lower(), split["invert"]
        ).pre_tokenize_str
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.words = Remembered(self.word)
        self.chunks = Remembered(self.chunk)

    def word(self, word: str) -> bytes:
        """The ids of one word."""
        data = word.encode()
        parts = [self.inner[byte] for byte in data]
        parts[-1] = self.final[data[-1]]
        if len(parts) > LONG_WORD:
            return self.long_word(parts)
        rank = self.ranks.get
        joins = [rank(a << 32 | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while joins and (lowest := min(joins)) < NO_MERGE:
            at = joins.index(lowest)
            parts[at] = self.joined[lowest]
            del parts[at + 1], joins[at]
            if at:
                joins[at - 1] = rank(parts[at - 1] << 32 | parts[at], NO_MERGE)
            if at < len(joins):
                joins[at] = rank(parts[at] << 32 | parts[at + 1], NO_MERGE)
        return np.array(parts, "<i4").tobytes()

    def long_word(self, parts: list[int]) -> bytes:
        """The ids of a word given as those of its bytes, with the ranks in a heap."""
        n = len(parts)
        before, behind = list(range(-1, n - 1)), list(range(1, n + 1))
        rank = self.ranks.get
        joins = [rank(a << 32 | b, NO_MERGE) for a, b in zip(parts, parts[1:])] + [NO_MERGE]
        heap = [(join, at) for at, join in enumerate(joins) if join < NO_MERGE]
        heapify(heap)
        while heap:
            lowest, at = heappop(heap)
            if joins[at] != lowest:
                continue  # one of the two parts has been joined since
            gone = behind[at]
            parts[at], parts[gone], joins[gone] = self.joined[lowest], -1, NO_MERGE
            behind[at] = behind[gone]
            if behind[at] < n:
                before[behind[at]] = at
            for left in (before[at], at):
                if left < 0:
                    continue
                right = behind[left]
                joins[left] = rank(parts[left] << 32 | parts[right], NO_MERGE) if right < n else NO_MERGE
                if joins[left] < NO_MERGE:
                    heappush(heap, (joins[left], left))
        return np.array([x for x in parts if x >= 0], "<i4").tobytes()

    def chunk(self, chunk: str) -> bytes:
        """The ids of what stands between two spaces: a word, its punctuation, or more."""
        if chunk.isascii():
            return b"".join(map(self.words.__getitem__, self.split_words(chunk.lower())))
        # What is a letter, and its small form, depends on the version of Unicode, so the library decides.
        return b"".join(self.words[word] for word, _ in self.split_like_library(self.lower(chunk)))

    def encode(self, text: str) -> bytes:
        if "<|" not in text:
            return b"".join(map(self.chunks.__getitem__, text.replace("\n", " ").split(" ")))
        parts = self.split_special(text)
        parts[::2] = [b"".join(map(self.chunks.__getitem__, x.split(" "))) for x in parts[::2]]
        parts[1::2] = [self.special[x].to_bytes(4, "little") for x in parts[1::2]]
        return b"".join(parts)


@functools.cache
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each worker process, so that known words carry over between tasks."""
    return WordEncoder(tokenizer_json)


def _settings(table: DataFrame, tokenizer_path: str):
    with open(tokenizer_path, encoding="utf-8") as file:
        return table.sparkSession.sparkContext.broadcast(file.read())


def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows a few at a time, so that a task holds the results of few texts."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch[start : start + TEXTS_AT_ONCE]


def encode_texts(table: DataFrame, tokenizer_path: str, text_col: str = "text", name: str = "ids") -> DataFrame:
    """Add the token ids of whole texts as an int array; a null text counts as empty."""
    settings = _settings(table, tokenizer_path)

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = word_encoder(settings.value).encode
        for part in parts(texts):
            found = [encode(text.as_py() or "") for text in part]
            ends = np.cumsum([0, *map(len, found)]) // 4
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return table.withColumn(name, ids(F.col(text_col).cast("string")))


def decode_ids(table: DataFrame, tokenizer_path: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text of token ids; null ids count as none.  Special tokens are kept."""
    settings = _settings(table, tokenizer_path)

    @F.arrow_udf("string")
    def text(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = word_encoder(settings.value).tokens
        strings = pa.array([tokens.get(i) for i in range(max(tokens) + 1)])
        for part in parts(ids):
            yield joined(strings, part)

    def joined(strings: pa.Array, ids: pa.Array) -> pa.Array:
        """The tokens' strings with spaces between them, as the file names no decoder."""
        ids = pc.fill_null(ids, pa.scalar([], ids.type)) if ids.null_count else ids
        ends = np.cumsum([0, *pc.list_value_length(ids).to_pylist()])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), strings.take(ids.flatten()))
        return pc.binary_join(lists, " ")

    return table.withColumn(name, text(F.col(ids_col)))
