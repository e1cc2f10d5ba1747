"""Passages that repeat across documents, by compact windows of min-hashes.

A text is its sequence of hashed five-word shingles.  Under a hash function, all
passages of one length whose smallest hash lies at the same place form a compact
window; these are the wide nodes of the Cartesian tree over the hashes, and a
running minimum yields them from left to right.  A text of n words has about
2n / length windows for each function instead of n passages.

Windows with the same minimum in different documents are the candidates.  Where
the windows of enough hash functions overlap, a section of the text is likely to
repeat; sections are then compared shingle by shingle with the first document
that has their minima, and with the first that has the same words between them,
and the passages similar enough are returned.

The first document with a minimum can be a less similar version of the text.
Similar passages always have a long run of words in common, so where a run that
earlier documents have too is not part of a passage found, the section is also
compared with those documents, one after another, until it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.columns import unused_name
from tablelearn.llm.packing import order_part, rank_within
from tablelearn.sources.tables import checkpointed

SHINGLE = 5
FUNCTIONS = 4
AGREE = 2
NEXT_HOLDERS = 4
FILTER_BITS = 27
PLACE = np.uint64((1 << 28) - 1)

_random = np.random.Generator(np.random.PCG64(7))
WORD_CODES = _random.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
SEEDS = _random.integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64) | np.uint64(1)
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

RUN_COLUMNS = ["key", "around", "doc_id", "start", "first_word", "last_word", "open"]
PASSAGE_SCHEMA = "doc_id long, start_word int, words int, first_doc_id long, first_start_word int, similarity double, content long"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A hash of every word, from its bytes taken eight at a time."""
    data = b" ".join([*words, bytes(8)])
    starts = np.r_[0, np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1]
    left = np.diff(starts) - 1
    at = starts[:-1]
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    found = mix((eight[at] & FIRST_BYTES[np.minimum(left, 8)]) + left.astype(np.uint64))
    longer = np.flatnonzero(left > 8)
    while len(longer):
        at, left = at + 8, left - 8
        found[longer] = mix(found[longer] ^ (eight[at[longer]] & FIRST_BYTES[np.minimum(left[longer], 8)]))
        longer = longer[left[longer] > 8]
    return found


def shingles(text: str) -> np.ndarray:
    """The hash of every run of five words, in any case and spacing."""
    words = text.lower().encode("utf-8", "surrogatepass").split()
    if len(words) < SHINGLE:
        return np.empty(0, np.uint64)
    word = word_hashes(words)
    n = len(words) - SHINGLE + 1
    return mix(sum(word[i : i + n] * WORD_CODES[i] for i in range(SHINGLE)))


def content_hash(hashes: np.ndarray) -> int:
    """A hash of the text that has these 32-bit shingle hashes, whatever surrounds it."""
    return int(hashes.sum(dtype=np.int64))


def running_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row, along the last axis."""
    n, reach = values.shape[-1] - width + 1, 1
    while 2 * reach <= width:
        values = np.minimum(values[..., :-reach], values[..., reach:])
        reach *= 2
    return np.minimum(values[..., :n], values[..., width - reach : width - reach + n])


def windows(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first, last) of the compact windows of all hash functions.

    The passages of ``width`` shingles that start at ``first`` to ``last`` share
    their smallest hash.  The key also covers the five words behind it, so that
    a common phrase alone joins nothing.
    """
    if len(hashes) < width:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    place = np.arange(len(hashes), dtype=np.uint64)
    least = running_min((hashes * SEEDS[:, None] & ~PLACE) | place, width)
    begins = np.ones(least.shape, bool)
    np.not_equal(least[:, 1:], least[:, :-1], out=begins[:, 1:])
    function, first = np.nonzero(begins)
    last = np.r_[first[1:] - 1, -1]
    last[last < 0] = least.shape[1] - 1
    at = (least[function, first] & PLACE).astype(np.int64)
    behind = np.where(at + SHINGLE < len(hashes), hashes[np.minimum(at + SHINGLE, len(hashes) - 1)], 0)
    return mix(hashes[at] ^ mix(behind + SEEDS[function])), first, last


def exact_keys(hashes: np.ndarray, width: int) -> np.ndarray:
    """A key of every passage of ``width`` shingles, for finding those repeated word for word.

    It hashes all shingles between the outermost of the passage's smallest hashes.
    They lie inside the passage, so equal passages have equal keys whatever
    surrounds them, while copies edited in between have others.
    """
    first, last = outermost(hashes, width)
    return np.unique(span_keys(hashes, first, last + 1))


def outermost(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the first and last of the smallest hashes of every passage, each pair once in a row."""
    place = np.arange(len(hashes), dtype=np.uint64)
    least = running_min((hashes * SEEDS[:, None] & ~PLACE) | place, width) & PLACE
    first, last = least.min(axis=0).astype(np.int64), least.max(axis=0).astype(np.int64)
    new = np.r_[True, (first[1:] != first[:-1]) | (last[1:] != last[:-1])]
    return first[new], last[new]


def span_keys(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A key of all shingles from each ``start`` to before its ``end``."""
    total = np.r_[np.uint64(0), np.cumsum(hashes, dtype=np.uint64)]
    return mix(total[end] - total[start])


def shared_run(width: int, similarity: float) -> int:
    """How many shingles in a row any two similar passages of ``width`` shingles have in common.

    A changed place inside a passage takes at least ``SHINGLE`` - 1 shingles, so
    the few that may differ leave room for few such places.
    """
    needed = needed_shingles(width, similarity)
    return -(-needed // ((width - needed) // (SHINGLE - 1) + 1))


def needed_shingles(width: int, similarity: float) -> int:
    """How many of ``width`` shingles two passages of the given Jaccard similarity share."""
    return int(np.ceil(width * 2 * similarity / (1 + similarity)))


def sections(hashes: np.ndarray, width: int, repeats: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(start, end, keys) where repeated windows of at least ``AGREE`` functions overlap.

    The keys are those of the windows and of the passages in them.  A section goes
    on for five shingles, because the key of a window that ends with a repeated
    passage also covers words behind it.
    """
    key, first, last = windows(hashes, width)
    hit = in_table(repeats, key)
    key, first, last = key[hit], first[hit], last[hit]
    if len(key) < AGREE:
        return
    change = np.zeros(len(hashes) - width + 2, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + 1, -1)
    enough = np.r_[False, np.cumsum(change)[:-1] >= AGREE, False]
    edges = np.flatnonzero(enough[1:] != enough[:-1])
    for start, end in zip(edges[::2], edges[1::2]):
        inside = (first < end) & (last >= start)
        stop = min(int(end) - 1 + width + SHINGLE, len(hashes))
        yield int(start), stop, np.r_[np.unique(key[inside]), exact_keys(hashes[start:stop], width)]


def aligned(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``own`` whose shingle ``other`` has too, and the matching places there.

    A shingle that ``other`` repeats goes with its neighbours: it gets the shift of
    the last shingle before it, or the next one behind it, that has one match only.
    """
    order = np.argsort(other, kind="stable")
    ranked = other[order]
    left, right = np.searchsorted(ranked, own), np.searchsorted(ranked, own, side="right")
    common = np.flatnonzero(right > left)
    place = order[left[common]]
    sure = right[common] - left[common] == 1
    if sure.all():
        return common, place
    sure[0] = True
    shift, at = place - common, np.arange(len(common))
    before = np.maximum.accumulate(np.where(sure, at, 0))
    behind = np.minimum.accumulate(np.where(sure, at, len(at) - 1)[::-1])[::-1]
    for anchor in (behind, before):
        guess = common + shift[anchor]
        fits = (guess >= 0) & (guess < len(other))
        fits[fits] = other[guess[fits]] == own[common[fits]]
        place = np.where(fits, guess, place)
    return common, place


def shared_passages(
    own: np.ndarray, other: np.ndarray, width: int, similarity: float
) -> Iterator[tuple[int, int, int, float]]:
    """(start, end, start in other, similarity) of the passages of ``own`` that ``other`` has too.

    Every ``width`` shingles in a row of such a passage have at least the given
    Jaccard similarity with a passage of ``other``.
    """
    common, place = aligned(own, other)
    if not len(common):
        return
    shift = place - common
    # Words put in or left out move a passage a little; a jump is another passage.
    breaks = np.flatnonzero(np.abs(np.diff(shift)) > width // 4) + 1
    needed = needed_shingles(width, similarity)
    for part in np.split(common, breaks):
        if len(part) < needed:
            continue
        start, size = part[0], part[-1] - part[0] + 1
        has = np.zeros(max(size, width), np.int64)
        has[part - start] = 1
        total = np.r_[0, np.cumsum(has)]
        good = np.r_[False, total[width:] - total[:-width] >= needed, False]
        edges = np.flatnonzero(good[1:] != good[:-1])
        for a, b in zip(edges[::2], edges[1::2]):
            inside = part[(part >= start + a) & (part < start + b - 1 + width)]
            span = int(inside[-1] - inside[0] + 1)
            yield int(inside[0]), int(inside[-1] + 1), int(place[np.searchsorted(common, inside[0])]), len(inside) / (2 * span - len(inside))


def bit_table(keys: DataFrame) -> np.ndarray:
    """A table of 2^27 bits, however many keys there are, with a bit set for each ``key``."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    cells = keys.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("cell")).agg(F.bit_or(bit).alias("bits"))
    found = cells.toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), "<i8")
    table[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint8)


def in_table(table: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set in a ``bit_table``."""
    slot = key >> np.uint64(64 - FILTER_BITS)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def repeated_keys(documents: DataFrame, width: int) -> np.ndarray:
    """The ``bit_table`` of the window keys that occur in two documents or more.

    Keys that share a bit only let more sections through to the comparison.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(windows(shingles(text.as_py() or ""), width)[0]) for text in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), [len(x) for x in found])
            key = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids, pa.int64())], ["key", "doc_id"])

    several = (
        documents.mapInArrow(keys, "key long, doc_id long")
        .groupBy("key")
        .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
        .where("a < b")
    )
    return bit_table(several)


def open_runs(found: DataFrame, passages: DataFrame, width: int, run: int) -> DataFrame:
    """The runs of sections that lie in no passage found though an earlier document has them too.

    Returns key, around, doc_id, start, first_word, last_word and open for every
    section with such a run.  ``open`` is false where the run lies in a passage
    found; the section then only serves others to compare with.  ``around`` is a
    key of all that a passage with this run can hold.
    """
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "words")).alias("spans"))
    joined = found.select("doc_id", "start", "hashes").join(spans, "doc_id", "left")

    def runs(wanted):
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = [np.empty((0, 7), np.int64)]
                for row in batch.to_pylist():
                    hashes = mix(np.frombuffer(row["hashes"], np.uint32).astype(np.uint64))
                    first, last = outermost(hashes, run)
                    key = span_keys(hashes, first, last + 1)
                    if wanted is not None:
                        hit = in_table(wanted.value, key)
                        key, first, last = key[hit], first[hit], last[hit]
                    around = span_keys(hashes, np.maximum(last - width + 1, 0), np.minimum(first + width, len(hashes)))
                    first, last = first + row["start"], last + row["start"] + SHINGLE - 1
                    is_open = np.ones(len(key), bool)
                    for span in row["spans"] or ():
                        is_open &= (first < span["start_word"]) | (last >= span["start_word"] + span["words"])
                    ids = np.full((2, len(key)), [[row["doc_id"]], [row["start"]]])
                    parts.append(np.stack([key.view(np.int64), around.view(np.int64), *ids, first, last, is_open], axis=1))
                rows = np.concatenate(parts)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows.T.copy()], RUN_COLUMNS)

        return joined.mapInArrow(each, ", ".join(f"{x} long" for x in RUN_COLUMNS))

    keys = runs(None).groupBy("key").agg(F.min("doc_id").alias("a"), F.max(F.when(F.col("open") == 1, F.col("doc_id"))).alias("b"))
    return runs(found.sparkSession.sparkContext.broadcast(bit_table(keys.where("a < b"))))


def repeated_passages(documents: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``least_words`` words that an earlier document has too.

    Returns doc_id, start_word, words, content (a hash of the passage),
    first_doc_id, first_start_word and similarity, places counted in words.  Every
    ``least_words`` words of a passage reach ``similarity``; that of a longer one
    as a whole, which its row gives, can lie a little below.  first_doc_id is the smallest doc_id
    compared that has the passage; a passage found in many documents gives one
    row for each of them but the first, not one for each pair.  Parts of a
    passage may be given by several rows.  Repeats within a document do not
    count, nor rows that share a doc_id; where their texts differ, ``content``
    tells to which a passage belongs.  Null texts are empty, and rows without a
    doc_id are ignored, as are other columns.
    """
    width = least_words - SHINGLE + 1
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    repeats = documents.sparkSession.sparkContext.broadcast(repeated_keys(texts, width))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                hashes = shingles(text.as_py() or "")
                for start, end, keys in sections(hashes, width, repeats.value):
                    rows.append((doc_id, start, hashes[start:end].astype(np.uint32).tobytes(), keys.view(np.int64)))
            columns = zip(*rows) if rows else ([], [], [], [])
            types = (pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["doc_id", "start", "hashes", "keys"])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, start, hashes, first_doc, first_start, first_hashes in frame.itertuples(index=False, name=None):
                own, other = (np.frombuffer(x, np.uint32) for x in (hashes, first_hashes))
                for a, b, place, alike in shared_passages(own, other, width, similarity):
                    rows.append((doc_id, start + a, b - a + SHINGLE - 1, first_doc, first_start + place, alike, content_hash(own[a:b])))
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in PASSAGE_SCHEMA.split(", ")])

    found = texts.mapInArrow(cut, "doc_id long, start int, hashes binary, keys array<long>")
    found = checkpointed(found)
    keys = found.select("doc_id", "start", F.explode("keys").alias("key"))
    first = keys.groupBy("key").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    pairs = keys.join(first, "key").select(
        "doc_id", "start", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")
    )
    pairs = pairs.where("doc_id != first_doc_id").distinct()
    own = found.select("doc_id", "start", "hashes").distinct()

    def compared(pairs: DataFrame, own: DataFrame) -> DataFrame:
        other = own.toDF("first_doc_id", "first_start", "first_hashes")
        both = pairs.join(own, ["doc_id", "start"]).join(other, ["first_doc_id", "first_start"])
        columns = ("doc_id", "start", "hashes", "first_doc_id", "first_start", "first_hashes")
        return checkpointed(both.select(*columns).mapInPandas(compare, PASSAGE_SCHEMA))

    passages = compared(pairs, own)
    runs = checkpointed(open_runs(found, passages, width, shared_run(width, similarity)))
    waiting = runs.where("open = 1").select("key", "doc_id", "start", "first_word", "last_word")
    # Where all that a passage can hold is equal, the first document stands for the others.
    holders = runs.groupBy("key", "around").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    holders = holders.select("key", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")).distinct()
    bounds = runs.agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).first()
    part = order_part("first_doc_id", bounds["a"] or 0, bounds["b"] or 0)
    holders = checkpointed(rank_within(holders, "key", ["first_doc_id", "first_start"], "rank", part))
    # How many of a run's holders are earlier documents is at most how many there are.
    waiting = waiting.join(holders.groupBy("key").agg(F.count("*").alias("holders")), "key")
    own = checkpointed(own.join(runs.select("doc_id", "start").distinct(), ["doc_id", "start"], "left_semi"))
    done, more = 0, NEXT_HOLDERS
    while not (waiting := checkpointed(waiting.where(F.col("holders") > done))).isEmpty():
        ranks = F.sequence(F.lit(done).cast("long"), F.least(F.lit(done + more), F.col("holders")) - 1)
        pairs = waiting.withColumn("rank", F.explode(ranks)).join(holders, ["key", "rank"]).where("first_doc_id < doc_id")
        further = compared(pairs.select("doc_id", "start", "first_doc_id", "first_start").distinct(), own)
        passages = passages.unionByName(further)
        spans = further.select(F.col("doc_id").alias("id"), "start_word", (F.col("start_word") + F.col("words")).alias("end_word"))
        inside = (F.col("doc_id") == F.col("id")) & (F.col("first_word") >= F.col("start_word")) & (F.col("last_word") < F.col("end_word"))
        waiting = waiting.join(spans, inside, "left_anti")
        done, more = done + more, more * NEXT_HOLDERS
    earliest = F.min(F.struct("first_doc_id", "first_start_word", "similarity")).alias("first")
    return passages.groupBy("doc_id", "start_word", "words", "content").agg(earliest).select(
        "doc_id", "start_word", "words", "content", "first.*"
    )


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` with the passages of ``passages`` cut out of their texts.

    Other text keeps its spacing; documents without passages stay as they are,
    and so do null and empty texts and rows without a doc_id.  Of rows that share
    a doc_id, each loses only the passages that its own text has.  All columns stay.
    """
    name = unused_name(documents, "_spans")
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "words", "content")).alias(name))

    @F.arrow_udf("string")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            yield pa.array((cut_words(t.as_py(), s.as_py()) for t, s in zip(texts, found)), pa.string())

    joined = documents.join(spans, "doc_id", "left")
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(keep("text", name))
    return joined.withColumn("text", text).select(documents.columns)


def cut_words(text: str | None, spans: list[dict] | None) -> str | None:
    """``text`` without the words of those ``spans`` (start_word, words, content) that it has."""
    if not spans or text is None:
        return text
    hashes = shingles(text).astype(np.uint32)
    ends = ((x, x["start_word"] + x["words"] - SHINGLE + 1) for x in spans)
    spans = [x for x, end in ends if end <= len(hashes) and content_hash(hashes[x["start_word"] : end]) == x["content"]]
    places = [m.span() for m in re.finditer(rb"[^ \t-\r]+", text.encode("utf-8", "surrogatepass"))]
    data, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
    for span in sorted(spans, key=lambda x: x["start_word"]):
        start, end = places[span["start_word"]][0], places[span["start_word"] + span["words"] - 1][1]
        kept.append(data[at : max(at, start)])
        at = max(at, end)
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")
