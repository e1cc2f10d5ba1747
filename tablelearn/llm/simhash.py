"""Near-duplicate documents by SimHash and a binary trie joined with itself.

Fingerprints of 64 bits are linked when at most ``budget`` bits differ.  Sorted
fingerprints are a binary trie: a node is a range that agrees in its leading
bits.  The self-join walks pairs of nodes down the trie together, adds up the
bits in which they differ and drops a pair once that exceeds the budget.

To spread the walk over a cluster, fingerprints first meet in subtries.  Cut
into ``budget + 1`` pieces, two linked fingerprints agree in one piece, and cut
again, the other bits agree in one piece too.  So every fingerprint joins the
subtrie of each such choice of shared bits, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.links import components
from tablelearn.sources.tables import checkpointed

PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash over the XXH64 (seed 42) of word shingles, repeats included; zero without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    first = [0, *(ends + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(first, last)), "<u8", len(last))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[start : start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(documents: DataFrame, shingle_words: int, name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` as a long; a null text has no words."""

    @F.arrow_udf("long")
    def prints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [fingerprint(text.as_py() or "", shingle_words) for text in batch]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return documents.withColumn(name, prints(F.col("text").cast("string")))


def shared_bits(budget: int) -> list[int]:
    """Masks such that two numbers with at most ``budget`` differing bits agree under one of them."""

    def pieces(bits: list[int]) -> list[list[int]]:
        return [part.tolist() for part in np.array_split(np.array(bits), budget + 1)]

    masks = []
    for piece in pieces(list(range(64))):
        rest = [bit for bit in range(64) if bit not in piece]
        masks += [sum(1 << bit for bit in piece + other) for other in pieces(rest)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a`` and ``b``; ``parent`` holds each row's smallest known row."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, high[apart], low[apart])
        while (parent != parent[parent]).any():
            parent[:] = parent[parent]


def join_trie(prints: np.ndarray, groups: np.ndarray, budget: int) -> np.ndarray:
    """The smallest row linked, directly or not, with each row of the same group.

    Rows are sorted by group and, within it, by fingerprint (unsigned).  The
    budget grows from one bit on: node pairs whose rows are connected already
    need no further walk, which keeps dense groups cheap.
    """
    n = len(prints)
    parent = np.arange(n)
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    ends = np.r_[starts[1:], n]
    several = ends - starts > 1
    starts, ends = starts[several], ends[several]
    # zeros[bit][i]: how many of the first i rows have no such bit
    zeros = [np.r_[0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1) == 0)] for bit in range(64)]
    for allowed in range(min(1, budget), budget + 1):
        changes = np.r_[0, np.cumsum(parent[1:] != parent[:-1])]
        stack = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
        while stack:
            bit, pairs = stack.pop()
            a, a_end, b, b_end, differ = pairs
            same = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (parent[a] == parent[b])
            pairs = pairs[:, ~same]
            if not pairs.shape[1]:
                continue
            if pairs.shape[1] > PAIRS_AT_ONCE:
                half = pairs.shape[1] // 2
                stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
                continue
            a, a_end, b, b_end, differ = pairs
            single = (a_end - a == 1) & (b_end - b == 1)
            if single.any():
                x, y = a[single], b[single]
                near = np.bitwise_count(prints[x] ^ prints[y]) <= allowed
                merge(parent, x[near], y[near])
                a, a_end, b, b_end, differ = pairs[:, ~single]
            if not len(a) or bit < 0:
                continue
            a_mid = a + zeros[bit][a_end] - zeros[bit][a]
            b_mid = b + zeros[bit][b_end] - zeros[bit][b]
            other = a != b
            below = np.hstack([
                np.stack([a, a_mid, b, b_mid, differ]),
                np.stack([a_mid, a_end, b_mid, b_end, differ]),
                np.stack([a, a_mid, b_mid, b_end, differ + 1]),
                np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, other],
            ])
            alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= allowed)
            stack.append((bit - 1, below[:, alive]))
    return parent


def linked_fingerprints(prints: DataFrame, budget: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``budget`` bits of each other.

    They connect the same fingerprints as all links would, without listing
    every pair of a dense group.
    """
    masks = shared_bits(budget)
    value = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    spread = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.mask", "key.bits")

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            last = (frame["mask"].to_numpy() == frame["mask"].iat[-1]) & (frame["bits"].to_numpy() == frame["bits"].iat[-1]) if len(frame) else None
            if last is None or (last.all() and held and _same_key(held[-1], frame)):
                held.append(frame)  # a group that goes on through a whole batch
                continue
            yield joined([*held, frame[~last]])
            held = [frame[last]]
        if held:
            yield joined(held)

    def joined(frames: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(frames)
        numbers = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        mask, bits = rows["mask"].to_numpy(np.int64), rows["bits"].to_numpy(np.int64)
        order = np.lexsort((numbers, bits, mask))
        numbers, mask, bits = numbers[order], mask[order], bits[order]
        first = np.r_[True, (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])][: len(numbers)]
        group = np.cumsum(first)
        several = np.bincount(group)[group] > 1
        numbers, group = numbers[several], group[several]
        if not len(numbers):
            return pd.DataFrame({"a": np.array([], np.int64), "b": np.array([], np.int64)})
        root = join_trie(numbers, group, budget)
        linked = root != np.arange(len(root))
        signed = numbers.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[root[linked]]})

    sorted_keys = spread.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
    return sorted_keys.mapInPandas(walk, "a long, b long")


def _same_key(held: pd.DataFrame, frame: pd.DataFrame) -> bool:
    return len(held) > 0 and all(held[x].iat[-1] == frame[x].iat[0] for x in ("mask", "bits"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int, budget: int) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every row of ``documents``.

    component_id is the smallest doc_id that can be reached over links of at
    most ``budget`` differing bits, the row's own included.  Null and empty
    texts have fingerprint zero and are linked like others.  Repeated rows stay;
    a null doc_id never names a group (it is null only if all its rows' are).
    Other columns are ignored.
    """
    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = checkpointed(with_fingerprint(chosen, shingle_words).select("doc_id", "fingerprint"))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    linked = components(linked_fingerprints(distinct, budget)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = rooted.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int, budget: int) -> DataFrame:
    """The rows of ``documents`` whose doc_id names their group; one row per doc_id.

    Rows without a doc_id cannot be told apart and stay.
    """
    groups = near_duplicate_groups(documents, shingle_words, budget)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(documents.columns).unionByName(documents.where("doc_id IS NULL"))
