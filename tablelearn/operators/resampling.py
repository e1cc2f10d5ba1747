"""How certain fitted weights are: refits on many resamples of the rows, in one pass.

In a resample drawn with replacement, every row occurs a Poisson number of times,
one on average.  The numbers come from a hash of the row's key and the seed, so that
they do not depend on how rows are dealt to tasks.  Each task adds its rows to the
moments of all resamples at once; what it hands on has the size of the resamples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 2048
# How often a row occurs, for each of the 2^16 values of a hash's 16 bits.
_chances = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
OCCURRENCES = np.searchsorted(_chances, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)


def occurrences(hashes: np.ndarray, resamples: int) -> np.ndarray:
    """(row, resample) -> how often the row occurs there."""
    x = hashes.astype(np.uint64)[:, None] + np.arange(1, -(-resamples // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return OCCURRENCES[(x ^ (x >> np.uint64(31))).view(np.uint16)[:, :resamples]]


def products(columns: np.ndarray) -> np.ndarray:
    """1, every column, and every product of two columns; rows with a missing value count nothing."""
    usable = np.isfinite(columns).all(axis=1)
    x = np.column_stack([usable, np.where(usable[:, None], columns, 0.0)])
    first, second = np.triu_indices(x.shape[1])
    return x[:, first] * x[:, second]


def resampled_weights(
    rows: DataFrame, key: str, features: Sequence[str], label: str, center: Sequence[float], resamples: int, seed: int
) -> np.ndarray:
    """Least-squares weights, (resample, intercept and features), of each resample of ``rows``.

    ``center`` holds a value near the mean of each feature and of the label; it
    keeps the sums small.  Resamples that happen to be empty are left out.
    """
    names, center = [*features, label], np.array(center, float)
    size = (len(names) + 1) * (len(names) + 2) // 2
    sums = [f"s{i}" for i in range(size)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((resamples, size))
        for batch in batches:
            hashes = batch["hash"].to_numpy().view(np.uint64)
            values = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in names]) - center
            for at in range(0, len(hashes), ROWS_AT_ONCE):
                part = slice(at, at + ROWS_AT_ONCE)
                total += occurrences(hashes[part], resamples).T @ products(values[part])
        columns = [pa.array(np.arange(resamples, dtype=np.int32)), *map(pa.array, total.T.copy())]
        yield pa.RecordBatch.from_arrays(columns, ["resample", *sums])

    hashed = rows.select(F.xxhash64(F.lit(seed), key).alias("hash"), *(F.col(c).cast("double").alias(c) for c in names))
    added = hashed.mapInArrow(add, "resample int, " + ", ".join(f"{s} double" for s in sums))
    found = added.groupBy("resample").agg(*(F.sum(s).alias(s) for s in sums)).orderBy("resample").toPandas()
    moments = np.zeros((len(found), len(names) + 1, len(names) + 1))
    first, second = np.triu_indices(len(names) + 1)
    moments[:, first, second] = moments[:, second, first] = found[sums].to_numpy()
    moments = moments[moments[:, 0, 0] > 0]
    mean = moments[:, 0, 1:] / moments[:, :1, 0]
    spread = moments[:, 1:, 1:] / moments[:, :1, :1] - mean[:, :, None] * mean[:, None]
    weights = np.einsum("nij,nj->ni", np.linalg.pinv(spread[:, :-1, :-1], hermitian=True), spread[:, :-1, -1])
    mean = mean + center
    return np.column_stack([mean[:, -1] - (weights * mean[:, :-1]).sum(axis=1), weights])
