"""Key-hashed train/holdout splits and Bernoulli samples.

Both depend only on each row's key (see ``functions.hashing``), never on
partitioning or file order, and are plain projections: no shuffle, no
random-number state.  Splits and samples use different salts so that a
sample's holdout is not empty for small fractions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import key_unit_hash

SPLIT_SALT = "split"
SAMPLE_SALT = "sample"


def split_label(key: str, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                names: Sequence[str] = ("train", "test")) -> Column:
    """Split name of a row: the first cumulative weight its key hash falls under."""
    total = float(sum(weights))
    h = key_unit_hash(key, SPLIT_SALT, seed)
    expr = None
    cum = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        cum += float(w) / total
        expr = F.when(h < cum, F.lit(name)) if expr is None else expr.when(h < cum, F.lit(name))
    last = F.lit(names[len(weights) - 1])
    return last if expr is None else expr.otherwise(last)


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Rows whose key hash is below ``fraction``; samples are nested in the fraction."""
    return df.where(key_unit_hash(key, SAMPLE_SALT, seed) < F.lit(float(fraction)))


def sample_hash(key: str, seed: int = 42) -> Column:
    return key_unit_hash(key, SAMPLE_SALT, seed)
