"""Exact and approximate order statistics that scale past one task.

The exact quantile q_p of n values is the value at 1-based position
``max(1, ceil(p * n))`` in ascending order: the smallest v such that at least
a share p of the values are <= v.  It is always a data value.

Exact quantiles never hold a column's values in one buffer.  Each target
(column, p) keeps an open bracket that contains its answer, starting with the
whole column.  A round takes two approximate quantiles just below and above
the target from the values inside, then counts the rows below, at, between and
above these two.  Either one of them is the answer, or both are excluded and
the bracket shrinks, so the search always ends.  Targets with the same bracket
share one approximation.  Rounds are plain aggregates
over the columns as they are; a value repeated in a third of all rows is only
counted, and nothing but counts and bounds reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)
BRACKET_ACCURACY = 10000


def target_position(p: float, n: int) -> int:
    """1-based position of q_p among n sorted values, computed without float rounding."""
    return max(1, math.ceil(Fraction(repr(float(p))) * n))


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) rows, NULL and NaN left out."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    )
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


@dataclass
class _Target:
    """The value at ``rank`` among the ``inside`` values strictly between ``low`` and ``high``; both unknown at first."""

    column: str
    p: float
    inside: int | None = None
    rank: int | None = None
    low: float | None = None
    high: float | None = None
    answer: float | None = None

    def values(self) -> Column:
        value = F.col(self.column).cast("double")
        within = ~F.isnan(value)
        if self.low is not None:
            within = within & (value > self.low)
        if self.high is not None:
            within = within & (value < self.high)
        return F.when(within, value)

    def near(self, margin: float) -> list[float]:
        """Shares of the values inside that lie just below and above the target."""
        share = self.p if self.inside is None else self.rank / self.inside
        return [max(0.0, share - margin), min(1.0, share + margin)]

    def narrow(self, a: float, b: float, inside: int, below: int, at_a: int, between: int, at_b: int) -> None:
        if self.inside is None:
            self.inside, self.rank = inside, target_position(self.p, inside)
        if not inside:
            return
        if self.rank <= below:
            self.high, self.inside = a, below
        elif self.rank <= below + at_a:
            self.answer = a
        elif self.rank <= below + at_a + between:
            self.low, self.high, self.inside = a, b, between
            self.rank -= below + at_a
        elif self.rank <= below + at_a + between + at_b:
            self.answer = b
        else:
            self.low = b
            self.inside -= below + at_a + between + at_b
            self.rank -= below + at_a + between + at_b


def _bounds(df: DataFrame, targets: Sequence[_Target], accuracy: int) -> list[tuple]:
    """(target, value just below, value just above) of every target; no values where its column has none."""
    brackets: dict[tuple, list[_Target]] = {}
    for t in targets:
        brackets.setdefault((t.column, t.low, t.high), []).append(t)
    shares = [[x for t in sharing for x in t.near(3.0 / accuracy)] for sharing in brackets.values()]
    found = df.agg(
        *[F.percentile_approx(sharing[0].values(), s, accuracy) for sharing, s in zip(brackets.values(), shares)]
    ).first()
    return [
        (t, *(values[2 * i : 2 * i + 2] if values else (None, None)))
        for sharing, values in zip(brackets.values(), found)
        for i, t in enumerate(sharing)
    ]


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = DEFAULT_PROBABILITIES,
    accuracy: int = BRACKET_ACCURACY,
) -> dict[tuple[str, float], float | None]:
    """Exact q_p for every (column, p); None when the column has no values."""
    columns = list(dict.fromkeys(columns))
    targets = [_Target(c, float(p)) for c in columns for p in probabilities]
    while unknown := [t for t in targets if t.inside != 0 and t.answer is None]:
        bounds = _bounds(df, unknown, accuracy)
        counts = []
        for t, a, b in bounds:
            v = t.values()
            parts = (v < a, v == a, (v > a) & (v < b), (v == b) & F.lit(a != b))
            counts += [F.count(v), *[F.count_if(x) for x in parts]]
        found = df.agg(*counts).first()
        for i, (t, a, b) in enumerate(bounds):
            t.narrow(a, b, *found[5 * i : 5 * i + 5])
    return {(t.column, t.p): t.answer for t in targets}


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = DEFAULT_PROBABILITIES,
    relative_error: float = 0.01,
) -> dict[tuple[str, float], float | None]:
    """Single-pass quantiles whose rank is within ``relative_error * n`` of the target.

    ``relative_error == 0`` gives the exact answer.
    """
    if relative_error <= 0:
        return exact_quantiles(df, columns, probabilities)
    accuracy = max(1, math.ceil(1.0 / relative_error))
    probs = [float(p) for p in probabilities]
    values = _long_values(df, columns)
    rows = {
        r["column_name"]: r["qs"]
        for r in values.groupBy("column_name").agg(F.percentile_approx("value", probs, accuracy).alias("qs")).collect()
    }
    out: dict[tuple[str, float], float | None] = {}
    for c in columns:
        for i, p in enumerate(probs):
            out[(c, p)] = rows[c][i] if c in rows else None
    return out


def quantile_frame(
    spark: SparkSession, values: dict[tuple[str, float], float | None], columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Quantile results as (column_name, p, value) rows."""
    schema = "column_name string, p double, value double"
    rows = [(c, float(p), values[(c, float(p))]) for c in columns for p in probabilities]
    return spark.createDataFrame(rows, schema)
