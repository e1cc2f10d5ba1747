"""Exact least squares over a few named numeric columns.

For a handful of features the normal equations need only first and second
moments, which Spark computes in one pass of built-in aggregates with
map-side partial aggregation (``avg``, ``covar_pop``, or sums of products
when there is no intercept).  The d x d system is solved on the driver; its
size depends on the number of features, never on the rows.  A few fits that
share one input (train/holdout variants) are done in the same pass with
conditional aggregates; many fits over unions of row groups (a learning
curve over nested samples) merge the groups' moments on the driver
(``Moments``), after one grouped pass.

Scoring is a plain Column expression ``b + sum(w_i * x_i)``, so it stays in
generated code and a NULL input gives a NULL prediction.  Wide sparse
features (hundreds of columns) are fitted with ``pyspark.ml`` instead; see
``operators.models``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LinearModel:
    """Fitted ``label ~ intercept + sum(coefficients * features)``."""

    name: str
    features: list[str]
    intercept: float | None
    coefficients: list[float | None]
    train_rows: int

    @property
    def fitted(self) -> bool:
        return self.intercept is not None

    def prediction(self, columns: Sequence[str | Column] | None = None) -> Column:
        """Prediction expression over ``columns`` (default: the feature names)."""
        if not self.fitted:
            raise ValueError(f"model {self.name!r} has no fitted weights")
        cols = [F.col(c) if isinstance(c, str) else c for c in (columns or self.features)]
        expr = F.lit(float(self.intercept))
        for w, c in zip(self.coefficients, cols):
            expr = expr + F.lit(float(w)) * c
        return expr


def _masked(c: str, mask: Column | None) -> Column:
    return F.col(c) if mask is None else F.when(mask, F.col(c))


def _moment_aggs(tag: str, features: Sequence[str], label: str, mask: Column | None, fit_intercept: bool) -> list[Column]:
    usable = F.lit(True) if mask is None else mask
    for c in list(features) + [label]:
        usable = usable & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    cols = list(features) + [label]
    aggs = [F.count_if(usable).alias(f"{tag}_n")]
    for i, a in enumerate(cols):
        aggs.append(F.avg(_masked(a, usable)).alias(f"{tag}_m{i}"))
        for j in range(i, len(cols)):
            b = cols[j]
            if fit_intercept:
                aggs.append(F.covar_pop(_masked(a, usable), _masked(b, usable)).alias(f"{tag}_c{i}_{j}"))
            else:
                aggs.append(F.sum(_masked(a, usable) * _masked(b, usable)).alias(f"{tag}_c{i}_{j}"))
    return aggs


def _solve(row, tag: str, name: str, features: Sequence[str], fit_intercept: bool) -> LinearModel:
    d = len(features)
    n = row[f"{tag}_n"] or 0
    if n == 0:
        return LinearModel(name, list(features), None, [None] * d, 0)
    m = np.array([row[f"{tag}_m{i}"] for i in range(d + 1)], dtype=float)
    cov = np.zeros((d + 1, d + 1))
    for i in range(d + 1):
        for j in range(i, d + 1):
            v = row[f"{tag}_c{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else v
    a, b = cov[:d, :d], cov[:d, d]
    w, *_ = np.linalg.lstsq(a, b, rcond=None)
    intercept = float(m[d] - w @ m[:d]) if fit_intercept else 0.0
    return LinearModel(name, list(features), intercept, [float(x) for x in w], int(n))


def fit_least_squares_many(
    df: DataFrame,
    fits: Mapping[str, tuple[Sequence[str], Column | None]],
    label: str,
    fit_intercept: bool = True,
) -> dict[str, LinearModel]:
    """Fit several models, each on the rows its mask selects, in one pass.

    ``fits`` maps a model name to (feature columns, row mask or None).  Rows
    with a NULL or NaN feature or label are left out of that fit.
    """
    aggs: list[Column] = []
    for idx, (name, (features, mask)) in enumerate(fits.items()):
        aggs += _moment_aggs(f"f{idx}", features, label, mask, fit_intercept)
    row = df.agg(*aggs).first()
    return {
        name: _solve(row, f"f{idx}", name, features, fit_intercept)
        for idx, (name, (features, _)) in enumerate(fits.items())
    }


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str, fit_intercept: bool = True, name: str = "model"
) -> LinearModel:
    return fit_least_squares_many(df, {name: (features, None)}, label, fit_intercept)[name]


def score(df: DataFrame, model: LinearModel, column: str = "prediction") -> DataFrame:
    """Append ``prediction`` (NULL where an input is NULL)."""
    return df.withColumn(column, model.prediction())


@dataclass
class Moments:
    """Count, means and population covariance of a set of columns.

    Moments of disjoint row groups merge exactly (Chan et al.'s parallel
    update), so a grouped aggregate over many groups can be rolled up on the
    driver into the moments of any union of groups -- nested samples, for
    instance -- without another pass over the rows.
    """

    n: int
    mean: np.ndarray
    cov: np.ndarray

    @staticmethod
    def empty(d: int) -> Moments:
        return Moments(0, np.zeros(d), np.zeros((d, d)))

    def merge(self, other: Moments) -> Moments:
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        cov = (self.n * self.cov + other.n * other.cov) / n + np.outer(delta, delta) * (self.n * other.n) / (n * n)
        return Moments(n, mean, cov)

    def select(self, idx: Sequence[int]) -> Moments:
        idx = list(idx)
        return Moments(self.n, self.mean[idx], self.cov[np.ix_(idx, idx)])


def grouped_moments(df: DataFrame, groups: Sequence[str], columns: Sequence[str]) -> dict[tuple, Moments]:
    """Moments of ``columns`` per group, over rows where every column is present."""
    keep = F.lit(True)
    for c in columns:
        keep = keep & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    aggs = [F.count("*").alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            aggs.append(F.covar_pop(a, columns[j]).alias(f"c{i}_{j}"))
    d = len(columns)
    out = {}
    for r in df.where(keep).groupBy(*groups).agg(*aggs).collect():
        cov = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] or 0.0
        out[tuple(r[g] for g in groups)] = Moments(r["n"], np.array([r[f"m{i}"] for i in range(d)], dtype=float), cov)
    return out


def fit_from_moments(m: Moments, features: Sequence[str], name: str = "model") -> LinearModel:
    """Least squares with intercept; the last moment column is the label."""
    d = len(features)
    if m.n == 0:
        return LinearModel(name, list(features), None, [None] * d, 0)
    w, *_ = np.linalg.lstsq(m.cov[:d, :d], m.cov[:d, d], rcond=None)
    return LinearModel(name, list(features), float(m.mean[d] - w @ m.mean[:d]), [float(x) for x in w], int(m.n))


def determines_weights(m: Moments) -> bool:
    """Whether the features vary, and none is a linear function of the others."""
    d = len(m.mean) - 1
    spread = np.sqrt(np.diag(m.cov)[:d])
    if m.n <= d or not spread.all():
        return False
    return bool(np.linalg.eigvalsh(m.cov[:d, :d] / np.outer(spread, spread))[0] > 1e-9)


def errors_from_moments(m: Moments, model: LinearModel) -> dict[str, float | None]:
    """Holdout MSE, RMSE and R^2 of a fitted model from the holdout's moments.

    The residual r = y - b - w.x is linear in the columns, so its mean and
    variance follow from the moments: SSE = n (var r + mean r ^ 2) and
    SST = n var y.
    """
    if m.n == 0 or not model.fitted:
        return {"rows": m.n, "mse": None, "rmse": None, "r2": None}
    d = len(model.features)
    a = np.concatenate([-np.array(model.coefficients, dtype=float), [1.0]])
    mean_r = float(a @ m.mean) - model.intercept
    var_r = max(float(a @ m.cov @ a), 0.0)
    mse = var_r + mean_r * mean_r
    var_y = float(m.cov[d, d])
    return {"rows": m.n, "mse": mse, "rmse": float(np.sqrt(mse)), "r2": (1.0 - mse / var_y) if var_y > 0 else None}
