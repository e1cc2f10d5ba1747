"""Linear fits that outliers cannot bend.

An error counts with its square up to a limit and in proportion beyond it (Huber's
loss), so that no single row pulls harder than one at the limit.  The loss is convex.
Each step needs one aggregate over the rows: Newton's step on the rows within the
limit, or, where that does not lower the loss, a reweighted least-squares step, which
always does.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .linear import LinearModel


def fit_huber(df: DataFrame, features: Sequence[str], label: str, limit: float, name: str = "robust", steps: int = 100) -> LinearModel:
    """Least Huber loss with intercept; rows must hold finite numbers.  Persist ``df`` before."""
    stats = df.agg(
        F.count("*").alias("n"), F.percentile_approx(label, 0.5).alias("label"),
        *(f(c).alias(f"{k}_{i}") for i, c in enumerate(features) for k, f in (("mean", F.avg), ("spread", F.stddev_pop))),
    ).first()
    if not stats["n"]:
        return LinearModel(name, list(features), None, [None] * len(features), 0)
    # Features of mean 0 and spread 1 keep the systems of equations well conditioned.
    mean = np.array([stats[f"mean_{i}"] for i in range(len(features))])
    spread = np.array([stats[f"spread_{i}"] or 1.0 for i in range(len(features))])
    x = [F.lit(1.0)] + [(F.col(c) - float(m)) / float(s) for c, m, s in zip(features, mean, spread)]
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]

    def measured(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Loss, its downhill direction, and the matrices of both kinds of step."""
        error = F.col(label) - sum((float(w) * c for w, c in zip(weights, x)), F.lit(0.0))
        rows = df.select(error.alias("r"), *(c.alias(f"x{i}") for i, c in enumerate(x)))
        size, inside = F.abs("r"), F.abs("r") <= limit
        pull = F.when(inside, F.col("r")).otherwise(F.signum("r") * limit)
        weight = F.when(inside, 1.0).otherwise(limit / size)
        found = rows.agg(
            F.avg(F.when(inside, F.col("r") * F.col("r") / 2).otherwise(limit * size - limit * limit / 2)),
            *(F.avg(pull * F.col(f"x{i}")) for i in range(len(x))),
            *(F.avg(F.when(inside, F.col(f"x{i}") * F.col(f"x{j}")).otherwise(0.0)) for i, j in pairs),
            *(F.avg(weight * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs),
        ).first()
        matrices = []
        for at in (1 + len(x), 1 + len(x) + len(pairs)):
            matrix = np.zeros((len(x), len(x)))
            for (i, j), value in zip(pairs, found[at:]):
                matrix[i, j] = matrix[j, i] = value
            matrices.append(matrix)
        return found[0], np.array(found[1 : 1 + len(x)]), *matrices

    weights = np.array([float(stats["label"])] + [0.0] * len(features))
    loss, downhill, newton, reweighted = measured(weights)
    for _ in range(steps):
        for matrix in (newton, reweighted):
            step = np.linalg.lstsq(matrix, downhill, rcond=1e-12)[0]
            next_loss, *rest = measured(weights + step)
            if next_loss < loss:
                break
        else:
            break  # no step lowers the loss any more
        settled = np.abs(step).max() < 1e-10 * (1 + np.abs(weights).max())
        weights, loss, (downhill, newton, reweighted) = weights + step, next_loss, rest
        if settled:
            break
    slopes = weights[1:] / spread
    return LinearModel(name, list(features), float(weights[0] - slopes @ mean), [float(w) for w in slopes], int(stats["n"]))
