"""Outlier removal: non-negative money, an upper quantile trim, IQR fences.

The stages run in order and each stage's quantiles are taken over the
previous stage's survivors only.  Thresholds are exact quantiles (see
``operators.quantiles``) computed over a narrow, persisted projection of the
measures; the surviving rows are then selected from the full input with
literal predicates, so the final scan keeps whole-stage code generation and
needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quantiles import exact_quantiles


def present(c: str) -> Column:
    """Value is neither NULL nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def non_negative(c: str) -> Column:
    """Value is present and >= 0 (NaN, which Spark orders above every number, fails)."""
    return present(c) & (F.col(c) >= 0)


@dataclass
class CleaningStage:
    name: str
    predicate: Column
    lower_fence: float | None = None
    upper_fence: float | None = None


@dataclass
class CleaningPlan:
    """Cumulative stage predicates and the thresholds each stage used."""

    stages: list[CleaningStage] = field(default_factory=list)
    fences: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)

    def predicate(self, upto: int | None = None) -> Column:
        preds = [s.predicate for s in self.stages[: upto if upto is not None else len(self.stages)]]
        out = F.lit(True)
        for p in preds:
            out = out & p
        return out

    def apply(self, df: DataFrame) -> DataFrame:
        return df.where(self.predicate())


def _between(c: str, lo: float | None, hi: float | None) -> Column:
    if lo is None or hi is None:
        return F.lit(False)
    return F.col(c).between(F.lit(float(lo)), F.lit(float(hi)))


def plan_cleaning(
    df: DataFrame,
    money: Sequence[str] = ("fare", "tip"),
    required: Sequence[str] = ("distance",),
    trim_column: str = "fare",
    trim_p: float = 0.99,
    iqr_columns: Sequence[str] = ("distance", "tip", "fare"),
    iqr_factor: float = 1.5,
) -> CleaningPlan:
    """Compute the thresholds of the three cleaning stages over ``df``."""
    measures = sorted(set(money) | set(required) | {trim_column} | set(iqr_columns))
    step1 = F.lit(True)
    for c in money:
        step1 = step1 & non_negative(c)
    for c in required:
        step1 = step1 & present(c)
    plan = CleaningPlan()
    plan.stages.append(CleaningStage("valid_money", step1))

    narrow = df.select(*measures).where(step1).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        q_trim = exact_quantiles(narrow, [trim_column], [trim_p])[(trim_column, float(trim_p))]
        step2 = (F.col(trim_column) <= F.lit(float(q_trim))) if q_trim is not None else F.lit(False)
        plan.stages.append(CleaningStage("below_p99", step2, None, q_trim))
        plan.fences[trim_column + "_trim"] = (None, q_trim)

        qs = exact_quantiles(narrow.where(step2), list(iqr_columns), [0.25, 0.75])
    finally:
        narrow.unpersist()

    step3 = F.lit(True)
    for c in iqr_columns:
        q1, q3 = qs[(c, 0.25)], qs[(c, 0.75)]
        if q1 is None or q3 is None:
            lo = hi = None
        else:
            iqr = q3 - q1
            lo, hi = q1 - iqr_factor * iqr, q3 + iqr_factor * iqr
        plan.fences[c] = (lo, hi)
        step3 = step3 & _between(c, lo, hi)
    lo_t, hi_t = plan.fences[trim_column]
    plan.stages.append(CleaningStage("within_iqr", step3, lo_t, hi_t))
    return plan


def stage_counts(df: DataFrame, plan: CleaningPlan, first_stage: str = "current") -> DataFrame:
    """Rows remaining after each stage, with that stage's fences, in one pass."""
    aggs = [F.count("*").alias("s0")]
    for i in range(len(plan.stages)):
        aggs.append(F.count_if(plan.predicate(i + 1)).alias(f"s{i + 1}"))
    row = df.agg(*aggs).first()
    rows = [(first_stage, row["s0"], None, None)]
    for i, st in enumerate(plan.stages):
        lo = None if st.lower_fence is None else float(st.lower_fence)
        hi = None if st.upper_fence is None else float(st.upper_fence)
        rows.append((st.name, row[f"s{i + 1}"], lo, hi))
    return df.sparkSession.createDataFrame(rows, "stage string, rows long, lower_fence double, upper_fence double")
