"""Comparing a Spark result with a DuckDB reference result, order-insensitively."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def table_names(folder: str) -> list[str]:
    return sorted(f[: -len(".parquet")] for f in os.listdir(folder) if f.endswith(".parquet"))


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in table_names(folder):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def close(a, b, rel: float = 1e-6, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if hasattr(a, "tzinfo") and a is not None and a.tzinfo is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and b is not None and b.tzinfo is not None:
        b = b.replace(tzinfo=None)
    if hasattr(a, "__float__") and hasattr(b, "__float__") and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff(spark_rows: list[tuple], ref_rows: list[tuple], key: int | None = 0, rel: float = 1e-6) -> list[str]:
    """Differences between two row lists; empty when they agree."""
    problems = []
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count {len(spark_rows)} != {len(ref_rows)}")
    if key is None:
        a = Counter(_norm(r, 6) for r in spark_rows)
        b = Counter(_norm(r, 6) for r in ref_rows)
        if a != b:
            problems.append(f"multisets differ: {list((a - b).items())[:3]} vs {list((b - a).items())[:3]}")
        return problems
    keyf = (lambda r: tuple(_norm(r[i], 9) for i in key)) if isinstance(key, tuple) else (lambda r: _norm(r[key], 9))
    ref = {keyf(r): r for r in ref_rows}
    for r in spark_rows:
        other = ref.get(keyf(r))
        if other is None:
            problems.append(f"extra row {r}")
        elif not close(tuple(r), tuple(other), rel):
            problems.append(f"row {r} != {other}")
        if len(problems) > 5:
            break
    return problems
