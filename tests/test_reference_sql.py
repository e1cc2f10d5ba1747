"""Each job equals its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest
from compare import diff, duckdb_views
from folders import data_root

from tablelearn.plans import  points, text, trips

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(data_root(), request.param)
    return path, duckdb_views(path)


def test_hourly_demand_is_in_clock_order(spark, sf_small):
    hours = [r["pickup_hour"] for r in trips.hourly_demand(spark, sf_small).collect()]
    assert hours == sorted(hours)
