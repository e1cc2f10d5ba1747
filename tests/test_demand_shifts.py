"""Shifts of a level, planted in made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np

from tablelearn.operators.segments import best_split, level_shifts
from tablelearn.plans.demand import demand_shifts, steady_periods


def test_the_best_split_equals_brute_force():
    random = np.random.default_rng(1)
    for n in (3, 10, 60):
        values = random.normal(size=n)
        def error(part):
            return ((part - part.mean()) ** 2).sum()
        gains = {i: error(values) - error(values[:i]) - error(values[i:]) for i in range(2, n - 1)}
        gain, at = best_split(values, 2)
        if gains:
            assert at == max(gains, key=gains.get) and np.isclose(gain, gains[at])
        else:
            assert (gain, at) == (0.0, 0)


def test_planted_shifts_are_found():
    random = np.random.default_rng(2)
    for _ in range(20):
        values = np.concatenate([random.normal(300, 20, 200), random.normal(360, 20, 100), random.normal(250, 20, 300)])
        values[[50, 250, 400]] = 9000, 0, 5000  # odd days
        found = level_shifts(values)
        assert len(found) == 2 and abs(found[0] - 200) <= 3 and abs(found[1] - 300) <= 3
        assert level_shifts(random.normal(300, 20, 600)) == []
    assert level_shifts(np.array([])) == level_shifts(np.array([1.0])) == level_shifts(np.full(100, 7.0)) == []


def test_weekdays_are_no_shift():
    first = dt.date(2016, 1, 1)
    days = {first + dt.timedelta(days=i): 100 + 50 * (i % 7 > 4) + i % 3 + 80 * (i >= 140) for i in range(280)}
    periods = steady_periods(days)
    assert [p[:2] for p in periods] == [(first, dt.date(2016, 5, 19)), (dt.date(2016, 5, 20), dt.date(2016, 10, 6))]
    assert periods[0][3] is None and abs(periods[1][3] - 80) < 1 and steady_periods({}) == []


def test_periods_cover_all_days(spark, sf_small):
    rows = demand_shifts(spark, sf_small).collect()
    assert rows and all(b["first_day"] == a["last_day"] + dt.timedelta(days=1) for a, b in zip(rows, rows[1:]))
