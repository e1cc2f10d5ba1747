"""Times at which the level of a series changes for good."""

from __future__ import annotations

import numpy as np


def noise(values: np.ndarray) -> float:
    """The usual deviation of a value from the level, from neighbours' differences; shifts and outliers hardly matter."""
    return float(np.median(np.abs(np.diff(values)))) / (0.6745 * np.sqrt(2)) if len(values) > 1 else 0.0


def best_split(values: np.ndarray, shortest: int) -> tuple[float, int]:
    """The split into two parts of at least ``shortest`` values that lowers the squared error most: (by how much, where)."""
    n, total = len(values), np.cumsum(values)
    at = np.arange(shortest, n - shortest + 1)
    if not len(at):
        return 0.0, 0
    left = total[at - 1]
    gain = left**2 / at + (total[-1] - left) ** 2 / (n - at) - total[-1] ** 2 / n
    return float(gain.max()), int(at[gain.argmax()])


def level_shifts(values: np.ndarray, shortest: int = 14) -> list[int]:
    """The places where a new level starts, by splitting in two again and again.

    A split has to explain more than chance would among as many places.  Values
    count as at most three usual deviations from their neighbours' median, so that
    a single odd one makes no level.
    """
    values = np.asarray(values, float)
    if len(values) < 2 * shortest:
        return []
    # Without any noise, what remains is rounding.
    usual = max(noise(values), 1e-6 * float(np.abs(values).max()))
    neighbours = np.lib.stride_tricks.sliding_window_view(np.pad(values, 3, mode="reflect"), 7)
    median = np.median(neighbours, axis=1)
    values = np.clip(values, median - 3 * usual, median + 3 * usual)
    found, parts = [], [(0, len(values))]
    while parts:
        start, end = parts.pop()
        gain, at = best_split(values[start:end], shortest)
        if gain > 5 * np.log(len(values)) * usual**2:
            found.append(start + at)
            parts += [(start, start + at), (start + at, end)]
    return sorted(found)
