"""Patterns of document lengths that fill sequences, by column generation."""

from __future__ import annotations

import numpy as np


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The unbounded knapsack: how many items of each size fit in ``capacity`` at the highest
    total price, by dynamic programming over the capacity."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        n = fitting[room]
        best[room], taken[room] = best[room - 1], -1
        if n:
            values = best[room - sizes[:n]] + prices[:n]
            i = int(values.argmax())
            if values[i] > best[room] + 1e-12:
                best[room], taken[room] = values[i], i
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return best[capacity], pattern


def fill_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = 5e-4) -> list[tuple[np.ndarray, int]]:
    """Patterns (items of each size) and how often to use each.

    Solves the linear program "fewest sequences that hold ``demand`` items of each of the
    ascending ``sizes``" by the revised simplex method, where the knapsack finds the column
    that improves it most, until it is within ``tolerance`` of the bound given by the sum of
    all sizes or no column improves it. The counts are rounded down, so no more items are
    used than there are, and what remains is less than one sequence per size.
    """
    if not len(sizes):
        return []
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    counts = inverse @ demand
    bound = float(sizes @ demand) / capacity
    for _ in range(20 * len(sizes)):
        if counts.sum() <= bound * (1 + tolerance):
            break
        price, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if price <= 1 + 1e-9:
            break
        change = inverse @ pattern
        ratios = np.full(len(sizes), np.inf)
        np.divide(counts, change, out=ratios, where=change > 1e-9)
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        counts -= step * change
        counts[leaving] = step
        np.maximum(counts, 0, out=counts)
        columns[:, leaving] = pattern
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
    whole = np.floor(counts + 1e-6).astype(int)
    used = columns @ whole
    patterns = [(columns[:, i].astype(int), int(whole[i])) for i in np.flatnonzero(whole)]
    while np.any(used > demand):  # rounding noise of the solver
        worst = int(np.argmax(used - demand))
        at = next(i for i, (pattern, n) in enumerate(patterns) if pattern[worst] and n)
        patterns[at] = (patterns[at][0], patterns[at][1] - 1)
        used -= patterns[at][0]
    return [(pattern, n) for pattern, n in patterns if n]
