"""Cutting ordered values into runs of values that are alike.

What a run costs is the sum of squared differences between its values and their mean. Both
functions find a cutting that no other undercuts, by dynamic programming over one group's
values; callers reduce their rows to one value per sheet, or to counts of equal marks, first.
"""

from __future__ import annotations

import numpy as np

EQUAL_COST = 1e-12  # costs that differ by less are taken as equal


def level_periods(values: np.ndarray) -> np.ndarray:
    """Where the periods begin into which a series falls, 0 first.

    Each period costs ``2 v ln(n)`` on top of its differences, ``v`` being half the mean square
    of the steps between neighbours, so that ordinary ups and downs make no period. Of equally
    cheap cuttings, one with the fewest periods is taken.
    """
    n, steps = len(values), np.diff(values)
    if not steps.any():
        return np.zeros(1, np.int64)
    per_period = np.log(n) * (steps @ steps) / (n - 1)
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values * values))
    cost, periods, begin = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    starts = np.zeros(1, np.int64)  # where the last period may begin
    for end in range(1, n + 1):
        total = sums[end] - sums[starts]
        own = cost[starts] + squares[end] - squares[starts] - total * total / (end - starts)
        cheapest = starts[own <= own.min() + EQUAL_COST]
        begin[end] = cheapest[np.argmin(periods[cheapest])]
        periods[end] = periods[begin[end]] + 1
        cost[end] = own.min() + per_period
        # A start that costs more than beginning anew here can never become the cheapest again.
        starts = np.append(starts[own <= cost[end] + EQUAL_COST], end)
    found = [begin[n]]
    while found[-1]:
        found.append(begin[found[-1]])
    return np.array(found[::-1])


def closest_groups(values: np.ndarray, counts: np.ndarray, groups: int) -> np.ndarray:
    """Where ``groups`` groups of rising ``values``, each found ``counts`` times, begin, 0 first.

    With fewer values than groups, each is a group of its own.
    """
    m = len(values)
    if m <= groups:
        return np.arange(m)
    x, w = values.astype(np.longdouble) - values.mean(), counts.astype(np.longdouble)
    weights, sums, squares = (np.concatenate([[0], np.cumsum(y)]) for y in (w, w * x, w * x * x))

    def cost(start: np.ndarray, end: int) -> np.ndarray:
        total = sums[end] - sums[start]
        return squares[end] - squares[start] - total * total / (weights[end] - weights[start])

    least = np.concatenate([[0], cost(np.zeros(m, np.int64), np.arange(1, m + 1))])
    begins = []
    for group in range(1, groups):
        before, least, begin = least, np.full(m + 1, np.inf, np.longdouble), np.zeros(m + 1, np.int64)
        # The last group of a longer part never begins earlier: halves are searched apart.
        parts = [(group + 1, m, group, m - 1)]
        while parts:
            low, high, first, last = parts.pop()
            if low > high:
                continue
            end = (low + high) // 2
            start = np.arange(first, min(last, end - 1) + 1)
            own = before[start] + cost(start, end)
            at = int(np.argmin(own))
            least[end], begin[end] = own[at], start[at]
            parts += [(low, end - 1, first, start[at]), (end + 1, high, start[at], last)]
        begins.append(begin)
    found = [m]
    for begin in reversed(begins):
        found.append(begin[found[-1]])
    return np.array([0, *found[:0:-1]])
