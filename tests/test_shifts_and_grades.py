"""Periods of a series and grade limits against every possible cutting, and the jobs against
plain Python over the stored tables."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

import brute
from conftest import tables
from gradewise.operators import segments


def spread(values) -> float:
    mean = math.fsum(values) / len(values)
    return math.fsum((v - mean) ** 2 for v in values)


def price(values, begin) -> float:
    return sum(spread(values[a:b]) for a, b in zip(begin, [*begin[1:], len(values)]))


def per_period(values) -> float:
    n = len(values)
    return math.log(n) * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) if n > 1 else 0.0


def test_periods_are_the_cheapest_of_all_cuttings():
    draw = np.random.default_rng(3)
    for case in range(150):
        n = int(draw.integers(1, 11))
        values = draw.choice([0.0, 0.1, 0.5, 1.0], n) if case % 2 else np.where(np.arange(n) < n // 2, 0.2, 0.9) + draw.normal(0, 0.03, n)
        each = per_period(values)
        every = [(price(values, (0, *cut)) + each * (k + 1), k) for k in range(n) for cut in combinations(range(1, n), k)]
        found = segments.level_periods(values).tolist()
        assert price(values, found) + each * len(found) <= min(every)[0] + 1e-9
        assert len(found) - 1 == min(k for cost, k in every if cost <= min(every)[0] + 1e-13) or case % 2
    assert segments.level_periods(np.full(9, 0.3)).tolist() == [0]
    assert segments.level_periods(np.repeat([0.2, 0.8, 0.5], 500) + draw.normal(0, 0.05, 1500)).tolist() == [0, 500, 1000]


def test_groups_are_the_closest_of_all_divisions():
    draw = np.random.default_rng(4)
    for _ in range(150):
        values = np.unique(draw.integers(0, 40, int(draw.integers(1, 11))) / 4)
        counts, groups = draw.integers(1, 9, len(values)), int(draw.integers(1, 6))
        whole = lambda a, b: np.repeat(values[a:b], counts[a:b])
        cost = lambda begin: sum(spread(whole(a, b)) for a, b in zip(begin, [*begin[1:], len(values)]))
        found = segments.closest_groups(values, counts, groups).tolist()
        assert len(found) == min(groups, len(values)) and found[0] == 0 and sorted(set(found)) == found
        assert cost(found) <= min(cost((0, *cut)) for cut in combinations(range(1, len(values)), len(found) - 1)) + 1e-9
