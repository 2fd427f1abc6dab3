"""Uploads with the same results, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

import brute
from gradewise.operators.similar_sets import similar_set_groups


def groups_of(sets: dict[int, set], percent: int) -> dict[int, int]:
    """Each set's group by comparing all pairs."""
    group = {s: s for s in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {s: low if g == high else g for s, g in group.items()}
    return group


def test_chains_common_items_and_many_near_copies(spark):
    draw = random.Random(3)
    base = list(range(1000, 1040))
    sets = {i: {1, 2, 3, *draw.sample(range(5000), 6)} for i in range(60)}  # three items are in all
    sets |= {100 + i: {1, 2, 3, *draw.sample(base, 32)} for i in range(60)}
    sets |= {200 + i: set(range(7000 + 3 * i, 7012 + 3 * i)) for i in range(20)}  # each like the next only
    sets |= {300: {1}, 301: {1}, 302: {1, 2}}
    df = spark.createDataFrame([(s, i) for s, items in sets.items() for i in items], "set long, item long")
    for percent in (50, 80):
        assert dict(map(tuple, similar_set_groups(df, percent).collect())) == groups_of(sets, percent)
    assert similar_set_groups(df.limit(0), 50).count() == 0
