"""Progress reports and levels of pupils against plain Python over the stored tables."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from operator import add

import numpy as np
import pytest

import brute
from conftest import tables
from gradewise.operators.cleaning import MARKS_SUBJECTS
from gradewise.operators.levels import solve_levels


def marks_of_lines(d: str) -> dict:
    return {(r["upload_id"], r["line_no"]): [brute.mark(r[s]) for s in MARKS_SUBJECTS] for r in brute.load(d, "class_marks")}


def test_planted_levels_come_back_in_order():
    draw = np.random.default_rng(1)
    difficulty, ability = np.linspace(-2, 2, 9), np.linspace(-2, 2, 5).repeat(400)
    passed = draw.random((2000, 9)) < 1 / (1 + np.exp(difficulty - ability[:, None]))
    a, d = solve_levels(np.ones((2000, 9)), passed.sum(1).astype(float), np.ones(2000), passed.sum(0).astype(float))
    assert (np.diff(d) > 0).all() and (np.diff(a.reshape(5, 400).mean(1)) > 0).all()
