"""Ability of those who sit papers and difficulty of the papers, from who passed what.

The chance of passing is ``1 / (1 + exp(difficulty - ability))``. Levels are those that explain
the results best while staying near 0, so someone who passed everything has a level too. All
who sat the same papers and passed as many of them have the same ability: only their number
counts, so the work grows with the kinds of results, not with the people.
"""

from __future__ import annotations

import numpy as np

EXACT = 1e-9  # a step this small ends the search
ROUNDING = 1e-10  # share of a sum that may be lost in adding it up


def solve_levels(sat: np.ndarray, passed: np.ndarray, people: np.ndarray, passes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ability of each kind of people and difficulty of each paper.

    ``sat`` says for each kind which papers it sat, ``passed`` how many of them each of its
    ``people`` passed; ``passes`` is how many people passed each paper.
    """

    def chances(a: np.ndarray, d: np.ndarray) -> np.ndarray:
        return sat * (0.5 + 0.5 * np.tanh((a[:, None] - d) / 2))

    def fit(a: np.ndarray, d: np.ndarray) -> float:
        return people @ (passed * a - (sat * np.logaddexp(0, a[:, None] - d)).sum(1) - a * a / 2) - passes @ d - d @ d / 2

    a, d = np.zeros(len(passed)), np.zeros(len(passes))
    while True:
        p = chances(a, d)
        slope = p * (1 - p)
        off_a, off_d = passed - p.sum(1) - a, people @ p - passes - d
        # Newton's step; abilities are eliminated, which leaves one equation for each paper.
        each, weighted = 1 + slope.sum(1), slope * people[:, None]
        left = np.diag(1 + weighted.sum(0)) - weighted.T @ (slope / each[:, None])
        step_d = np.linalg.solve(left, off_d + weighted.T @ (off_a / each))
        step_a = (off_a + slope @ step_d) / each
        size, now = 1.0, fit(a, d)
        now -= ROUNDING * abs(now)
        while size > EXACT and fit(a + size * step_a, d + size * step_d) < now:
            size /= 2
        a, d = a + size * step_a, d + size * step_d
        if size * max(np.abs(step_a).max(), np.abs(step_d).max()) < EXACT or size <= EXACT:
            return a, d
