"""Scalar functions: Python-style rounding, divide-first percentages, cell reading."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gradewise.functions import cell_kind, clean_mark, coerce_mark, percentage, round2


@pytest.mark.parametrize(
    "x,want",
    [(0.125, 0.12), (2.675, 2.67), (80.025, 80.03), (1234567.891, 1234567.89), (-0.125, -0.12)],
)
def test_round2_matches_python(spark, x, want):
    got = spark.range(1).select(round2(F.lit(x))).first()[0]
    assert got == want == round(x, 2)


def test_round2_non_finite_and_percentages(spark):
    row = spark.range(1).select(
        round2(F.lit(float("inf"))), percentage(F.lit(23), F.lit(160)), percentage(F.lit(0), F.lit(0))
    ).first()
    assert math.isinf(row[0]) and row[1] == 14.37 and row[2] is None


def test_round2_agrees_with_python_on_many_halves(spark):
    values = [i / 1000 for i in range(5, 100_000, 10)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [round(v, 2) for v in values]


# Cell text, its coerced number (None for null, "nan" for NaN), and its kind.
CELLS = [
    (" 42 ", 42.0, "number"), ("+40", 40.0, "number"), (".5", 0.5, "number"),
    ("1e2", 100.0, "number"), ("3.5e1", 35.0, "number"), ("-5", -5.0, "number"),
    ("Infinity", math.inf, "number"), ("-infinity", -math.inf, "number"), ("-inf", None, "text"), ("NaN", "nan", "nan"),
    ("nan", "nan", "nan"), ("AB", None, "text"), ("85%", None, "text"), ("1,000", None, "text"),
    ("12d", None, "text"), ("0x1p3", None, "text"), ("-", None, "text"), ("N/A", None, "text"),
    ("", None, "missing"), ("   ", None, "missing"), (None, None, "missing"),
]


def test_cell_reading(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CELLS], "c string")
    rows = df.select(coerce_mark("c"), clean_mark("c"), cell_kind("c")).collect()
    for (cell, number, kind), row in zip(CELLS, rows):
        if number == "nan":
            assert math.isnan(row[0]) and row[1] == 0.0, cell
        else:
            assert row[0] == number and row[1] == (number if number is not None else 0.0), cell
        assert row[2] == kind, cell
