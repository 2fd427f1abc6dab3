"""Scalar column expressions: cell parsing, rounding, percentages."""

from gradewise.functions.cells import (
    blank_to_null,
    cell_kind,
    clean_mark,
    coerce_mark,
    fill_mark,
    is_missing,
    is_nan_text,
    is_number_text,
    trimmed,
)
from gradewise.functions.rounding import percentage, round2

__all__ = [
    "blank_to_null",
    "cell_kind",
    "clean_mark",
    "coerce_mark",
    "fill_mark",
    "is_missing",
    "is_nan_text",
    "is_number_text",
    "percentage",
    "round2",
    "trimmed",
]
