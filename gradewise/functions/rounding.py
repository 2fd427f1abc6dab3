"""Rounding and percentages with the semantics of Python's built-in ``round``.

Python rounds the exact binary value of a double half to even, so 2.675
(stored as 2.67499999...) gives 2.67 and 0.125 gives 0.12. Spark's ``round``
rounds half up and ``bround`` rounds the decimal text, and both disagree on
thousands of two-place halves. ``format_number`` with the pattern ``0.00`` goes
through Java's ``DecimalFormat``, which rounds the exact binary value half to
even, so casting its text back gives Python's answer. The pattern form (not
``format_number(x, 2)``) avoids thousands separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: Column | str) -> Column:
    """Round a double to two places as Python's ``round(x, 2)`` does.

    Null stays null; NaN and infinities pass through unchanged, since
    ``format_number`` would render them as symbols.
    """
    v = _col(x).cast("double")
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    text = F.call_function("format_number", v, F.lit("0.00"))
    return F.when(finite, text.cast("double")).otherwise(v)


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``round2(part / whole * 100)``, dividing first; null when ``whole`` is 0."""
    ratio = F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
    return round2(ratio * F.lit(100.0))
