"""Column expressions that read mark cells.

A mark cell arrives as text. These expressions decide, per cell, whether it
spells a number and what that number is, using only built-in Spark functions
so that they stay inside whole-stage code generation. A regular expression
gates the cast: Spark's own string-to-double cast also accepts forms such as
``12d`` or ``0x1p3`` that a marks sheet never means as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as a marks sheet writes it, with optional surrounding white space: an
# optionally signed decimal (digits with an optional fraction, or a bare fraction,
# each with an optional exponent: ``+40``, ``.5``, ``1e2``, ``3.5e1``), or an
# infinity in any letter case.
NUMBER_PATTERN = r"(?i)^\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|infinity)\s*$"
# Not-a-number in any letter case, with optional surrounding white space.
NAN_PATTERN = r"(?i)^\s*nan\s*$"
# Empty or white space only.
BLANK_PATTERN = r"^\s*$"
# Leading or trailing white space.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(cell: Column | str) -> Column:
    """The cell without leading or trailing white space (tabs and CR included)."""
    return F.regexp_replace(_col(cell), EDGE_SPACE_PATTERN, "")


def blank_to_null(cell: Column | str) -> Column:
    """Null where the cell is exactly the empty string; every other value unchanged."""
    c = _col(cell)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def is_missing(cell: Column | str) -> Column:
    """True for a null, empty or white-space-only cell."""
    c = _col(cell)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def is_nan_text(cell: Column | str) -> Column:
    """True where the trimmed cell spells NaN (any letter case)."""
    return F.coalesce(_col(cell).rlike(NAN_PATTERN), F.lit(False))


def is_number_text(cell: Column | str) -> Column:
    """True where the trimmed cell is a signed decimal or an infinity."""
    return F.coalesce(_col(cell).rlike(NUMBER_PATTERN), F.lit(False))


def coerce_mark(cell: Column | str) -> Column:
    """The cell read as a double, or null where it does not spell a number.

    Decimals and infinities parse; NaN stays NaN; anything else, blank or
    null gives null. The pattern decides what is a number; the cast then
    reads it (Spark's cast drops surrounding white space and knows the
    infinity and NaN spellings). Never raises, whatever the ANSI setting.
    """
    c = _col(cell)
    readable = c.rlike(NUMBER_PATTERN) | c.rlike(NAN_PATTERN)
    return F.when(readable, c.try_cast("double"))


def fill_mark(value: Column | str) -> Column:
    """A coerced mark with null and NaN replaced by 0."""
    v = _col(value)
    return F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))


def clean_mark(cell: Column | str) -> Column:
    """The cleaned mark of a text cell: its number, or 0 when missing or unreadable."""
    return fill_mark(coerce_mark(cell))


def cell_kind(cell: Column | str) -> Column:
    """Classify a cell as 'missing', 'nan', 'number' or 'text'."""
    return (
        F.when(is_missing(cell), F.lit("missing"))
        .when(is_nan_text(cell), F.lit("nan"))
        .when(is_number_text(cell), F.lit("number"))
        .otherwise(F.lit("text"))
    )
