"""Cleaning of wide marks tables: one key column and one text column per subject.

Every function here is a single lazy projection. Subject names are quoted,
so any header text works as a column name (``B.Sc Lab``, names with dots or
backticks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.functions import cells

# The five subject columns of the loaded ``marks`` table, in sheet order.
MARKS_SUBJECTS = ("algebra", "biology", "chemistry", "history", "literature")
# Columns that identify one line of one loaded sheet.
LINE_KEY = ("sheet_id", "line_no")


def quote(name: str) -> str:
    """Backtick-quote a column name so that any header text resolves."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.col(quote(name))


def select_subjects(
    df: DataFrame, key: str | None = None, subjects: Sequence[str] | None = None
) -> tuple[str, list[str]]:
    """Key and subject names of a sheet: the first column is the key, the rest are subjects."""
    names = df.columns
    key = key if key is not None else names[0]
    if subjects is None:
        subjects = [c for c in names if c != key]
    return key, list(subjects)


def distinct_lines(marks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per sheet line: repeated deliveries are identical rows, so ``distinct``
    over any projection that holds the line key removes them.

    ``distinct`` plans as a hash aggregate keyed on every projected column, so the
    shuffle spreads a hot sheet over all partitions by its line numbers.
    """
    return marks.select(*[column(c) for c in columns]).distinct()


def _map_subjects(df: DataFrame, subjects: Sequence[str], fn) -> DataFrame:
    wanted = set(subjects)
    return df.select(
        *[fn(column(c)).alias(c) if c in wanted else column(c) for c in df.columns]
    )


def blank_to_null(df: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """Empty-string subject cells become null; everything else stays byte for byte."""
    return _map_subjects(df, subjects, cells.blank_to_null)


def coerce_marks(df: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """Subject cells become doubles where they spell a number, else null (NaN kept)."""
    return _map_subjects(df, subjects, cells.coerce_mark)


def clean_marks(df: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """Subject cells become doubles; missing, NaN and unreadable cells become 0.

    Works on text or numeric columns; applying it twice changes nothing.
    """
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    wanted = set(subjects)

    def clean(name: str) -> Column:
        c = column(name)
        if types.get(name) == "string":
            return cells.clean_mark(c)
        return cells.fill_mark(c.cast("double"))

    return df.select(*[clean(c).alias(c) if c in wanted else column(c) for c in df.columns])


def deduplicate_marks(marks: DataFrame) -> DataFrame:
    """The marks table with each (sheet_id, line_no) once, every column kept."""
    return marks.distinct()
