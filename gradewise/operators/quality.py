"""Data-quality and distribution operators over marks tables.

Each is one aggregate over the table with one column per counter, reshaped to
rows afterwards, so the shuffle carries one partial row per task and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.functions import cells
from gradewise.functions.rounding import percentage
from gradewise.operators.cleaning import column
from gradewise.operators.statistics import DEFAULT_PASS_MARK

# Cell kinds counted per subject, in output order.
CELL_KINDS = ("number", "missing", "nan", "text")


def cell_quality(
    raw: DataFrame, group_by: Sequence[str], subjects: Sequence[str], low: float = 0.0,
    high: float = 100.0,
) -> DataFrame:
    """Per group and subject, how many raw text cells are numbers, missing, NaN or
    other text, and how many numbers fall outside ``[low, high]``."""
    groups = [column(g) for g in group_by]
    # Each cell is classified once, before its kinds are counted.
    kinds: list[Column] = []
    aggs: list[Column] = []
    for i, s in enumerate(subjects, start=1):
        kind, value = cells.cell_kind(column(s)), cells.coerce_mark(column(s))
        out = (kind == F.lit("number")) & ((value < F.lit(low)) | (value > F.lit(high)))
        kinds += [kind.alias(f"_kind{i}"), out.alias(f"_out{i}")]
        aggs += [F.count_if(F.col(f"_kind{i}") == F.lit(k)).alias(f"n_{k}{i}") for k in CELL_KINDS]
        aggs.append(F.count_if(f"_out{i}").alias(f"n_out{i}"))
    summary = raw.select(*groups, *kinds).groupBy(*groups).agg(*aggs)
    entries = [
        F.struct(
            F.lit(s).alias("subject"),
            *[F.col(f"n_{k}{i}").alias(f"n_{k}") for k in CELL_KINDS],
            F.col(f"n_out{i}").alias("n_out_of_range"),
        )
        for i, s in enumerate(subjects, start=1)
    ]
    return summary.select(*[column(g) for g in group_by], F.inline(F.array(*entries)))


def bad_cells(raw: DataFrame, keep: Sequence[str], subjects: Sequence[str]) -> DataFrame:
    """One row per row and subject whose cell holds text that is not a number.

    Missing cells (null, empty, white space) are not bad; NaN is. ``cell`` is the
    stored text, unchanged."""
    entries = [
        F.struct(F.lit(s).alias("subject"), column(s).alias("cell")) for s in subjects
    ]
    long_cells = raw.select(*[column(c) for c in keep], F.inline(F.array(*entries)))
    c = F.col("cell")
    return long_cells.filter(~cells.is_missing(c) & ~cells.is_number_text(c))


def duplicate_keys(lines: DataFrame, group_by: Sequence[str], key: str) -> DataFrame:
    """Non-null, non-empty keys found on two or more lines of a group, with the count.

    Keys compare byte for byte. Expects one row per line."""
    k = column(key)
    return (
        lines.filter(k.isNotNull() & (k != F.lit("")))
        .groupBy(*[column(g) for g in group_by], k)
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .filter(F.col("n_lines") >= 2)
    )


def pass_mark_sweep(
    marks: DataFrame, group_by: Sequence[str], subjects: Sequence[str],
    pass_marks: Sequence[int] = tuple(range(0, 101, 5)),
) -> DataFrame:
    """Per group and pass mark, the rows whose every mark reaches it, and their share.

    A row passes every subject at mark ``p`` exactly when its lowest mark does, so
    one ``least`` per row and one counter per pass mark suffice."""
    subject_cols = [column(s) for s in subjects]
    lowest = F.least(*subject_cols) if len(subject_cols) > 1 else subject_cols[0]
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(lowest >= F.lit(float(p))).alias(f"pass_at{j}")
        for j, p in enumerate(pass_marks)
    ]
    summary = marks.groupBy(*[column(g) for g in group_by]).agg(*aggs)
    entries = [
        F.struct(
            F.lit(int(p)).alias("pass_mark"),
            F.col(f"pass_at{j}").alias("total_passed"),
            percentage(F.col(f"pass_at{j}"), F.col("n_rows")).alias("pass_percentage"),
        )
        for j, p in enumerate(pass_marks)
    ]
    return summary.select(*[column(g) for g in group_by], F.inline(F.array(*entries)))


def failed_subject_histogram(
    marks: DataFrame, group_by: Sequence[str], subjects: Sequence[str],
    pass_mark: float = DEFAULT_PASS_MARK,
) -> DataFrame:
    """Per group, how many rows fail exactly 0, 1, ..., len(subjects) subjects
    (zero counts included)."""
    n_failed = sum(
        (F.when(column(s) < F.lit(pass_mark), 1).otherwise(0) for s in subjects), F.lit(0)
    )
    aggs = [
        F.count_if(n_failed == F.lit(k)).alias(f"failed{k}") for k in range(len(subjects) + 1)
    ]
    summary = marks.groupBy(*[column(g) for g in group_by]).agg(*aggs)
    entries = [
        F.struct(F.lit(k).alias("n_failed"), F.col(f"failed{k}").alias("students"))
        for k in range(len(subjects) + 1)
    ]
    return summary.select(*[column(g) for g in group_by], F.inline(F.array(*entries)))
