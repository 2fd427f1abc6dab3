"""Mergeable per-sheet report state.

A sheet report is built from decomposable parts: row count, per-subject
maximum, sum and pass count, all-pass count, sum of totals and the topper struct, beside
the latest load time, which repeated deliveries move too. Two states of the same sheet merge by summing,
maximising or minimising each part, so rows can be folded in batch by batch
(or day by day) and the result equals a report over all rows at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.operators.cleaning import column
from gradewise.operators.statistics import (
    DEFAULT_PASS_MARK,
    passes_all,
    report_columns,
    topper_order,
    total_of,
)


def state_aggregates(
    subjects: Sequence[str], key: str, pass_mark: float = DEFAULT_PASS_MARK
) -> list[Column]:
    """Aggregates turning cleaned rows into one state row per group."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, s in enumerate(subjects, start=1):
        c = column(s)
        aggs += [
            F.max(c).alias(f"hi{i}"),
            F.sum(c).alias(f"sum{i}"),
            F.count_if(c >= F.lit(pass_mark)).alias(f"passes{i}"),
        ]
    aggs += [
        F.count_if(passes_all(subjects, pass_mark)).alias("n_all_pass"),
        F.sum(total_of(subjects)).alias("sum_total"),
        F.min(topper_order(total_of(subjects), column(key))).alias("top"),
    ]
    return aggs


def merged_parts(subjects: Sequence[str]) -> dict[str, Column]:
    """The aggregate that merges each part of several states of a sheet, by column name.

    They also work over a window, where they give the state up to each row."""
    parts = {"n_rows": F.sum("n_rows"), "n_all_pass": F.sum("n_all_pass"), "sum_total": F.sum("sum_total")}
    for i in range(1, len(subjects) + 1):
        parts |= {f"hi{i}": F.max(f"hi{i}"), f"sum{i}": F.sum(f"sum{i}"), f"passes{i}": F.sum(f"passes{i}")}
    return parts | {"top": F.min("top"), "last_loaded_at": F.max("last_loaded_at")}


def state_to_report(state: DataFrame, group: Sequence[str], subjects: Sequence[str]) -> DataFrame:
    """The flat report of each state row (means are sums over the row count)."""
    means = [
        (F.col(f"sum{i}") / F.col("n_rows")).alias(f"mean{i}")
        for i in range(1, len(subjects) + 1)
    ]
    extra = ["last_loaded_at"] if "last_loaded_at" in state.columns else []
    with_means = state.select(
        "*", *means, (F.col("sum_total") / F.col("n_rows")).alias("mean_total")
    )
    return with_means.select(*group, *report_columns(subjects), *extra)
