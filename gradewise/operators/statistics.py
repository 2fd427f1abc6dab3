"""The marks report as aggregate expressions over a cleaned wide table.

Every statistic of the report is one aggregate expression, so a whole report
is a single ``agg`` over the table: one scan, a partial aggregate in each task
and one small shuffle of per-task partial rows. Aggregating the wide table
first and reshaping the one-row-per-group result afterwards keeps the row
count of the shuffle independent of the number of subjects.

The topper is the only statistic with a variable-length aggregation buffer
(a struct holding the key), which makes Spark use a sort-based aggregate. It
is therefore added only to aggregates that need it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.functions.rounding import percentage, round2
from gradewise.operators.cleaning import column

# The pass mark of every subject, inclusive.
DEFAULT_PASS_MARK = 35.0

# Names of the statistics an aggregate can hold.
ALL_PARTS = frozenset(
    {"rows", "highest", "mean", "passes", "all_pass", "mean_total", "topper"}
)


def total_of(subjects: Sequence[str]) -> Column:
    """Unweighted sum of the subject columns, added left to right in the given order."""
    return reduce(add, [column(s) for s in subjects])


def passes_all(subjects: Sequence[str], pass_mark: float = DEFAULT_PASS_MARK) -> Column:
    """True when every subject mark reaches the pass mark; built with ``and`` so one
    subject works too."""
    return reduce(and_, [column(s) >= F.lit(pass_mark) for s in subjects])


def topper_order(total: Column, key: Column) -> Column:
    """A struct whose minimum picks the topper: highest total, then the smallest key
    in code-point order (Spark compares strings by UTF-8 bytes), null keys last."""
    return F.struct(
        (-total).alias("neg_total"),
        key.isNull().alias("key_is_null"),
        key.alias("name"),
        total.alias("total"),
    )


def report_aggregates(
    subjects: Sequence[str],
    key: str | None,
    pass_mark: float = DEFAULT_PASS_MARK,
    parts: frozenset[str] | set[str] = ALL_PARTS,
) -> list[Column]:
    """Aggregate expressions for the chosen parts of the report.

    Per subject ``i`` (1-based, header order): ``hi{i}``, ``mean{i}``,
    ``passes{i}``. Per group: ``n_rows``, ``n_all_pass``, ``mean_total`` and
    ``top`` (struct with ``name`` and ``total``).
    """
    aggs: list[Column] = []
    if "rows" in parts:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    for i, s in enumerate(subjects, start=1):
        c = column(s)
        if "highest" in parts:
            aggs.append(F.max(c).alias(f"hi{i}"))
        if "mean" in parts:
            aggs.append(F.avg(c).alias(f"mean{i}"))
        if "passes" in parts:
            aggs.append(F.count_if(c >= F.lit(pass_mark)).alias(f"passes{i}"))
    if "all_pass" in parts:
        aggs.append(F.count_if(passes_all(subjects, pass_mark)).alias("n_all_pass"))
    if "mean_total" in parts:
        aggs.append(F.avg(total_of(subjects)).alias("mean_total"))
    if "topper" in parts:
        if key is None:
            raise ValueError("the topper needs a key column")
        aggs.append(F.min(topper_order(total_of(subjects), column(key))).alias("top"))
    return aggs


def summarise(
    marks: DataFrame,
    group_by: Sequence[str],
    subjects: Sequence[str],
    key: str | None,
    pass_mark: float = DEFAULT_PASS_MARK,
    parts: frozenset[str] | set[str] = ALL_PARTS,
) -> DataFrame:
    """One row per group (one row in all when ``group_by`` is empty) holding the
    requested report parts under the names of :func:`report_aggregates`."""
    aggs = report_aggregates(subjects, key, pass_mark, parts)
    if group_by:
        return marks.groupBy(*[column(g) for g in group_by]).agg(*aggs)
    return marks.agg(*aggs)


def subject_rows(
    summary: DataFrame, group_by: Sequence[str], subjects: Sequence[str], fields: dict[str, str]
) -> DataFrame:
    """Reshape a summary to one row per group and subject.

    ``fields`` maps an output name to one of ``highest``, ``average``,
    ``pass_count`` and ``pass_percentage``. Output: the group columns,
    ``position``, ``subject`` and the fields.
    """

    def field(kind: str, i: int) -> Column:
        if kind == "highest":
            return F.col(f"hi{i}")
        if kind == "average":
            return round2(F.col(f"mean{i}"))
        if kind == "pass_count":
            return F.col(f"passes{i}")
        if kind == "pass_percentage":
            return percentage(F.col(f"passes{i}"), F.col("n_rows"))
        raise ValueError(kind)

    entries = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(s).alias("subject"),
            *[field(kind, i).alias(name) for name, kind in fields.items()],
        )
        for i, s in enumerate(subjects, start=1)
    ]
    return summary.select(*[column(g) for g in group_by], F.inline(F.array(*entries)))


def subject_map(subjects: Sequence[str], kind: str) -> Column:
    """A map from subject name to one per-subject statistic, in header order."""
    pieces: list[Column] = []
    for i, s in enumerate(subjects, start=1):
        if kind == "highest":
            value = F.col(f"hi{i}")
        elif kind == "average":
            value = round2(F.col(f"mean{i}"))
        elif kind == "pass_percentage":
            value = percentage(F.col(f"passes{i}"), F.col("n_rows"))
        else:
            raise ValueError(kind)
        pieces.extend([F.lit(s), value.cast("double")])
    return F.create_map(*pieces)


def class_columns() -> dict[str, Column]:
    """Flat class-level report columns over a full summary."""
    return {
        "total_students": F.col("n_rows"),
        "topper_name": F.col("top.name"),
        "topper_total": F.col("top.total"),
        "class_average": round2(F.col("mean_total")),
        "total_passed": F.col("n_all_pass"),
        "total_failed": F.col("n_rows") - F.col("n_all_pass"),
        "overall_pass_percentage": percentage(F.col("n_all_pass"), F.col("n_rows")),
    }


REPORT_COLUMNS = (
    "total_students",
    "subject_wise_highest",
    "subject_wise_average",
    "subject_wise_pass_percentage",
    "topper_name",
    "topper_total",
    "class_average",
    "total_passed",
    "total_failed",
    "overall_pass_percentage",
)


def report_columns(subjects: Sequence[str]) -> list[Column]:
    """The flat report: counts, subject maps, topper name and total, averages."""
    flat = class_columns()
    return [
        flat["total_students"].alias("total_students"),
        subject_map(subjects, "highest").alias("subject_wise_highest"),
        subject_map(subjects, "average").alias("subject_wise_average"),
        subject_map(subjects, "pass_percentage").alias("subject_wise_pass_percentage"),
        flat["topper_name"].alias("topper_name"),
        flat["topper_total"].alias("topper_total"),
        flat["class_average"].alias("class_average"),
        flat["total_passed"].alias("total_passed"),
        flat["total_failed"].alias("total_failed"),
        flat["overall_pass_percentage"].alias("overall_pass_percentage"),
    ]


def nested_report_columns(subjects: Sequence[str]) -> list[Column]:
    """The nested report: like :func:`report_columns` with the topper as a struct."""
    flat = class_columns()
    return [
        flat["total_students"].alias("total_students"),
        subject_map(subjects, "highest").alias("subject_wise_highest"),
        subject_map(subjects, "average").alias("subject_wise_average"),
        subject_map(subjects, "pass_percentage").alias("subject_wise_pass_percentage"),
        F.struct(
            F.col("top.name").alias("name"), F.col("top.total").alias("total_marks")
        ).alias("topper_student"),
        flat["class_average"].alias("class_average"),
        flat["total_passed"].alias("total_passed"),
        flat["total_failed"].alias("total_failed"),
        flat["overall_pass_percentage"].alias("overall_pass_percentage"),
    ]
