"""Jobs over the loaded ``marks`` table: one report per sheet, and the whole table as one class.

Every job takes a Spark session and the folder holding the stored tables, and
returns a lazy DataFrame. Jobs that must store their result write it below the
session's checkpoint folder (or ``out_dir``) and return what they wrote, read back.

Plan shape. Statistics that repeated deliveries would change (counts, sums,
means) first remove them with a ``distinct`` over the needed columns, which
shuffles on the line key and so spreads even the largest sheet over every
partition; the per-sheet aggregate that follows pre-aggregates in each task and
shuffles one partial row per task and sheet. Statistics that repeats cannot
change (highest mark, topper, distinct keys) skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise import session
from gradewise.operators import approx, quality, statistics, students
from gradewise.operators.cleaning import (
    LINE_KEY,
    MARKS_SUBJECTS,
    blank_to_null,
    clean_marks,
    coerce_marks,
    deduplicate_marks,
    distinct_lines,
)
from gradewise.operators.statistics import DEFAULT_PASS_MARK
from gradewise.sources import sinks
from gradewise.sources.tables import read_marks
from gradewise.streaming import incremental

SHEET = ["sheet_id"]
SUBJECTS = list(MARKS_SUBJECTS)
LINE_COLUMNS = [*LINE_KEY, "student", *MARKS_SUBJECTS]


def marks_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text cells of the marks table, each sheet line once."""
    return distinct_lines(read_marks(spark, tables_dir), LINE_COLUMNS)


def cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned marks, each sheet line once: key as stored and five doubles."""
    return clean_marks(marks_lines(spark, tables_dir), SUBJECTS)


def cell_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark cells of each sheet line once, without the student, whose long names need not
    be moved where no report names anyone."""
    return distinct_lines(read_marks(spark, tables_dir), [*LINE_KEY, *MARKS_SUBJECTS])


def cleaned_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned marks of each sheet line once, without the student."""
    return clean_marks(cell_lines(spark, tables_dir), SUBJECTS)


def cleaned_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned marks with repeated deliveries left in, for statistics repeats cannot change."""
    return clean_marks(read_marks(spark, tables_dir, LINE_COLUMNS), SUBJECTS)


def _summary(df: DataFrame, parts: set[str], group=SHEET, pass_mark: float = DEFAULT_PASS_MARK) -> DataFrame:
    return statistics.summarise(df, group, SUBJECTS, "student", pass_mark, parts)


# Row-level jobs -------------------------------------------------------------


def blank_to_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line once, empty-string cells as null, everything else byte for byte."""
    return blank_to_null(marks_lines(spark, tables_dir), SUBJECTS)


def coerce_marks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line once, cells read as doubles where they spell numbers, else null."""
    return coerce_marks(marks_lines(spark, tables_dir), SUBJECTS)


def clean_marks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line once, with five cleaned marks (missing or unreadable as 0)."""
    return cleaned_lines(spark, tables_dir)


def student_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with ``overall_marks``, the sum of the five marks."""
    return students.student_totals(cleaned_lines(spark, tables_dir), SUBJECTS)


def subject_pass_flags_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """Cleaned lines with each mark replaced by whether it reaches 35."""
    return students.subject_pass_flags(cleaned_lines(spark, tables_dir), SUBJECTS, pass_mark)


def passed_students_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """Cleaned lines passing all five subjects."""
    return students.passed_students(cleaned_lines(spark, tables_dir), SUBJECTS, pass_mark)


def failed_students_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """Cleaned lines failing at least one subject, with the subjects failed."""
    return students.failed_students(
        cleaned_lines(spark, tables_dir), [*LINE_KEY, "student"], SUBJECTS, pass_mark
    )


def marks_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines reshaped to one row per line and subject."""
    return students.marks_long(cleaned_lines(spark, tables_dir), [*LINE_KEY, "student"], SUBJECTS)


def subject_failures_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """Per sheet and subject, the lines below the pass mark with their mark."""
    long_marks = students.marks_long(
        cleaned_lines(spark, tables_dir), [*LINE_KEY, "student"], SUBJECTS
    )
    return students.subject_failures(long_marks, pass_mark).select(
        "sheet_id", "subject", "line_no", "student", "mark"
    )


def subject_toppers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet and subject, every line holding the sheet's highest mark in it."""
    long_marks = students.marks_long(
        cleaned_lines(spark, tables_dir), [*LINE_KEY, "student"], SUBJECTS
    )
    return students.subject_toppers(long_marks, SHEET).select(
        "sheet_id", "subject", "line_no", "student", "mark"
    )


def top_students_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten best lines of each sheet by total, in rank order."""
    ranked = students.top_students(
        cleaned_lines(spark, tables_dir), SHEET, "student", SUBJECTS, tie_break=["line_no"], k=k
    )
    return ranked.select("sheet_id", "rank", "line_no", "student", "overall_marks")


def deduplicate_marks_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the marks table with each sheet line once, and return the stored table."""
    out = out_dir or session.fresh_dir(spark, "deduplicated_marks")
    sinks.write_table(deduplicate_marks(read_marks(spark, tables_dir)), out, key=LINE_KEY)
    return spark.read.parquet(out)


def export_cleaned_records_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every cleaned line (key and five marks, no total) as JSON lines; return them."""
    out = out_dir or session.fresh_dir(spark, "cleaned_records")
    records = cleaned_lines(spark, tables_dir)
    sinks.write_json_lines(records, out)
    return spark.read.schema(records.schema).json(out)


def bad_cells_quarantine_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every mark cell holding text that is not a number in a side table."""
    out = out_dir or session.fresh_dir(spark, "quarantined_cells")
    bad = quality.bad_cells(marks_lines(spark, tables_dir), LINE_KEY, SUBJECTS)
    sinks.write_table(bad, out, key=[*LINE_KEY, "subject"])
    return spark.read.parquet(out)


# Per-sheet statistics ---------------------------------------------------------


def total_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per sheet, null, empty and repeated keys included."""
    lines = distinct_lines(read_marks(spark, tables_dir), LINE_KEY)
    return lines.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("total_students"))


def subject_highest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest cleaned mark per sheet and subject (repeats cannot change a maximum)."""
    summary = _summary(cleaned_deliveries(spark, tables_dir), {"highest"})
    return statistics.subject_rows(summary, SHEET, SUBJECTS, {"highest": "highest"}).drop("position")


def subject_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean mark per sheet and subject, missing marks as 0."""
    summary = _summary(cleaned_cells(spark, tables_dir), {"mean"})
    return statistics.subject_rows(summary, SHEET, SUBJECTS, {"average": "average"}).drop("position")


def subject_pass_count_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """Lines passing each subject, per sheet."""
    summary = _summary(cleaned_cells(spark, tables_dir), {"passes"}, pass_mark=pass_mark)
    return statistics.subject_rows(summary, SHEET, SUBJECTS, {"pass_count": "pass_count"}).drop(
        "position"
    )


def subject_pass_percentage_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """Share of lines passing each subject, per sheet, as a rounded percentage."""
    summary = _summary(cleaned_cells(spark, tables_dir), {"rows", "passes"}, pass_mark=pass_mark)
    return statistics.subject_rows(
        summary, SHEET, SUBJECTS, {"pass_percentage": "pass_percentage"}
    ).drop("position")


def class_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean line total per sheet."""
    summary = _summary(cleaned_cells(spark, tables_dir), {"mean_total"})
    return summary.select("sheet_id", statistics.class_columns()["class_average"].alias("class_average"))


def total_passed_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """Lines passing every subject, per sheet."""
    summary = _summary(cleaned_cells(spark, tables_dir), {"all_pass"}, pass_mark=pass_mark)
    return summary.select("sheet_id", F.col("n_all_pass").alias("total_passed"))


def total_failed_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """Lines failing at least one subject, per sheet."""
    summary = _summary(cleaned_cells(spark, tables_dir), {"rows", "all_pass"}, pass_mark=pass_mark)
    return summary.select("sheet_id", statistics.class_columns()["total_failed"].alias("total_failed"))


def overall_pass_percentage_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """Share of lines passing every subject, per sheet, as a rounded percentage."""
    summary = _summary(cleaned_cells(spark, tables_dir), {"rows", "all_pass"}, pass_mark=pass_mark)
    return summary.select(
        "sheet_id",
        statistics.class_columns()["overall_pass_percentage"].alias("overall_pass_percentage"),
    )


def topper_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top line of each sheet by total, ties to the smallest key (repeats cannot change it)."""
    summary = _summary(cleaned_deliveries(spark, tables_dir), {"topper"})
    return summary.select("sheet_id", F.col("top.name").alias("name"), F.col("top.total").alias("total_marks"))


CLASS_PARTS = {"rows", "all_pass", "mean_total", "topper"}
SUBJECT_PARTS = {"rows", "highest", "mean", "passes"}
SUBJECT_FIELDS = {
    "highest": "highest",
    "average": "average",
    "pass_count": "pass_count",
    "pass_percentage": "pass_percentage",
}
CLASS_FIELDS = (
    "total_students", "topper_name", "topper_total", "class_average", "total_passed",
    "total_failed", "overall_pass_percentage",
)


def class_summary_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """One flat row per sheet: students, topper, class average, passed, failed, pass rate."""
    summary = _summary(cleaned_lines(spark, tables_dir), CLASS_PARTS, pass_mark=pass_mark)
    flat = statistics.class_columns()
    return summary.select("sheet_id", *[flat[c].alias(c) for c in CLASS_FIELDS])


def subject_summary_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """One row per sheet and subject: position, highest, average, pass count and rate."""
    summary = _summary(cleaned_cells(spark, tables_dir), SUBJECT_PARTS, pass_mark=pass_mark)
    return statistics.subject_rows(summary, SHEET, SUBJECTS, SUBJECT_FIELDS)


def sheet_reports(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """The flat marks report of every sheet, lazily."""
    summary = _summary(cleaned_lines(spark, tables_dir), statistics.ALL_PARTS, pass_mark=pass_mark)
    return summary.select("sheet_id", *statistics.report_columns(SUBJECTS))


def sheet_reports_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """Compute every sheet's report and store the reports as a table keyed by sheet_id."""
    out = out_dir or session.fresh_dir(spark, "sheet_reports")
    sinks.write_table(sheet_reports(spark, tables_dir, pass_mark), out, key=SHEET)
    return spark.read.parquet(out)


def reports_with_pass_mark_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """Every sheet's report under the caller's pass mark, which is repeated in each row."""
    reports = sheet_reports(spark, tables_dir, pass_mark)
    return reports.select("sheet_id", F.lit(float(pass_mark)).alias("pass_mark"), *reports.columns[1:])


REPORT_JSON_FIELDS = (
    "total_students", "subject_wise_highest", "subject_wise_average",
    "subject_wise_pass_percentage", "topper_student", "class_average", "total_passed",
    "total_failed", "overall_pass_percentage",
)


def write_report_json_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """Write each sheet's report as one JSON document (JSON lines keyed by sheet_id)
    and return the documents as text."""
    out = out_dir or session.fresh_dir(spark, "report_json")
    summary = _summary(cleaned_lines(spark, tables_dir), statistics.ALL_PARTS, pass_mark=pass_mark)
    nested = summary.select("sheet_id", *statistics.nested_report_columns(SUBJECTS))
    sinks.write_json_lines(nested, out)
    stored = spark.read.schema(nested.schema).json(out)
    document = F.to_json(
        F.struct(*[F.col(c) for c in REPORT_JSON_FIELDS]), {"ignoreNullFields": "false"}
    )
    return stored.select("sheet_id", document.alias("report_json"))


# The whole table as one class -----------------------------------------------


def marks_report_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """The nested report of the whole table taken as one class (one row)."""
    summary = _summary(cleaned_lines(spark, tables_dir), statistics.ALL_PARTS, group=[], pass_mark=pass_mark)
    return summary.select(*statistics.nested_report_columns(SUBJECTS))


def whole_table_class_summary_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """One flat class summary over every line of every sheet."""
    summary = _summary(cleaned_lines(spark, tables_dir), CLASS_PARTS, group=[], pass_mark=pass_mark)
    flat = statistics.class_columns()
    return summary.select(*[flat[c].alias(c) for c in CLASS_FIELDS])


def whole_table_subject_summary_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """One row per subject over every line of every sheet."""
    summary = _summary(cleaned_cells(spark, tables_dir), SUBJECT_PARTS, group=[], pass_mark=pass_mark)
    return statistics.subject_rows(summary, [], SUBJECTS, SUBJECT_FIELDS)


# Distributions and quality -------------------------------------------------


def failed_subject_histogram_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """Per sheet, lines failing exactly 0 to 5 subjects."""
    return quality.failed_subject_histogram(cleaned_cells(spark, tables_dir), SHEET, SUBJECTS, pass_mark)


def pass_mark_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet, lines passing every subject at pass marks 0, 5, ..., 100."""
    return quality.pass_mark_sweep(cleaned_cells(spark, tables_dir), SHEET, SUBJECTS)


def cell_quality_by_subject_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet and subject, counts of number, missing, NaN and text cells, and
    numbers outside 0 to 100."""
    return quality.cell_quality(cell_lines(spark, tables_dir), SHEET, SUBJECTS)


def duplicate_student_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys found on two or more lines of the same sheet."""
    lines = distinct_lines(read_marks(spark, tables_dir), [*LINE_KEY, "student"])
    return quality.duplicate_keys(lines, SHEET, "student")


def approx_distinct_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per sheet (exact for small sheets); repeats cannot
    change a distinct count, so no de-duplication is needed."""
    return approx.approx_distinct(read_marks(spark, tables_dir, ["sheet_id", "student"]), SHEET, "student")


def approx_subject_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median cleaned mark per sheet and subject."""
    return approx.approx_medians(cleaned_cells(spark, tables_dir), SHEET, SUBJECTS)


def approx_total_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 10th to 90th percentiles of line totals per sheet."""
    totals = students.student_totals(cleaned_cells(spark, tables_dir), SUBJECTS)
    return approx.approx_percentiles(totals, SHEET, students.TOTAL)


def sheet_reports_incremental_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bring a stored table of sheet reports up to date, with a version for every loaded day,
    and return the last, with each sheet's latest load time. Rerunning it on the same store
    merges only days loaded since the last run."""
    store = out_dir or session.fresh_dir(spark, "sheet_reports_incremental")
    incremental.update_sheet_reports(spark, read_marks(spark, tables_dir), store)
    return incremental.read_sheet_reports(spark, store)
