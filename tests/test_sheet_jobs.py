"""Every marks-table job against its independent SQL, at scale 0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from conftest import data_root, tables
from frames import assert_same, duck
from gradewise.plans import sheet_sql, sheets

# (job, SQL) pairs: each job returns exactly what its SQL does.
PAIRS = [
    ("blank_to_null_job", "BLANK_TO_NULL_SQL"),
    ("coerce_marks_job", "COERCE_MARKS_SQL"),
    ("clean_marks_job", "CLEAN_MARKS_SQL"),
    ("student_totals_job", "STUDENT_TOTALS_SQL"),
    ("subject_pass_flags_job", "SUBJECT_PASS_FLAGS_SQL"),
    ("passed_students_job", "PASSED_STUDENTS_SQL"),
    ("failed_students_job", "FAILED_STUDENTS_SQL"),
    ("marks_long_job", "MARKS_LONG_SQL"),
    ("subject_failures_job", "SUBJECT_FAILURES_SQL"),
    ("subject_toppers_job", "SUBJECT_TOPPERS_SQL"),
    ("top_students_job", "TOP_STUDENTS_SQL"),
    ("export_cleaned_records_job", "EXPORT_CLEANED_RECORDS_SQL"),
    ("deduplicate_marks_job", "DEDUPLICATE_MARKS_SQL"),
    ("bad_cells_quarantine_job", "BAD_CELLS_QUARANTINE_SQL"),
    ("cell_quality_by_subject_job", "CELL_QUALITY_BY_SUBJECT_SQL"),
    ("duplicate_student_names_job", "DUPLICATE_STUDENT_NAMES_SQL"),
    ("total_students_job", "TOTAL_STUDENTS_SQL"),
    ("subject_highest_job", "SUBJECT_HIGHEST_SQL"),
    ("subject_average_job", "SUBJECT_AVERAGE_SQL"),
    ("subject_pass_count_job", "SUBJECT_PASS_COUNT_SQL"),
    ("subject_pass_percentage_job", "SUBJECT_PASS_PERCENTAGE_SQL"),
    ("subject_summary_job", "SUBJECT_SUMMARY_SQL"),
    ("whole_table_subject_summary_job", "WHOLE_TABLE_SUBJECT_SUMMARY_SQL"),
    ("class_average_job", "CLASS_AVERAGE_SQL"),
    ("total_passed_job", "TOTAL_PASSED_SQL"),
    ("total_failed_job", "TOTAL_FAILED_SQL"),
    ("overall_pass_percentage_job", "OVERALL_PASS_PERCENTAGE_SQL"),
    ("topper_job", "TOPPER_SQL"),
    ("class_summary_job", "CLASS_SUMMARY_SQL"),
    ("sheet_reports_job", "SHEET_REPORTS_SQL"),
    ("whole_table_class_summary_job", "WHOLE_TABLE_CLASS_SUMMARY_SQL"),
    ("marks_report_job", "MARKS_REPORT_SQL"),
    ("failed_subject_histogram_job", "FAILED_SUBJECT_HISTOGRAM_SQL"),
    ("pass_mark_sweep_job", "PASS_MARK_SWEEP_SQL"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    d = tables(request.param)
    return d, duck(d)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_its_sql(spark, scale, job, sql):
    tables_dir, con = scale
    df = getattr(sheets, job)(spark, tables_dir)
    assert_same(df, con, getattr(sheet_sql, sql))


def test_data_root_is_set():
    assert data_root()
