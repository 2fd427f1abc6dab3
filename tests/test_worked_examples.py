"""Jobs on small tables made up here, with answers worked out by hand or by counting."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from gradewise.plans import landing, sheets
from gradewise.streaming import sheet_stream

SCHEMA = (
    "sheet_id long, line_no int, student string, algebra string, biology string, chemistry string, "
    "history string, literature string, loaded_at timestamp")
DAY = dt.datetime(2026, 1, 1)
SHEET = [  # two students share a name, one line came twice, one cell is text
    (1, 2, "Ana", "90", "80", "70", "60", "50", DAY),
    (1, 3, "Bo", "35", "35", "35", "35", "34.99", DAY),
    (1, 3, "Bo", "35", "35", "35", "35", "34.99", DAY),
    (1, 4, "Ana", "AB", "100", " 100 ", "100", None, DAY),
]
UPLOADS = "upload_id long, folder string, file_name string, byte_size long, modified_at timestamp"


@pytest.fixture
def small(spark, scratch):
    newer = [(2, 2, "Cy", "1", "2", "3", "4", "5", DAY)]
    spark.createDataFrame(SHEET + newer, SCHEMA).write.parquet(f"{scratch}/marks.parquet")
    spark.createDataFrame(
        [(1, "a", "x.csv", 9, DAY), (2, "a", "x.csv", 9, DAY), (3, "a", "y.csv", 9, DAY)], UPLOADS
    ).write.parquet(f"{scratch}/uploads.parquet")
    return scratch


def test_class_and_subject_summaries(spark, small):
    got = sheets.class_summary_job(spark, small).filter("sheet_id = 1").first().asDict()
    assert got == {
        "sheet_id": 1, "total_students": 3, "topper_name": "Ana", "topper_total": 350.0,
        "class_average": 275.0,
        "total_passed": 1, "total_failed": 2, "overall_pass_percentage": 33.33}
    subjects = {r["subject"]: r for r in sheets.subject_summary_job(spark, small).filter("sheet_id = 1").collect()}
    algebra, literature = subjects["algebra"].asDict(), subjects["literature"].asDict()
    assert [algebra[c] for c in ("highest", "average", "pass_count", "pass_percentage")] == [90.0, 41.67, 2, 66.67]
    assert [literature[c] for c in ("highest", "average", "pass_count", "pass_percentage")] == [50.0, 28.33, 1, 33.33]


def test_report_documents_hold_the_reports(spark, small):
    document = {r["sheet_id"]: json.loads(r["report_json"]) for r in sheets.write_report_json_job(spark, small).collect()}
    assert document[1]["topper_student"] == {"name": "Ana", "total_marks": 350.0}
    for r in sheets.sheet_reports_job(spark, small).collect():
        for field in ("total_students", "subject_wise_average", "class_average", "total_passed"):
            assert document[r["sheet_id"]][field] == r[field]


def test_replaced_sheets_are_not_current(spark, small):
    rows = landing.current_sheet_reports_job(spark, small).collect()
    assert [(r["sheet_id"], r["file_name"], r["topper_name"]) for r in rows] == [(2, "x.csv", "Cy")]


def test_inferred_types_change_how_cells_read(spark, scratch):
    lines = ["Name,Room,Mark,Here,Note", "Al,007,1.50,true,", "Bo,12,2,FALSE,x"]
    spark.createDataFrame([(1, "a", "x.csv", 9, DAY)], UPLOADS).write.parquet(f"{scratch}/uploads.parquet")
    spark.createDataFrame(
        [(1, n, line) for n, line in enumerate(lines, start=1)], "upload_id long, line_no int, line string"
    ).write.parquet(f"{scratch}/sheet_lines.parquet")
    rows = landing.read_marks_csv_inferred_job(spark, scratch).filter("row_no = 1").collect()
    assert {r["column_name"]: (r["inferred_type"], r["value"]) for r in rows} == {
        "Name": ("string", "Al"), "Room": ("int", "7"), "Mark": ("double", "1.5"),
        "Here": ("boolean", "true"), "Note": ("string", None)}


def test_estimates_stay_within_their_errors(spark, scratch):
    draw = random.Random(5)
    marks = {(s, n): [draw.randint(0, 100) for _ in range(5)] for s, size in ((1, 60), (2, 6000)) for n in range(size)}
    spark.createDataFrame(
        [(s, n, f"S{n // 2}", *map(str, m), DAY) for (s, n), m in marks.items()], SCHEMA
    ).write.parquet(f"{scratch}/marks.parquet")

    distinct = {r[0]: r[1] for r in sheets.approx_distinct_students_job(spark, scratch).collect()}
    assert distinct[1] == 30 and abs(distinct[2] - 3000) <= 150

    def near_rank(values, value, rank):
        below, upto = sum(v < value for v in values), sum(v <= value for v in values)
        slack = max(1, len(values) / 100)
        return below < upto and below + 1 - slack <= rank <= upto + slack

    medians = sheets.approx_subject_median_job(spark, scratch).filter("subject = 'biology'").collect()
    percentiles = sheets.approx_total_percentiles_job(spark, scratch).collect()
    assert (len(medians), len(percentiles)) == (2, 10)
    for r in medians:
        own = [m[1] for (s, _), m in marks.items() if s == r["sheet_id"]]
        assert near_rank(own, r["median_mark"], math.ceil(len(own) / 2))
    for r in percentiles:
        own = [sum(m) for (s, _), m in marks.items() if s == r["sheet_id"]]
        assert near_rank(own, r["total"], math.ceil(r["percentile"] * len(own) / 100))


def test_closed_sheets_are_reported_once_and_late_rows_dropped(spark, scratch):
    def deliver(part, rows):
        spark.createDataFrame(
            [(s, n, "Ana", "50", "50", "50", "50", "50", DAY + dt.timedelta(days=d)) for s, n, d in rows], SCHEMA
        ).write.parquet(f"{scratch}/in/part={part}")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in")
        sheet_stream.start_watermarked_sheet_reports(stream, f"{scratch}/out", f"{scratch}/state").awaitTermination()

    deliver(1, [(1, 2, 0), (1, 3, 1)])
    deliver(2, [(2, 2, 30)])  # sheet 1 has been idle for over a week
    deliver(3, [(1, 4, 2), (3, 2, 60)])  # too late for sheet 1
    rows = sheet_stream.read_closed_sheet_reports(spark, f"{scratch}/out").collect()
    assert sorted((r["sheet_id"], r["total_students"]) for r in rows) == [(1, 2), (2, 1)]
