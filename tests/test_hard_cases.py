"""Inputs that once broke a job: long quoted fields, repeated subjects, late and old rows."""

from __future__ import annotations

import datetime as dt

import pytest

from gradewise.functions.cells import coerce_mark
from gradewise.plans import sheets
from gradewise.streaming import arrivals, sheet_stream


def test_only_infinity_spells_an_infinite_mark(spark):
    df = spark.createDataFrame([("inf",), ("-Infinity",), ("+40",)], "c string")
    assert [r[0] for r in df.select(coerce_mark("c")).collect()] == [None, float("-inf"), 40.0]


def test_reports_without_names_do_not_read_them(spark, scratch):
    spark.createDataFrame(
        [(1, 2, "Ana", "50", "50", "50", "50", "50", dt.datetime(2026, 1, 1))],
        "sheet_id long, line_no int, student string, algebra string, biology string, chemistry string, "
        "history string, literature string, loaded_at timestamp").write.parquet(f"{scratch}/marks.parquet")
    plan = sheets.total_passed_job(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "student" not in plan


def test_row_loaded_long_ago_counts_once(spark, scratch):
    def deliver(part, rows):
        spark.createDataFrame(
            [(1, line, "Ana", "50", "50", "50", "50", "50", day) for line, day in rows],
            "sheet_id long, line_no int, student string, algebra string, biology string, chemistry string, "
            "history string, literature string, loaded_at timestamp").write.parquet(f"{scratch}/in/part={part}")
        schema = spark.read.parquet(f"{scratch}/in").drop("part").schema
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        sheet_stream.start_sheet_report_stream(stream, f"{scratch}/out", f"{scratch}/state").awaitTermination()
        return sheet_stream.read_sheet_reports(spark, f"{scratch}/out").first()["total_students"]

    assert deliver(1, [(2, dt.datetime(2026, 6, 1))]) == 1
    old = (3, dt.datetime(2026, 1, 1))
    assert deliver(2, [old]) == 2
    assert deliver(3, [old]) == 2


def test_arrivals_need_no_uploads_row_and_no_recent_file(spark, scratch):
    import os

    os.makedirs(f"{scratch}/landing")

    def land(upload, day):
        path = f"{scratch}/landing/{upload}.csv"
        with open(path, "w") as f:
            f.write("Name,Art\nAna,50\n")
        os.utime(path, (day * 86_400, day * 86_400))
        arrivals.start_arrival_reports(
            spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/state").awaitTermination()

    land(1, 20_000)
    land(2, 19_000)  # written long before the first
    uploads = spark.createDataFrame(
        [(1, "a", "x.csv", dt.datetime(2026, 1, 2)), (2, "a", "y.csv", dt.datetime(2026, 1, 1))],
        "upload_id long, folder string, file_name string, modified_at timestamp")
    reports = arrivals.read_arrival_reports(spark, f"{scratch}/out", uploads)
    assert sorted(r["file_name"] for r in reports.collect()) == ["x.csv", "y.csv"]
