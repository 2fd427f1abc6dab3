"""Incremental and streaming sheet reports equal the batch reports, across restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import tables
from frames import spark_rows
from gradewise.plans import sheets
from gradewise.sources.tables import read_marks
from gradewise.streaming import incremental, sheet_stream


def _same(got, want):
    g, w = sorted(spark_rows(got), key=repr), sorted(spark_rows(want), key=repr)
    assert g == w


def test_incremental_restart_counts_each_line_once(spark, scratch):
    d = tables("sf0.001")
    marks = read_marks(spark, d)
    days = sorted(r["d"] for r in marks.select(incremental.utc_day().alias("d")).distinct().collect())
    middle = days[len(days) // 2]
    store = f"{scratch}/store"
    assert incremental.update_sheet_reports(spark, marks, store, through=middle) == middle
    # A rerun through the same day changes nothing.
    assert incremental.update_sheet_reports(spark, marks, store, through=middle) == middle
    so_far = incremental.read_sheet_reports(spark, store)
    loaded = marks.filter(incremental.utc_day() <= F.lit(middle))
    loaded_dir = f"{scratch}/first"
    loaded.write.parquet(f"{loaded_dir}/marks.parquet")
    want_first = sheets.sheet_reports(spark, loaded_dir)
    _same(so_far.drop("last_loaded_at"), want_first)

    incremental.update_sheet_reports(spark, marks, store)
    final = incremental.read_sheet_reports(spark, store)
    _same(final.drop("last_loaded_at"), sheets.sheet_reports(spark, d))
    last = marks.groupBy("sheet_id").agg(F.max("loaded_at").alias("last_loaded_at"))
    _same(final.select("sheet_id", "last_loaded_at"), last)


MARKS = (
    "sheet_id long, line_no int, student string, algebra string, biology string, chemistry string, "
    "history string, literature string, loaded_at timestamp")


def _deliveries(spark, rows):
    """Made-up rows of (sheet, line, mark, day of January 2026)."""
    return spark.createDataFrame(
        [(s, n, f"S{n}", m, m, m, m, m, dt.datetime(2026, 1, day, 12)) for s, n, m, day in rows], MARKS)


def test_rows_loaded_later_on_a_completed_day_count(spark, scratch):
    at = lambda hour, day=1: dt.datetime(2026, 1, day, hour)
    rows = [(1, 2, "A", *["50"] * 5, at(9)), (2, 2, "B", *["50"] * 5, at(9)), (1, 3, "C", *["60"] * 5, at(15)),
            (1, 2, "A", *["50"] * 5, at(16)), (3, 2, "D", *["70"] * 5, at(17)), (2, 3, "E", *["20"] * 5, at(8, 2))]
    counts = lambda: {r["sheet_id"]: (r["total_students"], r["last_loaded_at"].hour) for r in
                      incremental.read_sheet_reports(spark, scratch).collect()}
    for n, want in ((2, {1: (1, 9), 2: (1, 9)}), (2, {1: (1, 9), 2: (1, 9)}), (5, {1: (2, 16), 2: (1, 9), 3: (1, 17)}),
                    (6, {1: (2, 16), 2: (2, 8), 3: (1, 17)})):
        incremental.update_sheet_reports(spark, spark.createDataFrame(rows[:n], MARKS), scratch)
        assert counts() == want


def test_every_day_has_its_version_and_a_stopped_run_is_done_again(spark, scratch, monkeypatch):
    first = (dt.date(2026, 1, 1) - dt.date(1970, 1, 1)).days
    marks = _deliveries(spark, [
        (1, 2, "50", 1), (1, 3, "20", 2), (2, 2, "60", 2),
        (1, 2, "50", 4),  # the first line again, two days later
        (1, 4, "70", 5), (2, 3, "10", 6)])

    def students(day=None):
        rows = incremental.read_sheet_reports(spark, scratch, day).collect()
        return {r["sheet_id"]: (r["total_students"], r["total_passed"], r["last_loaded_at"].day) for r in rows}

    assert incremental.update_sheet_reports(spark, marks, scratch, through=first + 3) == first + 3
    assert students(first) == {1: (1, 1, 1)}
    assert students(first + 1) == {1: (2, 1, 2), 2: (1, 1, 2)}
    assert students() == {1: (2, 1, 4), 2: (1, 1, 2)}

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(incremental, "_complete", stop)
        with pytest.raises(InterruptedError):
            incremental.update_sheet_reports(spark, marks, scratch)
    assert students() == {1: (2, 1, 4), 2: (1, 1, 2)}
    assert incremental.update_sheet_reports(spark, marks, scratch) == first + 5
    assert students(first + 4) == {1: (3, 2, 5), 2: (1, 1, 2)}
    assert students() == {1: (3, 2, 5), 2: (2, 1, 6)}


def test_stream_resumes_without_double_counting(spark, scratch):
    d = tables("sf0.001")
    marks = read_marks(spark, d)
    cut = marks.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    source = f"{scratch}/source"
    marks.filter(F.col("loaded_at") <= F.lit(cut)).write.parquet(f"{source}/part=1")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        stream = spark.readStream.schema(marks.schema).option("maxFilesPerTrigger", 2).parquet(source)
        sheet_stream.start_sheet_report_stream(stream, out, ckpt).awaitTermination()

    run()
    run()  # nothing new: no change
    marks.filter(F.col("loaded_at") > F.lit(cut)).write.parquet(f"{source}/part=2")
    run()
    _same(sheet_stream.read_sheet_reports(spark, out), sheets.sheet_reports(spark, d))


def test_sessions_are_merged_before_they_are_shuffled(spark, scratch, capsys):
    marks = read_marks(spark, tables("sf0.001"))
    marks.limit(200).coalesce(1).write.parquet(f"{scratch}/in")
    query = sheet_stream.start_watermarked_sheet_reports(
        spark.readStream.schema(marks.schema).parquet(f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
    query.awaitTermination()
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.rfind("MergingSessions") > plan.find("Exchange") > 0
