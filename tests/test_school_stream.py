"""School reports from a stream of uploads equal those of the stored tables, whatever came before."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from conftest import tables
from gradewise.sources.tables import read_table, read_uploads
from gradewise.streaming import school_stream


def run(spark, source, schema, schools, marks, out):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    school_stream.start_school_report_stream(stream, schools, marks, f"{out}/tables", f"{out}/checkpoint").awaitTermination()
    return school_stream.read_school_reports(spark, f"{out}/tables")


def alike(a, b) -> bool:
    """Equal but for the last place of averages, which depends on the order marks are added in."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(alike, a, b))
    return abs(a - b) < 0.011 if isinstance(a, float) and isinstance(b, float) else a == b


def test_a_replaced_sheet_leaves_its_schools_report(spark, scratch):
    at = lambda day: dt.datetime(2026, 1, day)
    uploads = [("f", "a.csv", 1, 9, at(1)), ("f", "b.csv", 2, 9, at(2)), ("f", "a.csv", 3, 9, at(3)), ("f", "a.csv", 4, 9, at(2)),
               ("f", "b.csv", 5, 0, at(4))]
    schema = "folder string, file_name string, upload_id long, byte_size long, modified_at timestamp"
    marks = spark.createDataFrame(
        [(sheet, 2, f"S{sheet}", *[str(m)] * 5, at(1)) for sheet, m in ((1, 90), (2, 40), (3, 50), (4, 99))],
        "sheet_id long, line_no int, student string, algebra string, biology string, chemistry string, history string, "
        "literature string, loaded_at timestamp")
    schools = spark.createDataFrame([(1, "North"), (2, "North"), (3, "South"), (4, "North")], "upload_id long, school string")
    seen = []
    for n, upload in enumerate(uploads):
        spark.createDataFrame([upload], schema).coalesce(1).write.parquet(f"{scratch}/source/part={n}")
        got = run(spark, f"{scratch}/source", spark.createDataFrame([], schema).schema, schools, marks, scratch)
        seen.append({r.school: (r.n_sheets, r.topper_name) for r in got.collect()})
    assert seen == [
        {"North": (1, "S1")}, {"North": (2, "S1")}, {"North": (1, "S2"), "South": (1, "S3")},
        {"North": (1, "S2"), "South": (1, "S3")}, {"South": (1, "S3")}]


def made_up_sheets(spark, scratch, n):
    """Uploads of one school, a file of the stream for each, and a line of marks for each sheet."""
    at = dt.datetime(2026, 1, 1)
    schema = "folder string, file_name string, upload_id long, byte_size long, modified_at timestamp"
    for i in range(n):
        spark.createDataFrame([("f", f"{i}.csv", i, 9, at)], schema).coalesce(1).write.parquet(f"{scratch}/source/part={i}")
    marks = spark.createDataFrame(
        [(i, 2, f"S{i}", *[str(50 + i)] * 5, at) for i in range(n)],
        "sheet_id long, line_no int, student string, algebra string, biology string, chemistry string, history string, "
        "literature string, loaded_at timestamp")
    schools = spark.createDataFrame([(i, "North") for i in range(n)], "upload_id long, school string")
    return spark.createDataFrame([], schema).schema, schools, marks


def test_marks_are_read_once_for_all_batches(spark, scratch):
    schema, schools, marks = made_up_sheets(spark, scratch, 3)
    n_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    got = run(spark, f"{scratch}/source", schema, schools, marks.mapInArrow(counted, marks.schema), scratch)
    assert [(r.n_sheets, r.total_students, r.topper_name) for r in got.collect()] == [(3, 3, "S2")]
    assert n_read.value == 3


def test_a_batch_done_again_after_a_stop_counts_its_sheets_once(spark, scratch):
    schema, schools, marks = made_up_sheets(spark, scratch, 3)
    want = run(spark, f"{scratch}/source", schema, schools, marks, scratch).collect()
    # The same checkpoint as if the run had been stopped before the last batch was committed.
    shutil.copytree(f"{scratch}/checkpoint", f"{scratch}/again/checkpoint", ignore=lambda folder, names: [
        name for name in names if folder.endswith("/commits") and name.strip(".").startswith("2")])
    shutil.copytree(f"{scratch}/tables", f"{scratch}/again/tables")
    got = run(spark, f"{scratch}/source", schema, schools, marks, f"{scratch}/again").collect()
    assert got == want and got[0].n_sheets == 3


def test_a_lasting_run_reads_marks_that_are_loaded_with_their_upload(spark, scratch):
    schema, schools, marks = made_up_sheets(spark, scratch, 2)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/source")
    query = school_stream.start_school_report_stream(
        stream, schools, marks, f"{scratch}/tables", f"{scratch}/checkpoint", available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    reports = school_stream.read_school_reports(spark, f"{scratch}/tables").collect()
    assert [(r.n_sheets, r.topper_name) for r in reports] == [(2, "S1")]
