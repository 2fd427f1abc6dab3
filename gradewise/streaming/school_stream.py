"""School reports kept current while sheets are uploaded and replace each other.

The stream brings uploads; marks and schools are looked up. Each micro-batch is stored as one
version of three tables: the uploads that came, the sheets that are now behind a file name with
what each adds to a report, and the reports of the schools concerned. A sheet that is replaced
leaves its school's report because the report is merged anew from the sheets that are left, which
is also how highest marks and toppers fall back. A batch looks at earlier versions alone, so one
that is done again after a stop gives the same result.

A run that stops when it has processed what is there sums up the marks in its first batch, for all.
One that goes on reads the new sheets' marks in each batch, as they may be loaded by then only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradewise.operators.cleaning import LINE_KEY, MARKS_SUBJECTS, clean_marks
from gradewise.operators.latest import newest_per_group
from gradewise.operators.statistics import DEFAULT_PASS_MARK
from gradewise.sources import sinks
from gradewise.streaming import sheet_state

SUBJECTS = list(MARKS_SUBJECTS)
FILE = ["folder", "file_name"]
ORDER = ["modified_at", "upload_id"]
# Lines of a sheet that one task sums up together.
LINES_PER_BLOCK = 4096


def _up_to(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(path).filter(F.col(sinks.VERSION) <= version)


def _sheet_sums(marks: DataFrame, pass_mark: float) -> DataFrame:
    """What each sheet adds to a report, every line counted once.

    Lines are shuffled in blocks, so a task that removes repeated lines also sums up most of
    their sheet, while a huge sheet is spread over many tasks."""
    lines = clean_marks(marks.select(*LINE_KEY, "student", *SUBJECTS), SUBJECTS).withColumn(
        "block", F.floor(F.col("line_no") / LINES_PER_BLOCK))
    return lines.repartition("sheet_id", "block").distinct().groupBy("sheet_id").agg(
        *sheet_state.state_aggregates(SUBJECTS, "student", pass_mark))


def _store_sums(marks: DataFrame, version: int, out_dir: str, pass_mark: float) -> DataFrame:
    """The sums of all sheets that batches from ``version`` on may need, stored for them."""
    spark = marks.sparkSession
    known = sinks.read_if_stored(spark, f"{out_dir}/sheets")
    if known is not None:
        done = known.filter(F.col(sinks.VERSION) < version).select(F.col("upload_id").alias("sheet_id"))
        marks = marks.join(done, "sheet_id", "left_anti")
    path = f"{out_dir}/sums/{uuid.uuid4().hex}"
    sinks.write_table(_sheet_sums(marks, pass_mark), path)
    return spark.read.parquet(path)


def _store_batch(
    uploads: DataFrame, version: int, schools: DataFrame, sums_of: Callable[[DataFrame], DataFrame], out_dir: str
) -> None:
    spark = uploads.sparkSession
    arrived, sheets, reports = (f"{out_dir}/{name}" for name in ("arrived", "sheets", "reports"))
    # Spark fits the number of tasks to the data only in plans that don't read the stream itself.
    sinks.write_version(uploads.select(*FILE, *ORDER), arrived, version)
    new = _up_to(spark, arrived, version).filter(F.col(sinks.VERSION) == version).select(*FILE, *ORDER)
    current = newest_per_group(new, FILE, ORDER).withColumn("replaced", F.lit(None).cast("struct<school:string>"))
    if sinks.read_if_stored(spark, sheets) is not None:
        known = sinks.latest_versions(
            _up_to(spark, sheets, version - 1).select(*FILE, *ORDER, "school", sinks.VERSION)
            .join(new.select(*FILE), FILE, "left_semi"), FILE
        ).select(*FILE, F.struct(*ORDER).alias("_known"), F.struct("school").alias("_replaced"))
        current = current.join(known, FILE, "left").filter(
            F.col("_known").isNull() | (F.struct(*ORDER) > F.col("_known"))
        ).select(*FILE, *ORDER, F.col("_replaced").alias("replaced"))
    sums = sums_of(current.select(F.col("upload_id").alias("sheet_id")))
    sinks.write_version(
        current.join(schools, "upload_id", "left").join(sums, F.col("upload_id") == F.col("sheet_id"), "left").drop("sheet_id"),
        sheets, version)

    stored = _up_to(spark, sheets, version)
    changed = stored.filter(F.col(sinks.VERSION) == version)
    touched = changed.select("school").union(
        changed.filter("replaced IS NOT NULL").select("replaced.school")).distinct().toDF("_school")
    same_school = F.col("school").eqNullSafe(F.col("_school"))
    parts = {name: part for name, part in sheet_state.merged_parts(SUBJECTS).items() if name != "last_loaded_at"}
    left = sinks.latest_versions(stored.drop("replaced"), FILE).filter("n_rows IS NOT NULL")
    merged = left.join(touched, same_school, "left_semi").groupBy("school").agg(
        F.count("*").alias("n_sheets"), *[part.alias(name) for name, part in parts.items()])
    merged = touched.join(merged, same_school, "left").withColumns({
        "school": F.col("_school"), "n_sheets": F.coalesce("n_sheets", F.lit(0))})
    sinks.write_version(sheet_state.state_to_report(merged, ["school", "n_sheets"], SUBJECTS), reports, version)


def start_school_report_stream(
    uploads: DataFrame,
    schools: DataFrame,
    marks: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    pass_mark: float = DEFAULT_PASS_MARK,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps every school's report current in ``out_dir``.

    ``uploads`` is a streaming DataFrame with the uploads table's columns; ``schools``
    (``upload_id, school``) and ``marks`` are stored tables, which must hold a sheet's rows when
    its upload arrives. Uploads may come in any order and more than once: the newest by
    modification time, then id, is behind a name. With ``available_now`` the query processes
    what is there and stops; otherwise it runs until stopped."""
    stored = None

    def sums_of(new_sheets: DataFrame) -> DataFrame:
        return _sheet_sums(marks.join(new_sheets, "sheet_id", "left_semi"), pass_mark) if stored is None else stored

    def store(batch: DataFrame, version: int) -> None:
        nonlocal stored
        if available_now and stored is None:
            stored = _store_sums(marks, version, out_dir, pass_mark)
        _store_batch(batch, version, schools, sums_of, out_dir)

    writer = uploads.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_school_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current report of every school that has a sheet, and one for sheets of no known school."""
    return sinks.read_latest(spark, f"{out_dir}/reports", ["school"]).filter("n_sheets > 0")
