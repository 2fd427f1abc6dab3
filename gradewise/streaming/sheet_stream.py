"""Sheet reports kept current while marks rows stream in.

The stream removes repeated deliveries by line key, however late they come (the keys
seen are kept as state, for which the RocksDB state store is the right one at scale),
folds the rows into
a per-sheet aggregation state held by Structured Streaming in its checkpoint,
and in update mode writes each micro-batch's changed sheets as one version of
a keyed table. A restart resumes from the checkpoint: committed batches are not
read again, and a replayed batch overwrites its own version.

The watermarked variant closes a sheet once no rows have arrived for a gap
(a session window on ``loaded_at``), emits its final report once, drops its
state, and drops rows that arrive after the lateness limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradewise.operators.cleaning import MARKS_SUBJECTS, clean_marks
from gradewise.operators.statistics import report_aggregates, report_columns
from gradewise.sources import sinks

SUBJECTS = list(MARKS_SUBJECTS)
SHEET_KEY = ["sheet_id"]
# Whether each task merges its rows of a session before they are shuffled. Otherwise every row
# travels as a report of its own.
MERGE_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def _cleaned_stream(marks_stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Cleaned rows, each line once; with ``lateness`` rows later than that are dropped."""
    key = ["sheet_id", "line_no"]
    rows = (
        marks_stream.dropDuplicates(key) if lateness is None
        else marks_stream.withWatermark("loaded_at", lateness).dropDuplicatesWithinWatermark(key))
    return clean_marks(
        rows.select("sheet_id", "line_no", "student", *SUBJECTS, "loaded_at"), SUBJECTS
    )


def start_sheet_report_stream(
    marks_stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps every sheet's report current in ``out_dir``.

    ``marks_stream`` is a streaming DataFrame with the marks table's columns. With
    ``available_now`` the query processes what is there and stops; otherwise it
    runs until stopped."""
    state = _cleaned_stream(marks_stream).groupBy("sheet_id").agg(
        *report_aggregates(SUBJECTS, "student")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        sinks.write_version(batch.select("sheet_id", *report_columns(SUBJECTS)), out_dir, batch_id)

    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_sheet_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current report of every sheet the stream has seen."""
    return sinks.read_latest(spark, out_dir, SHEET_KEY)


def start_watermarked_sheet_reports(
    marks_stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "1 day",
    idle_gap: str = "7 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that reports each sheet once it is closed.

    A sheet's rows form a session on ``loaded_at`` that closes after ``idle_gap``
    without rows; when the watermark (newest load time minus ``lateness``) passes
    the session's end, its report is final and appended to ``out_dir``. Rows
    older than the watermark are dropped. A sheet whose rows resume after the gap
    starts a new session with its own report."""
    spark = marks_stream.sparkSession
    rows = _cleaned_stream(marks_stream, lateness)
    session = F.session_window("loaded_at", idle_gap)
    closed = rows.groupBy("sheet_id", session.alias("session")).agg(
        *report_aggregates(SUBJECTS, "student")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        sinks.write_version(
            batch.select(
                "sheet_id",
                F.col("session.start").alias("session_start"),
                F.col("session.end").alias("session_end"),
                *report_columns(SUBJECTS),
            ),
            out_dir,
            batch_id,
        )

    writer = (
        closed.writeStream.outputMode("append")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A query keeps the settings it was started with.
    before = spark.conf.get(MERGE_FIRST)
    spark.conf.set(MERGE_FIRST, "true")
    try:
        return writer.start()
    finally:
        spark.conf.set(MERGE_FIRST, before)


def read_closed_sheet_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reports of closed sheet sessions, one row per sheet and session."""
    return sinks.read_latest(spark, out_dir, ["sheet_id", "session_start"])
