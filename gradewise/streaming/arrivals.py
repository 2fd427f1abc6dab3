"""One independent marks report per CSV file as files arrive.

Uploaded files land in a folder, one file per upload named ``<upload_id>.csv``;
the uploads table says which folder and name each upload was given and when.
A text stream reads new files line by line, large ones in parts, and each micro-batch
analyses every file with its own header, exactly as the batch jobs read stored lines.

Each micro-batch stores the reports of its valid files, by upload, as its own version
of the report table; a replayed batch leaves one report a file, and after a restart
the file source's log in the checkpoint skips files already processed. The uploads table
is not needed until reports are read: then a path (folder and file name) gets the report
of the earliest upload under it whose file is a valid sheet, so it does not matter
whether a file or its row in the uploads table comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradewise.operators import file_reports
from gradewise.sources import sheet_text, sinks

PATH = ["folder", "file_name"]
# Files read per micro-batch. Sheets are small and a batch has its fixed cost, so many go together.
FILES_PER_BATCH = 20_000
# Files count as new whatever their modification time; by default Spark passes over those a
# week older than the newest one seen.
MAX_FILE_AGE = "36500d"


def reports_of_batch(rows: DataFrame) -> DataFrame:
    """The report of every valid sheet among the files of ``rows`` (see
    :func:`gradewise.sources.sheet_text.lines_of_files`), by ``upload_id``."""
    prepared = sheet_text.prepared_lines(sheet_text.lines_of_files(rows))
    arrived = rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias("byte_size"))  # empty files have no rows
    valid = sheet_text.file_status(arrived, prepared).filter(F.col("status") == F.lit("ok")).select("upload_id")
    cells = sheet_text.row_cells(sheet_text.numbered_rows(prepared, valid))
    # Stored once, as the report's two aggregates both read them.
    cleaned = file_reports.cleaned_rows(cells).select("upload_id", *file_reports.REPORT_INPUTS).checkpoint()
    return file_reports.file_reports(cleaned, ["upload_id"])


def start_arrival_reports(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that reports on each new valid file of ``landing_dir``."""
    stream = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("pathGlobFilter", "*.csv")
        .load(landing_dir)
        .select(
            F.regexp_extract(F.col("_metadata.file_name"), r"^([0-9]+)\.csv$", 1)
            .cast("bigint")
            .alias("upload_id"),
            F.col("_metadata.file_block_start").alias("start"),
            "value",
        )
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        sinks.write_version(reports_of_batch(batch), out_dir, batch_id)

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_arrival_reports(spark: SparkSession, out_dir: str, uploads: DataFrame) -> DataFrame:
    """One report per path of ``uploads``: that of its earliest upload with a valid sheet."""
    reports = sinks.read_latest(spark, out_dir, ["upload_id"])
    first = (
        uploads.select(*PATH, "modified_at", "upload_id").join(reports.select("upload_id"), "upload_id", "left_semi")
        .groupBy(*PATH).agg(F.min(F.struct("modified_at", "upload_id")).alias("first"))
        .select(*PATH, F.col("first.upload_id").alias("upload_id")))
    return first.join(reports, "upload_id").select(*PATH, *reports.columns)
