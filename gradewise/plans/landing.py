"""Jobs over the upload folders: which files count as marks sheets, what they
hold, and their reports.

The landing set is every upload stored as text lines plus the empty uploads;
an upload is eligible (a marks file) when its name ends in ``.csv`` in any
letter case and it is not empty. File contents come from the ``sheet_lines``
table, read as CSV by :mod:`gradewise.sources.sheet_text`, with each file's own
header naming its subjects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise import session
from gradewise.operators import file_reports, latest
from gradewise.operators.statistics import DEFAULT_PASS_MARK
from gradewise.plans import sheets
from gradewise.sources import folders, sheet_text, sinks
from gradewise.sources.tables import read_requests, read_sheet_lines, read_uploads

UPLOAD_COLUMNS = ["upload_id", "folder", "file_name", "byte_size", "modified_at"]
NEWEST = ["modified_at", "file_name", "upload_id"]


def eligible(uploads: DataFrame) -> DataFrame:
    """Uploads that count as marks files: a CSV name and more than zero bytes."""
    return uploads.filter(
        sheet_text.is_csv_name(F.col("file_name")) & (F.col("byte_size") > F.lit(0))
    )


def list_mark_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload with a CSV name (any letter case) and more than zero bytes."""
    return eligible(read_uploads(spark, tables_dir)).select(*UPLOAD_COLUMNS)


def read_landing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All uploads, the prepared lines of their files, and the landing set with each status."""
    uploads = read_uploads(spark, tables_dir)
    prepared = sheet_text.prepared_lines(read_sheet_lines(spark, tables_dir))
    status = sheet_text.file_status(uploads, prepared)
    return uploads, prepared, status


def validate_marks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each landing upload with a CSV name: empty_file, no_rows,
    no_subjects or ok, checked in that order."""
    _, _, status = read_landing(spark, tables_dir)
    return status.filter(sheet_text.is_csv_name(F.col("file_name"))).select("upload_id", "status")


def sheet_subjects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header columns of each eligible landing file: position, name and role."""
    uploads, prepared, _ = read_landing(spark, tables_dir)
    heads = sheet_text.headers(prepared).join(
        eligible(uploads).select("upload_id"), "upload_id", "left_semi"
    )
    return heads.select(
        "upload_id", F.posexplode("names").alias("pos", "column_name")
    ).select(
        "upload_id",
        (F.col("pos") + F.lit(1)).cast("int").alias("position"),
        "column_name",
        F.when(F.col("pos") == F.lit(0), F.lit("key")).otherwise(F.lit("subject")).alias("role"),
    )


def read_marks_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of every eligible landing file as text: one row per data row and column."""
    uploads, prepared, _ = read_landing(spark, tables_dir)
    rows = sheet_text.numbered_rows(prepared, eligible(uploads).select("upload_id"))
    return sheet_text.long_cells(rows, ["upload_id"]).select(
        "upload_id", "row_no", "position", "column_name", "cell"
    )


INFERRED_TYPES = ("int", "bigint", "double", "boolean", "string")


def read_marks_csv_inferred_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of every eligible landing file with a type inferred per column from its
    values, the way a CSV reader with schema inference types them: the narrowest of
    int, bigint, double and boolean that reads every non-null cell, else string.

    ``value`` is the cell rendered through that type, so ``007`` in an integer
    column becomes ``7`` and a padded number loses its padding."""
    cells = read_marks_csv_job(spark, tables_dir)
    c = F.col("cell")
    fits = {
        "int": c.try_cast("int").isNotNull(),
        "bigint": c.try_cast("bigint").isNotNull(),
        "double": c.try_cast("double").isNotNull(),
        "boolean": F.lower(c).isin("true", "false"),
    }
    column_types = cells.groupBy("upload_id", "position").agg(
        *[
            (F.count_if(c.isNotNull() & ~fits[t]) == F.lit(0)).alias(f"all_{t}")
            for t in fits
        ],
        F.count(c).alias("n_values"),
    )
    inferred = F.when(F.col("n_values") == F.lit(0), F.lit("string"))
    for t in fits:
        inferred = inferred.when(F.col(f"all_{t}"), F.lit(t))
    column_types = column_types.select("upload_id", "position", inferred.otherwise(F.lit("string")).alias("inferred_type"))
    typed = cells.join(column_types, ["upload_id", "position"])
    rendered = F.when(F.col("inferred_type") == F.lit("string"), c)
    for t in fits:
        rendered = rendered.when(F.col("inferred_type") == F.lit(t), c.try_cast(t).cast("string"))
    return typed.select(
        "upload_id", "row_no", "position", "column_name", "inferred_type", "cell",
        rendered.alias("value"),
    )


def _reports_for(prepared: DataFrame, files: DataFrame, pass_mark: float) -> DataFrame:
    """Reports of the given files (keyed by ``upload_id``).

    The report's two aggregates both read the parsed rows; storing them once in the
    checkpoint folder keeps Spark from parsing every file twice."""
    rows = sheet_text.row_cells(sheet_text.numbered_rows(prepared, files))
    cleaned = file_reports.cleaned_rows(rows, pass_mark).select("upload_id", *file_reports.REPORT_INPUTS).checkpoint()
    return file_reports.file_reports(cleaned, ["upload_id"], pass_mark)


def _with_reports(status: DataFrame, prepared: DataFrame, keep: list[str], pass_mark: float) -> DataFrame:
    """``status`` rows with report columns, filled only where the status is ok."""
    ok_files = status.filter(F.col("status") == F.lit("ok")).select("upload_id").distinct()
    reports = _reports_for(prepared, ok_files, pass_mark)
    # Rows without a file match nothing; a second key keeps them from meeting in one task.
    spread = F.when(F.col("upload_id").isNull(), F.xxhash64(*keep)).otherwise(F.lit(0))
    joined = status.withColumn("_spread", spread).join(
        reports.withColumn("_spread", F.lit(0).cast("long")), ["upload_id", "_spread"], "left")
    return joined.select(*keep, "status", *file_reports.REPORT_FIELDS)


def _newest_sheets(uploads: DataFrame, prepared: DataFrame) -> DataFrame:
    """Each folder's newest eligible upload among those stored as lines."""
    landed = eligible(uploads).join(sheet_text.headers(prepared).select("upload_id"), "upload_id", "left_semi")
    return latest.newest_per_group(landed, ["folder"], NEWEST)


def read_latest_marks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of each folder's newest eligible landing file, with the folder."""
    uploads, prepared, _ = read_landing(spark, tables_dir)
    rows = sheet_text.numbered_rows(prepared, _newest_sheets(uploads, prepared).select("upload_id", "folder"))
    return sheet_text.long_cells(rows, ["folder", "upload_id"]).select(
        "folder", "upload_id", "row_no", "position", "column_name", "cell"
    )


def analyze_latest_in_folder_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """For each folder, the status and report of its newest eligible landing file."""
    uploads, prepared, _ = read_landing(spark, tables_dir)
    newest = _newest_sheets(uploads, prepared)
    prepared = prepared.join(newest.select("upload_id"), "upload_id", "left_semi")
    return _with_reports(sheet_text.file_status(newest, prepared), prepared, ["folder", "upload_id"], pass_mark)


def analyze_newest_in_folders(
    spark: SparkSession, root: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """For each folder in ``root``, the name, status and report of its newest sheet.

    Folders without a sheet give no row. Only the newest sheets are read; their paths, one
    for each folder, pass through the driver, where Spark's readers take paths from."""
    newest = folders.newest_marks_files(spark, root).checkpoint()
    paths = [r["path"] for r in newest.select("path").toLocalIterator()]
    files = newest.withColumnRenamed("file", "upload_id").withColumnRenamed("length", "byte_size")
    rows = folders.read_lines(spark, paths).withColumnRenamed("file", "upload_id")
    prepared = sheet_text.prepared_lines(sheet_text.lines_of_files(rows))
    return _with_reports(sheet_text.file_status(files, prepared), prepared, ["folder", "file_name"], pass_mark)


def analyze_on_request_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """For each analyse request, the newest eligible landing file of its folder at
    request time, with its status and report; ``no_files`` when there is none."""
    _, prepared, status = read_landing(spark, tables_dir)
    candidates = eligible(status).select(
        "upload_id", "folder", "file_name", "modified_at", F.struct("upload_id", "status").alias("file"))
    requests = read_requests(spark, tables_dir)
    chosen = latest.latest_as_of(requests, candidates, "folder", "requested_at", NEWEST, "file")
    with_status = chosen.select(
        "request_id", "file.upload_id", F.coalesce("file.status", F.lit("no_files")).alias("status"))
    return _with_reports(with_status, prepared, ["request_id", "upload_id"], pass_mark)


def upload_and_analyze_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """Every landing upload: reject non-CSV names before reading, validate the rest,
    report on valid files, and store each report and each accepted file's cleaned
    rows as JSON. Returns the stored reports."""
    out = out_dir or session.fresh_dir(spark, "upload_and_analyze")
    uploads, prepared, _ = read_landing(spark, tables_dir)
    named_csv = sheet_text.is_csv_name(F.col("file_name"))
    landed = uploads.join(
        prepared.filter("line_no = 1").select("upload_id", F.lit(True).alias("has_lines")), "upload_id", "left"
    ).filter((F.col("byte_size") == 0) | F.col("has_lines"))
    rejected = landed.filter(~named_csv).select("upload_id", F.lit("not_csv").alias("status"))
    accepted = uploads.filter(named_csv)
    prepared = prepared.join(accepted.select("upload_id"), "upload_id", "left_semi")
    checked = rejected.union(sheet_text.file_status(accepted, prepared).select("upload_id", "status"))
    ok_files = checked.filter(F.col("status") == F.lit("ok")).select("upload_id")
    # Both outputs read the cleaned rows: store them once in the checkpoint folder
    # instead of parsing every file twice.
    rows = file_reports.cleaned_rows(
        sheet_text.row_cells(sheet_text.numbered_rows(prepared, ok_files)), pass_mark
    ).select("upload_id", "row_no", *file_reports.REPORT_INPUTS).checkpoint()
    reports = file_reports.file_reports(rows, ["upload_id"], pass_mark)
    result = checked.join(reports, "upload_id", "left").select(
        "upload_id", "status", *file_reports.REPORT_FIELDS
    )
    sinks.write_json_lines(result, f"{out}/reports")
    records = rows.select(
        "upload_id", "row_no", F.col("key").alias("student"),
        file_reports.marks_by_name(F.slice("names", 2, F.size("names")), F.col("marks")).alias("marks"),
    )
    sinks.write_json_lines(records, f"{out}/records")
    return spark.read.schema(result.schema).json(f"{out}/reports")


def current_uploads(uploads: DataFrame) -> DataFrame:
    """The current upload behind each (folder, file_name): greatest modified_at,
    ties to the greatest upload_id. Order and batching of the input do not matter."""
    return latest.newest_per_group(
        uploads.select(*UPLOAD_COLUMNS), ["folder", "file_name"], ["modified_at", "upload_id"]
    ).select("folder", "file_name", "upload_id", "byte_size", "modified_at")


def merge_uploads(spark: SparkSession, stored: str, batch: DataFrame, version: int) -> DataFrame:
    """Merge one batch of uploads into the stored current-uploads table at ``stored``.

    Each batch's per-name winners are stored as one version; reading the table
    takes the winner over all versions, so batches may arrive in any order and a
    replayed batch changes nothing."""
    sinks.write_version(current_uploads(batch), stored, version)
    return current_uploads(spark.read.parquet(stored).drop(sinks.VERSION))


def current_uploads_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the uploads table into a stored current-uploads table and return it."""
    out = out_dir or session.fresh_dir(spark, "current_uploads")
    return merge_uploads(spark, out, read_uploads(spark, tables_dir), 0)


def current_sheet_reports_job(
    spark: SparkSession, tables_dir: str, pass_mark: float = DEFAULT_PASS_MARK
) -> DataFrame:
    """Reports of loaded sheets that are still the current file of their folder and name."""
    current = current_uploads(read_uploads(spark, tables_dir)).select(
        F.col("upload_id").alias("sheet_id"), "folder", "file_name"
    )
    reports = sheets.sheet_reports(spark, tables_dir, pass_mark)
    return reports.join(current, "sheet_id").select(
        "sheet_id", "folder", "file_name", *file_reports.REPORT_FIELDS
    )
