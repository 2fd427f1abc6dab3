"""The newest marks sheet of a folder, or of each of many folders, on any file system that Spark reads."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.operators.latest import newest_per_group
from gradewise.operators.statistics import DEFAULT_PASS_MARK
from gradewise.sources.csv_files import analyze_marks_csv


class NoMarksFiles(FileNotFoundError):
    """The folder has no CSV file that is not empty."""


CSV_NAMES = "*.[cC][sS][vV]"
TASKS_PER_CORE = 4  # when only a listing is looked at


def _listed_sheets(spark: SparkSession, pattern: str) -> DataFrame:
    """The CSV files, not empty, of the folders that match ``pattern``, as listed.

    Spark plans a task for every 32 files or so, as if it had to read them. Only the listing is
    looked at, so a few tasks for each core go through all of them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", CSV_NAMES).load(pattern).filter("length > 0")
    return files.select("path", "length", "modificationTime", F.col("_metadata.file_path").alias("file")).coalesce(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


def newest_marks_file(spark: SparkSession, folder: str) -> str:
    """Path of the CSV file (in any letter case) in ``folder`` that was modified last.

    Empty files do not count, nor do names that begin with ``_`` or ``.``, which Spark takes
    for hidden; of files modified at the same time the greatest name wins. Only the listing
    is read. Raises ``FileNotFoundError`` for a missing folder and :class:`NoMarksFiles` for
    one without a sheet.
    """
    try:
        sheets = _listed_sheets(spark, _literal(folder))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"folder not found: {folder}") from err
    newest = sheets.agg(F.max(F.struct("modificationTime", "path")).alias("f")).first()["f"]
    if newest is None:
        raise NoMarksFiles(f"no marks sheet in {folder}")
    return newest["path"]


def newest_marks_files(spark: SparkSession, root: str) -> DataFrame:
    """The newest sheet of each folder in ``root``, chosen as :func:`newest_marks_file` does:
    ``folder`` and ``file_name``, ``path``, ``file`` (the path as Spark's file metadata spells
    it) and ``length``."""
    names = F.split("path", "/")
    sheets = _listed_sheets(spark, f"{_literal(root)}/*").select(
        F.element_at(names, -2).alias("folder"), F.element_at(names, -1).alias("file_name"),
        "path", "file", "length", "modificationTime")
    return newest_per_group(sheets, ["folder"], ["modificationTime", "file_name"]).drop("modificationTime")


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines of text files as read: ``file``, ``start`` of the block it was read in, ``value``."""
    text = spark.read.option("lineSep", "\n").text([_literal(p) for p in paths])
    return text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")


def _literal(path: str) -> str:
    """The path with characters escaped that would otherwise stand for a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def analyze_newest_file(
    spark: SparkSession, folder: str, pass_mark: float = DEFAULT_PASS_MARK, multi_line: bool = False
) -> DataFrame:
    """The marks report of the folder's newest sheet, one row; errors as in
    :func:`newest_marks_file` and :func:`gradewise.sources.csv_files.validate_marks`.

    With ``multi_line``, cells may hold line breaks, but Spark then cannot open files with
    brackets, braces or stars in their path.
    """
    return analyze_marks_csv(spark, _literal(newest_marks_file(spark, folder)), pass_mark, multi_line)
