"""Readers for the assessment service's stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` in a tables folder.
Readers select only the columns a job needs, so the scan's ``ReadSchema`` is
pruned, and leave filters to Catalyst, which pushes them into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Columns of the loaded marks table.
MARKS_COLUMNS = (
    "sheet_id", "line_no", "student", "algebra", "biology", "chemistry", "history",
    "literature", "loaded_at",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one stored table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_marks(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "marks", columns)


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(
        spark, tables_dir, "uploads",
        ["upload_id", "folder", "file_name", "byte_size", "modified_at"],
    )


def read_sheet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_lines", ["upload_id", "line_no", "line"])


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "analyze_requests", ["request_id", "folder", "requested_at"])
