"""A stored table of sheet reports, brought up to date day by day.

For every day with newly loaded rows, each sheet that got some has its state (see
:mod:`gradewise.streaming.sheet_state`) merged with that of the day before and stored as the
day's version, so the table can be read as it stood after any day. Merging is a running
aggregate over a sheet's days: a run that catches up on many days stores all their versions
in one job, the same as running once a day.

Tables only grow. A run first stores its lines and states and then one row that completes
it; readers, and the next run, look at completed runs alone. A run that stops half-way is
therefore done again from the last completed day, and no line counts twice, even when a
repeat of it arrives on a later day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.operators.cleaning import LINE_KEY, MARKS_SUBJECTS, clean_marks
from gradewise.sources import sinks
from gradewise.streaming import sheet_state

SUBJECTS = list(MARKS_SUBJECTS)
MICROS_PER_DAY = 86_400_000_000
SLOTS = 32  # parts of the stored tables, by sheet
NEWEST = ["last_loaded_at", "n_rows"]  # tells the fullest of several versions of one day


def utc_day(ts: str = "loaded_at") -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC whatever the session time zone."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY))


def _day_start(day: int) -> Column:
    """Start of a UTC day as a timestamp literal, so a comparison with it is pushed
    into the Parquet scan."""
    return F.timestamp_micros(F.lit(int(day) * MICROS_PER_DAY))


def last_completed_day(spark: SparkSession, store_dir: str) -> int | None:
    """The last UTC day (days since 1970-01-01) the stored table includes, or None."""
    runs = sinks.read_if_stored(spark, f"{store_dir}/runs")
    return None if runs is None else runs.agg(F.max("day")).first()[0]


def _slot() -> Column:
    return F.pmod(F.xxhash64("sheet_id"), F.lit(SLOTS)).cast("int")


def _completed(spark: SparkSession, store_dir: str, table: str, sheets: DataFrame | None = None) -> DataFrame:
    """Rows that completed runs stored, of the given ``sheets`` or all."""
    runs = spark.read.parquet(f"{store_dir}/runs").select("run")
    rows = spark.read.parquet(f"{store_dir}/{table}")
    if sheets is not None:
        slots = [r[0] for r in sheets.select(_slot()).distinct().collect()]
        rows = rows.filter(F.col("slot").isin(slots)).join(sheets, "sheet_id", "left_semi")
    return rows.join(runs, "run", "left_semi").drop("run", "slot")


def _complete(spark: SparkSession, store_dir: str, run: str, day: int) -> None:
    done = spark.createDataFrame([(run, day)], "run string, day long").coalesce(1)
    done.write.mode("append").parquet(f"{store_dir}/runs")


def update_sheet_reports(
    spark: SparkSession, marks: DataFrame, store_dir: str, through: int | None = None
) -> int | None:
    """Store a version of the reports for each day from the last completed one on that has new
    rows, up to and including day ``through`` (days since 1970-01-01, UTC; default: every
    loaded day). Returns the new last completed day. Runs on one store must not overlap."""
    last = last_completed_day(spark, store_dir)
    pending = marks.select(*LINE_KEY, "student", *SUBJECTS, "loaded_at")
    if last is not None:
        pending = pending.filter(F.col("loaded_at") >= _day_start(last))
    if through is not None:
        pending = pending.filter(F.col("loaded_at") < _day_start(through + 1))
    newest = pending.agg(F.max(utc_day())).first()[0]
    if newest is None:
        return last
    run = uuid.uuid4().hex

    def store(df: DataFrame, table: str) -> None:
        df.withColumns({"run": F.lit(run), "slot": _slot()}).repartition("slot").write.mode("append").partitionBy("slot").parquet(
            f"{store_dir}/{table}")

    # A line belongs to the day of its first delivery.
    lines = pending.groupBy(*LINE_KEY).agg(
        F.min(F.struct("loaded_at", "student", *SUBJECTS)).alias("first")).select(*LINE_KEY, "first.*")
    loads = pending.groupBy("sheet_id", utc_day().alias(sinks.VERSION)).agg(F.max("loaded_at").alias("last_loaded_at"))
    if last is not None:
        touched = pending.select("sheet_id").distinct()
        lines = lines.join(_completed(spark, store_dir, "lines", touched), list(LINE_KEY), "left_anti")
        before = sinks.latest_versions(_completed(spark, store_dir, "states", touched), ["sheet_id"], NEWEST)
        # What the last run has seen of its last day is in the stored state already.
        known = before.select("sheet_id", F.col("last_loaded_at").alias("_known"))
        loads = loads.join(known, "sheet_id", "left").filter(
            F.col("_known").isNull() | (F.col("last_loaded_at") > F.col("_known"))
            | (F.col(sinks.VERSION) > last)).drop("_known")
    store(lines.select(*LINE_KEY), "lines")

    by_day = ["sheet_id", sinks.VERSION]
    added = clean_marks(lines.withColumn(sinks.VERSION, utc_day()), SUBJECTS).groupBy(*by_day).agg(
        *sheet_state.state_aggregates(SUBJECTS, "student"))
    states = loads.join(added, by_day, "left") if last is None else loads.join(added, by_day, "full")
    states = states.withColumn("_is_new", F.lit(True))
    if last is not None:
        states = states.unionByName(before.withColumns({sinks.VERSION: F.lit(last), "_is_new": F.lit(False)}))
    so_far = Window.partitionBy("sheet_id").orderBy(sinks.VERSION).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    store(states.select(
        *by_day, "_is_new", *[part.over(so_far).alias(name) for name, part in sheet_state.merged_parts(SUBJECTS).items()]
    ).filter("_is_new").drop("_is_new"), "states")
    _complete(spark, store_dir, run, newest)
    return newest


def read_sheet_reports(spark: SparkSession, store_dir: str, day: int | None = None) -> DataFrame:
    """The stored reports, one row per sheet with rows loaded so far, or as they stood after
    ``day`` (days since 1970-01-01, UTC)."""
    states = _completed(spark, store_dir, "states")
    if day is not None:
        states = states.filter(F.col(sinks.VERSION) <= day)
    return sheet_state.state_to_report(sinks.latest_versions(states, ["sheet_id"], NEWEST), ["sheet_id"], SUBJECTS)
