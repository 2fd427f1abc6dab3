"""Finding and analysing the newest sheet of a folder."""

from __future__ import annotations

import os

import pytest

from gradewise.plans.landing import analyze_newest_in_folders
from gradewise.sources.folders import (
    TASKS_PER_CORE, NoMarksFiles, analyze_newest_file, newest_marks_file, newest_marks_files, read_lines,
)


def put(folder: str, name: str, text: str, modified: int) -> None:
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    os.utime(path, (modified, modified))


def test_newest_sheet_is_analysed(spark, scratch):
    put(scratch, "old.csv", "Name,Art\nAl,90\n", 1_700_000_000)
    put(scratch, "term 2 [final].CSV", "Name,Art\nBo,38\nCy,50\n", 1_700_000_500)
    put(scratch, "notes.txt", "later, but no sheet", 1_700_000_900)
    put(scratch, "empty.csv", "", 1_700_000_900)
    assert newest_marks_file(spark, scratch).endswith("term 2 [final].CSV")
    usual, strict = analyze_newest_file(spark, scratch).first(), analyze_newest_file(spark, scratch, 40).first()
    assert (usual.topper_name, usual.total_passed, strict.total_passed) == ("Cy", 2, 1)


def test_same_time_goes_to_the_greatest_name(spark, scratch):
    for name in ("b.csv", "c.csv", "a.csv"):
        put(scratch, name, "Name,Art\nAl,90\n", 1_700_000_000)
    assert newest_marks_file(spark, scratch).endswith("c.csv")


def test_missing_folder_and_folder_without_sheets(spark, scratch):
    with pytest.raises(NoMarksFiles):
        newest_marks_file(spark, scratch)
    with pytest.raises(FileNotFoundError, match="folder not found"):
        newest_marks_file(spark, f"{scratch}/none")


def test_newest_sheet_of_every_folder(spark, scratch):
    for folder in ("class a", "b%20[1]", "bare"):
        os.makedirs(f"{scratch}/{folder}")
    put(scratch, "class a/1.csv", "Name,Art\nAl,90\n", 1_700_000_000)
    put(scratch, "class a/2.CSV", "Name,Art,Art\nBo,38,20\n", 1_700_000_500)
    put(scratch, "class a/3.csv", "", 1_700_000_900)
    put(scratch, "b%20[1]/7 x.csv", "Name,Art\n", 1_700_000_000)
    put(scratch, "bare/notes.txt", "no sheet", 1_700_000_000)
    got = {r["folder"]: r for r in analyze_newest_in_folders(spark, scratch).collect()}
    assert {f: (r["file_name"], r["status"]) for f, r in got.items()} == {
        "class a": ("2.CSV", "ok"), "b%20[1]": ("7 x.csv", "no_rows")}
    assert got["class a"]["subject_wise_highest"] == {"Art": 20.0}


def test_many_files_are_listed_by_few_tasks(spark, scratch):
    os.makedirs(f"{scratch}/class")
    for i in range(400):
        put(scratch, f"class/{i}.csv", "Name,Art\nAl,90\n", 1_700_000_000 + i)
    sc, cost = spark.sparkContext, spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "134217728")  # as if each file filled a task
    try:
        newest = newest_marks_files(spark, scratch)
        sc.setJobGroup(scratch, "newest sheets")
        assert [r["file_name"] for r in newest.collect()] == ["399.csv"]
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", cost)
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) <= TASKS_PER_CORE * sc.defaultParallelism
