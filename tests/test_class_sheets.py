"""Repeated uploads of class sheets, report cards, school reports and subject trends."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import tables
from frames import TABLES
from gradewise.plans import landing, sheets

MORE_TABLES = (*TABLES, "class_uploads", "class_marks", "upload_sources")


def test_pass_mark_changes_only_what_depends_on_it(spark):
    d = tables("sf0.001")
    usual = {r.sheet_id: r for r in sheets.sheet_reports_job(spark, d).collect()}
    strict = {r.sheet_id: r for r in sheets.reports_with_pass_mark_job(spark, d, pass_mark=40.0).collect()}
    assert usual.keys() == strict.keys()
    for sheet, r in strict.items():
        assert r.pass_mark == 40.0 and r.total_passed <= usual[sheet].total_passed
        assert r.subject_wise_average == usual[sheet].subject_wise_average
        assert r.topper_name == usual[sheet].topper_name
    assert sum(r.total_passed for r in strict.values()) < sum(r.total_passed for r in usual.values())
