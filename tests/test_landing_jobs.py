"""Landing-folder jobs against plain-Python expected answers, on small tables."""

from __future__ import annotations

import pytest

import brute
from conftest import tables
from frames import norm, spark_rows
from gradewise.plans import landing


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    d = tables(request.param)
    return d, brute.landing(d)


def same(df, expected) -> None:
    got = sorted(spark_rows(df), key=repr)
    want = sorted((tuple(norm(v) for v in row) for row in expected), key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:2]}"


def test_list_mark_files(spark, case):
    d, (uploads, _, _) = case
    want = [
        (u["upload_id"], u["folder"], u["file_name"], u["byte_size"], u["modified_at"])
        for u in uploads.values()
        if brute.is_csv_name(u["file_name"]) and u["byte_size"] > 0
    ]
    same(landing.list_mark_files_job(spark, d), want)


def test_validate_marks(spark, case):
    d, (uploads, _, status) = case
    want = [(u, s) for u, s in status.items() if brute.is_csv_name(uploads[u]["file_name"])]
    same(landing.validate_marks_job(spark, d), want)


def _eligible(uploads, status):
    return [
        u for u in status
        if brute.is_csv_name(uploads[u]["file_name"]) and uploads[u]["byte_size"] > 0
    ]


def test_sheet_subjects(spark, case):
    d, (uploads, texts, status) = case
    want = []
    for u in _eligible(uploads, status):
        header, _, _ = brute.parse(texts[u])
        for i, name in enumerate(header, start=1):
            want.append((u, i, name, "key" if i == 1 else "subject"))
    same(landing.sheet_subjects_job(spark, d), want)


def test_read_marks_csv(spark, case):
    d, (uploads, texts, status) = case
    want = []
    for u in _eligible(uploads, status):
        header, rows = brute.cells_of(texts[u])
        for r, cells in enumerate(rows, start=1):
            for p, (name, cell) in enumerate(zip(header, cells), start=1):
                want.append((u, r, p, name, cell))
    same(landing.read_marks_csv_job(spark, d), want)


def _newest_by_folder(uploads, status):
    best = {}
    for u in _eligible(uploads, status):
        f = uploads[u]["folder"]
        if f not in best or brute.newest_key(uploads[u]) > brute.newest_key(uploads[best[f]]):
            best[f] = u
    return best


def test_read_latest_marks(spark, case):
    d, (uploads, texts, status) = case
    want = []
    for folder, u in _newest_by_folder(uploads, status).items():
        header, rows = brute.cells_of(texts[u])
        for r, cells in enumerate(rows, start=1):
            for p, (name, cell) in enumerate(zip(header, cells), start=1):
                want.append((folder, u, r, p, name, cell))
    same(landing.read_latest_marks_job(spark, d), want)


def test_analyze_latest_in_folder(spark, case):
    d, (uploads, texts, status) = case
    want = [
        (folder, u, status[u], *brute.report_row(status[u], texts.get(u)))
        for folder, u in _newest_by_folder(uploads, status).items()
    ]
    same(landing.analyze_latest_in_folder_job(spark, d), want)


def test_analyze_on_request(spark, case):
    d, (uploads, texts, status) = case
    eligible = _eligible(uploads, status)
    want = []
    for r in brute.load(d, "analyze_requests"):
        cands = [
            u for u in eligible
            if uploads[u]["folder"] == r["folder"] and uploads[u]["modified_at"] <= r["requested_at"]
        ]
        if not cands:
            want.append((r["request_id"], None, "no_files", *([None] * 10)))
            continue
        u = max(cands, key=lambda x: brute.newest_key(uploads[x]))
        want.append((r["request_id"], u, status[u], *brute.report_row(status[u], texts.get(u))))
    same(landing.analyze_on_request_job(spark, d), want)


def test_upload_and_analyze(spark, case, scratch):
    d, (uploads, texts, status) = case
    want = []
    for u, s in status.items():
        s = s if brute.is_csv_name(uploads[u]["file_name"]) else "not_csv"
        want.append((u, s, *brute.report_row(s, texts.get(u))))
    same(landing.upload_and_analyze_job(spark, d, out_dir=scratch + "/out"), want)


def test_current_uploads(spark, case, scratch):
    d, (uploads, _, _) = case
    best = {}
    for u in uploads.values():
        k = (u["folder"], u["file_name"])
        if k not in best or (u["modified_at"], u["upload_id"]) > (best[k]["modified_at"], best[k]["upload_id"]):
            best[k] = u
    want = [
        (u["folder"], u["file_name"], u["upload_id"], u["byte_size"], u["modified_at"])
        for u in best.values()
    ]
    same(landing.current_uploads_job(spark, d, out_dir=scratch + "/current"), want)


def test_uploads_merge_in_any_order_and_more_than_once(spark, scratch):
    d = tables("sf0.001")
    uploads = landing.read_uploads(spark, d)
    batches = [uploads.filter(f"upload_id % 3 = {i}") for i in (2, 0, 1)]
    for i in (0, 1, 1, 2, 0):
        merged = landing.merge_uploads(spark, scratch, batches[i], i)
    got, want = spark_rows(merged), spark_rows(landing.current_uploads(uploads))
    assert sorted(got, key=repr) == sorted(want, key=repr)
