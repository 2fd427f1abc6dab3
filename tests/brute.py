"""Plain-Python expected answers for the landing-folder jobs, for small tables.

Files are rebuilt from their stored lines and parsed with the standard library's
``csv`` module; reports are computed row by row. Nothing here uses Spark.
"""

from __future__ import annotations

import csv
import io
import math
import re

import pyarrow.parquet as pq

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INFINITY = re.compile(r"^[+-]?infinity$", re.IGNORECASE)


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def is_csv_name(name: str) -> bool:
    return "." in name and name.rsplit(".", 1)[1].lower() == "csv"


def mark(cell) -> float:
    if cell is None:
        return 0.0
    t = cell.strip(" \t\n\r\x0b\x0c")
    if DECIMAL.match(t):
        return float(t)
    if INFINITY.match(t):
        return -math.inf if t.startswith("-") else math.inf
    return 0.0


def round2(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return x
    return round(x, 2)


def files(tables_dir: str) -> dict[int, str]:
    """Text of every upload stored as lines: its lines joined by newlines."""
    by_upload: dict[int, list] = {}
    for r in load(tables_dir, "sheet_lines"):
        by_upload.setdefault(r["upload_id"], []).append((r["line_no"], r["line"]))
    return {u: "\n".join(t for _, t in sorted(v)) for u, v in by_upload.items()}


def parse(text: str) -> tuple[list[str], list[list[str]], list[str]]:
    """(header, data rows, raw first line) of one file's text."""
    if text.startswith("\ufeff"):
        text = text[1:]
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    first_line = text.split("\n", 1)[0].rstrip("\r")
    header = next(csv.reader([first_line])) if first_line != "" else [""]
    return header, rows[1:] if rows and first_line != "" else rows, first_line


def landing(tables_dir: str):
    """(uploads by id, file texts, status by id) for the landing set."""
    uploads = {u["upload_id"]: u for u in load(tables_dir, "uploads")}
    texts = files(tables_dir)
    status = {}
    for uid, u in uploads.items():
        if uid not in texts and u["byte_size"] != 0:
            continue
        if u["byte_size"] == 0:
            status[uid] = "empty_file"
            continue
        lines = texts[uid].split("\n")
        data = [ln for ln in lines[1:] if ln.rstrip("\r") != ""]
        header, _, _ = parse(texts[uid])
        if not data:
            status[uid] = "no_rows"
        elif len(header) <= 1:
            status[uid] = "no_subjects"
        else:
            status[uid] = "ok"
    return uploads, texts, status


def cells_of(text: str) -> tuple[list[str], list[list]]:
    """Header and data rows padded or cut to the header's width, empty cells as None."""
    header, rows, _ = parse(text)
    width = len(header)
    out = []
    for r in rows:
        cells = [(r[i] if i < len(r) else None) for i in range(width)]
        out.append([c if c != "" else None for c in cells])
    return header, out


def report(text: str) -> dict:
    header, rows = cells_of(text)
    subjects = header[1:]
    marks = [[mark(c) for c in r[1:]] for r in rows]
    n = len(rows)
    totals = []
    for m in marks:
        t = 0.0
        for x in m:
            t = t + x
        totals.append(t)
    passed = sum(1 for m in marks if all(x >= 35 for x in m))
    best = None
    for r, t in zip(rows, totals):
        k = r[0]
        cand = (-t, k is None, k.encode("utf-8") if k is not None else b"")
        if best is None or cand < best[0]:
            best = (cand, k, t)
    hi, avg, pct = {}, {}, {}
    for j, s in enumerate(subjects):
        col = [m[j] for m in marks]
        hi[s] = max(col)
        avg[s] = round2(sum(col) / n)
        pct[s] = round2(sum(1 for x in col if x >= 35) / n * 100)
    return {
        "total_students": n,
        "subject_wise_highest": hi,
        "subject_wise_average": avg,
        "subject_wise_pass_percentage": pct,
        "topper_name": best[1],
        "topper_total": best[2],
        "class_average": round2(sum(totals) / n),
        "total_passed": passed,
        "total_failed": n - passed,
        "overall_pass_percentage": round2(passed / n * 100),
    }


REPORT_FIELDS = (
    "total_students", "subject_wise_highest", "subject_wise_average",
    "subject_wise_pass_percentage", "topper_name", "topper_total", "class_average",
    "total_passed", "total_failed", "overall_pass_percentage",
)


def report_row(status: str, text: str | None) -> tuple:
    if status != "ok":
        return (None,) * len(REPORT_FIELDS)
    r = report(text)
    return tuple(r[f] for f in REPORT_FIELDS)


def newest_key(u: dict):
    return (u["modified_at"], u["file_name"].encode("utf-8"), u["upload_id"])
