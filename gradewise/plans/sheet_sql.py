"""Independent SQL for the marks-table jobs, in DuckDB's dialect.

Each constant states, over the stored tables registered as views under their
own names, what the job of the same name in :mod:`gradewise.plans.sheets`
returns. Tests run both and compare. The SQL is written independently of the
Spark code: it reads every cell with a regular expression and a cast, rounds
with ``printf('%.2f')`` (which, like Python, rounds the exact binary value half
to even) and picks toppers with a window instead of an aggregate.
"""

from __future__ import annotations

SUBJECTS = ("algebra", "biology", "chemistry", "history", "literature")

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = r"(?i)^[+-]?infinity$"
_NAN = r"(?i)^[+-]?nan$"


def _trim(cell: str) -> str:
    return rf"regexp_replace({cell}, '^\s+|\s+$', '', 'g')"


def _number(cell: str, keep_nan: bool) -> str:
    t = _trim(cell)
    nan = f"WHEN regexp_matches({t}, '{_NAN}') THEN 'nan'::DOUBLE " if keep_nan else ""
    return (
        f"(CASE WHEN regexp_matches({t}, '{_DECIMAL}') THEN CAST({t} AS DOUBLE) "
        f"WHEN regexp_matches({t}, '{_INFINITY}') THEN "
        f"(CASE WHEN starts_with({t}, '-') THEN -1 ELSE 1 END) * 'inf'::DOUBLE "
        f"{nan}ELSE NULL END)"
    )


def _clean(cell: str) -> str:
    return f"COALESCE({_number(cell, keep_nan=False)}, 0.0)"


def _round2(x: str) -> str:
    return f"CAST(printf('%.2f', {x}) AS DOUBLE)"


def _pct(part: str, whole: str) -> str:
    return _round2(f"(CAST({part} AS DOUBLE) / {whole}) * 100")


_COLS = ", ".join(SUBJECTS)
_TOTAL = " + ".join(SUBJECTS)
_LINES = f"SELECT DISTINCT sheet_id, line_no, student, {_COLS} FROM marks"
_CLEAN = (
    "SELECT sheet_id, line_no, student, "
    + ", ".join(f"{_clean(s)} AS {s}" for s in SUBJECTS)
    + f" FROM ({_LINES})"
)
_WITH = f"WITH clean AS ({_CLEAN}) "


def _per_subject(select: str, source: str = "clean", group: str = "GROUP BY sheet_id") -> str:
    """UNION ALL of one SELECT per subject; ``{s}`` is the subject, ``{i}`` its position."""
    parts = [
        f"SELECT {select.format(s=s, i=i)} FROM {source} {group}"
        for i, s in enumerate(SUBJECTS, start=1)
    ]
    return " UNION ALL ".join(parts)


BLANK_TO_NULL_SQL = (
    "SELECT sheet_id, line_no, student, "
    + ", ".join(f"CASE WHEN {s} = '' THEN NULL ELSE {s} END AS {s}" for s in SUBJECTS)
    + f" FROM ({_LINES})"
)

COERCE_MARKS_SQL = (
    "SELECT sheet_id, line_no, student, "
    + ", ".join(f"{_number(s, keep_nan=True)} AS {s}" for s in SUBJECTS)
    + f" FROM ({_LINES})"
)

CLEAN_MARKS_SQL = _CLEAN

STUDENT_TOTALS_SQL = f"SELECT *, {_TOTAL} AS overall_marks FROM ({_CLEAN})"

SUBJECT_PASS_FLAGS_SQL = (
    "SELECT sheet_id, line_no, student, "
    + ", ".join(f"{s} >= 35 AS {s}" for s in SUBJECTS)
    + f" FROM ({_CLEAN})"
)

_ALL_PASS = " AND ".join(f"{s} >= 35" for s in SUBJECTS)

PASSED_STUDENTS_SQL = f"SELECT * FROM ({_CLEAN}) WHERE {_ALL_PASS}"

FAILED_STUDENTS_SQL = (
    "SELECT sheet_id, line_no, student, failed_subjects, "
    "CAST(len(failed_subjects) AS INTEGER) AS n_failed, overall_marks FROM ("
    "SELECT sheet_id, line_no, student, list_filter(["
    + ", ".join(f"CASE WHEN {s} < 35 THEN '{s}' END" for s in SUBJECTS)
    + f"], lambda x: x IS NOT NULL) AS failed_subjects, {_TOTAL} AS overall_marks "
    f"FROM ({_CLEAN}) WHERE NOT ({_ALL_PASS}))"
)

MARKS_LONG_SQL = _WITH + _per_subject(
    "sheet_id, line_no, student, {i} AS position, '{s}' AS subject, {s} AS mark", group=""
)

SUBJECT_FAILURES_SQL = _WITH + " UNION ALL ".join(
    f"SELECT sheet_id, '{s}' AS subject, line_no, student, {s} AS mark FROM clean WHERE {s} < 35"
    for s in SUBJECTS
)

SUBJECT_TOPPERS_SQL = _WITH + " UNION ALL ".join(
    f"SELECT sheet_id, '{s}' AS subject, line_no, student, {s} AS mark FROM ("
    f"SELECT *, max({s}) OVER (PARTITION BY sheet_id) AS top FROM clean) WHERE {s} = top"
    for s in SUBJECTS
)

TOP_STUDENTS_SQL = (
    f"{_WITH}SELECT sheet_id, rank, line_no, student, overall_marks FROM ("
    f"SELECT sheet_id, line_no, student, {_TOTAL} AS overall_marks, "
    f"CAST(row_number() OVER (PARTITION BY sheet_id ORDER BY {_TOTAL} DESC, "
    "student ASC NULLS LAST, line_no ASC) AS INTEGER) AS rank FROM clean) WHERE rank <= 10"
)

EXPORT_CLEANED_RECORDS_SQL = _CLEAN

DEDUPLICATE_MARKS_SQL = "SELECT DISTINCT * FROM marks"

_KIND = (
    "(CASE WHEN {c} IS NULL OR " + _trim("{c}") + " = '' THEN 'missing' "
    "WHEN regexp_matches(" + _trim("{c}") + f", '{_NAN}') THEN 'nan' "
    "WHEN regexp_matches(" + _trim("{c}") + f", '{_DECIMAL}') OR regexp_matches("
    + _trim("{c}") + f", '{_INFINITY}') THEN 'number' ELSE 'text' END)"
)

BAD_CELLS_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT sheet_id, line_no, '{s}' AS subject, {s} AS cell FROM ({_LINES}) "
    f"WHERE {_KIND.format(c=s)} IN ('nan', 'text')"
    for s in SUBJECTS
)

CELL_QUALITY_BY_SUBJECT_SQL = " UNION ALL ".join(
    f"SELECT sheet_id, '{s}' AS subject, "
    f"count(*) FILTER (WHERE {_KIND.format(c=s)} = 'number') AS n_number, "
    f"count(*) FILTER (WHERE {_KIND.format(c=s)} = 'missing') AS n_missing, "
    f"count(*) FILTER (WHERE {_KIND.format(c=s)} = 'nan') AS n_nan, "
    f"count(*) FILTER (WHERE {_KIND.format(c=s)} = 'text') AS n_text, "
    f"count(*) FILTER (WHERE {_KIND.format(c=s)} = 'number' AND "
    f"({_number(s, False)} < 0 OR {_number(s, False)} > 100)) AS n_out_of_range "
    f"FROM ({_LINES}) GROUP BY sheet_id"
    for s in SUBJECTS
)

DUPLICATE_STUDENT_NAMES_SQL = (
    "SELECT sheet_id, student, count(*) AS n_lines FROM "
    "(SELECT DISTINCT sheet_id, line_no, student FROM marks) "
    "WHERE student IS NOT NULL AND student <> '' GROUP BY sheet_id, student HAVING count(*) >= 2"
)

TOTAL_STUDENTS_SQL = (
    "SELECT sheet_id, count(*) AS total_students FROM "
    "(SELECT DISTINCT sheet_id, line_no FROM marks) GROUP BY sheet_id"
)

SUBJECT_HIGHEST_SQL = _WITH + _per_subject("sheet_id, '{s}' AS subject, max({s}) AS highest")
SUBJECT_AVERAGE_SQL = _WITH + _per_subject(
    "sheet_id, '{s}' AS subject, " + _round2("avg({s})") + " AS average"
)
SUBJECT_PASS_COUNT_SQL = _WITH + _per_subject(
    "sheet_id, '{s}' AS subject, count(*) FILTER (WHERE {s} >= 35) AS pass_count"
)
SUBJECT_PASS_PERCENTAGE_SQL = _WITH + _per_subject(
    "sheet_id, '{s}' AS subject, "
    + _pct("count(*) FILTER (WHERE {s} >= 35)", "count(*)")
    + " AS pass_percentage"
)

_SUBJECT_SUMMARY = (
    "{i} AS position, '{s}' AS subject, max({s}) AS highest, "
    + _round2("avg({s})")
    + " AS average, count(*) FILTER (WHERE {s} >= 35) AS pass_count, "
    + _pct("count(*) FILTER (WHERE {s} >= 35)", "count(*)")
    + " AS pass_percentage"
)
SUBJECT_SUMMARY_SQL = _WITH + _per_subject("sheet_id, " + _SUBJECT_SUMMARY)
WHOLE_TABLE_SUBJECT_SUMMARY_SQL = _WITH + _per_subject(_SUBJECT_SUMMARY, group="")

CLASS_AVERAGE_SQL = (
    f"{_WITH}SELECT sheet_id, {_round2(f'avg({_TOTAL})')} AS class_average "
    "FROM clean GROUP BY sheet_id"
)
TOTAL_PASSED_SQL = (
    f"{_WITH}SELECT sheet_id, count(*) FILTER (WHERE {_ALL_PASS}) AS total_passed "
    "FROM clean GROUP BY sheet_id"
)
TOTAL_FAILED_SQL = (
    f"{_WITH}SELECT sheet_id, count(*) FILTER (WHERE NOT ({_ALL_PASS})) AS total_failed "
    "FROM clean GROUP BY sheet_id"
)
OVERALL_PASS_PERCENTAGE_SQL = (
    f"{_WITH}SELECT sheet_id, "
    + _pct(f"count(*) FILTER (WHERE {_ALL_PASS})", "count(*)")
    + " AS overall_pass_percentage FROM clean GROUP BY sheet_id"
)

_RANKED = (
    f"SELECT *, {_TOTAL} AS total, row_number() OVER (PARTITION BY sheet_id "
    f"ORDER BY {_TOTAL} DESC, student ASC NULLS LAST) AS r FROM clean"
)
TOPPER_SQL = f"{_WITH}SELECT sheet_id, student AS name, total AS total_marks FROM ({_RANKED}) WHERE r = 1"

_CLASS = (
    "count(*) AS total_students, "
    + _round2(f"avg({_TOTAL})")
    + " AS class_average, "
    f"count(*) FILTER (WHERE {_ALL_PASS}) AS total_passed, "
    f"count(*) FILTER (WHERE NOT ({_ALL_PASS})) AS total_failed, "
    + _pct(f"count(*) FILTER (WHERE {_ALL_PASS})", "count(*)")
    + " AS overall_pass_percentage"
)
_MAPS = (
    "MAP {"
    + ", ".join(f"'{s}': max({s})" for s in SUBJECTS)
    + "} AS subject_wise_highest, MAP {"
    + ", ".join(f"'{s}': " + _round2(f"avg({s})") for s in SUBJECTS)
    + "} AS subject_wise_average, MAP {"
    + ", ".join(f"'{s}': " + _pct(f"count(*) FILTER (WHERE {s} >= 35)", "count(*)") for s in SUBJECTS)
    + "} AS subject_wise_pass_percentage"
)

CLASS_SUMMARY_SQL = (
    f"{_WITH}, stats AS (SELECT sheet_id, {_CLASS} FROM clean GROUP BY sheet_id), "
    f"tops AS (SELECT sheet_id, student AS topper_name, total AS topper_total FROM ({_RANKED}) WHERE r = 1) "
    "SELECT s.sheet_id, total_students, topper_name, topper_total, class_average, total_passed, "
    "total_failed, overall_pass_percentage FROM stats s JOIN tops t ON s.sheet_id = t.sheet_id"
)

SHEET_REPORTS_SQL = (
    f"{_WITH}, stats AS (SELECT sheet_id, {_CLASS}, {_MAPS} FROM clean GROUP BY sheet_id), "
    f"tops AS (SELECT sheet_id, student AS topper_name, total AS topper_total FROM ({_RANKED}) WHERE r = 1) "
    "SELECT s.sheet_id, total_students, subject_wise_highest, subject_wise_average, "
    "subject_wise_pass_percentage, topper_name, topper_total, class_average, total_passed, "
    "total_failed, overall_pass_percentage FROM stats s JOIN tops t ON s.sheet_id = t.sheet_id"
)

_WHOLE_RANKED = (
    f"SELECT *, {_TOTAL} AS total, row_number() OVER ("
    f"ORDER BY {_TOTAL} DESC, student ASC NULLS LAST) AS r FROM clean"
)

WHOLE_TABLE_CLASS_SUMMARY_SQL = (
    f"{_WITH}, stats AS (SELECT {_CLASS} FROM clean), "
    f"tops AS (SELECT student AS topper_name, total AS topper_total FROM ({_WHOLE_RANKED}) WHERE r = 1) "
    "SELECT total_students, topper_name, topper_total, class_average, total_passed, total_failed, "
    "overall_pass_percentage FROM stats, tops"
)

MARKS_REPORT_SQL = (
    f"{_WITH}, stats AS (SELECT {_CLASS}, {_MAPS} FROM clean), "
    f"tops AS (SELECT student AS name, total AS total_marks FROM ({_WHOLE_RANKED}) WHERE r = 1) "
    "SELECT total_students, subject_wise_highest, subject_wise_average, "
    "subject_wise_pass_percentage, {'name': name, 'total_marks': total_marks} AS topper_student, "
    "class_average, total_passed, total_failed, overall_pass_percentage FROM stats, tops"
)

FAILED_SUBJECT_HISTOGRAM_SQL = (
    f"{_WITH}, per_row AS (SELECT sheet_id, "
    + " + ".join(f"CAST({s} < 35 AS INTEGER)" for s in SUBJECTS)
    + " AS n_failed FROM clean), sheets AS (SELECT DISTINCT sheet_id FROM clean) "
    "SELECT s.sheet_id, CAST(k.n AS INTEGER) AS n_failed, "
    "count(p.sheet_id) AS students FROM sheets s CROSS JOIN range(0, 6) k(n) "
    "LEFT JOIN per_row p ON p.sheet_id = s.sheet_id AND p.n_failed = k.n "
    "GROUP BY s.sheet_id, k.n"
)

PASS_MARK_SWEEP_SQL = (
    f"{_WITH}, per_row AS (SELECT sheet_id, least({_COLS}) AS lowest FROM clean) "
    "SELECT sheet_id, CAST(p.m AS INTEGER) AS pass_mark, "
    "count(*) FILTER (WHERE lowest >= p.m) AS total_passed, "
    + _pct("count(*) FILTER (WHERE lowest >= p.m)", "count(*)")
    + " AS pass_percentage FROM per_row CROSS JOIN range(0, 101, 5) p(m) GROUP BY sheet_id, p.m"
)

# Class sheets that are uploaded again, and report cards -----------------------

_CLASS = (
    "WITH lines AS (SELECT upload_id, line_no, student, " + ", ".join(f"{_clean(s)} AS {s}" for s in SUBJECTS)
    + f" FROM (SELECT DISTINCT upload_id, line_no, student, {_COLS} FROM class_marks)), "
    "pairs AS (SELECT * FROM (SELECT *, lag(upload_id) OVER (PARTITION BY folder, file_name ORDER BY modified_at, upload_id) "
    "AS previous_upload_id FROM class_uploads WHERE upload_id IN (SELECT upload_id FROM class_marks)) "
    "WHERE previous_upload_id IS NOT NULL), "
    "marks_of AS (SELECT *, rank() OVER (PARTITION BY upload_id, subject ORDER BY mark DESC) AS r, "
    "count(*) OVER (PARTITION BY upload_id, subject, student) AS n FROM ("
    + _per_subject("upload_id, student, '{s}' AS subject, {s} AS mark", "lines", "")
    + ")), named AS (SELECT * FROM marks_of WHERE student <> '') "
)

SUBJECT_RANK_CHANGES_SQL = _CLASS + """
SELECT folder, file_name, p.upload_id, previous_upload_id, a.student, a.subject,
       b.r AS previous_rank, a.r AS rank, b.r - a.r AS rank_change
FROM pairs p JOIN named a ON a.upload_id = p.upload_id AND a.n = 1
JOIN named b ON b.upload_id = previous_upload_id AND b.student = a.student AND b.subject = a.subject AND b.n = 1
"""

SHEET_CHANGE_LOG_SQL = _CLASS + """
SELECT p.upload_id, previous_upload_id, a.student, a.subject,
       CASE WHEN b.n IS NULL THEN 'added' ELSE 'altered' END AS change, b.mark AS old_mark, a.mark AS new_mark
FROM pairs p JOIN named a ON a.upload_id = p.upload_id AND a.n = 1
LEFT JOIN named b ON b.upload_id = previous_upload_id AND b.student = a.student AND b.subject = a.subject
WHERE b.n IS NULL OR (b.n = 1 AND a.mark <> b.mark)
UNION ALL
SELECT p.upload_id, previous_upload_id, b.student, b.subject, 'removed', b.mark, NULL
FROM pairs p JOIN named b ON b.upload_id = previous_upload_id AND b.n = 1
ANTI JOIN named a ON a.upload_id = p.upload_id AND a.student = b.student AND a.subject = b.subject
"""

_CARD_SUBJECTS = ", ".join(
    f"{{'subject': '{s}', 'mark': {s}, 'passed': {s} >= 35, 'highest': max({s}) OVER sheet, "
    f"'average': {_round2(f'avg({s}) OVER sheet')}}}" for s in SUBJECTS)
REPORT_CARDS_SQL = _WITH + f"""
SELECT sheet_id, line_no, student, {_TOTAL} AS overall_marks,
       rank() OVER (PARTITION BY sheet_id ORDER BY {_TOTAL} DESC) AS rank, count(*) OVER sheet AS total_students,
       {" AND ".join(f"{s} >= 35" for s in SUBJECTS)} AS passed, [{_CARD_SUBJECTS}] AS subjects
FROM clean WINDOW sheet AS (PARTITION BY sheet_id)
"""
