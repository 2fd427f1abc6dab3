"""gradewise: a PySpark engine for marks sheets.

Given tables with one row per student and one column per subject, it cleans the
marks and computes each subject's highest mark, average and pass rate, each
student's total, the topper, and the class average and pass and fail counts,
as lazy DataFrame jobs built from built-in Spark expressions.
"""
