"""Approximate statistics with bounded memory per group.

Both sketches are mergeable aggregation buffers, so Spark aggregates each task's
rows locally and shuffles only one sketch per task and group, however large or
skewed a group is.

* Distinct keys: a HyperLogLog sketch (``hll_sketch_agg``). Its list and set modes
  count small groups exactly, and ``lg_k = 14`` keeps the relative standard error
  near 0.8% for large ones. Keys are hashed to 64 bits first, because the sketch
  ignores empty strings, which are keys like any other here.
* Quantiles: ``percentile_approx``, a Greenwald-Khanna summary that returns a value
  of the input whose rank is within ``n / accuracy`` of the requested one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.operators.cleaning import column

DISTINCT_LG_K = 14
QUANTILE_ACCURACY = 10_000
# The percentiles reported for student totals.
TOTAL_PERCENTILES = (10, 25, 50, 75, 90)


def approx_distinct(
    df: DataFrame, group_by: Sequence[str], key: str, lg_k: int = DISTINCT_LG_K
) -> DataFrame:
    """Estimated number of distinct non-null keys per group, compared byte for byte."""
    k = column(key)
    hashed = F.when(k.isNotNull(), F.xxhash64(k))
    return df.groupBy(*[column(g) for g in group_by]).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k)).alias("approx_students")
    )


def approx_medians(
    marks: DataFrame, group_by: Sequence[str], subjects: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimated median (rank ``ceil(n/2)``) of each subject per group, one row each."""
    aggs = [
        F.percentile_approx(column(s), 0.5, accuracy).alias(f"median{i}")
        for i, s in enumerate(subjects, start=1)
    ]
    summary = marks.groupBy(*[column(g) for g in group_by]).agg(*aggs)
    entries = [
        F.struct(F.lit(s).alias("subject"), F.col(f"median{i}").alias("median_mark"))
        for i, s in enumerate(subjects, start=1)
    ]
    return summary.select(*[column(g) for g in group_by], F.inline(F.array(*entries)))


def approx_percentiles(
    df: DataFrame, group_by: Sequence[str], value: str,
    percentiles: Sequence[int] = TOTAL_PERCENTILES, accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimated percentiles of ``value`` per group, one row per percentile.

    One sketch answers every percentile, so the estimates never decrease as the
    percentile rises."""
    fractions = F.array(*[F.lit(p / 100.0) for p in percentiles])
    summary = df.groupBy(*[column(g) for g in group_by]).agg(
        F.percentile_approx(column(value), fractions, accuracy).alias("_q")
    )
    entries = [
        F.struct(F.lit(int(p)).alias("percentile"), F.col("_q")[j].alias("total"))
        for j, p in enumerate(percentiles)
    ]
    return summary.select(*[column(g) for g in group_by], F.inline(F.array(*entries)))
