"""Following rows that name the row they come from back to their origin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise import session


def origins(rows: DataFrame, node: str, source: str) -> DataFrame:
    """``rows`` with the ``origin`` that following ``source`` leads to, and the ``steps`` to it.

    A row whose source is null is its own origin. Sources must be rows of the table and never
    lead back to where they started. Each round doubles the steps taken, so a chain of a
    thousand takes ten; its result is stored below the session's checkpoint directory.
    """
    spark = rows.sparkSession
    path = session.fresh_dir(spark, "origins")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    rows = stored(rows, "rows")
    reached = stored(rows.select(
        node, F.coalesce(source, node).alias("origin"), F.col(source).isNotNull().cast("int").alias("steps")), "round=0")
    done, rounds = 0, 0
    while True:
        rounds += 1
        onward = reached.select(F.col(node).alias("_at"), F.col("origin").alias("_next"), F.col("steps").alias("_more"))
        reached = stored(reached.join(onward, F.col("origin") == F.col("_at")).select(
            node, F.col("_next").alias("origin"), (F.col("steps") + F.col("_more")).alias("steps")), f"round={rounds}")
        total = reached.agg(F.coalesce(F.sum("steps"), F.lit(0))).first()[0]
        if total == done:
            return rows.join(reached, node)
        done = total
