"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise import session


def _to_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and itself.

    With ``smaller_only`` a node looks at its smaller neighbours and moves itself too;
    otherwise it moves its larger ones.
    """
    both = links.union(links.select("b", "a").toDF("a", "b"))
    seen = both.filter("b < a") if smaller_only else both
    lowest = seen.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    moved = both.filter("b < a" if smaller_only else "b > a").join(lowest, F.col("a") == F.col("node"))
    out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if smaller_only:
        out = out.union(lowest.select("node", "low"))
    return out.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node, component``, its smallest node.

    ``links`` has two columns of longs; repeated links, loops and either direction are
    fine, rows with a null are ignored. Nodes are moved to ever smaller neighbours, in
    turn from above and below, until each hangs on its component's smallest; that takes a
    number of rounds that grows with the logarithm of the graph's size. Each round is
    stored below the session's checkpoint directory.
    """
    spark = links.sparkSession
    path = session.fresh_dir(spark, "components")
    now = links.toDF("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, rounds = None, 0
    while True:
        _to_smallest(_to_smallest(now, False), True).write.parquet(f"{path}/{rounds}")
        now = spark.read.parquet(f"{path}/{rounds}")
        before, state = state, now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        rounds += 1
