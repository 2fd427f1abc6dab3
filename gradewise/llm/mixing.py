"""Mixing sources to target weights, with a limit on how often a source is repeated.

Each source gets words in proportion to its weight, but at most ``max_epochs`` times its
own; what a full source cannot take goes to the others by weight, until none is above
its limit. The mix then takes every document of a source a whole number of times, and a
seeded selection of them once more, so that the source's words come to its target
within about half a document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise import session
from gradewise.llm.arrow import word_count

BROADCAST_SOURCES = 10_000  # a plan of more sources is joined without broadcasting it
SLICE_BITS = 12  # the seeded order is summed in so many (2^12) slices first


def _order(id_col: str, seed: int) -> Column:
    """A document's place in the seeded order, the same in every run."""
    return F.xxhash64(F.lit(seed), F.col(id_col))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Words each source is to give: ``source, source_size, target``.

    ``sizes`` has a document's ``source`` and ``size``. Sources in code point order, null
    last, weigh ``weights``, repeated as needed, and together get ``share`` times all words.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_n", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.element_at(cycle, (F.col("_n") % len(weights) + 1).cast("int")))
        .withColumn("_most", max_epochs * F.col("source_size"))
    )
    # Fill sources in the order in which they get full. While the first ones are full, each
    # unit of weight of the rest gets `_level`; the true level is the highest of these.
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), "_n")
    full = F.coalesce(F.sum("_most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sources.withColumn("_level", (share * F.sum("source_size").over(everything) - full) / rest)
        .withColumn("target", F.least("_most", F.col("_weight") * F.max("_level").over(everything)))
        .select("source", "source_size", "target"))


def mixing_plan(
    sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float, seed: int, id_col: str
) -> DataFrame:
    """How often the mix takes a source's documents: every one ``epochs`` times, and once
    more those up to ``last`` in the seeded order (none if null). Columns: those of
    :func:`source_targets`, ``epochs`` and ``last``.
    """
    targets = source_targets(sizes, weights, share, max_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("_more", F.col("target") - F.col("epochs") * F.col("source_size"))
    # Where does the running size reach `_more`? Find the slice of the order, then the row.
    placed = sizes.select("source", "size", _order(id_col, seed).alias("_at"))
    placed = placed.withColumn("_slice", F.shiftright("_at", 64 - SLICE_BITS))
    so_far = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        placed.groupBy("source", "_slice").agg(F.sum("size").alias("_words"), F.max("_at").alias("_end"))
        .withColumn("_before", F.coalesce(F.sum("_words").over(so_far), F.lit(0)))
        .withColumnRenamed("source", "_source")
        .join(targets.select("source", "_more"), F.col("_source").eqNullSafe(F.col("source")))
        .filter("_before < _more")
        .drop("source")
    )
    passed = slices.filter("_before + _words <= _more").select("_source", F.col("_end").alias("_last"))
    split = slices.filter("_before + _words > _more").withColumnRenamed("_slice", "_in")
    in_slice = Window.partitionBy("source", "_slice").orderBy("_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = (
        placed.join(split, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_in")))
        .withColumn("_sum", F.col("_before") + F.sum("size").over(in_slice))
        # A row that crosses the line is taken if that ends nearer to it.
        .filter(F.col("_sum") - F.col("_more") <= F.col("_more") - (F.col("_sum") - F.col("size")))
        .select("_source", F.col("_at").alias("_last"))
    )
    last = passed.union(rows).groupBy("_source").agg(F.max("_last").alias("last"))
    return targets.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "epochs", "last")


def _sizes_and_plan(
    df: DataFrame, weights: Sequence[float], share: float, max_epochs: float, seed: int,
    id_col: str, text_col: str, source_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Documents' sizes and the mixing plan, both stored below the checkpoint directory."""
    spark = df.sparkSession
    path = session.fresh_dir(spark, "mixing")
    df.select(
        F.col(id_col), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    ).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")
    mixing_plan(sizes, weights, share, max_epochs, seed, id_col).write.parquet(f"{path}/plan")
    plan = spark.read.parquet(f"{path}/plan").withColumnRenamed("source", "_source")
    return sizes, F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan


def _repeats(id_col: str, seed: int) -> Column:
    once_more = F.coalesce(_order(id_col, seed) <= F.col("last"), F.lit(False))
    return (F.col("epochs") + once_more.cast("long")).cast("int")


def mixed_sizes(
    df: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2,
    seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """What the mix takes of each document, without its text.

    Returns ``id_col, size, source_size, target, taken``, a row per input row: words of
    the document and its source, the source's target, and words taken (``size`` times the
    repeats). A null text has no words; a null source is a source of its own, in the last
    place; rows with equal ids are taken alike. Other columns are ignored.
    """
    sizes, plan = _sizes_and_plan(df, weights, share, max_epochs, seed, id_col, text_col, source_col)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        id_col, "size", "source_size", "target", (F.col("size") * _repeats(id_col, seed)).alias("taken"))


def mix_documents(
    df: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2,
    seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The mix itself: the rows of ``df``, each as many times as it is taken.

    Rules are those of :func:`mixed_sizes`. ``df`` is read twice, so it must be a stored
    table or give the same rows each time.
    """
    _, plan = _sizes_and_plan(df, weights, share, max_epochs, seed, id_col, text_col, source_col)
    rows = df.select(F.struct("*").alias("_row"), F.col(id_col), F.col(source_col).alias("_from"))
    return (
        rows.join(plan, F.col("_from").eqNullSafe(F.col("_source")))
        .withColumn("_repeats", _repeats(id_col, seed))
        .filter("_repeats > 0")
        .select("_row", F.explode(F.sequence(F.lit(1), "_repeats")))
        .select("_row.*"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of half as many words again takes of every document."""
    return mixed_sizes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
