"""Groups of sets that share much of what they hold, such as sheets with the same results.

Two similar sets have one of their rarest items in common, so only those are looked up: each
set is compared with one head of every item's list, which joins groups of copies at once, and
only sets that this leaves outside the head's group are compared with the rest of the list.
Exact counts of shared items decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise import session
from gradewise.operators.components import connected_components

HASH_SLOTS = 256  # items that are about equally rare are ordered by this many slots


def _rare_items(items: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``item, set, n``: each set's rarest items, enough for similar sets to share one.

    The common order is by slots of rareness and hash. Whole slots are taken, so that no set
    has to be sorted, however large."""
    counts = items.groupBy("item").agg(F.count("*").alias("n_sets"))
    slot = F.floor(F.log2("n_sets")) * HASH_SLOTS + F.pmod(F.xxhash64("item"), F.lit(HASH_SLOTS))
    placed = items.join(counts, "item").withColumn("slot", slot)
    before = Window.partitionBy("set").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    needed = F.col("n") + 1 - F.ceil(F.col("n") * percent / 100)
    taken = (
        placed.groupBy("set", "slot").agg(F.count("*").alias("n_items"))
        .withColumn("n_before", F.coalesce(F.sum("n_items").over(before), F.lit(0)))
        .join(sizes, "set").filter(F.col("n_before") < needed).select("set", "slot", "n"))
    return placed.filter("n_sets > 1").join(taken, ["set", "slot"]).select("item", "set", "n")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _distinct_sets(items: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """``set, first, n``, the smallest equal set and the size of each, and the items of those firsts."""
    items = _stored(items.select("set", "item").distinct(), f"{path}/items")
    content = [F.count("*").alias("n"), F.bit_xor("item").alias("x"), F.bit_xor(F.xxhash64("item")).alias("y")]
    contents = items.groupBy("set").agg(*content)
    first = contents.groupBy("n", "x", "y").agg(F.min("set").alias("first"))
    equal = _stored(contents.join(first, ["n", "x", "y"]).select("set", "first", "n"), f"{path}/equal")
    return equal, items.join(equal.filter("set = first").select("set"), "set", "left_semi")


def _similar(pairs: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b, n_a, n_b`` that are similar, with what they have in common."""
    return (
        pairs.distinct().join(items.toDF("a", "item"), "a").join(items.toDF("b", "item"), ["b", "item"])
        .groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("shared"))
        .filter(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))))


def similar_set_pairs(items: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """All pairs of different sets that share at least ``percent`` of the items of both.

    Returns ``set, first, n``, which names the smallest equal set for each and its size, and the
    pairs of such firsts: ``a, b, n_a, n_b, shared`` with ``a < b``. Equal sets are never paired,
    however many there are; different ones are compared if they share one of their rarest items.
    """
    path = session.fresh_dir(items.sparkSession, "similar_set_pairs")
    equal, items = _distinct_sets(items, path)
    rare = _stored(_rare_items(items, equal.filter("set = first").select("set", "n"), percent), f"{path}/rare")
    pairs = rare.toDF("item", "a", "n_a").join(rare.toDF("item", "b", "n_b"), "item").filter(
        (F.col("a") < F.col("b")) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
    return equal, _stored(_similar(pairs.select("a", "b", "n_a", "n_b"), items, percent), f"{path}/pairs")


def similar_set_groups(items: DataFrame, percent: int) -> DataFrame:
    """``set, group``: sets linked by a chain of pairs that share at least ``percent`` of all
    items of the two together; the group is named by its smallest set.

    ``items`` has a long ``set`` and a long ``item``, neither null; repeats count once. An
    empty table gives none."""
    path = session.fresh_dir(items.sparkSession, "similar_sets")
    stored = lambda df, name: _stored(df, f"{path}/{name}")
    # Equal sets are one from here on; the smallest stands for them.
    equal, items = _distinct_sets(items, path)
    sizes = equal.filter("set = first").select("set", "n")
    similar = lambda pairs: _similar(pairs, items, percent).select("a", "b")

    fits = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    rare = _rare_items(items, sizes, percent)
    heads = rare.groupBy("item").agg(F.min(F.struct("set", "n")).alias("head"))
    members = stored(rare.join(heads, "item"), "members")
    to_head = members.filter("set <> head.set").select(
        F.col("set").alias("a"), F.col("head.set").alias("b"), F.col("n").alias("n_a"), F.col("head.n").alias("n_b"))
    links = stored(similar(to_head.filter(fits)), "head_links")

    groups = connected_components(links).toDF("node", "group")
    heads_groups = groups.toDF("head_node", "head_group")
    placed = (
        members.join(groups, F.col("set") == F.col("node"), "left")
        .join(heads_groups, F.col("head.set") == F.col("head_node"), "left")
        .select("item", "set", "n", F.coalesce("group", "set").alias("group"),
                F.coalesce("head_group", "head.set").alias("head_group"))
        .withColumn("outside", F.col("group") != F.col("head_group")))
    other = placed.select("item", F.col("set").alias("b"), F.col("n").alias("n_b"),
                          F.col("group").alias("group_b"), F.col("outside").alias("outside_b"))
    rest = (
        placed.filter("outside").withColumnsRenamed({"set": "a", "n": "n_a"}).join(other, "item")
        .filter("group <> group_b AND (NOT outside_b OR a < b)").filter(fits).select("a", "b", "n_a", "n_b"))
    links = links.union(stored(similar(rest), "other_links"))

    groups = connected_components(links).toDF("first", "group")
    return equal.join(groups, "first", "left").select("set", F.coalesce("group", "first").alias("group"))
