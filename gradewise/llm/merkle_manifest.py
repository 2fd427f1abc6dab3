"""Hash trees over a table: one digest for all rows, and a proof for each that it is among them.

Rows are grouped, each group has a tree, and the groups' roots have one above them. Trees are
worked out by time-forward processing: nodes are labelled so that children come before their
parents, and a priority queue ordered by label delivers each digest to the parent. Spark's
sorted shuffle is that queue between blocks of nodes; inside a block, which has a fixed size,
it is a heap. A sweep back from the root then hands each node what the proofs of all leaves
below it end with, so that no leaf ever looks up its ancestors.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise import session

FANOUT = 16
BLOCK_LEVELS = 3  # levels of a tree that are worked out at once
BLOCK = FANOUT ** BLOCK_LEVELS
HEX = 64  # characters of a digest

Label = tuple[int, int]  # the last place below a node, and its level


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row, as lowercase hex: each value's length in bytes, ``:`` and the value,
    or ``-`` for a null, so that no two rows are written alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(n: int) -> int:
    """How many levels a block adds above nodes of which the tree has ``n``."""
    levels = 0
    while n > 1 and levels < BLOCK_LEVELS:
        n, levels = -(-n // FANOUT), levels + 1
    return levels


def _parent(label: Label) -> Label:
    end, level = label
    width = FANOUT ** (level + 1)
    return end // width * width + width - 1, level + 1


def _sweep_up(digests: list[str], levels: int) -> tuple[str, list[tuple[Label, list[tuple[Label, str]]]]]:
    """The digest at the top of a block, and its inner nodes with their children, by label."""
    if not levels:
        return digests[0], []
    queue = [(_parent((i, 0)), (i, 0), digest) for i, digest in enumerate(digests)]
    heapq.heapify(queue)
    inner = []
    while True:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[1:])
        digest = _digest("".join(d for _, d in children))
        inner.append((label, children))
        if label[1] == levels:
            return digest, inner
        heapq.heappush(queue, (_parent(label), label, digest))


def _sweep_down(n: int, inner: list, siblings: str, places: bytes) -> tuple[list[str], list[bytes]]:
    """The proof of each of the ``n`` nodes at the bottom of a block, from that of its top."""
    received = {inner[-1][0] if inner else (0, 0): (siblings, places)}
    for label, children in reversed(inner):
        siblings, places = received.pop(label)
        digests = "".join(d for _, d in children)
        for i, (child, _) in enumerate(children):
            received[child] = (
                digests[:i * HEX] + digests[(i + 1) * HEX:] + siblings, bytes([i, len(children) - 1]) + places)
    proofs = [received[i, 0] for i in range(n)]
    return [s for s, _ in proofs], [p for _, p in proofs]


def _block_above(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    n = nodes["n"][0].as_py()
    top, _ = _sweep_up(nodes["digest"].to_pylist(), _levels(n))
    return pa.table({
        "tree": nodes["tree"][:1], "at": [nodes["at"][0].as_py() // BLOCK], "n": [-(-n // BLOCK)], "digest": [top]})


def _proofs_below(nodes: pa.Table, top: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    _, inner = _sweep_up(nodes["digest"].to_pylist(), _levels(nodes["n"][0].as_py()))
    siblings, places = _sweep_down(len(nodes), inner, top["siblings"][0].as_py(), top["places"][0].as_py())
    out = nodes.append_column("siblings", pa.array(siblings, pa.string())).append_column("places", pa.array(places, pa.binary()))
    for name in ("subroot", "root"):
        out = out.append_column(name, pa.array(top[name].to_pylist() * len(nodes), pa.string()))
    return out.drop_columns("block")


def _forest(
    nodes: DataFrame, largest: int, store: Callable[[DataFrame, str], DataFrame]
) -> list[DataFrame]:
    """``nodes`` (``tree, at, n, digest``: a node's place among the ``n`` of its tree) and the
    tables of block tops above them, up to the one that holds only roots."""
    tables = [nodes]
    while largest > 1:
        below = tables[-1].select("tree", F.expr(f"at DIV {BLOCK}").alias("block"), "at", "n", "digest")
        above = below.groupBy("tree", "block").applyInArrow(
            _block_above, "tree long, at long, n long, digest string")
        tables.append(store(above, f"level={len(tables)}"))
        largest = -(-largest // BLOCK)
    return tables


def _proofs(tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first of the tables of :func:`_forest` with each node's proof. ``tops`` has that of
    each root: ``tree, at, siblings, places, subroot, root``."""
    for nodes in reversed(tables[:-1]):
        nodes = nodes.withColumn("block", F.expr(f"at DIV {BLOCK}"))
        schema = T.StructType([
            *nodes.drop("block").schema, *T.StructType.fromDDL("siblings string, places binary, subroot string, root string")])
        tops = nodes.groupBy("tree", "block").cogroup(tops.groupBy("tree", "at")).applyInArrow(
            _proofs_below, schema)
    return tops


def _numbered(df: DataFrame, order: Sequence[str], number: str, path: str) -> DataFrame:
    """``df`` with each row's place in an order, from 0, as ``number``. The rows are stored in
    ranges of the order; only the ranges' sizes are added up in one place."""
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        number, F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright(number, 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_range").agg(F.count("*").alias("_n"), F.min(number).alias("_first")).select(
        "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(F.broadcast(starts), "_range").withColumn(number, F.col(number) + F.col("_shift")).drop("_range", "_shift")


def merkle_manifest(df: DataFrame, digest: Column, id_col: str, group_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every row's place in a hash tree: ``id_col, leaf, subroot, root, siblings, places`` and
    the columns named in ``keep``, a row per input row.

    ``digest`` makes the leaves, :func:`row_digest` for instance. Leaves of a group ascend by
    id, nulls first, and rows with one id by digest. Sixteen neighbours at a time (fewer at the
    end, even one) become a node until one is left, the group's ``subroot``; a single leaf is
    that already. The subroots, ordered by group with null first, become the ``root`` in the
    same way. ``siblings`` are the digests that :func:`folded_root` needs to lead a leaf to the
    root, and ``places`` where it stands among them. An empty table gives no rows.
    """
    spark = df.sparkSession
    path = session.fresh_dir(spark, "merkle_manifest")

    def store(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    leaves = store(df.select(
        F.col(group_col).alias("group"), F.col(id_col).alias("id"), digest.alias("digest"),
        F.struct(F.col(id_col), *keep).alias("row")), "leaves")
    leaves = _numbered(leaves, ["group", "id", "digest"], "place", f"{path}/ordered_leaves")
    groups = leaves.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    groups = store(_numbered(groups, ["first"], "tree", f"{path}/ordered_groups"), "groups")
    n_groups, largest = groups.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    leaves = store(
        leaves.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
        .select("tree", (F.col("place") - F.col("first")).alias("at"), "n", "digest", "row"), "trees/level=0")

    trees = _forest(leaves, largest, lambda t, name: store(t, f"trees/{name}"))
    subroots = trees[-1].select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(n_groups).cast("long").alias("n"), "digest")
    whole = _forest(subroots, n_groups, lambda t, name: store(t, f"whole/{name}"))
    top = whole[-1].select(
        "tree", "at", "digest", F.lit("").alias("siblings"), F.lit(b"").alias("places"),
        F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    of_groups = store(_proofs(whole, top).select(
        F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("digest"), "siblings", "places",
        F.col("digest").alias("subroot"), "root"), "group_proofs")
    if largest <= 1:  # every leaf is its group's root
        proofs = leaves.select("tree", "row").join(of_groups, "tree")
    else:
        proofs = _proofs(trees, of_groups.drop("digest"))
    return proofs.select(
        F.col("row")[id_col].alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "siblings", "places",
        *[F.col("row")[c].alias(c) for c in keep])


@F.arrow_udf(T.StringType())
def folded_root(leaf: pa.Array, siblings: pa.Array, places: pa.Array) -> pa.Array:
    """The root that a leaf's digest leads to with the proof of :func:`merkle_manifest`. It
    differs from the manifest's if the row is not the one that was listed."""
    roots = []
    for digest, others, path in zip(leaf.to_pylist(), siblings.to_pylist(), places.to_pylist()):
        at = 0
        for place, n in zip(path[::2], path[1::2]):
            split, end = at + place * HEX, at + n * HEX
            digest = _digest(others[at:split] + digest + others[split:end])
            at = end
        roots.append(digest)
    return pa.array(roots, pa.string())


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents by source, tried out on changed copies: a fifth of the
    texts, chosen by checksum of the id, is presented in lower case, and those that this
    changes must fail."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(changed, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    documents = documents.withColumn("_presented", row_digest(*fields, text))
    manifest = merkle_manifest(documents, row_digest(*fields, F.col("text")), "doc_id", "source", ["_presented"])
    return manifest.withColumn("folded_root", folded_root("_presented", "siblings", "places")).select(
        "doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
