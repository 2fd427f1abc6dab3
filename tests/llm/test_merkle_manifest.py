"""The dataset manifest against hash trees built by hand, level by level."""

from __future__ import annotations

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

from conftest import tables
from gradewise.llm import merkle_manifest as mm
from texts import frame
from pyspark.sql import functions as F


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """The root, and each leaf's steps: the others of its run and its place in it."""
    steps, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for own in below[i]:
                    steps[own].append(([nodes[j] for j in run if j != i], i - run[0]))
        below = [[own for i in run for own in below[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], steps


def manifest(rows: list[dict]) -> list[tuple]:
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    groups: dict = {}
    for r in rows:
        groups.setdefault(r["source"], []).append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        groups[s].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(*[r[f] for f in fields])))
        trees[s] = tree([leaf(*[r[f] for f in fields]) for r in groups[s]])
    root, above = tree([trees[s][0] for s in order])
    out = []
    for s, top in zip(order, above):
        for r, own in zip(groups[s], trees[s][1]):
            shown = dict(r)
            if r["doc_id"] is not None and r["text"] and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0:
                shown["text"] = "".join(c.lower() if "A" <= c <= "Z" else c for c in r["text"])
            folded = leaf(*[shown[f] for f in fields])
            for others, at in own + top:
                folded = digest(*others[:at], folded, *others[at:])
            proof = digest(*[d for others, _ in own + top for d in others])
            out.append((r["doc_id"], leaf(*[r[f] for f in fields]), trees[s][0], root, proof, folded, folded == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, scale):
    rows = pq.read_table(f"{tables(scale)}/documents.parquet").to_pylist()
    got = mm.verified_documents(spark, tables(scale))
    assert sorted(map(tuple, got.collect()), key=repr) == manifest(rows)


def test_tall_trees_missing_ids_and_repeats(spark, scratch):
    sizes = {None: 1, "": 17, "a": 4097, "b": 300, "c": 16}
    rows = [dict(doc_id=10 * i if i % 50 else None, text=f"Text {i % 7}", lang=None, source=s, n_chars=i % 3)
            for s, n in sizes.items() for i in range(n)]
    rows += [dict(doc_id=5, text="One", lang="en", source=f"s{i}", n_chars=3) for i in range(40)]
    rows += rows[100:110]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(5).write.parquet(
        f"{scratch}/documents.parquet")
    got = sorted(map(tuple, mm.verified_documents(spark, scratch).collect()), key=repr)
    assert got == manifest(rows)


def test_kept_columns_single_leaves_and_empty_tables(spark):
    df = frame(spark).withColumn("digest", F.lit("own")).withColumn("tree", F.col("n"))
    by_row = mm.merkle_manifest(df, mm.row_digest(F.col("text")), "doc_id", "n", ["digest", "tree", "_text"])
    rows = by_row.withColumn("folded", mm.folded_root("leaf", "siblings", "places")).collect()
    assert len(rows) == df.count() and all(r.leaf == r.subroot and r.folded == r.root for r in rows)
    assert {(r.digest, r._text) for r in rows} == {("own", "other")} and all(r.tree == r.doc_id - 10 for r in rows)
    assert mm.merkle_manifest(df.limit(0), mm.row_digest(F.col("text")), "doc_id", "source").count() == 0
