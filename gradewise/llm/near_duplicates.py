"""Groups of near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a text's sketch has the lowest of its own. Besides,
each text is listed under its rarest shingles, by the same hash but with widely shared ones
moved behind the rest: as many as it takes for two similar texts to have one in common, so that
these inverted lists find every similar pair. Lists are not expanded into pairs: each text is
first compared with the head of its lists, which joins groups of copies in one step. Only texts
that this leaves outside the head's group are compared with the rest of the list. What two
sketches say about the union of the two sets rules out candidates that are far from similar,
and exact similarity decides on the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise import session
from gradewise.llm.arrow import map_texts
from gradewise.llm.words import Words, mix, window_hashes, windows_within, words_of
from gradewise.operators.components import connected_components

COUNTER_BITS = 20  # shingles are counted in 2^20 shared counters (4 MB)
COUNTER_SLICES = 16
SKETCH = 64  # lowest shingle hashes that a text's sketch has
ERRORS = 7  # standard errors by which a sketch may understate a similarity (1 in 10^9 does by more)
SIZE_STEP = math.log(1.02)  # texts in lists are told apart by size in steps of 2 %
BROADCAST_IDS = 1_000_000  # ids of candidate texts up to which they are broadcast (16 MB)


def shingles(w: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a block.

    A text with fewer than ``size`` words has one shingle, all its words; one without
    words has none.
    """
    words = w.hashes()
    inside = windows_within(w.first, size)
    hashes = window_hashes(words, size)[inside]
    ends = np.cumsum(np.maximum(w.counts - size + 1, 0)).tolist()
    begin = 0
    for d, end in enumerate(ends):
        if end > begin:
            yield np.unique(hashes[begin:end])
        else:
            own = words[w.first[d]:w.first[d + 1]]
            yield mix(window_hashes(own, len(own)) + np.uint64(len(own))) if len(own) else own
        begin = end


def _set_key(values: np.ndarray) -> int:
    """One number for a set of shingles, the same for equal sets."""
    return int(mix(np.add.reduce(values, keepdims=True) + np.uint64(len(values))).astype(np.int64)[0])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int64)))


def shingle_crowding(df: DataFrame, size: int, id_col: str, text_col: str) -> np.ndarray:
    """For each counter, how far it is above the mean, in quarters of a power of two.

    Shingles share counters by hash. Each task counts for itself, so what is shuffled
    grows with the number of tasks, and the driver gets one table of fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for w in words_of(batch.column(0), lower=True):
                hashes = window_hashes(w.hashes(), size)[windows_within(w.first, size)]
                counts += np.bincount((hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(counts))
        parts = counts.astype("<u4").reshape(COUNTER_SLICES, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(COUNTER_SLICES), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
            names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, key = None, None
        for batch in batches:
            key = batch.column(0)[:1]
            for part in batch.column(1):
                own = np.frombuffer(part.as_py(), "<u4").astype(np.uint64)
                total = own if total is None else total + own
        yield pa.RecordBatch.from_arrays([key, pa.array([total.astype("<u8").tobytes()])], names=["slice", "counts"])

    counted = df.select(F.col(text_col).cast("string")).mapInArrow(count, "slice int, counts binary")
    rows = counted.groupBy("slice").applyInArrow(add, "slice int, counts binary").collect()
    counts = np.concatenate(
        [np.frombuffer(r["counts"], "<u8") for r in sorted(rows, key=lambda r: r["slice"])]
        or [np.zeros(1 << COUNTER_BITS, np.uint64)])
    return np.clip(4 * np.log2(np.maximum(counts, 1) / max(counts.mean(), 1)), 0, 200).astype(np.uint8)


def sketch_documents(df: DataFrame, percent: int, size: int, id_col: str, text_col: str) -> DataFrame:
    """``id_col, n_shingles, set_key, sketch, retained`` of every text.

    ``sketch`` has the :data:`SKETCH` lowest shingle hashes. ``retained`` are the first shingles
    in the order of the lists, enough for texts that are ``percent`` similar to share one.
    """
    crowding = df.sparkSession.sparkContext.broadcast(shingle_crowding(df, size, id_col, text_col))

    def rows(ids: pa.Array, texts: pa.Array) -> Iterator[list]:
        level = crowding.value
        for w in words_of(texts, lower=True):
            sizes, keys, sketches, retained = [], [], [], []
            for own in shingles(w, size):
                n = len(own)
                order = level[own >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64) << np.uint64(55) | own >> np.uint64(9)
                sizes.append(n)
                keys.append(_set_key(own) if n else None)
                sketches.append(own[:SKETCH] >> np.uint64(1))  # signed and unsigned order agree
                retained.append(np.sort(order)[:n + 1 - -(-n * percent // 100)] if n else own)
            yield [ids[w.row0:w.row0 + w.n_docs], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                   _lists(sketches), _lists(retained)]

    return map_texts(
        df, id_col, text_col, "n_shingles long, set_key long, sketch array<long>, retained array<long>", rows)


def _may_be_similar(percent: int, a: str, b: str) -> Column:
    """Whether two members of a list can be similar, if its value is the first they share.
    Each has its size ``n`` and the value's place ``at``; what comes before is not shared."""
    shared = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at"))
    return (100 + percent) * shared >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def union_estimate(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """``shared, size``: of the lowest hashes of the union of two sets, how many both have, and
    how many are known. Sketches are complete up to their highest hash, or altogether if short."""
    known = min([x[-1] for x in (a, b) if len(x) == SKETCH], default=np.iinfo(np.int64).max)
    a, b = a[:np.searchsorted(a, known, "right")], b[:np.searchsorted(b, known, "right")]
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared, len(a) + len(b) - shared


def least_share(percent: int, size: int) -> float:
    """The share that :func:`union_estimate` finds at the least in sets ``percent`` similar."""
    p = percent / 100
    return p - ERRORS * math.sqrt(p * (1 - p) / max(size, 1))


def _similar_pairs(
    candidates: DataFrame, sets: DataFrame, df: DataFrame, percent: int, size: int, id_col: str, text_col: str
) -> DataFrame:
    """The pairs ``a, b`` of set keys that are at least ``percent`` similar."""
    spark = df.sparkSession
    path = session.fresh_dir(spark, "similar_pairs")

    @F.arrow_udf("boolean")
    def may_be_similar(a: pa.Array, b: pa.Array) -> pa.Array:
        estimates = (union_estimate(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(a, b))
        return pa.array([shared >= known * least_share(percent, known) for shared, known in estimates], pa.bool_())

    candidates.write.parquet(f"{path}/candidates")
    candidates = spark.read.parquet(f"{path}/candidates")
    keys = candidates.select(F.col("a").alias("set_key")).union(candidates.select("b")).distinct()
    keys = F.broadcast(keys) if keys.count() <= BROADCAST_IDS else keys
    own = sets.join(keys, "set_key", "left_semi").select("set_key", F.xxhash64("_id").alias("id"), "sketch")
    candidates.join(own.toDF("a", "id_a", "sketch_a"), "a").join(own.toDF("b", "id_b", "sketch_b"), "b").filter(
        may_be_similar("sketch_a", "sketch_b")).select("a", "b", "id_a", "id_b").write.parquet(f"{path}/likely")
    candidates = spark.read.parquet(f"{path}/likely")

    # Ids are told apart by hash here: two that share one only mean that a text more is read.
    ids = candidates.select(F.col("id_a").alias("_needed")).union(candidates.select("id_b")).distinct()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

    needed = df.select(id_col, text_col).join(ids, F.xxhash64(id_col) == F.col("_needed"), "left_semi")
    full = map_texts(needed, id_col, text_col, "set_key long, shingles binary", lambda i, t: (
        [i[w.row0:w.row0 + w.n_docs], *_full_sets(w, size)] for w in words_of(t, lower=True)))
    full.select("set_key", "shingles").dropDuplicates(["set_key"]).write.parquet(f"{path}/sets")
    full = spark.read.parquet(f"{path}/sets")

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return (
        candidates.select("a", "b")
        .join(full.toDF("a", "_a"), "a").join(full.toDF("b", "_b"), "b")
        .filter(similar("_a", "_b")).select("a", "b"))


def _full_sets(w: Words, size: int) -> list[pa.Array]:
    own = list(shingles(w, size))
    return [pa.array([_set_key(s) if len(s) else None for s in own], pa.int64()),
            pa.array([s.tobytes() for s in own], pa.binary())]


def _row_key(id_col: str, text_col: str) -> Column:
    """What stands for a row: its id or, if that is null, its text. Ids come first in order."""
    missing = F.col(id_col).isNull()
    text = F.when(missing, F.xxhash64(F.col(text_col).cast("string")))
    return F.struct(missing.alias("missing"), F.col(id_col).alias("id"), text.alias("text"))


def _groups(df: DataFrame, percent: int, size: int, id_col: str, text_col: str) -> DataFrame:
    """``_row, n_shingles, component, kept``, with :func:`_row_key` for ids."""
    df = df.select(_row_key(id_col, text_col).alias("_row"), F.col(text_col).cast("string").alias("_text"))
    id_col, text_col = df.columns
    spark = df.sparkSession
    path = session.fresh_dir(spark, "near_duplicates")
    sketch_documents(df, percent, size, id_col, text_col).write.parquet(f"{path}/sketches")
    documents = spark.read.parquet(f"{path}/sketches")

    # Equal sets are one from here on; the document with the smallest id stands for them.
    documents.filter("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min(id_col).alias("_id"), *[F.any_value(c).alias(c) for c in ("n_shingles", "sketch", "retained")]).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")

    members = sets.select(
        F.posexplode("retained").alias("at", "value"), F.col("set_key").alias("key"),
        F.col("n_shingles").alias("n")).repartition("value")  # both for the heads and for the join with them
    # The head has the fewest rarer shingles before the value; equal ones are told by key.
    rank = F.shiftleft(F.col("at").cast("long"), 40).bitwiseOR(F.shiftrightunsigned("key", 24))
    lists = members.groupBy("value").agg(
        F.count("*").alias("_members"),
        *[F.min_by(c, rank).alias(f"head_{c}") for c in ("key", "n", "at")]).filter("_members > 1")
    lists = lists.select("value", F.struct(*[F.col(f"head_{c}").alias(c) for c in ("key", "n", "at")]).alias("head"))
    members.join(lists, "value").write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members").select("value", F.struct("key", "n", "at").alias("own"), "head")

    check = lambda pairs: _similar_pairs(pairs, sets, df, percent, size, id_col, text_col)
    pair = [F.least("own.key", "other.key").alias("a"), F.greatest("own.key", "other.key").alias("b")]
    to_head = members.withColumnRenamed("head", "other").filter(
        (F.col("own.key") != F.col("other.key")) & _may_be_similar(percent, "own", "other"))
    check(to_head.select(*pair).distinct()).write.parquet(f"{path}/links/round=1")
    links = spark.read.parquet(f"{path}/links")
    groups = connected_components(links.select("a", "b"))

    # What is not in the group of its list's head meets all others whose size allows it.
    grouped = lambda t, key, name: t.join(groups.toDF("_node", name), F.col(key) == F.col("_node"), "left").withColumn(
        name, F.coalesce(name, key)).drop("_node")
    placed = grouped(grouped(members, "own.key", "group"), "head.key", "head_group").withColumn(
        "outside", F.col("group") != F.col("head_group"))
    step = lambda n: F.floor(F.log(n) / SIZE_STEP)
    n, left = F.col("own.n"), F.col("own.n") - F.col("own.at")
    smallest = F.ceil(n * percent / 100)
    largest = F.least(n * 100 / percent, ((100 + percent) * left - percent * n) / percent)
    probing = placed.filter("outside").filter(largest >= smallest).select(
        "value", "own", "group", F.explode(F.sequence(step(smallest), step(largest))).alias("step"))
    others = placed.select(
        F.col("value").alias("_value"), F.col("own").alias("other"), F.col("group").alias("other_group"),
        F.col("outside").alias("other_outside"), step(n).alias("_step"))
    rest = probing.join(
        others, (F.col("value") == F.col("_value")) & (F.col("step") == F.col("_step"))
        & (F.col("group") != F.col("other_group")) & _may_be_similar(percent, "own", "other")
        & (~F.col("other_outside") | (F.col("own.key") < F.col("other.key"))))
    check(rest.select(*pair).distinct()).write.parquet(f"{path}/links/round=2")

    groups = connected_components(spark.read.parquet(f"{path}/links").select("a", "b"))
    named = sets.select("set_key", "_id").join(groups, F.col("set_key") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    smallest_id = named.groupBy("component").agg(F.min("_id").alias("component_id"))
    named = named.join(smallest_id, "component").select(F.col("set_key").alias("_key"), "component_id")
    return (
        documents.join(named, F.col("set_key") == F.col("_key"), "left")
        .withColumn("component", F.when(F.col("set_key").isNull(), F.col(id_col)).otherwise(F.col("component_id")))
        .select(id_col, "n_shingles", "component", (F.col(id_col) == F.col("component")).alias("kept")))


def near_duplicates(
    df: DataFrame, percent: int = 80, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``id_col, n_shingles, component_id, kept``, a row per input row. Texts are
    lower-cased (A-Z) and split at white space. ``component_id`` is the smallest id that a
    chain of similar texts leads to, and ``kept`` marks the document that has it. Null and
    empty texts are similar to none; rows with equal ids are separate documents that are
    kept together. Rows without an id come after all others and are told apart by their
    texts; a component of only such rows has a null id. Sketches rule out candidates, which may
    miss a pair just at the limit, with a chance of about one in 10^9. ``df`` is read several times, so it
    must be a stored table or give the same rows each time.
    """
    return _groups(df, percent, shingle_words, id_col, text_col).select(
        F.col("_row.id").alias(id_col), "n_shingles", F.col("component.id").alias("component_id"), "kept")


def drop_near_duplicates(
    df: DataFrame, percent: int = 80, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``df`` that :func:`near_duplicates` keeps, those without an id too. Of exact
    copies without an id, which it cannot tell apart, one stays."""
    kept = _groups(df, percent, shingle_words, id_col, text_col).filter("kept").select(F.col("_row").alias("_kept_row"))
    rows = df.join(kept, _row_key(id_col, text_col) == F.col("_kept_row"), "left_semi")
    nameless = F.col(id_col).isNull() & F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return rows.filter(~nameless).unionByName(rows.filter(nameless).dropDuplicates([text_col]))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are at least 85 % similar."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), percent=85)
