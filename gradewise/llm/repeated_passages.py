"""Removing passages that documents repeat word for word.

A passage of ``window`` words that also starts in a document with a smaller id goes; the
first document keeps it. Anchors find where to look: every document is cut into blocks of
half a window that do not overlap, and all documents probe these blocks with the hash of
every run of as many words. Any repeated window holds a whole block of the other document,
so what no probe hits cannot repeat. Around hits, the hashes of whole windows are compared,
and neighbouring repeated windows join to maximal passages.

Documents are dealt into chunks of a few megabytes. Chunks exchange packed arrays of
distinct hashes, so a passage that a third of all documents share is sent once for each
chunk, not for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.llm.arrow import release_memory
from gradewise.llm.words import Words, ranges, window_hashes, words_of

CHUNK_BYTES = 8 << 20  # text of a chunk, on average
_NO_ID = np.iinfo(np.int64).max  # rows without an id come after all others
_SENT = "_bucket long, _chunk long, hashes binary, marks binary"


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) % np.uint64(buckets)


def _send(chunk: int, buckets: int, hashes: np.ndarray, sent: np.ndarray, marks: np.ndarray) -> pa.Table:
    """One row for each bucket that has any of ``hashes``, with ``sent`` and ``marks`` packed."""
    bucket = _bucket(hashes, buckets)
    order = np.argsort(bucket, kind="stable")
    found, begin = np.unique(bucket[order], return_index=True)
    pack = lambda x: pa.array([p.tobytes() for p in np.split(x[order], begin[1:])] if len(found) else [], pa.binary())
    return pa.table({
        "_bucket": pa.array(found.astype(np.int64)), "_chunk": pa.array([chunk] * len(found), pa.int64()),
        "hashes": pack(sent), "marks": pack(marks)})


def _unpack(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype) for x in column]


def _joined(parts: list[np.ndarray], dtype: type) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts ``values``, and where in it each group of equal ones begins."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(values) else order


def _answer(
    table: pa.Table, sent: list[np.ndarray], chosen: np.ndarray, marks: np.ndarray
) -> pa.Table:
    """To each row of ``table``, those of its hashes that are ``chosen``, with new marks."""
    ends = np.cumsum([len(x) for x in sent])[:-1]
    keep = np.split(chosen, ends)
    own = [x[k].tobytes() for x, k in zip(sent, keep)]
    new = [x[k].tobytes() for x, k in zip(np.split(marks, ends), keep)]
    return pa.table({
        "_bucket": table["_bucket"], "_chunk": table["_chunk"],
        "hashes": pa.array(own, pa.binary()), "marks": pa.array(new, pa.binary())})


def _look_up(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash is among the sorted ``known`` ones, and where."""
    if not len(known):
        return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return known[at] == hashes, at


def _windows(w: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's first word and its text."""
    counts = np.maximum(w.counts - window + 1, 0)
    return ranges(w.first[:-1], counts), np.repeat(np.arange(w.n_docs), counts)


def _without(w: Words, removed: np.ndarray) -> pa.Array:
    """The texts without the ``removed`` words and the white space after them."""
    until = np.concatenate([w.starts[1:], w.text_ends[-1:]])
    last = w.first[1:][w.counts > 0] - 1
    until[last] = w.text_ends[w.counts > 0]
    edge = np.zeros(len(w.data) + 1, np.int8)
    edge[w.starts[removed]] += 1
    edge[until[removed]] -= 1
    kept = np.cumsum(edge[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], w.text_ends])]
    return pa.LargeStringArray.from_buffers(
        w.n_docs, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(w.data[kept].tobytes())).cast(pa.string())


@dataclass(frozen=True)
class PassageFinder:
    """The steps that run in tasks, on one chunk of documents or one bucket of hashes."""

    window: int
    buckets: int
    id_col: str
    text_col: str

    @property
    def block(self) -> int:
        """Words of a block: any window holds a whole one, wherever it starts."""
        return (self.window + 1) // 2

    def _blocks_of(self, docs: pa.Table) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
        """Words, their hashes and the texts' ids, a few megabytes at a time."""
        release_memory()
        ids = pc.fill_null(docs[self.id_col].cast(pa.int64()), _NO_ID).to_numpy()
        for w in words_of(docs[self.text_col].combine_chunks()):
            yield w, w.hashes(), ids[w.row0:w.row0 + w.n_docs]

    def _run_keys(self, words: np.ndarray) -> np.ndarray:
        """Runs of a block's length, by bucket and the 32 bits that are sent."""
        runs = window_hashes(words, self.block)
        return _bucket(runs, self.buckets) << np.uint64(32) | runs & np.uint64(0xFFFFFFFF)

    def send_runs(self, docs: pa.Table) -> pa.Table:
        """Each different run of a chunk's documents, marked 1 if it is a block of one and
        2 if several documents have it."""
        runs, of, is_block = [], [], []
        for w, words, _ in self._blocks_of(docs):
            counts = np.where(w.counts >= self.window, w.counts - self.block + 1, 0)
            at = ranges(w.first[:-1], counts)
            doc = np.repeat(np.arange(w.n_docs), counts)
            runs.append(window_hashes(words, self.block)[at] if len(at) else np.zeros(0, np.uint64))
            of.append(doc + w.row0)
            is_block.append((at - w.first[doc]) % self.block == 0)
        runs, of, is_block = _joined(runs, np.uint64), _joined(of, np.int64), _joined(is_block, bool)
        order, begin = _groups(runs)
        marks = np.zeros(0, np.uint8)
        if len(runs):
            of = of[order]
            shared = np.maximum.reduceat(of, begin) != np.minimum.reduceat(of, begin)
            marks = np.logical_or.reduceat(is_block[order], begin) + 2 * shared.astype(np.uint8)
        runs = runs[order[begin]]
        return _send(docs["_chunk"][0].as_py(), self.buckets, runs, runs.astype(np.uint32), marks.astype(np.uint8))

    def match_blocks(self, bucket: pa.Table) -> pa.Table:
        """The runs that are a block somewhere and occur in more than one document."""
        sent = _unpack(bucket["hashes"], np.uint32)
        runs, marks = _joined(sent, np.uint32), _joined(_unpack(bucket["marks"], np.uint8), np.uint8)
        order, begin = _groups(runs)
        sizes = np.diff(np.append(begin, len(runs)))
        any_mark = np.bitwise_or.reduceat(marks[order], begin)
        anchors = (any_mark & 1 > 0) & ((sizes > 1) | (any_mark & 2 > 0))
        chosen = np.zeros(len(runs), bool)
        chosen[order] = np.repeat(anchors, sizes)
        return _answer(bucket, sent, chosen, np.zeros(len(runs), np.uint8))

    def send_windows(self, docs: pa.Table, anchors: pa.Table) -> pa.Table:
        """Each different window around the anchors, with the smallest id that has it. One
        that documents of different ids have is sent twice, as if from two chunks."""
        known = np.sort(_joined([
            np.uint64(b.as_py() << 32) | h.astype(np.uint64)
            for b, h in zip(anchors["_bucket"], _unpack(anchors["hashes"], np.uint32))], np.uint64))
        windows, of = [], []
        for w, words, ids in self._blocks_of(docs):
            at, doc = _windows(w, self.window)
            if not len(known) or not len(at):
                continue
            hits = np.concatenate([[0], np.cumsum(_look_up(known, self._run_keys(words))[0])])
            near = hits[at + self.block] > hits[at]
            windows.append(window_hashes(words, self.window)[at[near]])
            of.append(ids[doc[near]])
        windows, of = _joined(windows, np.uint64), _joined(of, np.int64)
        order, begin = _groups(windows)
        if len(windows):
            of = of[order]
            lowest = np.minimum.reduceat(of, begin)
            times = 1 + (np.maximum.reduceat(of, begin) > lowest)
            windows, of = np.repeat(windows[order[begin]], times), np.repeat(lowest, times)
        chunk = (docs if docs.num_rows else anchors)["_chunk"][0].as_py()
        return _send(chunk, self.buckets, windows, windows, of)

    def match_windows(self, bucket: pa.Table) -> pa.Table:
        """The windows that several documents have, with the smallest id of all."""
        sent = _unpack(bucket["hashes"], np.uint64)
        windows, ids = _joined(sent, np.uint64), _joined(_unpack(bucket["marks"], np.int64), np.int64)
        order, begin = _groups(windows)
        sizes = np.diff(np.append(begin, len(windows)))
        lowest, chosen = np.zeros(len(windows), np.int64), np.zeros(len(windows), bool)
        lowest[order] = np.repeat(np.minimum.reduceat(ids[order], begin), sizes)
        chosen[order] = np.repeat(sizes > 1, sizes)
        return _answer(bucket, sent, chosen, lowest)

    def remove(self, docs: pa.Table, repeated: pa.Table) -> pa.Table:
        """The documents without the words of windows that a smaller id has."""
        known = _joined(_unpack(repeated["hashes"], np.uint64), np.uint64)
        first_ids = _joined(_unpack(repeated["marks"], np.int64), np.int64)
        order = np.argsort(known, kind="stable")
        known, first_ids = known[order], first_ids[order]
        texts, n_words, n_removed = [], [], []
        for w, words, ids in self._blocks_of(docs):
            at, doc = _windows(w, self.window)
            covered = np.zeros(len(words) + 1, np.int64)
            if len(at) and len(known):
                found, where = _look_up(known, window_hashes(words, self.window)[at])
                gone = at[found & (first_ids[where] < ids[doc])] if len(at) else at
                covered[gone] += 1
                covered[gone + self.window] -= 1
            removed = np.cumsum(covered[:-1]) > 0
            texts.append(_without(w, removed))
            n_words.append(w.counts)
            n_removed.append(np.diff(np.concatenate([[0], np.cumsum(removed)])[w.first]))
        docs = docs.drop_columns(["_chunk"])
        docs = docs.set_column(docs.column_names.index(self.text_col), self.text_col, pa.chunked_array(texts, pa.string()))
        return docs.append_column("n_words", pa.array(_joined(n_words, np.int64), pa.int64())).append_column(
            "n_removed", pa.array(_joined(n_removed, np.int64), pa.int64()))


def remove_repeated_passages(
    df: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word that lies in ``window`` words which also start in a document with a
    smaller id.

    Returns the columns of ``df`` with the shortened text, then ``n_words`` (before) and
    ``n_removed``, which take the place of columns of these names. Words are split at white space and compared as they are; white space
    after a removed word goes with it. What repeats is judged on the texts as given, not on
    what is left. A null text becomes empty. Ids are whole numbers; rows with equal ids do
    not take from each other, and rows without one come after all others. An empty table
    gives an empty one. ``df`` must be a stored table or give the same rows each time.
    """
    size = df.select(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    chunks = 1 + size // CHUNK_BYTES
    finder = PassageFinder(window, chunks, "_id", "_text")
    columns = [c for c in df.columns if c not in ("n_words", "n_removed")]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    documents = df.select(
        F.struct(id_col, *[c for c in columns if c not in (id_col, text_col)]).alias("_row"), F.col(id_col).alias("_id"),
        text.alias("_text"), F.pmod(F.xxhash64(F.col(id_col), text), F.lit(chunks)).alias("_chunk"))
    by_chunk = lambda t: t.groupBy("_chunk")
    anchors = by_chunk(documents).applyInArrow(lambda d: finder.send_runs(d), _SENT)
    anchors = anchors.groupBy("_bucket").applyInArrow(lambda b: finder.match_blocks(b), _SENT).filter("length(hashes) > 0")
    repeated = by_chunk(documents).cogroup(by_chunk(anchors)).applyInArrow(lambda d, a: finder.send_windows(d, a), _SENT)
    repeated = repeated.groupBy("_bucket").applyInArrow(lambda b: finder.match_windows(b), _SENT).filter("length(hashes) > 0")
    schema = T.StructType([
        *[T.StructField(f.name, f.dataType) for f in documents.drop("_chunk").schema],
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    shorter = by_chunk(documents).cogroup(by_chunk(repeated)).applyInArrow(lambda d, r: finder.remove(d, r), schema)
    return shorter.select(
        *[F.col("_text").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in columns], "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has:
    ``doc_id, n_words, n_removed`` and a digest of the words kept, joined by single spaces."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return remove_repeated_passages(documents, window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
