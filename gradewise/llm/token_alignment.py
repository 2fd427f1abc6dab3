"""How the tokens of two tokenizers correspond, text by text and over a whole corpus.

Both tokenizers cut a text's bytes. Where they cut at the same place a group ends, and all
tokens of one are linked with all tokens of the other inside a group. How common each linked
pair of ids is comes from an inverted index: for each pair, compressed bitmaps say which
documents hold it. Documents are indexed in chunks. A pair's bitmaps are merged by OR and
their bits counted; planes of bitmaps, one for each binary digit, hold how often a document
has the pair. Only pairs and counts leave their chunk. The corpus-wide scores come back to
it and follow the bitmaps to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise import session
from gradewise.llm.token_counts import PIECES, _byte_letters
from gradewise.llm.words import ranges

BLOCK_BYTES = 4 << 20  # text that is tokenized at once
CHUNK_WORDS = 4_000_000  # words of bitmaps from which on a chunk is closed
MANY_LINKS = 4096  # links from which on a group's repeated ids are counted first
WORD = 32  # documents in a word of a bitmap
PLACE_BITS = 22  # words of a chunk's bitmaps are told apart by so many bits


class TokenizerPair:
    """A byte-level BPE vocabulary and a SentencePiece model, with the bytes of their tokens.

    The vocabulary's ids must follow the order of its merges, as those of byte-level
    vocabularies do.
    """

    def __init__(self, bytes_path: str, pieces_path: str) -> None:
        with open(bytes_path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"] for t in spec["added_tokens"]}
        byte_of = {letter: b for b, letter in enumerate(_byte_letters())}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte_level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(len(self.b))))]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))
        self.b_bits = len(self.b).bit_length()
        size = max(len(self.a_bytes), len(self.b_bytes))
        self.size, self.written = size, [f"{i}{end}" for end in ",|;" for i in range(size)]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Each text's tokens by both; none where one does not give back the text's bytes."""
        a = [self.a.encode_ordinary(" " + t) if t else [] for t in texts]
        b = self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if b"".join([self.a_bytes[k] for k in a[i]]) != whole or b"".join([self.b_bytes[k] for k in b[i]]) != whole:
                a[i], b[i] = [], []
        return a, b


@dataclass
class Alignment:
    """The groups of some texts: for each token its id and group, for each group its tokens of
    either kind, for each text its tokens and groups."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    text_a: np.ndarray
    text_b: np.ndarray
    text_groups: np.ndarray


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.array(list(map(len, lists)), np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int64, int(counts.sum())), counts


def align(pair: TokenizerPair, texts: list[str]) -> Alignment:
    """Cut the tokens of each text into groups where tokens of both end."""
    a_lists, b_lists = pair.encode(texts)
    (a, text_a), (b, text_b) = _flat(a_lists), _flat(b_lists)
    # Texts follow each other, and both kinds of tokens have the same bytes.
    a_ends, b_ends = np.cumsum(pair.a_lengths[a]), np.cumsum(pair.b_lengths[b])
    cut = np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, np.uint8)
    cut[a_ends] += 1
    cut[b_ends] += 1
    a_last, b_last = cut[a_ends] == 2, cut[b_ends] == 2
    group_a, group_b = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    n_groups = int(a_last.sum())
    up_to = np.concatenate([[0], np.cumsum(a_last)])
    ends = np.cumsum(text_a)
    return Alignment(
        a, b, group_a, group_b, np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups),
        text_a, text_b, up_to[ends] - up_to[ends - text_a])


def _group_digests(pair: TokenizerPair, x: Alignment) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    a_last = np.diff(x.group_a, append=len(x.n_a)) > 0
    b_last = np.diff(x.group_b, append=len(x.n_b)) > 0
    before_b = np.cumsum(x.n_b) - x.n_b
    codes = np.empty(len(x.a) + len(x.b), np.int64)
    codes[np.arange(len(x.a)) + before_b[x.group_a]] = x.a + pair.size * a_last
    codes[np.arange(len(x.b)) + np.cumsum(x.n_a)[x.group_b]] = x.b + 2 * pair.size * b_last
    out, begin, written = [], 0, pair.written
    for n in (x.text_a + x.text_b).tolist():
        text = "".join([written[c] for c in codes[begin:begin + n].tolist()])
        out.append(hashlib.sha256(text[:-1].encode()).hexdigest() if n else "")
        begin += n
    return out


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def linked_pairs(pair: TokenizerPair, x: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``pairs, texts, counts``: how often each text links two ids. Pairs are two ids in one number."""
    links = x.n_a * x.n_b
    text_of_group = np.repeat(np.arange(len(x.text_groups)), x.text_groups)
    first_a, first_b = np.cumsum(x.n_a) - x.n_a, np.cumsum(x.n_b) - x.n_b
    many = links > MANY_LINKS
    each = np.where(many, 0, x.n_b)[x.group_a]
    keys = np.repeat(x.a << pair.b_bits, each) | x.b[ranges(first_b[x.group_a], each)]
    keys = np.sort(keys << 32 | np.repeat(text_of_group[x.group_a], each))
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, counts = keys[first], np.diff(first, append=len(keys))
    if many.any():
        parts = [(keys, counts)]
        for g in np.flatnonzero(many).tolist():
            a, n_a = np.unique(x.a[first_a[g]:first_a[g] + x.n_a[g]], return_counts=True)
            b, n_b = np.unique(x.b[first_b[g]:first_b[g] + x.n_b[g]], return_counts=True)
            own = (a[:, None] << pair.b_bits | b) << 32 | text_of_group[g]
            parts.append((own.ravel(), (n_a[:, None] * n_b).ravel()))
        keys, counts = _summed(*map(np.concatenate, zip(*parts)))
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _merged(keys: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps merged by OR: one word for each key, in order of keys."""
    order = np.argsort(keys, kind="stable")
    keys, words = keys[order], words[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.bitwise_or.reduceat(words, first) if len(first) else words


def bitmaps(pairs: np.ndarray, texts: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each binary digit of the counts, the words of the pairs' bitmaps that are not 0.

    A word's key is the pair and the word's place. Pairs must ascend, and texts in them.
    """
    planes = []
    while len(counts):
        odd = counts & 1 == 1
        keys = pairs[odd] << PLACE_BITS | texts[odd] // WORD
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        bits = np.uint32(1) << (texts[odd] % WORD).astype(np.uint32)
        planes.append((keys[first], np.bitwise_or.reduceat(bits, first) if len(first) else bits))
        more = counts > 1
        pairs, texts, counts = pairs[more], texts[more], counts[more] >> 1
    return planes


class Chunk:
    """Documents that are indexed together, and the bitmaps of their linked pairs."""

    def __init__(self) -> None:
        self.n_texts = self.n_words = 0
        self.columns: list[list[pa.Array]] = []
        self.planes: list[list[tuple[np.ndarray, np.ndarray]]] = []

    def add(self, pair: TokenizerPair, ids: pa.Array, texts: list[str]) -> None:
        x = align(pair, texts)
        up_to = np.concatenate([[0], np.cumsum(x.n_a * x.n_b)])
        ends = np.cumsum(x.text_groups)
        links = up_to[ends] - up_to[ends - x.text_groups]
        numbers = [pa.array(v, pa.int64()) for v in (x.text_a, x.text_b, x.text_groups, links)]
        self.columns.append([ids, *numbers, pa.array(_group_digests(pair, x), pa.string())])
        pairs, own, counts = linked_pairs(pair, x)
        for i, (keys, words) in enumerate(bitmaps(pairs, own + self.n_texts, counts)):
            if i == len(self.planes):
                self.planes.append([])
            self.planes[i].append((keys, words))
            self.n_words += len(words)
        self.n_texts += len(texts)

    def row(self, number: int, schema: pa.Schema) -> pa.RecordBatch:
        """``chunk, documents, pairs, n_documents, owners, places, words, plane_sizes``."""
        planes = [_merged(*map(np.concatenate, zip(*parts))) for parts in self.planes]
        keys = np.concatenate([k for k, _ in planes] or [np.zeros(0, np.int64)])
        words = np.concatenate([w for _, w in planes] or [np.zeros(0, np.uint32)])
        held, documents = _merged(keys, words)
        first = np.flatnonzero(np.diff(held >> PLACE_BITS, prepend=-1))
        pairs = held[first] >> PLACE_BITS
        counts = np.add.reduceat(np.bitwise_count(documents).astype(np.int64), first) if len(first) else first
        owners = np.searchsorted(pairs, keys >> PLACE_BITS).astype(np.int32)
        places = (keys & ((1 << PLACE_BITS) - 1)).astype(np.int32)
        fields = schema.field("documents").type.value_type
        rows = pa.StructArray.from_arrays(
            [pa.concat_arrays([c[i] for c in self.columns]) for i in range(len(self.columns[0]))], fields=list(fields))
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        sizes = np.array([len(w) for _, w in planes], np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array([number], pa.int64()), one(rows), one(pa.array(pairs)), one(pa.array(counts)),
            *[pa.array([v.tobytes()], pa.binary()) for v in (owners, places, words, sizes)]], schema=schema)


COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _indexed_chunks(df: DataFrame, bytes_path: str, pieces_path: str, id_col: str, text_col: str) -> DataFrame:
    """The documents in chunks, with the bitmaps of each."""
    document = T.StructType([T.StructField("id", df.schema[id_col].dataType), *T.StructType.fromDDL(COUNTS)])
    schema = T.StructType([
        T.StructField("chunk", T.LongType()), T.StructField("documents", T.ArrayType(document)),
        *T.StructType.fromDDL("pairs array<long>, n_documents array<long>, owners binary, places binary, words binary, plane_sizes binary")])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(bytes_path, pieces_path)
        number, chunk, arrow = TaskContext.get().partitionId() << 32, Chunk(), None
        for batch in batches:
            ids, texts = batch.columns
            if arrow is None:
                fields = [pa.field("id", ids.type), *[pa.field(f, pa.int64()) for f in ("n_a", "n_b", "n_groups", "n_links")],
                          pa.field("groups_sha256", pa.string())]
                long_list = pa.list_(pa.int64())
                arrow = pa.schema([
                    ("chunk", pa.int64()), ("documents", pa.list_(pa.struct(fields))), ("pairs", long_list),
                    ("n_documents", long_list), *[(n, pa.binary()) for n in ("owners", "places", "words", "plane_sizes")]])
            ends = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            begin = 0
            while begin < len(ids):
                before = ends[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
                chunk.add(pair, ids[begin:end], texts[begin:end].fill_null("").to_pylist())
                begin = end
                if chunk.n_words >= CHUNK_WORDS:
                    yield chunk.row(number, arrow)
                    number, chunk = number + 1, Chunk()
        if chunk.n_texts:
            yield chunk.row(number, arrow)

    return df.select(id_col, F.col(text_col).cast("string").alias("_text")).mapInArrow(index, schema)


def _scored_documents(chunk: pa.Table, scores: pa.Table) -> pa.Table:
    """Let the scores of a chunk's pairs follow the bitmaps to its documents."""
    scores = scores.sort_by("pair")
    count, is_best = scores["n"].to_numpy(), scores["is_best"].to_numpy()
    owners, places, words, sizes = (
        np.frombuffer(chunk[name][0].as_buffer(), kind)
        for name, kind in (("owners", np.int32), ("places", np.int32), ("words", np.uint32), ("plane_sizes", np.int64)))
    documents = chunk["documents"].combine_chunks().flatten()
    total, best = np.zeros((2, len(documents) + WORD), np.int64)
    weights = np.repeat(np.int64(1) << np.arange(len(sizes)), sizes)
    summed, chosen = count[owners] * weights, is_best[owners] * weights
    for bit in range(WORD):
        has = np.flatnonzero(words >> np.uint32(bit) & np.uint32(1))
        at = places[has].astype(np.int64) * WORD + bit
        np.add.at(total, at, summed[has])
        np.add.at(best, at, chosen[has])
    columns = documents.flatten()
    return pa.table(
        [*columns[:5], pa.array(best[:len(documents)]), pa.array(total[:len(documents)]), columns[5]],
        names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokens(
    df: DataFrame, bytes_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """How two tokenizers correspond: a row for each document, and one for each linked pair.

    The first has ``id_col, n_a, n_b`` (tokens of the byte-level vocabulary and of the
    SentencePiece model), ``n_groups, n_links, n_best`` (links whose pair is in as many
    documents as any with the same first id), ``count_sum`` (over links, the documents that
    have the pair) and ``groups_sha256``; a row per input row. The second has ``a, b, n`` and
    ``is_best``: how many documents link the two ids. The byte-level vocabulary reads each text
    with a space before it, which the other adds itself. Null and empty texts, and those whose
    bytes the tokens don't give back, have no tokens. Both files must be readable on every
    executor.
    """
    spark = df.sparkSession
    path = session.fresh_dir(spark, "token_alignment")
    b_bits = len(sentencepiece.SentencePieceProcessor(model_file=pieces_path)).bit_length()
    _indexed_chunks(df, bytes_path, pieces_path, id_col, text_col).write.parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks")

    listed = chunks.select("chunk", F.inline(F.arrays_zip("pairs", "n_documents"))).toDF("chunk", "pair", "n")
    counts = listed.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.shiftright("pair", b_bits))
    highest = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("is_best")).write.parquet(f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores")

    returned = listed.select("chunk", "pair").join(scores, "pair")
    schema = T.StructType([
        T.StructField("id", df.schema[id_col].dataType),
        *T.StructType.fromDDL(COUNTS.replace("groups_sha256", "n_best long, count_sum long, groups_sha256"))])
    documents = chunks.drop("pairs", "n_documents").groupBy("chunk").cogroup(returned.groupBy("chunk")).applyInArrow(
        _scored_documents, schema)
    pairs = scores.select(
        F.shiftright("pair", b_bits).alias("a"), F.col("pair").bitwiseAND((1 << b_bits) - 1).alias("b"), "n", "is_best")
    return documents.withColumnRenamed("id", id_col), pairs


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the 50k byte-level vocabulary and the 32k piece model in ``TOKENIZER_DIR`` cut every document."""
    folder = os.environ["TOKENIZER_DIR"]
    documents, _ = align_tokens(
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return documents
