"""Packing tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized, ended with a separator and, only if longer than a sequence,
cut into full sequences and a rest. Placing is planned on the histogram of lengths, not
on documents: best fit in falling length over at most ``capacity`` counts, which takes
the same small time for any corpus. Pieces then take the planned slots by their rank
among the pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from gradewise import session
from gradewise.llm.arrow import map_texts
from gradewise.llm.span_table import SpanTable
from gradewise.llm.words import ranges, words_of

POOL_TOKENS = 6 << 20  # token ids of known words that a task keeps
WORDS_PER_CALL = 10_000  # new words the tokenizer gets at once; it needs much memory for each
RANK_GROUP_ROWS = 100_000  # pieces of one length that one sort takes, about


_LETTER = np.zeros(256, bool)
_LETTER[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
_MARK = np.zeros(256, bool)
_MARK[[*b".,;:!?*$#%&"]] = True


class WordTokenizer:
    """Token ids of texts by a tokenizer that lower-cases, drops white space and splits
    there and between letters and punctuation.

    Words repeat, so each new word is given to the tokenizer once and its ids kept.
    Special strings, which are case-sensitive, may occur in texts.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.spans = SpanTable(21)
        self.pool = np.zeros(POOL_TOKENS, np.uint32)
        self.used = 0

    def _encode(self, words: list[bytes]) -> np.ndarray:
        """Adds the words' ids to the pool; returns start and length in one number each."""
        parts = [self._encode_some(words[i:i + WORDS_PER_CALL]) for i in range(0, len(words), WORDS_PER_CALL)]
        return np.concatenate(parts)

    def _encode_some(self, words: list[bytes]) -> np.ndarray:
        out = self.tokenizer.encode(
            [w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(out.ids, np.uint32)
        # Special strings belong to no word in word_ids; sequences with any are encoded singly.
        of = out.word_ids
        if None in of:
            each = [self.tokenizer.encode(w.decode(), add_special_tokens=False).ids for w in words]
            ids = np.array([i for x in each for i in x], np.uint32)
            lengths = np.array([len(x) for x in each], np.int64)
        else:
            lengths = np.bincount(np.array(of, np.int64), minlength=len(words))
        starts = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)
        if self.used > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(self.used, np.uint32)])
        self.pool[self.used - len(ids):self.used] = ids
        return starts << 31 | lengths

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For blocks of texts: the first one's row, all ids, and where each text's end."""
        # Lower-casing first leaves fewer different words, but could make a special string.
        special = any(
            pc.any(pc.match_substring(texts, s, ignore_case=True)).as_py() for s in self.special)
        for w in words_of(texts, lower=not special):
            if not special:
                w = w.cut(np.flatnonzero(_LETTER[w.data[:-1]] & _MARK[w.data[1:]]) + 1)
            if self.used > POOL_TOKENS:
                self.used, self.pool = 0, np.zeros(POOL_TOKENS, np.uint32)
                self.spans.clear()
            found = self.spans.get(w.data, w.starts, w.ends, self._encode)
            lengths = found & 0x7FFFFFFF
            ids = self.pool[ranges(found >> 31, lengths)]
            ends = np.concatenate([[0], np.cumsum(lengths)])[w.first[1:]]
            yield w.row0, ids, ends


def token_pieces(
    df: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0, keep_ids: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Tokenize every text and cut those longer than ``capacity`` tokens.

    Returns ``id_col, piece, start, length, ids_crc32`` and, with ``keep_ids``, the
    token ids as ``ids``. Each text's ids are followed by ``end_id``; a null or empty
    text is that one token. The CRC covers the ids as little-endian 32-bit numbers.
    Repeated rows and null ids give their own pieces.
    """

    def rows(tokenizer: WordTokenizer, keys: pa.Array, texts: pa.Array) -> Iterator[list]:
        for row0, ids, ends in tokenizer.encode(texts):
            at, piece, start, length, crc, kept = [], [], [], [], [], []
            begin = 0
            for d, end in enumerate(ends.tolist()):
                own = np.append(ids[begin:end], np.uint32(end_id)).astype("<u4")
                begin = end
                for p, s in enumerate(range(0, len(own), capacity)):
                    part = own[s:s + capacity]
                    at.append(row0 + d)
                    piece.append(p)
                    start.append(s)
                    length.append(len(part))
                    crc.append(zlib.crc32(part))
                    if keep_ids:
                        kept.append(part.astype(np.int32))
            yield [keys.take(pa.array(at)), pa.array(piece, pa.int32()), start, length, crc,
                   *([pa.array(kept, pa.list_(pa.int32()))] if keep_ids else [])]

    columns = "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return map_texts(df, id_col, text_col, columns, start=lambda: partial(rows, WordTokenizer(tokenizer_path)))


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best fit in falling length over a histogram of lengths (1 to ``capacity``).

    Each row of the plan places ``n`` pieces of one ``length``, those ranked from
    ``rank`` on, ``each`` to a sequence, in the sequences from ``sequence`` on, where
    the first of a sequence's lies at ``offset``. Sequences filled alike are kept as one
    group, and a length splits at most one group for each room it uses, so the plan's
    size depends on ``capacity`` alone.
    """
    plan = []
    rooms: list[int] = []  # rooms left in open groups, sorted
    groups: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, sequences)
    sequences = 0

    def add(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in groups:
                insort(rooms, room)
                groups[room] = []
            groups[room].append((first, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:  # nothing open has room
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            # Once a piece is placed, its sequence is the tightest that fits the next one.
            each = room // length
            full = min(n, left // each)
            if full:
                plan.append((length, rank, full * each, each, first, capacity - room))
                add(room - each * length, first, full)
                left, rank, first, n = left - full * each, rank + full * each, first + full, n - full
            if n and left:
                plan.append((length, rank, left, left, first, capacity - room))
                add(room - left * length, first, 1)
                left, first, n = 0, first + 1, n - 1
            add(room, first, n)
    return pd.DataFrame(plan, columns=["length", "rank", "n", "each", "sequence", "offset"])


def place_pieces(pieces: DataFrame, capacity: int, order: list[str], length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` is read twice and must be stored, or cheap to work out and always the
    same. ``order`` names the columns that tell pieces apart; pieces equal in all of
    them are alike and may swap places. Only the histogram of lengths goes to the driver.
    """
    lengths = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}
    plan = plan_sequences(lengths, capacity)
    groups = 1 + max(lengths.values(), default=0) // RANK_GROUP_ROWS
    # Ranks within a length: pieces are dealt to groups, ranked there, and moved up by the
    # sizes of the groups before, so that no length is sorted in one task.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = dealt.groupBy(length_col, "_group").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(length_col).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        F.col(length_col).alias("_length"), F.col("_group").alias("_of"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(length_col, "_group").orderBy(*order)
    ranked = (
        dealt.withColumn("_rank", F.row_number().over(within) - 1)
        .join(sizes, (F.col(length_col) == F.col("_length")) & (F.col("_group") == F.col("_of")))
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    keys = plan["length"].to_numpy(np.int64) << 40 | plan["rank"].to_numpy(np.int64)
    by_key = np.argsort(keys)
    keys, plan = keys[by_key], plan.iloc[by_key].to_numpy(np.int64)

    def slots(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        rows = plan[np.searchsorted(keys, length << 40 | rank, side="right") - 1]
        nth = rank - rows[:, 1]
        return pd.DataFrame({
            "sequence_id": rows[:, 4] + nth // rows[:, 3],
            "offset": rows[:, 5] + nth % rows[:, 3] * length})

    slot = F.pandas_udf(slots, T.StructType.fromDDL("sequence_id long, offset long"))
    return (
        ranked.withColumn("_slot", slot(F.col(length_col).cast("long"), F.col("_rank").cast("long")))
        .select(*pieces.columns, "_slot.sequence_id", "_slot.offset"))


def pack_documents(
    df: DataFrame, tokenizer_path: str, capacity: int = 2048, keep_ids: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns a row per piece: the columns of :func:`token_pieces`, its ``sequence_id``
    and its ``offset`` there; sequences have no gaps. An empty table gives no rows.
    The pieces are stored once below the session's checkpoint directory.
    """
    spark = df.sparkSession
    path = session.fresh_dir(spark, "token_pieces")
    token_pieces(df, tokenizer_path, capacity, keep_ids=keep_ids, id_col=id_col, text_col=text_col) \
        .write.parquet(path)
    return place_pieces(spark.read.parquet(path), capacity, [id_col, "piece", "ids_crc32"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens of the 49k word vocabulary."""
    return pack_documents(
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
