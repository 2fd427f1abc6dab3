"""Exact token counts of a byte-level BPE tokenizer, without making token ids.

A text's count is its number of bytes less the number of merges byte-pair merging
makes. Merging works on a linked list of symbols with a heap of adjacent pairs: the
pair of lowest rank (leftmost on ties) is merged until no known pair is left.
Special strings of the tokenizer file count as one token each, as its library does.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from gradewise.llm.arrow import map_texts
from gradewise.llm.span_table import SpanTable
from gradewise.llm.words import words_of

# The split pattern of byte-level BPE vocabularies with contractions.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KNOWN_PIECES = 200_000  # pieces whose counts a task remembers
_DEPENDS = -1  # the count of this span depends on what follows it


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class BytePairCounter:
    """Counts tokens by the merges and special strings of one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids: dict[str, int] = {}
        number = lambda symbol: ids.setdefault(symbol, len(ids))
        self.first_symbols = [number(c) for c in _byte_letters()]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges.setdefault((number(left), number(right)), (rank, number(left + right)))
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.pieces = regex.compile(PIECES)
        self.known: dict[str, int] = {}
        self.spans = SpanTable(21)

    def merged_length(self, piece: bytes) -> int:
        """Symbols left after merging one piece: its bytes less the merges made."""
        symbols = [self.first_symbols[b] for b in piece]
        n = left = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merges, heap = self.merges, []
        for i in range(n - 1):
            if found := merges.get((symbols[i], symbols[i + 1])):
                heap.append((found[0], i))
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j >= n:
                continue
            found = merges.get((symbols[i], symbols[j]))
            if not found or found[0] != rank:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = found[1], -1
            left -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((symbols[i], symbols[k])):
                    heapq.heappush(heap, (found[0], i))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], symbols[i]))):
                heapq.heappush(heap, (found[0], h))
        return left

    def count_text(self, text: str) -> int:
        """Tokens of one text, special strings included."""
        total = end = 0
        for hit in self.special.finditer(text):
            total += 1 + self._count_plain(text[end:hit.start()])
            end = hit.end()
        return total + self._count_plain(text[end:] if end else text)

    def _count_plain(self, text: str) -> int:
        total, known = 0, self.known
        for piece in self.pieces.findall(text):
            count = known.get(piece)
            if count is None:
                count = self.merged_length(piece.encode())
                if len(known) >= KNOWN_PIECES:
                    known.clear()
                if len(piece) <= 64:
                    known[piece] = count
            total += count
        return total

    def _count_spans(self, spans: list[bytes]) -> np.ndarray:
        """Counts of words with the white space before them. A word that ends in a space
        outside ASCII joins with the white space after it, so its text is counted whole."""
        texts = [s.decode() for s in spans]
        return np.array([
            _DEPENDS if t[-1].isspace() and t[-1] not in " \t\n\v\f\r" else self.count_text(t)
            for t in texts], np.int64)

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text of a string column."""
        counts = np.zeros(len(texts), np.int64)
        for w in words_of(texts):
            # Each word with the white space before it, then what follows the last word.
            # Splitting never looks back past the start of such a span.
            text_starts = np.concatenate([[0], w.text_ends[:-1]])
            begins = np.concatenate([[0], w.ends[:-1]])[:len(w.starts)]
            has = np.flatnonzero(w.counts)
            begins[w.first[has]] = text_starts[has]
            tails = text_starts.copy()
            tails[has] = w.ends[w.first[has + 1] - 1]
            some = np.flatnonzero(tails < w.text_ends)
            doc = np.concatenate([w.doc_of_word(), some])
            values = self.spans.get(
                w.data, np.concatenate([begins, tails[some]]),
                np.concatenate([w.ends, w.text_ends[some]]), self._count_spans)
            sums = np.zeros(w.n_docs, np.int64)
            np.add.at(sums, doc, values)
            for d in np.unique(doc[values == _DEPENDS]).tolist():
                sums[d] = self.count_text(texts[w.row0 + d].as_py())
            counts[w.row0:w.row0 + w.n_docs] = sums
        return counts


def count_tokens(
    df: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text: ``id_col, n_bytes, n_tokens, over_limit``.

    One row per input row, repeated rows and null ids included; a null text counts as
    empty (0 tokens). ``over_limit`` says whether the tokens exceed ``limit``. Other
    columns are ignored. ``tokenizer_path`` must be readable on every executor.
    """

    def rows(counter: BytePairCounter, ids: pa.Array, texts: pa.Array) -> Iterator[list]:
        texts = texts.fill_null("")
        tokens = counter.count_texts(texts)
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        yield [ids, n_bytes, tokens, tokens > limit]

    return map_texts(
        df, id_col, text_col, "n_bytes long, n_tokens long, over_limit boolean",
        start=lambda: partial(rows, BytePairCounter(tokenizer_path)))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document by the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
