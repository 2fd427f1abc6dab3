"""Words of many texts at once: offsets, 64-bit hashes and hashes of word windows.

A word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, which for UTF-8 text equals the pattern
``[^\\x20\\x09-\\x0D]+``. Everything works on the bytes of an Arrow string column
with numpy, in blocks of a few megabytes, so memory stays bounded however long a
batch is (one text is never split). Hashes are 64 bits wide and taken as unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_CODES = np.arange(256, dtype=np.uint8)
IS_SPACE = (_CODES == 0x20) | ((_CODES >= 0x09) & (_CODES <= 0x0D))
_LOWER = np.where((_CODES >= ord("A")) & (_CODES <= ord("Z")), _CODES + 32, _CODES).astype(np.uint8)
# For n = 0..8, the mask that keeps the first n bytes of a little-endian word.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class Words:
    """Words of consecutive texts ``row0 .. row0 + n_docs - 1`` of a column.

    ``data`` holds the texts' bytes, ``starts`` and ``ends`` each word's offsets in
    it, ``first[d]`` the index of text d's first word (with one more entry at the end),
    and ``text_ends[d]`` where text d ends in ``data``.
    """

    row0: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_ends: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_docs), self.counts)

    def cut(self, at: np.ndarray) -> Words:
        """The same texts with words also cut at ``at``, which are sorted offsets. A cut at
        a word's edge makes an empty word."""
        starts = np.sort(np.concatenate([self.starts, at]), kind="stable")
        ends = np.sort(np.concatenate([self.ends, at]), kind="stable")
        text_starts = np.concatenate([[0], self.text_ends])
        return replace(self, starts=starts, ends=ends, first=np.searchsorted(starts, text_starts))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.starts, self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, read eight bytes at a time."""
    lengths = ends - starts
    h = mix(lengths.astype(np.uint64) + _ODD)
    if not len(starts):
        return h
    eights = np.lib.stride_tricks.sliding_window_view(
        np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    at, left, rows = starts, lengths, None
    while len(at):
        part = eights[at].view("<u8").ravel() & _KEEP[np.minimum(left, 8)]
        if rows is None:
            h = mix(h ^ part)
        else:
            h[rows] = mix(h[rows] + _ODD ^ part)
        more = np.flatnonzero(left > 8)
        rows = more if rows is None else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return h


def _utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string column; nulls count as empty texts."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    size = 8 if wide else 4
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32, count=len(column) + 1,
                            offset=column.offset * size).astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def words_of(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of each text of a string column, a few megabytes of text at a time.

    ``lower`` turns A-Z into a-z first; other letters stay as they are.
    """
    if not len(column):
        return
    data, offsets = _utf8(column)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        block = data[offsets[row]:offsets[stop]]
        if lower:
            block = _LOWER[block]
        edges = offsets[row:stop + 1] - offsets[row]
        letters = ~IS_SPACE[block]
        opens = np.zeros(len(block) + 1, bool)
        opens[edges] = True  # a text begins here, so a word cannot go on
        starts = np.flatnonzero(letters & (opens[:-1] | ~np.concatenate([[False], letters[:-1]])))
        ends = np.flatnonzero(letters & (opens[1:] | ~np.concatenate([letters[1:], [False]]))) + 1
        yield Words(row, block, starts, ends, np.searchsorted(starts, edges), edges[1:])
        row = stop


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words, by the index of the first.

    Windows may cross from one text into the next; :func:`windows_within` says which
    ones do not.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * _powers(len(hashes), _ODD))])
    return mix((total[size:] - total[:-size]) * _powers(n, _ODD_INVERSE))


def windows_within(first: np.ndarray, size: int) -> np.ndarray:
    """Indices of the first words of all windows that lie in one text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return ranges(first[:-1], counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``s, s + 1, ... s + c - 1`` for each start and count, in one array."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


_BYTE_NUMBERS = mix(np.arange(1, 257, dtype=np.uint64))


def long_span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Like :func:`span_hashes`, in time that does not depend on the longest span."""
    n = len(data)
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_NUMBERS[data] * _powers(n, _ODD))])
    back = _powers(n + 1, _ODD_INVERSE)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set between each two of ``edges``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])
