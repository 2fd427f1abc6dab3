"""A bounded in-memory table from pieces of text to numbers, for tokenizers.

Natural text repeats its words, so a tokenizer need only see each word now and then.
The table has one slot per hash value and newcomers replace what is there, so memory
is fixed; a replaced word is simply worked out again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from gradewise.llm.words import span_hashes


class SpanTable:
    def __init__(self, bits: int = 20) -> None:
        self.mask = np.uint64((1 << bits) - 1)
        self.clear()

    def clear(self) -> None:
        size = int(self.mask) + 1
        self.keys = np.zeros(size, np.uint64)
        self.keys[0] = 1  # hash 0 belongs in slot 0, where no key may match it yet
        self.values = np.zeros(size, np.int64)

    def get(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        resolve: Callable[[list[bytes]], np.ndarray],
    ) -> np.ndarray:
        """The value of each span of ``data``; ``resolve`` gives those of unknown spans."""
        hashes = span_hashes(data, starts, ends)
        slots = (hashes & self.mask).astype(np.int64)
        values = self.values[slots]
        unknown = np.flatnonzero(self.keys[slots] != hashes)
        if len(unknown):
            new, at, back = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            at = unknown[at]
            raw = data.tobytes()
            made = resolve([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            values[unknown] = made[back]
            taken, one = np.unique(slots[at], return_index=True)
            self.keys[taken], self.values[taken] = new[one], made[one]
        return values
