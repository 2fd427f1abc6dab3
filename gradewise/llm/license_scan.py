"""Finding license notices in texts by patience alignment.

A notice's telling words say where it may stand in a text. There, text and notice are
aligned: words that occur once in both are anchors, the longest run of anchors in the same
order is kept, and the gaps between them are aligned the same way. The share of the
notice's words that find a partner is its coverage, so small edits do not hide a notice.
Copies of a notice are aligned one by one, as words of two copies would not be anchors.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gradewise.llm.arrow import map_texts
from gradewise.llm.words import IS_SPACE, Words, words_of

# Notices as their publishers word them: short statements, the opening paragraphs, and whole
# licenses where they are short.
NOTICES = {
    "MIT statement": "Released under the MIT License.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        'and associated documentation files (the "Software"), to deal in the Software without '
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:"),
    "Apache-2.0 statement": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
        "in compliance with the License. You may obtain a copy of the License at"),
    "GPL-3.0 statement": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version."),
    "GPL-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the "
        "License, or (at your option) any later version."),
    "LGPL-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 "
        "of the License, or (at your option) any later version."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
        "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:"),
    "BSD third clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        'in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD '
        "TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL "
        "THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
        "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE "
        "OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
        "modify, publish, use, compile, sell, or distribute this software, either in source code form or as "
        "a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    "CC-BY-NC-4.0 statement": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 statement": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
}

TELLING_LETTERS = 6  # words of at least so many letters say where a notice may stand

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def align(text: Sequence[int], notice: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, rising in both, by patience alignment."""
    pairs, gaps = [], [(0, len(text), 0, len(notice))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and text[a0] == notice[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and text[a1 - 1] == notice[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        once = Counter(notice[b0:b1])
        where = {word: b0 + i for i, word in enumerate(notice[b0:b1]) if once[word] == 1}
        found = Counter(text[a0:a1])
        anchors = [(a0 + i, where[word]) for i, word in enumerate(text[a0:a1]) if found[word] == 1 and word in where]
        # The longest run that rises in the notice too: lowest ends of runs, with links back.
        ends: list[int] = []
        last: list[int] = []
        back = []
        for i, (_, b) in enumerate(anchors):
            at = bisect_left(ends, b)
            back.append(last[at - 1] if at else -1)
            ends[at:at + 1] = [b]
            last[at:at + 1] = [i]
        i, right = (last[-1] if last else -1), (a1, b1)
        while i >= 0:
            a, b = anchors[i]
            pairs.append((a, b))
            gaps.append((a + 1, right[0], b + 1, right[1]))
            right, i = (a, b), back[i]
        if anchors:
            gaps.append((a0, right[0], b0, right[1]))
    return sorted(pairs)


def _plain_words(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text, original word and bytes of each run of letters and digits in a block."""
    letters, spaces = _LETTER[w.data], IS_SPACE[w.data]
    inside = np.flatnonzero((letters[1:] != letters[:-1]) & ~spaces[1:] & ~spaces[:-1]) + 1
    parts = w.cut(inside)
    full = np.flatnonzero(parts.ends > parts.starts)
    plain = full[letters[parts.starts[full]]]
    word = np.searchsorted(w.starts, parts.starts[plain], side="right") - 1
    return parts.hashes()[plain], parts.doc_of_word()[plain], word, (parts.ends - parts.starts)[plain]


class NoticeFinder:
    def __init__(self, notices: Mapping[str, str], least: float) -> None:
        self.names, self.least = list(notices), least
        self.words, self.hits_needed, telling = [], [], []
        for i, text in enumerate(notices.values()):
            for w in words_of(pa.array([text]), lower=True):
                hashes, _, _, sizes = _plain_words(w)
                own = hashes.tolist()
                # More words tell than may be missing, so that each copy has one of them.
                missing = int(len(own) * (1 - least) + 1e-9)
                shortest = min([TELLING_LETTERS, *np.sort(sizes)[::-1][missing:missing + 1].tolist()])
                places = np.flatnonzero(sizes >= shortest).tolist()
                self.words.append(own)
                self.hits_needed.append(max(1, len(places) - missing))
                telling += [(own[at], i, at) for at in places]
        self.telling: dict[int, list[tuple[int, int]]] = {}
        for h, i, at in telling:
            self.telling.setdefault(h, []).append((i, at))
        self.telling_hashes = np.array(sorted(self.telling), np.uint64)

    def _copies(self, i: int, words: list[int], starts: list[int], hits: list[int]) -> list[tuple[int, int, int]]:
        """Copies of notice ``i``: words covered, first and last word. ``starts`` are the
        places where its telling words, found at ``hits``, let it begin."""
        notice, size = self.words[i], len(self.words[i])
        copies: list[tuple[int, int, int]] = []  # first and last word, words covered

        def search(low: int, high: int, at: int) -> None:
            """Align what is free of other copies around ``at``."""
            k = bisect_left(copies, (at + 1,))
            low = max(low, copies[k - 1][1] + 1 if k else 0)
            high = min(high, copies[k][0] if k < len(copies) else len(words))
            if bisect_left(hits, high) - bisect_left(hits, low) < self.hits_needed[i]:
                return
            pairs = align(words[low:high], notice)
            if pairs and len(pairs) >= self.least * size:
                insort(copies, (low + pairs[0][0], low + pairs[-1][0], len(pairs)))

        # Where most words agree first, and with no room for words of the next copy.
        likely = [at for at, _ in Counter(starts).most_common()]
        for room in (0, size // 4):
            for at in likely:
                search(at - room, at + size + room, at)
        # Copies with long insertions: all that is left of a stretch of close starts.
        begin = 0
        for k in range(1, len(starts) + 1):
            if k < len(starts) and starts[k] - starts[k - 1] <= size // 2:
                continue
            low, high = starts[begin] - size // 4, starts[k - 1] + size + size // 4
            inside = copies[bisect_left(copies, (low,)):bisect_left(copies, (high,))]
            for at in [low, *[last + 1 for _, last, _ in inside]]:
                search(low, high, at)
            begin = k
        # Each copy again with the room that its neighbours leave, for words moved by edits.
        for k, (first, last, n) in enumerate(copies):
            low = max(first - size // 4, copies[k - 1][1] + 1 if k else 0)
            high = min(last + 1 + size // 4, copies[k + 1][0] if k + 1 < len(copies) else len(words))
            pairs = align(words[low:high], notice)
            if len(pairs) > n:
                copies[k] = (low + pairs[0][0], low + pairs[-1][0], len(pairs))
        return [(n, first, last) for first, last, n in copies]

    def find(self, words: list[int], hits: list[int]) -> list[tuple[int, int, int, float]]:
        """Notices in one text: number, first and last word, and coverage. ``hits`` are the
        places of telling words. Of notices that overlap the one with most words stays."""
        places: dict[int, list[int]] = {}
        own_hits: dict[int, list[int]] = {}
        for p in hits:
            for i, at in self.telling[words[p]]:
                places.setdefault(i, []).append(p - at)
                if own_hits.setdefault(i, [-1])[-1] != p:
                    own_hits[i].append(p)
        found = []
        for i, starts in places.items():
            for n, first, last in self._copies(i, words, sorted(starts), own_hits[i][1:]):
                found.append((n, i, first, last, n / len(self.words[i])))
        kept: list[tuple[int, int, int, float]] = []
        for _, i, a, b, coverage in sorted(found, key=lambda f: (-f[0], -f[4], f[1:])):
            if all(b < x or y < a for _, x, y, _ in kept):
                kept.append((i, a, b, coverage))
        return sorted(kept, key=lambda f: f[1])


def find_notices(
    df: DataFrame, notices: Mapping[str, str] = NOTICES, least_coverage: float = 0.8,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """License notices in every text: ``id_col, notice, first_word, last_word, coverage``.

    One row for each notice of which at least ``least_coverage`` is there, with the first
    and last word it covers (from 0, words split at white space). Case and punctuation do
    not count. Texts without a notice, null and empty ones give no row; repeated rows and
    null ids are searched like any other.
    """
    finder = NoticeFinder(notices, least_coverage)

    def rows(ids: pa.Array, texts: pa.Array) -> Iterator[list]:
        for w in words_of(texts, lower=True):
            hashes, doc, word, _ = _plain_words(w)
            hits = np.flatnonzero(np.isin(hashes, finder.telling_hashes))
            at, found = [], []
            begins = np.searchsorted(doc, np.arange(w.n_docs + 1))
            for d in np.unique(doc[hits]).tolist():
                a, b = int(begins[d]), int(begins[d + 1])
                own = hits[np.searchsorted(hits, a):np.searchsorted(hits, b)] - a
                for i, first, last, coverage in finder.find(hashes[a:b].tolist(), own.tolist()):
                    at.append(w.row0 + d)
                    base = int(w.first[d])
                    found.append((finder.names[i], int(word[a + first]) - base, int(word[a + last]) - base, coverage))
            columns = list(zip(*found)) or [(), (), (), ()]
            yield [ids.take(pa.array(at, pa.int64())), *[
                pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.float64()))]]

    return map_texts(df, id_col, text_col, "notice string, first_word long, last_word long, coverage double", rows)


def notices_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
