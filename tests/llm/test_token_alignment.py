"""Token alignment against a plain count of linked tokens, one text after the other."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from conftest import tables
from gradewise.llm import token_alignment
from gradewise.llm.token_counts import _byte_letters
from texts import frame, odd_documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def groups_of(text: str, a, b, byte_of) -> list[tuple[list[int], list[int]]]:
    """Ids of both tokenizers between every two places where both end a token."""
    one = a.encode(" " + text, add_special_tokens=False)
    first = [(i, bytes(byte_of[c] for c in token)) for i, token in zip(one.ids, one.tokens)]
    second = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
              for i in b.encode(text) for p in [b.id_to_piece(i)]]
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (first, second)):
        return []
    at, ends = [0, 0], [[], []]
    for side, tokens in enumerate((first, second)):
        for i, token in tokens:
            at[side] += len(token)
            ends[side].append((at[side], i))
    shared = {e for e, _ in ends[0]} & {e for e, _ in ends[1]}
    parts = []
    for side in ends:
        parts.append([[]])
        for end, i in side:
            parts[-1][-1].append(i)
            if end in shared:
                parts[-1].append([])
    groups = list(zip(parts[0][:-1], parts[1][:-1]))
    return groups


def expected(documents: list[tuple]) -> list[tuple]:
    a = Tokenizer.from_file(BYTES)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    byte_of = {letter: i for i, letter in enumerate(_byte_letters())}
    cut = [(doc, groups_of(text or "", a, b, byte_of)) for doc, text in documents]
    links = [Counter((x, y) for one, two in groups for x in one for y in two) for _, groups in cut]
    held = Counter(pair for own in links for pair in own)
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    out = []
    for (doc, groups), own in zip(cut, links):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((
            doc, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(own.values()),
            sum(n for p, n in own.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in own.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, scale):
    documents = pq.read_table(f"{tables(scale)}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    got = sorted(map(tuple, token_alignment.aligned_documents(spark, tables(scale)).collect()), key=repr)
    assert got == expected([(d["doc_id"], d["text"]) for d in documents])


def test_odd_texts_in_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "MANY_LINKS", 6)  # in this process only
    texts = [
        "▁ a piece mark", "<s> </s> <unk> <|endoftext|>", "a\0b", " ​  \r\n\t x", "你好" * 300, "\U0001f600" * 200,
        " ", "\n\n\n", " lead and trail ", "<0x41>", "zzzzzzzzz" * 900, "ｱ① é é"]
    rows = odd_documents() + [(None if i % 5 == 0 else i, t, None, None, None, None) for i, t in enumerate(texts * 3)]
    documents, pairs = token_alignment.align_tokens(frame(spark, rows), BYTES, PIECES)
    want = expected([r[:2] for r in rows])
    assert sorted(map(tuple, documents.collect()), key=repr) == want
    assert pairs.filter("is_best").count() >= pairs.select("a").distinct().count()

    one = token_alignment.TokenizerPair(BYTES, PIECES)  # repeated ids counted first, bitmaps merged from parts
    alignment = token_alignment.align(one, [prose(400, 1), "你好" * 300, "zzzzzzzzz" * 90])
    few = token_alignment.linked_pairs(one, alignment)
    monkeypatch.setattr(token_alignment, "MANY_LINKS", 1 << 40)
    assert all((x == y).all() for x, y in zip(few, token_alignment.linked_pairs(one, alignment)))


def test_empty_table(spark):
    documents, pairs = token_alignment.align_tokens(frame(spark).limit(0), BYTES, PIECES)
    assert documents.count() == pairs.count() == 0
