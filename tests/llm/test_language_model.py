"""Text scores: word counts against a plain count, the neural model by what it must add up to
and by how it does on texts it has not seen."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import tables
from gradewise.llm import language_model as lm
from texts import frame, odd_documents, words

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
END = None


def by_counts(documents: list[tuple[int, str | None, bool]]) -> dict:
    """Each text's tokens, known tokens and base score."""
    tokens = [[*words((t or "").translate(UPPER)), END] for _, t, _ in documents]
    counts = Counter(w for own, (_, _, learned) in zip(tokens, documents) if learned for w in own)
    n, unit = sum(counts.values()), math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    return {i: (learned, len(own), sum(counts[w] > 0 for w in own), n, sum(math.log10(counts[w] + 0.5) - unit for w in own))
            for own, (i, _, learned) in zip(tokens, documents)}


def check(rows: list, want: dict) -> None:
    assert len(rows) == len(want)
    for i, learned, n_tokens, n_known, n, base, score in rows:
        assert (learned, n_tokens, n_known, n) == want[i][:4]
        assert base == pytest.approx(want[i][4]) and math.isfinite(score) and score <= 1e-6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents(spark, scale):
    documents = pq.read_table(f"{tables(scale)}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    rows = [(r[0], not r[1], *r[2:]) for r in lm.scored_documents(spark, tables(scale)).collect()]
    check(rows, by_counts([(d["doc_id"], d["text"], not held_out(d["doc_id"])) for d in documents]))
    unseen = [r for r in rows if not r[1]]
    assert sum(r[-1] for r in unseen) > sum(r[-2] for r in unseen)


def test_odd_texts_in_many_chunks_and_nothing_to_learn_from(spark):
    rows = odd_documents()
    check(list(map(tuple, lm.score_texts(frame(spark), F.col("doc_id") % 3 != 0).collect())),
          by_counts([(r[0], r[1], r[0] % 3 != 0) for r in rows]))
    check(list(map(tuple, lm.score_texts(frame(spark), F.lit(None).cast("boolean")).collect())),
          by_counts([(r[0], r[1], False) for r in rows]))
    assert lm.score_texts(frame(spark).limit(0), F.lit(True)).count() == 0


def test_model_is_normalised_and_learns_what_follows():
    draw = random.Random(4)
    numbers, counts = [], []
    for _ in range(4000):  # one word is mostly followed by the next
        own = [draw.randrange(1, 6)]
        while len(own) < 12:
            own.append(own[-1] % 5 + 1 if draw.random() < 0.9 else draw.randrange(1, 6))
        numbers += [*own, 0]
        counts.append(len(own) + 1)
    numbers, counts = np.array(numbers, np.int32), np.array(counts)
    vocabulary = lm.Vocabulary(np.array([-1, 1, 2, 3, 4, 5]), np.bincount(numbers, minlength=6 + lm.ENDINGS), np.full(lm.ENDINGS, 0.5))
    assert vocabulary.end == 0
    model, context = lm.BilinearModel(vocabulary), lm.contexts(numbers, counts, 0)
    assert context[:3].tolist() == [[0, 0, 0], [numbers[0], 0, 0], [numbers[1], numbers[0], 0]]
    assert context[13].tolist() == [0, 0, 0]
    before = model.log_chances(context, numbers).mean()
    for i in range(3):
        model.learn(context, numbers, np.random.default_rng(i))
    assert model.log_chances(context, numbers).mean() > before + 0.4
    every = np.arange(len(vocabulary.counts), dtype=np.int32)
    assert np.exp(model.log_chances(np.repeat(context[5:6], len(every), 0), every)).sum() == pytest.approx(1, abs=1e-4)
