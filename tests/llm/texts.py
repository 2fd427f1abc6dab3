"""Small tables of invented texts, with the odd rows every operator must take."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(words: int, seed: int) -> str:
    """Made-up sentences; equal seeds give equal texts."""
    r = random.Random(seed)
    text = ""
    for i in range(words):
        word = "".join(r.choice(["an", "the", "ri", "on", "é", "Ma", "st"]) for _ in range(r.randint(1, 4)))
        text += word + ("." if i % 9 == 8 else "") + ("\n" if i % 23 == 22 else " ")
    return text


def edited(text: str, at: int) -> str:
    words = text.split(" ")
    words[at] = "changed"
    return " ".join(words)


def odd_documents() -> list[tuple]:
    """(doc_id, text, source, _text, _chunk, n): the last three only have clashing names."""
    base, passage = prose(150, 1), prose(60, 2)
    texts = [
        base, edited(base, 40), edited(edited(base, 40), 90), base.upper(), base, None, "", " \n\t ", "one two three",
        "one two three", prose(120, 3) + passage, prose(100, 4) + passage + prose(30, 5), prose(9000, 6),
        "x" * 50_000, "same line here\n" * 40, prose(80, 7) + "\xa0  end <|endoftext|> 's", "a",
        "$$$ | " * 60, passage,
    ]
    return [(10 + i, t, [None, "b", "a", "c"][i % 4], "other", "other", i) for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, source string, _text string, _chunk string, n long"


def frame(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA).repartition(3)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")
