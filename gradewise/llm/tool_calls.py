"""Linking the tool calls of conversations to their results, in an order that can be run.

Calls and results meet in a hash join on conversation and identifier. A call whose
arguments refer to other calls (``"$id"``) comes after them. Arguments are checked against
the tool's schema, and each call with its result becomes one canonical JSON text.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gradewise import session

TYPES = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
}
MOST_NESTED = 100  # levels that arguments may have
IN_ONE_TASK = 5_000  # calls and references of a conversation that one task puts in order
FEW = 100_000  # longer conversations that are looked up in memory
_CHECKED = "arguments string, error string, refers array<string>"


def canonical_json(value: object) -> str:
    """The same text for equal values: sorted keys, no spaces, characters as they are. A value
    that JSON or Unicode text cannot hold, such as NaN or half a character, is a ValueError."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()
    return text


def _references(value: object, levels: int = MOST_NESTED) -> set[str]:
    if isinstance(value, str):
        return {value[1:]} if value.startswith("$") and len(value) > 1 else set()
    if isinstance(value, dict):
        value = list(value.values())
    if not isinstance(value, list):
        return set()
    if not levels:
        raise RecursionError
    return set().union(*(_references(v, levels - 1) for v in value))


def check_arguments(name: str | None, text: str | None, schemas: Mapping[str, dict]) -> tuple[str | None, str | None, list[str]]:
    """Canonical arguments, the first fault found or None, and the calls referred to.

    A schema has ``properties`` (name to ``{"type": ...}``) and ``required`` names. A
    reference may stand for a value of any type.
    """
    schema = schemas.get(name)
    if schema is None:
        return None, "unknown tool", []
    try:
        value = json.loads(text or "")
        refers, canonical = sorted(_references(value)), canonical_json(value)
    except RecursionError:
        return None, "arguments are nested too deeply", []
    except ValueError:
        return None, "arguments are not JSON", []
    if not isinstance(value, dict):
        return None, "arguments are not an object", []
    error = None
    for key in schema.get("required", []):
        if key not in value:
            error = error or f"missing {key}"
    for key, given in sorted(value.items()):
        wanted = schema.get("properties", {}).get(key)
        if wanted is None:
            error = error or f"unexpected {key}"
        elif wanted.get("type") not in TYPES:
            error = error or f"the schema gives {key} no known type"
        elif not (isinstance(given, TYPES[wanted["type"]]) and (wanted["type"] == "boolean" or not isinstance(given, bool))):
            if not (isinstance(given, str) and given.startswith("$")):
                error = error or f"{key} is not of type {wanted['type']}"
    return canonical, error, refers


def call_levels(refers: Mapping[str, Sequence[str]]) -> dict[str, int]:
    """The level of each call of one conversation, from the calls it refers to: 0 if there are
    none, else one more than the highest of theirs. Calls in a circle, and those that wait for
    one, are missing; references to unknown calls do not count."""
    waits, followers = {}, defaultdict(list)
    for call, needs in refers.items():
        known = {n for n in needs if n in refers}
        waits[call] = len(known)
        for n in known:
            followers[n].append(call)
    levels = {call: 0 for call, n in waits.items() if not n}
    ready = list(levels)
    for call in ready:  # grows while it is gone through; the last call needed has the highest level
        for follower in followers[call]:
            waits[follower] -= 1
            if not waits[follower]:
                levels[follower] = levels[call] + 1
                ready.append(follower)
    return levels


def _levels(calls: DataFrame, path: str) -> DataFrame:
    """``conv_id, call_id, level`` as :func:`call_levels` gives them, for all conversations.

    Tasks go through whole conversations one by one. The few that are too long for that are
    put in order by joins, one round for each level."""
    spark = calls.sparkSession
    calls.groupBy("conv_id").agg(F.sum(F.size("refers") + 1).alias("n")).filter(
        F.col("n") > IN_ONE_TASK).select("conv_id").write.parquet(f"{path}/long")
    long = spark.read.parquet(f"{path}/long")
    n_long = long.count()
    calls = calls.select("conv_id", "call_id", "refers")
    schema = T.StructType([*calls.schema.fields[:2], T.StructField("level", T.IntegerType())])

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, refers = None, {}
        for batch in batches:
            rows = []
            for conv_id, call_id, needs in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != conversation:
                    rows += [(conversation, *found) for found in call_levels(refers).items()]
                    conversation, refers = conv_id, {}
                refers[call_id] = needs
            yield as_batch(rows)
        yield as_batch([(conversation, *found) for found in call_levels(refers).items()])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    types = [f.type for f in to_arrow_schema(schema)]
    short = calls
    if n_long:
        short = calls.join(F.broadcast(long) if n_long <= FEW else long, "conv_id", "left_anti")
    levels = short.repartition("conv_id").sortWithinPartitions("conv_id").mapInArrow(in_order, schema)
    if not n_long:
        return levels
    return levels.unionByName(_levels_by_rounds(calls.join(long, "conv_id", "left_semi"), path))


def _levels_by_rounds(calls: DataFrame, path: str) -> DataFrame:
    """The same for conversations of any length, by one round of joins for each level."""
    spark = calls.sparkSession
    key = ["conv_id", "call_id"]
    links = calls.select(*key, F.explode("refers").alias("needs"))
    known = calls.select("conv_id", F.col("call_id").alias("needs"))
    links.join(known, ["conv_id", "needs"], "left_semi").write.parquet(f"{path}/waiting/0")
    waiting = spark.read.parquet(f"{path}/waiting/0")
    calls.select(*key).join(waiting, key, "left_anti").write.parquet(f"{path}/levels/level=0")
    level = 0
    while True:
        done = spark.read.parquet(f"{path}/levels/level={level}").select("conv_id", F.col("call_id").alias("needs"))
        left = waiting.join(done, ["conv_id", "needs"], "left_anti")
        left.write.parquet(f"{path}/waiting/{level + 1}")
        left = spark.read.parquet(f"{path}/waiting/{level + 1}")
        ready = waiting.select(*key).distinct().join(left, key, "left_anti")
        level += 1
        ready.write.parquet(f"{path}/levels/level={level}")
        waiting = left
        if spark.read.parquet(f"{path}/levels/level={level}").isEmpty():
            return spark.read.parquet(f"{path}/levels")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, dict]) -> DataFrame:
    """Every call with its result: ``conv_id, call_id, turn, level, error, message``.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` and ``results`` has ``conv_id,
    call_id, content``; other columns are ignored, as are rows without a conversation or
    identifier. Of calls that repeat an identifier in a conversation the earliest counts,
    and of results the smallest text. By ``level``, then ``turn``, calls follow all those
    they refer to; it is null for calls that refer to each other in a circle. ``error`` is
    null for a valid call that has a result. ``message`` is canonical JSON.
    """
    path = session.fresh_dir(calls.sparkSession, "tool_calls")
    key = ["conv_id", "call_id"]

    def check(names: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([check_arguments(n, t, schemas) for n, t in zip(names, texts)], columns=["arguments", "error", "refers"])

    checked = F.pandas_udf(check, _CHECKED)
    first = calls.dropna(subset=key).groupBy(*key).agg(F.min(F.struct("turn", "name", "arguments")).alias("c"))
    first.select(*key, "c.turn", "c.name", checked("c.name", "c.arguments").alias("c")).select(
        *key, "turn", "name", "c.*").write.parquet(f"{path}/calls")
    linked = calls.sparkSession.read.parquet(f"{path}/calls")
    contents = results.dropna(subset=key).groupBy(*key).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    levels = _levels(linked, path)

    def write(ids: pd.Series, names: pd.Series, arguments: pd.Series, contents: pd.Series) -> pd.Series:
        return pd.Series([
            canonical_json({"id": i, "name": n, "arguments": json.loads(a) if a else None, "result": c})
            for i, n, a, c in zip(ids, names, arguments, contents)], dtype=object)

    message = F.pandas_udf(write, "string")
    return (
        linked.join(contents, key, "left").join(levels, key, "left")
        .select(
            *key, "turn", "level",
            F.coalesce("error", F.when(F.col("answered").isNull(), "no result")).alias("error"),
            message("call_id", "name", "arguments", "content").alias("message")))
