"""Running a function over the texts of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.llm.words import words_of


def release_memory() -> None:
    """Give back what earlier tables took. Python processes outlive their tasks and would keep it."""
    pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    id_col: str,
    text_col: str,
    columns: str,
    rows: Callable[[pa.Array, pa.Array], Iterator[list]] | None = None,
    start: Callable[[], Callable[[pa.Array, pa.Array], Iterator[list]]] | None = None,
) -> DataFrame:
    """Make rows from texts with ``rows(ids, texts)``, which yields lists of columns.

    The result has ``id_col`` and then ``columns`` (a DDL string); other columns of
    ``df`` are not read. ``rows`` runs inside tasks and keeps at most a batch in memory. If it
    needs something for a whole task, ``start`` makes it; both are let go with the task.
    """
    schema = T.StructType([df.schema[id_col], *T.StructType.fromDDL(columns)])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        make = start() if start else rows
        for batch in batches:
            for made in make(batch.column(0), batch.column(1)):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in made], names=names)

    source = df.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    return source.mapInArrow(run, schema)


@F.arrow_udf(T.LongType())
def _word_count(texts: pa.Array) -> pa.Array:
    counts = [w.counts for w in words_of(texts)]
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())


def word_count(text: Column) -> Column:
    """Words of a text, split at spaces and the control characters tab to carriage
    return; a null text has none."""
    return _word_count(text.cast("string"))
