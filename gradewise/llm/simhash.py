"""64-bit SimHash fingerprints and the search for those within a few bits of each other.

Terms are pairs of adjacent words. The hash of each votes for or against every bit, with
a weight that grows with the term's length; a bit is set if the votes for it prevail, so
texts that share most of their terms share most bits. Everything is built-in column
functions: text stays in the JVM, and partial sums of votes are all that is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
HEAVIEST = 16  # weight of a term is its bytes, up to this
# Votes for four bits are summed in one long, 16 bits each, of which the highest is spare, as
# the long has a sign. So many terms cannot overflow.
LANE = 16
TERMS_PER_SUM = (2 ** (LANE - 1) - 1) // HEAVIEST
_LANES = sum(1 << (LANE * i) for i in range(BITS // LANE))

_SPACES = " \t\n\v\f\r"


def _terms(text: Column) -> Column:
    """Adjacent words as an array of pairs; the last word is paired with null."""
    words = F.split(F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(_SPACES)), r"[\x20\x09-\x0D]+")
    return F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.size(words)).alias("b"))


def fingerprints(df: DataFrame, id_cols: Sequence[str], text_col: str = "text") -> DataFrame:
    """The fingerprint of every text: ``id_cols`` and ``fingerprint`` (a long).

    ``id_cols`` must tell rows apart; rows equal in all of them are taken as one text.
    Equal texts have equal fingerprints. A null text counts as empty, and texts without
    words have fingerprint 0. Other columns are ignored.
    """
    terms = df.select(*id_cols, F.posexplode(_terms(F.col(text_col))).alias("_at", "_term"))
    a, b = F.col("_term")["a"], F.col("_term")["b"]
    votes = terms.select(
        *id_cols,
        F.floor(F.col("_at") / TERMS_PER_SUM).alias("_part"),
        F.xxhash64(a, b).alias("_hash"),
        F.least(F.octet_length(a) + F.coalesce(F.octet_length(b), F.lit(0)), F.lit(HEAVIEST)).cast("long").alias("_weight"),
    )
    sums = votes.groupBy(*id_cols, "_part").agg(
        F.sum("_weight").alias("_all"),
        *[
            F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(_LANES)) * F.col("_weight")).alias(f"_s{i}")
            for i in range(LANE)
        ])
    votes_for = lambda bit: F.shiftrightunsigned(f"_s{bit % LANE}", bit // LANE * LANE).bitwiseAND(F.lit(2**LANE - 1))
    totals = sums.groupBy(*id_cols).agg(
        F.sum("_all").alias("_all"), *[F.sum(votes_for(i)).alias(f"_v{i}") for i in range(BITS)])
    value = lambda bit: (1 << bit) - (1 << BITS if bit == BITS - 1 else 0)
    bits = [F.when(2 * F.col(f"_v{i}") > F.col("_all"), F.lit(value(i))).otherwise(F.lit(0).cast("long")) for i in range(BITS)]
    return totals.select(*id_cols, reduce(lambda x, y: x.bitwiseOR(y), bits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def _blocks(radius: int) -> list[tuple[int, int]]:
    """Lowest bit and width of ``radius + 2`` blocks of a fingerprint."""
    n = radius + 2
    edges = [BITS * i // n for i in range(n + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a query and an index fingerprint that differ in at most ``radius`` bits.

    Both tables have a column ``fingerprint``; equal and null ones are taken once.
    Returns ``query, found, distance``, pairs of equal fingerprints included. Of
    ``radius + 2`` blocks at least two agree in such a pair, so the index is copied into a
    table for each choice of two, keyed on those blocks' bits, and probed by key.
    """
    blocks = _blocks(radius)
    choices = list(combinations(range(len(blocks)), 2))

    def keyed(df: DataFrame, name: str) -> DataFrame:
        f = F.col(name)
        part = [F.shiftrightunsigned(f, low).bitwiseAND(F.lit((1 << width) - 1)) for low, width in blocks]
        tables = F.array(*[
            F.struct(F.lit(t).alias("table"), F.call_function("shiftleft", part[i], F.lit(32)).bitwiseOR(part[j]).alias("key"))
            for t, (i, j) in enumerate(choices)])
        rows = df.select(F.col("fingerprint").alias(name)).filter(f.isNotNull()).distinct()
        return rows.select(name, F.explode(tables).alias("_k")).select(name, "_k.*")

    apart = F.col("query").bitwiseXOR(F.col("found"))
    agrees = [apart.bitwiseAND(F.lit(((1 << width) - 1 << low) - (1 << BITS if low + width == BITS else 0))) == 0 for low, width in blocks]
    first = reduce(  # a pair that agrees in more blocks is reported by its first table only
        lambda rest, t: F.when(agrees[choices[t][0]] & agrees[choices[t][1]], t).otherwise(rest),
        reversed(range(len(choices))), F.lit(-1))
    q, x = keyed(queries, "query"), keyed(index, "found")
    near = (q["table"] == x["table"]) & (q["key"] == x["key"]) & (F.bit_count(apart) <= radius) & (first == q["table"])
    return q.join(x, near).select("query", "found", F.bit_count(apart).alias("distance"))


def count_near(some: DataFrame, everyone: DataFrame, id_col: str = "doc_id", radius: int = 3) -> DataFrame:
    """How many other rows of ``everyone`` have a fingerprint within the radius of each row of
    ``some``, equal ones included: ``id_col, n_near``.

    Both tables have ``id_col`` and ``fingerprint``, and ``everyone`` holds the rows of ``some``.
    Rows are counted by fingerprint first, so copies of one text are looked up once.
    """
    holders = everyone.groupBy(F.col("fingerprint").alias("found")).agg(F.count("*").alias("n"))
    near = (
        within_radius(some, everyone, radius).join(holders, "found")
        .groupBy(F.col("query").alias("fingerprint")).agg((F.sum("n") - 1).alias("n_near")))
    return some.select(id_col, "fingerprint").join(near, "fingerprint").select(id_col, "n_near")
