"""Judging URLs by host and path rules and by a list of single addresses.

Rules name a host, which stands for all its subdomains, and the start of a path; the
longest one that fits decides. Addresses no rule covers are looked up in a list of
canonical URLs. A blocked Bloom filter of the list, whose size has a fixed limit, lets
through the few that may be listed, and only these take part in an exact hash join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8  # 64-bit words in a block of the filter
MAX_BLOCKS = 1 << 17  # 8 MB of filter at most; longer lists only let more pass to the join
URLS_PER_BLOCK = 32  # 16 bits for each URL
PROBES = 4  # words of its block in which a URL sets a bit

_ADDRESS = r"^.*?://([^/?#]*)([^?#]*)"
_TRACKING = r"(?:^|&)(?:utm_[^&=]*|ref|fbclid|gclid)(?:=[^&]*)?"


def _lower_ascii(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Host and port after the first ``://``, lower-case; empty if there is none."""
    return F.coalesce(_lower_ascii(F.regexp_extract(url, "(?s)" + _ADDRESS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, "(?s)" + _ADDRESS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, fragment, ``www.``, final
    slash or tracking parameters, and a lower-case host. Null without a host."""
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), "^&", "")
    text = F.concat(
        host, F.regexp_replace(url_path(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(host != "", text)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct ``rule, verdict``, or null.

    A rule is a verdict and a string such as ``example.org/es/``: a host, which also
    stands for its subdomains, and the path's start from the first slash on.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _bit(key: Column, i: int) -> tuple[Column, Column]:
    """The word of a block and the bit in it that probe ``i`` of a URL stands for."""
    return (F.pmod(F.xxhash64(F.lit(2 * i + 1), key), F.lit(WORDS)).cast("int"),
            F.pmod(F.xxhash64(F.lit(2 * i + 2), key), F.lit(64)).cast("int"))


def _mask(key: Column, word: int) -> Column:
    mask = F.lit(0).cast("long")
    for i in range(PROBES):
        at, bit = _bit(key, i)
        mask = mask.bitwiseOR(F.when(at == word, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))
    return mask


def bloom_blocks(keys: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """A blocked Bloom filter as a table: ``_block`` and its bits ``_w0`` to ``_w7``.
    It has at most ``n_blocks`` rows; blocks without bits are missing."""
    block = F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("_block")
    return keys.groupBy(block).agg(*[F.bit_or(_mask(F.col(key), w)).alias(f"_w{w}") for w in range(WORDS)])


def may_be_listed(urls: DataFrame, key: str, keys: DataFrame, n_listed: int) -> DataFrame:
    """Add ``_possible``: false where the filter of ``keys`` (a column named ``key`` with
    ``n_listed`` values) shows that a URL is not among them, and for a null ``key``."""
    n_blocks = min(MAX_BLOCKS, 1 + n_listed // URLS_PER_BLOCK)
    bloom = F.broadcast(bloom_blocks(keys, key, n_blocks))
    word = F.array(*[F.col(f"_w{w}") for w in range(WORDS)])
    possible = F.lit(True)
    for i in range(PROBES):
        at, bit = _bit(F.col(key), i)
        possible &= F.call_function("shiftright", F.element_at(word, at + 1), bit).bitwiseAND(F.lit(1)) == 1
    return (
        urls.withColumn("_of", F.pmod(F.xxhash64(key), F.lit(n_blocks)))
        .join(bloom, F.col("_of") == F.col("_block"), "left")
        .select(*urls.columns, F.coalesce(possible & F.col(key).isNotNull(), F.lit(False)).alias("_possible")))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], blocklist: DataFrame,
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """Allow or block every URL: ``id_col, host, path, rule, verdict``.

    ``rules`` are ``(verdict, rule)`` pairs, see :func:`fitting_rule`. A URL no rule fits
    is blocked if its canonical form is among those of ``blocklist`` (column ``url``), else
    allowed. URLs that are null or have no ``://`` have an empty host and path and are
    allowed. Every input row gives one, repeated rows and null ids too.
    """
    keys = blocklist.select(canonical_url(F.col("url")).alias("_key")).filter("_key IS NOT NULL").distinct()
    url = F.col(url_col).cast("string")
    judged = (
        pages.select(F.col(id_col), url.alias("_url"))
        .select(id_col, "_url", url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"))
        .withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
        .withColumn("_key", F.when(F.col("_rule").isNull(), canonical_url(F.col("_url")))))
    judged = may_be_listed(judged, "_key", keys, keys.count())
    result = lambda verdict: [id_col, "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict")]
    passed = judged.filter("NOT _possible").select(*result(F.coalesce("_rule.verdict", F.lit("allow"))))
    exact = judged.filter("_possible").join(keys.withColumnRenamed("_key", "_listed"), F.col("_key") == F.col("_listed"), "left")
    return passed.union(exact.select(*result(F.when(F.col("_listed").isNotNull(), "block").otherwise("allow"))))
