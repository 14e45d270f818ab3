"""Exact URL lists as cascades of Bloom filters.

The first filter holds the listed keys. The second holds those keys of the
corpus that the first lets through by mistake, the third the listed keys that
the second wrongly holds, and so on until a level makes no mistake. As all
keys that will ever be asked about are known, the answer is exact, and asking
takes no join: the filters are constants of the query.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragweave.session import checkpoint

BITS_PER_KEY = 10
HASHES = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class BloomFilter:
    """``bits`` bits as base64 text; ``level`` seeds the hashes."""

    text: str
    bits: int
    level: int

    def holds(self, key: Column) -> Column:
        table = F.unbase64(F.lit(self.text))
        found = F.lit(True)
        for place in _places(key, self.bits, self.level):
            byte = F.conv(F.hex(F.substring(table, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
            found = found & (F.getbit(byte, (7 - place % 8).cast("int")) == 1)
        return found


def _places(key: Column, bits: int, level: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def bloom_filter(keys: DataFrame, level: int) -> BloomFilter:
    """A filter over the column ``key``. Its size follows the number of keys,
    so that every level passes on a few hundredths of what it is asked."""
    bits = -(-max(keys.count() * BITS_PER_KEY, 64) // 64) * 64
    words = (keys.select(F.explode(F.array(*_places(F.col("key"), bits, level))).alias("place"))
             .groupBy(F.floor(F.col("place") / 64).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (63 - F.col("place") % 64).cast("int"))).alias("value")).collect())
    table = bytearray(bits // 8)
    for word in words:
        table[8 * word["word"]:8 * word["word"] + 8] = word["value"].to_bytes(8, "big", signed=True)
    return BloomFilter(base64.b64encode(bytes(table)).decode(), bits, level)


@dataclass
class FilterCascade:
    levels: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed; null and unknown lists: false."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for number in range(len(self.levels) - 1, -1, -1):
            answer = F.when(self.levels[number].holds(key), answer).otherwise(F.lit(number % 2 == 1))
        return F.coalesce(answer & key.isNotNull(), F.lit(False))


def build_cascade(listed: DataFrame, universe: DataFrame) -> FilterCascade:
    """A cascade for the column ``key`` of ``listed``, exact for every key of
    ``universe`` and of ``listed``. An empty list gives no level and contains
    nothing. Repeated and null keys do no harm."""
    inside = checkpoint(listed.select("key").where("key is not null").distinct())
    outside = universe.select("key").where("key is not null").distinct().join(inside, "key", "left_anti")
    levels: list[BloomFilter] = []
    while not inside.isEmpty():
        levels.append(bloom_filter(inside, len(levels)))
        inside, outside = checkpoint(outside.where(levels[-1].holds(F.col("key")))), inside
    return FilterCascade(levels)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_suffixes(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], blocked_names: list[str],
                id_col: str = "page_id", url_col: str = "url", blocked_hosts: DataFrame | None = None) -> DataFrame:
    """(id_col, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` are (verdict, host, path) and fit a host, its subdomains and all
    paths that start with theirs; the longest one decides. Where none fits,
    the hosts in the column ``host`` of ``blocked_hosts``, their subdomains and
    hosts with one of ``blocked_names`` in a label are blocked and others
    allowed. Null URLs and URLs without ``://`` have an empty host and path,
    which no rule fits, and are allowed.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select(F.col(id_col), F.col(url_col).alias("url")).select(id_col, host.alias("host"), path.alias("path"))
    suffixes = _host_suffixes(F.col("host"))
    starts = [F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted({len(p) for _, _, p in rules})]
    keys = F.flatten(F.transform(suffixes, lambda s: F.array(*[F.concat(s, start) for start in starts])))
    asked = parsed.withColumn("keys", F.filter(keys, lambda k: k.isNotNull()) if rules else F.array().cast("array<string>"))

    spark = pages.sparkSession
    table = spark.createDataFrame([(h + p, v) for v, h, p in rules], "key string, verdict string")
    ruled = build_cascade(table, asked.select(F.explode("keys").alias("key")))
    blocking = build_cascade(table.where("verdict = 'block'"), table)
    hosts = asked.groupBy(F.col("host").alias("key")).agg(F.count("*").alias("n"))
    names = "|".join(blocked_names)
    listed = hosts.where(F.col("key").rlike(rf"(^|[.-])({names})([.-]|$)") if names else F.lit(False)).select("key")
    if blocked_hosts is not None:
        known = blocked_hosts.select(F.translate(F.trim("host"), _UPPER, _LOWER).alias("suffix")).where("suffix != ''")
        listed = listed.union(hosts.select("key", F.explode(_host_suffixes(F.col("key"))).alias("suffix"))
                              .join(known, "suffix", "left_semi").select("key"))
    spam = build_cascade(listed, hosts)

    fitting = F.filter("keys", ruled.contains)
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))
    judged = asked.withColumn("rule", longest["key"])
    block = F.when(F.col("rule").isNotNull(), blocking.contains(F.col("rule"))).otherwise(spam.contains(F.col("host")))
    return judged.select(id_col, "host", "path", "rule", F.when(block, "block").otherwise("allow").alias("verdict"))
