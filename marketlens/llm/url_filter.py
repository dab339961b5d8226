"""Exact URL blocking with a cascade of Bloom filters.

The first filter holds the listed keys.  Some unlisted keys of the corpus pass
it by chance; the next filter holds those.  Listed keys that pass the second by
chance go into a third, and so on, until a level lets nothing through wrongly.
A key is listed exactly when the first level that rejects it has an even number.
Because every key of the corpus took part, the answer is exact for all of them,
and a lookup needs no join: the filters are constants in the query.  Each level is
made just exact enough for the keys that it must keep out, so the cascade grows
with the list, and only with the logarithm of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.stored import stored

#: Largest filter that is made a constant, in bits (8 MB).
MAX_BITS = 1 << 26


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _places(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]


def _bloom_filter(keys: DataFrame, others: DataFrame, level: int) -> tuple[int, int, list[int]]:
    """Size in bits, hashes per key and the 64-bit words of a filter that holds ``keys.key``.

    About half as many of the ``others`` pass by chance as there are keys.
    """
    held, kept_out = keys.count(), others.count()
    hashes = 1 + max(1, math.ceil(math.log2(max(kept_out, 1) / held)))
    bits = 64 * math.ceil(held * hashes / math.log(2) / 64)
    if bits > MAX_BITS:
        raise ValueError(f"a filter of {bits} bits exceeds {MAX_BITS}; split the list by host hash")
    places = keys.select(F.explode(F.array(*_places(F.col("key"), level, bits, hashes))).alias("place"))
    words = places.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")
    )
    filled = [0] * (bits // 64)
    for row in words.collect():
        filled[row["word"]] = row["bits"]
    return bits, hashes, filled


def _passes(key: Column, level: int, bits: int, hashes: int, words: list[int]) -> Column:
    table = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")
    found = [F.expr("true")]
    for place in _places(key, level, bits, hashes):
        word = F.get(table, F.floor(place / 64).cast("int"))
        found.append(F.getbit(word, (place % 64).cast("int")) == 1)
    out = found[0]
    for each in found[1:]:
        out = out & each
    return out


class FilterCascade:
    """Exact membership of every key in ``universe`` in ``listed``, as a column."""

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        """Both tables have a column ``key``; NULL keys are never listed."""
        listed = stored(listed.select("key").dropna().distinct(), "listed-keys")
        universe = universe.select("key").dropna().distinct()
        others = stored(universe.join(listed, "key", "left_anti"), "other-keys")
        self.levels: list[tuple[int, int, list[int]]] = []
        inside, outside = listed, others
        while not inside.isEmpty():
            level = len(self.levels)
            self.levels.append(_bloom_filter(inside, outside, level))
            wrong = outside.filter(_passes(F.col("key"), level, *self.levels[level]))
            inside, outside = stored(wrong, f"cascade-{level}"), inside

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for every key of the universe, false for NULL."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(_passes(key, level, *self.levels[level]), answer).otherwise(level % 2 == 1)
        return F.coalesce(key.isNotNull() & answer, F.lit(False))


def _candidates(host: Column, path: Column, lengths: list[int]) -> Column:
    """All rule keys that could fit: the host and each parent domain, with each path prefix."""
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.array_compact(
        F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths), F.lit(None).cast("string"))
    )
    return F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p)))))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the ``page_id`` of every row of ``pages``.

    ``rules`` has ``host, path, verdict`` (``allow`` or ``block``).  A rule fits its
    host and all subdomains when the url's path starts with the rule's; the longest
    fitting rule wins.  Where none fits, urls of the listed ``blocked_hosts.host``
    and their subdomains are blocked and all others allowed.  A url that is NULL or
    has no ``://`` has an empty host and path.  Repeated rows are judged alike.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keys = rules.select(F.concat(F.lower("host"), "path").alias("key"), F.length("path").alias("n"), "verdict")
    lengths = sorted({0, *(row["n"] for row in keys.select("n").distinct().collect())})
    urls = stored(urls.withColumn("keys", _candidates(F.col("host"), F.col("path"), lengths)), "urls")
    universe = urls.select(F.explode("keys").alias("key"))
    allowed = FilterCascade(keys.filter("verdict = 'allow'"), universe)
    blocked = FilterCascade(keys.filter("verdict = 'block'"), universe)
    listed = FilterCascade(blocked_hosts.select(F.lower("host").alias("key")), universe)

    def longest(cascade: FilterCascade) -> Column:
        fitting = F.filter("keys", cascade.contains)
        return F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("n"), key.alias("rule"))))

    allow, block = F.col("allow_rule"), F.col("block_rule")
    wins = F.coalesce(allow.n, F.lit(-1)) >= F.coalesce(block.n, F.lit(-1))
    judged = urls.withColumns({"allow_rule": longest(allowed), "block_rule": longest(blocked)})
    by_list = F.when(F.exists("keys", listed.contains), "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.when(wins, allow.rule).otherwise(block.rule).alias("rule"),
        F.when(allow.isNull() & block.isNull(), by_list).when(wins, "allow").otherwise("block").alias("verdict"),
    )


def hosts_with_words(pages: DataFrame, words: list[str]) -> DataFrame:
    """Distinct hosts of ``pages`` that have one of ``words`` between dots or hyphens."""
    hosts = pages.select(url_host(F.col("url")).alias("host")).distinct()
    return hosts.filter(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words))))
