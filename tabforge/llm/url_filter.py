"""Allow and block rules for URLs, applied with cascades of Bloom filters instead of joins.

A cascade is exact for every key of the corpus. Its first filter holds the listed keys; the second
holds the corpus keys that pass the first though they are not listed; the third the listed keys that
pass the second; and so on until nothing passes by mistake. Its size follows the length of the list
and the logarithm of the number of corpus keys, so every task can carry it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.storage import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Fits URLs of ``host`` and its subdomains whose path starts with ``path``."""
    host: str
    path: str
    block: bool

    @property
    def key(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class BloomFilter:
    words: tuple[int, ...]
    hashes: int
    seed: int

    def has(self, key: Column) -> Column:
        """Whether all bits of ``key`` are set."""
        bits = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        found = F.lit(True)
        for place in _places(key, len(self.words), self.hashes, self.seed):
            word = F.get(bits, F.floor(place / 64).cast("int"))
            found = found & (F.getbit(word, (place % 64).cast("int")) == 1)
        return found


def _places(key: Column, words: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * 1000 + i)), F.lit(64 * words)) for i in range(hashes)]


def _bloom(keys: DataFrame, count: int, others: int, seed: int) -> BloomFilter:
    """A filter of ``count`` keys that about as many of the ``others`` pass by mistake."""
    hashes = max(1, round(math.log2(max(2.0, others / max(1, count)))))
    words = 1 + math.ceil(count * hashes / math.log(2) / 64)
    places = F.array(*_places(F.col("key"), words, hashes, seed))
    set_bits = (keys.select(F.explode(places).alias("place"))
                .groupBy(F.floor(F.col("place") / 64).alias("word"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).collect())
    found = dict(set_bits)
    return BloomFilter(tuple(found.get(i, 0) for i in range(words)), hashes, seed)


@dataclass(frozen=True)
class Cascade:
    filters: tuple[BloomFilter, ...]

    def lists(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for all keys the cascade was built over."""
        answer = F.lit(False)
        for level in reversed(self.filters):
            answer = level.has(key) & ~answer
        return answer


def build_cascade(universe: DataFrame, listed: list[str]) -> Cascade:
    """A cascade for the listed keys over all distinct keys of ``universe`` (column key, no NULLs)."""
    universe = saved(universe.select("key").distinct(), "url-keys")
    inside = F.col("key").isin(listed) if listed else F.lit(False)
    held, others = universe.where(inside), universe.where(~inside)
    held_count, other_count = held.count(), others.count()
    filters: list[BloomFilter] = []
    while held_count:
        level = _bloom(held, held_count, other_count, len(filters))
        filters.append(level)
        mistaken = saved(others.where(level.has(F.col("key"))), "url-keys")
        held, others = mistaken, held
        held_count, other_count = mistaken.count(), held_count
    return Cascade(tuple(filters))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host after the first '://' with A-Z lower-cased, and path up to '?' or '#'; '' for others."""
    rest = F.when(url.contains("://"), url.substr(F.locate("://", url) + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Host, path, longest fitting rule and verdict for every page.

    A URL fits a rule if its host is the rule's or a subdomain and its path starts with the rule's
    (paths count as written). The longest rule wins; without one, rule is NULL and the page is
    allowed, as only listed keys block. A NULL URL, or one without '://', has no host and path.
    Repeated rows stay.
    """
    host, path = host_and_path(F.col("url"))
    urls = (pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
            .select("id", host.alias("host"), path.alias("path")))
    lengths = sorted({len(rule.path) for rule in rules})
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)),
                      lambda start: start.isNotNull())
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda start: F.concat(h, start))))
    urls = urls.withColumn("keys", keys if rules else F.array().cast("array<string>"))

    listed = build_cascade(urls.select(F.explode("keys").alias("key")), [rule.key for rule in rules])
    spark = pages.sparkSession
    known = spark.createDataFrame([(rule.key,) for rule in rules], "key string")
    blocking = build_cascade(known, [rule.key for rule in rules if rule.block])
    fitting = F.filter("keys", listed.lists)
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("n"), key.alias("key"))))
    judged = urls.withColumn("rule", longest["key"])
    blocked = judged["rule"].isNotNull() & blocking.lists(F.col("rule"))
    return judged.select(F.col("id").alias(id_column), "host", "path", "rule",
                         F.when(blocked, "block").otherwise("allow").alias("verdict"))
