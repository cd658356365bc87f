"""URL rules looked up in Bloom filter cascades, without a join of pages and rules.

A rule is a host and the start of a path, and fits the host with all its subdomains. Every
page offers the keys that a rule could have to fit it. All keys of all pages are known when
the filters are built, so the keys that one filter lets through wrongly go into the next,
and so on until none is left: for these pages the answers are exact.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import materialize
from ledgerlens.sources.tables import table_path

#: Rules of the stored pages: host, start of the path, verdict.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Largest filter that is sent with a task. Lists that need a larger one are joined with the keys.
MAX_FILTER_BYTES = 8 << 20


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty when it is null or lacks ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Keys of all rules that would fit, longest first; of equally long ones, the longer host first."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))

    def of_length(n: int) -> Column:
        start = F.substring(path, 1, n)
        keys = F.transform(hosts, lambda h: F.struct((-n - F.length(h)).alias("a"), (-F.length(h)).alias("b"), F.concat(h, start).alias("key")))
        return F.filter(keys, lambda _: F.length(path) >= n)

    fitting = map(of_length, path_lengths)
    return F.transform(F.array_sort(F.concat(*fitting)), lambda x: x["key"])


@dataclass
class _Filter:
    bits: int
    seeds: list[int]
    content: bytes = b""

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(seed), key), F.lit(self.bits)) for seed in self.seeds]

    def has(self, key: Column) -> Column:
        found = F.lit(True)
        for at in self.positions(key):
            byte = F.conv(F.hex(F.substring(F.lit(self.content), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
            found = found & (F.getbit(byte, (at % 8).cast("int")) == 1)
        return found


@dataclass
class Cascade:
    """Membership of a list, exact for every key of the universe that it was built over."""

    filters: list[_Filter] = field(default_factory=list)

    def contains(self, key: Column) -> Column:
        found = F.lit(False)
        for level in reversed(self.filters):
            found = level.has(key) & ~found
        return found


def _sized(n_keys: int, rate: float, level: int) -> _Filter:
    """An empty Bloom filter for so many keys with about this rate of false positives."""
    hashes = max(1, round(-math.log2(rate)))
    return _Filter(8 * math.ceil(n_keys * hashes / math.log(2) / 8 + 1), [1000 * level + i for i in range(hashes)])


def _fill(made: _Filter, keys: DataFrame) -> None:
    """Marks the ``key`` column. Tasks build the content in blocks of equal size; blocks without marks are zeros."""
    at = F.col("at") + 1
    blocks = (keys.select(F.explode(F.array(*made.positions(F.col("key")))).alias("at"))
              .groupBy(F.bitmap_bucket_number(at).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")))
    found = {row["block"]: bytes(row["bits"]) for row in blocks.collect()}  # MAX_FILTER_BYTES in all, at most
    size = len(next(iter(found.values())))
    made.content = b"".join(found.get(i + 1, bytes(size)) for i in range(math.ceil(made.bits / 8 / size)))


def _listed_keys(universe: DataFrame, listed: DataFrame) -> DataFrame:
    """The keys of the universe that are listed."""
    return materialize(universe.join(F.broadcast(listed) if listed.limit(10_001).count() <= 10_000 else listed, "key", "left_semi"), "listed-keys")


def build_cascade(universe: DataFrame, inside: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> Cascade | None:
    """Filters over distinct keys (column ``key``): those of ``inside``, then in turn those let through wrongly.

    None if a filter would be larger than ``max_bytes``.
    """
    outside = universe.join(inside, "key", "left_anti")
    n_inside, n_outside, cascade = inside.count(), universe.count(), Cascade()
    while n_inside:
        level = _sized(n_inside, min(0.5, n_inside / max(n_outside, 1)), len(cascade.filters))
        if level.bits / 8 > max_bytes:
            return None
        _fill(level, inside)
        cascade.filters.append(level)
        passed = materialize(outside.where(level.has(F.col("key"))), "passed-keys")
        inside, outside = passed, inside
        n_inside, n_outside = passed.count(), n_inside
    return cascade


def _judged_by_join(urls: DataFrame, keys: Column, blocked: DataFrame, allowed: DataFrame) -> DataFrame:
    """``_url, rule, verdict`` of each different URL that a rule fits, for lists of any length."""
    verdicts = blocked.withColumn("verdict", F.lit("block")).unionByName(allowed.withColumn("verdict", F.lit("allow")))
    offered = urls.select("_url", F.posexplode(keys).alias("place", "key")).join(verdicts, "key")
    return offered.groupBy("_url").agg(F.min(F.struct("place", "key", "verdict")).alias("best")).select("_url", F.col("best.key").alias("rule"), "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to the pages, replacing columns of these names.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block), each rule once. The
    longest rule that fits decides; a URL that no rule fits is allowed, with a null rule. Null
    and empty URLs have an empty host and path. Without rules every page is allowed. Lists whose filters would
    exceed ``max_filter_bytes`` are joined with the different URLs instead, with the same result.
    """
    host, path = host_and_path(url)
    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    lengths = sorted(row[0] for row in rules.select(F.length("path")).distinct().collect())
    if not lengths:
        return pages.select(*rest, host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    keys = pages.select(F.explode(rule_keys(host, path, lengths)).alias("key")).distinct()
    universe = materialize(keys, "url-keys")
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict")
    inside = [_listed_keys(universe, listed.where(F.col("verdict") == kind).select("key").distinct()) for kind in ("block", "allow")]
    blocked, allowed = (build_cascade(universe, keys, max_filter_bytes) for keys in inside)
    if blocked is None or allowed is None:
        url_host, url_path = host_and_path("_url")
        ruled = _judged_by_join(pages.select(F.col(url).alias("_url")).distinct(), rule_keys(url_host, url_path, lengths), *inside)
        kept = pages.select(F.struct(*rest).alias("_page"), host.alias("host"), path.alias("path"), F.col(url).alias("_of"))
        return kept.join(ruled, F.col("_of") == F.col("_url"), "left").select("_page.*", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    fits = F.filter(rule_keys(host, path, lengths), lambda key: blocked.contains(key) | allowed.contains(key))
    judged = pages.select(*rest, host.alias("host"), path.alias("path"), F.get(fits, F.lit(0)).alias("rule"))
    return judged.withColumn("verdict", F.when(F.col("rule").isNotNull() & blocked.contains(F.col("rule")), "block").otherwise("allow"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every stored page, with its host, path and deciding rule."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")).drop("url")
