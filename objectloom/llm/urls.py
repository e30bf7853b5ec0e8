"""Allow and block rules for urls, answered by a cascade of Bloom filters.

A Bloom filter over the listed keys never misses one but also passes some
others. All keys of the corpus are known, so a second filter can hold exactly
those others, a third the listed keys that the second passes, and so on until
nothing is wrong any more. Urls of that corpus then get exact answers from a
few small filters inside a plain expression, without a join.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objectloom.llm.components import saved
from objectloom.sources.tables import read_table

# What a rule list may hold at most: its filters travel with every task.
MOST_RULES = 2_000_000
WORD = 64


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for ``host`` and its subdomains, below ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def key(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case (A-Z); empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``.
    The first ``://`` counts, also where a later part holds another url."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^(?>.*?://)[^/?#]*(/[^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every key that could name this url: the host or a domain above it, with
    the start of the path at each length that rules use; longest first."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = [F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(lengths, reverse=True)]
    keys = F.flatten(F.transform(domains, lambda d: F.array(*(F.concat(d, s) for s in starts))))
    return F.array_compact(keys)


@dataclass(frozen=True)
class BloomFilter:
    words: tuple[int, ...]
    hashes: int
    seed: int

    def positions(self, key: Column) -> list[Column]:
        return bit_positions(key, len(self.words) * WORD, self.hashes, self.seed)

    def passes(self, key: Column) -> Column:
        """Whether ``key`` may be among the filter's keys."""
        words = F.from_json(F.lit(str(list(self.words))), "array<bigint>")  # folded to one constant
        found = F.lit(True)
        for at in self.positions(key):
            word = F.get(words, F.floor(at / WORD).cast("int"))
            found &= F.getbit(word, (at % WORD).cast("int")) == 1
        return found


def bit_positions(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * 64 + i)), F.lit(bits)) for i in range(hashes)]


def build_filter(keys: DataFrame, n: int, false_rate: float, seed: int) -> BloomFilter:
    """A filter over the ``n`` rows of ``keys`` (one column, ``key``)."""
    bits = max(1, math.ceil(n * -math.log(false_rate) / math.log(2) ** 2 / WORD)) * WORD
    hashes = max(1, round(bits / n * math.log(2))) if n < bits else 1
    hashes = min(hashes, max(1, round(-math.log2(false_rate))))
    at = keys.select(F.explode(F.array(*bit_positions(F.col("key"), bits, hashes, seed))).alias("at"))
    set_bits = at.groupBy(F.floor(F.col("at") / WORD).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("v"))
    words = [0] * (bits // WORD)
    for r in set_bits.collect():  # bounded by the rule list, see build_cascade
        words[r["word"]] = r["v"]
    return BloomFilter(tuple(words), hashes, seed)


@dataclass(frozen=True)
class FilterCascade:
    """Exact membership for the keys it was built over."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        found = F.lit(len(self.levels) % 2 == 1)
        for i in range(len(self.levels) - 1, -1, -1):
            found = F.when(~self.levels[i].passes(key), F.lit(i % 2 == 1)).otherwise(found)
        return found


def build_cascade(universe: DataFrame, listed: DataFrame) -> FilterCascade:
    """A cascade that tells, for every ``key`` of ``universe``, whether it is in ``listed``.

    The first filter passes about as many other keys as there are listed
    ones, and each further filter halves what is left. All of them together
    take a few bits for each listed key and doubling of the universe.
    """
    keys = universe.where(F.col("key").isNotNull()).distinct()
    inside = saved(keys.join(listed.distinct(), "key", "left_semi"), "listed_keys")
    outside = keys.join(listed, "key", "left_anti")
    levels: list[BloomFilter] = []
    n = inside.count()
    if n:
        rate = min(0.5, max(1e-9, n * math.sqrt(0.5) / max(1, outside.count())))
        levels.append(build_filter(inside, n, rate, 0))
        current, other = saved(outside.where(levels[0].passes(F.col("key"))), "passed_keys"), inside
        while n := current.count():
            levels.append(build_filter(current, n, 0.5, len(levels)))
            current, other = other.where(levels[-1].passes(F.col("key"))), current
    return FilterCascade(tuple(levels))


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """``<id_col>, host, path, rule, verdict`` for every row of ``pages``.

    ``rule`` is the longest rule that fits: its host is the url's or a domain
    above it, and the url's path starts with its path. Where none fits it is
    null and ``verdict`` is ``default``. A null url, or one without ``://``,
    has an empty host and path, which no rule fits. Repeated rows are judged
    each. At most two million rules, since their filters go to every task.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} fit the filters sent to every task")
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    keys = candidate_keys(F.col("host"), F.col("path"), sorted({len(r.path) for r in rules}) or [0])
    # A url's key may name a longer host or a longer path; only keys that occur matter.
    universe = parts.select(F.explode(keys).alias("key")).distinct()
    listed = F.from_json(F.lit(json.dumps([asdict(r) | {"key": r.key} for r in rules])), "array<struct<key:string,verdict:string>>")
    table = pages.sparkSession.range(1).select(F.inline(listed))
    universe = saved(universe, "url_keys")
    named = build_cascade(universe, table.select("key"))
    blocked = build_cascade(universe.join(table, "key", "left_semi"), table.where("verdict = 'block'").select("key"))
    fits = F.filter(keys, named.contains)
    longest = F.array_max(F.transform(fits, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]
    judged = parts.withColumn("rule", longest)
    verdict = F.when(F.col("rule").isNull(), default).when(blocked.contains(F.col("rule")), "block").otherwise("allow")
    return judged.select(id_col, "host", "path", "rule", verdict.alias("verdict"))


SITE_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def run_judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the site rules on every page."""
    return judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
