"""URL filtering with written rules and a listed set of hosts.

Rules name a host and a path prefix; the longest fitting one decides.  Other
URLs are judged by whether their host is listed.  A Bloom filter holds the
listed hosts; a second one holds those hosts of the corpus that the first lets
through by mistake; a third one the listed hosts that the second catches, and
so on until no mistake is left.  As the filters were built against every host
of the corpus, their answer is exact, and no URL takes part in a join.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import written

HASHES = 4
#: Bits for each key of a level, and the most keys of a level (about 60 MB).
BITS_PER_KEY, MOST_KEYS = 12, 40_000_000

#: (verdict, host, path): a rule fits the host, its subdomains, and paths that start with the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: Words in a host's name that put it on the list.
LISTED_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule (as host and path in one) and its verdict; NULL where none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name, verdict = F.when(fits, rule_host + rule_path).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def _places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def _passes(key: Column, level: int, words: list[int]) -> Column:
    held = F.from_json(F.lit(json.dumps(words)), "array<bigint>")
    tests = [F.getbit(F.get(held, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1 for p in _places(key, level, 64 * len(words))]
    return reduce(lambda a, b: a & b, tests)


def cascade(keys: DataFrame) -> list[list[int]]:
    """Filters over ``keys`` (key, listed: boolean; each key once) that together answer exactly for every one of them."""
    levels: list[list[int]] = []
    inside, outside = keys.where("listed").select("key"), keys.where("NOT listed").select("key")
    while n := inside.count():
        if n > MOST_KEYS:
            raise ValueError(f"{n} listed keys are more than a filter of bounded size holds; list them by domain instead")
        level, size = len(levels), -(-n * BITS_PER_KEY // 64)
        place = F.explode(F.array(*_places(F.col("key"), level, 64 * size))).alias("place")
        rows = (
            inside.select(place)
            .groupBy(F.floor(F.col("place") / 64).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 AS int))")).alias("bits"))
            .collect()
        )
        words = [0] * size
        for r in rows:
            words[r["word"]] = r["bits"]
        levels.append(words)
        mistaken = written(outside.where(_passes(F.col("key"), level, words)), "mistaken-keys")
        inside, outside = mistaken, inside
    return levels


def is_listed(key: Column, levels: list[list[int]]) -> Column:
    """Whether a key of the universe that ``levels`` was built over is listed."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        answer = F.when(_passes(key, level, levels[level]), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def judged(pages: DataFrame, listed: DataFrame | Column, rules: Sequence[tuple[str, str, str]] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict of each URL.

    ``listed`` is a table with the listed hosts in its column ``host``, in any
    case and as often as they come, or a condition on the column ``key``, a
    host, that says whether the host is on the list.  NULL URLs and those without ``://`` have an
    empty host and path, which no rule fits.  Columns of ``pages`` that have
    one of the new names are replaced.
    """
    host, path = url_parts(F.col(url))
    hosts = pages.select(host.alias("key")).distinct()
    if isinstance(listed, DataFrame):
        names = listed.select(F.translate("host", ascii_uppercase, ascii_lowercase).alias("key")).distinct()
        hosts, listed = hosts.join(names.withColumn("on_list", F.lit(True)), "key", "left"), F.col("on_list")
    keys = written(hosts.select("key", F.coalesce(listed, F.lit(False)).alias("listed")), "hosts")
    levels = cascade(keys)
    name, verdict = rule_for(host, path, rules)
    return pages.withColumns(
        {"host": host, "path": path, "rule": name, "verdict": F.coalesce(verdict, F.when(is_listed(host, levels), "block").otherwise("allow"))}
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on the URL of every one of ``pages``."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    listed = F.exists(F.split("key", "[.-]"), lambda part: part.isin(*LISTED_WORDS))
    return judged(pages, listed).select("page_id", "host", "path", "rule", "verdict")
