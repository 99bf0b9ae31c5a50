"""Allow and block lists for web addresses, looked up in cascades of Bloom filters.

The first filter of a cascade holds the listed keys.  The second holds those keys of
the corpus that the first takes for listed by mistake, the third those listed keys
that the second takes for mistakes, and so on until no mistake is left.  A lookup is
then exact for every key of the corpus, and needs no join: the filters are a few
bits a listed key, and each task has them.  Everything is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.llm.storage import stored
from cellguard.session import table

#: A key sets so many bits of a filter that has so many bits a key: about one other key in 40 is taken for listed.
HASHES, BITS_PER_KEY = 4, 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Address rules of the page corpus: a host with its subdomains, the beginning of a path, and what becomes of such pages.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path of an address; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*+([^?#]*)", 1)


class BloomFilter:
    """A set of keys in a few bits each, that may hold others by mistake.

    Its 64-bit words are one array, which a query gets as a scalar subquery: it takes
    one byte a key in each task.
    """

    def __init__(self, keys: DataFrame, n: int, level: int):
        """``keys`` has ``n`` keys as a column ``key``.  Filters of different levels make different mistakes."""
        self.level, self.size = level, n * BITS_PER_KEY // 64 + 1
        at = keys.select(F.explode(F.array(*self.bits(F.col("key")))).alias("bit"))
        words = at.select(F.shiftright("bit", 6).alias("word"), F.expr("shiftleft(1L, cast(bit % 64 as int))").alias("value"))
        blank = keys.sparkSession.range(self.size).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("value"))
        words = words.union(blank).groupBy("word").agg(F.bit_or("value").alias("value"))
        whole = words.agg(F.sort_array(F.collect_list(F.struct("word", "value"))).alias("words"))
        self.words = stored(whole.select(F.col("words.value").alias("words")), "bloom-filter").scalar()

    def bits(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.level * HASHES + i), key), F.lit(self.size * 64)) for i in range(HASHES)]

    def may_have(self, key: Column) -> Column:
        tests = [F.getbit(F.get(self.words, F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1 for bit in self.bits(key)]
        return reduce(Column.__and__, tests)


class Cascade:
    """Exact membership in a set of listed keys, for every key of a corpus."""

    def __init__(self, listed: DataFrame, corpus: DataFrame):
        """``listed`` has the listed keys, and ``corpus`` all keys that will be looked up, as a column ``key``."""
        self.filters: list[BloomFilter] = []
        inside = stored(listed.select("key").where("key is not null").distinct(), "listed-keys")
        outside, n = corpus.select("key"), inside.count()
        while n:
            newest = BloomFilter(inside, n, len(self.filters))
            mistakes = outside.where(newest.may_have(F.col("key")))
            if not self.filters:  # of the corpus, only what passes the first filter is shuffled
                mistakes = mistakes.distinct().join(inside, "key", "left_anti")
            self.filters.append(newest)
            outside, inside = inside, stored(mistakes, "mistaken-keys")
            n = inside.count()

    def has(self, key: Column) -> Column:
        """Is the key listed?  It is if the first filter has it, but for those in the second, but for those in the third..."""
        found = F.lit(bool(self.filters))
        for newest in reversed(self.filters):
            found = newest.may_have(key) & (found if newest is self.filters[-1] else ~found)
        return found


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Find the rule for each page's ``url``, and whether the page is allowed.

    ``rules`` has columns ``host`` (lower case), ``path`` and ``verdict`` (``allow`` or ``block``).  A
    rule fits its host and all subdomains if the path of the address starts with the
    rule's.  The longest rule wins; of equally long ones, that with the longer host.  A
    rule that is listed with both verdicts blocks.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (host and path,
    or null) and ``verdict`` (``otherwise`` where no rule fits).  An address that is null or has
    no ``://`` has an empty host and path, which no rule fits.  Rules with a null are
    left out.  Each pair of a number of host labels and a path length that some rule
    has costs a lookup a page.
    """
    key = F.concat("host", "path")
    rules = rules.where("host <> '' and path is not null and verdict is not null")
    rules = stored(rules.select(key.alias("key"), "verdict", F.size(F.split("host", "[.]")).alias("labels"), F.length("path").alias("length")), "url-rules")
    shapes = [tuple(r) for r in rules.select("labels", "length").distinct().orderBy("labels", "length").collect()]
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not shapes:
        return pages.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))

    def candidate(labels: int, length: int) -> tuple[Column, Column]:
        """The rule of this shape that would fit the address, with its host."""
        own = F.substring_index("host", ".", -labels)
        fits = (F.size(F.split("host", "[.]")) >= labels) & (F.length("path") >= length) & (F.col("host") != "")
        return F.when(fits, F.concat(own, F.substring("path", 1, length))), own

    candidates = [candidate(*shape) for shape in shapes]
    keys = pages.select(F.explode(F.array(*(k for k, _ in candidates))).alias("key")).where("key is not null")
    listed = Cascade(rules, keys)
    blocked = Cascade(rules.where("verdict = 'block'"), rules)
    found = [F.when(listed.has(k), F.struct(F.length(k).alias("length"), F.length(h).alias("host_length"), k.alias("key"))) for k, h in candidates]
    rule = (F.greatest(*found) if len(found) > 1 else found[0])["key"]
    verdict = F.when(F.col("rule").isNull(), otherwise).when(blocked.has(F.col("rule")), "block").otherwise("allow")
    return pages.select("*", rule.alias("rule")).select("*", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the address rules allow into the corpus."""
    return judge_urls(table(spark, sf_dir, "pages"), spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string"))
