"""URL filtering by prefix rules and an exact cascade of Bloom filters.

A plain Bloom filter over listed hosts also hits a few hosts that aren't listed.
When every host that will ever be asked is known (the corpus names them all), those
false hits can be encoded too: level 0 holds the listed hosts, level 1 the unlisted
hosts that level 0 hits, level 2 the listed hosts that level 1 hits, and so on until a
level has no false hit.  A host is then listed exactly if the first level that misses
it has an odd number.  The levels are a few bits per host and are looked up by
expressions inside the scan, so pages are neither joined nor shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.storage import ascii_lower, data_table, stored

#: Words that, as a whole part of a host name, mark hosts of gambling, adult and spam sites.
LISTED_NAME_PARTS = ("adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "poker", "porn", "sex", "slots", "spam", "viagra", "xxx")

#: (host and path prefix, verdict).  A rule covers its host and all subdomains; the longest wins.
PATH_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))

#: A cascade larger than this isn't shipped to the tasks; hosts are then joined with the list.
MAX_CASCADE_WORDS = 2_000_000

_KEYS_PER_WORD = 4  # 16 bits for each key
_BITS = 4  # set in one 64-bit word for each key


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What stands after the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules=PATH_RULES) -> tuple[Column, Column]:
    """The longest rule that covers a URL and its verdict, both null if there is none."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):  # later branches are longer and win
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


@dataclass
class Cascade:
    """Levels of (number of words, table of one row with the array of words)."""

    levels: list[tuple[int, DataFrame]]

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for number, (size, words) in reversed(list(enumerate(self.levels))):
            at, mask = _place(key, number, size)
            hit = F.get(words.scalar(), at.cast("int")).bitwiseAND(mask) == mask
            listed = F.when(hit, listed).otherwise(F.lit(number % 2 == 1))
        return listed


def _place(key: Column, level: int, size: int) -> tuple[Column, Column]:
    """The word that a key falls into on a level, and the bits it sets there."""
    mask = F.lit(0).cast("long")
    bits = F.xxhash64(F.lit(level), F.lit("bits"), key)
    for i in range(_BITS):
        bit = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.pmod(F.xxhash64(F.lit(level), F.lit("word"), key), F.lit(size)), mask


def build_cascade(universe: DataFrame, max_words: int = MAX_CASCADE_WORDS) -> Cascade | None:
    """Encode which keys of a universe are listed.

    ``universe`` has one row per distinct, non-null ``key`` and a boolean ``listed``.
    Returns None if a level would exceed ``max_words`` words of 64 bits.
    """
    inside, outside = universe.where("listed").select("key"), universe.where("not listed").select("key")
    levels: list[tuple[int, DataFrame]] = []
    while (count := inside.count()) > 0:
        size = count // _KEYS_PER_WORD + 1
        if size > max_words:
            return None
        at, mask = _place(F.col("key"), len(levels), size)
        filled = inside.groupBy(at.alias("id")).agg(F.bit_or(mask).alias("word"))
        every = inside.sparkSession.range(size).join(filled, "id", "left").select(F.struct("id", F.coalesce("word", F.lit(0).cast("long")).alias("word")).alias("w"))
        words = stored(every.agg(F.sort_array(F.collect_list("w"))["word"].alias("words")), "bloom-level")
        levels.append((size, words))
        hit = F.get(words.scalar(), at.cast("int")).bitwiseAND(mask) == mask
        inside, outside = stored(outside.where(hit), "bloom-false-hits"), inside
    return Cascade(levels)


def listed_hosts(hosts: DataFrame, parts=LISTED_NAME_PARTS) -> DataFrame:
    """Hosts of which a part between dots and hyphens is one of ``parts``."""
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, parts)))).select("host")


def judge_urls(pages: DataFrame, listing: DataFrame, rules=PATH_RULES, max_words: int = MAX_CASCADE_WORDS) -> DataFrame:
    """Allow or block each row's ``url``: by the longest rule that fits, else by its host's listing.

    ``listing`` has distinct listed hosts in column ``host``; hosts that the corpus lacks
    are of no use and left out.  Returns ``page_id, host, path, rule, verdict, listed``
    with one row for each row of ``pages``.  A null URL or one without ``://`` has an
    empty host and path, no rule, and is allowed unless the empty host is listed.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = listing.select("host").where("host is not null").distinct().withColumn("on_list", F.lit(True))
    universe = stored(parts.select("host").distinct().join(known, "host", "left").select(F.col("host").alias("key"), F.coalesce("on_list", F.lit(False)).alias("listed")), "hosts")
    cascade = build_cascade(universe, max_words)
    if cascade is not None:
        judged = parts.withColumn("listed", cascade.contains(F.col("host")))
    else:
        judged = parts.join(universe.where("listed").withColumnRenamed("key", "host"), "host", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_list).alias("verdict"), "listed")


def filter_page_urls(spark, data_dir: str) -> DataFrame:
    """Verdict on every page's URL; the list holds the corpus's hosts with a gambling, adult or spam name part."""
    pages = data_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, listed_hosts(pages.select(url_host(F.col("url")).alias("host")).distinct()))
