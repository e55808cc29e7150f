"""Allow and block rules for urls, looked up in a cascade of Bloom filters.

A rule is a host and the start of a path. It fits its host, all subdomains of
it, and every path that starts with its own; the longest fitting rule decides.
So each url has a short list of keys (host suffix + path start), and judging it
means asking which of them are listed.

A single Bloom filter would answer that with false positives. All keys that the
corpus can ask about are known, though, so the false positives can be listed
too: level 1 encodes the listed keys, level 2 the corpus keys that level 1
wrongly accepts, level 3 the listed keys that level 2 wrongly accepts, and so
on until a level makes no mistake. The first level that lacks a key tells
exactly whether it is listed, without a join.
"""

from __future__ import annotations

import sys
from array import array

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Bits a key and hash functions of each level: about 2% false positives.
BITS_PER_KEY = 8
HASHES = 4
#: A cascade is sent to every task (2 MB at this size); longer lists are joined instead.
MAX_CASCADE_KEYS = 2_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    parts = r"^([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(rest, parts, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, parts, 2), F.lit(""))


def _url_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every key a rule for this url could have, longest first."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_distinct(F.transform(F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path)),
                                          lambda n: F.substring(path, F.lit(1), n)))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.struct(
        (-F.length(s) - F.length(p)).alias("order"), F.concat(s, p).alias("key")))))
    return F.transform(F.array_sort(keys), lambda k: k["key"])


class BloomCascade:
    """Exact membership for the keys of ``universe``, as a native column expression."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        """Both frames have one string column ``key``. ``listed`` has at most MAX_CASCADE_KEYS distinct keys."""
        self.levels: list[bytes] = []
        members = stored(listed.distinct())
        others = None
        while (n := members.count()) or not self.levels:
            self._add(members, n)
            if others is None:
                accepted = universe.filter(self._has(0, F.col("key"))).distinct()
                others = accepted.join(listed, "key", "left_anti")
            else:
                others = others.filter(self._has(len(self.levels) - 1, F.col("key")))
            # The next level encodes what this one wrongly accepts, and is checked against what this one encodes.
            members, others = stored(others), members

    def _add(self, members: DataFrame, n: int) -> None:
        words = max(1, -(-n * BITS_PER_KEY // 64))
        bits = F.explode(F.array(*[self._bit(len(self.levels), i, words * 64, F.col("key")) for i in range(HASHES)]))
        filled = (members.select(bits.alias("bit"))
                  .groupBy(F.floor(F.col("bit") / 64).alias("at"))
                  .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("word")))
        level = array("q", bytes(8 * words))
        for row in filled.toLocalIterator():  # as many words as the level has, which MAX_CASCADE_KEYS bounds
            level[row["at"]] = row["word"]
        if sys.byteorder == "big":
            level.byteswap()
        self.levels.append(level.tobytes())

    @staticmethod
    def _bit(level: int, i: int, bits: int, key: Column) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(bits))

    def _has(self, level: int, key: Column) -> Column:
        filled = self.levels[level]
        found = F.lit(True)
        for i in range(HASHES):
            bit = self._bit(level, i, len(filled) * 8, key)
            byte = F.conv(F.hex(F.substring(F.lit(filled), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
            found = found & (F.getbit(byte.cast("long"), (bit % 8).cast("int")) == 1)
        return found

    def contains(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(~self._has(level, key), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = "allow",
               max_cascade_keys: int = MAX_CASCADE_KEYS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the string columns ``verdict`` (allow or block), ``host`` (lower case) and ``path``.
    ``rule`` is the longest fitting rule's host and path, else null; a url that no rule fits gets ``default``. Of equally
    long ones, the first in code point order decides; of rules with the same host and path, block wins. Null urls and urls without ``://`` have an empty host and path, which no
    rule fits. Columns of ``pages`` that have the name of a result column are replaced. An empty table gives no rows.
    """
    rules = stored(rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("length"),
                                (F.col("verdict") == "block").alias("block"))
                   .groupBy("key", "length").agg(F.max("block").alias("block")))
    lengths = sorted(r["length"] for r in rules.select("length").distinct().collect())  # at most one for each length of a path
    host, path = split_url(F.col(url))
    judged = pages.withColumns({"host": host, "path": path})
    keys = _url_keys(F.col("host"), F.col("path"), lengths)
    if not lengths:
        found, blocked = F.lit(None).cast("string"), F.lit(False)
    elif rules.count() <= max_cascade_keys:
        universe = judged.select("host", "path").distinct().select(F.explode(keys).alias("key"))
        listed = BloomCascade(rules.select("key"), universe)
        blocking = BloomCascade(rules.filter("block").select("key"), rules.select("key"))
        judged = judged.withColumn("rule", F.get(F.filter(keys, listed.contains), F.lit(0)))
        found, blocked = F.col("rule"), blocking.contains(F.col("rule"))
    else:
        places = judged.select("host", "path").distinct().select("host", "path", F.explode(keys).alias("key"))
        order = F.struct(-F.length("key"), "key", ~F.col("block"))
        longest = places.join(rules, "key").groupBy("host", "path").agg(F.min_by(F.struct("key", "block"), order).alias("_longest"))
        judged = judged.join(longest, ["host", "path"], "left")
        found, blocked = F.col("_longest.key"), F.col("_longest.block")
    verdict = F.when(found.isNull(), F.lit(default)).when(blocked, F.lit("block")).otherwise(F.lit("allow"))
    return judged.withColumns({"rule": found, "verdict": verdict}).select(
        *[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", "rule", "verdict")
