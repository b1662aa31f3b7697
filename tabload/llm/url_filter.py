"""URL rules tested through cascades of Bloom filters, without joining the pages.

A cascade answers exactly whether a key is on a list, for every key that occurs
in the corpus. Its first filter holds the listed keys, its second the other keys
of the corpus that the first wrongly accepts, its third the listed keys that the
second wrongly accepts, and so on until no mistake is left. The filters take a few
bits for each listed key, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabload.llm.storage import SharedTables

BITS_PER_KEY = 12
HASHES = 4


class BloomFilter:
    """A filter over the column ``key`` of a table; its size follows the number of keys."""

    def __init__(self, keys: DataFrame, level: int):
        self.level = level
        self.words = -(-keys.count() * BITS_PER_KEY // 64) or 1
        places = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("place"))
        word = F.shiftright("place", 6).cast("int").alias("word")
        bits = places.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
        held = dict(bits.collect())
        self.bits = F.array(*(F.lit(held.get(i, 0)).cast("long") for i in range(self.words)))

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.level * HASHES + i), key), F.lit(self.words * 64)) for i in range(HASHES)]

    def accepts(self, key: Column) -> Column:
        out = F.lit(True)
        for place in self._places(key):
            out = out & (F.getbit(F.get(self.bits, F.shiftright(place, 6).cast("int")), (place % 64).cast("int")) == 1)
        return out


class Cascade:
    """Exact membership in ``listed`` for all keys of ``corpus``; both have the column ``key``."""

    def __init__(self, listed: DataFrame, corpus: DataFrame):
        tables = SharedTables(listed.sparkSession)
        inside = tables.save(listed.select("key").distinct())
        outside = corpus.join(inside, "key", "left_anti")
        self.filters: list[BloomFilter] = []
        while not inside.isEmpty():
            self.filters.append(BloomFilter(inside, len(self.filters)))
            wrong = tables.save(outside.where(self.filters[-1].accepts(F.col("key"))).select("key").distinct())
            inside, outside = wrong, inside

    def holds(self, key: Column) -> Column:
        out = F.lit(False)
        for level in reversed(self.filters):
            out = level.accepts(key) & ~out
        return out


def with_host_and_path(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of a URL; both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url_column, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": host, "path": F.regexp_extract(url, parts, 2)})


def _rule_keys() -> Column:
    """Every rule that could fit a page: each ending of the host with each folder of the path."""
    hosts = "transform(sequence(1, size(split(host, '[.]'))), i -> concat_ws('.', slice(split(host, '[.]'), i, 1000000)))"
    folders = "transform(filter(sequence(1, length(path)), i -> substring(path, i, 1) = '/'), i -> left(path, i))"
    return F.expr(f"flatten(transform({hosts}, h -> transform({folders}, f -> concat(h, f))))")


def judge_urls(pages: DataFrame, rules: Mapping[str, str], default: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Judge each page by the longest rule that fits its URL.

    ``rules`` maps host and folder, such as ``example.net/en/``, to a verdict. A
    rule fits its host and all subdomains where the path starts with the folder,
    which must end in a slash. Of two fitting rules of one length the one with
    the longer host wins.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (``default`` if none fits). Null URLs and those without ``://``
    fit no rule. One row comes back for each input row, repeated ones included;
    other columns are ignored.
    """
    if bad := [r for r in rules if "/" not in r or not r.endswith("/")]:
        raise ValueError(f"a rule is a host and a folder ending in a slash: {bad[0]!r}")
    spark = pages.sparkSession
    pages = with_host_and_path(pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url")))
    keyed = pages.withColumn("keys", _rule_keys())
    corpus = keyed.select(F.explode("keys").alias("key"))
    cascades = {
        verdict: Cascade(spark.createDataFrame([(r,) for r, v in rules.items() if v == verdict], "key string"), corpus)
        for verdict in sorted(set(rules.values()))
    }

    def judged(key: Column) -> Column:
        out = F.lit(None).cast("string")
        for verdict, cascade in cascades.items():
            out = F.when(cascade.holds(key), verdict).otherwise(out)
        return F.struct(F.length(key).alias("length"), F.instr(key, "/").alias("host"), key.alias("rule"), out.alias("verdict"))

    best = F.array_max(F.filter(F.transform("keys", judged), lambda x: x["verdict"].isNotNull()))
    out = keyed.withColumn("best", best)
    return out.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
