"""URL allow and block lists as cascades of Bloom filters.

A Bloom filter of the listed keys also passes some keys that are not
listed. All keys of the corpus are known, so those false positives are
found once and encoded in a second filter, the listed keys that this one
passes in a third, and so on until none is left. Asking the levels in turn
then answers exactly for every key of the corpus, inside the scan and
without a join. The first level's error rate is chosen so that about as
many false positives remain as there are listed keys; the filters thus grow
with the list (and the logarithm of the corpus), and only they are
collected and sent to the tasks.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LATER_ERROR_RATE = 1 / 16


class BloomLevel:
    """One filter: ``hashes`` bits set per key among ``bits``."""

    def __init__(self, keys: DataFrame, number: int, error_rate: float) -> None:
        self.hashes = max(1, math.ceil(-math.log2(error_rate)))
        self.number = number
        self.bits = 64 * math.ceil(max(1, keys.count()) * self.hashes / math.log(2) / 64)
        at = F.explode(F.array(*self._positions(F.col("key"))))
        words = (
            keys.select(at.alias("at")).groupBy(F.floor(F.col("at") / 64).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(at % 64))")).alias("set"))
        )
        table = [0] * (self.bits // 64)
        for row in words.collect():
            table[row["word"]] = row["set"]
        self.words = ",".join(map(str, table))

    def _positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.number), F.lit(i), key), F.lit(self.bits)) for i in range(self.hashes)]

    def passes(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        found = F.lit(True)
        for at in self._positions(key):
            found &= F.getbit(F.get(words, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1
        return found


class FilterCascade:
    """Exact membership of ``listed`` keys for every key in ``universe``.

    Both tables have one column ``key``, without nulls or repeats.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        inside, outside = listed, universe.join(listed, "key", "left_anti")
        ratio = listed.count() / max(1, universe.count())
        rate = min(LATER_ERROR_RATE, max(ratio, 1e-12) / math.sqrt(2))
        self.levels: list[BloomLevel] = []
        while not inside.isEmpty():
            self.levels.append(BloomLevel(inside, len(self.levels), rate))
            inside, outside = outside.where(self.levels[-1].passes(F.col("key"))).checkpoint(), inside
            rate = LATER_ERROR_RATE

    def contains(self, key: Column) -> Column:
        found = F.lit(False)
        for level in reversed(self.levels):
            found = level.passes(key) & ~found
        return found


def url_host(url: Column) -> Column:
    """Lower-case text between ``://`` and the path, query or fragment; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text from the end of the host up to the query or fragment; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every url by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict`` ('allow' or 'block'). A
    rule fits urls of its host and all subdomains whose path starts with its
    path; block wins where a rule is listed with both verdicts. Returns the
    id, ``host``, ``path``, ``rule`` (null where none fits) and ``verdict``
    (urls that are not listed are allowed). A null url has an empty host and
    path and no rule. Repeated rows are judged each; an empty table or rule
    list is fine.
    """
    rules = rules.dropna().select(F.concat("host", "path").alias("key"), F.length("path").alias("length"), "verdict").distinct()
    lengths = F.lit([r["length"] for r in rules.select("length").distinct().collect()] or [0])
    labels = F.split("host", "[.]")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    judged = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = judged.withColumns({c: F.coalesce(c, F.lit("")) for c in ("host", "path")})
    universe = judged.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct().checkpoint()
    blocked, allowed = (
        FilterCascade(rules.where(F.col("verdict") == v).select("key").distinct(), universe) for v in ("block", "allow"))
    listed = F.filter(keys, lambda k: blocked.contains(k) | allowed.contains(k))
    rule = F.array_max(F.transform(listed, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"))))["key"]
    judged = judged.withColumn("rule", rule)
    verdict = F.when(blocked.contains(F.col("rule")) & F.col("rule").isNotNull(), "block").otherwise("allow")
    return judged.select(id_col, "host", "path", "rule", verdict.alias("verdict"))


PUBLISHER_RULES = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""


def url_verdicts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of the publisher rules on every page's url."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), spark.sql(PUBLISHER_RULES))


URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (VALUES
  ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts AS (
  SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages),
urls AS (
  SELECT page_id, lower(regexp_extract(rest, '^[^/?#]*')) AS host, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM parts)
SELECT page_id, u.host, u.path, max_by(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(max_by(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM urls u LEFT JOIN rules r
  ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)
GROUP BY ALL
"""
