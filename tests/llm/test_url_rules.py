import pytest
from pyspark.sql import functions as F

from haulage.llm.url_rules import URL_VERDICTS_SQL, FilterCascade, judge_urls, url_verdicts_query


def test_matches_sql(same_as_sql):
    same_as_sql(url_verdicts_query, URL_VERDICTS_SQL)


@pytest.mark.parametrize("listed", [0, 1, 700])
def test_cascade_is_exact_for_all_known_keys(spark, listed):
    universe = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = FilterCascade(universe.where(F.substring("key", 2, 9).cast("int") < listed), universe)
    found = universe.where(cascade.contains(F.col("key"))).select(F.substring("key", 2, 9).cast("int").alias("n"))
    assert sorted(r.n for r in found.collect()) == list(range(listed))


def test_odd_urls(spark):
    pages = spark.createDataFrame(
        [(1, None), (2, ""), (3, "no scheme/a"), (4, "http://EXAMPLE.com/a"), (5, "x://a.b.example.com/ab?http://c"),
         (6, "http://notexample.com/ab"), (7, "http://example.com#/ab"), (7, "http://example.com#/ab"), (None, "http://net/É")],
        "page_id long, url string")
    rules = spark.createDataFrame(
        [("example.com", "/", "allow"), ("example.com", "/ab", "block"), ("net", "/É", "block"), ("net", None, "block")],
        "host string, path string, verdict string")
    rows = sorted((r.page_id or 0, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect())
    assert rows == [
        (0, "net", "/É", "net/É", "block"), (1, "", "", None, "allow"), (2, "", "", None, "allow"), (3, "", "", None, "allow"),
        (4, "example.com", "/a", "example.com/", "allow"), (5, "a.b.example.com", "/ab", "example.com/ab", "block"),
        (6, "notexample.com", "/ab", None, "allow"), (7, "example.com", "", None, "allow"), (7, "example.com", "", None, "allow")]
    assert judge_urls(pages.limit(0), rules.limit(0)).count() == 0
