"""Past leads, reports and revenue as they stood then."""

import datetime as dt
import random

from pyspark.sql import functions as F

from haulage.operators.asof import last_fact_before
from haulage.plans import history
from haulage.sources.tables import Tables
from tests.helpers import assert_same_rows


def test_last_orders_match_reference_sql(spark, sf001, duck_sf001):
    assert_same_rows(history.last_order_at_sighting_query(spark, sf001), duck_sf001, history.LAST_ORDER_AT_SIGHTING_SQL)


def test_corrections_match_reference_sql(spark, sf001, duck_sf001):
    assert_same_rows(history.service_report_corrections_query(spark, sf001), duck_sf001, history.SERVICE_REPORT_CORRECTIONS_SQL)


def test_last_fact_equals_search_also_for_a_hot_key(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 30, 22)
    moment = lambda: start + dt.timedelta(minutes=rng.randrange(0, 4000, 20))
    events = [(rng.choice(["hot", "hot", "b", "c", None, ""]), moment() if rng.random() < 0.98 else None, i % 50) for i in range(1500)]
    facts = [(rng.choice(["hot", "b", "d", None]), moment() if rng.random() < 0.9 else None, i, rng.choice(["x", None])) for i in range(300)]
    found = last_fact_before(
        spark.createDataFrame(events, "k string, seen timestamp_ntz, n int"),
        spark.createDataFrame(facts, "k string, known timestamp_ntz, id int, note string"), "k", "seen", "known", tie="id")
    assert found.columns == ["k", "seen", "n", "known", "id", "note"]
    wanted = []
    for k, seen, n in events:
        before = [f for f in facts if f[0] == k and k is not None and f[1] and seen and f[1] <= seen]
        wanted.append((k, seen, n, *max(before, key=lambda f: f[1:3], default=(None,) * 4)[1:]))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, wanted))


def test_revisions_do_not_depend_on_batches(spark, sf001, duck_sf001):
    t = Tables(spark, sf001)
    late = F.pmod(F.xxhash64("id", "write_date"), F.lit(2))
    batches = [t.sales_order.where(late == 1), t.sales_order.where(late == 0), t.sales_order.where("id % 9 = 0")]
    assert_same_rows(history.turnover_revisions(spark, batches, t.invoice_line), duck_sf001, history.TURNOVER_REVISIONS_SQL)


def test_only_months_with_changes_are_written(spark, scratch):
    at = lambda month, day: dt.datetime(2024, month, day, 12)
    version = "id long, write_date timestamp_ntz, create_date timestamp_ntz, stage_id long"
    lines = spark.createDataFrame([(1, 1, 10), (2, 2, 5), (3, 3, None)], "id long, order_id long, total_price int").withColumn(
        "total_price", F.col("total_price").cast("decimal(18,2)"))
    revisions = history.TurnoverRevisions(spark, scratch)
    revisions.add(0, spark.createDataFrame([(1, at(1, 5), at(1, 5), 2), (2, at(2, 5), at(2, 5), None), (3, at(3, 1), at(3, 1), 1)], version), lines)
    revisions.add(1, spark.createDataFrame([(2, at(2, 9), at(2, 5), 7)], version), lines)
    assert {r.month for r in spark.read.parquet(f"{scratch}/months/batch=1").collect()} == {"2024-02"}
    found = [(r.month, r.known_on.day, int(r.change), int(r.turnover)) for r in revisions.report().orderBy("month", "known_on").collect()]
    assert found == [("2024-01", 5, 10, 10), ("2024-02", 5, 5, 5), ("2024-02", 9, -5, 0)]
