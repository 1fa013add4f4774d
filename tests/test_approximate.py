import math

from pyspark.sql import functions as F

from haulage.plans import approximate as ap
from tests.helpers import duck_rows


def test_plates_by_border_day_within_bound(spark, sf001, duck_sf001):
    got = {(r.border_num, r.day): r.approx_plates for r in ap.approx_plates_by_border_day_query(spark, sf001).collect()}
    want = {(r[0], r[1]): r[2] for r in duck_rows(duck_sf001, """
        SELECT CASE WHEN source_url IS NULL THEN NULL ELSE regexp_extract(source_url, '[^/]*$') END AS b,
               CAST(scraped_at AS DATE) AS d,
               COUNT(DISTINCT plate) FILTER (WHERE plate IS NOT NULL AND plate <> '') FROM sighting GROUP BY 1, 2""")}
    assert set(got) == set(want)
    for k, exact in want.items():
        assert abs(got[k] - exact) <= 0.05 * exact, k


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_service_price_quantiles_rank_bound(spark, sf001):
    wo = spark.read.parquet(f"{sf001}/work_order.parquet").where("service_price is not null").collect()
    groups = {}
    for r in wo:
        groups.setdefault(r.name, []).append(float(r.service_price))
    rows = ap.approx_service_price_quantiles_query(spark, sf001).collect()
    assert {r.service for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.service]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v), (r.service, q)


def test_turnaround_quantiles_rank_bound(spark, sf001):
    from haulage.plans.orders import order_hours
    from haulage.sources.tables import Tables
    hours = order_hours(Tables(spark, sf001).sales_order).collect()
    groups = {}
    for r in hours:
        groups.setdefault(r.border_crossing_id, []).append(r.hours)
    rows = ap.approx_turnaround_quantiles_query(spark, sf001).collect()
    assert {r.border_crossing_id for r in rows} == set(groups)
    for r in rows:
        assert r.n == len(groups[r.border_crossing_id])
        assert _rank_ok(groups[r.border_crossing_id], 0.5, r.p50)
        assert _rank_ok(groups[r.border_crossing_id], 0.95, r.p95)


def test_heavy_plates_bounds(spark, sf001, duck_sf001):
    counts = dict(duck_rows(duck_sf001, "SELECT plate, COUNT(*) FROM sighting WHERE plate IS NOT NULL AND plate <> '' GROUP BY 1"))
    n = sum(counts.values())
    got = {r.plate: r for r in ap.approx_heavy_plates_query(spark, sf001).collect()}
    for plate, c in counts.items():
        if c >= 0.011 * n:
            assert plate in got
        if c < 0.009 * n:
            assert plate not in got
    for plate, r in got.items():
        assert abs(r.approx_count - counts[plate]) <= 0.001 * n
        assert abs(r.approx_share - r.approx_count / n) < 1e-12


def test_monthly_active_customers_within_bound(spark, sf001, duck_sf001):
    from haulage.plans.turnover import dated_orders, priced_lines
    from haulage.sources.tables import Tables
    t = Tables(spark, sf001)
    exact = priced_lines(t.invoice_line, t.ref_code).join(dated_orders(t.sales_order), "order_id") \
        .groupBy("month", "direction_group").agg(F.count_distinct("customer_id").alias("c")).collect()
    want = {(r.month, r.direction_group): r.c for r in exact}
    got = {(r.month, r.direction_group): r.approx_customers
           for r in ap.approx_monthly_active_customers_query(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, c in want.items():
        assert abs(got[k] - c) <= 0.03 * c, k


def test_audit_sample_sizes_and_membership(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/invoice_line.parquet")
    sizes = {r.product_tmp_id: r["count"] for r in lines.groupBy("product_tmp_id").count().collect()}
    sample = ap.invoice_audit_sample_query(spark, sf001)
    rows = sample.collect()
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))
    per = {}
    for r in rows:
        per[r.product_tmp_id] = per.get(r.product_tmp_id, 0) + 1
        assert r.stratum_lines == sizes[r.product_tmp_id]
    for k, n in sizes.items():
        assert per.get(k, 0) == max(1, (n + 50) // 100), k
    original = {r.id: tuple(r) for r in lines.collect()}
    for r in rows:
        assert tuple(r)[:5] == original[r.id]
    again = sorted(r.id for r in ap.invoice_audit_sample_query(spark, sf001).collect())
    assert again == sorted(ids)


def test_audit_sample_skewed_stratum(spark):
    # one stratum holds most rows, plus a NULL stratum and a single-row stratum
    rows = [(i, 1, 7 if i < 9000 else (None if i < 9500 else 8), None, None) for i in range(9501)]
    df = spark.createDataFrame(rows, "id bigint, order_id bigint, product_tmp_id bigint, product_direction_id bigint, total_price decimal(18,2)")
    got = ap.invoice_audit_sample(df).groupBy("product_tmp_id").count().collect()
    assert {r.product_tmp_id: r["count"] for r in got} == {7: 90, None: 5, 8: 1}
