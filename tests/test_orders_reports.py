import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from haulage.plans import orders as od
from haulage.plans import service_report as sr
from haulage.sources.io import read_ledger
from haulage.sources.tables import Tables
from haulage.sources.workbooks import read_workbook_bytes
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("query, sql", [
    (od.order_state_merge_query, od.ORDER_STATE_MERGE_SQL),
    (od.stage_funnel_monthly_query, od.STAGE_FUNNEL_MONTHLY_SQL),
    (od.cancellation_rates_query, od.CANCELLATION_RATES_SQL),
    (od.turnaround_by_border_query, od.TURNAROUND_BY_BORDER_SQL),
    (od.work_order_service_summary_query, od.WORK_ORDER_SERVICE_SUMMARY_SQL),
    (sr.daily_service_report_query, sr.DAILY_SERVICE_REPORT_SQL),
    (sr.service_report_backfill_query, sr.SERVICE_REPORT_BACKFILL_SQL),
])
def test_matches_reference_sql(spark, sf001, duck_sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck_sf001, sql)


def test_local_day_bounds():
    start, end = sr.local_day_bounds_utc(dt.date(2024, 1, 15), "Europe/Moscow")
    assert start == dt.datetime(2024, 1, 14, 21, 0) and end == dt.datetime(2024, 1, 15, 21, 0)


def test_backfill_day_equals_daily_report(spark, sf001):
    t = Tables(spark, sf001)
    backfill = sr.service_report_backfill(t)
    days = [r.report_day for r in backfill.select("report_day").distinct().orderBy("report_day").limit(3).collect()]
    assert days
    for day in days:
        daily = sr.daily_service_report(t, today=day + dt.timedelta(days=1))
        part = backfill.where(F.col("report_day") == F.lit(day)).drop("report_day")
        assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, part.collect()))


def test_report_workbook_and_ledger(spark, sf001, scratch):
    out = "file://" + os.path.join(scratch, "reports")
    ledger = "file://" + os.path.join(scratch, "ledger")
    path = sr.run_daily_service_report(spark, sf001, out, ledger)
    assert path.endswith("14.06.2024.xlsx")
    cells = read_workbook_bytes(open(path[len("file://"):], "rb").read())
    assert cells[0] == sr.REPORT_COLUMNS
    # a day without orders still writes a workbook with the header row
    empty = sr.run_daily_service_report(spark, sf001, out, ledger, today=dt.date(2030, 1, 2))
    assert read_workbook_bytes(open(empty[len("file://"):], "rb").read()) == [sr.REPORT_COLUMNS]
    with pytest.raises(Exception):
        sr.run_daily_service_report(spark, os.path.join(scratch, "missing"), out, ledger)
    flags = [r.succeeded for r in read_ledger(spark, ledger).orderBy("started_at").collect()]
    assert flags == [1, 1, 0]


def test_order_state_merge_is_idempotent_and_keeps_newest(spark, sf001, scratch):
    extract = spark.read.parquet(f"{sf001}/sales_order.parquet")
    target = "file://" + os.path.join(scratch, "orders")
    newest = extract.where(F.col("id") % 2 == 0)
    oldest = extract.where(F.col("id") % 2 == 1)
    od.merge_order_state(spark, newest, target)
    od.merge_order_state(spark, oldest, target)
    od.merge_order_state(spark, extract, target)
    state = od.read_order_state(spark, target)
    want = od.order_state(extract)
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, want.collect()))


def test_late_older_version_keeps_newer(spark, scratch):
    schema = "id bigint, name string, write_date string"
    target = "file://" + os.path.join(scratch, "late")
    cols = od.ORDER_COLUMNS

    def rows(data):
        df = spark.createDataFrame(data, schema)
        return df.select(*[
            F.col(c) if c in ("id", "name") else
            F.col("write_date").cast("timestamp_ntz").alias(c) if c == "write_date" else
            F.lit(None).cast(dict(x.split(" ") for x in od.SCHEMAS["sales_order"].split(", "))[c]).alias(c)
            for c in cols])

    od.merge_order_state(spark, rows([(1, "new", "2024-02-01")]), target)
    od.merge_order_state(spark, rows([(1, "old", "2024-01-01")]), target)
    assert [r.name for r in od.read_order_state(spark, target).collect()] == ["new"]


def test_cancellation_model_scores_open_orders(spark, sf001):
    t = Tables(spark, sf001)
    scored = od.order_cancellation_model(t)
    rows = scored.collect()
    assert rows
    assert all(0.0 <= r.cancel_probability <= 1.0 for r in rows)
    feats = od.cancellation_features(t)
    open_count = feats.where(F.col("order_done_time").isNull() & (F.col("label") == 0.0)).count()
    assert len(rows) == open_count


def test_cancellation_model_beats_base_rate_on_held_out(spark, sf001):
    from pyspark.ml.functions import vector_to_array

    feats = od.cancellation_features(Tables(spark, sf001))
    closed = feats.where(F.col("order_done_time").isNotNull() | (F.col("label") == 1.0))
    train, test = closed.randomSplit([0.8, 0.2], seed=7)
    model = od.train_cancellation_model(train)
    scored = model.transform(test).select("label", vector_to_array("probability")[1].alias("p")).collect()
    base = sum(r.label for r in train.select("label").collect()) / train.count()
    import math

    def logloss(ps):
        eps = 1e-9
        return -sum(r.label * math.log(max(p, eps)) + (1 - r.label) * math.log(max(1 - p, eps))
                    for r, p in zip(scored, ps)) / len(scored)

    assert logloss([r.p for r in scored]) <= logloss([base] * len(scored)) + 0.01


def test_current_state_where_equals_filter_after_state(spark, sf001):
    from haulage.operators.relational import current_orders
    so = spark.read.parquet(f"{sf001}/sales_order.parquet")
    for pred in [F.col("stage_id").isin(4, 5, 6), F.col("cmr_qty") > 0, F.col("email").isNull()]:
        a = sorted(map(tuple, current_orders(so, where=pred).collect()), key=repr)
        b = sorted(map(tuple, current_orders(so).where(pred).collect()), key=repr)
        assert a == b


def test_current_state_where_ignores_matching_old_versions(spark):
    from haulage.operators.relational import current_orders
    rows = spark.createDataFrame(
        [(1, 4, "2024-01-01"), (1, 7, "2024-02-01"), (2, 7, "2024-01-01"), (2, 4, "2024-02-01")],
        "id bigint, stage_id bigint, write_date string").withColumn("write_date", F.col("write_date").cast("timestamp_ntz"))
    got = [r.id for r in current_orders(rows, where=F.col("stage_id") == 4).collect()]
    assert got == [2]


def test_backfill_rerun_replaces_days_and_logs_each_day(spark, sf001, scratch):
    t = Tables(spark, sf001)
    backfill = sr.service_report_backfill(t)
    path, ledger = os.path.join(scratch, "report"), os.path.join(scratch, "ledger")
    sr.write_backfill(spark, backfill, path, ledger)
    days = backfill.select("report_day").distinct().count()
    rows = backfill.count()
    assert spark.read.parquet(path).count() == rows
    assert read_ledger(spark, ledger).count() == days
    one_day = backfill.select("report_day").distinct().orderBy("report_day").first()[0]
    sr.write_backfill(spark, backfill.where(F.col("report_day") == F.lit(one_day)), path, ledger)
    assert spark.read.parquet(path).count() == rows
    assert read_ledger(spark, ledger).count() == days + 1


def test_cancellation_model_evaluation(spark, sf001):
    metrics = od.evaluate_cancellation_model(Tables(spark, sf001))
    assert 0.0 <= metrics["auc"] <= 1.0
    assert metrics["log_loss"] <= metrics["base_log_loss"] + 0.01


def test_no_border_says_nothing_about_cancellation(spark, sf001):
    rates = od.cancellation_features(Tables(spark, sf001)).where("border_crossing_id IS NULL").select("label", "border_rate").distinct().collect()
    assert {r.border_rate for r in rates} == {0.5}
