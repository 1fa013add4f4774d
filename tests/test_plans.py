"""Checks on the physical plans: no Python in the relational jobs, no
cartesian products, filters pushed into the scans, and results that do not
depend on the number of shuffle partitions."""

import pytest

from haulage.plans import attachments, orders, partners, planning, quality, service_report, sightings, turnover
from haulage.sources.tables import Tables

JOBS = [
    turnover.monthly_turnover_query, turnover.direction_group_monthly_totals_query,
    sightings.recent_plate_orders_query, sightings.transport_line_parties_query,
    sightings.last_order_per_plate_query, sightings.sighting_lead_segmentation_query,
    service_report.daily_service_report_query, partners.company_extract_query,
    partners.contact_extract_query, attachments.attachment_manifest_query,
    planning.open_loads_query, planning.logistics_view_query, planning.planning_view_query,
    quality.referential_integrity_report_query, orders.turnaround_by_border_query,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_products(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in text, word


def test_report_filters_reach_the_scan(spark, sf0001):
    text = plan_text(service_report.daily_service_report_query(spark, sf0001))
    assert "GreaterThan(order_done_time," in text and "LessThan(order_done_time," in text
    assert "EqualTo(email," in text


def test_turnover_reads_only_needed_columns(spark, sf0001):
    t = Tables(spark, sf0001)
    text = plan_text(turnover.monthly_turnover(t.sales_order, t.invoice_line, t.partner, t.ref_code))
    scans = [line for line in text.splitlines() if "sales_order.parquet" in line or "ReadSchema" in line]
    joined = " ".join(scans)
    assert "trailer_plate_number" not in joined and "detailed_cancel_reason_name" not in joined


@pytest.mark.parametrize("job", [turnover.monthly_turnover_query, sightings.sighting_lead_segmentation_query,
                                 quality.referential_integrity_report_query, orders.cancellation_rates_query],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, sf0001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(repr, job(spark, sf0001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(repr, job(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
