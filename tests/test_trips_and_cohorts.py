"""Border trips, double bookings, retention cohorts, lead alerts and busy plates."""

import datetime as dt
import os
import shutil
from types import SimpleNamespace

from pyspark.sql import functions as F

from haulage.plans import orders, planning, sightings
from haulage.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows


def rows(spark, table, *values):
    """Rows of a table from dicts; columns that are left out are NULL."""
    names = [c.split()[0] for c in SCHEMAS[table].split(", ")]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], SCHEMAS[table])


def at(day, hour=0, minute=0, month=1):
    return dt.datetime(2024, month, day, hour, minute)


def test_trips_match_reference_sql(spark, sf001, duck_sf001):
    assert_same_rows(sightings.missed_border_trips_query(spark, sf001), duck_sf001, sightings.MISSED_BORDER_TRIPS_SQL)


def test_trip_edges(spark):
    seen = rows(spark, "sighting", *[{"plate": p, "scraped_at": t} for p, t in [
        ("A", at(11)), ("A", at(12)), ("A", at(12)), ("A", at(13, 0, 1)), ("", at(1)), (None, at(1)), ("B", at(5))]])
    trips = {(r.plate, r.first_seen, r.last_seen) for r in sightings.border_trips(seen).collect()}
    assert trips == {("A", at(11), at(12)), ("A", at(13, 0, 1), at(13, 0, 1)), ("B", at(5), at(5))}
    lines = rows(spark, "transport_line", {"id": 1, "plate_number": "A", "partner_id": 7}, {"id": 2, "plate_number": "A", "partner_id": 7},
                 {"id": 3, "plate_number": "A", "partner_id": 8}, {"id": 4, "plate_number": "B"})
    order = {"id": 1, "truck_plate_number_id": 2, "date_of_request": at(1), "write_date": at(1)}
    partner = rows(spark, "partner", {"id": 7, "name": "Carrier"})
    for change, served in [({}, 1), ({"main_cancel_reason_id": 3}, 0), ({"date_of_request": at(13, 0, 2)}, 0)]:
        found = sightings.missed_border_trips(seen, rows(spark, "sales_order", order | change), lines, partner).collect()
        assert {tuple(r) for r in found} == {
            (c, n, 2, served, 2 - served, at(13, 0, 1)) for c, n in [(7, "Carrier"), (8, None)]}


def test_double_bookings_match_reference_sql(spark, sf001, duck_sf001):
    assert_same_rows(planning.transporter_double_booking_query(spark, sf001), duck_sf001, planning.TRANSPORTER_DOUBLE_BOOKING_SQL)


def test_double_bookings_across_months(spark):
    loads = [(1, at(30), at(2, month=3)), (1, at(31), at(1, 12, month=2)), (1, at(1, 12, month=2), at(2, month=2)), (2, at(1), at(2)), (2, at(2), at(3)), (3, at(5), at(5))]
    table = rows(spark, "vehicle_load", *[
        {"id": i, "vehicle_id": v, "date_from": a, "date_to": b, "flag_active": True, "flag_archive": False} for i, (v, a, b) in enumerate(loads)])
    found = planning.transporter_double_booking(table, rows(spark, "ref_code", {"domain": "vehicle", "id": 1, "name": "X", "alt_name": "Y"}))
    assert {tuple(r) for r in found.collect()} == {(1, "X/Y", 3, 2, at(31), 48.0), (2, None, 2, 1, at(1), 0.0)}


def test_cohorts_match_reference_sql(spark, sf001, duck_sf001):
    assert_same_rows(orders.customer_retention_cohorts_query(spark, sf001), duck_sf001, orders.CUSTOMER_RETENTION_COHORTS_SQL)


def test_cohorts_list_months_without_orders(spark):
    made = [(1, 5, at(3)), (2, 6, at(4)), (3, 5, at(9, month=3)), (4, None, at(1, month=6))]
    table = rows(spark, "sales_order", *[{"id": i, "customer_id": c, "create_date": d, "write_date": d} for i, c, d in made])
    found = orders.customer_retention_cohorts(table, rows(spark, "invoice_line")).orderBy("month").collect()
    assert [(r.cohort_month, r.month, r.months_since, r.active_customers, r.retention) for r in found] == [
        ("2024-01", "2024-01", 0, 2, 1.0), ("2024-01", "2024-02", 1, 0, 0.0), ("2024-01", "2024-03", 2, 1, 0.5)]


def test_a_busy_plate_is_joined_in_many_tasks(spark):
    seen = [{"plate": "P1", "scraped_at": at(1, minute=minute)} for minute in range(60)]
    lines = [{"id": i, "plate_number": "P1", "partner_id": 1} for i in (1, 2)]
    known = {"sighting": seen, "transport_line": lines, "partner": [{"id": 1, "name": "carrier"}]}
    names = ("sighting", "sales_order", "invoice_line", "transport_line", "partner", "ref_code", "external_registry")
    tables = SimpleNamespace(**{name: rows(spark, name, *known.get(name, [])) for name in names})
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = sightings.sighting_lead_segmentation(tables).select("scraped_at", "transport_line_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((r.scraped_at.minute, r.transport_line_id) for r in found) == [(m, i) for m in range(60) for i in (1, 2)]
    assert len({r.task for r in found}) > 4
