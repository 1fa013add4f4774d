"""Small hand-built cases for the business rules (all rows are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from haulage.plans import partners as pa
from haulage.plans import service_report as sr
from haulage.plans import sightings as si
from haulage.sources.tables import SCHEMAS


def table(spark, name, rows, columns):
    """A table with the declared schema where only ``columns`` are filled."""
    types = dict(part.split(" ", 1) for part in SCHEMAS[name].split(", "))
    df = spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in columns))
    return df.select(*[F.col(c) if c in columns else F.lit(None).cast(types[c]).alias(c) for c in types])


class FakeTables:
    def __init__(self, **frames):
        self.__dict__.update(frames)

    def __getitem__(self, name):
        return getattr(self, name)


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_recent_orders_look_back_is_strict(spark):
    as_of = "2025-01-01 00:00:00"
    orders = table(spark, "sales_order", [
        (1, "A", 10, ts("2024-12-22 00:00:00"), ts("2024-12-01 00:00:00")),
        (2, "B", 10, ts("2024-12-22 00:00:01"), ts("2024-12-01 00:00:00")),
        (3, "C", 10, ts("2025-01-02 00:00:00"), ts("2024-12-01 00:00:00")),
    ], ["id", "customer_name", "truck_plate_number_id", "date_of_request", "write_date"])
    lines = table(spark, "invoice_line", [(1, 1, 8), (2, 2, 8), (3, 3, 8)], ["id", "order_id", "product_direction_id"])
    tl = table(spark, "transport_line", [(10, "P1")], ["id", "plate_number"])
    ref = table(spark, "ref_code", [("direction_group", 8, "EU")], ["domain", "id", "name"])
    partner = table(spark, "partner", [], ["id"])
    sighting = table(spark, "sighting", [("P1", ts("2024-12-30 00:00:00"))], ["plate", "scraped_at"])
    out = si.recent_plate_orders(sighting, orders, lines, tl, partner, ref, as_of=as_of).collect()
    assert sorted(r.order_customer_payer for r in out) == ["B", "C"]


def test_recent_orders_need_exact_eu_direction(spark):
    orders = table(spark, "sales_order", [(1, "A", 10, ts("2024-12-30 00:00:00"), ts("2024-12-01 00:00:00"))],
                   ["id", "customer_name", "truck_plate_number_id", "date_of_request", "write_date"])
    lines = table(spark, "invoice_line", [(1, 1, 9)], ["id", "order_id", "product_direction_id"])
    tl = table(spark, "transport_line", [(10, "P1")], ["id", "plate_number"])
    ref = table(spark, "ref_code", [("direction_group", 8, "EU"), ("direction_group", 9, "eu")], ["domain", "id", "name"])
    sighting = table(spark, "sighting", [("P1", ts("2024-12-30 00:00:00"))], ["plate", "scraped_at"])
    out = si.recent_plate_orders(sighting, orders, lines, tl, table(spark, "partner", [], ["id"]), ref).collect()
    assert out == []


def _report_tables(spark, orders, work_orders):
    return FakeTables(
        sales_order=orders, work_order=work_orders,
        transport_line=table(spark, "transport_line", [], ["id"]),
        partner=table(spark, "partner", [], ["id"]),
        ref_code=table(spark, "ref_code", [], ["domain", "id"]),
    )


def test_cancel_filter_runs_after_the_work_order_join(spark):
    done = ts("2024-06-14 09:00:00")
    orders = table(spark, "sales_order", [
        (1, "SO1", "desk@transit-ops.example", done, done),
        (2, "SO2", "desk@transit-ops.example", done, done),
        (3, "SO3", "desk@transit-ops.example", done, done),
    ], ["id", "name", "email", "order_done_time", "write_date"])
    work = table(spark, "work_order", [
        (20, 2, "svc", None), (21, 2, "svc", 1), (22, 2, "svc", 2), (30, 3, "svc", 2),
    ], ["id", "order_funnel_id", "name", "main_cancel_reason_id"])
    rows = sr.daily_service_report(_report_tables(spark, orders, work)).collect()
    per_order = {}
    for r in rows:
        per_order[r.name] = per_order.get(r.name, 0) + 1
    assert per_order == {"SO1": 1, "SO2": 2}


def test_local_day_edges(spark):
    # today 2024-01-16 in Moscow (UTC+3): the report day is 2024-01-15 local
    times = ["2024-01-14 21:00:00", "2024-01-14 21:00:01", "2024-01-15 20:59:59", "2024-01-15 21:00:00"]
    orders = table(spark, "sales_order", [
        (i, f"SO{i}", "desk@transit-ops.example", ts(t), ts(t)) for i, t in enumerate(times)
    ], ["id", "name", "email", "order_done_time", "write_date"])
    work = table(spark, "work_order", [], ["id"])
    rows = sr.daily_service_report(_report_tables(spark, orders, work), today=dt.date(2024, 1, 16)).collect()
    assert sorted(r.name for r in rows) == ["SO1", "SO2"]
    assert rows[0].order_done_time == ts("2024-01-15 00:00:01")


def test_company_rows_multiply_by_price_lists_and_employees(spark):
    partner = table(spark, "partner", [(1, "Co", True, "company", 500)],
                    ["id", "name", "active", "company_type", "account_manager_id"])
    ref = table(spark, "ref_code", [
        ("price_list", 1, "PL-A", None, 1), ("price_list", 2, "PL-B", None, 1),
        ("employee", 3, "Ann", 500, None), ("employee", 4, "Bob", 500, None),
    ], ["domain", "id", "name", "parent_id", "partner_id"])
    rows = pa.company_extract(partner, ref).collect()
    assert sorted((r.unique_code, r.manager) for r in rows) == [
        ("PL-A", "Ann"), ("PL-A", "Bob"), ("PL-B", "Ann"), ("PL-B", "Bob")]


def test_contacts_need_a_parent_not_activity(spark):
    partner = table(spark, "partner", [(1, None, False, False), (2, 9, False, False), (3, 9, True, None),
                                       (4, None, True, False)],
                    ["id", "parent_id", "active", "is_company"])
    ids = [r.id for r in pa.contact_extract(partner, table(spark, "ref_code", [], ["domain", "id"])).collect()]
    assert ids == [2]
