"""Daily customs service report for one contact address, its backfill over
the whole order history, and the run ledger.

The report day is a local day (Europe/Moscow by default). Its bounds are
converted to UTC once, as literals, so the filter compares the stored
column directly and reaches the Parquet scan; wrapping the column in a
time-zone conversion would block that. Both bounds are strict, so an order
finished exactly at local midnight belongs to no day, as in the original
report.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions.expressions import ntz_literal, to_local_time
from haulage.operators.relational import codes, current_orders
from haulage.sources.io import append_ledger, checkpoint_root, stamp, write_partitions
from haulage.sources.tables import Tables
from haulage.sources.workbooks import write_workbooks

REPORT_EMAIL = "desk@transit-ops.example"
REPORT_ZONE = "Europe/Moscow"
REPORT_TODAY = dt.date(2024, 6, 15)
# Cancel reasons of a work order that still belong in the report.
ALLOWED_CANCEL_REASONS = (1, 6, 7, 8, 9, 10, 11, 13)

REPORT_COLUMNS = [
    "order_done_time", "name", "stages", "date_of_request", "plate_number_of_truck",
    "plate_number_of_trailer", "carrier", "customer_payer", "customer_status", "email",
    "border_crossing", "work_order_id", "service", "lrn_number", "mrn_number", "service_code",
    "cargo_value", "warranty", "number_of_codes", "excisable_goods", "service_price",
    "work_order_cancel_reason", "work_order_detailed_cancel_reason", "order_main_cancel_reason",
    "order_detailed_cancel_reason",
]


def local_day_bounds_utc(day: dt.date, zone: str) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants (zone-less) of local midnight at the start and end of ``day``."""
    tz = ZoneInfo(zone)
    start = dt.datetime.combine(day, dt.time(0), tzinfo=tz).astimezone(dt.timezone.utc)
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0), tzinfo=tz).astimezone(dt.timezone.utc)
    return start.replace(tzinfo=None), end.replace(tzinfo=None)


def report_rows(orders: DataFrame, t: Tables, zone: str = REPORT_ZONE,
                allowed_reasons: tuple[int, ...] = ALLOWED_CANCEL_REASONS) -> DataFrame:
    """One row per allowed work order of the given orders (an order without
    work orders gives one row). The cancel filter runs after the join, so
    an order whose work orders are all disallowed disappears."""
    # Only the work orders of the selected orders: a semi-join against the
    # (small) order ids filters the work-order scan before anything shuffles.
    wanted = orders.select(F.col("id").alias("_order"))
    work = t.work_order.join(wanted, F.col("order_funnel_id") == F.col("_order"), "left_semi")
    wo = work.select(
        F.col("order_funnel_id").alias("id"), F.col("id").alias("work_order_id"),
        F.col("name").alias("service"), "lrn_number", "mrn_number", "service_code", "cargo_value",
        F.col("warranty_eur").alias("warranty"), F.col("codes_qty").alias("number_of_codes"),
        "excisable_goods", "service_price", F.col("main_cancel_reason_id").alias("wo_reason_id"),
        F.col("detailed_cancel_reason_name").alias("work_order_detailed_cancel_reason"),
    )
    rows = orders.join(wo, "id", "left").where(
        F.col("wo_reason_id").isNull() | F.col("wo_reason_id").isin(*allowed_reasons)
    )
    partner = t.partner
    rc = t.ref_code
    rows = (
        rows.join(codes(rc, "order_stage", "stage_id", stages="name"), "stage_id", "left")
        .join(t.transport_line.select(F.col("id").alias("truck_plate_number_id"),
                                      F.col("plate_number").alias("plate_number_of_truck")),
              "truck_plate_number_id", "left")
        .join(partner.select(F.col("id").alias("carrier_id"), F.col("name").alias("carrier")), "carrier_id", "left")
        .join(partner.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_payer"),
                             "customer_status_id"), "customer_id", "left")
        .join(codes(rc, "customer_status", "customer_status_id", customer_status="name"),
              "customer_status_id", "left")
        .join(codes(rc, "border_crossing", "border_crossing_id", border_crossing="name"),
              "border_crossing_id", "left")
        .join(codes(rc, "cancel_reason", "wo_reason_id", work_order_cancel_reason="name"), "wo_reason_id", "left")
        .join(codes(rc, "cancel_reason", "main_cancel_reason_id", order_main_cancel_reason="name"),
              "main_cancel_reason_id", "left")
    )
    return rows.select(
        to_local_time("order_done_time", zone).alias("order_done_time"), "name", "stages", "date_of_request",
        "plate_number_of_truck", F.col("trailer_plate_number").alias("plate_number_of_trailer"),
        "carrier", "customer_payer", "customer_status", "email", "border_crossing", "work_order_id",
        "service", "lrn_number", "mrn_number", "service_code", "cargo_value", "warranty",
        "number_of_codes", "excisable_goods", "service_price", "work_order_cancel_reason",
        "work_order_detailed_cancel_reason", "order_main_cancel_reason",
        F.col("detailed_cancel_reason_name").alias("order_detailed_cancel_reason"),
    )


def daily_service_report(t: Tables, email: str = REPORT_EMAIL, today: dt.date = REPORT_TODAY,
                         zone: str = REPORT_ZONE,
                         allowed_reasons: tuple[int, ...] = ALLOWED_CANCEL_REASONS) -> DataFrame:
    """Orders of ``email`` finished on the local day before ``today``, one
    row per allowed work order, sorted by local finish time and name."""
    start, end = local_day_bounds_utc(today - dt.timedelta(days=1), zone)
    orders = current_orders(t.sales_order, where=(
        (F.col("email") == F.lit(email))
        & (F.col("order_done_time") > ntz_literal(start))
        & (F.col("order_done_time") < ntz_literal(end))
    ))
    return report_rows(orders, t, zone, allowed_reasons).orderBy("order_done_time", "name")


def service_report_backfill(t: Tables, email: str = REPORT_EMAIL, zone: str = REPORT_ZONE,
                            allowed_reasons: tuple[int, ...] = ALLOWED_CANCEL_REASONS) -> DataFrame:
    """The daily report for every local day at once, keyed by report_day.

    An order finished exactly at local midnight is in no day's report, so
    it is left out here too.
    """
    orders = current_orders(t.sales_order, where=(
        (F.col("email") == F.lit(email)) & F.col("order_done_time").isNotNull()
    ))
    local = to_local_time("order_done_time", zone)
    orders = orders.where(local != F.to_date(local).cast("timestamp_ntz"))
    rows = report_rows(orders, t, zone, allowed_reasons)
    return rows.select(F.to_date("order_done_time").alias("report_day"), *REPORT_COLUMNS)


def report_file_name(today: dt.date) -> str:
    """Workbook name: yesterday as dd.MM.yyyy."""
    return (today - dt.timedelta(days=1)).strftime("%d.%m.%Y") + ".xlsx"


def run_daily_service_report(spark: SparkSession, base: str, out_folder: str, ledger_path: str,
                             email: str = REPORT_EMAIL, today: dt.date = REPORT_TODAY,
                             zone: str = REPORT_ZONE) -> str:
    """Build the report, write it as one workbook named after yesterday (also
    when it has no rows) and append (start time, 1) to the run ledger, or
    (start time, 0) when anything fails. Returns the workbook path."""
    started = dt.datetime.now(dt.timezone.utc)
    try:
        report = daily_service_report(Tables(spark, base), email, today, zone)
        name = report_file_name(today)
        book = report.withColumn("_book", F.lit(name))
        written = write_workbooks(book, ["_book"], out_folder, "_book", order=["order_done_time", "name"]).collect()
        if not written:
            # No rows: the workbook still goes out, with the header only.
            import pandas as pd
            from pyarrow import fs as pafs

            from haulage.sources.workbooks import workbook_bytes

            filesystem, root = pafs.FileSystem.from_uri(out_folder)
            filesystem.create_dir(root, recursive=True)
            with filesystem.open_output_stream(f"{root.rstrip('/')}/{name}") as fh:
                fh.write(workbook_bytes(pd.DataFrame(columns=REPORT_COLUMNS)))
        append_ledger(spark, ledger_path, started, True, "daily_service_report", name)
        return f"{out_folder.rstrip('/')}/{name}"
    except Exception as exc:
        append_ledger(spark, ledger_path, started, False, "daily_service_report", str(exc))
        raise


def write_backfill(spark: SparkSession, backfill: DataFrame, path: str, ledger_path: str) -> None:
    """Write the backfill partitioned by report_day (replacing only the days
    it holds) and append one ledger row per day written."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    backfill = backfill.persist()
    write_partitions(backfill, path, "report_day", files_per_partition=1)
    days = backfill.select("report_day").distinct()
    rows = days.select(
        ntz_literal(started).alias("started_at"), F.lit(1).alias("succeeded"),
        F.lit("service_report_backfill").alias("job"), F.col("report_day").cast("string").alias("detail"),
    )
    rows.coalesce(1).write.mode("append").parquet(ledger_path)
    backfill.unpersist()


# ---------------------------------------------------------------------------

def daily_service_report_query(spark: SparkSession, base: str) -> DataFrame:
    """Write the workbook and its ledger row to a new folder and return the report's rows."""
    root = f"{checkpoint_root(spark)}/daily_service_report/{stamp()}"
    run_daily_service_report(spark, base, f"{root}/reports", f"{root}/ledger")
    return daily_service_report(Tables(spark, base))


def service_report_backfill_query(spark: SparkSession, base: str) -> DataFrame:
    """Write the backfill by day, and its ledger, to a new folder below the checkpoint root; returns its rows."""
    root = f"{checkpoint_root(spark)}/service_report/{stamp()}"
    backfill = service_report_backfill(Tables(spark, base))
    write_backfill(spark, backfill, f"{root}/report", f"{root}/ledger")
    return spark.read.schema(backfill.schema).parquet(f"{root}/report").select(backfill.columns)


def service_report_run_ledger_query(spark: SparkSession, base: str) -> DataFrame:
    """Run the backfill into a fresh folder under the checkpoint root and
    return the run ledger it appended (one row per report day)."""
    from haulage.sources.io import read_ledger

    root = f"{checkpoint_root(spark)}/service_report/{stamp()}"
    write_backfill(spark, service_report_backfill(Tables(spark, base)), f"{root}/report", f"{root}/ledger")
    return read_ledger(spark, f"{root}/ledger")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _report_sql(where: str, extra_select: str = "") -> str:
    reasons = ", ".join(str(r) for r in ALLOWED_CANCEL_REASONS)
    return f"""
WITH o AS (
  SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1
)
SELECT {extra_select}
       timezone('{REPORT_ZONE}', timezone('UTC', o.order_done_time)) AS order_done_time,
       o.name, st.name AS stages, o.date_of_request, t.plate_number AS plate_number_of_truck,
       o.trailer_plate_number AS plate_number_of_trailer, c.name AS carrier, p.name AS customer_payer,
       cs.name AS customer_status, o.email, bc.name AS border_crossing, w.id AS work_order_id,
       w.name AS service, w.lrn_number, w.mrn_number, w.service_code, w.cargo_value,
       w.warranty_eur AS warranty, w.codes_qty AS number_of_codes, w.excisable_goods, w.service_price,
       wr.name AS work_order_cancel_reason, w.detailed_cancel_reason_name AS work_order_detailed_cancel_reason,
       orr.name AS order_main_cancel_reason, o.detailed_cancel_reason_name AS order_detailed_cancel_reason
FROM o
LEFT JOIN work_order w ON w.order_funnel_id = o.id
LEFT JOIN ref_code st ON st.domain = 'order_stage' AND st.id = o.stage_id
LEFT JOIN transport_line t ON t.id = o.truck_plate_number_id
LEFT JOIN partner c ON c.id = o.carrier_id
LEFT JOIN partner p ON p.id = o.customer_id
LEFT JOIN ref_code cs ON cs.domain = 'customer_status' AND cs.id = p.customer_status_id
LEFT JOIN ref_code bc ON bc.domain = 'border_crossing' AND bc.id = o.border_crossing_id
LEFT JOIN ref_code wr ON wr.domain = 'cancel_reason' AND wr.id = w.main_cancel_reason_id
LEFT JOIN ref_code orr ON orr.domain = 'cancel_reason' AND orr.id = o.main_cancel_reason_id
WHERE o.email = '{REPORT_EMAIL}' AND (w.main_cancel_reason_id IS NULL OR w.main_cancel_reason_id IN ({reasons}))
  AND {where}
"""


_LOCAL = f"timezone('{REPORT_ZONE}', timezone('UTC', o.order_done_time))"
_DAY = REPORT_TODAY - dt.timedelta(days=1)

DAILY_SERVICE_REPORT_SQL = _report_sql(
    f"{_LOCAL} > TIMESTAMP '{_DAY.isoformat()} 00:00:00' AND {_LOCAL} < TIMESTAMP '{REPORT_TODAY.isoformat()} 00:00:00'"
)

SERVICE_REPORT_BACKFILL_SQL = _report_sql(
    f"o.order_done_time IS NOT NULL AND {_LOCAL} <> date_trunc('day', {_LOCAL})",
    extra_select=f"CAST({_LOCAL} AS DATE) AS report_day,",
)
