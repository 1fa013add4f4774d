"""Load planning for a car carrier: open loads of a client, the logistics and
planning views served to the dashboard, and the totals behind its chart.

Vehicle counts are aggregated per lot before they are joined (one row per
lot), so carried cars never multiply load rows. The code dimensions
(commodity, route, client, vehicle) are small lookups from ref_code; Spark
broadcasts them when their measured size is under the broadcast threshold
and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.functions.expressions import concat_strict, flag_to_int, ntz_micros, to_record
from haulage.operators.relational import codes
from haulage.sources.io import checkpoint_root, stamp
from haulage.sources.tables import Tables

DEFAULT_CLIENT = "ALPENWERK_NORD"
DRILLDOWN_COMMODITY_ID = 60001

OPEN_LOAD_COLUMNS = [
    "id", "lot_id", "load_nr", "commodity", "route", "client", "date_departure", "order_index",
    "logistics", "planning", "date_from", "date_to", "date_planned", "vehicle_count", "registration",
]
LOGISTICS_COLUMNS = ["id", "lot_id", "commodity", "load_nr", "registration", "date_planned", "date_departure"]
PLANNING_COLUMNS = ["id", "lot_id", "commodity", "load_nr", "registration", "date_from", "date_planned"]
DRILLDOWN_COLUMNS = [
    "view", "id", "lot_id", "commodity", "load_nr", "registration", "date_from", "date_planned",
    "date_departure",
]


def vehicles_per_lot(lot_vehicle: DataFrame) -> DataFrame:
    """lot_id and the number of carried cars (rows) on it."""
    return lot_vehicle.groupBy("lot_id").agg(F.count(F.lit(1)).alias("vehicle_count"))


def visible(logistics: F.Column, planning: F.Column, vehicle_count: F.Column) -> F.Column:
    """Rows shown on the dashboard: flags (1,1) or (0,1), or (1,0) with cars.
    A NULL flag is never shown."""
    return (
        ((logistics == 1) & (planning == 1))
        | ((logistics == 0) & (planning == 1))
        | ((logistics == 1) & (planning == 0) & vehicle_count.isNotNull())
    )


def open_loads(vehicle_load: DataFrame, lot: DataFrame, lot_vehicle: DataFrame, ref_code: DataFrame,
               client: str | None = DEFAULT_CLIENT) -> DataFrame:
    """Active, unarchived, visible loads of active commodities, one row per
    open lot (or one row for a load without lots). ``client=None`` keeps
    every client."""
    commodities = codes(ref_code, "commodity", "commodity_id", commodity="name",
                        route_id="parent_id", client_id="other_id", commodity_active="active")
    routes = codes(ref_code, "route", "route_id", route="name")
    clients = codes(ref_code, "client", "client_id", client="name")
    vehicles = codes(ref_code, "vehicle", "vehicle_id", nr01="name", nr02="alt_name")

    loads = vehicle_load.where(
        (F.col("flag_active") == F.lit(True)) & (F.col("flag_archive") == F.lit(False))
    ).join(commodities, "commodity_id").where(F.col("commodity_active") == F.lit(True))
    loads = loads.join(clients, "client_id", "left")
    if client is not None:
        loads = loads.where(F.col("client") == F.lit(client))

    # Lots and carried cars are narrowed to the selected loads before they
    # are joined: the load ids are few and can be broadcast, so the large
    # lot and car tables are filtered during their scans.
    load_ids = loads.select(F.col("id").alias("load_id"))
    lots = lot.select(F.col("id").alias("lot_id"), "load_id", "date_departure", "order_index") \
        .join(load_ids, "load_id", "left_semi")
    cars = lot_vehicle.join(lots.select("lot_id"), "lot_id", "left_semi")
    rows = (
        loads.join(lots, loads["id"] == lots["load_id"], "left")
        .where(F.col("order_index").isNull() & F.col("date_departure").isNull())
        .join(vehicles_per_lot(cars), "lot_id", "left")
        .join(routes, "route_id", "left")
        .join(vehicles, "vehicle_id", "left")
    )
    shaped = rows.select(
        F.col("id"), F.col("lot_id"), F.col("nr_external").alias("load_nr"), "commodity", "route",
        "client", "date_departure", "order_index",
        flag_to_int("flag_logistics_visible").alias("logistics"),
        flag_to_int("flag_planning_visible").alias("planning"),
        F.to_date("date_from").alias("date_from"), F.to_date("date_to").alias("date_to"),
        F.to_date("date_loading_plan").alias("date_planned"),
        "vehicle_count",
        concat_strict("nr01", F.lit("/"), "nr02").alias("registration"),
    )
    return shaped.where(
        visible(F.col("logistics"), F.col("planning"), F.col("vehicle_count"))
    )


def logistics_view(loads: DataFrame, commodity: str | None = None) -> DataFrame:
    """Logistics team's rows: logistics-visible and with cars; optionally one commodity."""
    rows = loads.where((F.col("logistics") == 1) & F.col("vehicle_count").isNotNull())
    if commodity is not None:
        rows = rows.where(F.col("commodity") == F.lit(commodity))
    return rows.select(*LOGISTICS_COLUMNS)


def planning_view(loads: DataFrame, commodity: str | None = None) -> DataFrame:
    """Planning team's rows: planning-visible; optionally one commodity."""
    rows = loads.where(F.col("planning") == 1)
    if commodity is not None:
        rows = rows.where(F.col("commodity") == F.lit(commodity))
    return rows.select(*PLANNING_COLUMNS)


def commodity_flag_totals(loads: DataFrame) -> DataFrame:
    """Per commodity: rows, logistics-visible rows, planning-visible rows and cars."""
    return loads.groupBy("commodity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("logistics").cast("bigint").alias("logistics_total"),
        F.sum("planning").cast("bigint").alias("planning_total"),
        F.coalesce(F.sum("vehicle_count"), F.lit(0)).cast("bigint").alias("vehicles"),
    )


def open_load_records(loads: DataFrame) -> DataFrame:
    """Each open-load row as a name-to-value JSON record (NULLs kept)."""
    fields = [c for c in OPEN_LOAD_COLUMNS if c != "lot_id"]
    return loads.select("id", "lot_id", to_record(*fields).alias("record"))


def commodity_drilldown(loads: DataFrame, selection: str | DataFrame | None) -> DataFrame:
    """Logistics and planning rows of the selected commodity, tagged by view.

    ``selection`` is the commodity name from the request, or a one-column
    DataFrame holding it (a NULL or missing selection selects nothing).
    """
    if selection is None:
        return loads.where(F.lit(False)).select(F.lit("logistics").alias("view"), *DRILLDOWN_COLUMNS[1:])
    if isinstance(selection, str):
        chosen = loads.where(F.col("commodity") == F.lit(selection))
    else:
        sel = selection.select(F.col(selection.columns[0]).alias("_selected"))
        chosen = loads.join(sel, loads["commodity"] == sel["_selected"], "left_semi")
    logistics = chosen.where((F.col("logistics") == 1) & F.col("vehicle_count").isNotNull()) \
        .select(F.lit("logistics").alias("view"), *DRILLDOWN_COLUMNS[1:])
    planning = chosen.where(F.col("planning") == 1) \
        .select(F.lit("planning").alias("view"), *DRILLDOWN_COLUMNS[1:])
    return logistics.unionByName(planning)


def drilldown_records(drilldown: DataFrame) -> DataFrame:
    """Drill-down rows served as name-to-value records, one per row."""
    return drilldown.select("view", to_record(*DRILLDOWN_COLUMNS[1:]).alias("record"))


# Column titles shown on the dashboard tables.
DISPLAY_NAMES = {
    "load_nr": "Load number", "route": "Route", "date_departure": "Departure date",
    "date_planned": "Planned date", "vehicle_count": "Cars", "registration": "Registration",
    "date_from": "Available from",
}


def for_display(rows: DataFrame, names: dict[str, str] = DISPLAY_NAMES) -> DataFrame:
    """Rename columns to their display titles (columns not present are ignored)."""
    return rows.withColumnsRenamed({k: v for k, v in names.items() if k in rows.columns})


def sort_view(rows: DataFrame, column: str, descending: bool = False) -> DataFrame:
    """Order a view by the column the viewer picked; NULLs go last either way."""
    c = F.col(column)
    return rows.orderBy(c.desc_nulls_last() if descending else c.asc_nulls_last())


def lot_vehicle_counts(lot: DataFrame, lot_vehicle: DataFrame) -> DataFrame:
    """Per lot: carried cars (rows), distinct VINs and whether the lot is open."""
    per_lot = lot_vehicle.groupBy("lot_id").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count_distinct("vin").alias("vins")
    )
    lots = lot.select(
        F.col("id").alias("lot_id"), "load_id",
        (F.col("order_index").isNull() & F.col("date_departure").isNull()).alias("open"),
    )
    return lots.join(per_lot, "lot_id", "left").select(
        "lot_id", "load_id",
        F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles"),
        F.coalesce("vins", F.lit(0)).cast("bigint").alias("vins"),
        "open",
    )


def transporter_double_booking(vehicle_load: DataFrame, ref_code: DataFrame) -> DataFrame:
    """Per car transporter, how many of its active loads overlap, and for how long.

    A load occupies its transporter from ``date_from`` up to ``date_to``,
    without that moment. Each load is cut at month ends and every month is
    swept on its own, so a transporter with very many loads is spread over
    several tasks.
    """
    loads = vehicle_load.where(
        F.col("flag_active") & ~F.col("flag_archive") & F.col("vehicle_id").isNotNull() & (F.col("date_from") < F.col("date_to")))
    first = F.trunc("date_from", "month")
    parts = loads.select(
        "vehicle_id", "date_from", "date_to", first.alias("first"),
        F.explode(F.sequence(first, F.trunc("date_to", "month"), F.make_ym_interval(F.lit(0), F.lit(1)))).alias("month"))
    start = F.greatest("date_from", F.col("month").cast("timestamp_ntz"))
    end = F.least("date_to", F.add_months("month", 1).cast("timestamp_ntz"))
    begins = (F.col("first") == F.col("month")).cast("int")
    moments = parts.select("vehicle_id", "month", F.inline(F.array(
        F.struct(start.alias("moment"), F.lit(1).alias("change"), begins.alias("begun")),
        F.struct(end.alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("begun")),
    ))).groupBy("vehicle_id", "month", "moment").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    in_order = Window.partitionBy("vehicle_id", "month").orderBy("moment")
    swept = moments.withColumns({"busy": F.sum("change").over(in_order), "until": F.lead("moment").over(in_order)})
    peak = F.min(F.struct((-F.col("busy")).alias("busy"), "moment"))
    doubled = F.sum(F.when(F.col("busy") > 1, ntz_micros("until") - ntz_micros("moment")).otherwise(0))
    found = swept.groupBy("vehicle_id").agg(
        F.sum("begun").alias("loads"), peak.alias("peak"), (doubled / F.lit(3_600_000_000)).alias("double_booked_hours"))
    vehicles = codes(ref_code, "vehicle", "vehicle_id", nr01="name", nr02="alt_name")
    return found.join(vehicles, "vehicle_id", "left").select(
        "vehicle_id", concat_strict("nr01", F.lit("/"), "nr02").alias("registration"), "loads",
        (-F.col("peak.busy")).alias("peak_loads"), F.col("peak.moment").alias("peak_from"), "double_booked_hours")


# ---------------------------------------------------------------------------

def _open_loads(spark: SparkSession, base: str, client: str | None = DEFAULT_CLIENT) -> DataFrame:
    t = Tables(spark, base)
    return open_loads(t.vehicle_load, t.lot, t.lot_vehicle, t.ref_code, client)


def open_loads_query(spark: SparkSession, base: str) -> DataFrame:
    """One client's open loads, sorted by route with NULL routes first."""
    return _open_loads(spark, base).orderBy(F.col("route").asc_nulls_first())


def logistics_view_query(spark: SparkSession, base: str) -> DataFrame:
    return logistics_view(_open_loads(spark, base))


def planning_view_query(spark: SparkSession, base: str) -> DataFrame:
    return planning_view(_open_loads(spark, base))


def commodity_flag_totals_query(spark: SparkSession, base: str) -> DataFrame:
    return commodity_flag_totals(_open_loads(spark, base))


def open_load_records_query(spark: SparkSession, base: str) -> DataFrame:
    return open_load_records(_open_loads(spark, base))


def open_loads_all_clients_query(spark: SparkSession, base: str) -> DataFrame:
    return _open_loads(spark, base, client=None)


def lot_vehicle_counts_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return lot_vehicle_counts(t.lot, t.lot_vehicle)


def transporter_double_booking_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return transporter_double_booking(t.vehicle_load, t.ref_code)


def commodity_drilldown_query(spark: SparkSession, base: str) -> DataFrame:
    """Serve the selected commodity's rows as records in a new folder below the checkpoint root; returns the rows."""
    t = Tables(spark, base)
    selection = t.ref_code.where(
        (F.col("domain") == "commodity") & (F.col("id") == F.lit(DRILLDOWN_COMMODITY_ID))
    ).select("name")
    rows = commodity_drilldown(_open_loads(spark, base), selection).checkpoint()
    drilldown_records(rows).write.json(f"{checkpoint_root(spark)}/commodity_drilldown/{stamp()}")
    return rows


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_OPEN_LOADS_BODY = """
WITH per_lot AS (SELECT lot_id, COUNT(*) AS vehicle_count FROM lot_vehicle GROUP BY lot_id),
rows AS (
  SELECT l.id, lt.id AS lot_id, l.nr_external AS load_nr, c.name AS commodity, r.name AS route,
         cl.name AS client, lt.date_departure, lt.order_index,
         CAST(l.flag_logistics_visible AS INTEGER) AS logistics,
         CAST(l.flag_planning_visible AS INTEGER) AS planning,
         CAST(l.date_from AS DATE) AS date_from, CAST(l.date_to AS DATE) AS date_to,
         CAST(l.date_loading_plan AS DATE) AS date_planned,
         pl.vehicle_count,
         v.name || '/' || v.alt_name AS registration
  FROM vehicle_load l
  LEFT JOIN ref_code c ON c.domain = 'commodity' AND c.id = l.commodity_id
  LEFT JOIN ref_code r ON r.domain = 'route' AND r.id = c.parent_id
  LEFT JOIN ref_code cl ON cl.domain = 'client' AND cl.id = c.other_id
  LEFT JOIN lot lt ON lt.load_id = l.id
  LEFT JOIN per_lot pl ON pl.lot_id = lt.id
  LEFT JOIN ref_code v ON v.domain = 'vehicle' AND v.id = l.vehicle_id
  WHERE l.flag_active = TRUE AND l.flag_archive = FALSE AND c.active = TRUE
    AND lt.order_index IS NULL AND lt.date_departure IS NULL {client_filter}
)
SELECT * FROM rows
WHERE (logistics = 1 AND planning = 1) OR (logistics = 0 AND planning = 1)
   OR (logistics = 1 AND planning = 0 AND vehicle_count IS NOT NULL)
"""

OPEN_LOADS_SQL = _OPEN_LOADS_BODY.format(client_filter=f"AND cl.name = '{DEFAULT_CLIENT}'")
OPEN_LOADS_ALL_CLIENTS_SQL = _OPEN_LOADS_BODY.format(client_filter="")

LOGISTICS_VIEW_SQL = (
    f"SELECT {', '.join(LOGISTICS_COLUMNS)} FROM ({OPEN_LOADS_SQL}) "
    "WHERE logistics = 1 AND vehicle_count IS NOT NULL"
)
PLANNING_VIEW_SQL = f"SELECT {', '.join(PLANNING_COLUMNS)} FROM ({OPEN_LOADS_SQL}) WHERE planning = 1"

COMMODITY_FLAG_TOTALS_SQL = f"""
SELECT commodity, COUNT(*) AS rows, CAST(SUM(logistics) AS BIGINT) AS logistics_total,
       CAST(SUM(planning) AS BIGINT) AS planning_total,
       CAST(COALESCE(SUM(vehicle_count), 0) AS BIGINT) AS vehicles
FROM ({OPEN_LOADS_SQL}) GROUP BY commodity
"""

LOT_VEHICLE_COUNTS_SQL = """
SELECT l.id AS lot_id, l.load_id, COALESCE(v.vehicles, 0) AS vehicles, COALESCE(v.vins, 0) AS vins,
       (l.order_index IS NULL AND l.date_departure IS NULL) AS open
FROM lot l LEFT JOIN (
  SELECT lot_id, COUNT(*) AS vehicles, COUNT(DISTINCT vin) AS vins FROM lot_vehicle GROUP BY lot_id
) v ON v.lot_id = l.id
"""

COMMODITY_DRILLDOWN_SQL = f"""
WITH sel AS (SELECT name FROM ref_code WHERE domain = 'commodity' AND id = {DRILLDOWN_COMMODITY_ID}),
chosen AS (SELECT * FROM ({OPEN_LOADS_SQL}) o WHERE o.commodity IN (SELECT name FROM sel))
SELECT 'logistics' AS view, {', '.join(DRILLDOWN_COLUMNS[1:])} FROM chosen
WHERE logistics = 1 AND vehicle_count IS NOT NULL
UNION ALL
SELECT 'planning' AS view, {', '.join(DRILLDOWN_COLUMNS[1:])} FROM chosen WHERE planning = 1
"""

TRANSPORTER_DOUBLE_BOOKING_SQL = """
WITH l AS (SELECT * FROM vehicle_load WHERE flag_active AND NOT flag_archive AND vehicle_id IS NOT NULL AND date_from < date_to),
m AS (SELECT vehicle_id, date_from AS t FROM l UNION SELECT vehicle_id, date_to FROM l),
s AS (SELECT vehicle_id, t, lead(t) OVER (PARTITION BY vehicle_id ORDER BY t) AS until FROM m),
b AS (SELECT s.vehicle_id, s.t, s.until, COUNT(*) AS busy FROM s
      JOIN l ON l.vehicle_id = s.vehicle_id AND l.date_from <= s.t AND s.t < l.date_to GROUP BY ALL),
p AS (SELECT vehicle_id, MAX(busy) AS peak_loads, arg_min(t, (-busy, t)) AS peak_from,
             COALESCE(SUM(epoch_us(until) - epoch_us(t)) FILTER (WHERE busy > 1), 0) / 3600000000 AS hours FROM b GROUP BY vehicle_id)
SELECT p.vehicle_id, r.name || '/' || r.alt_name AS registration,
       (SELECT COUNT(*) FROM l WHERE l.vehicle_id = p.vehicle_id) AS loads, peak_loads, peak_from, hours AS double_booked_hours
FROM p LEFT JOIN ref_code r ON r.domain = 'vehicle' AND r.id = p.vehicle_id
"""
