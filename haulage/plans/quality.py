"""Data-quality and reconciliation reports over the order, partner,
transport and load tables.

The referential-integrity report checks all foreign keys in one pass: every
source column is unpivoted into (check, value) pairs, pre-aggregated per
distinct value (so a hot value costs one row), and matched against one
union of all target keys. That is a single shuffle join for all checks
instead of one join per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions.expressions import non_blank
from haulage.operators.relational import anti_join, current_orders
from haulage.sources.tables import Tables

# Foreign keys checked: (table, column, target). A target named like a
# ref_code domain matches ref_code ids of that domain; the others match the
# id of the table with that name.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("sales_order", "customer_id", "partner"),
    ("sales_order", "carrier_id", "partner"),
    ("transport_line", "partner_id", "partner"),
    ("transport_line", "payer_id", "partner"),
    ("partner", "parent_id", "partner"),
    ("partner", "bill_payer_id", "partner"),
    ("sales_order", "truck_plate_number_id", "transport_line"),
    ("invoice_line", "order_id", "sales_order"),
    ("work_order", "order_funnel_id", "sales_order"),
    ("order_attachment", "order_id", "sales_order"),
    ("sales_order", "stage_id", "order_stage"),
    ("sales_order", "border_crossing_id", "border_crossing"),
    ("sales_order", "main_cancel_reason_id", "cancel_reason"),
    ("work_order", "main_cancel_reason_id", "cancel_reason"),
    ("invoice_line", "product_tmp_id", "product"),
    ("vehicle_load", "commodity_id", "commodity"),
    ("vehicle_load", "vehicle_id", "vehicle"),
    ("lot", "load_id", "vehicle_load"),
    ("lot_vehicle", "lot_id", "lot"),
]
TABLE_TARGETS = {"partner", "transport_line", "sales_order", "vehicle_load", "lot"}


def referential_integrity_report(tables: Tables) -> DataFrame:
    """Per foreign key: source rows, NULL references and dangling references."""
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, target in FOREIGN_KEYS:
        by_table.setdefault(table, []).append((column, target))
    refs = None
    for table, checks in by_table.items():
        pairs = F.explode(F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("source"), F.lit(t).alias("target"),
                     F.col(c).cast("bigint").alias("value"))
            for c, t in checks
        ]))
        part = tables[table].select(pairs.alias("r")).select("r.*")
        refs = part if refs is None else refs.unionByName(part)
    counted = refs.groupBy("source", "target", "value").agg(F.count(F.lit(1)).alias("n"))

    keys = None
    for target in sorted({t for _, _, t in FOREIGN_KEYS}):
        if target in TABLE_TARGETS:
            ids = tables[target].select(F.lit(target).alias("target"), F.col("id").alias("value"))
        else:
            ids = tables.ref_code.where(F.col("domain") == target).select(
                F.lit(target).alias("target"), F.col("id").alias("value"))
        keys = ids if keys is None else keys.unionByName(ids)
    keys = keys.distinct().withColumn("matched", F.lit(True))

    joined = counted.join(keys, ["target", "value"], "left")
    checks = F.array(*[F.struct(F.lit(f"{t}.{c}").alias("source"), F.lit(target).alias("target")) for t, c, target in FOREIGN_KEYS])
    every_check = tables.ref_code.sparkSession.range(1).select(F.inline(checks))
    found = joined.groupBy("source", "target").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & F.col("matched").isNull(), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("dangling"),
    )
    return every_check.join(found, ["source", "target"], "left").fillna(0)


def invoice_line_quality(invoice_line: DataFrame, sales_order: DataFrame) -> DataFrame:
    """Per product: lines with missing, zero or negative prices, and lines
    whose order does not exist."""
    order_ids = sales_order.select(F.col("id").alias("order_id")).distinct().withColumn("_known", F.lit(True))
    lines = invoice_line.join(order_ids, "order_id", "left")
    return lines.groupBy("product_tmp_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("total_price").isNull()).alias("null_price"),
        F.count_if(F.col("total_price") == 0).alias("zero_price"),
        F.count_if(F.col("total_price") < 0).alias("negative_price"),
        F.count_if(F.col("_known").isNull()).alias("orphans"),
        F.sum("total_price").cast("decimal(28,2)").alias("priced_total"),
    )


def transport_line_order_counts(sales_order: DataFrame, transport_line: DataFrame,
                                stages: tuple[int, ...] = (4, 5, 6)) -> DataFrame:
    """Completed-stage orders per transport line with its plate and last order."""
    orders = current_orders(sales_order).where(
        F.col("stage_id").isin(*stages) & F.col("truck_plate_number_id").isNotNull()
    )
    per_line = orders.groupBy(F.col("truck_plate_number_id").alias("transport_line_id")).agg(
        F.count_distinct("id").alias("orders"),
        F.max("id").alias("last_order_id"),
        F.max_by("order_done_time", "id").alias("last_done_time"),
    )
    plates = transport_line.select(F.col("id").alias("transport_line_id"), "plate_number")
    return per_line.join(plates, "transport_line_id", "left").select(
        "transport_line_id", "plate_number", "orders", "last_order_id", "last_done_time"
    )


def registry_overlap(external_registry: DataFrame, transport_line: DataFrame, sighting: DataFrame) -> DataFrame:
    """Per registry source: rows, distinct plates, and how many of those are
    on transport lines and were seen in the border queue."""
    reg = external_registry.where(F.col("db_plate_number").isNotNull())
    per_plate = reg.groupBy("db", F.col("db_plate_number").alias("plate")).agg(F.count(F.lit(1)).alias("n"))
    on_lines = transport_line.where(F.col("plate_number").isNotNull()) \
        .select(F.col("plate_number").alias("plate")).distinct().withColumn("_tl", F.lit(True))
    seen = sighting.where(F.col("plate").isNotNull()).select("plate").distinct().withColumn("_seen", F.lit(True))
    flagged = per_plate.join(on_lines, "plate", "left").join(seen, "plate", "left")
    return flagged.groupBy("db").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("plates"),
        F.count_if(F.col("_tl").isNotNull()).alias("on_transport_lines"),
        F.count_if(F.col("_seen").isNotNull()).alias("sighted"),
    )


def first_order_date_check(partner: DataFrame, sales_order: DataFrame) -> DataFrame:
    """Stored first-order date of each company against its earliest order."""
    first = current_orders(sales_order).where(F.col("customer_id").isNotNull()) \
        .groupBy(F.col("customer_id").alias("partner_id")).agg(F.to_date(F.min("create_date")).alias("observed"))
    companies = partner.where(F.col("is_company") == F.lit(True)).select(
        F.col("id").alias("partner_id"), F.col("first_order_date").alias("stored"))
    rows = companies.join(first, "partner_id", "left")
    status = (
        F.when(F.col("observed").isNull(), "no_orders")
        .when(F.col("stored").isNull(), "no_stored")
        .when(F.col("stored") == F.col("observed"), "match")
        .when(F.col("stored") > F.col("observed"), "later")
        .otherwise("earlier")
    )
    return rows.select("partner_id", "stored", "observed", status.alias("status"))


def _strip(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def order_customer_name_drift(sales_order: DataFrame, partner: DataFrame) -> DataFrame:
    """Per customer: orders whose stored customer name matches the partner's
    name exactly, only after trimming and case folding, or not at all."""
    orders = current_orders(sales_order).where(F.col("customer_id").isNotNull()) \
        .select("customer_id", "customer_name")
    names = partner.select(F.col("id").alias("customer_id"), F.col("name").alias("partner_name"))
    rows = orders.join(names, "customer_id", "left")
    exact = F.coalesce(F.col("customer_name") == F.col("partner_name"), F.lit(False))
    loose = ~exact & F.coalesce(
        F.lower(_strip(F.col("customer_name"))) == F.lower(_strip(F.col("partner_name"))), F.lit(False))
    return rows.groupBy("customer_id", "partner_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(exact).alias("exact"),
        F.count_if(loose).alias("loose"),
        F.count_if(~exact & ~loose).alias("other"),
    )


def unmatched_plates(sighting: DataFrame, transport_line: DataFrame, external_registry: DataFrame) -> DataFrame:
    """Sighted plates no transport line and no registry row knows."""
    seen = sighting.where(non_blank("plate")).groupBy("plate").agg(
        F.count(F.lit(1)).alias("sightings"), F.max("scraped_at").alias("last_seen"))
    known = transport_line.select(F.col("plate_number").alias("plate")).unionByName(
        external_registry.select(F.col("db_plate_number").alias("plate"))
    ).where(F.col("plate").isNotNull())
    return anti_join(seen, known, "plate", "plate")


# ---------------------------------------------------------------------------

def referential_integrity_report_query(spark: SparkSession, base: str) -> DataFrame:
    return referential_integrity_report(Tables(spark, base))


def invoice_line_quality_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return invoice_line_quality(t.invoice_line, t.sales_order)


def transport_line_order_counts_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return transport_line_order_counts(t.sales_order, t.transport_line)


def registry_overlap_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return registry_overlap(t.external_registry, t.transport_line, t.sighting)


def first_order_date_check_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return first_order_date_check(t.partner, t.sales_order)


def order_customer_name_drift_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return order_customer_name_drift(t.sales_order, t.partner)


def unmatched_sighted_plates_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return unmatched_plates(t.sighting, t.transport_line, t.external_registry)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_CURRENT = (
    "(SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)"
)


def _integrity_sql() -> str:
    parts = []
    for table, column, target in FOREIGN_KEYS:
        if target in TABLE_TARGETS:
            ids = f"SELECT DISTINCT id FROM {target}"
        else:
            ids = f"SELECT id FROM ref_code WHERE domain = '{target}'"
        parts.append(
            f"SELECT '{table}.{column}' AS source, '{target}' AS target, COUNT(*) AS rows, "
            f"COUNT(*) FILTER (WHERE s.{column} IS NULL) AS null_refs, "
            f"COUNT(*) FILTER (WHERE s.{column} IS NOT NULL AND s.{column} NOT IN ({ids})) AS dangling "
            f"FROM {table} s"
        )
    return "\nUNION ALL\n".join(parts)


REFERENTIAL_INTEGRITY_REPORT_SQL = _integrity_sql()

INVOICE_LINE_QUALITY_SQL = """
SELECT product_tmp_id, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE total_price IS NULL) AS null_price,
       COUNT(*) FILTER (WHERE total_price = 0) AS zero_price,
       COUNT(*) FILTER (WHERE total_price < 0) AS negative_price,
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT id FROM sales_order)) AS orphans,
       CAST(SUM(total_price) AS DECIMAL(28,2)) AS priced_total
FROM invoice_line GROUP BY product_tmp_id
"""

TRANSPORT_LINE_ORDER_COUNTS_SQL = f"""
WITH o AS (SELECT * FROM {_CURRENT} WHERE stage_id IN (4, 5, 6) AND truck_plate_number_id IS NOT NULL),
g AS (SELECT truck_plate_number_id, COUNT(DISTINCT id) AS orders, MAX(id) AS last_order_id
      FROM o GROUP BY truck_plate_number_id)
SELECT g.truck_plate_number_id AS transport_line_id, t.plate_number, g.orders, g.last_order_id,
       last.order_done_time AS last_done_time
FROM g JOIN o last ON last.id = g.last_order_id
LEFT JOIN transport_line t ON t.id = g.truck_plate_number_id
"""

REGISTRY_OVERLAP_SQL = """
SELECT db, COUNT(*) AS rows, COUNT(DISTINCT db_plate_number) AS plates,
       COUNT(DISTINCT db_plate_number) FILTER (
         WHERE db_plate_number IN (SELECT plate_number FROM transport_line WHERE plate_number IS NOT NULL)
       ) AS on_transport_lines,
       COUNT(DISTINCT db_plate_number) FILTER (
         WHERE db_plate_number IN (SELECT plate FROM sighting WHERE plate IS NOT NULL)
       ) AS sighted
FROM external_registry WHERE db_plate_number IS NOT NULL GROUP BY db
"""

FIRST_ORDER_DATE_CHECK_SQL = f"""
SELECT p.id AS partner_id, p.first_order_date AS stored, f.observed,
       CASE WHEN f.observed IS NULL THEN 'no_orders'
            WHEN p.first_order_date IS NULL THEN 'no_stored'
            WHEN p.first_order_date = f.observed THEN 'match'
            WHEN p.first_order_date > f.observed THEN 'later'
            ELSE 'earlier' END AS status
FROM partner p LEFT JOIN (
  SELECT customer_id, CAST(MIN(create_date) AS DATE) AS observed FROM {_CURRENT}
  WHERE customer_id IS NOT NULL GROUP BY customer_id
) f ON f.customer_id = p.id
WHERE p.is_company = TRUE
"""

ORDER_CUSTOMER_NAME_DRIFT_SQL = rf"""
SELECT o.customer_id, p.name AS partner_name, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE o.customer_name = p.name) AS exact,
       COUNT(*) FILTER (WHERE NOT COALESCE(o.customer_name = p.name, FALSE)
         AND lower(regexp_replace(o.customer_name, '^\s+|\s+$', '', 'g'))
           = lower(regexp_replace(p.name, '^\s+|\s+$', '', 'g'))) AS loose,
       COUNT(*) FILTER (WHERE NOT COALESCE(o.customer_name = p.name, FALSE)
         AND NOT COALESCE(lower(regexp_replace(o.customer_name, '^\s+|\s+$', '', 'g'))
           = lower(regexp_replace(p.name, '^\s+|\s+$', '', 'g')), FALSE)) AS other
FROM {_CURRENT} o LEFT JOIN partner p ON p.id = o.customer_id
WHERE o.customer_id IS NOT NULL
GROUP BY o.customer_id, p.name
"""

UNMATCHED_SIGHTED_PLATES_SQL = """
SELECT plate, COUNT(*) AS sightings, MAX(scraped_at) AS last_seen
FROM sighting
WHERE plate IS NOT NULL AND plate <> ''
  AND plate NOT IN (SELECT plate_number FROM transport_line WHERE plate_number IS NOT NULL)
  AND plate NOT IN (SELECT db_plate_number FROM external_registry WHERE db_plate_number IS NOT NULL)
GROUP BY plate
"""
