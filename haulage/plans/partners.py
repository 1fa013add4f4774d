"""Partner master data: company and contact extracts, duplicate names,
contact counts, payer chains, the contact hierarchy and carrier networks.

Partners grow with the business, so they are joined by shuffle (or by
broadcast only when Spark measures them under its threshold); the ref_code
lookups are small dimensions filtered by domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions.expressions import normalise_name
from haulage.operators.graph import connected_components, follow_links
from haulage.operators.relational import codes
from haulage.sources.io import checkpoint_root, stamp, write_csv
from haulage.sources.tables import Tables

COMPANY_EXTRACT_COLUMNS = [
    "id", "name", "reg_code", "vat", "unique_code", "target_segment", "partner_group",
    "customer_status", "block_id", "blacklist_id", "our_company_id", "our_company",
    "sales_department_id", "email", "sales_dep", "manager", "country_id", "country",
    "country_phone", "country_phone_code", "phone", "country_mobile", "country_mobile_code",
    "mobile", "create_date", "first_order_date", "total_vehicle_owned", "boarders_vehicles_qty",
]
CONTACT_EXTRACT_COLUMNS = [
    "id", "parent_id", "name", "type", "job_position", "decision_maker", "lang",
    "country_phone", "country_phone_code", "phone", "country_mobile", "country_mobile_code",
    "mobile", "country_mobile2", "country_mobile2_code", "mobile2", "email", "email2",
    "newsletter_ok", "participate_ok", "is_company",
]


def _country(ref_code: DataFrame, key: str, name_as: str, code_as: str | None = None) -> DataFrame:
    cols = {name_as: "name"}
    if code_as:
        cols[code_as] = "num"
    return codes(ref_code, "country", key, **cols)


def company_extract(partner: DataFrame, ref_code: DataFrame) -> DataFrame:
    """Active partners of type 'company' with their lookups; one row per
    (price list, account-manager employee) combination, at least one per company."""
    companies = partner.where(
        (F.col("active") == F.lit(True)) & (F.col("company_type") == F.lit("company"))
    )
    price_lists = ref_code.where(F.col("domain") == "price_list").select(
        F.col("partner_id").alias("id"), F.col("name").alias("unique_code")
    )
    employees = ref_code.where(F.col("domain") == "employee").select(
        F.col("parent_id").alias("account_manager_id"), F.col("name").alias("manager")
    )
    rows = (
        companies.join(price_lists, "id", "left")
        .join(employees, "account_manager_id", "left")
        .join(codes(ref_code, "partner_group", "partner_group_id", partner_group="name"), "partner_group_id", "left")
        .join(codes(ref_code, "customer_status", "customer_status_id", customer_status="name"),
              "customer_status_id", "left")
        .join(codes(ref_code, "company", "our_company_id", our_company="name"), "our_company_id", "left")
        .join(codes(ref_code, "company", "sales_department_id", sales_dep="name"), "sales_department_id", "left")
        .join(_country(ref_code, "country_id", "country"), "country_id", "left")
        .join(_country(ref_code, "phone_country_id", "country_phone", "country_phone_code"),
              "phone_country_id", "left")
        .join(_country(ref_code, "mobile_country_id", "country_mobile", "country_mobile_code"),
              "mobile_country_id", "left")
    )
    return rows.select(*COMPANY_EXTRACT_COLUMNS)


def contact_extract(partner: DataFrame, ref_code: DataFrame) -> DataFrame:
    """Non-company partners that have a parent (active or not) with their
    three phone countries."""
    contacts = partner.where((F.col("is_company") == F.lit(False)) & F.col("parent_id").isNotNull())
    rows = (
        contacts
        .join(_country(ref_code, "phone_country_id", "country_phone", "country_phone_code"),
              "phone_country_id", "left")
        .join(_country(ref_code, "mobile_country_id", "country_mobile", "country_mobile_code"),
              "mobile_country_id", "left")
        .join(_country(ref_code, "mobile2_country_id", "country_mobile2", "country_mobile2_code"),
              "mobile2_country_id", "left")
    )
    return rows.select(*CONTACT_EXTRACT_COLUMNS)


def write_extract(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder: header row, doubled quotes, blanks kept, NULL empty."""
    write_csv(df, path)


def duplicate_company_names(partner: DataFrame) -> DataFrame:
    """Company names equal after trimming, collapsing white space and case
    folding, shared by two or more partners."""
    named = partner.where((F.col("is_company") == F.lit(True)) & F.col("name").isNotNull()) \
        .select("id", "name", normalise_name("name").alias("norm_name"))
    grouped = named.groupBy("norm_name").agg(
        F.count_distinct("id").alias("partners"),
        F.array_sort(F.collect_set("id")).alias("ids"),
        F.count_distinct("name").alias("variants"),
    )
    return grouped.where(F.col("partners") >= 2)


def partner_contact_counts(partner: DataFrame) -> DataFrame:
    """Per company: its contacts, the active ones and the decision makers."""
    children = partner.where(F.col("parent_id").isNotNull()).groupBy(F.col("parent_id").alias("company_id")).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("active") == F.lit(True)).alias("active_contacts"),
        F.count_if(F.col("decision_maker") == F.lit(True)).alias("decision_makers"),
    )
    companies = partner.where(F.col("is_company") == F.lit(True)).select(F.col("id").alias("company_id"))
    return companies.join(children, "company_id", "left").select(
        "company_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("contacts", "active_contacts", "decision_makers")],
    )


def payer_chain_resolution(partner: DataFrame) -> DataFrame:
    """Every partner's ultimate bill payer, following general-payer links."""
    walks = follow_links(partner.select("id", F.col("bill_payer_id").alias("next")), self_stop="self")
    return walks.select(
        F.col("start").alias("partner_id"), F.col("end").alias("ultimate_payer_id"),
        F.col("hops").cast("int").alias("hops"), F.col("reason").alias("stop_reason"),
    )


def partner_hierarchy_roots(partner: DataFrame) -> DataFrame:
    """Every partner's top-level parent, its depth, and whether the walk
    ended at a broken link (unknown parent or a loop)."""
    walks = follow_links(partner.select("id", F.col("parent_id").alias("next")), self_stop="cycle")
    return walks.select(
        F.col("start").alias("partner_id"), F.col("end").alias("root_id"),
        F.col("hops").cast("int").alias("depth"),
        F.col("reason").isin("missing", "cycle").alias("broken"),
    )


def carrier_payer_edges(transport_line: DataFrame) -> DataFrame:
    """Edges linking carriers and payers: carrier-payer per line, and every
    carrier on a plate to the smallest carrier id on that plate (a star per
    plate, which connects the same carriers as all pairs would)."""
    pay = transport_line.where(F.col("partner_id").isNotNull() & F.col("payer_id").isNotNull()) \
        .select(F.col("partner_id").alias("src"), F.col("payer_id").alias("dst"))
    on_plate = transport_line.where(F.col("plate_number").isNotNull() & F.col("partner_id").isNotNull()) \
        .select("plate_number", "partner_id")
    hub = on_plate.groupBy("plate_number").agg(F.min("partner_id").alias("hub"))
    star = on_plate.join(hub, "plate_number").select(F.col("partner_id").alias("src"), F.col("hub").alias("dst"))
    return pay.unionByName(star)


def partner_network_components(transport_line: DataFrame) -> DataFrame:
    """Connected groups of carriers and payers through lines and shared plates."""
    nodes = transport_line.select(F.col("partner_id").alias("node")).union(
        transport_line.select("payer_id")).where(F.col("node").isNotNull()).distinct()
    comps = connected_components(carrier_payer_edges(transport_line))
    labelled = nodes.join(comps, "node", "left").select(
        F.col("node").alias("partner_id"), F.coalesce("component", "node").alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component_id").select("partner_id", "component_id", "size")


def carrier_fleet(transport_line: DataFrame, partner: DataFrame) -> DataFrame:
    """Per carrier: transport lines, distinct plates, self-paid lines and other payers."""
    lines = transport_line.where(F.col("partner_id").isNotNull())
    fleet = lines.groupBy(F.col("partner_id").alias("carrier_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("plate_number").alias("plates"),
        F.count_if(F.col("payer_id") == F.col("partner_id")).alias("self_paid"),
        F.count_distinct(F.when(F.col("payer_id") != F.col("partner_id"), F.col("payer_id"))).alias("other_payers"),
    )
    names = partner.select(F.col("id").alias("carrier_id"), F.col("name").alias("carrier_name"))
    return fleet.join(names, "carrier_id", "left").select(
        "carrier_id", "carrier_name", "lines", "plates", "self_paid", "other_payers"
    )


def shared_plates(transport_line: DataFrame) -> DataFrame:
    """Plates on two or more transport lines, with the carriers involved."""
    grouped = transport_line.where(F.col("plate_number").isNotNull()).groupBy("plate_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("partner_id").alias("carriers"),
        F.array_sort(F.collect_set("partner_id")).alias("carrier_ids"),
        F.array_sort(F.collect_list("id")).alias("line_ids"),
    )
    return grouped.where(F.col("lines") >= 2)


# ---------------------------------------------------------------------------

def _written(extract: DataFrame, name: str) -> DataFrame:
    """Write an extract to a new CSV folder below the checkpoint root; returns its rows."""
    rows = extract.checkpoint()
    write_extract(rows, f"{checkpoint_root(rows.sparkSession)}/{name}/{stamp()}")
    return rows


def company_extract_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return _written(company_extract(t.partner, t.ref_code), "company_extract")


def contact_extract_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return _written(contact_extract(t.partner, t.ref_code), "contact_extract")


def duplicate_company_names_query(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_company_names(Tables(spark, base).partner)


def partner_contact_counts_query(spark: SparkSession, base: str) -> DataFrame:
    return partner_contact_counts(Tables(spark, base).partner)


def payer_chain_resolution_query(spark: SparkSession, base: str) -> DataFrame:
    return payer_chain_resolution(Tables(spark, base).partner)


def partner_hierarchy_roots_query(spark: SparkSession, base: str) -> DataFrame:
    return partner_hierarchy_roots(Tables(spark, base).partner)


def partner_network_components_query(spark: SparkSession, base: str) -> DataFrame:
    return partner_network_components(Tables(spark, base).transport_line)


def carrier_fleet_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return carrier_fleet(t.transport_line, t.partner)


def shared_plates_query(spark: SparkSession, base: str) -> DataFrame:
    return shared_plates(Tables(spark, base).transport_line)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

COMPANY_EXTRACT_SQL = """
SELECT p.id, p.name, p.reg_code, p.vat, pl.name AS unique_code, p.target_segment,
       pg.name AS partner_group, cs.name AS customer_status, p.block_id, p.blacklist_id,
       p.our_company_id, oc.name AS our_company, p.sales_department_id, p.email,
       sd.name AS sales_dep, e.name AS manager, p.country_id, c.name AS country,
       cp.name AS country_phone, cp.num AS country_phone_code, p.phone,
       cm.name AS country_mobile, cm.num AS country_mobile_code, p.mobile,
       p.create_date, p.first_order_date, p.total_vehicle_owned, p.boarders_vehicles_qty
FROM partner p
LEFT JOIN ref_code pl ON pl.domain = 'price_list' AND pl.partner_id = p.id
LEFT JOIN ref_code e ON e.domain = 'employee' AND e.parent_id = p.account_manager_id
LEFT JOIN ref_code pg ON pg.domain = 'partner_group' AND pg.id = p.partner_group_id
LEFT JOIN ref_code cs ON cs.domain = 'customer_status' AND cs.id = p.customer_status_id
LEFT JOIN ref_code oc ON oc.domain = 'company' AND oc.id = p.our_company_id
LEFT JOIN ref_code sd ON sd.domain = 'company' AND sd.id = p.sales_department_id
LEFT JOIN ref_code c ON c.domain = 'country' AND c.id = p.country_id
LEFT JOIN ref_code cp ON cp.domain = 'country' AND cp.id = p.phone_country_id
LEFT JOIN ref_code cm ON cm.domain = 'country' AND cm.id = p.mobile_country_id
WHERE p.active = TRUE AND p.company_type = 'company'
"""

CONTACT_EXTRACT_SQL = """
SELECT p.id, p.parent_id, p.name, p.type, p.job_position, p.decision_maker, p.lang,
       c1.name AS country_phone, c1.num AS country_phone_code, p.phone,
       c2.name AS country_mobile, c2.num AS country_mobile_code, p.mobile,
       c3.name AS country_mobile2, c3.num AS country_mobile2_code, p.mobile2,
       p.email, p.email2, p.newsletter_ok, p.participate_ok, p.is_company
FROM partner p
LEFT JOIN ref_code c1 ON c1.domain = 'country' AND c1.id = p.phone_country_id
LEFT JOIN ref_code c2 ON c2.domain = 'country' AND c2.id = p.mobile_country_id
LEFT JOIN ref_code c3 ON c3.domain = 'country' AND c3.id = p.mobile2_country_id
WHERE p.is_company = FALSE AND p.parent_id IS NOT NULL
"""

PARTNER_CONTACT_COUNTS_SQL = """
SELECT c.id AS company_id, COUNT(k.id) AS contacts,
       COUNT(k.id) FILTER (WHERE k.active) AS active_contacts,
       COUNT(k.id) FILTER (WHERE k.decision_maker) AS decision_makers
FROM partner c LEFT JOIN partner k ON k.parent_id = c.id
WHERE c.is_company = TRUE
GROUP BY c.id
"""

CARRIER_FLEET_SQL = """
SELECT t.partner_id AS carrier_id, p.name AS carrier_name, COUNT(*) AS lines,
       COUNT(DISTINCT t.plate_number) AS plates,
       COUNT(*) FILTER (WHERE t.payer_id = t.partner_id) AS self_paid,
       COUNT(DISTINCT t.payer_id) FILTER (WHERE t.payer_id <> t.partner_id) AS other_payers
FROM transport_line t LEFT JOIN partner p ON p.id = t.partner_id
WHERE t.partner_id IS NOT NULL
GROUP BY t.partner_id, p.name
"""

SHARED_PLATES_SQL = """
SELECT plate_number, COUNT(*) AS lines, COUNT(DISTINCT partner_id) AS carriers,
       list_sort(list_distinct(list(partner_id))) AS carrier_ids, list_sort(list(id)) AS line_ids
FROM transport_line WHERE plate_number IS NOT NULL
GROUP BY plate_number HAVING COUNT(*) >= 2
"""

DUPLICATE_COMPANY_NAMES_SQL = r"""
SELECT norm_name, COUNT(DISTINCT id) AS partners, list_sort(list(DISTINCT id)) AS ids,
       COUNT(DISTINCT name) AS variants
FROM (
  SELECT id, name, lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS norm_name
  FROM partner WHERE is_company = TRUE AND name IS NOT NULL
) GROUP BY norm_name HAVING COUNT(DISTINCT id) >= 2
"""

PAYER_CHAIN_RESOLUTION_SQL = """
WITH RECURSIVE walk(start, cur, hops, path, reason) AS (
  SELECT id, id, 0, [id], CAST(NULL AS VARCHAR) FROM partner
  UNION ALL
  SELECT w.start,
         CASE WHEN s.reason IS NULL THEN s.next ELSE w.cur END,
         CASE WHEN s.reason IS NULL THEN w.hops + 1 ELSE w.hops END,
         CASE WHEN s.reason IS NULL THEN list_append(w.path, s.next) ELSE w.path END,
         COALESCE(s.reason, 'moving')
  FROM walk w
  JOIN (
    SELECT p.id, p.bill_payer_id AS next, q.id IS NOT NULL AS next_exists FROM partner p
    LEFT JOIN partner q ON q.id = p.bill_payer_id
  ) n ON n.id = w.cur
  CROSS JOIN LATERAL (SELECT n.next AS next, CASE
      WHEN n.next IS NULL THEN 'none'
      WHEN n.next = w.cur THEN 'self'
      WHEN NOT n.next_exists THEN 'missing'
      WHEN list_contains(w.path, n.next) THEN 'cycle' END AS reason) s
  WHERE w.reason IS NULL OR w.reason = 'moving'
)
SELECT start AS partner_id, cur AS ultimate_payer_id, CAST(hops AS INTEGER) AS hops, reason AS stop_reason
FROM walk WHERE reason IS NOT NULL AND reason <> 'moving'
"""
