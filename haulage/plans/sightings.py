"""Border-queue sightings: decoding, cleaning, traffic reports and the
sales-lead enrichment that ties each sighted plate to order history,
transport-line parties and the external registry.

Scale notes. Sightings are the largest table and one plate may hold a large
share of them. Everything joined to sightings is first reduced to a
per-plate table restricted to sighted plates with a left-semi join (the
plate list never leaves the cluster). The per-plate tables are combined
with each other first (a small table), so the big sightings table takes
part in exactly one join, where the busiest plates' sightings are dealt over
many tasks. The eight-row checkpoint table is broadcast: its
size is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.functions.expressions import (
    last_path_segment,
    minutes_between,
    non_blank,
    ntz_literal,
    parse_admission_time,
    presence_flag,
)
from haulage.functions.plates import plate_country
from haulage.functions.segmentation import category, info_type, lead_group
from haulage.operators.relational import codes, current_orders, semi_join
from haulage.sources.io import checkpoint_root, stamp
from haulage.sources.tables import Tables

# Border checkpoints of the queue site: (code, display name, border country).
# Two codes share one name.
CHECKPOINTS = [
    ("9103", 'РПТО "Козловичи"', "PL"),
    ("7208", 'РПТО "Бигосово-1"', "LV"),
    ("72", 'РПТО "Урбаны"', "LV"),
    ("16412", 'РПТО "Привалка"', "LT"),
    ("16407", 'РПТО "Бенякони"', "LT"),
    ("16404", 'РПТО "Каменный Лог"', "LT"),
    ("16401", 'РПТО "Котловка"', "LT"),
    ("7206", 'РПТО "Бигосово-1"', "LV"),
]

RECENT_AS_OF = "2025-01-01 00:00:00"
RECENT_DAYS = 10
RECENT_DIRECTION = "EU"
COMPLETED_STAGES = (4, 5, 6)


def checkpoints(spark: SparkSession) -> DataFrame:
    """The fixed checkpoint dimension."""
    return spark.createDataFrame(CHECKPOINTS, "border_num string, border string, border_country string")


def decode_border(sighting: DataFrame) -> DataFrame:
    """Add border_num (last path segment of the URL), border and border_country."""
    with_num = sighting.withColumn("border_num", last_path_segment("source_url"))
    return with_num.join(F.broadcast(checkpoints(sighting.sparkSession)), "border_num", "left")


def sighted_plates(sighting: DataFrame) -> DataFrame:
    """Distinct non-null plate texts of the sightings, as column ``plate``."""
    return sighting.where(F.col("plate").isNotNull()).select("plate").distinct()


def _on_sighted(df: DataFrame, plate_col: str, sighting: DataFrame) -> DataFrame:
    return semi_join(df, sighted_plates(sighting), plate_col, "plate")


def recent_plate_orders(sighting: DataFrame, sales_order: DataFrame, invoice_line: DataFrame,
                        transport_line: DataFrame, partner: DataFrame, ref_code: DataFrame,
                        as_of: str = RECENT_AS_OF, days: int = RECENT_DAYS,
                        direction: str = RECENT_DIRECTION) -> DataFrame:
    """Latest request date of recent orders in one direction, per sighted
    plate, carrier name and the order's customer name."""
    since = ntz_literal(as_of) - F.make_dt_interval(F.lit(days))
    orders = current_orders(sales_order, where=F.col("date_of_request") > since)
    directions = codes(ref_code, "direction_group", "product_direction_id", direction_name="name") \
        .where(F.col("direction_name") == F.lit(direction))
    # Lines are narrowed to the recent orders first (a small key set that can
    # be broadcast), so the invoice-line scan is filtered before any shuffle.
    recent_ids = orders.select(F.col("id").alias("order_id"))
    in_direction = invoice_line.join(directions, "product_direction_id", "left_semi") \
        .join(recent_ids, "order_id", "left_semi").select(F.col("order_id").alias("_eu_order"))
    orders = orders.join(in_direction, F.col("id") == F.col("_eu_order"), "left_semi")
    lines = transport_line.select(F.col("id").alias("truck_plate_number_id"), "plate_number")
    plated = _on_sighted(orders.join(lines, "truck_plate_number_id"), "plate_number", sighting)
    carriers = partner.select(F.col("id").alias("carrier_id"), F.col("name").alias("order_carrier"))
    return (
        plated.join(carriers, "carrier_id", "left")
        .groupBy(F.col("plate_number").alias("order_plate_number"), "order_carrier",
                 F.col("customer_name").alias("order_customer_payer"))
        .agg(F.max("date_of_request").alias("order_date"))
    )


def transport_line_parties(sighting: DataFrame, transport_line: DataFrame, partner: DataFrame) -> DataFrame:
    """Carrier, payer, contracts and the carrier's general payer for every
    transport line whose plate was sighted."""
    lines = _on_sighted(transport_line.where(F.col("plate_number").isNotNull()), "plate_number", sighting)
    carrier = partner.select(F.col("id").alias("partner_id"), F.col("name").alias("tl_carrier"),
                             F.col("signed_contract_id").alias("carrier_contract_id"), "bill_payer_id")
    payer = partner.select(F.col("id").alias("payer_id"), F.col("name").alias("payer"),
                           F.col("signed_contract_id").alias("payer_contract_id"))
    general = partner.select(F.col("id").alias("bill_payer_id"), F.col("name").alias("carrier_general_payer"))
    return (
        lines.join(carrier, "partner_id", "left")
        .join(payer, "payer_id", "left")
        .join(general, "bill_payer_id", "left")
        .select(F.col("id").alias("transport_line_id"), F.col("plate_number").alias("tl_plate_number"),
                "tl_carrier", "carrier_contract_id", "payer", "payer_contract_id", "carrier_general_payer")
    )


def last_order_per_plate(sighting: DataFrame, sales_order: DataFrame, transport_line: DataFrame,
                         partner: DataFrame, stages: tuple[int, ...] = COMPLETED_STAGES) -> DataFrame:
    """Per sighted plate: its highest-id order in the given stages, that
    order's payer and contract, and the order count of its transport line."""
    orders = current_orders(sales_order).where(
        F.col("stage_id").isin(*stages) & F.col("truck_plate_number_id").isNotNull()
    )
    # Orders are read once: each line's last order and count first, then the
    # latest of the lines that share a plate.
    last = F.struct(F.col("id").alias("last_order_id"), "order_done_time", "customer_name", "customer_id")
    per_line = orders.groupBy("truck_plate_number_id").agg(
        F.max_by(last, "id").alias("last"), F.count("id").alias("truck_total_orders"))
    lines = _on_sighted(transport_line.select(F.col("id").alias("truck_plate_number_id"), "plate_number"),
                        "plate_number", sighting)
    chosen = per_line.join(lines, "truck_plate_number_id").groupBy("plate_number").agg(
        F.max_by(F.struct("last", "truck_total_orders"), F.col("last.last_order_id")).alias("of")
    ).select("plate_number", "of.last.*", "of.truck_total_orders").where(F.col("last_order_id").isNotNull())
    contracts = partner.select(F.col("id").alias("customer_id"),
                               F.col("signed_contract_id").alias("last_order_payer_contract"))
    return (
        chosen.join(contracts, "customer_id", "left")
        .select(F.col("plate_number").alias("last_order_truck_plate"), "last_order_id", "order_done_time",
                F.col("customer_name").alias("last_order_payer"), "last_order_payer_contract",
                "truck_total_orders")
    )


def plate_profiles(recent: DataFrame, parties: DataFrame, registry: DataFrame, last: DataFrame) -> DataFrame:
    """Everything known per plate, as the product of the matches of each
    source (a plate with 2 recent-order rows, 2 lines and 3 registry rows
    gets 12 rows); a plate known to one source only keeps its rows."""
    r = recent.withColumn("_p", F.col("order_plate_number"))
    t = parties.withColumn("_p2", F.col("tl_plate_number"))
    g = registry.where(F.col("db_plate_number").isNotNull()).withColumn("_p3", F.col("db_plate_number"))
    lo = last.withColumn("_p4", F.col("last_order_truck_plate"))
    rt = r.join(t, r["_p"] == t["_p2"], "full").withColumn("_p", F.coalesce("_p", "_p2")).drop("_p2")
    rtg = rt.join(g, rt["_p"] == g["_p3"], "full").withColumn("_p", F.coalesce("_p", "_p3")).drop("_p3")
    out = rtg.join(lo, rtg["_p"] == lo["_p4"], "full").withColumn("_p", F.coalesce("_p", "_p4")).drop("_p4")
    return out.withColumnRenamed("_p", "profile_plate")


def segment(enriched: DataFrame) -> DataFrame:
    """Add is_our_order, info_type, category and lead_group."""
    kind = info_type(F.col("order_plate_number"), F.col("tl_carrier"), F.col("db_plate_number"))
    out = enriched.withColumn("is_our_order", presence_flag("order_plate_number")).withColumn("info_type", kind)
    cat = category(F.col("info_type"), F.col("order_carrier"), F.col("order_customer_payer"),
                   F.col("carrier_general_payer"), F.col("tl_carrier"), F.col("carrier_contract_id"),
                   F.col("last_order_payer"), F.col("last_order_payer_contract"))
    out = out.withColumn("category", cat)
    return out.withColumn("lead_group", lead_group(F.col("info_type"), F.col("category")))


LEAD_COLUMNS = [
    "plate", "scraped_at", "queue_no", "vehicle_type", "border", "border_country", "plate_country",
    "order_plate_number", "order_carrier", "order_customer_payer", "order_date",
    "transport_line_id", "tl_plate_number", "tl_carrier", "carrier_contract_id", "payer",
    "payer_contract_id", "carrier_general_payer",
    "db_plate_number", "db", "listed_on",
    "last_order_truck_plate", "last_order_id", "order_done_time", "last_order_payer",
    "last_order_payer_contract", "truck_total_orders",
    "is_our_order", "info_type", "category", "lead_group",
]


def label_profiles(profiles: DataFrame, plates: DataFrame | None = None) -> DataFrame:
    """Attach plate country and the lead labels to every profile row.

    Everything the labels depend on is per plate (and per match
    combination), so they are computed here once instead of once per
    sighting. With ``plates`` (distinct plates in column ``plate``), each of
    those plates gets a row even when no source knows it.
    """
    if plates is not None:
        keys = plates.select(F.col("plate").alias("_key"))
        profiles = keys.join(profiles, keys["_key"] == profiles["profile_plate"], "left") \
            .drop("profile_plate").withColumnRenamed("_key", "profile_plate")
    return segment(profiles).withColumn("plate_country", plate_country("profile_plate"))


# Labels of a sighting whose plate no source knows.
UNKNOWN_PLATE_LABELS = {"is_our_order": "NO", "info_type": "No info", "lead_group": "no_info_clients"}


# The plates whose sightings are spread over many tasks, and over how many parts each.
BUSY_PLATES = 20
SALT_BUCKETS = 200


def busiest_plates(sighting: DataFrame, n: int = BUSY_PLATES) -> DataFrame:
    """The ``n`` plates with most sightings, as column ``busy_plate``."""
    return sighting.where(F.col("plate").isNotNull()).groupBy(F.col("plate").alias("busy_plate")).count() \
        .orderBy(F.desc("count"), "busy_plate").limit(n).select("busy_plate")


def enrich_sightings(sighting: DataFrame, labelled: DataFrame, salt_buckets: int | None = None,
                     busy: DataFrame | None = None) -> DataFrame:
    """Decode the border and attach the labelled plate profiles to every
    sighting (one row per profile row of its plate). Sightings whose plate
    has no profile row get the no-information labels, and their plate
    country is classified on the spot.

    With ``salt_buckets`` the join key is salted: each sighting gets a
    bucket from a hash of its own columns and each profile row is repeated
    once per bucket, so one plate's sightings spread over that many join
    partitions. Adaptive skew handling goes by the bytes read and misses a
    plate whose few bytes make most of the result. ``busy`` (a short list of
    plates, see :func:`busiest_plates`) limits the salt to those plates. The
    rows are the same either way.
    """
    decoded = decode_border(sighting)
    if salt_buckets:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in sighting.columns]), F.lit(salt_buckets)).cast("int")
        buckets = F.sequence(F.lit(0), F.lit(salt_buckets - 1))
        if busy is not None:
            decoded = decoded.join(F.broadcast(busy), F.col("plate") == F.col("busy_plate"), "left")
            labelled = labelled.join(F.broadcast(busy), F.col("profile_plate") == F.col("busy_plate"), "left")
            bucket = F.when(F.col("busy_plate").isNotNull(), bucket).otherwise(0)
            buckets = F.when(F.col("busy_plate").isNotNull(), buckets).otherwise(F.array(F.lit(0)))
        decoded = decoded.withColumn("_salt", bucket).drop("busy_plate")
        labelled = labelled.withColumn("_salt", F.explode(buckets)).drop("busy_plate")
        cond = (decoded["plate"] == labelled["profile_plate"]) & (decoded["_salt"] == labelled["_salt"])
        joined = decoded.join(labelled, cond, "left").drop(decoded["_salt"]).drop(labelled["_salt"])
    else:
        joined = decoded.join(labelled, decoded["plate"] == labelled["profile_plate"], "left")
    filled = joined.withColumns({
        "plate_country": F.coalesce(F.col("plate_country"), plate_country("plate")),
        **{c: F.coalesce(F.col(c), F.lit(v)) for c, v in UNKNOWN_PLATE_LABELS.items()},
    })
    return filled.select(*LEAD_COLUMNS)


def lead_profiles(t: Tables, sighting: DataFrame | None = None, as_of: str = RECENT_AS_OF) -> DataFrame:
    """Labelled profiles of every distinct plate in ``sighting`` (default: the table)."""
    s = t.sighting if sighting is None else sighting
    recent = recent_plate_orders(s, t.sales_order, t.invoice_line, t.transport_line, t.partner,
                                 t.ref_code, as_of=as_of)
    parties = transport_line_parties(s, t.transport_line, t.partner)
    registry = t.external_registry.select("db_plate_number", "db", "listed_on")
    last = last_order_per_plate(s, t.sales_order, t.transport_line, t.partner)
    return label_profiles(plate_profiles(recent, parties, registry, last), sighted_plates(s))


def sighting_lead_segmentation(t: Tables, as_of: str = RECENT_AS_OF, salt_buckets: int | None = SALT_BUCKETS) -> DataFrame:
    """Every sighting enriched with border, plate country, order history,
    transport-line parties and registry hits, and segmented into leads. The
    busiest plates' sightings are joined in ``salt_buckets`` parts."""
    return enrich_sightings(t.sighting, lead_profiles(t, as_of=as_of), salt_buckets, busiest_plates(t.sighting))


def lead_traffic(t: Tables, as_of: str = RECENT_AS_OF, sighting: DataFrame | None = None) -> DataFrame:
    """Sightings per plate and border country, with the plate's carrier and
    lead labels (one row per profile row of the plate).

    Sightings are counted before the join, so a plate seen a billion times
    takes part in it with one row per country. ``sighting`` replaces the table.
    """
    sighting = t.sighting if sighting is None else sighting
    seen = decode_border(sighting).groupBy("plate", "border_country").agg(
        F.count(F.lit(1)).alias("sightings"), F.max("scraped_at").alias("last_seen"))
    labels = lead_profiles(t, sighting, as_of).select("profile_plate", "tl_carrier", *UNKNOWN_PLATE_LABELS)
    return seen.join(labels, F.col("plate") == F.col("profile_plate"), "left").drop("profile_plate") \
        .fillna(UNKNOWN_PLATE_LABELS)


def lead_group_summary(traffic: DataFrame) -> DataFrame:
    """Enriched sightings and distinct plates per lead group, info type and border country."""
    return traffic.groupBy("lead_group", "info_type", "border_country").agg(
        F.sum("sightings").alias("sightings"),
        F.count_distinct("plate").alias("plates"),
    )


def plate_lead_list(traffic: DataFrame) -> DataFrame:
    """Every plate with its border country and lead labels. ``file_rows``
    counts a sighting once, however many matches its plate has."""
    return traffic.select("plate", "border_country", "info_type", "lead_group", F.col("sightings").alias("file_rows")).distinct()


def border_trips(sighting: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Trips per plate: runs of sightings at most ``gap_hours`` (24 or more) apart.

    Sightings of one day always belong together, so only the first and last
    of each plate's days are compared. Returns plate, first_seen, last_seen.
    """
    days = sighting.where(non_blank("plate")).groupBy("plate", F.to_date("scraped_at").alias("day")).agg(
        F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"))
    in_order = Window.partitionBy("plate").orderBy("day")
    gap = F.make_dt_interval(hours=F.lit(gap_hours))
    starts = F.coalesce(F.col("first_seen") > F.lag("last_seen").over(in_order) + gap, F.lit(True)).cast("int")
    return days.withColumn("starts", starts).withColumn("trip", F.sum("starts").over(in_order)) \
        .groupBy("plate", "trip").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).drop("trip")


def missed_border_trips(sighting: DataFrame, sales_order: DataFrame, transport_line: DataFrame, partner: DataFrame,
                        days_before: int = 10) -> DataFrame:
    """Per carrier, the border trips of its trucks with and without an order of ours.

    A trip is served by an uncancelled order for its plate that was requested
    at most ``days_before`` days (one or more) before the trip, or during it.
    Requests are reduced to the first and last of each day: a trip's window is
    longer than a day, so it holds one of the two if it holds any.
    """
    orders = current_orders(sales_order).where(F.col("main_cancel_reason_id").isNull() & F.col("date_of_request").isNotNull())
    plates = transport_line.select(F.col("id").alias("truck_plate_number_id"), F.col("plate_number").alias("ordered"))
    requests = orders.join(plates, "truck_plate_number_id").groupBy("ordered", F.to_date("date_of_request").alias("day")).agg(
        F.min("date_of_request").alias("earliest"), F.max("date_of_request").alias("latest"))
    since = F.col("first_seen") - F.make_dt_interval(F.lit(days_before))
    fits = (F.col("plate") == F.col("ordered")) & (F.col("latest") >= since) & (F.col("earliest") <= F.col("last_seen"))
    trips = border_trips(sighting).join(requests, fits, "left").groupBy("plate", "first_seen", "last_seen").agg(
        (F.count("ordered") > 0).alias("served"))
    per_plate = trips.groupBy("plate").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if("served").alias("served_trips"),
        F.max(F.when(~F.col("served"), F.col("last_seen"))).alias("last_missed"))
    carriers = transport_line.where(F.col("partner_id").isNotNull()).select(
        F.col("partner_id").alias("carrier_id"), F.col("plate_number").alias("plate")).distinct()
    names = partner.select(F.col("id").alias("carrier_id"), F.col("name").alias("carrier_name"))
    return per_plate.join(carriers, "plate").groupBy("carrier_id").agg(
        F.sum("trips").alias("trips"), F.sum("served_trips").alias("served_trips"), F.max("last_missed").alias("last_missed"),
    ).join(names, "carrier_id", "left").select(
        "carrier_id", "carrier_name", "trips", "served_trips", (F.col("trips") - F.col("served_trips")).alias("missed_trips"), "last_missed")


def carrier_lead_board(traffic: DataFrame) -> DataFrame:
    """Per transport-line carrier seen at the border: distinct sighted
    plates, sightings, the latest sighting and its lead groups, so sales can
    work through carriers rather than single plates. Sightings of plates
    without a transport line are left out."""
    known = traffic.where(F.col("tl_carrier").isNotNull())
    return known.groupBy("tl_carrier").agg(
        F.count_distinct("plate").alias("plates"),
        F.sum("sightings").alias("sighting_rows"),
        F.max("last_seen").alias("last_seen"),
        F.array_sort(F.collect_set("lead_group")).alias("lead_groups"),
        F.count_distinct("border_country").alias("border_countries"),
    )


def plate_country_by_border(sighting: DataFrame) -> DataFrame:
    """Which plate nationalities queue at which border: sighting rows and
    distinct plates per border country and plate-country label. Plates are
    classified once per distinct plate, not once per sighting."""
    per_plate = sighting.withColumn("border_num", last_path_segment("source_url")) \
        .join(F.broadcast(checkpoints(sighting.sparkSession)).select("border_num", "border_country"),
              "border_num", "left") \
        .groupBy("border_country", "plate").agg(F.count(F.lit(1)).alias("n"))
    labelled = per_plate.withColumn("plate_country", plate_country("plate"))
    return labelled.groupBy("border_country", "plate_country").agg(
        F.sum("n").cast("bigint").alias("sightings"),
        F.count("plate").alias("plates"),
    )


def plate_country_census(transport_line: DataFrame) -> DataFrame:
    """Transport lines and distinct plates per plate-country label."""
    labelled = transport_line.select("plate_number", plate_country("plate_number").alias("plate_country"))
    return labelled.groupBy("plate_country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("plate_number").alias("plates"),
    )


def sighting_border_decode(sighting: DataFrame) -> DataFrame:
    return decode_border(sighting).select("plate", "source_url", "scraped_at", "border_num", "border",
                                          "border_country")


def unique_sightings(sighting: DataFrame) -> DataFrame:
    """Exact repeated rows collapsed, with border_num and scrape day."""
    return sighting.distinct().withColumn("border_num", last_path_segment("source_url")) \
        .withColumn("day", F.to_date("scraped_at"))


def border_daily_queue(sighting: DataFrame) -> DataFrame:
    """Per checkpoint and scrape day: distinct sightings, distinct plates and
    the share of the busiest plate."""
    per_plate = unique_sightings(sighting).groupBy("border_num", "day", "plate").agg(
        F.count(F.lit(1)).alias("n"))
    named = non_blank("plate")
    per_day = per_plate.groupBy("border_num", "day").agg(
        F.sum("n").alias("sightings"),
        F.count_if(named).alias("plates"),
        F.max(F.when(named, F.col("n"))).alias("hot"),
    )
    return per_day.select(
        "border_num", "day", F.col("sightings").cast("bigint").alias("sightings"), "plates",
        (F.coalesce(F.col("hot"), F.lit(0)).cast("double") / F.col("sightings")).alias("hot_share"),
    )


def plate_presence(sighting: DataFrame) -> DataFrame:
    """Per plate: distinct sightings, first and last seen, checkpoints and days."""
    rows = unique_sightings(sighting).where(non_blank("plate"))
    return rows.groupBy("plate").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        F.count_distinct(F.when(non_blank("border_num"), F.col("border_num"))).alias("checkpoints"),
        F.count_distinct("day").alias("days"),
    )


def queue_wait_by_border(sighting: DataFrame, long_wait_hours: int = 72) -> DataFrame:
    """Average and longest wait from queue admission to scrape, per checkpoint and day."""
    rows = unique_sightings(sighting).withColumn("admission", parse_admission_time("queue_admission")) \
        .where(F.col("admission").isNotNull()) \
        .withColumn("wait", minutes_between("admission", "scraped_at"))
    return rows.groupBy("border_num", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("wait").alias("avg_wait_minutes"),
        F.max("wait").alias("max_wait_minutes"),
        F.count_if(F.col("wait") > long_wait_hours * 60).alias("long_waits"),
    )


INGEST_COLUMNS = ["plate", "source_url", "queue_admission", "scraped_at", "queue_no", "vehicle_type"]


def ingest_sightings(sighting: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw scraper rows into (clean, rejected).

    Clean rows are distinct full rows with their number of copies, the
    checkpoint code and the parsed admission time. Rejected rows carry a
    reason: 'missing plate' (NULL or empty) or 'missing url'.
    """
    reason = (F.when(~non_blank("plate") | F.col("plate").isNull(), "missing plate")
              .when(F.col("source_url").isNull(), "missing url"))
    tagged = sighting.withColumn("reject_reason", reason)
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    clean = (
        tagged.where(F.col("reject_reason").isNull())
        .groupBy(*INGEST_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("border_num", last_path_segment("source_url"))
        .withColumn("admission_time", parse_admission_time("queue_admission"))
        .select(*INGEST_COLUMNS, "border_num", "admission_time", "copies")
    )
    return clean, rejected


def write_ingested(clean: DataFrame, rejected: DataFrame, clean_path: str, quarantine_path: str, load: str) -> None:
    """Store clean rows by scrape day and rejected rows with their reason.

    ``load`` names the input, such as the scraper file. Within a day only the
    rows of the same load are replaced: a rerun adds no rows, and several
    files of one day stand side by side.
    """
    from haulage.sources.io import write_partitions

    for rows, path in ((clean, clean_path), (rejected, quarantine_path)):
        keyed = rows.withColumns({"scrape_day": F.to_date("scraped_at"), "load": F.lit(load)})
        write_partitions(keyed, path, ["scrape_day", "load"])


def read_ingested(spark: SparkSession, clean_path: str) -> DataFrame:
    """The stored clean sightings; rows that several loads repeat are one, with all their copies."""
    stored = spark.read.parquet(clean_path)
    keys = [c for c in stored.columns if c not in ("copies", "load", "scrape_day")]
    return stored.groupBy(*keys).agg(F.sum("copies").alias("copies"))


# ---------------------------------------------------------------------------

def recent_plate_orders_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return recent_plate_orders(t.sighting, t.sales_order, t.invoice_line, t.transport_line, t.partner, t.ref_code)


def transport_line_parties_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return transport_line_parties(t.sighting, t.transport_line, t.partner)


def last_order_per_plate_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return last_order_per_plate(t.sighting, t.sales_order, t.transport_line, t.partner)


def sighting_lead_segmentation_query(spark: SparkSession, base: str) -> DataFrame:
    return sighting_lead_segmentation(Tables(spark, base))


def lead_group_summary_query(spark: SparkSession, base: str) -> DataFrame:
    return lead_group_summary(lead_traffic(Tables(spark, base)))


def missed_border_trips_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return missed_border_trips(t.sighting, t.sales_order, t.transport_line, t.partner)


def carrier_lead_board_query(spark: SparkSession, base: str) -> DataFrame:
    return carrier_lead_board(lead_traffic(Tables(spark, base)))


def plate_country_by_border_query(spark: SparkSession, base: str) -> DataFrame:
    return plate_country_by_border(Tables(spark, base).sighting)


def plate_country_census_query(spark: SparkSession, base: str) -> DataFrame:
    return plate_country_census(Tables(spark, base).transport_line)


def sighting_border_decode_query(spark: SparkSession, base: str) -> DataFrame:
    return sighting_border_decode(Tables(spark, base).sighting)


def sighting_ingest_query(spark: SparkSession, base: str) -> DataFrame:
    """Store the clean and the rejected sightings in a new folder and return the clean table."""
    clean, rejected = ingest_sightings(Tables(spark, base).sighting)
    root = f"{checkpoint_root(spark)}/sighting_ingest/{stamp()}"
    write_ingested(clean, rejected, f"{root}/clean", f"{root}/quarantine", "sighting")
    return spark.read.schema(clean.schema).parquet(f"{root}/clean").select(clean.columns)


def border_daily_queue_query(spark: SparkSession, base: str) -> DataFrame:
    return border_daily_queue(Tables(spark, base).sighting)


def plate_presence_query(spark: SparkSession, base: str) -> DataFrame:
    return plate_presence(Tables(spark, base).sighting)


def queue_wait_by_border_query(spark: SparkSession, base: str) -> DataFrame:
    return queue_wait_by_border(Tables(spark, base).sighting)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_CURRENT = (
    "(SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)"
)
_SIGHTED = "(SELECT DISTINCT plate FROM sighting WHERE plate IS NOT NULL)"
_CHECKPOINTS_SQL = "(VALUES " + ", ".join(
    "('{}', '{}', '{}')".format(c, n.replace("'", "''"), k) for c, n, k in CHECKPOINTS
) + ") AS cp(border_num, border, border_country)"

RECENT_PLATE_ORDERS_SQL = f"""
SELECT t.plate_number AS order_plate_number, p.name AS order_carrier, o.customer_name AS order_customer_payer,
       MAX(o.date_of_request) AS order_date
FROM {_CURRENT} o
JOIN transport_line t ON t.id = o.truck_plate_number_id
LEFT JOIN partner p ON p.id = o.carrier_id
WHERE o.date_of_request > TIMESTAMP '{RECENT_AS_OF}' - INTERVAL {RECENT_DAYS} DAY
  AND t.plate_number IN {_SIGHTED}
  AND o.id IN (SELECT l.order_id FROM invoice_line l JOIN ref_code d
               ON d.domain = 'direction_group' AND d.id = l.product_direction_id AND d.name = '{RECENT_DIRECTION}')
GROUP BY 1, 2, 3
"""

TRANSPORT_LINE_PARTIES_SQL = f"""
SELECT t.id AS transport_line_id, t.plate_number AS tl_plate_number, c.name AS tl_carrier,
       c.signed_contract_id AS carrier_contract_id, p.name AS payer, p.signed_contract_id AS payer_contract_id,
       g.name AS carrier_general_payer
FROM transport_line t
LEFT JOIN partner c ON c.id = t.partner_id
LEFT JOIN partner p ON p.id = t.payer_id
LEFT JOIN partner g ON g.id = c.bill_payer_id
WHERE t.plate_number IN {_SIGHTED}
"""

LAST_ORDER_PER_PLATE_SQL = f"""
WITH o AS (SELECT * FROM {_CURRENT} WHERE stage_id IN (4, 5, 6) AND truck_plate_number_id IS NOT NULL),
last AS (
  SELECT t.plate_number, MAX(o.id) AS last_order_id FROM o JOIN transport_line t ON t.id = o.truck_plate_number_id
  WHERE t.plate_number IN {_SIGHTED} GROUP BY t.plate_number
),
counts AS (SELECT truck_plate_number_id, COUNT(DISTINCT id) AS n FROM o GROUP BY truck_plate_number_id)
SELECT last.plate_number AS last_order_truck_plate, last.last_order_id, o.order_done_time,
       o.customer_name AS last_order_payer, p.signed_contract_id AS last_order_payer_contract,
       counts.n AS truck_total_orders
FROM last JOIN o ON o.id = last.last_order_id
LEFT JOIN partner p ON p.id = o.customer_id
LEFT JOIN counts ON counts.truck_plate_number_id = o.truck_plate_number_id
"""

SIGHTING_BORDER_DECODE_SQL = f"""
SELECT s.plate, s.source_url, s.scraped_at, s.border_num, cp.border, cp.border_country
FROM (SELECT *, CASE WHEN source_url IS NULL THEN NULL
                     ELSE regexp_extract(source_url, '[^/]*$') END AS border_num FROM sighting) s
LEFT JOIN {_CHECKPOINTS_SQL} ON cp.border_num = s.border_num
"""

_UNIQUE_SQL = """(SELECT DISTINCT *, regexp_extract(source_url, '[^/]*$') AS border_num,
                  CAST(scraped_at AS DATE) AS day FROM sighting)"""
_UNIQUE_NULLSAFE_SQL = """(SELECT *, CASE WHEN source_url IS NULL THEN NULL
                  ELSE regexp_extract(source_url, '[^/]*$') END AS border_num,
                  CAST(scraped_at AS DATE) AS day FROM (SELECT DISTINCT * FROM sighting))"""

BORDER_DAILY_QUEUE_SQL = f"""
WITH u AS {_UNIQUE_NULLSAFE_SQL},
per_plate AS (SELECT border_num, day, plate, COUNT(*) AS n FROM u WHERE plate IS NOT NULL AND plate <> ''
              GROUP BY ALL)
SELECT t.border_num, t.day, t.sightings, COALESCE(p.plates, 0) AS plates,
       COALESCE(p.hot, 0)::DOUBLE / t.sightings AS hot_share
FROM (SELECT border_num, day, COUNT(*) AS sightings FROM u GROUP BY ALL) t
LEFT JOIN (SELECT border_num, day, COUNT(*) AS plates, MAX(n) AS hot FROM per_plate GROUP BY ALL) p
  ON p.border_num IS NOT DISTINCT FROM t.border_num AND p.day = t.day
"""

PLATE_PRESENCE_SQL = f"""
SELECT plate, COUNT(*) AS sightings, MIN(scraped_at) AS first_seen, MAX(scraped_at) AS last_seen,
       COUNT(DISTINCT border_num) FILTER (WHERE border_num IS NOT NULL AND border_num <> '') AS checkpoints,
       COUNT(DISTINCT day) AS days
FROM {_UNIQUE_NULLSAFE_SQL} WHERE plate IS NOT NULL AND plate <> '' GROUP BY plate
"""

QUEUE_WAIT_BY_BORDER_SQL = f"""
WITH u AS (
  SELECT *, COALESCE(
      CASE WHEN regexp_full_match(queue_admission, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}')
           THEN try_strptime(queue_admission, '%Y-%m-%d %H:%M') END,
      CASE WHEN regexp_full_match(queue_admission, '\\d{{2}}\\.\\d{{2}}\\.\\d{{4}} \\d{{2}}:\\d{{2}}')
           THEN try_strptime(queue_admission, '%d.%m.%Y %H:%M') END) AS admission
  FROM {_UNIQUE_NULLSAFE_SQL}
)
SELECT border_num, day, COUNT(*) AS rows,
       AVG(epoch_us(scraped_at) - epoch_us(admission)) / 60000000.0 AS avg_wait_minutes,
       MAX(epoch_us(scraped_at) - epoch_us(admission)) / 60000000.0 AS max_wait_minutes,
       COUNT(*) FILTER (WHERE (epoch_us(scraped_at) - epoch_us(admission)) > 72::BIGINT * 3600 * 1000000) AS long_waits
FROM u WHERE admission IS NOT NULL GROUP BY border_num, day
"""

SIGHTING_INGEST_SQL = """
SELECT plate, source_url, queue_admission, scraped_at, queue_no, vehicle_type,
       regexp_extract(source_url, '[^/]*$') AS border_num,
       COALESCE(
         CASE WHEN regexp_full_match(queue_admission, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}')
              THEN try_strptime(queue_admission, '%Y-%m-%d %H:%M') END,
         CASE WHEN regexp_full_match(queue_admission, '\\d{2}\\.\\d{2}\\.\\d{4} \\d{2}:\\d{2}')
              THEN try_strptime(queue_admission, '%d.%m.%Y %H:%M') END) AS admission_time,
       COUNT(*) AS copies
FROM sighting
WHERE plate IS NOT NULL AND plate <> '' AND source_url IS NOT NULL
GROUP BY ALL
"""

MISSED_BORDER_TRIPS_SQL = f"""
WITH s AS (SELECT DISTINCT plate, scraped_at AS t FROM sighting WHERE plate IS NOT NULL AND plate <> ''),
g AS (SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY plate ORDER BY t) + INTERVAL 24 HOUR THEN 0 ELSE 1 END AS starts FROM s),
n AS (SELECT *, SUM(starts) OVER (PARTITION BY plate ORDER BY t) AS trip FROM g),
trips AS (SELECT plate, MIN(t) AS a, MAX(t) AS b FROM n GROUP BY plate, trip),
req AS (SELECT l.plate_number, o.date_of_request AS r FROM {_CURRENT} o JOIN transport_line l ON l.id = o.truck_plate_number_id
        WHERE o.main_cancel_reason_id IS NULL),
judged AS (SELECT *, EXISTS (SELECT 1 FROM req WHERE plate_number = plate AND r BETWEEN a - INTERVAL 10 DAY AND b) AS served FROM trips),
c AS (SELECT DISTINCT partner_id, plate_number FROM transport_line WHERE partner_id IS NOT NULL)
SELECT c.partner_id AS carrier_id, p.name AS carrier_name, COUNT(*) AS trips, COUNT(*) FILTER (WHERE served) AS served_trips,
       COUNT(*) FILTER (WHERE NOT served) AS missed_trips, MAX(b) FILTER (WHERE NOT served) AS last_missed
FROM judged JOIN c ON c.plate_number = plate LEFT JOIN partner p ON p.id = c.partner_id
GROUP BY c.partner_id, p.name
"""
