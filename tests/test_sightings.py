import pytest
from pyspark.sql import functions as F
from haulage.plans import sightings as si
from haulage.sources.tables import Tables
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("query, sql", [
    (si.recent_plate_orders_query, si.RECENT_PLATE_ORDERS_SQL),
    (si.transport_line_parties_query, si.TRANSPORT_LINE_PARTIES_SQL),
    (si.last_order_per_plate_query, si.LAST_ORDER_PER_PLATE_SQL),
    (si.sighting_border_decode_query, si.SIGHTING_BORDER_DECODE_SQL),
    (si.border_daily_queue_query, si.BORDER_DAILY_QUEUE_SQL),
    (si.plate_presence_query, si.PLATE_PRESENCE_SQL),
    (si.queue_wait_by_border_query, si.QUEUE_WAIT_BY_BORDER_SQL),
    (si.sighting_ingest_query, si.SIGHTING_INGEST_SQL),
])
def test_matches_reference_sql(spark, sf001, duck_sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck_sf001, sql)


PLATES = [
    ("ABC123", "Lithuanian"), ("WA12345", "Polish"), ("ab1234", "Latvian"), ("A123BC77", "Russian"),
    ("AB12347", "Belarusian company"), ("1234AB7", "Belarusian personal"),
    ("123AB02", "Kazahstan personal"), ("123ABC02", "Kazahstan company"),
    ("01A23BCD", "Uzbekistan personal"), ("10123ABC-x", "Uzbekistan company"),
    ("01123ABI", "Kirgyzstan personal"), ("01123AB", "Kirgyzstan company"),
    ("1234DJ01", "Tajikistan personal"), ("123АВ01", "Tajikistan company"),
    ("AB1234AG", "Turkmenistan personal"), ("1234AGA", "Turkmenistan company"),
    ("34AB1234", "Turkish"), ("CB12345", "Polish"), ("WA1234AG", "Polish"),
    ("01123ABC", "Uzbekistan company"), ("123DJ01", "Kazahstan personal"),
    ("abc123", "Other"), ("ABC 123", "Other"), ("A123BC00", "Other"), (None, "Other"),
    # made-up edge shapes: a trailing line feed is accepted like a Python '$', other endings are not
    ("ABC123\n", "Lithuanian"), ("ABC123\r", "Other"), ("ab١٢٣", "Latvian"),
    ("A123BC977", "Russian"), ("A123BC38", "Other"), ("ZZ12345", "Other"),
]


# One row per case: order carrier, order payer, general payer, line carrier, its
# contract, last payer, that payer's contract; then category and lead group.
LEAD_CASES = """
Order a a - - - - - | order payer is order carrier | current_clients
Order a b - - - - - | order payer isn't order carrier | current_clients
Order - - - - - - - | order payer isn't order carrier | current_clients
Order a b c - - - - | order payer isn't order carrier and isn't contract payer | current_clients
Order a b b - - - - | order payer isn't order carrier and is contract payer | current_clients
Order a a b - - - - | order payer is order carrier and isn't contract payer | current_clients
Order a a a - - - - | - | current_clients
Order a b a - - - - | - | current_clients
DB - - - - - - - | DB leads | DB_leads
TL - - - a - b - | Lead carrier or/and lead payer | leads_fv_carrier
TL - - - a - - - | Lead carrier or/and lead payer | leads_fv_carrier
TL - - - a - a - | Lead carrier or new payer or upsell payer | leads_carrier
TL - - - a - a 1 | - | Other
TL - - - a - b 1 | Lead carrier, upsell payer or lead new payer | leads_carrier
TL - - b a - a - | Lead carrier or upsell payer | leads_carrier
TL - - b a - a 1 | - | Other
TL - - b a - b 1 | Lead carrier or upsell payer | leads_carrier
TL - - b a - b - | - | Other
TL - - b a - c - | Lead carrier, upsell payer or lead new payer | leads_carrier
TL - - b a - c 1 | Lead carrier or upsell payer | leads_carrier
TL - - a a - c 1 | - | Other
TL - - - a 1 a - | Upsell carrier, upsell payer or lead new payer | upsell
TL - - - a 1 b - | Upsell carrier or lead payer | upsell
TL - - - a 1 b 1 | Upsell carrier, upsell payer or lead new payer | upsell
TL - - b a 1 a 1 | Upsell carrier or upsell payer | upsell
TL - - b a 1 a - | - | Other
TL - - b a 1 b 1 | Upsell carrier or upsell payer | upsell
TL - - b a 1 b - | - | Other
TL - - b a 1 c - | Upsell carrier, upsell payer or lead new payer | upsell
TL - - b a 1 c 1 | Upsell carrier or payer or lead new payer | upsell
None - - - - - - - | - | no_info_clients
"""


def test_fan_out_multiplies_matches(spark):
    recent = spark.createDataFrame([("P1", "c1", "x", None), ("P1", "c2", "y", None)],
                                   "order_plate_number string, order_carrier string, order_customer_payer string, order_date timestamp_ntz")
    parties = spark.createDataFrame([(1, "P1", "t", None, None, None, None), (2, "P1", "u", None, None, None, None)],
                                    "transport_line_id bigint, tl_plate_number string, tl_carrier string, carrier_contract_id bigint, payer string, payer_contract_id bigint, carrier_general_payer string")
    registry = spark.createDataFrame([("P1", "a", None), ("P1", "b", None), ("P1", "c", None), ("P9", "d", None)],
                                     "db_plate_number string, db string, listed_on date")
    last = spark.createDataFrame([], "last_order_truck_plate string, last_order_id bigint, order_done_time timestamp_ntz, last_order_payer string, last_order_payer_contract bigint, truck_total_orders bigint")
    prof = si.label_profiles(si.plate_profiles(recent, parties, registry, last))
    sightings = spark.createDataFrame(
        [("P1", "https://x/9103", None, None, 1, "truck"), ("P9", "https://x/72", None, None, 2, "truck"),
         ("P5", None, None, None, 3, "truck"), (None, "https://x/9103/", None, None, 4, "truck")],
        "plate string, source_url string, queue_admission string, scraped_at timestamp_ntz, queue_no int, vehicle_type string")
    out = si.enrich_sightings(sightings, prof).collect()
    by_plate = {}
    for r in out:
        by_plate.setdefault(r.plate, []).append(r)
    assert len(by_plate["P1"]) == 12
    assert {r.border_country for r in by_plate["P1"]} == {"PL"}
    assert [r.info_type for r in by_plate["P9"]] == ["DB"] and by_plate["P9"][0].border_country == "LV"
    assert [r.lead_group for r in by_plate["P5"]] == ["no_info_clients"]
    assert by_plate[None][0].border is None


def test_last_order_picks_highest_id(spark):
    sighting = spark.createDataFrame([("P",)], "plate string")
    tl = spark.createDataFrame([(1, "P", None, None), (2, "P", None, None)],
                               "id bigint, plate_number string, partner_id bigint, payer_id bigint")
    orders = spark.createDataFrame(
        [(10, 1, 4), (11, 1, 4), (12, 2, 5), (13, 2, 1)],
        "id bigint, truck_plate_number_id bigint, stage_id bigint",
    ).select("*", F.lit("2024-01-01").cast("timestamp_ntz").alias("write_date"),
             F.lit(None).cast("timestamp_ntz").alias("order_done_time"),
             F.lit("x").alias("customer_name"), F.lit(None).cast("bigint").alias("customer_id"))
    partner = spark.createDataFrame([], "id bigint, signed_contract_id bigint")
    r = si.last_order_per_plate(sighting, orders, tl, partner).collect()
    assert [(x.last_order_id, x.truck_total_orders) for x in r] == [(12, 1)]


def test_lead_segmentation_labels_cover_data(spark, sf001):
    leads = si.sighting_lead_segmentation_query(spark, sf001)
    sightings = spark.read.parquet(f"{sf001}/sighting.parquet").count()
    assert leads.count() >= sightings
    groups = {r.lead_group for r in leads.select("lead_group").distinct().collect()}
    assert {"current_clients", "no_info_clients"} <= groups


def test_ingest_write_is_idempotent(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/sighting.parquet")
    clean, rejected = si.ingest_sightings(raw)
    clean_path, bad_path = f"{scratch}/clean", f"{scratch}/bad"
    si.write_ingested(clean, rejected, clean_path, bad_path, "first")
    first = spark.read.parquet(clean_path).count()
    si.write_ingested(clean, rejected, clean_path, bad_path, "first")
    assert spark.read.parquet(clean_path).count() == first == clean.count()
    si.write_ingested(clean.limit(5), rejected.limit(0), clean_path, bad_path, "second")
    both = si.read_ingested(spark, clean_path)
    assert both.count() == first
    assert both.agg(F.sum("copies")).first()[0] == clean.unionByName(clean.limit(5)).agg(F.sum("copies")).first()[0]
    si.write_ingested(clean.limit(0), rejected.limit(0), clean_path, bad_path, "third")
    reasons = {r.reject_reason for r in spark.read.parquet(bad_path).select("reject_reason").distinct().collect()}
    assert reasons <= {"missing plate", "missing url"} and reasons
    total = raw.count()
    copies = spark.read.parquet(clean_path).where("load = 'first'").agg(F.sum("copies")).first()[0]
    assert copies + rejected.count() == total


def test_carrier_lead_board_against_brute_force(spark, sf001):
    leads = si.sighting_lead_segmentation_query(spark, sf001)
    rows = [r for r in leads.collect() if r.tl_carrier is not None]
    want = {}
    for r in rows:
        w = want.setdefault(r.tl_carrier, {"plates": set(), "n": 0, "last": None, "groups": set(), "bc": set()})
        w["plates"].add(r.plate)
        w["n"] += 1
        w["last"] = r.scraped_at if w["last"] is None else max(w["last"], r.scraped_at)
        w["groups"].add(r.lead_group)
        if r.border_country is not None:
            w["bc"].add(r.border_country)
    traffic = si.lead_traffic(Tables(spark, sf001))
    keys = ["lead_group", "info_type", "border_country"]
    summary = leads.groupBy(*keys).agg(F.count("*"), F.count_distinct("plate"))
    assert sorted(map(repr, map(tuple, si.lead_group_summary(traffic).collect()))) == sorted(map(repr, map(tuple, summary.collect())))
    got = {r.tl_carrier: r for r in si.carrier_lead_board(traffic).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.plates, g.sighting_rows, g.last_seen, g.lead_groups, g.border_countries) == \
            (len(w["plates"]), w["n"], w["last"], sorted(w["groups"]), len(w["bc"]))


def test_salted_enrichment_gives_the_same_rows(spark, sf001):
    t = Tables(spark, sf001)
    plain = si.sighting_lead_segmentation(t).collect()
    salted = si.sighting_lead_segmentation(t, salt_buckets=7).collect()
    assert sorted(map(repr, plain)) == sorted(map(repr, salted))
