import pytest

from haulage.plans import partners as pa
from haulage.plans import quality as qa
from haulage.sources.tables import Tables
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("query, sql", [
    (pa.company_extract_query, pa.COMPANY_EXTRACT_SQL),
    (pa.contact_extract_query, pa.CONTACT_EXTRACT_SQL),
    (pa.partner_contact_counts_query, pa.PARTNER_CONTACT_COUNTS_SQL),
    (pa.carrier_fleet_query, pa.CARRIER_FLEET_SQL),
    (pa.shared_plates_query, pa.SHARED_PLATES_SQL),
    (pa.duplicate_company_names_query, pa.DUPLICATE_COMPANY_NAMES_SQL),
    (qa.referential_integrity_report_query, qa.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (qa.invoice_line_quality_query, qa.INVOICE_LINE_QUALITY_SQL),
    (qa.transport_line_order_counts_query, qa.TRANSPORT_LINE_ORDER_COUNTS_SQL),
    (qa.registry_overlap_query, qa.REGISTRY_OVERLAP_SQL),
    (qa.first_order_date_check_query, qa.FIRST_ORDER_DATE_CHECK_SQL),
    (qa.order_customer_name_drift_query, qa.ORDER_CUSTOMER_NAME_DRIFT_SQL),
    (qa.unmatched_sighted_plates_query, qa.UNMATCHED_SIGHTED_PLATES_SQL),
])
def test_matches_reference_sql(spark, sf001, duck_sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck_sf001, sql)


def brute_walk(links, self_reason):
    out = {}
    for start in links:
        cur, hops, seen = start, 0, {start}
        while True:
            nxt = links[cur]
            if nxt is None:
                reason = "none"
            elif nxt == cur:
                reason = self_reason
            elif nxt not in links:
                reason = "missing"
            elif nxt in seen:
                reason = "cycle"
            else:
                cur, hops = nxt, hops + 1
                seen.add(nxt)
                continue
            out[start] = (cur, hops, reason)
            break
    return out


def test_payer_chain_against_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/partner.parquet").select("id", "bill_payer_id").collect()
    want = brute_walk({r.id: r.bill_payer_id for r in rows}, "self")
    got = {r.partner_id: (r.ultimate_payer_id, r.hops, r.stop_reason)
           for r in pa.payer_chain_resolution_query(spark, sf001).collect()}
    assert got == want


def test_hierarchy_against_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/partner.parquet").select("id", "parent_id").collect()
    walk = brute_walk({r.id: r.parent_id for r in rows}, "cycle")
    want = {k: (e, h, r in ("missing", "cycle")) for k, (e, h, r) in walk.items()}
    got = {r.partner_id: (r.root_id, r.depth, r.broken)
           for r in pa.partner_hierarchy_roots_query(spark, sf001).collect()}
    assert got == want


def test_walk_handles_cycles_and_dangling_links(spark):
    nodes = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 1), (4, 1), (5, 5), (6, 99), (7, None), (8, 6)],
        "id bigint, bill_payer_id bigint")
    got = {r.partner_id: (r.ultimate_payer_id, r.hops, r.stop_reason)
           for r in pa.payer_chain_resolution(nodes).collect()}
    assert got[1] == (3, 2, "cycle")
    assert got[4] == (3, 3, "cycle")
    assert got[5] == (5, 0, "self")
    assert got[6] == (6, 0, "missing")
    assert got[7] == (7, 0, "none")
    assert got[8] == (6, 1, "missing")


def brute_components(lines):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for _, plate, carrier, payer in lines:
        for n in (carrier, payer):
            if n is not None:
                parent.setdefault(n, n)
    for _, plate, carrier, payer in lines:
        if carrier is not None and payer is not None:
            union(carrier, payer)
    by_plate = {}
    for _, plate, carrier, payer in lines:
        if plate is not None and carrier is not None:
            by_plate.setdefault(plate, []).append(carrier)
    for carriers in by_plate.values():
        for c in carriers[1:]:
            union(carriers[0], c)
    roots = {n: find(n) for n in parent}
    mins = {}
    for n, r in roots.items():
        mins[r] = min(mins.get(r, n), n)
    sizes = {}
    for n, r in roots.items():
        sizes[r] = sizes.get(r, 0) + 1
    return {n: (mins[r], sizes[r]) for n, r in roots.items()}


def test_network_components_against_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/transport_line.parquet").collect()
    want = brute_components([(r.id, r.plate_number, r.partner_id, r.payer_id) for r in rows])
    got = {r.partner_id: (r.component_id, r.size)
           for r in pa.partner_network_components_query(spark, sf001).collect()}
    assert got == want


def test_network_components_long_chain(spark):
    # a chain 1-2-...-40 through payers plus an isolated carrier on a shared plate
    lines = [(i, None, i, i + 1) for i in range(1, 40)] + [(100, "P1", 50, None), (101, "P1", 60, None)]
    df = spark.createDataFrame(lines, "id bigint, plate_number string, partner_id bigint, payer_id bigint")
    got = {r.partner_id: (r.component_id, r.size) for r in pa.partner_network_components(df).collect()}
    assert got == brute_components(lines)


def test_every_foreign_key_is_reported_for_empty_tables(spark, sf0001):
    class WithoutCars(Tables):
        def __getitem__(self, name):
            table = super().__getitem__(name)
            return table.limit(0) if name == "lot_vehicle" else table

    rows = qa.referential_integrity_report(WithoutCars(spark, sf0001)).collect()
    assert len(rows) == len(qa.FOREIGN_KEYS)
    assert [tuple(r)[2:] for r in rows if r.source == "lot_vehicle.lot_id"] == [(0, 0, 0)]
