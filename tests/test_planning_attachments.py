import json
import os

import pytest
from pyspark.sql import functions as F

from haulage.plans import attachments as at
from haulage.plans import planning as pl
from haulage.sources.workbooks import read_workbook_bytes
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("query, sql", [
    (pl.open_loads_query, pl.OPEN_LOADS_SQL),
    (pl.open_loads_all_clients_query, pl.OPEN_LOADS_ALL_CLIENTS_SQL),
    (pl.logistics_view_query, pl.LOGISTICS_VIEW_SQL),
    (pl.planning_view_query, pl.PLANNING_VIEW_SQL),
    (pl.commodity_flag_totals_query, pl.COMMODITY_FLAG_TOTALS_SQL),
    (pl.lot_vehicle_counts_query, pl.LOT_VEHICLE_COUNTS_SQL),
    (pl.commodity_drilldown_query, pl.COMMODITY_DRILLDOWN_SQL),
    (at.attachment_manifest_query, at.ATTACHMENT_MANIFEST_SQL),
    (at.attachment_manifest_full_query, at.ATTACHMENT_MANIFEST_FULL_SQL),
    (at.attachment_name_collisions_query, at.ATTACHMENT_NAME_COLLISIONS_SQL),
])
def test_matches_reference_sql(spark, sf001, duck_sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck_sf001, sql)


def test_open_loads_sorted_by_route_nulls_first(spark, sf001):
    routes = [r.route for r in pl.open_loads_query(spark, sf001).collect()]
    nulls = [r for r in routes if r is None]
    assert routes[: len(nulls)] == nulls
    rest = routes[len(nulls):]
    assert rest == sorted(rest)


def test_records_are_complete_json(spark, sf001):
    recs = pl.open_load_records_query(spark, sf001).collect()
    assert recs
    keys = set(pl.OPEN_LOAD_COLUMNS) - {"lot_id"}
    for r in recs[:50]:
        obj = json.loads(r.record)
        assert set(obj) == keys
        assert obj["id"] == r.id


def test_lot_and_flag_rules(spark):
    loads = spark.createDataFrame(
        [(1, "L1", 60001, None, True, False, True, True, None, None, None),
         (2, "L2", 60001, None, True, False, False, True, None, None, None),
         (3, "L3", 60001, None, True, False, False, True, None, None, None),
         (4, "L4", 60001, None, True, False, True, False, None, None, None),
         (5, "L5", 60001, None, True, False, True, False, None, None, None),
         (6, "L6", 60001, None, True, False, None, True, None, None, None),
         (7, "L7", 60001, None, True, False, False, False, None, None, None)],
        "id bigint, nr_external string, commodity_id bigint, vehicle_id bigint, flag_active boolean, "
        "flag_archive boolean, flag_logistics_visible boolean, flag_planning_visible boolean, "
        "date_from timestamp_ntz, date_to timestamp_ntz, date_loading_plan timestamp_ntz")
    lots = spark.createDataFrame(
        [(20, 2, None, None), (21, 2, None, "X"), (30, 3, None, "Y"),
         (40, 4, None, None), (50, 5, None, None), (60, 6, None, None), (70, 7, None, None)],
        "id bigint, load_id bigint, date_departure timestamp_ntz, order_index string")
    cars = spark.createDataFrame([(40, "V1"), (40, None), (60, "V2"), (70, "V3")], "lot_id bigint, vin string")
    ref = spark.createDataFrame(
        [("commodity", 60001, "CARS", None, None, 3002, None, True, None),
         ("client", 3002, "ALPENWERK_NORD", None, None, None, None, None, None)],
        "domain string, id bigint, name string, alt_name string, parent_id bigint, other_id bigint, "
        "num int, active boolean, partner_id bigint")
    got = {(r.id, r.lot_id, r.vehicle_count) for r in pl.open_loads(loads, lots, cars, ref).collect()}
    # load 1: no lots, (1,1) kept; load 2: open lot only; load 3: all lots closed -> gone;
    # load 4: (1,0) with cars kept; load 5: (1,0) without cars dropped; load 6: NULL flag dropped;
    # load 7: (0,0) dropped
    assert got == {(1, None, None), (2, 20, None), (4, 40, 2)}


def test_manifest_final_name_and_limit(spark):
    orders = spark.createDataFrame(
        [(i, f"SO{i}", 1, "2024-01-01 00:00:00", "2024-01-02 00:00:00") for i in range(1, 15)]
        + [(99, "SO99", 0, "2024-01-01 00:00:00", "2024-01-02 00:00:00")],
        "id bigint, name string, cmr_qty int, create_date string, write_date string",
    ).select("id", "name", "cmr_qty", F.col("create_date").cast("timestamp_ntz").alias("create_date"),
             F.col("write_date").cast("timestamp_ntz").alias("write_date"))
    bridge = spark.createDataFrame(
        [(1, 7, "a.pdf"), (1, 8, None), (1, 7, "a.pdf"), (12, 5, "x.pdf"), (99, 1, "z.pdf")],
        "order_id bigint, attachment_id bigint, file_name string")
    rows = at.attachment_manifest(orders, bridge).collect()
    assert [(r.order_id, r.attachment_id, r.final_name) for r in rows if r.attachment_id == 7] == \
        [(1, 7, "SO1-7-a.pdf"), (1, 7, "SO1-7-a.pdf")]
    assert any(r.attachment_id == 8 and r.final_name is None for r in rows)
    assert all(r.order_id <= 10 for r in rows)
    full = at.attachment_manifest_full(orders, bridge).collect()
    assert {r.order_id for r in full} == {1, 12}


def test_manifest_workbook_round_trip(spark, sf001, scratch):
    manifest = at.attachment_manifest_query(spark, sf001)
    out = at.export_manifest_workbook(manifest, "file://" + scratch).collect()
    assert len(out) == 1
    path = os.path.join(scratch, "attachments.xlsx")
    cells = read_workbook_bytes(open(path, "rb").read())
    assert cells[0] == at.MANIFEST_COLUMNS
    assert len(cells) - 1 == manifest.count()


def test_collect_attachments_flags_missing(spark, scratch):
    store = os.path.join(scratch, "store")
    os.makedirs(store)
    for ident, body in [(7, b"seven"), (9, b"nine")]:
        with open(os.path.join(store, f"{ident}.bin"), "wb") as fh:
            fh.write(body)
    manifest = spark.createDataFrame(
        [(1, 7, "SO1-7-a.pdf"), (1, 8, "SO1-8-b.pdf"), (2, 9, None)],
        "order_id bigint, attachment_id bigint, final_name string")
    target = os.path.join(scratch, "out")
    got = {r.attachment_id: r for r in at.collect_attachments(spark, manifest, store, target).collect()}
    assert got[7].found and got[7].length == 5
    assert open(os.path.join(target, "SO1-7-a.pdf"), "rb").read() == b"seven"
    assert not got[8].found and got[8].saved_path is None
    assert got[9].found and got[9].saved_path is None


def test_files_kept_as_a_table_are_saved_apart(spark, scratch):
    """Two orders use one name, and some names are no file names."""
    long_name = "a" * 300 + ".pdf"
    wanted = [(1, 7, "same.pdf"), (2, 8, "same.pdf"), (2, 8, "same.pdf"), (3, 7, "../up.pdf"), (3, 8, ".."), (4, 9, "empty"),
              (4, 10, "null"), (5, 7, long_name), (5, 11, "missing"), (6, 7, "1-7"), (6, 8, None)]
    manifest = spark.createDataFrame(wanted, "order_id bigint, attachment_id bigint, final_name string")
    files = {7: b"seven", 8: b"\x00eight", 9: b"", 10: None}
    table = spark.createDataFrame(list(files.items()), "attachment_id bigint, content binary")
    got = at.collect_attachments(spark, manifest, table, f"file://{scratch}/out").collect()
    assert sorted((r.order_id, r.attachment_id) for r in got) == sorted({w[:2] for w in wanted})
    paths = [r.saved_path.removeprefix("file://") for r in got if r.saved_path]
    assert len({os.path.realpath(p) for p in paths}) == len(paths) == 7
    for r in got:
        content = files.get(r.attachment_id)
        assert r.found == (content is not None) and r.length == (None if content is None else len(content))
        assert (r.saved_path is not None) == (r.found and r.final_name is not None)
        if r.saved_path:
            path = os.path.realpath(r.saved_path.removeprefix("file://"))
            assert path.startswith(f"{os.path.realpath(scratch)}/out/") and open(path, "rb").read() == content


def test_attachment_coverage_matches_reference_sql(spark, sf001, duck_sf001):
    assert_same_rows(at.attachment_coverage_query(spark, sf001), duck_sf001, at.ATTACHMENT_COVERAGE_SQL)


def test_full_manifest_written_by_month(spark, sf001, scratch):
    from haulage.sources.tables import Tables
    t = Tables(spark, sf001)
    with_month = at.attachment_manifest_full(t.sales_order, t.order_attachment, with_month=True)
    path = os.path.join(scratch, "manifest")
    at.write_manifest_by_month(with_month, path)
    months = sorted(d for d in os.listdir(path) if d.startswith("month="))
    assert months and all(len(m) == len("month=2024-01") for m in months)
    assert spark.read.parquet(path).count() == at.attachment_manifest_full_query(spark, sf001).count()
