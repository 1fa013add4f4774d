"""Registered reports leave their files behind."""

import csv
import datetime as dt
import glob
import io
import json
import zipfile
from xml.etree import ElementTree

import pandas as pd
import pytest

from haulage.plans import attachments, partners, planning, service_report
from haulage.sources.io import checkpoint_root, read_ledger
from haulage.sources.workbooks import workbook_bytes


def newest(spark, name):
    return max(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/{name}/*"))


@pytest.mark.parametrize("query, name", [(partners.company_extract_query, "company_extract"), (partners.contact_extract_query, "contact_extract")],
                         ids=["companies", "contacts"])
def test_extracts_are_csv_files(spark, sf0001, query, name):
    rows = query(spark, sf0001)
    lines = []
    for path in glob.glob(f"{newest(spark, name)}/*.csv"):
        with open(path, newline="") as file:
            header, *own = csv.reader(io.StringIO(file.read()))
            assert header == rows.columns
            lines += own
    assert len(lines) == rows.count() > 0


def test_manifests(spark, sf0001):
    rows = attachments.attachment_manifest_query(spark, sf0001)
    with zipfile.ZipFile(f"{newest(spark, 'attachment_manifest')}/attachments.xlsx") as book:
        assert book.read("xl/worksheets/sheet1.xml").count(b"<row ") == rows.count() + 1
    full = attachments.attachment_manifest_full_query(spark, sf0001)
    stored = spark.read.parquet(newest(spark, "attachment_manifest_full"))
    assert "month" in stored.columns and stored.count() == full.count() > 0


def test_backfill_is_stored_by_day_with_a_ledger(spark, sf0001):
    rows = service_report.service_report_backfill_query(spark, sf0001)
    days = {r.report_day.isoformat() for r in rows.select("report_day").distinct().collect()}
    folder = newest(spark, "service_report")
    assert {p.split("report_day=")[1] for p in glob.glob(f"{folder}/report/report_day=*")} == days
    assert sorted(r.detail for r in read_ledger(spark, f"{folder}/ledger").collect()) == sorted(days)


def test_drilldown_records(spark, sf001):
    rows = planning.commodity_drilldown_query(spark, sf001)
    records = spark.read.json(newest(spark, "commodity_drilldown")).collect()
    assert len(records) == rows.count() > 0
    assert set(json.loads(records[0].record)) == set(rows.columns[1:])


def test_workbook_dates_have_a_format():
    """The text has a control character, which XML forbids."""
    frame = pd.DataFrame({"at": [pd.Timestamp("2024-06-15 12:30")], "day": [dt.date(2024, 6, 15)], "text": ["a\x02b\n"]})
    with zipfile.ZipFile(io.BytesIO(workbook_bytes(frame))) as book:
        sheet = ElementTree.fromstring(book.read("xl/worksheets/sheet1.xml"))
        styles = ElementTree.fromstring(book.read("xl/styles.xml"))
    cells = [c for c in sheet.iter() if c.tag.endswith("}c")][3:]
    assert [c.get("s") for c in cells] == ["1", "2", None]
    assert "".join(cells[2].itertext()) == "ab\n"
    assert len([x for x in styles.iter() if x.tag.endswith("}numFmt")]) == 2
