import datetime as dt
import os

from pyspark.sql import functions as F

from haulage.functions.expressions import previous_day_label
from haulage.plans import partners as pa
from haulage.plans import planning as pl
from haulage.plans import turnover as tv
from haulage.sources.io import read_csv, write_csv, write_partitions
from haulage.sources.workbooks import read_workbooks, write_workbooks


def test_extract_csv_round_trip(spark, sf001, scratch):
    extract = pa.company_extract_query(spark, sf001)
    path = os.path.join(scratch, "companies")
    write_csv(extract, path)
    back = read_csv(spark, path, extract.schema, nullValue="", emptyValue="",
                    timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]")
    norm = lambda rows: sorted(tuple("" if v is None else v for v in r) for r in rows)
    assert norm(back.collect()) == norm(extract.collect())
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".csv"))
    assert text.startswith("id,name,reg_code")


def test_csv_quotes_and_blanks(spark, scratch):
    # made-up names with quotes, commas and surrounding blanks
    df = spark.createDataFrame([(1, 'Trans "Nord", UAB', "  padded  "), (2, None, "")],
                               "id bigint, name string, note string")
    path = os.path.join(scratch, "q")
    write_csv(df.coalesce(1), path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".csv"))
    assert '"Trans ""Nord"", UAB"' in text
    assert "  padded  " in text
    assert "\n2,," in text


def test_partition_refresh_replaces_only_recomputed_months(spark, sf001, scratch):
    monthly = tv.monthly_turnover_query(spark, sf001)
    path = os.path.join(scratch, "turnover")
    write_partitions(monthly, path, "month")
    months = sorted(os.listdir(path))
    before = spark.read.parquet(path).count()
    one = monthly.where(F.col("month") == "2024-03").limit(1)
    write_partitions(one, path, "month")
    after = spark.read.parquet(path)
    assert after.where(F.col("month") == "2024-03").count() == 1
    assert after.where(F.col("month") != "2024-03").count() == before - monthly.where(F.col("month") == "2024-03").count()
    assert sorted(os.listdir(path)) == months


def test_workbooks_round_trip_per_group(spark, sf001, scratch):
    rows = pl.open_loads_query(spark, sf001).select("id", "lot_id", "commodity", "vehicle_count", "date_planned")
    book = rows.withColumn("file", F.concat(F.coalesce("commodity", F.lit("none")), F.lit(".xlsx")))
    folder = "file://" + os.path.join(scratch, "books")
    manifest = write_workbooks(book, ["file"], folder, "file", order=["id", "lot_id"]).collect()
    assert sum(m.rows for m in manifest) == rows.count()
    back = read_workbooks(spark, os.path.join(scratch, "books"),
                          rows.drop("date_planned").schema.add("date_planned", "double"))
    assert back.count() == rows.count()
    got = sorted((r.id, r.lot_id, r.commodity, r.vehicle_count) for r in back.collect())
    want = sorted((r.id, r.lot_id, r.commodity, r.vehicle_count) for r in rows.collect())
    assert got == want


def test_sort_view_and_display_names(spark, sf001):
    loads = pl.open_loads_query(spark, sf001)
    view = pl.sort_view(pl.logistics_view(loads), "date_planned", descending=True).collect()
    dates = [r.date_planned for r in view if r.date_planned is not None]
    assert dates == sorted(dates, reverse=True)
    shown = pl.for_display(pl.planning_view(loads))
    assert "Load number" in shown.columns and "load_nr" not in shown.columns


def test_previous_day_label(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1),)], "d date")
    assert df.select(previous_day_label("d")).first()[0] == "29.02.2024"


def test_scraper_csv_headers(spark, scratch):
    from haulage.sources.scraper import read_scraper_csv
    # made-up scraper export with the site's own headers and an extra column
    path = os.path.join(scratch, "scrape.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('numeris,tinklapis,priemimas is eiles,eile\n')
        fh.write('ABC123,https://queue.example/checkpoint/9103,2024-12-01 10:00,5\n')
        fh.write('"AB 1234",https://queue.example/checkpoint/72/,,6\n')
    df = read_scraper_csv(spark, path)
    assert df.columns == ["plate", "source_url", "queue_admission", "eile", "scraped_at", "queue_no", "vehicle_type"]
    rows = sorted(df.collect(), key=lambda r: r.eile)
    assert rows[0].plate == "ABC123" and rows[1].plate == "AB 1234" and rows[1].queue_admission is None


def test_registry_workbooks(spark, scratch):
    from haulage.sources.scraper import read_registry_workbooks
    book = spark.createDataFrame([("LV1", "ABC123", "fleet list"), ("LV1", "XY9876", None)],
                                 "file string, db_plate_number string, db string") \
        .withColumn("file", F.lit("registry.xlsx"))
    write_workbooks(book, ["file"], "file://" + os.path.join(scratch, "reg"), "file").collect()
    got = sorted(tuple(r) for r in read_registry_workbooks(spark, os.path.join(scratch, "reg")).collect())
    assert got == [("ABC123", "fleet list", None), ("XY9876", None, None)]


def test_workbook_numbers_are_numeric_cells(spark):
    import io
    import zipfile

    import pandas as pd

    from haulage.sources.workbooks import read_workbook_bytes, workbook_bytes
    frame = pd.DataFrame({"n": pd.Series([1, 2], dtype="int64"), "x": [1.5, None], "b": [True, False],
                          "s": ["a&b", None]})
    data = workbook_bytes(frame)
    sheet = zipfile.ZipFile(io.BytesIO(data)).read("xl/worksheets/sheet1.xml").decode()
    assert '<c r="A2"><v>1</v></c>' in sheet and 't="b"' in sheet
    assert read_workbook_bytes(data) == [["n", "x", "b", "s"], [1, 1.5, True, "a&b"], [2, None, False]]


def test_workbook_column_widths(spark):
    import io
    import zipfile

    import pandas as pd

    from haulage.sources.workbooks import display_widths, read_workbook_bytes, workbook_bytes
    frame = pd.DataFrame({"ab": ["€1,000.00", None], "long_header": ["x", "y"]})
    widths = display_widths(frame)
    assert widths == [11, 13]
    data = workbook_bytes(frame, widths=widths)
    sheet = zipfile.ZipFile(io.BytesIO(data)).read("xl/worksheets/sheet1.xml").decode()
    assert '<col min="1" max="1" width="11" customWidth="1"/>' in sheet
    assert read_workbook_bytes(data)[1] == ["€1,000.00", "x"]


def test_recommended_conf_scales_partitions():
    from haulage.session import recommended_conf
    small = recommended_conf(input_bytes=10 * 2**20, cores=8)
    large = recommended_conf(input_bytes=100 * 2**40, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (192 * 2**20) + 1
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_scraper_files_with_other_column_orders(spark, scratch):
    """Made-up exports of one site whose columns changed places."""
    from haulage.sources.scraper import read_scraper_csv

    for name, text in (("a.csv", "numeris,tinklapis\nAB1,https://x/72\n"), ("b.csv", "tinklapis,numeris,extra\nhttps://x/73,CD2,z\n")):
        with open(f"{scratch}/{name}", "w") as file:
            file.write(text)
    rows = read_scraper_csv(spark, scratch)
    assert {(r.plate, r.source_url, r.extra) for r in rows.collect()} == {("AB1", "https://x/72", None), ("CD2", "https://x/73", "z")}
    assert rows.where("scraped_at IS NULL OR queue_no IS NOT NULL").count() == 0
