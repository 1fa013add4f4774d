import os
import shutil

import pytest
from haulage.sources.tables import SCHEMAS


def split_copy(spark, src, dst, table, parts=4):
    """A copy of ``src`` where ``table`` is a folder of ``parts`` files and the
    other tables are links to the originals."""
    os.makedirs(dst, exist_ok=True)
    for name in SCHEMAS:
        if name != table:
            os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    staging = os.path.join(dst, "_staging")
    spark.read.parquet(os.path.join(src, f"{table}.parquet")).repartition(parts).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    target = os.path.join(dst, f"{table}.parquet")
    os.makedirs(target)
    return staging, files, target


def release(staging, files, target):
    for f in files:
        shutil.copy(os.path.join(staging, f), os.path.join(target, f))


def test_zone_less_arithmetic_ignores_session_zone(spark):
    from pyspark.sql import functions as F
    from haulage.functions.expressions import hours_between, micros_to_ntz, ntz_micros, ntz_to_instant
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 does not exist in that zone on this day (daylight-saving gap)
        df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00' AS t, TIMESTAMP_NTZ'2024-03-10 01:00:00' AS a, "
                       "TIMESTAMP_NTZ'2024-03-10 04:00:00.5' AS b")
        row = df.select(F.unix_micros(ntz_to_instant("t")).alias("micros"), hours_between("a", "b").alias("h"),
                        (micros_to_ntz(ntz_micros("b")) == F.col("b")).alias("round_trip")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.micros == 1710037800 * 1_000_000
    assert row.h == 3 + 0.5 / 3600
    assert row.round_trip


def test_scraper_file_without_plates_is_an_error(spark, scratch):
    from haulage.sources.scraper import csv_lines, scraper_fields

    with open(f"{scratch}/a.csv", "w") as file:
        file.write("kennzeichen,source_url\nAB1,u\n")
    with pytest.raises(Exception, match="no plate column in"):
        scraper_fields(csv_lines(spark.read, scratch)).collect()


def test_scraper_lines_are_joined_where_they_are_read(spark, scratch):
    """Files of different widths; blank lines and quoted fields are as in any CSV file."""
    from haulage.sources.scraper import csv_lines, scraper_fields

    with open(f"{scratch}/1.csv", "w") as file:
        file.write('\n \t\nnumeris,queue_no\n"A ""1"", b",3\n\n" c",\n')
    with open(f"{scratch}/2.csv", "w") as file:
        file.write("x,vehicle_type,plate\n1,truck,D4,extra\n2\n")
    rows = scraper_fields(csv_lines(spark.read, scratch))
    assert sorted(((r.plate, r.queue_no, r.vehicle_type) for r in rows.collect()), key=str) == sorted(
        [('A "1", b', 3, None), (" c", None, None), ("D4", None, "truck"), (None, None, None)], key=str)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "simple")
    assert "hashpartitioning" not in plan and "_60" not in plan
