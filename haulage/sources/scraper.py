"""Raw inputs of the sighting enrichment: the border-queue scraper's CSV
export and the external plate registry kept as spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from haulage.sources.workbooks import read_workbooks

# Column headers of the scraper's CSV export and the names used here.
SCRAPER_HEADERS = {"numeris": "plate", "tinklapis": "source_url", "priemimas is eiles": "queue_admission"}

#: Widest scraper file that can be read; a wider one is an error.
MAX_COLUMNS = 60


def csv_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Lines of all CSV files below ``path``, header lines included: ``file``,
    ``start`` (where the line's split begins), ``modified`` and ``text``."""
    return reader.option("recursiveFileLookup", "true").text(path).where(F.col("value").rlike(r"[^\x00-\x20]")).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_modification_time").alias("modified"), F.col("value").alias("text"))


def _fields(text: str, columns: int) -> Column:
    """The first fields of a CSV line as an array."""
    names = [f"_{i}" for i in range(columns)]
    parsed = F.from_csv(text, ", ".join(f"{n} STRING" for n in names), {"escape": '"'})
    return F.array(*[parsed[n] for n in names])


def under_headers(lines: DataFrame) -> DataFrame:
    """The data lines of :func:`csv_lines` as ``fields``, each with its file's first line as ``header``.

    Headers are found first, without taking other lines apart, so that these
    are only read as far as the widest header goes.
    """
    numbered = lines.withColumn("line", F.monotonically_increasing_id())
    first = numbered.where(F.col("start") == 0).groupBy("file").agg(F.min(F.struct("line", "text")).alias("first")) \
        .select("file", F.col("first.line").alias("header_line"), _fields("first.text", MAX_COLUMNS + 1).alias("header"))
    too_wide = F.raise_error(F.concat(F.lit(f"more than {MAX_COLUMNS} columns in "), "file"))
    header = F.when(F.get("header", F.lit(MAX_COLUMNS)).isNull(), F.col("header")).otherwise(too_wide)
    first = first.withColumn("header", header).checkpoint()
    last_named = F.array_max(F.transform("header", lambda name, place: F.when(name.isNotNull(), place + 1)))
    widest = first.agg(F.max(last_named)).first()[0] or 1
    # One row per file: sent to the lines, so that a large file isn't joined by one task.
    return numbered.join(F.broadcast(first), "file").where(F.col("line") != F.col("header_line")) \
        .withColumn("fields", _fields("text", widest)).drop("line", "header_line", "text")


def _field(name: str) -> Column:
    """The field under the header ``name`` or the scraper's word for it; NULL if empty or absent."""
    spellings = [name, *(site for site, own in SCRAPER_HEADERS.items() if own == name)]
    places = [F.nullif(F.array_position("header", F.lit(s)), F.lit(0)) for s in spellings]
    return F.nullif(F.get("fields", F.coalesce(*places).cast("int") - 1), F.lit(""))


def scraper_fields(lines: DataFrame) -> DataFrame:
    """Rows of scraper files (:func:`csv_lines`) with the columns that sightings have.

    Column order and further columns don't matter. Fields stay as written,
    except that an empty one is NULL, as is one whose column the file lacks.
    A file without a plate column is an error, so that a header nobody knows
    yet doesn't pass as rows without plates.
    """
    known = F.exists("header", lambda h: h.isin("plate", *(s for s, own in SCRAPER_HEADERS.items() if own == "plate")))
    plate = F.when(known, _field("plate")).otherwise(F.raise_error(F.concat(F.lit("no plate column in "), "file")))
    return under_headers(lines).select(
        plate.alias("plate"), _field("source_url").alias("source_url"), _field("queue_admission").alias("queue_admission"),
        _field("queue_no").cast("int").alias("queue_no"), _field("vehicle_type").alias("vehicle_type"))


def read_scraper_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scraper CSV files (with a header row) as sighting rows.

    The three known columns are read as text and renamed; any other
    columns are kept as text under their own names. Files may order their
    columns differently. Columns that the export lacks are added:
    ``scraped_at`` (the file's modification time), ``queue_no`` and
    ``vehicle_type`` (NULL). Empty fields are NULL.
    """
    rows = under_headers(csv_lines(spark.read, path))
    layouts = sorted((r.header for r in rows.select("header").distinct().collect()), key=str)
    names = dict.fromkeys(SCRAPER_HEADERS.get(c, c) for header in layouts for c in header if c is not None)
    named = {n: _field(n) for n in names}
    named["scraped_at"] = named.get("scraped_at", F.col("modified")).cast("timestamp_ntz")
    named["queue_no"] = named.get("queue_no", F.lit(None)).cast("int")
    named.setdefault("vehicle_type", F.lit(None).cast("string"))
    return rows.select(*[c.alias(n) for n, c in named.items()])


REGISTRY_SCHEMA = T.StructType([
    T.StructField("db_plate_number", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])


def read_registry_workbooks(spark: SparkSession, path: str, sheet: str | None = "Sheet1") -> DataFrame:
    """External registry spreadsheets (plate in the first column, source label
    in the second, listing date in the third) as one table; every workbook under ``path`` is read."""
    return read_workbooks(spark, path, REGISTRY_SCHEMA, sheet=sheet).drop("_source")
