"""Readers and writers used by the jobs: databases over JDBC, CSV extracts,
report tables that are refreshed partition by partition, and run ledgers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that reproduce a plain spreadsheet-friendly extract: a header
# row, quotes doubled inside quoted fields, blanks kept, NULL as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}


def read_jdbc(spark: SparkSession, url: str, relation: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A database table or ``(SELECT ...) alias`` read over JDBC.

    With a numeric ``partition_column`` and bounds, Spark issues
    ``num_partitions`` range queries in parallel instead of one cursor;
    filters and column selections on the result are pushed into the SQL.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", relation)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def read_csv(spark: SparkSession, path: str | list[str], schema: str, **options) -> DataFrame:
    """CSV with a header row read with a declared schema (no inference pass)."""
    opts = {"header": "true", "escape": '"', "multiLine": "false", **options}
    return spark.read.schema(schema).options(**opts).csv(path)


def write_csv(df: DataFrame, path: str, **options) -> None:
    """Overwrite a CSV folder (part files plus a header row in each)."""
    df.write.mode("overwrite").options(**{**CSV_OPTIONS, **options}).csv(path)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str] | str,
                     fmt: str = "parquet", files_per_partition: int | None = None,
                     max_records_per_file: int = 5_000_000) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite).

    Rerunning a job for some months or days therefore rewrites exactly
    those and leaves the rest of the table alone. Without
    ``files_per_partition`` every task writes its own rows (no extra
    shuffle; a partition value may get one file per task). With it, rows
    are first shuffled on the partition columns plus a hash spread of that
    many buckets, so one large day or month is still written by several
    tasks. Files are capped at ``max_records_per_file`` rows.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    if files_per_partition:
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
        df = df.repartition(*[F.col(c) for c in cols], spread)
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("maxRecordsPerFile", max_records_per_file)
       .partitionBy(*cols).format(fmt).save(path))


LEDGER_SCHEMA = "started_at TIMESTAMP_NTZ, succeeded INT, job STRING, detail STRING"


def ledger_rows(spark: SparkSession, started_at: dt.datetime, succeeded: bool,
                job: str = "", detail: str | None = None) -> DataFrame:
    return spark.createDataFrame(
        [(started_at.replace(tzinfo=None), int(bool(succeeded)), job, detail)], LEDGER_SCHEMA
    )


def append_ledger(spark: SparkSession, path: str, started_at: dt.datetime, succeeded: bool,
                  job: str = "", detail: str | None = None) -> None:
    """Append one (start time, 1/0) row to an append-only run ledger."""
    ledger_rows(spark, started_at, succeeded, job, detail).coalesce(1).write.mode("append").parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return as_uri(root.rstrip("/"))


def as_uri(path: str) -> str:
    """A path in a form both Spark and ``pyarrow.fs`` accept."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    return path


def stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
