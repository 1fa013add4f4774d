"""Order attachments: download manifests, collection of the stored files and
file-name collisions.

The ten-order manifest is a top-k (``orderBy(id).limit(10)``, planned as a
bounded take-ordered), semi-joined to the bridge table. The full manifest
has no limit and is written partitioned by the order's creation month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.functions.expressions import concat_strict, month_key, ntz_literal, to_text
from haulage.operators.relational import current_orders
from haulage.sources.io import checkpoint_root, stamp, write_partitions
from haulage.sources.tables import Tables
from haulage.sources.workbooks import write_workbooks

ATTACHMENTS_SINCE = "2023-03-01 00:00:00"
MANIFEST_COLUMNS = ["order_id", "attachment_id", "file_name", "name", "cmr_qty", "final_name"]


def qualifying_orders(sales_order: DataFrame, since: str = ATTACHMENTS_SINCE) -> DataFrame:
    """Current orders carrying transport documents (cmr_qty > 0) created after ``since``."""
    return current_orders(sales_order).where(
        (F.col("cmr_qty") > 0) & (F.col("create_date") > ntz_literal(since))
    ).select(F.col("id").alias("order_id"), "name", "cmr_qty", "create_date")


def _manifest(orders: DataFrame, order_attachment: DataFrame) -> DataFrame:
    rows = order_attachment.join(orders, "order_id")
    return rows.select(
        "order_id", "attachment_id", "file_name", "name", "cmr_qty",
        concat_strict("name", F.lit("-"), to_text("attachment_id"), F.lit("-"), "file_name").alias("final_name"),
        month_key("create_date").alias("month"),
    )


def attachment_manifest(sales_order: DataFrame, order_attachment: DataFrame, n: int = 10,
                        since: str = ATTACHMENTS_SINCE) -> DataFrame:
    """Attachments of the ``n`` qualifying orders with the smallest ids,
    named ``<order name>-<attachment id>-<file name>``, sorted by order."""
    chosen = qualifying_orders(sales_order, since).orderBy("order_id").limit(n)
    return _manifest(chosen, order_attachment).select(*MANIFEST_COLUMNS).orderBy("order_id")


def attachment_manifest_full(sales_order: DataFrame, order_attachment: DataFrame,
                             since: str = ATTACHMENTS_SINCE, with_month: bool = False) -> DataFrame:
    """Attachments of every qualifying order (bridge repeats kept)."""
    m = _manifest(qualifying_orders(sales_order, since), order_attachment)
    return m if with_month else m.select(*MANIFEST_COLUMNS)


def write_manifest_by_month(manifest_with_month: DataFrame, path: str) -> None:
    """Store the full manifest partitioned by order creation month."""
    write_partitions(manifest_with_month, path, "month")


def export_manifest_workbook(manifest: DataFrame, folder: str, file_name: str = "attachments.xlsx") -> DataFrame:
    """Export a (bounded) manifest as one spreadsheet; returns the file manifest."""
    book = manifest.withColumn("_book", F.lit(file_name))
    return write_workbooks(book, ["_book"], folder, "_book", order=["order_id"])


def attachment_coverage(sales_order: DataFrame, order_attachment: DataFrame) -> DataFrame:
    """Document completeness per creation month: current orders that carry
    transport documents (cmr_qty > 0), how many have at least one
    attachment, how many have none, and their distinct attachments."""
    orders = current_orders(sales_order).where(F.col("cmr_qty") > 0).select(
        F.col("id").alias("order_id"), month_key("create_date").alias("month"))
    per_order = order_attachment.groupBy("order_id").agg(
        F.count_distinct("attachment_id").alias("attachments"),
        F.count_if(F.col("file_name").isNull()).alias("unnamed"))
    rows = orders.join(per_order, "order_id", "left")
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("document_orders"),
        F.count_if(F.col("attachments").isNotNull()).alias("with_attachments"),
        F.count_if(F.col("attachments").isNull()).alias("without_attachments"),
        F.coalesce(F.sum("attachments"), F.lit(0)).cast("bigint").alias("attachments"),
        F.coalesce(F.sum("unnamed"), F.lit(0)).cast("bigint").alias("unnamed_rows"),
    )


def attachment_name_collisions(order_attachment: DataFrame) -> DataFrame:
    """(order, file name) pairs shared by two or more distinct attachments."""
    pairs = order_attachment.where(F.col("file_name").isNotNull()) \
        .select("order_id", "file_name", "attachment_id").distinct()
    grouped = pairs.groupBy("order_id", "file_name").agg(
        F.count(F.lit(1)).alias("attachments"),
        F.array_sort(F.collect_list("attachment_id")).alias("attachment_ids"),
    )
    return grouped.where(F.col("attachments") >= 2)


def stored_attachments(spark: SparkSession, store: str) -> DataFrame:
    """Files of an attachment store as (attachment_id, length, path).

    Stored files are named by attachment id (``<id>`` or ``<id>.<ext>``).
    Only metadata is read here; contents are read when they are copied.
    Note: the ``binaryFile`` source skips empty files and names starting
    with '_' or '.', so such files count as missing.
    """
    files = spark.read.format("binaryFile").load(store).select("path", "length")
    ident = F.regexp_extract(F.col("path"), r"/(\d+)(\.[^/]*)?$", 1)
    return files.where(ident != "").select(ident.cast("bigint").alias("attachment_id"), "length", "path")


def collect_attachments(spark: SparkSession, manifest: DataFrame, store: str | DataFrame, target: str) -> DataFrame:
    """Save each manifest attachment's stored file (found by attachment id)
    in ``target`` under its final name, and flag missing ones.

    ``store`` is a folder (:func:`stored_attachments`) or a table with
    ``attachment_id`` and ``content``. Spark lists a folder's files on the
    driver, so millions of files are better kept as a table. A NULL content
    counts as missing, an empty one as found.

    Returns one row per distinct manifest row: order_id, attachment_id,
    final_name, found, length, saved_path. Files are written in parallel on
    the executors through ``pyarrow.fs`` (any shared file system); a manifest
    row without a final name or without a stored file is reported and not
    saved. Where several rows share a name, each file gets a folder of its own.
    """
    if isinstance(store, str):
        stored = stored_attachments(spark, store).withColumn("content", F.lit(None).cast("binary"))
    else:
        stored = store.where(F.col("content").isNotNull()).select(
            "attachment_id", F.octet_length("content").cast("bigint").alias("length"), F.lit(None).cast("string").alias("path"), "content")
    wanted = _with_places(manifest.select("order_id", "attachment_id", "final_name").distinct())
    joined = wanted.join(stored.dropDuplicates(["attachment_id"]) if isinstance(store, str) else stored, "attachment_id", "left")
    schema = T.StructType([
        T.StructField("order_id", T.LongType()), T.StructField("attachment_id", T.LongType()),
        T.StructField("final_name", T.StringType()), T.StructField("found", T.BooleanType()),
        T.StructField("length", T.LongType()), T.StructField("saved_path", T.StringType()),
    ])
    target_uri = target.rstrip("/")

    def read(src: str) -> bytes:
        from pyarrow import fs as pafs

        if src.startswith("file:"):
            source, path = pafs.LocalFileSystem(), "/" + src[len("file:"):].lstrip("/")
        else:
            source, path = pafs.FileSystem.from_uri(src)
        with source.open_input_stream(path) as file:
            return file.read()

    def save(batches):
        import pyarrow as pa
        from pyarrow import fs as pafs

        files, root = pafs.FileSystem.from_uri(target_uri)
        files.create_dir(root, recursive=True)
        for batch in batches:
            saved = []
            for row in range(batch.num_rows):
                place, path, content, length = (batch[c][row] for c in ("place", "path", "content", "length"))
                if not (place.is_valid and length.is_valid):
                    saved.append(None)
                    continue
                place = place.as_py()
                if "/" in place:
                    files.create_dir(f"{root}/{place.split('/')[0]}", recursive=True)
                with files.open_output_stream(f"{root}/{place}") as out:
                    out.write(read(path.as_py()) if path.is_valid else content.as_buffer())
                saved.append(f"{target_uri}/{place}")
            yield pa.RecordBatch.from_arrays(
                [batch["order_id"], batch["attachment_id"], batch["final_name"], batch["length"].is_valid(), batch["length"],
                 pa.array(saved, pa.string())], schema.names)

    return joined.select("order_id", "attachment_id", "final_name", "place", "length", "path", "content").mapInArrow(save, schema)


def _with_places(wanted: DataFrame) -> DataFrame:
    """Add ``place``, where a file goes below the target folder; no two rows have the same.

    That is the final name. What a file system can't hold is altered: slashes,
    a name of dots only, an empty one or one of more than 255 bytes. Names
    that then occur several times, or look like such a folder, get a folder.
    """
    name = F.regexp_replace("final_name", r"[/\x00]", "_")
    name = F.when(name.rlike(r"^\.{0,2}$"), F.concat(F.lit("_"), name)).otherwise(name)
    name = F.when(F.octet_length(name) > 255, F.concat(F.left(name, F.lit(30)), F.lit("_"), F.right(name, F.lit(30)))).otherwise(name)
    own = F.concat_ws("-", "order_id", "attachment_id")
    named = wanted.withColumn("name", name)
    shared = named.where("name IS NOT NULL").groupBy("name").agg(F.count("*").alias("rows")).where("rows > 1")
    apart = F.col("rows").isNotNull() | F.col("name").rlike("^[0-9-]+$")
    return named.join(shared, "name", "left").withColumn("place", F.when(apart, F.concat(own, F.lit("/"), "name")).otherwise(F.col("name"))) \
        .drop("name", "rows")


# ---------------------------------------------------------------------------

def attachment_manifest_query(spark: SparkSession, base: str) -> DataFrame:
    """Export the manifest as a spreadsheet in a new folder below the checkpoint root; returns its rows."""
    t = Tables(spark, base)
    manifest = attachment_manifest(t.sales_order, t.order_attachment).checkpoint()
    export_manifest_workbook(manifest, f"{checkpoint_root(spark)}/attachment_manifest/{stamp()}").collect()
    return manifest.orderBy("order_id")


def attachment_manifest_full_query(spark: SparkSession, base: str) -> DataFrame:
    """Write the manifest by creation month to a new folder below the checkpoint root; returns its rows."""
    t = Tables(spark, base)
    manifest = attachment_manifest_full(t.sales_order, t.order_attachment, with_month=True)
    folder = f"{checkpoint_root(spark)}/attachment_manifest_full/{stamp()}"
    write_manifest_by_month(manifest, folder)
    return spark.read.schema(manifest.schema).parquet(folder).select(*MANIFEST_COLUMNS)


def attachment_collection_query(spark: SparkSession, base: str) -> DataFrame:
    """Save the files of all qualifying orders in a new folder below the checkpoint root."""
    t = Tables(spark, base)
    manifest = attachment_manifest_full(t.sales_order, t.order_attachment)
    return collect_attachments(spark, manifest, t.attachment_file, f"{checkpoint_root(spark)}/attachments/{stamp()}")


def attachment_coverage_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return attachment_coverage(t.sales_order, t.order_attachment)


def attachment_name_collisions_query(spark: SparkSession, base: str) -> DataFrame:
    return attachment_name_collisions(Tables(spark, base).order_attachment)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_QUALIFYING_SQL = f"""
SELECT id AS order_id, name, cmr_qty FROM (
  SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1
) WHERE cmr_qty > 0 AND create_date > TIMESTAMP '{ATTACHMENTS_SINCE}'
"""

_MANIFEST_SELECT = """
SELECT a.order_id, a.attachment_id, a.file_name, o.name, o.cmr_qty,
       o.name || '-' || CAST(a.attachment_id AS VARCHAR) || '-' || a.file_name AS final_name
FROM order_attachment a JOIN {orders} o ON o.order_id = a.order_id
"""

ATTACHMENT_MANIFEST_FULL_SQL = _MANIFEST_SELECT.format(orders=f"({_QUALIFYING_SQL})")
ATTACHMENT_MANIFEST_SQL = _MANIFEST_SELECT.format(
    orders=f"(SELECT * FROM ({_QUALIFYING_SQL}) ORDER BY order_id LIMIT 10)"
)

ATTACHMENT_NAME_COLLISIONS_SQL = """
SELECT order_id, file_name, COUNT(*) AS attachments, list_sort(list(attachment_id)) AS attachment_ids
FROM (SELECT DISTINCT order_id, file_name, attachment_id FROM order_attachment WHERE file_name IS NOT NULL)
GROUP BY order_id, file_name HAVING COUNT(*) >= 2
"""

ATTACHMENT_COVERAGE_SQL = """
WITH o AS (
  SELECT id AS order_id, strftime(create_date, '%Y-%m') AS month FROM (
    SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1
  ) WHERE cmr_qty > 0
),
a AS (SELECT order_id, COUNT(DISTINCT attachment_id) AS attachments,
             COUNT(*) FILTER (WHERE file_name IS NULL) AS unnamed
      FROM order_attachment GROUP BY order_id)
SELECT o.month, COUNT(*) AS document_orders, COUNT(a.order_id) AS with_attachments,
       COUNT(*) - COUNT(a.order_id) AS without_attachments,
       CAST(COALESCE(SUM(a.attachments), 0) AS BIGINT) AS attachments,
       CAST(COALESCE(SUM(a.unnamed), 0) AS BIGINT) AS unnamed_rows
FROM o LEFT JOIN a ON a.order_id = o.order_id GROUP BY o.month
"""
