"""Exact duplicate documents by content hash.

Rows are grouped by the MD5 of their text, as narrow (id, hash) rows, and
the group table is joined back: a group may hold a third of all documents,
since counts are combined before the shuffle and adaptive execution splits
the row side of the join. Bytes are compared inside groups: a group whose
least and greatest text differ holds a hash collision, and its rows are
grouped by the text itself instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SMALLEST, LARGEST = F.min, F.max

#: Most rows of ids and hashes that are sent to all executors (about 100 bytes each).
ROWS_SENT = 300_000


def content_hash(text: Column) -> Column:
    """128 bits that stand for a text."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stays=SMALLEST, digest=content_hash
) -> DataFrame:
    """Group documents with identical texts; the ``stays`` id of a group is kept.

    Returns one row per row of ``docs``: the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (hex digest of the UTF-8 text). A null text
    counts as empty. Rows that repeat an id are counted each and share one
    fate. A row without an id stays only if no copy has one. An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("digest", digest(F.col("text").cast("binary")))
    groups = _groups(rows, ["digest"], stays)
    differ = F.min(F.col("text").cast("binary")) != F.max(F.col("text").cast("binary"))
    collided = (
        rows.join(groups, "digest", "left_semi").groupBy("digest").agg(differ.alias("differ"))
        .where("differ").select("digest").checkpoint()
    )
    if collided.isEmpty():
        found = _decide(rows, groups, ["digest"])
    else:
        exact = rows.join(collided, "digest", "left_semi")
        clean = rows.join(collided, "digest", "left_anti")
        found = _decide(clean, groups, ["digest"]).union(_decide(exact, _groups(exact, ["text"], stays), ["text"]))
    return found.withColumnRenamed("id", id_col)


def _groups(rows: DataFrame, keys: list[str], stays) -> DataFrame:
    return rows.groupBy(keys).agg(F.count("*").alias("size"), stays("id").alias("keep")).where("size > 1")


def _decide(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep"))
    return (
        rows.withColumn("text_sha256", F.sha2("text", 256)).select("id", "text_sha256", *keys)
        .join(groups, keys, "left")
        .select("id", keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each set of copies, with all its columns.

    Rows without an id stay, rows that are equal in id and text stay once,
    and different texts under one id are judged each.
    """
    found = (
        exact_duplicates(docs, id_col, text_col).where(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id"), F.unhex("text_sha256").alias("_sha256")).agg(F.min("kept").alias("_kept"), F.count("*").alias("_rows"))
        .where("NOT _kept OR _rows > 1").drop("_rows").checkpoint()
    )
    rows = docs.withColumn("_digest", F.unhex(F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)))
    same = (F.col(id_col) == F.col("_id")) & (F.col("_digest") == F.col("_sha256"))
    left = rows.join(_sent_if_few(found), same, "left_anti").select(docs.columns)
    repeated = found.where("_kept")
    if repeated.isEmpty():
        return left
    return left.unionByName(rows.join(_sent_if_few(repeated), same, "left_semi").select(docs.columns).dropDuplicates([id_col, text_col]))


def _sent_if_few(found: DataFrame) -> DataFrame:
    """``found``, marked to be sent to the documents if it's small, so that whole texts aren't shuffled."""
    return F.broadcast(found) if found.count() <= ROWS_SENT else found


def exact_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies among all documents; the latest document (largest id) of each group stays."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), stays=LARGEST)


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
