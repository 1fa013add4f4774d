"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _repeated_ids(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids on several rows, and whether these have different texts."""
    text = F.xxhash64(text_col)
    counts = docs.groupBy(id_col).agg(F.count("*").alias("n"), (F.min(text) != F.max(text)).alias("differ"))
    return counts.where((F.col("n") > 1) & F.col(id_col).isNotNull()).select(id_col, "differ")


def once_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with rows that are equal in id and text reduced to one.

    Rows without an id all stay. Rows are shuffled only where an id repeats.
    """
    repeated = _repeated_ids(docs, id_col, text_col).select(id_col)
    return docs.join(repeated, id_col, "left_anti").select(docs.columns).unionByName(
        docs.join(repeated, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col, text_col])
    )


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` less the ids in ``dropped``, each row once.

    ``dropped`` has the one column ``id_col``. An id that different texts
    share doesn't say which of them is meant, so they all stay.
    """
    unclear = _repeated_ids(docs, id_col, text_col).where("differ").select(id_col)
    return once_each(docs.join(dropped.join(unclear, id_col, "left_anti"), id_col, "left_anti").select(docs.columns), id_col, text_col)
