"""Relational building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column] | Column) -> DataFrame:
    """Keep, per key, the first row in ``order``.

    Planned as a window with a group limit of one: Spark ranks inside each
    shuffle partition and also applies the limit map-side before the
    exchange, so repeated copies of a key are thinned before they move.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, Column) else list(order)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_state(extract: DataFrame, key: str = "id", version: str = "write_date") -> DataFrame:
    """Reduce an incremental extract to one row per ``key``: its newest version.

    Rows equal in key and version are copies, so which copy wins is
    irrelevant; ``id`` descending is not needed as a tie breaker.
    """
    return latest_per_key(extract, key, F.col(version).desc())


def current_state_where(extract: DataFrame, predicate: Column, key: str = "id",
                        version: str = "write_date") -> DataFrame:
    """Current rows that satisfy ``predicate``, without ranking every key.

    A key whose current row satisfies the predicate has at least one row
    that does, so the keys are first narrowed with the predicate (which
    reaches the Parquet scan), only those keys' versions are ranked, and
    the predicate is applied again to their current rows. For a selective
    predicate (one contact address, a few days) this shuffles a small
    fraction of the extract instead of all of it; for a predicate most rows
    pass, the plain ``current_state(extract).where(predicate)`` is cheaper.
    Both give the same rows.
    """
    candidates = extract.where(predicate).select(F.col(key).alias("_candidate")).distinct()
    versions = extract.join(candidates, F.col(key) == F.col("_candidate"), "left_semi")
    return current_state(versions, key, version).where(predicate)


def current_orders(sales_order: DataFrame, where: Column | None = None) -> DataFrame:
    """Current state of the order extract: per id, the row with the greatest
    write_date; with ``where``, only current rows satisfying it (computed
    from the matching ids only)."""
    if where is None:
        return current_state(sales_order, "id", "write_date")
    return current_state_where(sales_order, where, "id", "write_date")


def codes(ref_code: DataFrame, domain: str, id_as: str = "id", **columns: str) -> DataFrame:
    """One ref_code domain as a small dimension.

    ``codes(ref, 'country', 'country_id', country='name', code='num')`` gives
    ``country_id, country, code``. (domain, id) is unique in ref_code, so
    joining to this never multiplies rows.
    """
    cols = [F.col("id").alias(id_as)] + [F.col(src).alias(dst) for dst, src in columns.items()]
    return ref_code.where(F.col("domain") == F.lit(domain)).select(*cols)


def semi_join(df: DataFrame, keys: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Rows of ``df`` whose ``left_on`` occurs in ``keys[right_on]``.

    A left-semi join never multiplies rows and never brings the key list to
    the driver; Spark picks a broadcast or shuffle strategy from its size.
    """
    k = keys.select(F.col(right_on).alias("_semi_key"))
    return df.join(k, F.col(left_on) == F.col("_semi_key"), "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, left_on: str, right_on: str) -> DataFrame:
    k = keys.select(F.col(right_on).alias("_anti_key"))
    return df.join(k, F.col(left_on) == F.col("_anti_key"), "left_anti")
