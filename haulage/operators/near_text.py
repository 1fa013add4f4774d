"""Pairs of texts that are almost spelt alike, by an index of their deletion neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _neighbourhood(texts: DataFrame, text: str) -> DataFrame:
    """Hashes of each text and of all texts that it gives without one of its characters."""
    place = texts.select(text).where(F.col(text).isNotNull()).distinct().select(text, F.explode(F.sequence(F.lit(0), F.length(text))).alias("i"))
    shorter = F.concat(F.substring(text, F.lit(1), F.col("i") - 1), F.substring(text, F.col("i") + 1, F.length(text)))
    return place.select(text, F.xxhash64(F.when(F.col("i") == 0, F.col(text)).otherwise(shorter)).alias("key")).distinct()


def near_texts(left: DataFrame, right: DataFrame, left_text: str, right_text: str) -> DataFrame:
    """Distinct pairs of texts that become equal when each loses at most one character.

    These are all pairs with one character inserted, deleted, replaced or
    swapped with its neighbour, equal texts, and some with two edits; compare
    the pairs to pick the wanted ones. Nulls are left out. Texts that share a
    key differ in two places at most, so no key has many.
    """
    return _neighbourhood(left, left_text).join(_neighbourhood(right, right_text), "key").select(left_text, right_text).distinct()
