"""Stratified sampling with an exact per-stratum size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_SLICES = 1 << 16


def uniform_key(seed: int, *cols: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) per row, from a hash of
    the seed and the row's key (independent of partitioning and order)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))).cast("double") / F.lit(9223372036854775808.0)


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float = 0.01, seed: int = 42,
                      minimum: int = 1) -> DataFrame:
    """Exactly ``max(minimum, round_half_up(fraction * n))`` rows per stratum
    (``n`` = stratum size), drawn uniformly without replacement; NULL is a
    stratum of its own. Adds ``stratum_lines`` (= n).

    The rows with the smallest hashed keys are taken. A histogram of the keys
    tells in which slice each stratum's sample ends: rows of earlier slices
    are in, and only that slice is ranked, so no stratum is sorted whole.
    """
    base = df.withColumn("_s", F.col(stratum)).withColumn("_u", uniform_key(seed, key)) \
        .withColumn("_slice", F.floor(F.col("_u") * KEY_SLICES))
    in_stratum = Window.partitionBy("_s")
    scaled = int(round(fraction * 1_000_000))
    wanted = F.floor((F.col("stratum_lines") * scaled + 500_000) / 1_000_000).cast("bigint")
    ends = (
        base.groupBy("_s", "_slice").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.sum("_n").over(in_stratum.orderBy("_slice")) - F.col("_n"))
        .withColumn("stratum_lines", F.sum("_n").over(in_stratum))
        .withColumn("_left", F.least(F.greatest(F.lit(minimum), wanted), "stratum_lines") - F.col("_before"))
        .where(F.col("_left").between(1, F.col("_n")))
        .select(F.col("_s").alias("_of"), F.col("_slice").alias("_last"), "_left", "stratum_lines")
    )
    keyed = base.join(ends, F.col("_s").eqNullSafe(F.col("_of")))
    ranked = keyed.where("_slice = _last").withColumn("_r", F.row_number().over(in_stratum.orderBy("_u", key)))
    picked = keyed.where("_slice < _last").unionByName(ranked.where("_r <= _left").drop("_r"))
    return picked.drop("_s", "_u", "_slice", "_of", "_last", "_left")
