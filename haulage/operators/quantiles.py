"""Exact order statistics per group without holding a group in one task.

``exact_rank_value`` finds, per group, the value at a given 1-based rank
(for instance the lower median, rank ceil(n/2)) in two aggregates:

1. group size plus a rank-bounded quantile sketch (``percentile_approx``)
   read at two percentages just below and above the wanted one; the
   sketch's rank error is at most n/accuracy, so the two values bracket
   the wanted rank and only a few n/accuracy rows lie between them;
2. per group, the number of values below the bracket and the distinct
   values inside it with their counts, from which the exact value is read
   off by a running count.

Both steps aggregate map-side into fixed-size state, so a group holding a
third of all rows costs no more memory than a small one. Groups whose
bracket turns out not to contain the rank (small groups, where one row is
more than the sketch's slack) are resolved exactly by ranking just those
groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lower_median_rank(n: Column) -> Column:
    """ceil(n / 2), in integers."""
    return F.floor((n + 1) / 2).cast("bigint")


def exact_rank_value(df: DataFrame, groups: Sequence[str], value: str,
                     rank: Callable[[Column], Column] = lower_median_rank, q: float = 0.5,
                     accuracy: int = 100_000) -> DataFrame:
    """Per group: ``n`` (non-NULL values) and ``rank_value``, the value at the
    1-based position ``rank(n)`` in ascending order. ``q`` is the fraction
    that position is near (used only to place the bracket)."""
    groups = list(groups)
    rows = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    margin = 4.0 / accuracy
    plo, phi = max(0.0, q - margin), min(1.0, q + margin)
    sketch = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [plo, phi], accuracy).alias("_b"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
    )
    bounds = sketch.select(
        *groups, "n", rank(F.col("n")).alias("_k"),
        (F.col("_min") if plo == 0.0 else F.col("_b")[0]).alias("_lo"),
        (F.col("_max") if phi == 1.0 else F.col("_b")[1]).alias("_hi"),
    )
    # One row per group: small, so Spark broadcasts it when it is.
    tagged = rows.join(bounds.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_lo", "_hi"),
                       _null_safe_cols(groups)).where(F.col("_v") <= F.col("_hi"))
    below = F.col("_v") < F.col("_lo")
    counted = tagged.groupBy(*groups, F.when(~below, F.col("_v")).alias("_x"), below.alias("_below")) \
        .agg(F.count(F.lit(1)).alias("_c"))
    per_group = counted.groupBy(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)]).agg(
        F.coalesce(F.sum(F.when(F.col("_below"), F.col("_c"))), F.lit(0)).alias("_below"),
        F.array_sort(F.collect_list(F.when(~F.col("_below"), F.struct(F.col("_x").alias("v"),
                                                                         F.col("_c").alias("c"))))).alias("_vals"),
    )
    stats = bounds.join(per_group, _null_safe_cols(groups), "left")
    need = F.col("_k") - F.coalesce(F.col("_below"), F.lit(0))
    walk = F.aggregate(
        F.coalesce(F.col("_vals"), F.array().cast("array<struct<v:double,c:bigint>>")),
        F.struct(F.lit(0).cast("bigint").alias("acc"), F.lit(None).cast("double").alias("hit")),
        lambda s, x: F.struct(
            (s["acc"] + x["c"]).alias("acc"),
            F.when(s["hit"].isNull() & (s["acc"] + x["c"] >= F.col("_need")), x["v"]).otherwise(s["hit"]).alias("hit"),
        ),
    )
    stats = stats.withColumn("_need", need).withColumn("_res", walk)
    ok = F.col("_res.hit").isNotNull() & (F.col("_need") >= 1)
    resolved = stats.where(ok).select(*groups, "n", F.col("_res.hit").alias("rank_value"))
    missed = stats.where(~ok).select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "n", "_k")
    only = rows.join(missed, _null_safe_cols(groups))
    w = Window.partitionBy(*groups).orderBy("_v")
    fallback = only.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == F.col("_k")) \
        .select(*groups, "n", F.col("_v").alias("rank_value"))
    return resolved.unionByName(fallback)


def _null_safe_cols(groups: Sequence[str]) -> Column:
    cond = F.lit(True)
    for i, g in enumerate(groups):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return cond
