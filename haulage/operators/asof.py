"""As-of join: the last fact known at the time of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.functions.expressions import ntz_micros

HOUR = 3600


def last_fact_before(
    events: DataFrame, facts: DataFrame, key: str, event_time: str, fact_time: str, tie: str, slice_seconds: int = HOUR
) -> DataFrame:
    """Every row of ``events`` with the columns of the last row of ``facts`` at or before ``event_time``.

    Facts belong to an event if ``key`` (a column of both) is equal; of facts
    at one moment the one with the greatest ``tie`` counts. Events without
    such a fact, or with a null key or time, have nulls. Both times are
    TIMESTAMP_NTZ. The result has the columns of ``events`` and those of
    ``facts`` but ``key``.

    Events and facts are merged in time order within slices of
    ``slice_seconds``, and each slice starts with the last fact of the slices
    before it. So the rows of a key that has a large share of all are spread
    over its slices; only one row a slice is read in sequence.
    """
    names = [c for c in facts.columns if c != key]
    fact = F.struct(F.col(fact_time).alias("_at"), F.col(tie).alias("_tie"), *names)
    known = facts.where(F.col(key).isNotNull() & F.col(fact_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(fact_time).alias("_time"), fact.alias("_fact"))
    placed = F.col(key).isNotNull() & F.col(event_time).isNotNull()
    seen = events.select(F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.struct(*events.columns).alias("_event"), placed.alias("_placed"))
    merged = seen.where("_placed").drop("_placed").unionByName(known, allowMissingColumns=True)
    merged = merged.withColumn("_slice", F.floor(ntz_micros("_time") / (slice_seconds * 1_000_000)))

    line = Window.partitionBy("_key", "_slice").orderBy("_time", F.col("_event").isNotNull(), "_fact._tie")
    so_far = F.last("_fact", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = merged.groupBy("_key", "_slice").agg(F.max("_fact").alias("_last")).select(
        "_key", "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = merged.withColumn("_found", so_far).where(F.col("_event").isNotNull()).join(carried, ["_key", "_slice"])
    found = found.select("_event", F.coalesce("_found", "_carried").alias("_found"))
    alone = seen.where("NOT _placed").select("_event", F.lit(None).cast(found.schema["_found"].dataType).alias("_found"))
    return found.unionByName(alone).select("_event.*", *[F.col("_found")[c].alias(c) for c in names])
