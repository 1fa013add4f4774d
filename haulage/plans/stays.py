"""Stays of trucks at the border, put together from their sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.functions.expressions import non_blank

#: A plate unseen for longer than this has left; its next sighting starts a new stay.
LONGEST_GAP = "INTERVAL 24 HOURS"
#: Stays longer than this are reported.
LIMIT = "INTERVAL 72 HOURS"


def overstays(sightings: DataFrame) -> DataFrame:
    """Stays of more than three days: ``plate``, ``arrived`` and ``overdue_at``.

    ``arrived`` is the first sighting of the stay, ``overdue_at`` the first
    one past the limit. Repeated rows change nothing; rows without a plate
    or a time are left out.

    Two sightings of one calendar day are never a day apart, so a day belongs
    to one stay. Stays are therefore built from the first and last sighting
    of each plate and day, and only the days on which a limit passed are read
    again: a plate with a large share of all rows is spread over its days.
    """
    seen = sightings.where(non_blank("plate") & F.col("scraped_at").isNotNull()) \
        .select("plate", "scraped_at", F.to_date("scraped_at").alias("day"))
    days = seen.groupBy("plate", "day").agg(F.min("scraped_at").alias("first"), F.max("scraped_at").alias("last"))
    by_day = Window.partitionBy("plate").orderBy("day")
    goes_on = F.col("first") <= F.lag("last").over(by_day) + F.expr(LONGEST_GAP)
    days = days.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("stay", F.sum("starts").over(by_day))
    stay = Window.partitionBy("plate", "stay")
    overdue = F.col("arrived") + F.expr(LIMIT)
    passed = days.withColumn("arrived", F.min("first").over(stay)).where(F.col("last") > overdue) \
        .groupBy("plate", "arrived").agg(F.min("day").alias("day"))
    return seen.join(passed, ["plate", "day"]).where(F.col("scraped_at") > overdue) \
        .groupBy("plate", "arrived").agg(F.min("scraped_at").alias("overdue_at"))


# Reference SQL (DuckDB).
OVERSTAYS_SQL = """
WITH gaps AS (
  SELECT plate, scraped_at, lag(scraped_at) OVER (PARTITION BY plate ORDER BY scraped_at) AS before
  FROM sighting WHERE plate <> ''
), stays AS (
  SELECT plate, scraped_at, COUNT(*) FILTER (WHERE before IS NULL OR scraped_at > before + INTERVAL 24 HOUR)
         OVER (PARTITION BY plate ORDER BY scraped_at) AS stay
  FROM gaps
), starts AS (SELECT *, min(scraped_at) OVER (PARTITION BY plate, stay) AS arrived FROM stays)
SELECT plate, arrived, min(scraped_at) AS overdue_at FROM starts
WHERE scraped_at > arrived + INTERVAL 72 HOUR GROUP BY plate, arrived
"""
