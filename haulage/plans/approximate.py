"""Approximate reports with stated error bounds, and the audit sample.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a
relative standard deviation well inside the allowed error; quantiles use
Spark's Greenwald-Khanna-style ``percentile_approx`` with a rank accuracy
of 1/10,000. Both aggregate map-side into fixed-size sketches, so a hot
group costs no more memory than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions.expressions import last_path_segment, non_blank
from haulage.operators.sampling import stratified_sample
from haulage.plans.orders import order_hours
from haulage.plans.turnover import dated_orders, priced_lines
from haulage.sources.tables import Tables

QUANTILE_ACCURACY = 10_000


def approx_plates_by_border_day(sighting: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct plates per checkpoint and scrape day (exact set of groups)."""
    rows = sighting.withColumn("border_num", last_path_segment("source_url")).withColumn("day", F.to_date("scraped_at"))
    return rows.groupBy("border_num", "day").agg(
        F.approx_count_distinct(F.when(non_blank("plate"), F.col("plate")), rsd).cast("double").alias("approx_plates"))


def approx_service_price_quantiles(work_order: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of service price per service."""
    priced = work_order.where(F.col("service_price").isNotNull())
    q = F.percentile_approx(F.col("service_price").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return priced.groupBy(F.col("name").alias("service")).agg(F.count(F.lit(1)).alias("n"), q.alias("q")) \
        .select("service", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_turnaround_quantiles(sales_order: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of request-to-done hours per border crossing."""
    q = F.percentile_approx("hours", [0.5, 0.95], QUANTILE_ACCURACY)
    return order_hours(sales_order).groupBy("border_crossing_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("border_crossing_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_heavy_plates(sighting: DataFrame, share: float = 0.01) -> DataFrame:
    """Plates holding at least ``share`` of the named sighting rows.

    Counts per plate are exact (a map-side combined aggregate is as cheap
    as a sketch here), which is inside any allowed error; the total is the
    sum of these counts, taken in the same plan.
    """
    per_plate = sighting.where(non_blank("plate")).groupBy("plate").agg(F.count(F.lit(1)).alias("n"))
    total = per_plate.agg(F.sum("n").cast("double")).scalar()
    return per_plate.where(F.col("n") >= share * total).select(
        "plate", F.col("n").cast("double").alias("approx_count"), (F.col("n") / total).alias("approx_share"))


def approx_monthly_active_customers(sales_order: DataFrame, invoice_line: DataFrame, ref_code: DataFrame,
                                    rsd: float = 0.007) -> DataFrame:
    """Estimated distinct invoiced customers per month and direction group."""
    lines = priced_lines(invoice_line, ref_code).join(dated_orders(sales_order), "order_id")
    return lines.groupBy("month", "direction_group").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def invoice_audit_sample(invoice_line: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """One percent of the invoice lines of every product (at least one), drawn at random."""
    return stratified_sample(invoice_line, "product_tmp_id", "id", fraction, seed).select(
        "id", "order_id", "product_tmp_id", "product_direction_id", "total_price", "stratum_lines")


# ---------------------------------------------------------------------------

def approx_plates_by_border_day_query(spark: SparkSession, base: str) -> DataFrame:
    return approx_plates_by_border_day(Tables(spark, base).sighting)


def approx_service_price_quantiles_query(spark: SparkSession, base: str) -> DataFrame:
    return approx_service_price_quantiles(Tables(spark, base).work_order)


def approx_turnaround_quantiles_query(spark: SparkSession, base: str) -> DataFrame:
    return approx_turnaround_quantiles(Tables(spark, base).sales_order)


def approx_heavy_plates_query(spark: SparkSession, base: str) -> DataFrame:
    return approx_heavy_plates(Tables(spark, base).sighting)


def approx_monthly_active_customers_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return approx_monthly_active_customers(t.sales_order, t.invoice_line, t.ref_code)


def invoice_audit_sample_query(spark: SparkSession, base: str) -> DataFrame:
    return invoice_audit_sample(Tables(spark, base).invoice_line)
