"""What was known when: past leads, reports and revenue as they stood on a day.

The order extract keeps every version of an order that it delivered. A
version holds from its ``write_date`` until the next one's, so a question
about a past moment is answered by the versions that held then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.functions.expressions import local_to_utc, month_key, to_local_time
from haulage.operators.asof import last_fact_before
from haulage.operators.relational import codes, current_orders
from haulage.sources.io import checkpoint_root, stamp
from haulage.sources.tables import Tables

COMPLETED_STAGES = (4, 5, 6)
CANCELLED_STAGE = 7
REPORT_EMAIL = "desk@transit-ops.example"
REPORT_ZONE = "Europe/Moscow"
REPORT_HOUR = 8


def last_order_at_sighting(sighting: DataFrame, sales_order: DataFrame, transport_line: DataFrame) -> DataFrame:
    """For each sighting, the plate's last completed order requested before the truck was seen.

    A lead is judged by what sales could know at the time, so later orders
    don't count. Repeated sightings and those without a plate stay.
    """
    orders = current_orders(sales_order).where(F.col("stage_id").isin(*COMPLETED_STAGES) & F.col("date_of_request").isNotNull())
    lines = transport_line.where("plate_number IS NOT NULL").select(F.col("id").alias("truck_plate_number_id"), F.col("plate_number").alias("plate"))
    requests = orders.join(lines, "truck_plate_number_id").select(
        "plate", F.col("id").alias("last_order_id"), "date_of_request", F.col("customer_name").alias("last_order_payer"))
    return last_fact_before(
        sighting.select("plate", "source_url", "scraped_at"), requests, "plate", "scraped_at", "date_of_request", tie="last_order_id")


def order_versions(sales_order: DataFrame) -> DataFrame:
    """The distinct versions of each order, with ``until``, the write date of the next one (null: still holds)."""
    line = Window.partitionBy("id").orderBy("write_date")
    return sales_order.dropDuplicates(["id", "write_date"]).withColumn("until", F.lead("write_date").over(line))


def service_report_corrections(
    sales_order: DataFrame, ref_code: DataFrame, email: str = REPORT_EMAIL, zone: str = REPORT_ZONE, hour: int = REPORT_HOUR
) -> DataFrame:
    """Orders that the daily service reports showed otherwise than they stand today.

    A day's report went out at ``hour`` of the next local day. An order is
    ``missing`` if it belongs to the day only now, ``withdrawn`` if only then,
    ``changed`` if its stage differs.
    """
    ours = sales_order.where(F.col("email") == email).select("id").distinct()
    local = to_local_time("order_done_time", zone)
    day = F.when((F.col("email") == email) & (local != F.to_date(local).cast("timestamp_ntz")), F.to_date(local))
    versions = order_versions(sales_order.join(ours, "id", "left_semi")).withColumn("report_day", day).where("report_day IS NOT NULL")
    sent_at = local_to_utc(F.date_add("report_day", 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour)), zone)
    sent = (F.col("write_date") <= sent_at) & (F.col("until").isNull() | (F.col("until") > sent_at))
    now = F.col("until").isNull()
    both = versions.groupBy("report_day", F.col("id").alias("order_id")).agg(
        F.max(sent).alias("sent"), F.max(now).alias("now"),
        F.max(F.when(sent, F.col("stage_id"))).alias("sent_id"), F.max(F.when(now, F.col("stage_id"))).alias("current_id"))
    correction = (
        F.when(F.col("now") & ~F.col("sent"), "missing").when(F.col("sent") & ~F.col("now"), "withdrawn")
        .when(F.col("sent") & F.col("now") & ~F.col("sent_id").eqNullSafe(F.col("current_id")), "changed"))
    return (
        both.withColumn("correction", correction).where("correction IS NOT NULL")
        .join(codes(ref_code, "order_stage", "sent_id", sent_stage="name"), "sent_id", "left")
        .join(codes(ref_code, "order_stage", "current_id", current_stage="name"), "current_id", "left")
        .select("report_day", "order_id", "correction", "sent_stage", "current_stage")
    )


class TurnoverRevisions:
    """Monthly turnover by the day on which it became known, kept current batch by batch.

    A batch of order versions changes only the orders in it. What these added
    to each month before is taken back, what they add now is put in its
    place, and only months with such changes are written anew. Each batch has
    its own folders below ``path``; readers take a month's newest one. Of a
    batch that fails nothing is read, so it can be added again under another
    number. ``batches`` are those that earlier runs added to ``path``.
    """

    def __init__(self, spark: SparkSession, path: str, batches: tuple[int, ...] = ()) -> None:
        self._spark, self._versions, self._months = spark, f"{path}/versions", f"{path}/months"
        self._batches = list(batches)

    def _read(self, folder: str, schema: str) -> DataFrame:
        paths = [f"{folder}/batch={b}" for b in self._batches]
        if not paths:
            return self._spark.createDataFrame([], schema + ", batch INT")
        return self._spark.read.schema(schema + ", batch INT").option("basePath", folder).parquet(*paths)

    @staticmethod
    def _changes(versions: DataFrame, revenue: DataFrame) -> DataFrame:
        """What each order's versions add to and take from months, by day."""
        days = order_versions(versions).where("until IS NULL OR to_date(until) > to_date(write_date)")
        line = Window.partitionBy("id").orderBy("write_date")
        before = days.select("id", F.to_date("write_date").alias("known_on"), "month", F.lag("month").over(line).alias("old_month"))
        moved = before.where("NOT month <=> old_month").join(revenue, "id")
        steps = F.array(F.struct("month", F.col("revenue").alias("change")), F.struct(F.col("old_month").alias("month"), (-F.col("revenue")).alias("change")))
        return moved.select("known_on", F.inline(steps)).where("month IS NOT NULL")

    def add(self, number: int, versions: DataFrame, invoice_line: DataFrame) -> None:
        """Take in the order versions of batch ``number``; numbers ascend."""
        month = F.when(~F.col("stage_id").eqNullSafe(F.lit(CANCELLED_STAGE)), month_key("create_date"))
        schema = "id BIGINT, write_date TIMESTAMP_NTZ, month STRING"
        versions.select("id", "write_date", month.alias("month")).write.parquet(f"{self._versions}/batch={number}")
        new = self._spark.read.schema(schema).parquet(f"{self._versions}/batch={number}")
        ids = new.select("id").distinct()
        known = self._read(self._versions, schema).select("id", "write_date", "month").join(ids, "id", "left_semi")
        lines = invoice_line.withColumnRenamed("id", "line_id").withColumnRenamed("order_id", "id").join(ids, "id", "left_semi")
        revenue = lines.groupBy("id").agg(F.sum("total_price").cast("decimal(28,2)").alias("revenue")).where("revenue <> 0")
        taken = self._changes(known, revenue).withColumn("change", -F.col("change"))
        signed = taken.unionByName(self._changes(known.unionByName(new), revenue))
        signed = signed.groupBy("month", "known_on").agg(F.sum("change").cast("decimal(28,2)").alias("change")).where("change <> 0").checkpoint()
        old = self.changes().join(signed.select("month").distinct(), "month", "left_semi")
        both = old.unionByName(signed).groupBy("month", "known_on").agg(F.sum("change").cast("decimal(28,2)").alias("change"))
        both.repartition("month").write.parquet(f"{self._months}/batch={number}")
        self._batches.append(number)

    def changes(self) -> DataFrame:
        """``month``, ``known_on`` and ``change``; a change of 0 marks a day whose changes were taken back."""
        every = self._read(self._months, "month STRING, known_on DATE, change DECIMAL(28,2)")
        newest = every.groupBy("month").agg(F.max("batch").alias("batch"))
        return every.join(newest, ["month", "batch"]).select("month", "known_on", "change")

    def report(self) -> DataFrame:
        """Every day on which a month's turnover changed, with the turnover from then on."""
        line = Window.partitionBy("month").orderBy("known_on")
        return self.changes().where("change <> 0").withColumn("turnover", F.sum("change").over(line).cast("decimal(28,2)"))


def last_order_at_sighting_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return last_order_at_sighting(t.sighting, t.sales_order, t.transport_line)


def service_report_corrections_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return service_report_corrections(t.sales_order, t.ref_code)


def turnover_revisions(spark: SparkSession, batches: list[DataFrame], invoice_line: DataFrame) -> DataFrame:
    """Take in ``batches`` of order versions one after the other; returns the revisions of every month."""
    revisions = TurnoverRevisions(spark, f"{checkpoint_root(spark)}/turnover_revisions/{stamp()}")
    for number, batch in enumerate(batches):
        revisions.add(number, batch, invoice_line)
    return revisions.report()


# --- reference SQL (DuckDB) ---------------------------------------------------

_CURRENT = "(SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)"
_VERSIONS = "(SELECT *, lead(write_date) OVER (PARTITION BY id ORDER BY write_date) AS until FROM (SELECT DISTINCT ON (id, write_date) * FROM sales_order))"

LAST_ORDER_AT_SIGHTING_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS n, plate, source_url, scraped_at FROM sighting),
o AS (SELECT l.plate_number, o.* FROM {_CURRENT} o JOIN transport_line l ON l.id = o.truck_plate_number_id
      WHERE stage_id IN (4, 5, 6) AND date_of_request IS NOT NULL)
SELECT plate, source_url, scraped_at, o.id AS last_order_id, o.date_of_request, o.customer_name AS last_order_payer
FROM s LEFT JOIN o ON o.plate_number = s.plate AND o.date_of_request <= s.scraped_at
QUALIFY row_number() OVER (PARTITION BY n ORDER BY o.date_of_request DESC NULLS LAST, o.id DESC) = 1
"""

SERVICE_REPORT_CORRECTIONS_SQL = f"""
WITH v AS (SELECT *, timezone('Europe/Moscow', timezone('UTC', order_done_time)) AS local FROM {_VERSIONS}),
d AS (SELECT *, CAST(local AS DATE) AS day FROM v WHERE email = 'desk@transit-ops.example' AND local <> date_trunc('day', local)),
r AS (SELECT *, timezone('UTC', timezone('Europe/Moscow', day + INTERVAL 1 DAY + INTERVAL 8 HOUR)) AS sent_at FROM d),
sent AS (SELECT day, id, stage_id FROM r WHERE write_date <= sent_at AND (until IS NULL OR until > sent_at)),
cur AS (SELECT day, id, stage_id FROM r WHERE until IS NULL),
stage AS (SELECT id, name FROM ref_code WHERE domain = 'order_stage')
SELECT coalesce(sent.day, cur.day) AS report_day, coalesce(sent.id, cur.id) AS order_id,
       CASE WHEN sent.id IS NULL THEN 'missing' WHEN cur.id IS NULL THEN 'withdrawn' ELSE 'changed' END AS correction,
       a.name AS sent_stage, b.name AS current_stage
FROM sent FULL JOIN cur ON cur.day = sent.day AND cur.id = sent.id
LEFT JOIN stage a ON a.id = sent.stage_id LEFT JOIN stage b ON b.id = cur.stage_id
WHERE sent.id IS NULL OR cur.id IS NULL OR sent.stage_id IS DISTINCT FROM cur.stage_id
"""

TURNOVER_REVISIONS_SQL = """
WITH v AS (SELECT DISTINCT ON (id, write_date) id, write_date, CAST(write_date AS DATE) AS day,
             CASE WHEN stage_id IS DISTINCT FROM 7 THEN strftime(create_date, '%Y-%m') END AS month FROM sales_order),
days AS (SELECT DISTINCT day FROM v), revenue AS (SELECT order_id AS id, sum(total_price) AS amount FROM invoice_line GROUP BY 1),
held AS (SELECT d.day, v.id, arg_max(v.month, v.write_date) AS any_month, max_by(coalesce(v.month, ''), v.write_date) AS month
         FROM days d JOIN v ON v.day <= d.day GROUP BY 1, 2),
totals AS (SELECT month, day, sum(amount) AS turnover FROM held JOIN revenue USING (id) WHERE month <> '' GROUP BY 1, 2),
grid AS (SELECT m.month, d.day, coalesce(t.turnover, 0) AS turnover FROM (SELECT DISTINCT month FROM totals) m CROSS JOIN days d
         LEFT JOIN totals t ON t.month = m.month AND t.day = d.day),
steps AS (SELECT *, turnover - coalesce(lag(turnover) OVER (PARTITION BY month ORDER BY day), 0) AS change FROM grid)
SELECT month, day AS known_on, change, turnover FROM steps WHERE change <> 0
"""
