"""Order lifecycle: the current-state order table and the reports built on
it (stage funnel, cancellations, turnaround, customs services) plus a
cancellation model.

The order extract is incremental: an id can appear in several versions
and exact copies occur. Every report first reduces it to the current state
(newest ``write_date`` per id).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.functions.expressions import hours_between, month_key
from haulage.operators.quantiles import exact_rank_value, lower_median_rank
from haulage.operators.relational import codes, current_orders
from haulage.sources.io import checkpoint_root, stamp
from haulage.sources.tables import SCHEMAS, Tables

ORDER_COLUMNS = [
    "id", "name", "customer_id", "customer_name", "carrier_id", "truck_plate_number_id",
    "trailer_plate_number", "stage_id", "border_crossing_id", "main_cancel_reason_id",
    "detailed_cancel_reason_name", "email", "cmr_qty", "create_date", "date_of_request",
    "order_done_time", "write_date",
]


def order_state(sales_order: DataFrame) -> DataFrame:
    """Current state of the extract, every column unchanged."""
    return current_orders(sales_order).select(*ORDER_COLUMNS)


def _snapshots(spark: SparkSession, target: str) -> list[int]:
    from pyarrow import fs as pafs

    filesystem, root = pafs.FileSystem.from_uri(target)
    info = filesystem.get_file_info(pafs.FileSelector(root, allow_not_found=True))
    out = []
    for entry in info:
        name = os.path.basename(entry.path)
        if entry.type == pafs.FileType.Directory and name.startswith("snapshot="):
            if filesystem.get_file_info(f"{entry.path}/_SUCCESS").type != pafs.FileType.NotFound:
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_order_state(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest complete snapshot of a current-state order table, if any."""
    snaps = _snapshots(spark, target)
    if not snaps:
        return None
    return spark.read.schema(SCHEMAS["sales_order"]).parquet(f"{target.rstrip('/')}/snapshot={snaps[-1]}")


def merge_order_state(spark: SparkSession, extract: DataFrame, target: str, buckets: int | None = None) -> str:
    """Upsert an order extract into the current-state table at ``target``.

    The current snapshot and the extract are unioned and reduced to the
    newest version per id, so an older version never replaces a newer one
    and merging the same extract twice changes nothing. The result is
    written as a new snapshot folder (``snapshot=<n>``) and becomes visible
    only once complete; readers take the newest complete snapshot. Returns
    the new snapshot's path.
    """
    current = read_order_state(spark, target)
    rows = extract.select(*ORDER_COLUMNS)
    if current is not None:
        rows = rows.unionByName(current.select(*ORDER_COLUMNS))
    merged = current_orders(rows)
    if buckets:
        merged = merged.repartition(buckets, "id")
    snaps = _snapshots(spark, target)
    path = f"{target.rstrip('/')}/snapshot={(snaps[-1] + 1) if snaps else 0}"
    merged.sortWithinPartitions("id").write.mode("errorifexists").parquet(path)
    return path


def stage_funnel_monthly(sales_order: DataFrame, ref_code: DataFrame) -> DataFrame:
    """Current orders per creation month and stage, and how many have finished."""
    orders = current_orders(sales_order).select("stage_id", "order_done_time", month_key("create_date").alias("month"))
    counts = orders.groupBy("month", "stage_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count("order_done_time").alias("with_done_time"))
    return counts.join(codes(ref_code, "order_stage", "stage_id", stage="name"), "stage_id", "left") \
        .select("month", "stage_id", "stage", "orders", "with_done_time")


def cancellation_rates(sales_order: DataFrame, ref_code: DataFrame) -> DataFrame:
    """Share of cancelled orders per border crossing and creation month, with
    the most frequent cancel reason (ties to the smaller id)."""
    orders = current_orders(sales_order).select(
        "border_crossing_id", month_key("create_date").alias("month"), "main_cancel_reason_id")
    per_reason = orders.groupBy("border_crossing_id", "month", "main_cancel_reason_id").agg(
        F.count(F.lit(1)).alias("n"))
    reason = F.col("main_cancel_reason_id")
    per_month = per_reason.groupBy("border_crossing_id", "month").agg(
        F.sum("n").alias("orders"),
        F.coalesce(F.sum(F.when(reason.isNotNull(), F.col("n"))), F.lit(0)).alias("cancelled"),
        F.max(F.when(reason.isNotNull(), F.struct(F.col("n"), (-reason).alias("neg_reason")))).alias("top"),
    )
    names = codes(ref_code, "border_crossing", "border_crossing_id", border_crossing="name")
    return per_month.join(names, "border_crossing_id", "left").select(
        "border_crossing_id", "border_crossing", "month",
        F.col("orders").cast("bigint").alias("orders"), F.col("cancelled").cast("bigint").alias("cancelled"),
        (F.col("cancelled").cast("double") / F.col("orders").cast("double")).alias("cancel_rate"),
        (-F.col("top.neg_reason")).alias("top_reason_id"),
    )


def order_hours(sales_order: DataFrame) -> DataFrame:
    """Current orders with request and done time, and hours between them."""
    return current_orders(sales_order).where(
        F.col("date_of_request").isNotNull() & F.col("order_done_time").isNotNull()
    ).select("id", "border_crossing_id", hours_between("date_of_request", "order_done_time").alias("hours"))


def turnaround_by_border(sales_order: DataFrame) -> DataFrame:
    """Hours from request to completion per border crossing: count, mean,
    lower median (the value at position ceil(n/2)) and maximum."""
    hours = order_hours(sales_order)
    stats = hours.groupBy("border_crossing_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"),
    )
    median = exact_rank_value(hours, ["border_crossing_id"], "hours", lower_median_rank, 0.5) \
        .select(F.col("border_crossing_id").alias("_bc"), F.col("rank_value").alias("median_hours"))
    return stats.join(median, stats["border_crossing_id"].eqNullSafe(median["_bc"]), "left").select(
        "border_crossing_id", "orders", "mean_hours", "median_hours", "max_hours")


def work_order_service_summary(work_order: DataFrame, sales_order: DataFrame) -> DataFrame:
    """Customs services per service name and order month."""
    orders = current_orders(sales_order).select(F.col("id").alias("order_funnel_id"),
                                                month_key("create_date").alias("month"))
    rows = work_order.join(orders, "order_funnel_id")
    return rows.groupBy(F.col("name").alias("service"), "month").agg(
        F.count(F.lit(1)).alias("work_orders"),
        F.count("main_cancel_reason_id").alias("cancelled"),
        F.sum("service_price").cast("decimal(28,2)").alias("service_total"),
        F.sum("cargo_value").cast("decimal(28,2)").alias("cargo_total"),
        F.count_if(F.col("excisable_goods") == F.lit(True)).alias("excisable"),
        F.coalesce(F.sum("codes_qty"), F.lit(0)).cast("bigint").alias("codes"),
    )


def customer_retention_cohorts(sales_order: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many order again in
    each later month, and their revenue there.

    A cohort has a row for every month up to the last one with an order,
    also where none of its customers ordered. Orders are reduced to one row
    per customer and month before customers are compared.
    """
    orders = current_orders(sales_order).where(F.col("customer_id").isNotNull()) \
        .select("id", "customer_id", F.trunc("create_date", "month").alias("month"))
    revenue = invoice_line.groupBy(F.col("order_id").alias("id")).agg(F.sum("total_price").alias("revenue"))
    active = orders.join(revenue, "id", "left").groupBy("customer_id", "month").agg(F.sum("revenue").alias("revenue"))
    cells = (
        active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
        # One row per pair of calendar months is left, few enough for one window over all.
        .withColumn("last", F.max("month").over(Window.partitionBy(F.lit(0))))
    )
    months = cells.where(F.col("cohort") == F.col("month")).select(
        "cohort", F.col("active_customers").alias("cohort_customers"),
        F.explode(F.sequence("cohort", "last", F.make_ym_interval(F.lit(0), F.lit(1)))).alias("month"))
    count = F.coalesce("active_customers", F.lit(0)).cast("bigint")
    return months.join(cells.drop("last"), ["cohort", "month"], "left").select(
        month_key("cohort").alias("cohort_month"), month_key("month").alias("month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_customers", count.alias("active_customers"), (count / F.col("cohort_customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


# ---------------------------------------------------------------------------
# Cancellation model.

def cancellation_features(t: Tables, known: F.Column | None = None) -> DataFrame:
    """One row per current order with numeric features and the label.

    Features: the customer's cancellation rate over its other orders
    (leave-one-out, so an order never sees its own label), the border
    crossing's rate (same), number of customs services and their total
    price, invoice lines and revenue, request hour and weekday, and days
    from creation to request. Label: the order has a cancel reason. Only
    orders for which ``known`` holds (default: all) count in the rates; an
    order without customer or border has the neutral rate.
    """
    orders = current_orders(t.sales_order)
    cancelled = F.col("main_cancel_reason_id").isNotNull().cast("double")
    base = orders.select(
        "id", "customer_id", "border_crossing_id", "stage_id", "order_done_time", "create_date",
        (F.lit(True) if known is None else known).alias("known"), cancelled.alias("label"),
        F.coalesce(F.hour("date_of_request"), F.lit(-1)).cast("double").alias("request_hour"),
        F.coalesce(F.dayofweek("date_of_request"), F.lit(0)).cast("double").alias("request_weekday"),
        F.coalesce(F.datediff(F.to_date("date_of_request"), F.to_date("create_date")), F.lit(0))
        .cast("double").alias("lead_days"),
    )
    services = t.work_order.groupBy(F.col("order_funnel_id").alias("id")).agg(
        F.count(F.lit(1)).cast("double").alias("services"),
        F.coalesce(F.sum("service_price"), F.lit(0)).cast("double").alias("service_value"))
    lines = t.invoice_line.groupBy(F.col("order_id").alias("id")).agg(
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("double").alias("revenue"))

    feats = base.join(services, "id", "left").join(lines, "id", "left")
    for key, name in (("customer_id", "cust"), ("border_crossing_id", "border")):
        stats = base.where("known").groupBy(key).agg(F.count("*").alias("n"), F.sum("label").alias("k"))
        feats = feats.join(stats, key, "left")
        others, cancelled_others = F.col("n") - F.col("known").cast("int"), F.col("k") - F.when(F.col("known"), F.col("label")).otherwise(0)
        # Smoothed towards 0.5 with one pseudo-observation of each outcome.
        rate = F.coalesce((cancelled_others + 1.0) / (others + 2.0), F.lit(0.5))
        feats = feats.withColumn(f"{name}_rate", rate).drop("n", "k")
    return feats.fillna(0.0, subset=["services", "service_value", "lines", "revenue"])


FEATURES = ["cust_rate", "border_rate", "services", "service_value", "lines", "revenue",
            "request_hour", "request_weekday", "lead_days"]


def train_cancellation_model(features: DataFrame, max_iter: int = 50):
    """Fit a logistic regression (distributed, MLlib) on closed orders."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    closed = features.where(F.col("order_done_time").isNotNull() | (F.col("label") == 1.0))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01),
    ])
    return pipeline.fit(closed)


def evaluate_cancellation_model(t: Tables, test_fraction: float = 0.2) -> dict[str, float]:
    """Hold out the latest share of the closed orders, train on the rest
    (their labels alone enter the rates) and report area under the ROC curve, log loss and the log loss of always
    predicting the training cancellation rate (the bar to beat)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    cut = current_orders(t.sales_order).agg(F.percentile_approx("create_date", 1 - test_fraction)).first()[0]
    earlier = F.col("create_date") < F.lit(cut).cast("timestamp_ntz")
    closed = cancellation_features(t, earlier).where(F.col("order_done_time").isNotNull() | (F.col("label") == 1.0))
    train, test = closed.where("known"), closed.where("NOT known")
    model = train_cancellation_model(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    base_rate = train.agg(F.avg("label")).first()[0] or 0.0
    eps = 1e-9
    p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(eps)), F.lit(1 - eps))
    b = min(max(base_rate, eps), 1 - eps)
    losses = scored.select(
        F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))).alias("model"),
        F.avg(-(F.col("label") * F.log(F.lit(b)) + (1 - F.col("label")) * F.log(F.lit(1 - b)))).alias("base"),
    ).first()
    return {"auc": float(auc), "log_loss": float(losses["model"]), "base_log_loss": float(losses["base"])}


def order_cancellation_model(t: Tables) -> DataFrame:
    """Train on closed orders and score the open ones (no done time, no
    cancel reason) with their chance of being cancelled."""
    from pyspark.ml.functions import vector_to_array

    feats = cancellation_features(t)
    model = train_cancellation_model(feats)
    open_orders = feats.where(F.col("order_done_time").isNull() & (F.col("label") == 0.0))
    scored = model.transform(open_orders)
    return scored.select(
        F.col("id").alias("order_id"), "customer_id", "border_crossing_id", "stage_id",
        vector_to_array("probability")[1].alias("cancel_probability"),
    )


# ---------------------------------------------------------------------------

def order_state_merge_query(spark: SparkSession, base: str) -> DataFrame:
    """Merge the extract into a new current-state table and return that table."""
    target = f"{checkpoint_root(spark)}/order_state/{stamp()}"
    merge_order_state(spark, Tables(spark, base).sales_order, target)
    return read_order_state(spark, target).select(*ORDER_COLUMNS)


def stage_funnel_monthly_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stage_funnel_monthly(t.sales_order, t.ref_code)


def cancellation_rates_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cancellation_rates(t.sales_order, t.ref_code)


def turnaround_by_border_query(spark: SparkSession, base: str) -> DataFrame:
    return turnaround_by_border(Tables(spark, base).sales_order)


def work_order_service_summary_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return work_order_service_summary(t.work_order, t.sales_order)


def customer_retention_cohorts_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_retention_cohorts(t.sales_order, t.invoice_line)


def order_cancellation_model_query(spark: SparkSession, base: str) -> DataFrame:
    return order_cancellation_model(Tables(spark, base))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_CURRENT = (
    "(SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)"
)

ORDER_STATE_MERGE_SQL = f"SELECT {', '.join(ORDER_COLUMNS)} FROM {_CURRENT}"

STAGE_FUNNEL_MONTHLY_SQL = f"""
SELECT strftime(o.create_date, '%Y-%m') AS month, o.stage_id, s.name AS stage, COUNT(*) AS orders,
       COUNT(o.order_done_time) AS with_done_time
FROM {_CURRENT} o LEFT JOIN ref_code s ON s.domain = 'order_stage' AND s.id = o.stage_id
GROUP BY 1, 2, 3
"""

CANCELLATION_RATES_SQL = f"""
WITH o AS (SELECT border_crossing_id, strftime(create_date, '%Y-%m') AS month, main_cancel_reason_id FROM {_CURRENT}),
r AS (
  SELECT border_crossing_id, month, main_cancel_reason_id, COUNT(*) AS n FROM o
  WHERE main_cancel_reason_id IS NOT NULL GROUP BY ALL
),
top AS (
  SELECT border_crossing_id, month, main_cancel_reason_id AS top_reason_id FROM r
  QUALIFY row_number() OVER (PARTITION BY border_crossing_id, month ORDER BY n DESC, main_cancel_reason_id) = 1
),
g AS (
  SELECT border_crossing_id, month, COUNT(*) AS orders, COUNT(main_cancel_reason_id) AS cancelled FROM o GROUP BY ALL
)
SELECT g.border_crossing_id, b.name AS border_crossing, g.month, g.orders, g.cancelled,
       g.cancelled::DOUBLE / g.orders AS cancel_rate, top.top_reason_id
FROM g
LEFT JOIN top ON top.border_crossing_id IS NOT DISTINCT FROM g.border_crossing_id AND top.month = g.month
LEFT JOIN ref_code b ON b.domain = 'border_crossing' AND b.id = g.border_crossing_id
"""

TURNAROUND_BY_BORDER_SQL = f"""
WITH h AS (
  SELECT border_crossing_id, (epoch_us(order_done_time) - epoch_us(date_of_request)) / 3600000000.0 AS hours
  FROM {_CURRENT} WHERE date_of_request IS NOT NULL AND order_done_time IS NOT NULL
),
ranked AS (
  SELECT border_crossing_id, hours,
         row_number() OVER (PARTITION BY border_crossing_id ORDER BY hours) AS rn,
         COUNT(*) OVER (PARTITION BY border_crossing_id) AS n
  FROM h
)
SELECT border_crossing_id, ANY_VALUE(n) AS orders, AVG(hours) AS mean_hours,
       MAX(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN hours END) AS median_hours,
       MAX(hours) AS max_hours
FROM ranked GROUP BY border_crossing_id
"""

WORK_ORDER_SERVICE_SUMMARY_SQL = f"""
SELECT w.name AS service, strftime(o.create_date, '%Y-%m') AS month, COUNT(*) AS work_orders,
       COUNT(w.main_cancel_reason_id) AS cancelled,
       CAST(SUM(w.service_price) AS DECIMAL(28,2)) AS service_total,
       CAST(SUM(w.cargo_value) AS DECIMAL(28,2)) AS cargo_total,
       COUNT(*) FILTER (WHERE w.excisable_goods) AS excisable,
       CAST(COALESCE(SUM(w.codes_qty), 0) AS BIGINT) AS codes
FROM work_order w JOIN {_CURRENT} o ON o.id = w.order_funnel_id
GROUP BY 1, 2
"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH o AS (SELECT id, customer_id, date_trunc('month', create_date) AS month FROM {_CURRENT} WHERE customer_id IS NOT NULL),
first AS (SELECT customer_id, MIN(month) AS cohort FROM o GROUP BY customer_id),
size AS (SELECT cohort, COUNT(*) AS n FROM first GROUP BY cohort),
grid AS (SELECT cohort, n, unnest(generate_series(cohort::TIMESTAMP, (SELECT MAX(month) FROM o)::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM size)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, strftime(g.month, '%Y-%m') AS month,
       date_diff('month', g.cohort, g.month) AS months_since, g.n AS cohort_customers,
       COUNT(DISTINCT o.customer_id) AS active_customers, COUNT(DISTINCT o.customer_id) / g.n AS retention,
       CAST(COALESCE(SUM(l.total_price), 0) AS DECIMAL(28,2)) AS revenue
FROM grid g LEFT JOIN (SELECT * FROM o JOIN first USING (customer_id)) o ON o.cohort = g.cohort AND o.month = g.month
LEFT JOIN invoice_line l ON l.order_id = o.id
GROUP BY g.cohort, g.month, g.n
"""
