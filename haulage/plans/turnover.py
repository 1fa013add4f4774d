"""Revenue reports: monthly turnover, its wide pivot and the revenue views
derived from the same orders and invoice lines.

Shape of the heavy part: invoice lines (the largest fact) are joined to the
current state of the orders once, aggregated map-side to one row per
(customer, name, month, direction group), and only then fanned out to
departments and account-manager employees. The fan-out therefore multiplies
a few aggregated rows, never the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.functions.directions import direction_group, direction_group_sql
from haulage.functions.expressions import (
    amount_change,
    format_currency,
    format_percent,
    month_key,
    ntz_literal,
    percentage_change,
)
from haulage.operators.relational import codes, current_orders
from haulage.operators.reshape import column_widths, interleaved_pivot
from haulage.sources.io import checkpoint_root, stamp, write_partitions
from haulage.sources.tables import Tables

TURNOVER_SINCE = "2024-01-01 00:00:00"
# Months shown by the wide report, up to the latest one with orders.
REPORT_MONTHS = 12

MONTHLY_TURNOVER_COLUMNS = [
    "sales_depart", "manager", "customer_name", "direction_group", "month",
    "monthly_total", "previous_month_total", "percentage_change", "amount_change",
]
PIVOT_KEYS = ["sales_depart", "manager", "customer_name", "direction_group"]


def product_directions(ref_code: DataFrame) -> DataFrame:
    """product_id, direction_id, direction_name, direction_group for every product."""
    products = codes(ref_code, "product", "product_id", direction_id="parent_id")
    names = codes(ref_code, "direction_group", "direction_id", direction_name="name")
    return (
        products.join(names, "direction_id", "left")
        .select("product_id", "direction_id", "direction_name",
                direction_group("direction_name").alias("direction_group"))
    )


def priced_lines(invoice_line: DataFrame, ref_code: DataFrame) -> DataFrame:
    """Invoice lines with a price, tagged with the product's direction group."""
    lines = invoice_line.where(F.col("total_price").isNotNull()).select(
        "order_id", F.col("product_tmp_id").alias("product_id"), "total_price"
    )
    dirs = product_directions(ref_code).select("product_id", "direction_name")
    return lines.join(dirs, "product_id", "left").select(
        "order_id", direction_group("direction_name").alias("direction_group"), "total_price"
    )


def dated_orders(sales_order: DataFrame, since: str | None = None) -> DataFrame:
    """Current orders as (order_id, customer_id, customer_name, month), optionally
    only those created strictly after ``since``."""
    orders = current_orders(sales_order)
    if since is not None:
        orders = orders.where(F.col("create_date") > ntz_literal(since))
    return orders.select(
        F.col("id").alias("order_id"), "customer_id", "customer_name",
        month_key("create_date").alias("month"),
    )


def monthly_turnover(sales_order: DataFrame, invoice_line: DataFrame, partner: DataFrame,
                     ref_code: DataFrame, since: str = TURNOVER_SINCE) -> DataFrame:
    """Monthly revenue per sales department, manager, customer name and
    direction group, with the previous observed month's total and both changes.

    The previous total is that of the preceding row of the same department,
    customer name and direction group ordered by month (then manager, NULLs
    last): months without sales have no row and are skipped, not filled.
    """
    per_customer = (
        priced_lines(invoice_line, ref_code)
        .join(dated_orders(sales_order, since), "order_id")
        .groupBy("customer_id", "customer_name", "month", "direction_group")
        .agg(F.sum("total_price").alias("total"))
    )
    parties = partner.select(F.col("id").alias("customer_id"), "sales_department_id", "account_manager_id")
    departments = codes(ref_code, "company", "sales_department_id", sales_depart="name")
    employees = ref_code.where(F.col("domain") == "employee").select(
        F.col("parent_id").alias("account_manager_id"), F.col("name").alias("manager")
    )
    grouped = (
        per_customer.join(parties, "customer_id", "left")
        .join(departments, "sales_department_id", "left")
        .join(employees, "account_manager_id", "left")
        .groupBy(*PIVOT_KEYS, "month")
        .agg(F.sum("total").cast("decimal(28,2)").alias("monthly_total"))
    )
    w = Window.partitionBy("sales_depart", "customer_name", "direction_group").orderBy(
        F.col("month").asc(), F.col("manager").asc_nulls_last()
    )
    lagged = grouped.withColumn("previous_month_total", F.lag("monthly_total").over(w))
    return lagged.select(
        *PIVOT_KEYS, "month", "monthly_total", "previous_month_total",
        percentage_change("monthly_total", "previous_month_total").alias("percentage_change"),
        amount_change("monthly_total", "previous_month_total").alias("amount_change"),
    )


def month_range(first: str, last: str) -> list[str]:
    """Every 'yyyy-MM' month from ``first`` to ``last`` inclusive."""
    y, m = map(int, first.split("-"))
    end = tuple(map(int, last.split("-")))
    out = []
    while (y, m) <= end:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def write_monthly_turnover(monthly: DataFrame, path: str) -> None:
    """Store the monthly turnover partitioned by month; a rerun replaces
    only the months it recomputed."""
    write_partitions(monthly, path, "month")


def report_months(monthly: DataFrame) -> list[str]:
    """The distinct months of a turnover result, ascending (one small job)."""
    return [r[0] for r in monthly.select("month").distinct().orderBy("month").collect()]


def turnover_pivot(monthly: DataFrame, months: list[str] | None = None, formatted: bool = True,
                   drop_null_keys: bool = True) -> DataFrame:
    """Wide turnover report: per department, manager, customer name and
    direction group, ``monthly_total_<month>`` and ``percentage_change_<month>``
    for every month, month by month, without the first month's percentage.

    Missing months show 0 (and 0.00%). Rows with a NULL key are left out
    unless ``drop_null_keys`` is False. Formatted, totals read like
    '€1,234.50' and changes like '50.00%'.
    """
    if drop_null_keys:
        monthly = monthly.dropna(subset=PIVOT_KEYS)
    if months is None:
        months = report_months(monthly)
    wide = interleaved_pivot(
        monthly, PIVOT_KEYS, "month", months,
        {"monthly_total": F.sum, "percentage_change": F.avg},
        fill=0,
    )
    if months:
        wide = wide.drop(f"percentage_change_{months[0]}")
    if formatted:
        cols = []
        for name in wide.columns:
            if name.startswith("monthly_total_"):
                cols.append(format_currency(name).alias(name))
            elif name.startswith("percentage_change_"):
                cols.append(format_percent(name).alias(name))
            else:
                cols.append(F.col(name))
        wide = wide.select(*cols)
    return wide.orderBy(*[F.col(k).asc_nulls_last() for k in PIVOT_KEYS])


def product_direction_groups(ref_code: DataFrame) -> DataFrame:
    """Every product with its direction name and four-way direction group."""
    return product_directions(ref_code)


def order_revenue(sales_order: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Revenue and line counts of every current order (also those without lines)."""
    per_order = invoice_line.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count("total_price").alias("priced_lines"),
        F.sum("total_price").alias("revenue"),
    )
    orders = current_orders(sales_order).select(
        F.col("id").alias("order_id"), "customer_id", month_key("create_date").alias("month")
    )
    return orders.join(per_order, "order_id", "left").select(
        "order_id", "customer_id", "month",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("priced_lines", F.lit(0)).cast("bigint").alias("priced_lines"),
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def customer_month_revenue(sales_order: DataFrame, invoice_line: DataFrame,
                           since: str | None = None) -> DataFrame:
    """Sum of priced lines per (customer_id, month) over current orders with a customer."""
    lines = invoice_line.where(F.col("total_price").isNotNull()).select("order_id", "total_price")
    return (
        lines.join(dated_orders(sales_order, since).where(F.col("customer_id").isNotNull()), "order_id")
        .groupBy("customer_id", "month")
        .agg(F.sum("total_price").cast("decimal(28,2)").alias("revenue"))
    )


def top_customers_by_month(sales_order: DataFrame, invoice_line: DataFrame, partner: DataFrame,
                           n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest invoiced revenue in each month
    (ties to the smaller customer id)."""
    revenue = customer_month_revenue(sales_order, invoice_line)
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    ranked = revenue.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    names = partner.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    return ranked.join(names, "customer_id", "left").select(
        "month", F.col("rank").cast("int").alias("rank"), "customer_id", "customer_name", "revenue"
    )


def direction_group_monthly_totals(sales_order: DataFrame, invoice_line: DataFrame,
                                   ref_code: DataFrame, since: str = TURNOVER_SINCE) -> DataFrame:
    """Revenue per month and direction group, with month subtotals (level 1)
    and a grand total (level 2)."""
    lines = priced_lines(invoice_line, ref_code).join(
        dated_orders(sales_order, since).select("order_id", "month"), "order_id"
    )
    rolled = lines.rollup("month", "direction_group").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_price").cast("decimal(28,2)").alias("revenue"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select("month", "direction_group", level.alias("level"), "lines", "revenue")


def _next_month(month: F.Column) -> F.Column:
    return F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), 1), "yyyy-MM")


def lapsed_customers(sales_order: DataFrame, invoice_line: DataFrame,
                     first_month: str = "2023-12", last_month: str = "2024-11") -> DataFrame:
    """Customers with positive revenue in a month and none in the next one,
    for active months between ``first_month`` and ``last_month``."""
    active = customer_month_revenue(sales_order, invoice_line).where(F.col("revenue") > 0)
    candidates = active.where(F.col("month").between(first_month, last_month)).withColumn(
        "lapsed_month", _next_month(F.col("month"))
    )
    following = active.select("customer_id", F.col("month").alias("lapsed_month"))
    return candidates.join(following, ["customer_id", "lapsed_month"], "left_anti").select(
        "customer_id", F.col("month").alias("active_month"), "lapsed_month",
        F.col("revenue").alias("last_revenue"),
    )


def manager_monthly_turnover(sales_order: DataFrame, invoice_line: DataFrame, partner: DataFrame,
                             ref_code: DataFrame, since: str = TURNOVER_SINCE) -> DataFrame:
    """Revenue and customer count per account manager and month; each line
    counted once, the manager's employee names listed alongside."""
    lines = invoice_line.where(F.col("total_price").isNotNull()).select("order_id", "total_price")
    managers = partner.select(F.col("id").alias("customer_id"), "account_manager_id")
    per_manager = (
        lines.join(dated_orders(sales_order, since), "order_id")
        .join(managers, "customer_id", "left")
        .groupBy("account_manager_id", "month")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.sum("total_price").cast("decimal(28,2)").alias("revenue"),
        )
    )
    names = (
        ref_code.where((F.col("domain") == "employee") & F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("account_manager_id"))
        .agg(F.array_sort(F.collect_set("name")).alias("manager_names"))
    )
    return per_manager.join(names, "account_manager_id", "left").select(
        "account_manager_id", "month",
        F.coalesce("manager_names", F.array().cast("array<string>")).alias("manager_names"),
        "customers", "revenue",
    )


def customer_direction_mix(sales_order: DataFrame, invoice_line: DataFrame, ref_code: DataFrame,
                           since: str = TURNOVER_SINCE) -> DataFrame:
    """Per customer: invoiced revenue by direction group since ``since`` and
    each group's share of the customer's total (shares are NULL when the
    total is not positive)."""
    lines = priced_lines(invoice_line, ref_code).join(
        dated_orders(sales_order, since).where(F.col("customer_id").isNotNull()), "order_id")
    per_group = lines.groupBy("customer_id", "direction_group").agg(
        F.sum("total_price").cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    totals = per_group.groupBy("customer_id").agg(F.sum("revenue").cast("decimal(28,2)").alias("customer_total"))
    return per_group.join(totals, "customer_id").select(
        "customer_id", "direction_group", "lines", "revenue", "customer_total",
        F.when(F.col("customer_total") > 0,
               F.col("revenue").cast("double") / F.col("customer_total").cast("double")).alias("share"),
    )


def _month_index(month: F.Column) -> F.Column:
    first_day = F.to_date(F.concat(month, F.lit("-01")))
    return F.year(first_day) * 12 + F.month(first_day) - 1


def customer_turnover_forecast(sales_order: DataFrame, invoice_line: DataFrame,
                               history_months: int = 12, as_of_month: str | None = None) -> DataFrame:
    """Next month's invoiced revenue per customer from its monthly history.

    A customer's series runs from its first invoiced month to ``as_of_month``
    (default: the last month in the data), months without revenue counting
    as 0. The forecast is the mean of the last ``history_months`` points of
    that series (fewer when it is shorter); a level forecast held up better
    than trend extrapolation or last-month carry-over on held-out months.
    The least-squares trend of the same window is reported alongside.
    Everything is computed with aggregates over (customer, month) rows, so
    no customer's history has to fit in one task.
    """
    revenue = customer_month_revenue(sales_order, invoice_line).withColumn("m", _month_index(F.col("month")))
    if as_of_month is None:
        last_m = revenue.agg(F.max("m")).scalar()
    else:
        y, mo = map(int, as_of_month.split("-"))
        last_m = F.lit(y * 12 + mo - 1)
        revenue = revenue.where(F.col("m") <= last_m)
    spans = revenue.groupBy("customer_id").agg(F.min("m").alias("first_m")).withColumn("last_m", last_m)
    spans = spans.withColumn("start_m", F.greatest("first_m", F.col("last_m") - (history_months - 1)))
    grid = spans.select("customer_id", "last_m", F.explode(F.sequence("start_m", "last_m")).alias("m"))
    series = grid.join(revenue.select("customer_id", "m", "revenue"), ["customer_id", "m"], "left") \
        .withColumn("y", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))) \
        .withColumn("x", (F.col("m") - F.col("last_m")).cast("double"))
    fit = series.groupBy("customer_id", "last_m").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max_by("y", "x").alias("last_revenue"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    next_m = F.col("last_m") + 1
    forecast_month = F.format_string("%04d-%02d", F.floor(next_m / 12).cast("int"), (next_m % 12 + 1).cast("int"))
    return fit.select(
        "customer_id",
        forecast_month.alias("forecast_month"),
        F.col("n").alias("history_months"),
        F.col("last_revenue"),
        slope.alias("trend_per_month"),
        (F.col("sy") / F.col("n")).alias("forecast_revenue"),
    )


# ---------------------------------------------------------------------------
# Entry points over a folder of tables.

def _monthly_turnover(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return monthly_turnover(t.sales_order, t.invoice_line, t.partner, t.ref_code)


def monthly_turnover_query(spark: SparkSession, base: str) -> DataFrame:
    """Store the report by month in a new folder and return the stored table."""
    monthly = _monthly_turnover(spark, base)
    path = f"{checkpoint_root(spark)}/monthly_turnover/{stamp()}"
    write_monthly_turnover(monthly, path)
    return spark.read.schema(monthly.schema).parquet(path).select(monthly.columns)


def report_window(sales_order: DataFrame, last_month: str | None = None) -> list[str]:
    """The twelve months up to ``last_month`` ('YYYY-MM').

    By default all months since the turnover's first one, twelve at least, to the latest with orders.
    """
    if last_month is None:
        since = TURNOVER_SINCE[:7]
        latest = sales_order.agg(F.max("create_date").alias("d")).select(month_key("d")).first()[0]
        return month_range(since, max(latest or since, f"{since[:4]}-12"))
    year, month = map(int, last_month.split("-"))
    first = year * 12 + month - REPORT_MONTHS
    return month_range(f"{first // 12:04d}-{first % 12 + 1:02d}", last_month)


def turnover_pivot_query(spark: SparkSession, base: str, last_month: str | None = None) -> DataFrame:
    """The wide report over the months of :func:`report_window`; customers without revenue in them are left out."""
    months = report_window(Tables(spark, base).sales_order, last_month)
    monthly = _monthly_turnover(spark, base).where(F.col("month").isin(months))
    return turnover_pivot(monthly, months=months)


def report_column_widths_query(spark: SparkSession, base: str) -> DataFrame:
    return column_widths(turnover_pivot_query(spark, base))


def product_direction_groups_query(spark: SparkSession, base: str) -> DataFrame:
    return product_direction_groups(Tables(spark, base).ref_code)


def order_revenue_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return order_revenue(t.sales_order, t.invoice_line)


def top_customers_by_month_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_customers_by_month(t.sales_order, t.invoice_line, t.partner)


def direction_group_monthly_totals_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return direction_group_monthly_totals(t.sales_order, t.invoice_line, t.ref_code)


def lapsed_customers_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return lapsed_customers(t.sales_order, t.invoice_line)


def manager_monthly_turnover_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return manager_monthly_turnover(t.sales_order, t.invoice_line, t.partner, t.ref_code)


def customer_direction_mix_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_direction_mix(t.sales_order, t.invoice_line, t.ref_code)


def customer_turnover_forecast_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_turnover_forecast(t.sales_order, t.invoice_line)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered under their own names).

CURRENT_ORDERS_SQL = (
    "SELECT * FROM sales_order "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1"
)

PRODUCT_DIRECTIONS_SQL = (
    "SELECT p.id AS product_id, p.parent_id AS direction_id, d.name AS direction_name "
    "FROM ref_code p LEFT JOIN ref_code d ON d.domain = 'direction_group' AND d.id = p.parent_id "
    "WHERE p.domain = 'product'"
)

MONTHLY_TURNOVER_SQL = f"""
WITH orders AS ({CURRENT_ORDERS_SQL}),
dirs AS ({PRODUCT_DIRECTIONS_SQL}),
base AS (
  SELECT c.name AS sales_depart, e.name AS manager, o.customer_name,
         strftime(o.create_date, '%Y-%m') AS month,
         {direction_group_sql('dirs.direction_name')} AS direction_group,
         l.total_price
  FROM invoice_line l
  JOIN orders o ON o.id = l.order_id
  LEFT JOIN partner p ON p.id = o.customer_id
  LEFT JOIN ref_code c ON c.domain = 'company' AND c.id = p.sales_department_id
  LEFT JOIN ref_code e ON e.domain = 'employee' AND e.parent_id = p.account_manager_id
  LEFT JOIN dirs ON dirs.product_id = l.product_tmp_id
  WHERE l.total_price IS NOT NULL AND o.create_date > TIMESTAMP '{TURNOVER_SINCE}'
),
agg AS (
  SELECT sales_depart, manager, customer_name, direction_group, month,
         CAST(SUM(total_price) AS DECIMAL(28,2)) AS monthly_total
  FROM base GROUP BY sales_depart, manager, customer_name, direction_group, month
),
lagged AS (
  SELECT *, LAG(monthly_total) OVER (
      PARTITION BY sales_depart, customer_name, direction_group
      ORDER BY month, manager NULLS LAST) AS previous_month_total
  FROM agg
)
SELECT sales_depart, manager, customer_name, direction_group, month, monthly_total,
       previous_month_total,
       CASE
         WHEN COALESCE(previous_month_total, 0) = 0 AND COALESCE(monthly_total, 0) = 0 THEN 0.0
         WHEN COALESCE(previous_month_total, 0) = 0 AND monthly_total > 0 THEN 1.0
         WHEN previous_month_total > 0 AND COALESCE(monthly_total, 0) = 0 THEN -1.0
         WHEN COALESCE(previous_month_total, 0) = 0 THEN NULL
         ELSE CAST(monthly_total - previous_month_total AS DOUBLE) / CAST(previous_month_total AS DOUBLE)
       END AS percentage_change,
       CASE WHEN previous_month_total IS NULL OR previous_month_total = 0 THEN NULL
            ELSE CAST(monthly_total - previous_month_total AS DECIMAL(29,2)) END AS amount_change
FROM lagged
"""

PRODUCT_DIRECTION_GROUPS_SQL = f"""
SELECT product_id, direction_id, direction_name,
       {direction_group_sql('direction_name')} AS direction_group
FROM ({PRODUCT_DIRECTIONS_SQL})
"""

ORDER_REVENUE_SQL = f"""
WITH orders AS ({CURRENT_ORDERS_SQL}),
per_order AS (
  SELECT order_id, COUNT(*) AS line_count, COUNT(total_price) AS priced_lines,
         CAST(SUM(total_price) AS DECIMAL(28,2)) AS revenue
  FROM invoice_line GROUP BY order_id
)
SELECT o.id AS order_id, o.customer_id, strftime(o.create_date, '%Y-%m') AS month,
       COALESCE(p.line_count, 0) AS line_count, COALESCE(p.priced_lines, 0) AS priced_lines,
       p.revenue
FROM orders o LEFT JOIN per_order p ON p.order_id = o.id
"""

CUSTOMER_MONTH_REVENUE_SQL = f"""
SELECT o.customer_id, strftime(o.create_date, '%Y-%m') AS month,
       CAST(SUM(l.total_price) AS DECIMAL(28,2)) AS revenue
FROM invoice_line l JOIN ({CURRENT_ORDERS_SQL}) o ON o.id = l.order_id
WHERE l.total_price IS NOT NULL AND o.customer_id IS NOT NULL
GROUP BY o.customer_id, strftime(o.create_date, '%Y-%m')
"""

TOP_CUSTOMERS_BY_MONTH_SQL = f"""
WITH r AS ({CUSTOMER_MONTH_REVENUE_SQL}),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank
  FROM r
)
SELECT ranked.month, ranked.rank, ranked.customer_id, p.name AS customer_name, ranked.revenue
FROM ranked LEFT JOIN partner p ON p.id = ranked.customer_id
WHERE ranked.rank <= 10
"""

DIRECTION_GROUP_MONTHLY_TOTALS_SQL = f"""
WITH orders AS ({CURRENT_ORDERS_SQL}),
dirs AS ({PRODUCT_DIRECTIONS_SQL}),
lines AS (
  SELECT strftime(o.create_date, '%Y-%m') AS month,
         {direction_group_sql('dirs.direction_name')} AS direction_group,
         l.total_price
  FROM invoice_line l JOIN orders o ON o.id = l.order_id
  LEFT JOIN dirs ON dirs.product_id = l.product_tmp_id
  WHERE l.total_price IS NOT NULL AND o.create_date > TIMESTAMP '{TURNOVER_SINCE}'
)
SELECT month, direction_group, 0 AS level, COUNT(*) AS lines, CAST(SUM(total_price) AS DECIMAL(28,2)) AS revenue
FROM lines GROUP BY month, direction_group
UNION ALL
SELECT month, NULL, 1, COUNT(*), CAST(SUM(total_price) AS DECIMAL(28,2)) FROM lines GROUP BY month
UNION ALL
SELECT NULL, NULL, 2, COUNT(*), CAST(SUM(total_price) AS DECIMAL(28,2)) FROM lines
"""

LAPSED_CUSTOMERS_SQL = f"""
WITH active AS (SELECT * FROM ({CUSTOMER_MONTH_REVENUE_SQL}) WHERE revenue > 0)
SELECT a.customer_id, a.month AS active_month,
       strftime(CAST(a.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS lapsed_month,
       a.revenue AS last_revenue
FROM active a
WHERE a.month BETWEEN '2023-12' AND '2024-11'
  AND NOT EXISTS (
    SELECT 1 FROM active b
    WHERE b.customer_id = a.customer_id
      AND b.month = strftime(CAST(a.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m'))
"""

MANAGER_MONTHLY_TURNOVER_SQL = f"""
WITH orders AS ({CURRENT_ORDERS_SQL}),
lines AS (
  SELECT p.account_manager_id, strftime(o.create_date, '%Y-%m') AS month, o.customer_id, l.total_price
  FROM invoice_line l JOIN orders o ON o.id = l.order_id
  LEFT JOIN partner p ON p.id = o.customer_id
  WHERE l.total_price IS NOT NULL AND o.create_date > TIMESTAMP '{TURNOVER_SINCE}'
),
names AS (
  SELECT parent_id AS account_manager_id, list_sort(list_distinct(list(name))) AS manager_names
  FROM ref_code WHERE domain = 'employee' AND parent_id IS NOT NULL GROUP BY parent_id
)
SELECT g.account_manager_id, g.month, COALESCE(n.manager_names, []::VARCHAR[]) AS manager_names,
       g.customers, g.revenue
FROM (
  SELECT account_manager_id, month, COUNT(DISTINCT customer_id) AS customers,
         CAST(SUM(total_price) AS DECIMAL(28,2)) AS revenue
  FROM lines GROUP BY account_manager_id, month
) g LEFT JOIN names n ON n.account_manager_id = g.account_manager_id
"""

CUSTOMER_DIRECTION_MIX_SQL = f"""
WITH orders AS ({CURRENT_ORDERS_SQL}),
dirs AS ({PRODUCT_DIRECTIONS_SQL}),
g AS (
  SELECT o.customer_id, {direction_group_sql('dirs.direction_name')} AS direction_group,
         CAST(SUM(l.total_price) AS DECIMAL(28,2)) AS revenue, COUNT(*) AS lines
  FROM invoice_line l JOIN orders o ON o.id = l.order_id
  LEFT JOIN dirs ON dirs.product_id = l.product_tmp_id
  WHERE l.total_price IS NOT NULL AND o.customer_id IS NOT NULL
    AND o.create_date > TIMESTAMP '{TURNOVER_SINCE}'
  GROUP BY 1, 2
),
t AS (SELECT customer_id, CAST(SUM(revenue) AS DECIMAL(28,2)) AS customer_total FROM g GROUP BY 1)
SELECT g.customer_id, g.direction_group, g.lines, g.revenue, t.customer_total,
       CASE WHEN t.customer_total > 0 THEN CAST(g.revenue AS DOUBLE) / CAST(t.customer_total AS DOUBLE) END AS share
FROM g JOIN t ON t.customer_id = g.customer_id
"""
