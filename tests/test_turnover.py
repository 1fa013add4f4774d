import pytest

from haulage.plans import turnover as tv
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("query, sql", [
    (tv.monthly_turnover_query, tv.MONTHLY_TURNOVER_SQL),
    (tv.product_direction_groups_query, tv.PRODUCT_DIRECTION_GROUPS_SQL),
    (tv.order_revenue_query, tv.ORDER_REVENUE_SQL),
    (tv.top_customers_by_month_query, tv.TOP_CUSTOMERS_BY_MONTH_SQL),
    (tv.direction_group_monthly_totals_query, tv.DIRECTION_GROUP_MONTHLY_TOTALS_SQL),
    (tv.lapsed_customers_query, tv.LAPSED_CUSTOMERS_SQL),
    (tv.manager_monthly_turnover_query, tv.MANAGER_MONTHLY_TURNOVER_SQL),
])
def test_matches_reference_sql(spark, sf001, duck_sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck_sf001, sql)


def test_pivot_matches_long_totals(spark, sf001):
    from pyspark.sql import functions as F
    monthly = tv.monthly_turnover_query(spark, sf001)
    months = tv.month_range("2024-01", "2024-12")
    wide = tv.turnover_pivot(monthly, months=months, formatted=False)
    long_total = monthly.dropna(subset=tv.PIVOT_KEYS).agg(F.sum("monthly_total")).first()[0]
    wide_total = wide.select(sum(F.col(f"`monthly_total_{m}`") for m in months).alias("t")) \
        .agg(F.sum("t")).first()[0]
    assert float(wide_total) == pytest.approx(float(long_total))
    assert wide.count() == monthly.dropna(subset=tv.PIVOT_KEYS).select(*tv.PIVOT_KEYS).distinct().count()


def test_pivot_formats_and_fills(spark):
    from decimal import Decimal
    rows = [("D", "M", "C", "T1", "2024-01", Decimal("1000.00"), None, 0.0, None),
            ("D", "M", "C", "T1", "2024-03", Decimal("1500.00"), Decimal("1000.00"), 0.5, Decimal("500.00")),
            ("D", None, "C", "T1", "2024-01", Decimal("7.00"), None, 0.0, None)]
    schema = ("sales_depart string, manager string, customer_name string, direction_group string, month string, "
              "monthly_total decimal(28,2), previous_month_total decimal(28,2), percentage_change double, "
              "amount_change decimal(29,2)")
    wide = tv.turnover_pivot(spark.createDataFrame(rows, schema), months=["2024-01", "2024-02", "2024-03"])
    out = wide.collect()
    assert len(out) == 1
    assert list(out[0])[4:] == ["€1,000.00", "€0.00", "0.00%", "€1,500.00", "50.00%"]
    assert wide.columns[4:] == ["monthly_total_2024-01", "monthly_total_2024-02", "percentage_change_2024-02",
                                "monthly_total_2024-03", "percentage_change_2024-03"]


def test_widths_of_empty_report(spark):
    from haulage.operators.reshape import column_widths
    empty = spark.createDataFrame([], "ab string, `monthly_total_2024-01` string")
    got = {r.column_name: r.width for r in column_widths(empty).collect()}
    assert got == {"ab": 4, "monthly_total_2024-01": 23}


def test_widths_count_code_points(spark):
    from haulage.operators.reshape import column_widths
    df = spark.createDataFrame([("€1,000.00",), ("  a b  ",)], "v string")
    assert column_widths(df).first().width == 11


def test_report_has_27_columns(spark, sf0001):
    assert tv.report_column_widths_query(spark, sf0001).count() == 27


def test_change_measures(spark):
    from decimal import Decimal
    from haulage.functions.expressions import amount_change, percentage_change
    cases = [(None, 100, 1.0, None), (None, 0, 0.0, None), (None, -50, None, None), (0, 100, 1.0, None),
             (0, -50, None, None), (100, 150, 0.5, 50), (100, 0, -1.0, -100), (100, -50, -1.5, -150),
             (-100, 50, -1.5, 150)]
    df = spark.createDataFrame([(None if p is None else Decimal(p), Decimal(c)) for p, c, _, _ in cases],
                               "prev decimal(28,2), cur decimal(28,2)")
    got = df.select(percentage_change("cur", "prev").alias("p"), amount_change("cur", "prev").alias("a")).collect()
    for (p, c, wp, wa), r in zip(cases, got):
        assert r.p == wp, (p, c)
        assert (None if r.a is None else int(r.a)) == wa, (p, c)


def _monthly_frame(spark, sf001):
    from haulage.sources.tables import Tables
    t = Tables(spark, sf001)
    pdf = tv.customer_month_revenue(t.sales_order, t.invoice_line).toPandas()
    pdf["revenue"] = pdf["revenue"].astype(float)
    return t, pdf.pivot_table(index="customer_id", columns="month", values="revenue", fill_value=0.0)


def test_forecast_matches_brute_force(spark, sf001):
    t, piv = _monthly_frame(spark, sf001)
    months = list(piv.columns)
    as_of = months[-2]
    rows = tv.customer_month_revenue(t.sales_order, t.invoice_line).collect()
    first = {}
    for r in rows:
        if r.month <= as_of:
            first[r.customer_id] = min(first.get(r.customer_id, r.month), r.month)
    got = {r.customer_id: r for r in tv.customer_turnover_forecast(
        t.sales_order, t.invoice_line, as_of_month=as_of).collect()}
    assert set(got) == set(first)
    history = months[:-1]
    for cid, start in first.items():
        series = [piv.loc[cid, m] for m in history if m >= start]
        window = series[-12:]
        assert got[cid].forecast_month == months[-1]
        assert got[cid].history_months == len(window)
        assert got[cid].forecast_revenue == pytest.approx(sum(window) / len(window), abs=1e-6)


def test_forecast_beats_last_month_on_held_out_month(spark, sf001):
    t, piv = _monthly_frame(spark, sf001)
    months = list(piv.columns)
    errors_model, errors_naive = [], []
    for hold in months[-3:]:
        prev = months[months.index(hold) - 1]
        fc = {r.customer_id: r for r in tv.customer_turnover_forecast(
            t.sales_order, t.invoice_line, as_of_month=prev).collect()}
        for cid, r in fc.items():
            actual = piv.loc[cid, hold] if cid in piv.index else 0.0
            errors_model.append(abs(r.forecast_revenue - actual))
            errors_naive.append(abs(r.last_revenue - actual))
    assert sum(errors_model) < sum(errors_naive)


def test_customer_direction_mix_matches_reference_sql(spark, sf001, duck_sf001):
    assert_same_rows(tv.customer_direction_mix_query(spark, sf001), duck_sf001, tv.CUSTOMER_DIRECTION_MIX_SQL)


def test_report_covers_all_months_or_twelve_up_to_any(spark):
    from pyspark.sql import functions as F

    orders = spark.createDataFrame([("2025-03-09",), (None,)], "d string").select(F.col("d").cast("timestamp_ntz").alias("create_date"))
    months = tv.report_window(orders)
    assert (months[0], months[-1], len(months)) == ("2024-01", "2025-03", 15)
    assert tv.report_window(orders, "2024-12") == tv.report_window(orders.limit(0), "2024-12") == tv.month_range("2024-01", "2024-12")
    assert len(tv.report_window(orders.limit(0))) == 12


def test_change_measures_against_python(spark):
    import random
    from decimal import Decimal
    from haulage.functions.expressions import amount_change, percentage_change

    def reference(prev, cur):
        zero_prev = prev is None or prev == 0
        zero_cur = cur is None or cur == 0
        if zero_prev and zero_cur:
            pct = 0.0
        elif zero_prev and cur > 0:
            pct = 1.0
        elif prev is not None and prev > 0 and zero_cur:
            pct = -1.0
        elif zero_prev:
            pct = None
        else:
            pct = float(cur - prev) / float(prev)
        amount = None if zero_prev else cur - prev
        return pct, amount

    rnd = random.Random(11)
    values = [None, Decimal("0.00"), Decimal("0.01"), Decimal("-0.01")]
    values += [Decimal(rnd.randint(-10**7, 10**7)) / 100 for _ in range(60)]
    pairs = [(p, c) for p in values for c in values if c is not None][:2000]
    df = spark.createDataFrame(pairs, "prev decimal(28,2), cur decimal(28,2)")
    got = df.select("prev", "cur", percentage_change("cur", "prev").alias("p"),
                    amount_change("cur", "prev").alias("a")).collect()
    for r in got:
        pct, amount = reference(r.prev, r.cur)
        assert (r.p is None) == (pct is None) and (pct is None or abs(r.p - pct) <= 1e-12 * max(1, abs(pct)))
        assert r.a == amount


def test_number_formats_match_python_formatting(spark):
    import random
    from haulage.functions.expressions import format_currency, format_percent
    rnd = random.Random(3)
    values = [rnd.uniform(-1e6, 1e6) for _ in range(1500)] + [round(rnd.uniform(-1e4, 1e4), 2) for _ in range(1500)]
    values += [rnd.uniform(-5, 5) for _ in range(1500)] + [0.125, 2.675, -0.005, 0.0045, 1.005, 0.0, -0.0]
    rows = spark.createDataFrame([(v,) for v in values], "x double") \
        .select("x", format_currency("x").alias("c"), format_percent("x").alias("p")).collect()
    for r in rows:
        if r.x == 0:
            continue
        assert r.c == f"€{r.x:,.2f}", r.x
        assert r.p == f"{r.x:.2%}", r.x
