"""Approximate answers within their error bounds, the forecast against a
brute-force fit, and the dashboard refresh against direct computation."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.operators import forecast, sketches
from spokewise.operators import reports
from spokewise.plans import analytics, dashboard
from spokewise.sources import tables
from tests.conftest import data_dir
from tests.oracle import duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r.order_year: r.customers for r in analytics.approx_distinct_customers_by_year_job(spark, path).collect()}
    _, exact = duck_rows(
        "SELECT year(order_ts), count(DISTINCT customer_id) FROM order_lines WHERE order_ts IS NOT NULL GROUP BY 1", path
    )
    assert set(got) == {y for y, _ in exact}
    for year, n in exact:
        assert abs(got[year] - n) <= 0.05 * n
    got = {r.order_date: r.products for r in analytics.approx_daily_distinct_products_job(spark, path).collect()}
    _, exact = duck_rows(
        "SELECT CAST(order_ts AS DATE), count(DISTINCT product_id) FROM order_lines "
        "WHERE order_ts BETWEEN TIMESTAMP '2021-01-01' AND TIMESTAMP '2022-06-30' GROUP BY 1", path
    )
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= max(0.05 * n, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    lines = tables.order_lines(spark, path).where(F.col("order_ts").isNotNull())
    values = {}
    for r in lines.select(F.year("order_ts").alias("y"), "quantity").collect():
        values.setdefault(r.y, []).append(r.quantity)
    for r in analytics.approx_order_quantity_quantiles_job(spark, path).collect():
        data = np.sort(np.array(values[r.order_year]))
        n = len(data)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in data
            lo, hi = np.searchsorted(data, v, "left"), np.searchsorted(data, v, "right")
            # Some rank held by value v lies within 0.01 n of q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_misra_gries_bounds_on_skewed_rows(spark):
    # Rows made up for the test: one customer holds a third of all units,
    # a long tail of small customers, zero and negative quantities ignored.
    rows = [("hot", 5)] * 3000
    rows += [(f"c{i}", 1 + i % 4) for i in range(12000)]
    rows += [("", 40)] * 20 + [("neg", -100)] * 50 + [("zero", 0)] * 10
    df = spark.createDataFrame(rows, "customer_id string, quantity bigint").repartition(6)
    got = {r.customer_id: r.est_quantity for r in sketches.heavy_customers(df, k=50).collect()}
    truth = {}
    for c, q in rows:
        if q > 0:
            truth[c] = truth.get(c, 0) + q
    total = sum(truth.values())
    for c, q in truth.items():
        if q >= 0.01 * total:
            assert c in got
    for c, est in got.items():
        assert truth[c] >= 0.01 * total - total / 51
        assert truth[c] - total / 51 <= est <= truth[c]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, key",
    [(analytics.approx_heavy_customers_job, "customer_id"), (analytics.approx_heavy_products_job, "product_id")],
)
def test_heavy_hitters_on_tables(spark, folder, job, key):
    path = data_dir(folder)
    got = {r[key]: r.est_quantity for r in job(spark, path).collect()}
    _, exact = duck_rows(
        f"SELECT {key}, sum(quantity) FROM order_lines WHERE quantity > 0 GROUP BY 1", path
    )
    total = sum(int(q) for _, q in exact)
    truth = {c: int(q) for c, q in exact}
    assert {c for c, q in truth.items() if q >= 0.01 * total} <= set(got)
    for c, est in got.items():
        assert truth[c] >= 0.005 * total
        assert abs(truth[c] - est) <= 0.001 * total


def test_forecast_matches_brute_force_fit(spark):
    path = data_dir("sf0.01")
    daily = reports.daily_quantity(tables.order_lines(spark, path))
    series = [(r.order_date, r.quantity) for r in daily.collect()]
    last = series[-1][0]
    recent = [(d, q) for d, q in series if d > last - dt.timedelta(days=365)]
    t = np.array([(d - last).days for d, _ in recent], dtype=float)
    y = np.array([q for _, q in recent], dtype=float)
    slope, intercept = np.polyfit(t, y, 1)
    resid = y - (intercept + slope * t)
    weekday = np.array([(d.isoweekday() % 7) + 1 for d, _ in recent])
    effects = {w: resid[weekday == w].mean() for w in set(weekday)}
    got = forecast.forecast_daily(daily, horizon=14).collect()
    assert [r.forecast_date for r in got] == [last + dt.timedelta(days=h) for h in range(1, 15)]
    for h, r in enumerate(got, start=1):
        expected = max(0.0, intercept + slope * h + effects[(r.forecast_date.isoweekday() % 7) + 1])
        assert r.quantity == pytest.approx(expected, rel=1e-9, abs=1e-6)


def test_forecast_beats_flat_mean_on_held_out_weeks(spark):
    # Made-up series with a trend and a weekly pattern, plus noise.
    rng = np.random.default_rng(7)
    start = dt.date(2022, 1, 1)
    rows = []
    for i in range(400):
        d = start + dt.timedelta(days=i)
        q = 50 + 0.1 * i + (20 if d.weekday() >= 5 else 0) + rng.normal(0, 3)
        rows.append((d, int(round(q))))
    df = spark.createDataFrame(rows, "order_date date, quantity bigint")
    train = df.where(F.col("order_date") < start + dt.timedelta(days=372))
    fc = {r.forecast_date: r.quantity for r in forecast.forecast_daily(train, horizon=28).collect()}
    held = [(d, q) for d, q in rows if d >= start + dt.timedelta(days=372)]
    train_mean = np.mean([q for d, q in rows if d < start + dt.timedelta(days=372)][-28:])
    err_model = np.mean([abs(fc[d] - q) for d, q in held])
    err_flat = np.mean([abs(train_mean - q) for d, q in held])
    assert err_model < 0.5 * err_flat


def test_dashboard_refresh_outputs(spark, tmp_path):
    path = data_dir("sf0.001")
    summary = {r.output: r.rows for r in dashboard.dashboard_refresh_job(spark, path).collect()}
    assert set(summary) == {
        "orders_table", "heat_map", "quantity_by_year", "price_by_year",
        "quantity_per_day", "top_customers", "top_products", "top_shops",
    }
    msgs = tables.topic_messages(spark, path)
    from spokewise.operators import parse

    orders = parse.parse_orders(parse.route_by_topic(msgs, "orders"), on_error="drop")
    assert summary["orders_table"] == orders.count()
    assert summary["quantity_by_year"] == reports.quantity_by_year(orders).count()
    assert summary["quantity_per_day"] == reports.daily_quantity(orders).count()
    assert summary["top_products"] == 10


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dashboard_outputs_equal_direct_reports(spark, tmp_path, folder):
    from spokewise.operators import parse
    from spokewise.sources.feed import Feed
    from spokewise.streaming import landing

    path = data_dir(folder)
    landing_root, out_root = str(tmp_path / "landing"), str(tmp_path / "outputs")
    landing.land_available(spark, Feed(path=tables.stream_path(path, tables.TOPIC_MESSAGES)), landing_root)
    dashboard.refresh_dashboard(spark, landing_root, out_root).collect()

    msgs = tables.topic_messages(spark, path)
    direct = dashboard.dashboard_outputs(
        parse.parse_orders(parse.route_by_topic(msgs, "orders"), on_error="drop"),
        parse.parse_products(parse.route_by_topic(msgs, "bikes"), on_error="drop"),
        parse.parse_shops(parse.route_by_topic(msgs, "bikeshops"), on_error="drop"),
    )
    for name, expected in direct.items():
        stored = spark.read.parquet(f"{out_root}/{name}").select(*expected.columns)
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, expected.collect())), name


def test_run_together_finishes_every_task_then_raises():
    import threading

    finished = []
    gate = threading.Event()

    def slow():
        gate.wait(5)
        finished.append("slow")
        return 1

    def bad():
        gate.set()
        raise ValueError("bad output")

    with pytest.raises(ValueError, match="bad output"):
        dashboard.run_together({"slow": slow, "bad": bad})
    assert finished == ["slow"]
    assert dashboard.run_together({"a": lambda: 1, "b": lambda: 2}) == {"a": 1, "b": 2}


@pytest.mark.parametrize(
    "start,end", [(None, None), ("2020-03-15", "2021-07-01 12:00:00"), (None, "2019-02-01"), ("2030-01-01", None)]
)
def test_one_pass_totals_give_the_direct_charts(spark, start, end):
    path = data_dir("odd")
    lines = tables.order_lines(spark, path)
    products, shops = tables.bike_catalog(spark, path), tables.bike_shops(spark, path)
    totals = reports.dashboard_totals(lines, start, end).cache()
    from_totals = dashboard.dashboard_outputs_from_totals(lines, totals, products, shops)
    direct = dashboard.dashboard_outputs(lines, products, shops, start, end)
    for name, expected in direct.items():
        got = from_totals[name].select(*expected.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect())), name
    totals.unpersist()
