"""Properties that hold for any date range and any input partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokewise.operators import reports
from spokewise.operators.calendar import with_running_total, with_trailing_sum
from spokewise.operators.ranges import filter_date_range
from spokewise.sources import tables
from tests.conftest import data_dir

DAYS = st.dates(min_value=dt.date(2018, 12, 1), max_value=dt.date(2024, 2, 1))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(start=DAYS, span=st.integers(min_value=-5, max_value=900))
def test_daily_totals_add_up_to_the_filtered_total(spark, start, span):
    lines = tables.order_lines(spark, data_dir("odd"))
    end = start + dt.timedelta(days=span)
    daily = reports.daily_quantity(lines, start, end).collect()
    total = filter_date_range(lines, start, end).agg(F.sum("quantity")).collect()[0][0]
    if total is None and not daily:
        return
    assert sum(r.quantity for r in daily) == (total or 0)
    days = [r.order_date for r in daily]
    assert days == [days[0] + dt.timedelta(days=i) for i in range(len(days))]
    running = with_running_total(reports.daily_quantity(lines, start, end)).collect()
    assert running[-1].cumulative == total
    rolling = with_trailing_sum(reports.daily_quantity(lines, start, end)).collect()
    quantities = [r.quantity for r in daily]
    assert [r.rolling_7 for r in rolling] == [sum(quantities[max(0, i - 6): i + 1]) for i in range(len(quantities))]


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repartitioning_changes_no_result(spark):
    path = data_dir("odd")
    lines, catalog, shops = (tables.order_lines(spark, path), tables.bike_catalog(spark, path), tables.bike_shops(spark, path))
    shuffled = lines.repartition(13, "customer_id")
    start, end = "2021-01-01 00:00:00", "2022-06-30 00:00:00"
    for make in [
        lambda ol: reports.price_by_year(ol, catalog),
        lambda ol: reports.top_products(ol, catalog, start, end),
        lambda ol: reports.top_shops(ol, shops, start, end),
        lambda ol: reports.monthly_top_products(ol, catalog),
        lambda ol: reports.customer_order_summary(ol),
    ]:
        assert _bag(make(lines)) == _bag(make(shuffled))
