"""Estimated customers of date ranges against exact counts."""

import pytest

from spokewise.plans import customer_days
from spokewise.sources import tables
from tests.conftest import data_dir
from tests.oracle import duck_rows

EXACT = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', order_ts) AS DATE) AS month, customer_id FROM order_lines WHERE order_ts IS NOT NULL),
r AS (SELECT DISTINCT a.month AS from_month, b.month AS to_month FROM (SELECT DISTINCT month FROM m) a JOIN (SELECT DISTINCT month FROM m) b ON a.month <= b.month)
SELECT from_month, to_month, count(DISTINCT customer_id) FROM r JOIN m ON m.month BETWEEN from_month AND to_month GROUP BY 1, 2
"""


def near(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_month_ranges(spark, folder):
    got = {(r["from_month"], r["to_month"]): r["customers"] for r in customer_days.customers_in_any_range_job(spark, data_dir(folder)).collect()}
    exact = {row[:2]: row[2] for row in duck_rows(EXACT, data_dir(folder))[1]}
    assert got.keys() == exact.keys()
    assert all(near(got[k], exact[k]) for k in exact)


def test_days_added_in_parts(spark, tmp_path):
    """Lines of the same days arrive in two parts; an empty range has no customers."""
    lines = tables.order_lines(spark, data_dir("sf0.01"))
    customer_days.add_days(lines.where("order_id % 2 = 0"), str(tmp_path / "days"))
    days = customer_days.add_days(lines.where("order_id % 2 = 1"), str(tmp_path / "days"))
    exact = lines.where("to_date(order_ts) between '2020-02-10' and '2021-07-03'").select("customer_id").distinct().count()
    assert near(customer_days.customers_between(days, "2020-02-10", "2021-07-03"), exact)
    assert customer_days.customers_between(days, "1999-01-01", "1999-12-31") == 0
