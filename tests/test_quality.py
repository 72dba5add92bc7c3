"""Quality checks, the dashboard's one-pass totals and customer months on small rows built here, including odd ones."""

import datetime as dt

from spokewise import schemas
from spokewise.operators import quality


def test_unmatched_shop_keys_keep_unknown_and_null_keys(spark):
    lines = spark.createDataFrame(
        [
            ("1", 1, "1", None, "c1", "p1", 2),
            ("2", 1, "2", None, "c1", "p2", 3),
            ("3", 2, "99", None, "c2", "p1", 4),
            ("4", 2, "99", None, "c2", "p1", 5),
            ("5", 3, None, None, "c3", "p3", 7),
            ("6", 3, "", None, "c3", "p3", 1),
        ],
        schemas.ORDER_LINES,
    )
    # Shop "2" is listed twice; that must not double anything.
    shops = spark.createDataFrame(
        [
            ("1", "Shop one", "A", "AA", 1.0, 2.0),
            ("2", "Shop two", "B", "BB", 3.0, 4.0),
            ("2", "Shop two again", "B", "BB", 3.0, 4.0),
        ],
        schemas.SHOPS,
    )
    rows = {r.shop_id: (r.lines, r.quantity) for r in quality.unmatched_shop_keys(lines, shops).collect()}
    assert rows == {"99": (2, 9), None: (1, 7), "": (1, 1)}


def test_unmatched_shop_keys_by_customer(spark):
    lines = spark.createDataFrame(
        [("1", 1, "5", None, "1", "p1", 2), ("2", 1, "6", None, "7", "p1", 3)],
        schemas.ORDER_LINES,
    )
    shops = spark.createDataFrame([("1", "Shop one", "A", "AA", 1.0, 2.0)], schemas.SHOPS)
    rows = quality.unmatched_shop_keys(lines, shops, shop_key="customer_id").collect()
    assert [(r.shop_id, r.lines, r.quantity) for r in rows] == [("7", 1, 3)]


def test_dashboard_totals_keep_null_keys_in_their_own_set(spark):
    import datetime as dt

    from spokewise.operators import reports

    ts = dt.datetime
    lines = spark.createDataFrame(
        [
            ("1", 1, "7", ts(2021, 3, 1, 9), None, "p1", 2),
            ("2", 1, None, ts(2021, 3, 1, 10), "c1", None, 3),
            ("3", 2, "7", ts(2020, 5, 5), "c2", "p2", 4),  # before the range
            ("4", 3, "8", None, "c3", "p3", 9),  # no order time: in no set
        ],
        schemas.ORDER_LINES,
    )
    totals = reports.dashboard_totals(lines, "2021-01-01", "2021-12-31")

    def rows(name):
        return sorted(map(tuple, reports.dashboard_total(totals, name).collect()), key=repr)

    assert rows("customer") == sorted([(None, 2), ("c1", 3)], key=repr)
    assert rows("product") == sorted([("p1", 2), (None, 3)], key=repr)
    assert rows("shop") == sorted([("7", 2), (None, 3)], key=repr)
    assert rows("day") == [(dt.date(2021, 3, 1), 5)]
    assert rows("year_product") == sorted(
        [(2021, "p1", 1, 2), (2021, None, 1, 3), (2020, "p2", 1, 4)], key=repr
    )


def test_new_and_returning_customers_per_month(spark):
    import datetime as dt

    from spokewise.operators import reports

    ts = dt.datetime
    lines = spark.createDataFrame(
        [
            ("1", 1, "1", ts(2021, 1, 5), "a", "p1", 2),
            ("2", 1, "2", ts(2021, 1, 20), "a", "p2", 3),  # same customer, same month
            ("3", 2, "1", ts(2021, 1, 31, 23, 59), "b", "p1", 1),
            ("4", 3, "1", ts(2021, 3, 1), "a", "p1", 4),  # back after a gap
            ("5", 4, "1", ts(2021, 3, 2), "c", "p1", 5),
            ("6", 5, "1", None, "d", "p1", 7),  # no order time: counted nowhere
        ],
        schemas.ORDER_LINES,
    )
    rows = [tuple(r) for r in reports.monthly_new_customer_units(lines).collect()]
    assert rows == [
        (dt.date(2021, 1, 1), 2, 6, 0, 0),
        (dt.date(2021, 3, 1), 1, 5, 1, 4),
    ]


def test_repeated_lines_are_counted_after_they_are_dealt_out(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [("1", 1, "1", ts, "a", "b", 1)] * 3 + [("2", 1, "1", None, "a", "b", 1)] * 2 + [("2", 1, "1", ts, "a", "b", 1)]
    found = quality.duplicate_order_lines(spark.createDataFrame(rows, schemas.ORDER_LINES))
    assert {tuple(r) for r in found.collect()} == {(*rows[0], 3), (*rows[3], 2)}
    # Counting before the exchange would hold every row of a large file in memory.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange") :]
