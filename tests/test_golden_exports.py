"""End to end on hand-made export files: publish, land, parse, report.

The files, rows and expected values are made up for the test; they pin
ties broken as strings, gap filling, unmatched keys, a null date, the
inclusive end bound, month-first dates and bag semantics.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from spokewise import schemas
from spokewise.operators import paging, parse, reports
from spokewise.operators.joins import join_orders_products
from spokewise.operators.ranges import filter_date_range, order_date_bounds
from spokewise.sources import exports, publish
from spokewise.sources.landing import scan_landing_folder
from spokewise.streaming import landing

BIKES = """bike.id;model;category1;category2;frame;price
1;Arrow;Road;Race;Carbon;1000
2;Boulder;Mountain;Trail;Aluminum;250.5
10;Comet;Road;Tour;Aluminum;400
"""
SHOPS = """bikeshop.id;bikeshop.name;bikeshop.city;bikeshop.state;latitude;longitude
1;North Wheels;Northtown;AA;45,5;-73,25
2;South Spokes;Southville;BB;25,125;-80,75
"""
ORDERS = """index;order.id;order.line;order.date;customer.id;product.id;quantity
1;1;1;2020-12-30;2;1;2
2;1;2;2020-12-30;2;2;3
9;2;1;1/2/2021;10;10;3
10;2;2;1/2/2021;10;1;1
11;2;3;1/2/2021;10;99;1
12;3;1;2022-03-01;1;99;4
13;4;1;;1;2;5
"""
START, END = "2020-12-01", "2021-01-02"


def _write_exports(folder):
    for name, text in [("bikes", BIKES), ("bikeshops", SHOPS), ("orders", ORDERS)]:
        with open(os.path.join(folder, f"{name}.csv"), "wb") as out:
            out.write(b"\xef\xbb\xbf" + text.replace("\n", "\r\n").encode("utf-8"))


def _export_to_reports(spark, times):
    work = tempfile.mkdtemp(prefix="golden-")
    drop = os.path.join(work, "drop")
    os.makedirs(drop)
    _write_exports(drop)
    messages = exports.export_messages(exports.read_export_folder(spark, drop))
    log = os.path.join(work, "log")
    for _ in range(times):
        publish.publish_to_log(messages, log)
    root = os.path.join(work, "landing")
    landing.land_available(spark, publish.log_feed(log), root)
    lines = parse.parse_orders(scan_landing_folder(spark, root, schemas.ORDERS_TOPIC))
    products = parse.parse_products(scan_landing_folder(spark, root, schemas.PRODUCTS_TOPIC))
    shops = parse.parse_shops(scan_landing_folder(spark, root, schemas.SHOPS_TOPIC))
    return lines, products, shops


@pytest.fixture(scope="module")
def golden(spark):
    return _export_to_reports(spark, 1)


def test_range_and_join(golden):
    lines, products, _ = golden
    assert sorted(int(r.row_index) for r in filter_date_range(lines, START, END).collect()) == [1, 2, 9, 10, 11]
    joined = join_orders_products(lines, products).collect()
    assert len(joined) == 7 and sum(r.price is None for r in joined) == 2


def test_yearly_reports(golden):
    lines, products, _ = golden
    assert [tuple(r) for r in reports.quantity_by_year(lines).collect()] == [(2020, 5), (2021, 5), (2022, 4)]
    assert [tuple(r) for r in reports.price_by_year(lines, products).collect()] == [
        (2020, Decimal("1250.50")), (2021, Decimal("1400.00")), (2022, Decimal("0.00"))]
    assert [tuple(r) for r in reports.revenue_by_year(lines, products).collect()] == [
        (2020, Decimal("2751.50")), (2021, Decimal("2200.00")), (2022, Decimal("0.00"))]
    bounds = order_date_bounds(lines).collect()[0]
    assert (bounds.start_ts, bounds.end_ts) == (dt.datetime(2020, 12, 30), dt.datetime(2022, 3, 1))


def test_daily_quantity_fills_gaps(golden):
    lines, _, _ = golden
    got = [tuple(r) for r in reports.daily_quantity(lines, START, END).collect()]
    assert got == [(dt.date(2020, 12, 30), 5), (dt.date(2020, 12, 31), 0), (dt.date(2021, 1, 1), 0), (dt.date(2021, 1, 2), 5)]
    assert reports.daily_quantity(lines, END, START).collect() == []


def test_top_k_reports(golden):
    lines, products, shops = golden
    assert [(r.customer_id, r.quantity) for r in reports.top_customers(lines, START, END).collect()] == [("10", 5), ("2", 5)]
    assert [(r.model, r.quantity) for r in reports.top_products(lines, products, START, END).collect()] == [
        ("Arrow", 3), ("Comet", 3), ("Boulder", 3), (None, 1)]
    assert [(r.shop_name, r.quantity) for r in reports.top_shops(lines, shops, START, END).collect()] == [
        ("North Wheels", 5), ("South Spokes", 4), (None, 1)]
    by_customer = reports.top_shops(lines, shops, START, END, shop_key="customer_id").collect()
    assert [(r.shop_name, r.quantity) for r in by_customer] == [(None, 5), ("South Spokes", 5)]


def test_page_and_heat_map(golden):
    lines, _, shops = golden
    page = paging.order_page(lines, page=1, size=2).collect()
    assert [(r.position, r.row_index) for r in page] == [(3, "9"), (4, "10")]
    points = sorted(
        ((r.latitude, r.longitude, r.weight) for r in reports.shop_density_points(lines, shops, START, END).collect()),
        key=repr,
    )
    assert points == sorted([(45.5, -73.25, 1), (25.125, -80.75, 1), (None, None, 1)], key=repr)


def test_publishing_twice_doubles_facts_and_dimensions(spark):
    lines, products, _ = _export_to_reports(spark, 2)
    assert [tuple(r) for r in reports.quantity_by_year(lines).collect()] == [(2020, 10), (2021, 10), (2022, 8)]
    assert [tuple(r) for r in reports.revenue_by_year(lines, products).collect()] == [
        (2020, Decimal("11006.00")), (2021, Decimal("8800.00")), (2022, Decimal("0.00"))]
    assert [tuple(r) for r in reports.price_by_year(lines, products).collect()] == [
        (2020, Decimal("5002.00")), (2021, Decimal("5600.00")), (2022, Decimal("0.00"))]
