"""Scheduled sales reports over the typed tables.

Ranged reports default to the standard reporting window, 2021-01-01
00:00:00 to 2022-06-30 00:00:00, both inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import paging, reports
from spokewise.operators.calendar import with_running_total, with_trailing_sum
from spokewise.operators.joins import join_orders_products
from spokewise.operators.ranges import filter_date_range, order_date_bounds
from spokewise.sources import tables

REPORT_START = "2021-01-01 00:00:00"
REPORT_END = "2022-06-30 00:00:00"


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.order_lines(spark, data_dir)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.bike_catalog(spark, data_dir)


def _shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.bike_shops(spark, data_dir)


# ---------------------------------------------------------------- yearly


def quantity_by_year_report(spark, data_dir):
    """Units sold per calendar year over all order lines."""
    return reports.quantity_by_year(_orders(spark, data_dir))


QUANTITY_BY_YEAR_SQL = """
SELECT CAST(year(order_ts) AS INTEGER) AS order_year, CAST(sum(quantity) AS BIGINT) AS quantity
FROM order_lines WHERE order_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def price_by_year_report(spark, data_dir):
    """Sum of catalog unit prices per year over order lines left-joined to products, ignoring quantity."""
    return reports.price_by_year(_orders(spark, data_dir), _catalog(spark, data_dir))


PRICE_BY_YEAR_SQL = """
SELECT CAST(year(o.order_ts) AS INTEGER) AS order_year,
       CAST(coalesce(sum(c.price), 0) AS DECIMAL(28,2)) AS price
FROM order_lines o LEFT JOIN bike_catalog c ON o.product_id = c.product_id
WHERE o.order_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def revenue_by_year_report(spark, data_dir):
    """Catalog price times quantity per year over order lines left-joined to products."""
    return reports.revenue_by_year(_orders(spark, data_dir), _catalog(spark, data_dir))


REVENUE_BY_YEAR_SQL = """
SELECT CAST(year(o.order_ts) AS INTEGER) AS order_year,
       CAST(coalesce(sum(c.price * o.quantity), 0) AS DECIMAL(38,2)) AS revenue
FROM order_lines o LEFT JOIN bike_catalog c ON o.product_id = c.product_id
WHERE o.order_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def quantity_by_year_category_report(spark, data_dir):
    """Units per year and top product category; unknown products form a null category."""
    return reports.quantity_by_year_category(_orders(spark, data_dir), _catalog(spark, data_dir))


QUANTITY_BY_YEAR_CATEGORY_SQL = """
SELECT CAST(year(o.order_ts) AS INTEGER) AS order_year, c.category1,
       CAST(sum(o.quantity) AS BIGINT) AS quantity
FROM order_lines o LEFT JOIN bike_catalog c ON o.product_id = c.product_id
WHERE o.order_ts IS NOT NULL GROUP BY 1, 2
"""


def revenue_by_year_category_report(spark, data_dir):
    """Revenue per year and top product category."""
    return reports.revenue_by_year_category(_orders(spark, data_dir), _catalog(spark, data_dir))


REVENUE_BY_YEAR_CATEGORY_SQL = """
SELECT CAST(year(o.order_ts) AS INTEGER) AS order_year, c.category1,
       CAST(coalesce(sum(c.price * o.quantity), 0) AS DECIMAL(38,2)) AS revenue
FROM order_lines o LEFT JOIN bike_catalog c ON o.product_id = c.product_id
WHERE o.order_ts IS NOT NULL GROUP BY 1, 2
"""


def year_over_year_quantity_report(spark, data_dir):
    """Units per year beside the previous year's units and the change."""
    return reports.year_over_year_quantity(_orders(spark, data_dir))


YEAR_OVER_YEAR_QUANTITY_SQL = """
WITH y AS (
  SELECT CAST(year(order_ts) AS INTEGER) AS order_year, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM order_lines WHERE order_ts IS NOT NULL GROUP BY 1)
SELECT a.order_year, a.quantity, b.quantity AS previous_quantity, a.quantity - b.quantity AS change
FROM y a LEFT JOIN y b ON b.order_year = a.order_year - 1 ORDER BY 1
"""


def top_products_per_year_report(spark, data_dir):
    """The five best-selling product ids of each calendar year."""
    return reports.top_products_per_year(_orders(spark, data_dir))


TOP_PRODUCTS_PER_YEAR_SQL = """
WITH t AS (
  SELECT CAST(year(order_ts) AS INTEGER) AS order_year, product_id, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM order_lines WHERE order_ts IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY order_year ORDER BY quantity DESC, product_id ASC) AS INTEGER) AS rank FROM t)
SELECT order_year, rank, product_id, quantity FROM r WHERE rank <= 5
"""


def top_customers_per_year_report(spark, data_dir):
    """The three customers with the most units in each calendar year."""
    return reports.top_customers_per_year(_orders(spark, data_dir))


TOP_CUSTOMERS_PER_YEAR_SQL = """
WITH t AS (
  SELECT CAST(year(order_ts) AS INTEGER) AS order_year, customer_id, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM order_lines WHERE order_ts IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY order_year ORDER BY quantity DESC, customer_id ASC) AS INTEGER) AS rank FROM t)
SELECT order_year, rank, customer_id, quantity FROM r WHERE rank <= 3
"""


# ------------------------------------------------------------ whole data


def order_date_bounds_report(spark, data_dir):
    """First and last order time, the dashboard's default date range."""
    return order_date_bounds(_orders(spark, data_dir))


ORDER_DATE_BOUNDS_SQL = """
SELECT min(order_ts) AS start_ts, max(order_ts) AS end_ts FROM order_lines
"""


def join_orders_products_report(spark, data_dir):
    """Every order line with its product attributes, unknown products kept."""
    return join_orders_products(_orders(spark, data_dir), _catalog(spark, data_dir))


JOIN_ORDERS_PRODUCTS_SQL = """
SELECT o.row_index, o.order_id, o.order_line, o.order_ts, o.customer_id, o.product_id, o.quantity,
       c.model, c.category1, c.category2, c.frame, c.price
FROM order_lines o LEFT JOIN bike_catalog c ON o.product_id = c.product_id
"""


def customer_order_summary_report(spark, data_dir):
    """Per customer: distinct orders, lines, units, first and last order time."""
    return reports.customer_order_summary(_orders(spark, data_dir))


CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, min(order_ts) AS first_ts, max(order_ts) AS last_ts
FROM order_lines GROUP BY customer_id
"""


def largest_orders_report(spark, data_dir):
    """The ten orders with the most units."""
    return reports.largest_orders(_orders(spark, data_dir))


LARGEST_ORDERS_SQL = """
WITH t AS (SELECT order_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
           FROM order_lines GROUP BY order_id)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, order_id ASC) AS INTEGER) AS rank, order_id, lines, quantity
FROM t ORDER BY quantity DESC, order_id ASC LIMIT 10
"""


def monthly_top_products_report(spark, data_dir):
    """The top-ten products report for every calendar month of the data."""
    return reports.monthly_top_products(_orders(spark, data_dir), _catalog(spark, data_dir))


MONTHLY_TOP_PRODUCTS_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, product_id, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM order_lines WHERE order_ts IS NOT NULL GROUP BY 1, 2),
j AS (SELECT t.month, t.product_id, c.model, t.quantity FROM t LEFT JOIN bike_catalog c ON t.product_id = c.product_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY quantity DESC, product_id ASC, model ASC NULLS FIRST) AS INTEGER) AS rank FROM j)
SELECT month, rank, product_id, model, quantity FROM r WHERE rank <= 10
"""


def order_listing_report(spark, data_dir):
    """The order table: every line with date parts, no time or line number."""
    return paging.order_listing(_orders(spark, data_dir))


ORDER_LISTING_SQL = """
SELECT row_index, order_id, customer_id, product_id, quantity,
       CAST(order_ts AS DATE) AS order_date, CAST(year(order_ts) AS INTEGER) AS order_year
FROM order_lines
"""


def order_page_report(spark, data_dir, page: int = 5, size: int = 10):
    """One page of the order table in its stable total order (page 5 of size 10 by default)."""
    return paging.order_page(_orders(spark, data_dir), page=page, size=size)


_LISTING_ORDER_SQL = (
    "order_id ASC NULLS FIRST, length(row_index) ASC NULLS FIRST, row_index ASC NULLS FIRST, "
    "customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST, quantity ASC NULLS FIRST, "
    "order_date ASC NULLS FIRST"
)

ORDER_PAGE_SQL = f"""
WITH l AS ({ORDER_LISTING_SQL}),
n AS (SELECT CAST(row_number() OVER (ORDER BY {_LISTING_ORDER_SQL}) AS BIGINT) AS position, * FROM l)
SELECT position, row_index, order_id, customer_id, product_id, quantity, order_date, order_year
FROM n WHERE position BETWEEN 51 AND 60 ORDER BY position
"""


def order_page_walk_report(spark, data_dir, size: int = 1000):
    """The whole order table numbered into pages of 1000 rows."""
    return paging.order_page_walk(_orders(spark, data_dir), size=size)


ORDER_PAGE_WALK_SQL = f"""
WITH l AS ({ORDER_LISTING_SQL}),
n AS (SELECT CAST(row_number() OVER (ORDER BY {_LISTING_ORDER_SQL}) AS BIGINT) AS position, * FROM l)
SELECT CAST((position - 1) // 1000 AS BIGINT) AS page, position, row_index, order_id, customer_id,
       product_id, quantity, order_date, order_year
FROM n
"""


# ---------------------------------------------------------------- ranged


def filter_date_range_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Order lines whose order time lies in the inclusive range."""
    return filter_date_range(_orders(spark, data_dir), start, end)


_IN_RANGE = "order_ts BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00'"

FILTER_DATE_RANGE_SQL = f"SELECT * FROM order_lines WHERE {_IN_RANGE}"


def daily_quantity_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Units per day in the range, days without orders filled with zero."""
    return reports.daily_quantity(_orders(spark, data_dir), start, end)


_DAILY_TOTALS_SQL = f"""
SELECT CAST(order_ts AS DATE) AS order_date, CAST(sum(quantity) AS BIGINT) AS quantity
FROM order_lines WHERE {_IN_RANGE} GROUP BY 1
"""

DAILY_QUANTITY_SQL = f"""
WITH d AS ({_DAILY_TOTALS_SQL}),
cal AS (SELECT CAST(g AS DATE) AS order_date
        FROM (SELECT min(order_date) lo, max(order_date) hi FROM d) b,
             generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS s(g))
SELECT cal.order_date, CAST(coalesce(d.quantity, 0) AS BIGINT) AS quantity
FROM cal LEFT JOIN d ON cal.order_date = d.order_date ORDER BY 1
"""


def cumulative_daily_quantity_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Gap-filled daily units in the range with a running total."""
    return with_running_total(reports.daily_quantity(_orders(spark, data_dir), start, end))


CUMULATIVE_DAILY_QUANTITY_SQL = f"""
WITH q AS ({DAILY_QUANTITY_SQL})
SELECT order_date, quantity,
       CAST(sum(quantity) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM q ORDER BY 1
"""


def rolling_7_day_quantity_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Gap-filled daily units in the range with a trailing seven-day sum."""
    return with_trailing_sum(reports.daily_quantity(_orders(spark, data_dir), start, end))


ROLLING_7_DAY_QUANTITY_SQL = f"""
WITH q AS ({DAILY_QUANTITY_SQL})
SELECT order_date, quantity,
       CAST(sum(quantity) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7
FROM q ORDER BY 1
"""


def monthly_quantity_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Units per calendar month in the range, empty months filled with zero."""
    return reports.monthly_quantity(_orders(spark, data_dir), start, end)


MONTHLY_QUANTITY_SQL = f"""
WITH d AS (SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, CAST(sum(quantity) AS BIGINT) AS quantity
           FROM order_lines WHERE {_IN_RANGE} GROUP BY 1),
cal AS (SELECT CAST(g AS DATE) AS month
        FROM (SELECT min(month) lo, max(month) hi FROM d) b,
             generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 MONTH) AS s(g))
SELECT cal.month, CAST(coalesce(d.quantity, 0) AS BIGINT) AS quantity
FROM cal LEFT JOIN d ON cal.month = d.month ORDER BY 1
"""


def monthly_new_customer_units_report(spark, data_dir):
    """Per month over all data: new and returning customers and their units."""
    return reports.monthly_new_customer_units(_orders(spark, data_dir))


MONTHLY_NEW_CUSTOMER_UNITS_SQL = """
WITH m AS (SELECT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS order_month,
                  sum(quantity) AS quantity
           FROM order_lines WHERE order_ts IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, order_month = min(order_month) OVER (PARTITION BY customer_id) AS is_new FROM m)
SELECT order_month,
       count(*) FILTER (WHERE is_new) AS new_customers,
       CAST(coalesce(sum(quantity) FILTER (WHERE is_new), 0) AS BIGINT) AS new_quantity,
       count(*) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(coalesce(sum(quantity) FILTER (WHERE NOT is_new), 0) AS BIGINT) AS returning_quantity
FROM f GROUP BY 1 ORDER BY 1
"""


def quantity_by_customer_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Units per customer id in the range."""
    return reports.quantity_by_customer(_orders(spark, data_dir), start, end)


QUANTITY_BY_CUSTOMER_SQL = f"""
SELECT customer_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM order_lines WHERE {_IN_RANGE} GROUP BY 1
"""


def quantity_by_product_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Units per product id in the range."""
    return reports.quantity_by_product(_orders(spark, data_dir), start, end)


QUANTITY_BY_PRODUCT_SQL = f"""
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM order_lines WHERE {_IN_RANGE} GROUP BY 1
"""


def quantity_by_shop_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Units per shop key (the order line number) in the range."""
    return reports.quantity_by_shop(_orders(spark, data_dir), start, end)


QUANTITY_BY_SHOP_SQL = f"""
SELECT order_line AS shop_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM order_lines WHERE {_IN_RANGE} GROUP BY 1
"""


def top_customers_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """The ten customers with the most units in the range, ranked."""
    return reports.top_customers(_orders(spark, data_dir), start, end)


TOP_CUSTOMERS_SQL = f"""
WITH t AS ({QUANTITY_BY_CUSTOMER_SQL})
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, customer_id ASC) AS INTEGER) AS rank, customer_id, quantity
FROM t ORDER BY quantity DESC, customer_id ASC LIMIT 10
"""


def top_products_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """The ten best-selling products of the range, labelled by model."""
    return reports.top_products(_orders(spark, data_dir), _catalog(spark, data_dir), start, end)


_PRODUCT_TOTALS_SQL = f"""
SELECT t.product_id, t.quantity, c.model, c.category1, c.category2, c.frame, c.price
FROM ({QUANTITY_BY_PRODUCT_SQL}) t LEFT JOIN bike_catalog c ON t.product_id = c.product_id
"""

TOP_PRODUCTS_SQL = f"""
SELECT product_id, model, quantity FROM ({_PRODUCT_TOTALS_SQL}) j
ORDER BY quantity DESC, product_id ASC, model ASC NULLS FIRST LIMIT 10
"""


def product_totals_with_attributes_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Units per product in the range with catalog attributes."""
    return reports.product_totals_with_attributes(_orders(spark, data_dir), _catalog(spark, data_dir), start, end)


PRODUCT_TOTALS_WITH_ATTRIBUTES_SQL = _PRODUCT_TOTALS_SQL


def top_products_per_category_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """The three best-selling products of each top category in the range."""
    return reports.top_products_per_category(_orders(spark, data_dir), _catalog(spark, data_dir), start, end)


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category1 ORDER BY quantity DESC, product_id ASC, model ASC NULLS FIRST) AS INTEGER) AS rank
           FROM ({_PRODUCT_TOTALS_SQL}) j)
SELECT category1, rank, product_id, model, quantity FROM r WHERE rank <= 3
"""


def category_quantity_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Units per category and subcategory in the range."""
    return reports.category_quantity(_orders(spark, data_dir), _catalog(spark, data_dir), start, end)


CATEGORY_QUANTITY_SQL = f"""
SELECT c.category1, c.category2, CAST(sum(o.quantity) AS BIGINT) AS quantity
FROM order_lines o LEFT JOIN bike_catalog c ON o.product_id = c.product_id
WHERE o.{_IN_RANGE} GROUP BY 1, 2
"""


def _shop_totals_sql(key: str) -> str:
    return f"""
SELECT t.shop_id, t.quantity, s.shop_name, s.city, s.state, s.latitude, s.longitude
FROM (SELECT {key} AS shop_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM order_lines
      WHERE {_IN_RANGE} GROUP BY 1) t
LEFT JOIN bike_shops s ON t.shop_id = s.shop_id
"""


def shop_totals_with_location_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Units per shop key in the range with shop name and location."""
    return reports.shop_totals_with_location(_orders(spark, data_dir), _shops(spark, data_dir), start, end)


SHOP_TOTALS_WITH_LOCATION_SQL = _shop_totals_sql("order_line")


def top_shops_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """The ten shop keys with the most units in the range, labelled by shop name."""
    return reports.top_shops(_orders(spark, data_dir), _shops(spark, data_dir), start, end)


TOP_SHOPS_SQL = f"""
SELECT shop_id, shop_name, quantity FROM ({_shop_totals_sql('order_line')}) j
ORDER BY quantity DESC, shop_id ASC, shop_name ASC NULLS FIRST LIMIT 10
"""


def top_shops_by_customer_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Top ten shops when the customer id is read as the shop id."""
    return reports.top_shops(
        _orders(spark, data_dir), _shops(spark, data_dir), start, end, shop_key="customer_id"
    )


TOP_SHOPS_BY_CUSTOMER_SQL = f"""
SELECT shop_id, shop_name, quantity FROM ({_shop_totals_sql('customer_id')}) j
ORDER BY quantity DESC, shop_id ASC, shop_name ASC NULLS FIRST LIMIT 10
"""


def shop_density_points_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Heat-map points of weight one per shop key with orders in the range."""
    return reports.shop_density_points(_orders(spark, data_dir), _shops(spark, data_dir), start, end)


SHOP_DENSITY_POINTS_SQL = f"""
SELECT shop_id, latitude, longitude, CAST(1 AS BIGINT) AS weight FROM ({_shop_totals_sql('order_line')}) j
"""


def shop_density_points_weighted_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Heat-map points weighted by the shop key's units in the range."""
    return reports.shop_density_points(
        _orders(spark, data_dir), _shops(spark, data_dir), start, end, weighted=True
    )


SHOP_DENSITY_POINTS_WEIGHTED_SQL = f"""
SELECT shop_id, latitude, longitude, quantity AS weight FROM ({_shop_totals_sql('order_line')}) j
"""


def quantity_by_city_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Units per shop city and state in the range."""
    return reports.quantity_by_city(_orders(spark, data_dir), _shops(spark, data_dir), start, end)


QUANTITY_BY_CITY_SQL = f"""
SELECT city, state, CAST(sum(quantity) AS BIGINT) AS quantity FROM ({_shop_totals_sql('order_line')}) j GROUP BY 1, 2
"""


def shop_density_grid_report(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Shop points with their units binned into one-degree cells (customer id as shop key)."""
    return reports.shop_density_grid(_orders(spark, data_dir), _shops(spark, data_dir), start, end)


SHOP_DENSITY_GRID_SQL = f"""
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS points, CAST(sum(quantity) AS BIGINT) AS quantity
FROM ({_shop_totals_sql('customer_id')}) j
WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""
