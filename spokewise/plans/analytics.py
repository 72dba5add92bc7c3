"""Approximate, predictive and spatial analytics over order lines and shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import baskets, forecast, nearest, reports, sequences, sketches
from spokewise.plans.reports import REPORT_END, REPORT_START
from spokewise.session import scratch_dir
from spokewise.sources import tables


def nearest_shops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other shops of each shop, for products that are sold out."""
    return nearest.nearest_shops(tables.bike_shops(spark, data_dir))


def approx_distinct_customers_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per calendar year (HyperLogLog++)."""
    return sketches.approx_distinct_customers_by_year(tables.order_lines(spark, data_dir))


def approx_daily_distinct_products_job(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Estimated distinct products per day in the range."""
    return sketches.approx_daily_distinct_products(tables.order_lines(spark, data_dir), start, end)


def approx_order_quantity_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of line quantity per year."""
    return sketches.approx_quantity_quantiles(tables.order_lines(spark, data_dir))


def approx_heavy_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least one percent of all positive units (Misra-Gries)."""
    return sketches.heavy_customers(tables.order_lines(spark, data_dir))


def approx_heavy_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids with at least one percent of all positive units (Misra-Gries)."""
    return sketches.heavy_products(tables.order_lines(spark, data_dir))


def daily_quantity_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-week forecast of daily units after the last order date."""
    return forecast.daily_quantity_forecast(tables.order_lines(spark, data_dir))


def products_ordered_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same orders, for cross-selling."""
    path = scratch_dir(spark, "basket_counts")
    baskets.basket_counts(tables.order_lines(spark, data_dir)).write.parquet(path)
    return baskets.products_ordered_together(spark.read.parquet(path))


PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH o AS (SELECT dense_rank() OVER (ORDER BY order_id, customer_id, order_ts) AS o, product_id FROM order_lines),
d AS (SELECT DISTINCT o, product_id FROM o),
n AS (SELECT product_id, count(*) AS n FROM d GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM o) / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM d a JOIN d b ON a.o = b.o AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY 1, 2
"""


def frequent_baskets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three or more products that are often in one order, as a basis for bundles."""
    path = scratch_dir(spark, "baskets")
    baskets.order_baskets(tables.order_lines(spark, data_dir)).write.parquet(path)
    return baskets.frequent_baskets(spark.read.parquet(path))


def purchase_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers buy one after another, to know what to offer next."""
    return sequences.purchase_sequences(tables.order_lines(spark, data_dir))


def customer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month order again, and how much."""
    return reports.customer_cohort_retention(tables.order_lines(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH f AS (SELECT customer_id, min(order_ts) AS first_ts FROM order_lines WHERE order_ts IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', first_ts) AS DATE) AS cohort_month, CAST(date_trunc('month', order_ts) AS DATE) AS order_month,
       count(DISTINCT o.customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS quantity
FROM order_lines o JOIN f ON f.customer_id = o.customer_id WHERE order_ts IS NOT NULL GROUP BY 1, 2
"""
