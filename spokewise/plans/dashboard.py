"""Refresh the dashboard: load the landed topics and compute its outputs.

The dashboard shows an order table, a shop heat map, units and unit-price
sums per year, units per day, and the top customers, products and shops of
its date range, which by default is the whole data. A refresh parses the
landed folders once into typed tables, computes the eight outputs from
them and writes each as a Parquet table under an output folder; the result
lists each output with its row count.

The seven charts other than the order table are all totals of order lines
by some key. A refresh computes them in one pass over the lines (one
grouping-sets aggregation, see ``operators.reports.dashboard_totals``),
writes those totals once, and derives the charts from that small table, so
the fact table is read once for the charts rather than once per chart.

The three typed tables, and then the eight outputs, are independent Spark
jobs, so each group is submitted together from a small thread pool. A
small output keeps only a few cores busy; submitted one after another they
would leave the rest of the cluster idle. Large jobs simply queue in
Spark's scheduler.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.operators import paging, parse, reports
from spokewise.plans.ingest import ORDER_LINES_PARTITIONING, ORDER_LINES_SORT, write_typed_table
from spokewise.plans.reports import (
    DAILY_QUANTITY_SQL,
    REPORT_END,
    REPORT_START,
    SHOP_DENSITY_POINTS_SQL,
    TOP_CUSTOMERS_SQL,
    TOP_PRODUCTS_SQL,
    TOP_SHOPS_SQL,
)
from spokewise.session import scratch_dir
from spokewise.sources import tables
from spokewise.sources.feed import Feed
from spokewise.sources.landing import scan_landing_folder
from spokewise.streaming import landing

# Most Spark jobs a refresh submits at the same time.
MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")


def run_together(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions from a thread pool; results by name.

    The first failure is raised once every task has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(MAX_CONCURRENT_JOBS, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def dashboard_outputs(
    order_lines: DataFrame, products: DataFrame, shops: DataFrame, start=None, end=None
) -> dict[str, DataFrame]:
    """The eight dashboard outputs as lazy DataFrames."""
    return {
        "orders_table": paging.order_listing(order_lines),
        "heat_map": reports.shop_density_points(order_lines, shops, start, end),
        "quantity_by_year": reports.quantity_by_year(order_lines),
        "price_by_year": reports.price_by_year(order_lines, products),
        "quantity_per_day": reports.daily_quantity(order_lines, start, end),
        "top_customers": reports.top_customers(order_lines, start, end),
        "top_products": reports.top_products(order_lines, products, start, end),
        "top_shops": reports.top_shops(order_lines, shops, start, end),
    }


def dashboard_outputs_from_totals(
    order_lines: DataFrame, totals: DataFrame, products: DataFrame, shops: DataFrame
) -> dict[str, DataFrame]:
    """The eight outputs, the charts taken from ``reports.dashboard_totals``.

    Equal to ``dashboard_outputs`` over the same lines and date range.
    """

    def total(name: str) -> DataFrame:
        return reports.dashboard_total(totals, name)

    return {
        "orders_table": paging.order_listing(order_lines),
        "heat_map": reports.shop_density_points_from_totals(total("shop"), shops),
        "quantity_by_year": reports.quantity_by_year_from_totals(total("year_product")),
        "price_by_year": reports.price_by_year_from_totals(total("year_product"), products),
        "quantity_per_day": reports.daily_quantity_from_totals(total("day")),
        "top_customers": reports.top_customers_from_totals(total("customer")),
        "top_products": reports.top_products_from_totals(total("product"), products),
        "top_shops": reports.top_shops_from_totals(total("shop"), shops),
    }


def load_landed_entities(
    spark: SparkSession, landing_root: str, tables_root: str, on_error: str = "drop", multi_line: bool = True
):
    """Parse the landed topics once into typed tables (orders, products, shops).

    ``multi_line`` is passed to the landing scan, for payloads holding line
    feeds (see ``sources.landing.scan_landing_folder``).
    """

    def landed(topic: str) -> DataFrame:
        return scan_landing_folder(spark, landing_root, topic, multi_line=multi_line)

    orders = parse.parse_orders(landed(schemas.ORDERS_TOPIC), on_error)
    products = parse.parse_products(landed(schemas.PRODUCTS_TOPIC), on_error)
    shops = parse.parse_shops(landed(schemas.SHOPS_TOPIC), on_error)
    stored = run_together(
        {
            "order_lines": lambda: write_typed_table(
                orders, f"{tables_root}/order_lines", ORDER_LINES_PARTITIONING, ORDER_LINES_SORT
            ),
            "products": lambda: write_typed_table(products, f"{tables_root}/products"),
            "shops": lambda: write_typed_table(shops, f"{tables_root}/shops"),
        }
    )
    return stored["order_lines"], stored["products"], stored["shops"]


def refresh_dashboard(
    spark: SparkSession,
    landing_root: str,
    out_root: str,
    start=None,
    end=None,
    on_error: str = "drop",
    multi_line: bool = True,
) -> DataFrame:
    """Compute and store every dashboard output; returns (output, rows)."""
    order_lines, products, shops = load_landed_entities(
        spark, landing_root, f"{out_root}/tables", on_error, multi_line
    )

    def store(name: str, df: DataFrame) -> Callable[[], DataFrame]:
        def write() -> DataFrame:
            path = f"{out_root}/{name}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        return write

    totals = write_typed_table(reports.dashboard_totals(order_lines, start, end), f"{out_root}/tables/totals")
    outputs = dashboard_outputs_from_totals(order_lines, totals, products, shops)
    stored = run_together({name: store(name, df) for name, df in outputs.items()})
    counts = [
        df.groupBy().count().select(F.lit(name).alias("output"), F.col("count").alias("rows"))
        for name, df in stored.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def store_sales_tables(order_lines: DataFrame, products: DataFrame, shops: DataFrame, root: str):
    """Store typed tables for later reports; returns them as read back."""
    lines = parse.with_date_parts(order_lines)
    return (
        write_typed_table(lines, f"{root}/order_lines", ORDER_LINES_PARTITIONING, ORDER_LINES_SORT),
        write_typed_table(products, f"{root}/products"),
        write_typed_table(shops, f"{root}/shops"),
    )


def ranged_charts(order_lines: DataFrame, products: DataFrame, shops: DataFrame, start=None, end=None) -> DataFrame:
    """The rows of the five charts that follow the picked date range.

    ``(chart, id, label, quantity, latitude, longitude)``. Over tables stored
    by ``store_sales_tables``, each chart reads only the years of the range.
    """
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")

    def chart(name: str, df: DataFrame, key: str, label=text, quantity="quantity", latitude=number, longitude=number) -> DataFrame:
        return df.select(
            F.lit(name).alias("chart"),
            F.col(key).cast("string").alias("id"),
            label.alias("label"),
            F.col(quantity).cast("bigint").alias("quantity"),
            latitude.alias("latitude"),
            longitude.alias("longitude"),
        )

    points = reports.shop_density_points(order_lines, shops, start, end)
    charts = [
        chart("days", reports.daily_quantity(order_lines, start, end), "order_date"),
        chart("customers", reports.top_customers(order_lines, start, end), "customer_id"),
        chart("products", reports.top_products(order_lines, products, start, end), "product_id", F.col("model")),
        chart("shops", reports.top_shops(order_lines, shops, start, end), "shop_id", F.col("shop_name")),
        chart("map", points, "shop_id", quantity="weight", latitude=F.col("latitude"), longitude=F.col("longitude")),
    ]
    return reduce(DataFrame.unionByName, charts)


# The default range, all data, and then the standard reporting window.
PICKED_RANGES = ((None, None), (REPORT_START, REPORT_END))


def change_dashboard_range_job(spark: SparkSession, data_dir: str, ranges=PICKED_RANGES) -> DataFrame:
    """Store the sales tables once and redraw the ranged charts for each range."""
    stored = store_sales_tables(
        tables.order_lines(spark, data_dir), tables.bike_catalog(spark, data_dir), tables.bike_shops(spark, data_dir), scratch_dir(spark, "sales")
    )
    drawn = [
        ranged_charts(*stored, start, end).select(F.lit(number).alias("range_no"), "*") for number, (start, end) in enumerate(ranges, start=1)
    ]
    return reduce(DataFrame.unionByName, drawn)


def _ranged_charts_sql(number: int, start: str, end: str) -> str:
    """The charts of one range, from the reference SQL of the single reports."""
    shapes = {
        "days": ("strftime(order_date, '%Y-%m-%d')", "NULL", "quantity", "NULL", "NULL", DAILY_QUANTITY_SQL),
        "customers": ("customer_id", "NULL", "quantity", "NULL", "NULL", TOP_CUSTOMERS_SQL),
        "products": ("product_id", "model", "quantity", "NULL", "NULL", TOP_PRODUCTS_SQL),
        "shops": ("shop_id", "shop_name", "quantity", "NULL", "NULL", TOP_SHOPS_SQL),
        "map": ("shop_id", "NULL", "weight", "latitude", "longitude", SHOP_DENSITY_POINTS_SQL),
    }
    return " UNION ALL ".join(
        f"SELECT {number}::INTEGER AS range_no, '{name}' AS chart, {key} AS id, {label}::VARCHAR AS label, {quantity}::BIGINT AS quantity, "
        f"{latitude}::DOUBLE AS latitude, {longitude}::DOUBLE AS longitude "
        f"FROM ({sql.strip().rstrip(';').replace(REPORT_START, start).replace(REPORT_END, end)})"
        for name, (key, label, quantity, latitude, longitude, sql) in shapes.items()
    )


CHANGE_DASHBOARD_RANGE_SQL = (
    _ranged_charts_sql(1, "0001-01-01 00:00:00", "9999-12-31 00:00:00") + " UNION ALL " + _ranged_charts_sql(2, REPORT_START, REPORT_END)
)


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the message table's topics, then refresh the dashboard from them."""
    work = scratch_dir(spark, "dashboard")
    feed = Feed(path=tables.stream_path(data_dir, tables.TOPIC_MESSAGES))
    landing.land_available(spark, feed, f"{work}/landing")
    return refresh_dashboard(spark, f"{work}/landing", f"{work}/outputs")
