"""Data-quality jobs over the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import quality
from spokewise.plans.ingest import parsed_orders_sql
from spokewise.sources import tables


def duplicate_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines stored more than once, with their copy count."""
    return quality.duplicate_order_lines(tables.order_lines(spark, data_dir))


DUPLICATE_ORDER_LINES_SQL = """
SELECT row_index, order_id, order_line, order_ts, customer_id, product_id, quantity, count(*) AS copies
FROM order_lines GROUP BY ALL HAVING count(*) >= 2
"""


def duplicate_catalog_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids with several catalog rows."""
    return quality.duplicate_catalog_ids(tables.bike_catalog(spark, data_dir))


DUPLICATE_CATALOG_IDS_SQL = """
WITH r AS (SELECT product_id, model, category1, category2, frame, price, count(*) AS n
           FROM bike_catalog GROUP BY ALL)
SELECT product_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS prices
FROM r GROUP BY product_id HAVING sum(n) >= 2
"""


def unmatched_product_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line product ids the catalog does not know, with their volume."""
    return quality.unmatched_product_ids(
        tables.order_lines(spark, data_dir), tables.bike_catalog(spark, data_dir)
    )


UNMATCHED_PRODUCT_IDS_SQL = """
SELECT product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
FROM order_lines o
WHERE NOT EXISTS (SELECT 1 FROM bike_catalog c WHERE c.product_id = o.product_id)
GROUP BY product_id
"""


def unmatched_shop_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line shop keys (the line number the shop reports join on) no shop has."""
    return quality.unmatched_shop_keys(
        tables.order_lines(spark, data_dir), tables.bike_shops(spark, data_dir)
    )


UNMATCHED_SHOP_KEYS_SQL = """
SELECT order_line AS shop_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
FROM order_lines o
WHERE NOT EXISTS (SELECT 1 FROM bike_shops s WHERE s.shop_id = o.order_line)
GROUP BY order_line
"""


def category_spellings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top categories and how many spellings map to each after normalising."""
    return quality.category_spellings(tables.bike_catalog(spark, data_dir))


CATEGORY_SPELLINGS_SQL = r"""
SELECT lower(regexp_replace(category1, '^\s+|\s+$', '', 'g')) AS category_key,
       count(DISTINCT category1) AS spellings, count(*) AS products
FROM bike_catalog GROUP BY 1
"""


def late_order_arrivals_job(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Late-arriving order messages per month of publication."""
    return quality.late_arrivals(tables.topic_messages(spark, data_dir), late_days)


LATE_ORDER_ARRIVALS_SQL = f"""
WITH o AS ({parsed_orders_sql(
    'SELECT partition, "offset", decode(value) AS v, timestamp AS published_at '
    "FROM topic_messages WHERE topic = 'orders'"
).replace("SELECT f[1] AS row_index", "SELECT published_at, f[1] AS row_index")}),
d AS (SELECT CAST(timezone('UTC', published_at) AS DATE) AS published, CAST(order_ts AS DATE) AS ordered, quantity
      FROM o WHERE order_ts IS NOT NULL)
SELECT CAST(date_trunc('month', published) AS DATE) AS publish_month,
       count(*) AS messages,
       count(*) FILTER (WHERE published - ordered > 30) AS late_messages,
       CAST(coalesce(sum(quantity) FILTER (WHERE published - ordered > 30), 0) AS BIGINT) AS late_quantity,
       CAST(max(published - ordered) AS INTEGER) AS max_lag_days
FROM d GROUP BY 1
"""
