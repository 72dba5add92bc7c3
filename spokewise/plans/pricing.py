"""Order lines valued at the catalog price of their time.

The catalog is published again whenever a price changes. Revenue taken from the
newest price would change the past, so each order line keeps the price that was
in force when it was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.operators.asof import in_force
from spokewise.operators.parse import check_orders, check_products, keep_rows, route_by_topic
from spokewise.plans.ingest import parsed_orders_sql, parsed_products_sql
from spokewise.sources import tables

_PLACE = ["partition", "offset", "timestamp"]


def lines_at_price_in_force(messages: DataFrame) -> DataFrame:
    """Every valid order line of the feed with price, its time, and revenue."""
    valid = F.col("reason").isNull()
    orders = check_orders(route_by_topic(messages, schemas.ORDERS_TOPIC))
    lines = keep_rows(orders, [*_PLACE, "row_index", "order_ts", "product_id", "quantity"], valid)
    products = check_products(route_by_topic(messages, schemas.PRODUCTS_TOPIC))
    prices = keep_rows(products, [*_PLACE, "product_id", "price"], valid).withColumn("priced_at", F.col("timestamp"))
    found = in_force(lines, prices, "product_id", "timestamp", ["price", "priced_at"], ["partition", "offset"])
    revenue = (F.col("price") * F.col("quantity")).cast("decimal(38,2)")
    return found.drop("timestamp").withColumn("revenue", revenue)


def order_lines_at_price_in_force_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of the message feed at the price in force when published."""
    return lines_at_price_in_force(tables.topic_messages(spark, data_dir))


def placed_rows_sql(parsed_sql, topic: str, key: str) -> str:
    """Valid rows of a topic with the place of their message; ``key`` is the first column."""
    source = f"""SELECT timestamp, partition, "offset", decode(value) AS v FROM topic_messages WHERE topic = '{topic}'"""
    return parsed_sql(source).replace(f"SELECT f[1] AS {key}", f'SELECT timestamp, partition, "offset", f[1] AS {key}')


ORDER_LINES_AT_PRICE_IN_FORCE_SQL = f"""
WITH o AS ({placed_rows_sql(parsed_orders_sql, "orders", "row_index")}),
p AS (SELECT * FROM ({placed_rows_sql(parsed_products_sql, "bikes", "product_id")}) x
      QUALIFY row_number() OVER (PARTITION BY product_id, timestamp ORDER BY partition DESC, "offset" DESC) = 1)
SELECT o.partition, o."offset", o.row_index, o.order_ts, o.product_id, o.quantity,
       p.price, p.timestamp AS priced_at, CAST(p.price * o.quantity AS DECIMAL(38, 2)) AS revenue
FROM o ASOF LEFT JOIN p ON o.product_id = p.product_id AND o.timestamp >= p.timestamp
"""
