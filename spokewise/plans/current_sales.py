"""A sales table with one current row per order line, kept from the feed.

Exports are published again and again, so a feed holds many versions of an order
line and of a product. Only the latest message of each counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.operators.parse import check_orders, check_products, keep_rows, route_by_topic
from spokewise.plans.ingest import parsed_orders_sql, parsed_products_sql
from spokewise.session import scratch_dir
from spokewise.sources import tables

# Where a message stands in the feed; later messages replace earlier ones.
POSITION = ["timestamp", "partition", "offset"]


def latest_rows(rows: DataFrame, key: str) -> DataFrame:
    """The row with the latest feed position for each key.

    Every task keeps one row per key before the shuffle.
    """
    newest = F.max_by(F.struct(*rows.columns), F.struct(*POSITION)).alias("_row")
    return rows.groupBy(F.col(key).alias("_key")).agg(newest).select("_row.*")


def _merged(checked: DataFrame, schema, key: str, path: str, previous: str | None) -> DataFrame:
    columns = [f.name for f in schema.fields] + POSITION
    rows = keep_rows(checked, columns, F.col("reason").isNull())
    spark = checked.sparkSession
    if previous is not None:
        rows = rows.unionByName(spark.read.parquet(previous))
    latest_rows(rows, key).write.parquet(path)
    return spark.read.parquet(path)


def update_sales(messages: DataFrame, path: str, previous: str | None = None) -> DataFrame:
    """Write a new version of the sales table to the new folder ``path``.

    ``previous`` is the folder of the version before; its order lines and
    products stay unless ``messages`` hold later ones. Without it the table
    starts from ``messages`` alone. Readers keep the old version until they
    are pointed at the new one. Loading messages again changes nothing.
    """
    before = {name: previous and f"{previous}/{name}" for name in ("lines", "products")}
    orders = check_orders(route_by_topic(messages, schemas.ORDERS_TOPIC))
    products = check_products(route_by_topic(messages, schemas.PRODUCTS_TOPIC))
    lines = _merged(orders, schemas.ORDER_LINES, "row_index", f"{path}/lines", before["lines"])
    catalog = _merged(products, schemas.PRODUCTS, "product_id", f"{path}/products", before["products"])
    sales = lines.join(catalog.select("product_id", "model", "category1", "price"), "product_id", "left").select(
        *[f.name for f in schemas.ORDER_LINES.fields],
        "model",
        "category1",
        "price",
        (F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("revenue"),
    )
    sales.write.parquet(f"{path}/sales")
    return messages.sparkSession.read.parquet(f"{path}/sales")


def feed_to_current_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines with product and revenue from the message feed."""
    return update_sales(tables.topic_messages(spark, data_dir), scratch_dir(spark, "current_sales"))


def _latest_sql(parsed_sql, topic: str, key: str) -> str:
    """The latest valid row per key; ``key`` is the first parsed column."""
    source = f"""SELECT timestamp, partition, "offset", decode(value) AS v FROM topic_messages WHERE topic = '{topic}'"""
    parsed = parsed_sql(source).replace(f"SELECT f[1] AS {key}", f'SELECT timestamp, partition, "offset", f[1] AS {key}')
    return f"""
SELECT * FROM ({parsed}) parsed
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1
"""


FEED_TO_CURRENT_SALES_SQL = f"""
WITH o AS ({_latest_sql(parsed_orders_sql, "orders", "row_index")}),
p AS ({_latest_sql(parsed_products_sql, "bikes", "product_id")})
SELECT o.row_index, o.order_id, o.order_line, o.order_ts, o.customer_id, o.product_id, o.quantity,
       p.model, p.category1, p.price, CAST(p.price * o.quantity AS DECIMAL(38, 2)) AS revenue
FROM o LEFT JOIN p ON p.product_id = o.product_id
"""
