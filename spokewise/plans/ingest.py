"""Ingestion jobs: parse topic payloads into typed tables, quarantine
invalid messages, and encode typed rows back into payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.operators import encode, parse, quality
from spokewise.session import scratch_dir
from spokewise.sources import clustered, tables


def _topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return parse.route_by_topic(tables.topic_messages(spark, data_dir), topic)


def write_typed_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = (), sort_within: tuple[str, ...] = ()
) -> DataFrame:
    """Write a typed table as Parquet to a new folder and read it back.

    Partition columns must be the last columns of ``df`` so that the table
    reads back with the same column order. ``sort_within`` sorts each
    task's rows (after the partition columns, which the write sorts by
    anyway) without a shuffle, so every row group covers a narrow range of
    those columns.
    """
    if partition_by:
        # Brings the rows of a partition together, so late rows add no files of
        # their own; adaptive execution still splits large partitions.
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    if sort_within:
        df = df.sortWithinPartitions(*partition_by, *sort_within)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Order lines are stored by year: ranged reports then skip whole years.
ORDER_LINES_PARTITIONING = ("order_year",)
# Within a year, rows are stored by order time, so a date range inside a
# year skips most row groups by their min/max statistics.
ORDER_LINES_SORT = ("order_ts",)


def load_order_lines_job(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed order-lines table (with date parts) from the orders topic."""
    typed = parse.parse_orders(_topic(spark, data_dir, schemas.ORDERS_TOPIC), on_error)
    return write_typed_table(
        typed, scratch_dir(spark, "order_lines"), ORDER_LINES_PARTITIONING, ORDER_LINES_SORT
    )


def load_products_job(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed product table from the bikes topic; invalid payloads dropped."""
    typed = parse.parse_products(_topic(spark, data_dir, schemas.PRODUCTS_TOPIC), on_error)
    return write_typed_table(typed, scratch_dir(spark, "products"))


def load_shops_job(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed shop table from the bikeshops topic; invalid payloads dropped."""
    typed = parse.parse_shops(_topic(spark, data_dir, schemas.SHOPS_TOPIC), on_error)
    return write_typed_table(typed, scratch_dir(spark, "shops"))


def order_payload_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid orders message with the first reason it fails."""
    return parse.order_rejects(_topic(spark, data_dir, schemas.ORDERS_TOPIC))


def product_payload_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid bikes message with its reason."""
    return parse.product_rejects(_topic(spark, data_dir, schemas.PRODUCTS_TOPIC))


def shop_payload_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid bikeshops message with its reason."""
    return parse.shop_rejects(_topic(spark, data_dir, schemas.SHOPS_TOPIC))


def clustered_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines stored for lookups by date, customer or product, read back."""
    path = scratch_dir(spark, "clustered_order_lines")
    clustered.write_clustered(tables.order_lines(spark, data_dir), path)
    return clustered.read_clustered(spark, path)


CLUSTERED_ORDER_LINES_SQL = "SELECT * FROM order_lines"


def payload_reject_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid messages per subscribed topic and reason, with one example."""
    rejects = parse.all_rejects(tables.topic_messages(spark, data_dir))
    return rejects.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min_by("value", F.struct("partition", "offset")).alias("first_value"),
    )


def encode_order_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines encoded as orders-topic messages."""
    return encode.encode_orders(tables.order_lines(spark, data_dir))


def encode_catalog_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows encoded as bikes-topic messages."""
    return encode.encode_products(tables.bike_catalog(spark, data_dir))


def encode_shop_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop rows encoded as bikeshops-topic messages with decimal-comma coordinates."""
    return encode.encode_shops(tables.bike_shops(spark, data_dir))


def republished_order_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order payloads carried by more than one message."""
    return quality.republished_payloads(tables.topic_messages(spark, data_dir))


# Reference SQL for the parsers. Payload fields are 1-based list elements.
# Each template takes a query yielding (partition, "offset", v) with v the
# payload text, so the same rules apply to any message source.


def topic_payloads_sql(topic: str) -> str:
    return (
        'SELECT partition, "offset", decode(value) AS v FROM topic_messages '
        f"WHERE topic = '{topic}'"
    )


def order_checks_sql(source: str) -> str:
    return f"""
WITH m AS (SELECT *, string_split(v, ';') AS f FROM ({source}) src),
p AS (
  SELECT *, f[4] AS d,
    CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(trim(f[7]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[7]) AS BIGINT) END AS quantity,
    CASE
      WHEN regexp_full_match(f[4], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(f[4], '%Y-%m-%d')
      WHEN regexp_full_match(f[4], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]') THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(f[4], '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(f[4], '%m/%d/%Y')
    END AS order_ts
  FROM m),
c AS (
  SELECT *, CASE
    WHEN len(f) < 7 THEN 'too_short'
    WHEN order_id IS NULL THEN 'bad_order_id'
    WHEN order_ts IS NULL AND trim(d) <> '' THEN 'bad_date'
    WHEN quantity IS NULL THEN 'bad_quantity' END AS reason
  FROM p)
"""


def parsed_orders_sql(source: str) -> str:
    return order_checks_sql(source) + """
SELECT f[1] AS row_index, order_id, f[3] AS order_line, CAST(order_ts AS TIMESTAMP) AS order_ts,
       f[5] AS customer_id, f[6] AS product_id, quantity,
       CAST(order_ts AS DATE) AS order_date, CAST(year(order_ts) AS INTEGER) AS order_year
FROM c WHERE reason IS NULL
"""


LOAD_ORDER_LINES_SQL = parsed_orders_sql(topic_payloads_sql("orders"))

ORDER_PAYLOAD_REJECTS_SQL = order_checks_sql(topic_payloads_sql("orders")) + """
SELECT partition, "offset", v AS value, reason FROM c WHERE reason IS NOT NULL
"""

_DECIMAL_RE = r"[+-]?[0-9]+(\.[0-9]+)?"


def product_checks_sql(source: str) -> str:
    return f"""
WITH m AS (SELECT *, string_split(v, ';') AS f FROM ({source}) src),
c AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(f[6]), '{_DECIMAL_RE}')
         THEN CAST(round(CAST(trim(f[6]) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS price,
    CASE WHEN len(f) < 6 THEN 'too_short'
         WHEN NOT regexp_full_match(trim(f[6]), '{_DECIMAL_RE}') THEN 'bad_price' END AS reason
  FROM m)
"""


def parsed_products_sql(source: str) -> str:
    return product_checks_sql(source) + """
SELECT f[1] AS product_id, f[2] AS model, f[3] AS category1, f[4] AS category2, f[5] AS frame, price
FROM c WHERE reason IS NULL
"""


LOAD_PRODUCTS_SQL = parsed_products_sql(topic_payloads_sql("bikes"))

PRODUCT_PAYLOAD_REJECTS_SQL = product_checks_sql(topic_payloads_sql("bikes")) + """
SELECT partition, "offset", v AS value, reason FROM c WHERE reason IS NOT NULL
"""


def shop_checks_sql(source: str) -> str:
    return f"""
WITH m AS (SELECT partition, "offset", v, string_split(v, ';') AS f FROM ({source}) src),
p AS (SELECT *, replace(f[5], ',', '.') AS lat, replace(f[6], ',', '.') AS lon FROM m),
c AS (
  SELECT *,
    CASE WHEN regexp_full_match(lat, '{_DECIMAL_RE}') THEN CAST(lat AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(lon, '{_DECIMAL_RE}') THEN CAST(lon AS DOUBLE) END AS longitude,
    CASE WHEN len(f) < 6 THEN 'too_short'
         WHEN NOT (lat = '' OR regexp_full_match(lat, '{_DECIMAL_RE}')) THEN 'bad_latitude'
         WHEN NOT (lon = '' OR regexp_full_match(lon, '{_DECIMAL_RE}')) THEN 'bad_longitude' END AS reason
  FROM p)
"""


LOAD_SHOPS_SQL = shop_checks_sql(topic_payloads_sql("bikeshops")) + """
SELECT f[1] AS shop_id, f[2] AS shop_name, f[3] AS city, f[4] AS state, latitude, longitude
FROM c WHERE reason IS NULL
"""

SHOP_PAYLOAD_REJECTS_SQL = shop_checks_sql(topic_payloads_sql("bikeshops")) + """
SELECT partition, "offset", v AS value, reason FROM c WHERE reason IS NOT NULL
"""

ENCODE_ORDER_PAYLOADS_SQL = """
SELECT 'key' AS key,
       concat_ws(';', row_index, CAST(order_id AS VARCHAR), order_line,
                 coalesce(strftime(order_ts, '%Y-%m-%d %H:%M:%S'), ''),
                 customer_id, product_id, CAST(quantity AS VARCHAR)) AS value,
       'orders' AS topic
FROM order_lines
"""

ENCODE_CATALOG_PAYLOADS_SQL = """
SELECT 'key' AS key,
       concat_ws(';', product_id, coalesce(model, ''), coalesce(category1, ''), coalesce(category2, ''),
                 coalesce(frame, ''), coalesce(CAST(price AS VARCHAR), '')) AS value,
       'bikes' AS topic
FROM bike_catalog
"""

REPUBLISHED_ORDER_PAYLOADS_SQL = """
SELECT decode(value) AS value, count(*) AS copies, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM topic_messages WHERE topic = 'orders' GROUP BY value HAVING count(*) >= 2
"""

PAYLOAD_REJECT_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{topic}' AS topic, reason, count(*) AS messages,
       arg_min(value, struct_pack(p := partition, o := "offset")) AS first_value
FROM ({sql}) r GROUP BY reason"""
    for topic, sql in [
        ("bikes", PRODUCT_PAYLOAD_REJECTS_SQL),
        ("bikeshops", SHOP_PAYLOAD_REJECTS_SQL),
        ("orders", ORDER_PAYLOAD_REJECTS_SQL),
    ]
)
