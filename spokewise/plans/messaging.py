"""Messaging jobs: publish exports, land topics, load and report from feeds.

Jobs that stream or publish work in a fresh folder under the session's
shared root (``spark.checkpoint.dir``), which must outlive the returned,
lazily evaluated DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.operators import parse, progress, reports
from spokewise.plans import reports as _reports
from spokewise.plans.ingest import (
    LOAD_ORDER_LINES_SQL,
    LOAD_PRODUCTS_SQL,
    ORDER_LINES_PARTITIONING,
    ORDER_LINES_SORT,
    parsed_orders_sql,
    write_typed_table,
)
from spokewise.plans.reports import REPORT_END, REPORT_START
from spokewise.session import scratch_dir
from spokewise.sources import exports, publish, tables
from spokewise.sources.feed import Feed
from spokewise.sources.landing import land_skipped, scan_landing, scan_landing_folder
from spokewise.streaming import landing, orders, totals


def message_feed(data_dir: str) -> Feed:
    """The topic_messages table of a data folder as a replayable feed."""
    return Feed(path=tables.stream_path(data_dir, tables.TOPIC_MESSAGES))


# --------------------------------------------------------------- publish


def publish_export_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every data line of the export files; return what was delivered."""
    log = scratch_dir(spark, "topic_log")
    messages = exports.export_messages(tables.export_files(spark, data_dir))
    publish_id = publish.publish_to_log(messages, log)
    publish.report_delivery(spark, log, publish_id)
    return publish.read_published(spark, log, publish_id)


def publish_export_folder(spark: SparkSession, folder: str, log_path: str) -> DataFrame:
    """Publish the export files of a folder (read as splittable text) to a
    topic log; returns the delivery counts per topic of this run."""
    lines = exports.read_export_lines(spark, folder)
    messages = lines.select(
        "path", "line_number", "topic", F.lit("key").alias("key"), F.col("line").alias("value")
    )
    publish_id = publish.publish_to_log(messages, log_path)
    publish.report_delivery(spark, log_path, publish_id)
    return publish.delivery_counts(spark, log_path, publish_id)


def publish_delivery_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered per topic by publishing the export files."""
    log = scratch_dir(spark, "topic_log")
    messages = exports.export_messages(tables.export_files(spark, data_dir))
    publish_id = publish.publish_to_log(messages, log)
    return publish.delivery_counts(spark, log, publish_id)


def publish_new_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each export folder once; messages delivered per export and topic.

    The publisher runs twice, as it would on a schedule; the second run finds
    nothing new.
    """
    log, record = publish.TopicLog(scratch_dir(spark, "topic_log")), scratch_dir(spark, "published_exports")
    for _ in range(2):
        publish.publish_new_exports(tables.export_files(spark, data_dir), log, record)
    return publish.export_deliveries(spark, record).drop("publish_id")


# ------------------------------------------------------------------ land


def _landed(spark: SparkSession, data_dir: str) -> str:
    root = scratch_dir(spark, "landing")
    landing.land_available(spark, message_feed(data_dir), root)
    return root


def land_topic_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the subscribed topics, then read the three folders back."""
    return scan_landing(spark, _landed(spark, data_dir)).select("topic", "key", "value")


def scan_landing_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed envelopes read back from freshly landed folders."""
    return scan_landing(spark, _landed(spark, data_dir))


def land_missed_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the messages that the landing job skipped; returns them."""
    skipped = progress.skipped_messages(
        tables.topic_messages(spark, data_dir), tables.landing_progress(spark, data_dir)
    )
    return land_skipped(skipped, scratch_dir(spark, "landing"))


def landing_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long messages of each topic wait until they are landed."""
    path = scratch_dir(spark, "landing_lags")
    progress.landing_lags(
        tables.topic_messages(spark, data_dir), tables.landing_progress(spark, data_dir)
    ).write.parquet(path)
    return progress.landing_lag(spark.read.parquet(path))


def exports_to_quantity_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish exports, land the messages, load order lines, total per year."""
    work = scratch_dir(spark, "exports_to_year")
    messages = exports.export_messages(tables.export_files(spark, data_dir))
    publish.publish_to_log(messages, f"{work}/topic_log")
    landing.land_available(spark, publish.log_feed(f"{work}/topic_log"), f"{work}/landing")
    landed_orders = scan_landing_folder(spark, f"{work}/landing", schemas.ORDERS_TOPIC)
    typed = write_typed_table(
        parse.parse_orders(landed_orders, on_error="drop"),
        f"{work}/order_lines",
        ORDER_LINES_PARTITIONING,
        ORDER_LINES_SORT,
    )
    return reports.quantity_by_year(typed)


# ---------------------------------------------------- reports from feed


def _feed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_orders(
        message_feed(data_dir).read_batch(spark, [schemas.ORDERS_TOPIC]), on_error="drop"
    )


def _feed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_products(
        message_feed(data_dir).read_batch(spark, [schemas.PRODUCTS_TOPIC]), on_error="drop"
    )


def feed_to_daily_quantity_job(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Gap-filled daily units in the range, parsed from the message feed."""
    return reports.daily_quantity(_feed_orders(spark, data_dir), start, end)


def feed_to_price_by_year_job(spark, data_dir):
    """Yearly unit-price sums from products and order lines parsed from the feed."""
    return reports.price_by_year(_feed_orders(spark, data_dir), _feed_products(spark, data_dir))


def feed_to_top_products_job(spark, data_dir, start=REPORT_START, end=REPORT_END):
    """Top ten products of the range from the parsed feed."""
    return reports.top_products(
        _feed_orders(spark, data_dir), _feed_products(spark, data_dir), start, end
    )


# ------------------------------------------------------------- streaming


def stream_topic_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running message counts per subscribed topic, kept in streaming state."""
    return totals.count_topics(spark, message_feed(data_dir), scratch_dir(spark, "topic_counts"))


def stream_daily_quantity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per order date maintained from the orders stream."""
    return totals.total_daily_quantity(spark, message_feed(data_dir), scratch_dir(spark, "daily_totals"))


def stream_quantity_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per order year maintained from the orders stream."""
    return totals.total_yearly_quantity(spark, message_feed(data_dir), scratch_dir(spark, "yearly_totals"))


def stream_load_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order lines appended from the orders stream to a typed table."""
    return orders.load_available_orders(spark, message_feed(data_dir), scratch_dir(spark, "order_stream"))


# ------------------------------------------------------- reference SQL


_EXPORT_LINES_SQL = r"""
WITH s AS (SELECT path, string_split(regexp_replace(decode(content), '^' || chr(65279), ''), chr(10)) AS parts
           FROM export_files),
l AS (SELECT path, parts, len(parts) AS n, unnest(range(1, len(parts) + 1)) AS i FROM s)
SELECT path, CAST(i AS BIGINT) AS line_number,
       regexp_replace(regexp_extract(path, '[^/]*$'), '\.csv$', '') AS topic, 'key' AS key,
       CASE WHEN i < n THEN regexp_replace(parts[i], chr(13) || '$', '') ELSE parts[i] END AS value
FROM l
"""

PUBLISH_EXPORT_FILES_SQL = f"""
SELECT * FROM ({_EXPORT_LINES_SQL}) x WHERE line_number > 1 AND value <> ''
"""

PUBLISH_DELIVERY_COUNTS_SQL = f"""
SELECT topic, count(*) AS messages FROM ({PUBLISH_EXPORT_FILES_SQL}) p GROUP BY topic
"""

PUBLISH_NEW_EXPORTS_SQL = f"""
SELECT regexp_replace(f.path, '/[^/]*$', '') AS export,
       regexp_replace(regexp_extract(f.path, '[^/]*$'), '\\.csv$', '') AS topic, count(p.path) AS messages
FROM export_files f LEFT JOIN ({PUBLISH_EXPORT_FILES_SQL}) p ON p.path = f.path GROUP BY 1, 2
"""

_LANDED_SQL = """
SELECT topic, partition, "offset", timestamp, key, value,
       (SELECT min(committed_at) FROM landing_progress p WHERE p.topic = m.topic AND p.partition = m.partition
        AND p.start_offset <= m."offset" AND m."offset" < p.end_offset) AS landed_at
FROM topic_messages m WHERE topic IN ('bikes', 'bikeshops', 'orders')
"""

LAND_MISSED_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", decode(key) AS key, decode(value) AS value FROM ({_LANDED_SQL}) m
WHERE landed_at IS NULL AND "offset" < (
    SELECT max(start_offset) FROM landing_progress p
    WHERE p.topic = m.topic AND p.partition = m.partition AND committed_at IS NOT NULL)
"""

LANDING_LAG_SQL = f"""
WITH l AS (SELECT topic, (epoch_us(landed_at) - epoch_us(timestamp)) / 1e6 AS lag FROM ({_LANDED_SQL}) m)
SELECT topic, count(lag) AS landed, count(*) - count(lag) AS not_landed,
       quantile_disc(lag, 0.5) AS median_lag_s, max(lag) AS max_lag_s
FROM l GROUP BY topic
"""

LAND_TOPIC_STREAM_SQL = """
SELECT topic, decode(key) AS key, decode(value) AS value
FROM topic_messages WHERE topic IN ('bikes', 'bikeshops', 'orders')
"""

SCAN_LANDING_SNAPSHOT_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic
FROM topic_messages WHERE topic IN ('bikes', 'bikeshops', 'orders')
"""

EXPORTS_TO_QUANTITY_BY_YEAR_SQL = f"""
WITH o AS ({parsed_orders_sql(
    'SELECT NULL AS partition, NULL AS "offset", value AS v '
    f"FROM ({PUBLISH_EXPORT_FILES_SQL}) e WHERE topic = 'orders'"
)})
SELECT order_year, CAST(sum(quantity) AS BIGINT) AS quantity FROM o
WHERE order_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

FEED_TO_DAILY_QUANTITY_SQL = f"""
WITH order_lines AS ({LOAD_ORDER_LINES_SQL})
SELECT * FROM ({_reports.DAILY_QUANTITY_SQL}) q ORDER BY order_date
"""

FEED_TO_PRICE_BY_YEAR_SQL = f"""
WITH order_lines AS ({LOAD_ORDER_LINES_SQL}), bike_catalog AS ({LOAD_PRODUCTS_SQL})
SELECT * FROM ({_reports.PRICE_BY_YEAR_SQL}) q ORDER BY order_year
"""

FEED_TO_TOP_PRODUCTS_SQL = f"""
WITH order_lines AS ({LOAD_ORDER_LINES_SQL}), bike_catalog AS ({LOAD_PRODUCTS_SQL})
SELECT * FROM ({_reports.TOP_PRODUCTS_SQL}) q ORDER BY quantity DESC, product_id ASC, model ASC NULLS FIRST
"""

STREAM_TOPIC_COUNTS_SQL = """
SELECT topic, count(*) AS messages FROM topic_messages
WHERE topic IN ('bikes', 'bikeshops', 'orders') GROUP BY topic
"""

STREAM_LOAD_ORDER_LINES_SQL = LOAD_ORDER_LINES_SQL

STREAM_DAILY_QUANTITY_SQL = f"""
SELECT order_date, CAST(sum(quantity) AS BIGINT) AS quantity FROM ({LOAD_ORDER_LINES_SQL}) o
WHERE order_date IS NOT NULL GROUP BY 1
"""

STREAM_QUANTITY_BY_YEAR_SQL = f"""
SELECT order_year, CAST(sum(quantity) AS BIGINT) AS quantity FROM ({LOAD_ORDER_LINES_SQL}) o
WHERE order_year IS NOT NULL GROUP BY 1
"""
