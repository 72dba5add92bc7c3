"""Declared schemas of messages, landing rows and the typed entities."""

from pyspark.sql import types as T

# One broker message, as a Kafka source yields it.
BROKER_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A message in a file-based topic log written by the publisher.
TOPIC_LOG = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("publish_id", T.StringType()),
    ]
)

# What the landing job reports of a micro-batch, per topic partition. A batch that
# crashed has no commit time.
LANDING_PROGRESS = T.StructType(
    [
        T.StructField("progress_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# A landed row: headerless comma CSV of key, value and topic as text.
LANDING_ENVELOPE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)

# A message landed after the landing streams had skipped it.
RECOVERED_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# A delimited export file, shaped like a binary-file listing.
EXPORT_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("category1", T.StringType()),
        T.StructField("category2", T.StringType()),
        T.StructField("frame", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
    ]
)

SHOPS = T.StructType(
    [
        T.StructField("shop_id", T.StringType()),
        T.StructField("shop_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("row_index", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_line", T.StringType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
    ]
)

# Order lines with the calendar parts the reports group by.
ORDER_LINES_WITH_PARTS = T.StructType(
    ORDER_LINES.fields
    + [
        T.StructField("order_date", T.DateType()),
        T.StructField("order_year", T.IntegerType()),
    ]
)

# Field names of each payload, in their position order.
ORDER_FIELDS = (
    "row_index",
    "order_id",
    "order_line",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
)
PRODUCT_FIELDS = ("product_id", "model", "category1", "category2", "frame", "price")
SHOP_FIELDS = ("shop_id", "shop_name", "city", "state", "latitude", "longitude")

# Topic names the exports are published to and the landing job subscribes to.
ORDERS_TOPIC = "orders"
PRODUCTS_TOPIC = "bikes"
SHOPS_TOPIC = "bikeshops"
SUBSCRIBED_TOPICS = (PRODUCTS_TOPIC, SHOPS_TOPIC, ORDERS_TOPIC)
