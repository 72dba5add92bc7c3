"""Encode typed rows as topic messages (the reverse of ``parse``).

Every field is written verbatim and joined with ';'. A null text field is
written as an empty field rather than skipped, so no field ever shifts
position (``concat_ws`` would drop it). Numbers use plain digits, times use
``yyyy-MM-dd HH:mm:ss`` and coordinates use a decimal comma, as the export
files write them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.functions.coordinates import plain_decimal_comma


def encode_fields(fields: list[Column], sep: str = ";") -> Column:
    """Join fields with ``sep``, writing nulls as empty fields."""
    return F.array_join(F.array(*[f.cast("string") for f in fields]), sep, "")


def _messages(rows: DataFrame, value: Column, topic: str, key: Column | None) -> DataFrame:
    key_col = F.lit("key") if key is None else key.cast("string")
    return rows.select(
        key_col.alias("key"), value.alias("value"), F.lit(topic).alias("topic")
    )


def order_time_text(order_ts: Column) -> Column:
    # The text form of a timestamp_ntz starts with 'yyyy-MM-dd HH:mm:ss';
    # casting needs no time zone, unlike date_format.
    return F.substring(order_ts.cast("string"), 1, 19)


def encode_orders(order_lines: DataFrame, key: Column | None = None) -> DataFrame:
    """One orders-topic message per order line, repeats kept."""
    value = encode_fields(
        [
            F.col("row_index"),
            F.col("order_id"),
            F.col("order_line"),
            order_time_text(F.col("order_ts")),
            F.col("customer_id"),
            F.col("product_id"),
            F.col("quantity"),
        ]
    )
    return _messages(order_lines, value, schemas.ORDERS_TOPIC, key)


def encode_products(products: DataFrame, key: Column | None = None) -> DataFrame:
    """One bikes-topic message per product row; price with two decimals."""
    value = encode_fields([F.col(c) for c in schemas.PRODUCT_FIELDS])
    return _messages(products, value, schemas.PRODUCTS_TOPIC, key)


def encode_shops(shops: DataFrame, key: Column | None = None) -> DataFrame:
    """One bikeshops-topic message per shop row; decimal-comma coordinates."""
    value = encode_fields(
        [F.col(c) for c in schemas.SHOP_FIELDS[:4]]
        + [plain_decimal_comma(F.col("latitude")), plain_decimal_comma(F.col("longitude"))]
    )
    return _messages(shops, value, schemas.SHOPS_TOPIC, key)
