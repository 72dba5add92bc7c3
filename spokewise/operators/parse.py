"""Parse and validate topic payloads into the typed entity tables.

Each payload is one delimited source row. Validation follows one rule per
entity; a failing message gets the reason of its first failing check.

``on_error`` picks what happens to invalid messages:

* ``"fail"`` (default) -- the first invalid message fails the job. The check
  is a ``raise_error`` inside the row filter, so no optimisation can prune it.
* ``"drop"`` -- invalid messages are left out.

The same functions work on batch and streaming DataFrames: they are plain
projections and filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.functions.coordinates import coordinate_is_valid, parse_coordinate
from spokewise.functions.dates import DATE_SHAPES, date_parts, is_blank, parse_order_date
from spokewise.functions.fields import field, split_fields
from spokewise.functions.numbers import parse_integer, parse_price

_FIELDS = "_fields"
_REASON = "reason"

# Rejection reasons, in the order the checks run.
TOO_SHORT = "too_short"
BAD_ORDER_ID = "bad_order_id"
BAD_DATE = "bad_date"
BAD_QUANTITY = "bad_quantity"
BAD_PRICE = "bad_price"
BAD_LATITUDE = "bad_latitude"
BAD_LONGITUDE = "bad_longitude"


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text; other broker columns are kept as they are."""
    cols = []
    for name in messages.columns:
        if name in ("key", "value"):
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.col(name))
    return messages.select(*cols)


def route_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Keep one topic's messages (exact name)."""
    return messages.where(F.col("topic") == F.lit(topic))


def _text_value(messages: DataFrame) -> Column:
    value_type = dict(messages.dtypes)["value"]
    return F.col("value").cast("string") if value_type == "binary" else F.col("value")


def _with_fields(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_text", _text_value(messages)).withColumn(
        _FIELDS, split_fields(F.col("_text"))
    )


def keep_rows(df: DataFrame, columns: list[str], keep: Column) -> DataFrame:
    """``columns`` of the rows where ``keep`` is true.

    The rows go through a generator of zero or one element rather than a
    ``Filter``. A filter over parsed columns would be pushed below the
    projection that parses them, and the optimizer would then copy the whole
    parsing expression into the condition, evaluating it once per reference.
    Through the generator, every payload is split and parsed exactly once.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.filter(F.array(row), lambda _: keep)))


def _apply_policy(checked: DataFrame, entity: str, columns: list[str], on_error: str) -> DataFrame:
    if on_error == "drop":
        return keep_rows(checked, columns, F.col(_REASON).isNull())
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    failure = F.raise_error(
        F.concat(
            F.lit(f"invalid {entity} payload ("),
            F.col(_REASON),
            F.lit("): "),
            F.col("_text"),
        )
    )
    keep = F.when(F.col(_REASON).isNull(), F.lit(True)).otherwise(failure)
    return keep_rows(checked, columns, keep)


def _order_columns(fields: Column, date_shapes) -> dict[str, Column]:
    date_text = field(fields, 3)
    return {
        "row_index": field(fields, 0),
        "order_id": parse_integer(field(fields, 1)),
        "order_line": field(fields, 2),
        "order_ts": parse_order_date(date_text, date_shapes),
        "customer_id": field(fields, 4),
        "product_id": field(fields, 5),
        "quantity": parse_integer(field(fields, 6)),
        "_date_text": date_text,
    }


def check_orders(messages: DataFrame, date_shapes=DATE_SHAPES) -> DataFrame:
    """Typed order columns plus ``reason`` (null when the message is valid).

    ``date_shapes`` lists the accepted date shapes (see
    ``functions.dates.DATE_SHAPES``).
    """
    base = _with_fields(messages)
    columns = _order_columns(F.col(_FIELDS), date_shapes)
    typed = base.select("*", *[c.alias(n) for n, c in columns.items()])
    return typed.withColumn(_REASON, _order_reason({n: F.col(n) for n in columns}))


def _order_reason(columns: dict[str, Column]) -> Column:
    return (
        F.when(F.size(_FIELDS) < len(schemas.ORDER_FIELDS), F.lit(TOO_SHORT))
        .when(columns["order_id"].isNull(), F.lit(BAD_ORDER_ID))
        .when(columns["order_ts"].isNull() & ~is_blank(columns["_date_text"]), F.lit(BAD_DATE))
        .when(columns["quantity"].isNull(), F.lit(BAD_QUANTITY))
    )


def check_products(messages: DataFrame) -> DataFrame:
    base = _with_fields(messages)
    f = F.col(_FIELDS)
    typed = base.select(
        "*",
        *[field(f, i).alias(n) for i, n in enumerate(schemas.PRODUCT_FIELDS[:5])],
        parse_price(field(f, 5)).alias("price"),
    )
    return typed.withColumn(_REASON, _product_reason(F.col("price")))


def _product_reason(price: Column) -> Column:
    return F.when(F.size(_FIELDS) < len(schemas.PRODUCT_FIELDS), F.lit(TOO_SHORT)).when(price.isNull(), F.lit(BAD_PRICE))


def check_shops(messages: DataFrame) -> DataFrame:
    base = _with_fields(messages)
    f = F.col(_FIELDS)
    lat_text, lon_text = field(f, 4), field(f, 5)
    typed = base.select(
        "*",
        *[field(f, i).alias(n) for i, n in enumerate(schemas.SHOP_FIELDS[:4])],
        parse_coordinate(lat_text).alias("latitude"),
        parse_coordinate(lon_text).alias("longitude"),
        coordinate_is_valid(lat_text).alias("_lat_ok"),
        coordinate_is_valid(lon_text).alias("_lon_ok"),
    )
    return typed.withColumn(_REASON, _shop_reason(F.col("_lat_ok"), F.col("_lon_ok")))


def _shop_reason(latitude_ok: Column, longitude_ok: Column) -> Column:
    return (
        F.when(F.size(_FIELDS) < len(schemas.SHOP_FIELDS), F.lit(TOO_SHORT))
        .when(~latitude_ok, F.lit(BAD_LATITUDE))
        .when(~longitude_ok, F.lit(BAD_LONGITUDE))
    )


def with_date_parts(order_lines: DataFrame) -> DataFrame:
    order_date, order_year = date_parts(F.col("order_ts"))
    return order_lines.withColumn("order_date", order_date).withColumn("order_year", order_year)


def parse_orders(messages: DataFrame, on_error: str = "fail", date_shapes=DATE_SHAPES) -> DataFrame:
    """Order-lines table with date parts from orders payloads."""
    columns = [f.name for f in schemas.ORDER_LINES.fields]
    typed = _apply_policy(check_orders(messages, date_shapes), "orders", columns, on_error)
    return with_date_parts(typed)


def parse_products(messages: DataFrame, on_error: str = "fail") -> DataFrame:
    """Product table from bikes payloads; text fields are kept verbatim."""
    columns = [f.name for f in schemas.PRODUCTS.fields]
    return _apply_policy(check_products(messages), "bikes", columns, on_error)


def parse_shops(messages: DataFrame, on_error: str = "fail") -> DataFrame:
    """Shop table with numeric coordinates from bikeshops payloads."""
    columns = [f.name for f in schemas.SHOPS.fields]
    return _apply_policy(check_shops(messages), "bikeshops", columns, on_error)


def _rejects(checked: DataFrame) -> DataFrame:
    labelled = checked.withColumn("value", F.col("_text"))
    return keep_rows(labelled, ["partition", "offset", "value", _REASON], F.col(_REASON).isNotNull())


def order_rejects(messages: DataFrame, date_shapes=DATE_SHAPES) -> DataFrame:
    """Invalid orders messages with partition, offset, value and reason."""
    return _rejects(check_orders(messages, date_shapes))


def product_rejects(messages: DataFrame) -> DataFrame:
    return _rejects(check_products(messages))


def shop_rejects(messages: DataFrame) -> DataFrame:
    return _rejects(check_shops(messages))


def all_rejects(messages: DataFrame, date_shapes=DATE_SHAPES) -> DataFrame:
    """``(topic, partition, offset, value, reason)`` of invalid messages of all three topics.

    One pass over the messages: each is checked by the rules of its own topic only.
    """
    fields = F.col(_FIELDS)
    reasons = {
        schemas.ORDERS_TOPIC: _order_reason(_order_columns(fields, date_shapes)),
        schemas.PRODUCTS_TOPIC: _product_reason(parse_price(field(fields, 5))),
        schemas.SHOPS_TOPIC: _shop_reason(coordinate_is_valid(field(fields, 4)), coordinate_is_valid(field(fields, 5))),
    }
    reason = F.coalesce(*(F.when(F.col("topic") == topic, found) for topic, found in reasons.items()))
    known = messages.where(F.col("topic").isin(*reasons))
    checked = _with_fields(known).select("topic", "partition", "offset", F.col("_text").alias("value"), reason.alias(_REASON))
    return keep_rows(checked, checked.columns, F.col(_REASON).isNotNull())
