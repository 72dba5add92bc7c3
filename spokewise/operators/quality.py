"""Data-quality checks on order lines, catalog rows and message payloads.

Republishing and repeated exports leave exact copies behind; these
operators find them, along with product ids the catalog does not know and
category names that differ only in case or surrounding spaces. Each is a
single grouped aggregate (plus one anti join after aggregation), so the
work partitions by the grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.operators.parse import check_orders, keep_rows
from spokewise.session import STREAMED_PARTS


def duplicate_rows(df: DataFrame, columns: list[str], copies: str = "copies") -> DataFrame:
    """Distinct rows occurring at least twice (nulls compare equal), with a count.

    Most rows occur once, so counting them where they are read would only fill that
    task's memory. They are dealt out first, and each part is counted on its own.
    """
    return (
        df.repartition(STREAMED_PARTS, *columns)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(copies))
        .where(F.col(copies) >= 2)
    )


def duplicate_order_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines stored more than once, compared on all seven columns."""
    return duplicate_rows(order_lines, [f.name for f in schemas.ORDER_LINES.fields])


def duplicate_catalog_ids(products: DataFrame) -> DataFrame:
    """Product ids with several catalog rows.

    ``distinct_rows`` compares whole rows with nulls equal; ``prices`` counts
    distinct prices with a null price as one more value.
    """
    columns = [f.name for f in schemas.PRODUCTS.fields]
    per_row = products.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("product_id")
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            (
                F.countDistinct("price")
                + F.max(F.when(F.col("price").isNull(), 1).otherwise(0))
            ).alias("prices"),
        )
        .where(F.col("rows") >= 2)
        .select("product_id", F.col("rows").cast("bigint"), "distinct_rows", F.col("prices").cast("bigint"))
    )


def unmatched_product_ids(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order-line product ids that equal no catalog id, with lines and units.

    Lines are reduced to one row per product id before the anti join.
    """
    totals = order_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")
    )
    known = products.select("product_id").distinct()
    return totals.join(known, "product_id", "left_anti")


def unmatched_shop_keys(
    order_lines: DataFrame, shops: DataFrame, shop_key: str = "order_line"
) -> DataFrame:
    """Shop keys of order lines that equal no shop id, with lines and units.

    The shop reports join on the same key, so these units appear in no
    shop's total and on no heat-map point. As with product ids, lines are
    reduced to one row per key before the anti join.
    """
    totals = order_lines.groupBy(F.col(shop_key).alias("shop_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")
    )
    known = shops.select("shop_id").distinct()
    return totals.join(known, "shop_id", "left_anti")


def normalized_key(text: Column) -> Column:
    """Text without outer white space (any Unicode space), lower-cased."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def category_spellings(products: DataFrame) -> DataFrame:
    """Per normalised top category: raw spellings and catalog rows."""
    keyed = products.select(normalized_key(F.col("category1")).alias("category_key"), "category1")
    return keyed.groupBy("category_key").agg(
        F.countDistinct("category1").alias("spellings"),
        F.count(F.lit(1)).alias("products"),
    )


def republished_payloads(messages: DataFrame, topic: str = schemas.ORDERS_TOPIC) -> DataFrame:
    """Payloads carried by two or more messages of a topic (exact bytes)."""
    return (
        messages.where(F.col("topic") == topic)
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .where(F.col("copies") >= 2)
        .select(F.col("value").cast("string").alias("value"), "copies", "first_ts", "last_ts")
    )


def late_arrivals(messages: DataFrame, late_days: int = 30) -> DataFrame:
    """Per month of publication: valid dated orders messages and late ones.

    A message is late when it was published more than ``late_days`` days
    after its order date. Publication dates are UTC calendar dates of the
    message timestamp, whatever the session time zone.
    """
    checked = check_orders(messages.where(F.col("topic") == schemas.ORDERS_TOPIC))
    valid = keep_rows(
        checked,
        ["order_ts", "quantity", "timestamp"],
        F.col("reason").isNull() & F.col("order_ts").isNotNull(),
    )
    published = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    lag = F.datediff(published, F.to_date("order_ts"))
    late = lag > late_days
    return (
        valid.select(F.trunc(published, "month").alias("publish_month"), lag.alias("_lag"), late.alias("_late"), "quantity")
        .groupBy("publish_month")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("_late"), 1)).alias("late_messages"),
            F.coalesce(F.sum(F.when(F.col("_late"), F.col("quantity"))), F.lit(0)).alias("late_quantity"),
            F.max("_lag").alias("max_lag_days"),
        )
    )
