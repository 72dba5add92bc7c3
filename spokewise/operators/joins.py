"""Left outer equi-joins of order data with the product and shop dimensions.

Keys are compared as exact strings: case, spaces and leading zeros matter,
and '' is an ordinary key. A key matching k dimension rows gives k rows; an
unmatched key keeps one row with null attributes.

Spark chooses how to join: it broadcasts a side whose size in bytes is under
``spark.sql.autoBroadcastJoinThreshold``, checked again at run time by adaptive
execution, and otherwise shuffles both and splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokewise import schemas

PRODUCT_ATTRIBUTES = ["model", "category1", "category2", "frame", "price"]
SHOP_ATTRIBUTES = ["shop_name", "city", "state", "latitude", "longitude"]


def join_orders_products(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its product attributes."""
    order_cols = [f.name for f in schemas.ORDER_LINES.fields]
    extra = [c for c in order_lines.columns if c not in order_cols]
    joined = order_lines.join(products, "product_id", "left")
    return joined.select(*order_cols, *extra, *PRODUCT_ATTRIBUTES)


def join_product_totals(totals: DataFrame, products: DataFrame, attributes=None) -> DataFrame:
    """Per-product totals with product attributes, joined after summing."""
    attributes = PRODUCT_ATTRIBUTES if attributes is None else list(attributes)
    return totals.join(products.select("product_id", *attributes), "product_id", "left")


def join_shop_totals(totals: DataFrame, shops: DataFrame, attributes=None) -> DataFrame:
    """Per-shop-key totals with shop name and location, joined after summing."""
    attributes = SHOP_ATTRIBUTES if attributes is None else list(attributes)
    return totals.join(shops.select("shop_id", *attributes), "shop_id", "left")
