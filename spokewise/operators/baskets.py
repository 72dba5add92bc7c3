"""Products that are bought in the same order."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import stored

ORDER_KEY = ["order_id", "customer_id", "order_ts"]
# Prefix trees take about a kilobyte of memory for each order.
ORDERS_PER_TASK = 50_000


def basket_counts(order_lines: DataFrame) -> DataFrame:
    """``(product_a, product_b, orders)``: orders that hold both products.

    A row with one product twice counts the orders that hold it, and the row of
    nulls counts all orders. Different orders can share an order id, so an order
    is known by its customer and time as well. The lines are grouped once; an
    order has few lines, so its pairs are few.
    """
    products = F.array_sort(F.collect_set("product_id"))
    orders = order_lines.groupBy(*ORDER_KEY).agg(products.alias("products"))
    pairs = F.flatten(
        F.transform(
            "products",
            lambda a, i: F.transform(
                F.slice("products", i + 1, F.size("products")),
                lambda b: F.struct(a.alias("product_a"), b.alias("product_b")),
            ),
        )
    )
    whole = F.array(F.struct(F.lit(None).cast("string").alias("product_a"), F.lit(None).cast("string").alias("product_b")))
    return (
        orders.select(F.inline(F.concat(whole, pairs)))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def products_ordered_together(counts: DataFrame) -> DataFrame:
    """Pairs of different products with their orders and lift.

    ``lift`` says how much more often than by chance both are in one order. The
    counts are read three times, so store them first.
    """
    single = counts.where(F.col("product_a") == F.col("product_b"))
    total = counts.where(F.col("product_a").isNull()).select(F.col("orders").cast("double").alias("_all"))
    with_a = single.select("product_a", F.col("orders").cast("double").alias("_a"))
    with_b = single.select("product_b", F.col("orders").cast("double").alias("_b"))
    return (
        counts.where(F.col("product_a") != F.col("product_b"))
        .join(with_a, "product_a")
        .join(with_b, "product_b")
        .crossJoin(total)  # one row
        .select("product_a", "product_b", "orders", (F.col("orders") * F.col("_all") / (F.col("_a") * F.col("_b"))).alias("lift"))
    )


def order_baskets(order_lines: DataFrame) -> DataFrame:
    """``(products)``: the different products of each order, without nulls."""
    return order_lines.groupBy(*ORDER_KEY).agg(F.collect_set("product_id").alias("products")).select("products")


def _with_frequent_pairs(baskets: DataFrame, products: DataFrame, needed: int, least_products: int) -> DataFrame:
    """``(products)``: the parts of the baskets that can hold a frequent set.

    ``products`` are the frequent ones. Any two products of a frequent set are a
    frequent pair, so a basket needs as many of these as the smallest set has.
    """
    # Numbered before they are unfolded, so the pairs of a basket share its number.
    numbered = baskets.select(F.monotonically_increasing_id().alias("basket"), F.sort_array("products").alias("products"))
    lines = numbered.select("*", F.posexplode("products").alias("place", "product_a"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    known = lines.join(products.withColumnRenamed("product", "product_a"), "product_a")
    pairs = known.select("basket", "product_a", F.explode(later).alias("product_b"))
    pairs = pairs.join(products.withColumnRenamed("product", "product_b"), "product_b")
    frequent = pairs.groupBy("product_a", "product_b").count().where(F.col("count") >= needed).drop("count")
    held = pairs.join(stored(frequent, "basket_pairs"), ["product_a", "product_b"]).groupBy("basket")
    parts = held.agg(F.count(F.lit(1)).alias("pairs"), F.collect_set("product_a").alias("a"), F.collect_set("product_b").alias("b"))
    return parts.where(F.col("pairs") >= math.comb(least_products, 2)).select(F.array_union("a", "b").alias("products"))


def frequent_baskets(baskets: DataFrame, least_products: int = 3, least_orders: int = 3, least_share: float = 1e-4) -> DataFrame:
    """``(products, orders)``: sets of products that many orders hold.

    A set counts if it has ``least_products`` and is held by ``least_orders``
    orders and by ``least_share`` of all orders. Most orders hold too few frequent
    pairs for such a set and are left out first. FP-growth deals the others over
    tasks by product, each with the part that precedes the product by frequency,
    so a popular product brings short parts. There are as many tasks as the orders
    need, so the trees of one task stay small. ``baskets`` is read several times, so
    store it first. A set of n products has 2**n parts that are all listed: orders
    of dozens of equal products that recur make the result itself very large.
    """
    large = F.size("products") >= least_products
    lines = baskets.select(large.alias("large"), F.posexplode_outer("products").alias("place", "product"))
    first = F.coalesce("place", F.lit(0)) == 0
    counts = stored(lines.groupBy("product").agg(F.count_if("large").alias("large"), F.count_if(first).alias("orders")), "basket_products")
    needed = max(least_orders, math.ceil((counts.agg(F.sum("orders")).first()[0] or 0) * least_share))
    likely = baskets.where(large).select("products")
    if least_products > 1:
        products = stored(counts.where(F.col("large") >= needed).select("product"), "frequent_products")
        likely = stored(_with_frequent_pairs(likely, products, needed, least_products), "likely_baskets")
    # Half an order below the limit, so that rounding cannot raise it.
    orders = likely.count()
    support = min(1.0, (needed - 0.5) / max(1, orders))
    tasks = max(1, math.ceil(orders / ORDERS_PER_TASK))
    # Dealt by place, so that equal orders do not meet in one task.
    dealt = likely.select("products", F.monotonically_increasing_id().alias("_place")).repartition(tasks, "_place")
    found = FPGrowth(itemsCol="products", minSupport=support, numPartitions=tasks).fit(dealt).freqItemsets
    return found.where((F.size("items") >= least_products) & (F.col("freq") >= needed)).select(
        F.array_sort("items").alias("products"), F.col("freq").alias("orders")
    )
