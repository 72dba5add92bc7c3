"""The dashboard's reports as lazy DataFrame functions.

Each function takes typed order lines (and, where needed, the product or
shop table) and returns a DataFrame; nothing is collected. Ranged reports
take inclusive ``start`` and ``end`` bounds (see ``operators.ranges``).

Order lines are never shuffled whole on their way to a dimension. Yearly
reports join them in every task to a broadcast per-product table, once its
size is checked, and reduce them to one row per year before the shuffle.
Ranged reports first reduce lines to one row per key, with map-side partial
aggregation, and join the totals. A customer or product holding a large
share of all lines therefore never lands in one task. Sums over a catalog
that repeats an id stay exact because the catalog is summed per id first,
or its repeated rows multiply after the reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.calendar import fill_gaps
from spokewise.operators.joins import (
    join_product_totals,
    join_shop_totals,
)
from spokewise.operators.ranges import filter_date_range, in_date_range
from spokewise.operators.ranking import top_k, top_k_per_group, top_k_ranked

DASHBOARD_SHOP_KEY = "order_line"


def _year(col: str = "order_ts"):
    return F.year(col).alias("order_year")


def _dated(order_lines: DataFrame) -> DataFrame:
    return order_lines.where(F.col("order_ts").isNotNull())


def quantity_by_year(order_lines: DataFrame) -> DataFrame:
    """Units per calendar year; lines without a date form no group."""
    return (
        _dated(order_lines)
        .groupBy(_year())
        .agg(F.sum("quantity").alias("quantity"))
        .orderBy("order_year")
    )


def quantity_by_year_from_totals(year_product_totals: DataFrame) -> DataFrame:
    """``quantity_by_year`` from (order_year, product_id, ..., quantity) totals."""
    return (
        year_product_totals.groupBy("order_year")
        .agg(F.sum("quantity").alias("quantity"))
        .orderBy("order_year")
    )


def _year_product_totals(order_lines: DataFrame) -> DataFrame:
    return (
        _dated(order_lines)
        .groupBy(_year(), "product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"))
    )


def _catalog_price_sums(products: DataFrame) -> DataFrame:
    # Summing the prices of all catalog rows of an id is the same as joining
    # every row and summing afterwards; null prices add nothing.
    return products.groupBy("product_id").agg(
        F.sum("price").alias("_price_sum"), F.count(F.lit(1)).alias("_rows")
    )


def price_by_year(
    order_lines: DataFrame,
    products: DataFrame,
    weighted: bool = False,
) -> DataFrame:
    """Sum of catalog unit prices per year over the left join.

    By default each joined row adds its unit price once, whatever the
    quantity, as the dashboard's chart does. ``weighted=True`` multiplies by
    quantity, which is revenue (see ``revenue_by_year``).

    Lines are first reduced to one row per year and product, within each task
    before any shuffle, and those totals are joined to the catalog.
    """
    return price_by_year_from_totals(_year_product_totals(order_lines), products, weighted)


def price_by_year_from_totals(year_product_totals: DataFrame, products: DataFrame, weighted: bool = False) -> DataFrame:
    """``price_by_year`` from (order_year, product_id, lines, quantity) totals."""
    joined = year_product_totals.join(_catalog_price_sums(products), "product_id", "left")
    return _price_sums_per_year(joined, F.col("quantity") if weighted else F.col("lines"), weighted)


def _price_sums_per_year(joined: DataFrame, weight, weighted: bool) -> DataFrame:
    name, out_type = ("revenue", "decimal(38,2)") if weighted else ("price", "decimal(28,2)")
    return (
        joined.groupBy("order_year")
        .agg(F.coalesce(F.sum(weight * F.col("_price_sum")), F.lit(0)).cast(out_type).alias(name))
        .orderBy("order_year")
    )


def revenue_by_year(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog price times quantity per year over the left join."""
    return price_by_year(order_lines, products, weighted=True)


def _year_category_rows(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """(order_year, category1, price, quantity) per product and year.

    Catalog rows are not merged: a product with k rows contributes k times.
    """
    return join_product_totals(_year_product_totals(order_lines), products, ["category1", "price"])


def quantity_by_year_category(
    order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Units per (year, category1); unmatched lines under a null category."""
    joined = _year_category_rows(order_lines, products)
    return (
        joined.groupBy("order_year", "category1")
        .agg(F.sum("quantity").alias("quantity"))
        .orderBy("order_year", F.col("category1").asc_nulls_first())
    )


def revenue_by_year_category(
    order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Revenue per (year, category1); 0 where every price is null."""
    joined = _year_category_rows(order_lines, products)
    return (
        joined.groupBy("order_year", "category1")
        .agg(
            F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0))
            .cast("decimal(38,2)")
            .alias("revenue")
        )
        .orderBy("order_year", F.col("category1").asc_nulls_first())
    )


def quantity_by_key(order_lines: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    return order_lines.groupBy(F.col(key).alias(alias or key)).agg(
        F.sum("quantity").alias("quantity")
    )


def quantity_by_customer(order_lines: DataFrame, start=None, end=None) -> DataFrame:
    """Units per customer id in the range."""
    return quantity_by_key(filter_date_range(order_lines, start, end), "customer_id")


def quantity_by_product(order_lines: DataFrame, start=None, end=None) -> DataFrame:
    """Units per product id in the range, known to the catalog or not."""
    return quantity_by_key(filter_date_range(order_lines, start, end), "product_id")


def quantity_by_shop(
    order_lines: DataFrame, start=None, end=None, shop_key: str = DASHBOARD_SHOP_KEY
) -> DataFrame:
    """Units per shop key in the range.

    The dashboard reads the order line number as the shop id; pass
    ``shop_key="customer_id"`` to read the customer id instead.
    """
    return quantity_by_key(filter_date_range(order_lines, start, end), shop_key, "shop_id")


def daily_quantity(order_lines: DataFrame, start=None, end=None) -> DataFrame:
    """Units per day in the range, empty days filled with 0."""
    daily = quantity_by_key(
        filter_date_range(order_lines, start, end).withColumn("order_date", F.to_date("order_ts")),
        "order_date",
    )
    return daily_quantity_from_totals(daily)


def daily_quantity_from_totals(daily: DataFrame) -> DataFrame:
    """Gap-filled series from (order_date, quantity) totals."""
    return fill_gaps(daily, "order_date", "quantity", step="day")


def monthly_quantity(order_lines: DataFrame, start=None, end=None) -> DataFrame:
    """Units per calendar month in the range, empty months filled with 0."""
    monthly = quantity_by_key(
        filter_date_range(order_lines, start, end).withColumn(
            "month", F.trunc(F.to_date("order_ts"), "month")
        ),
        "month",
    )
    return fill_gaps(monthly, "month", "quantity", step="month")


def category_quantity(order_lines: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """Units per (category1, category2) over the joined lines in the range."""
    totals = quantity_by_product(order_lines, start, end)
    joined = join_product_totals(totals, products, ["category1", "category2"])
    return (
        joined.groupBy("category1", "category2")
        .agg(F.sum("quantity").alias("quantity"))
        .orderBy(F.col("category1").asc_nulls_first(), F.col("category2").asc_nulls_first())
    )


def product_totals_with_attributes(order_lines: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """Units per product in the range with its catalog attributes."""
    return join_product_totals(quantity_by_product(order_lines, start, end), products).select(
        "product_id", "quantity", "model", "category1", "category2", "frame", "price"
    )


def _product_order():
    return [
        F.col("quantity").desc(),
        F.col("product_id").asc(),
        F.col("model").asc_nulls_first(),
    ]


def top_products(order_lines: DataFrame, products: DataFrame, start=None, end=None, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products of the range, labelled by model."""
    return top_products_from_totals(quantity_by_product(order_lines, start, end), products, n)


def top_products_from_totals(totals: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """``top_products`` from (product_id, quantity) totals."""
    joined = join_product_totals(totals, products, ["model"])
    return top_k(joined, n, _product_order()).select("product_id", "model", "quantity")


def top_products_per_category(
    order_lines: DataFrame, products: DataFrame, start=None, end=None, n: int = 3
) -> DataFrame:
    """The ``n`` best-selling products of each top category in the range."""
    joined = join_product_totals(
        quantity_by_product(order_lines, start, end), products, ["model", "category1"]
    )
    return (
        top_k_per_group(joined, ["category1"], n, _product_order())
        .select("category1", "rank", "product_id", "model", "quantity")
        .orderBy(F.col("category1").asc_nulls_first(), "rank")
    )


def top_customers(order_lines: DataFrame, start=None, end=None, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most units; ids tie-break as strings."""
    return top_customers_from_totals(quantity_by_customer(order_lines, start, end), n)


def top_customers_from_totals(totals: DataFrame, n: int = 10) -> DataFrame:
    """``top_customers`` from (customer_id, quantity) totals."""
    ranked = top_k_ranked(totals, n, [F.col("quantity").desc(), F.col("customer_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "customer_id", "quantity")


def shop_totals_with_location(
    order_lines: DataFrame, shops: DataFrame, start=None, end=None, shop_key: str = DASHBOARD_SHOP_KEY
) -> DataFrame:
    """Units per shop key in the range with shop name and location."""
    return join_shop_totals(quantity_by_shop(order_lines, start, end, shop_key), shops).select(
        "shop_id", "quantity", "shop_name", "city", "state", "latitude", "longitude"
    )


def top_shops(
    order_lines: DataFrame, shops: DataFrame, start=None, end=None, shop_key: str = DASHBOARD_SHOP_KEY, n: int = 10
) -> DataFrame:
    """The ``n`` shop keys with the most units, labelled by shop name."""
    return top_shops_from_totals(quantity_by_shop(order_lines, start, end, shop_key), shops, n)


def top_shops_from_totals(totals: DataFrame, shops: DataFrame, n: int = 10) -> DataFrame:
    """``top_shops`` from (shop_id, quantity) totals."""
    joined = join_shop_totals(totals, shops, ["shop_name"])
    order = [F.col("quantity").desc(), F.col("shop_id").asc(), F.col("shop_name").asc_nulls_first()]
    return top_k(joined, n, order).select("shop_id", "shop_name", "quantity")


def shop_density_points(
    order_lines: DataFrame,
    shops: DataFrame,
    start=None,
    end=None,
    shop_key: str = DASHBOARD_SHOP_KEY,
    weighted: bool = False,
) -> DataFrame:
    """Heat-map points, one per joined shop row.

    The weight is 1, as the dashboard draws it, or the key's units with
    ``weighted=True``. Unmatched keys keep null coordinates.
    """
    return shop_density_points_from_totals(quantity_by_shop(order_lines, start, end, shop_key), shops, weighted)


def shop_density_points_from_totals(totals: DataFrame, shops: DataFrame, weighted: bool = False) -> DataFrame:
    """``shop_density_points`` from (shop_id, quantity) totals."""
    located = join_shop_totals(totals, shops)
    weight = F.col("quantity") if weighted else F.lit(1).cast("bigint")
    return located.select("shop_id", "latitude", "longitude", weight.alias("weight"))


def quantity_by_city(
    order_lines: DataFrame, shops: DataFrame, start=None, end=None, shop_key: str = DASHBOARD_SHOP_KEY
) -> DataFrame:
    """Units per (city, state) of the joined shop rows in the range."""
    located = shop_totals_with_location(order_lines, shops, start, end, shop_key)
    return located.groupBy("city", "state").agg(F.sum("quantity").alias("quantity"))


def shop_density_grid(
    order_lines: DataFrame, shops: DataFrame, start=None, end=None, shop_key: str = "customer_id"
) -> DataFrame:
    """Shop points binned into one-degree cells with their point count and units."""
    located = shop_totals_with_location(order_lines, shops, start, end, shop_key).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return located.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("points"), F.sum("quantity").alias("quantity"))


# Grouping sets of the dashboard's totals, by name. "year_product" covers
# every dated line; the others only lines in the chosen date range.
DASHBOARD_TOTAL_SETS = {
    "year_product": ("order_year", "product_id"),
    "day": ("order_date",),
    "customer": ("customer_id",),
    "product": ("product_id",),
    "shop": ("shop_id",),
}
_TOTAL_KEYS = ("order_year", "order_date", "customer_id", "product_id", "shop_id")


def dashboard_totals(
    order_lines: DataFrame, start=None, end=None, shop_key: str = DASHBOARD_SHOP_KEY
) -> DataFrame:
    """Every total the dashboard's charts need, from one pass over the lines.

    One grouping-sets aggregation (one scan, partial aggregation per set
    before one shuffle) replaces a scan per chart. Each row carries the set
    it belongs to (``totals``, a key of ``DASHBOARD_TOTAL_SETS``), that
    set's key columns (the others are null), and ``all_lines`` /
    ``all_quantity`` over every dated line and ``lines`` / ``quantity`` over
    the lines in the date range. ``dashboard_total`` reads one set back.
    """
    keyed = _dated(order_lines).select(
        _year(),
        F.to_date("order_ts").alias("order_date"),
        "customer_id",
        "product_id",
        F.col(shop_key).alias("shop_id"),
        "quantity",
        in_date_range(start, end).alias("_in_range"),
    )
    # grouping_id() has one bit per key, the first key highest; a bit is set
    # when the key is not grouped in the row's set.
    set_name = None
    for name, keys in DASHBOARD_TOTAL_SETS.items():
        bits = sum(1 << (len(_TOTAL_KEYS) - 1 - i) for i, k in enumerate(_TOTAL_KEYS) if k not in keys)
        matches = F.grouping_id() == bits
        set_name = F.when(matches, name) if set_name is None else set_name.when(matches, name)
    in_range = F.col("_in_range")
    return keyed.groupingSets([list(keys) for keys in DASHBOARD_TOTAL_SETS.values()], *_TOTAL_KEYS).agg(
        set_name.alias("totals"),
        F.count(F.lit(1)).alias("all_lines"),
        F.sum("quantity").alias("all_quantity"),
        F.count(F.when(in_range, 1)).alias("lines"),
        F.sum(F.when(in_range, F.col("quantity"))).alias("quantity"),
    )


def dashboard_total(totals: DataFrame, name: str) -> DataFrame:
    """One set of ``dashboard_totals`` with its key columns.

    The year-product set keeps every dated line as (order_year, product_id,
    lines, quantity); the ranged sets keep the keys with lines in range as
    (key, quantity).
    """
    keys = list(DASHBOARD_TOTAL_SETS[name])
    rows = totals.where(F.col("totals") == name)
    if name == "year_product":
        return rows.select(*keys, F.col("all_lines").alias("lines"), F.col("all_quantity").alias("quantity"))
    return rows.where(F.col("lines") > 0).select(*keys, "quantity")


def top_products_per_year(order_lines: DataFrame, n: int = 5) -> DataFrame:
    totals = _dated(order_lines).groupBy(_year(), "product_id").agg(F.sum("quantity").alias("quantity"))
    order = [F.col("quantity").desc(), F.col("product_id").asc()]
    return (
        top_k_per_group(totals, ["order_year"], n, order)
        .select("order_year", "rank", "product_id", "quantity")
        .orderBy("order_year", "rank")
    )


def top_customers_per_year(order_lines: DataFrame, n: int = 3) -> DataFrame:
    totals = _dated(order_lines).groupBy(_year(), "customer_id").agg(F.sum("quantity").alias("quantity"))
    order = [F.col("quantity").desc(), F.col("customer_id").asc()]
    return (
        top_k_per_group(totals, ["order_year"], n, order)
        .select("order_year", "rank", "customer_id", "quantity")
        .orderBy("order_year", "rank")
    )


def monthly_top_products(order_lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The top-products report for every calendar month of the data.

    One pass groups by (month, product) and ranks within each month; every
    line falls in exactly one month and months without lines give no rows.
    """
    totals = (
        _dated(order_lines)
        .groupBy(F.trunc(F.to_date("order_ts"), "month").alias("month"), "product_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    joined = join_product_totals(totals, products, ["model"])
    return (
        top_k_per_group(joined, ["month"], n, _product_order())
        .select("month", "rank", "product_id", "model", "quantity")
        .orderBy("month", "rank")
    )


def year_over_year_quantity(order_lines: DataFrame) -> DataFrame:
    """Units per year beside the previous year's units and the change."""
    yearly = quantity_by_year(order_lines)
    before = Window.orderBy("order_year")
    follows = F.lag("order_year").over(before) == F.col("order_year") - 1
    return (
        yearly.withColumn("previous_quantity", F.when(follows, F.lag("quantity").over(before)))
        .withColumn("change", F.col("quantity") - F.col("previous_quantity"))
        .select("order_year", "quantity", "previous_quantity", "change")
        .orderBy("order_year")
    )


def customer_order_summary(order_lines: DataFrame) -> DataFrame:
    """Per customer: distinct orders, lines, units, first and last order time."""
    return order_lines.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.min("order_ts").alias("first_ts"),
        F.max("order_ts").alias("last_ts"),
    )


def _customer_months(order_lines: DataFrame) -> DataFrame:
    """Units per customer and month, with the customer's first month."""
    per_customer = (
        _dated(order_lines)
        .groupBy("customer_id", F.trunc(F.to_date("order_ts"), "month").alias("order_month"))
        .agg(F.sum("quantity").alias("quantity"))
    )
    return per_customer.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))


def customer_cohort_retention(order_lines: DataFrame) -> DataFrame:
    """Customers by the month of their first order, in each month they order.

    Lines without a time are left out. Months in which no customer of a cohort
    orders have no row.
    """
    return (
        _customer_months(order_lines)
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("quantity").alias("quantity"))
    )


def monthly_new_customer_units(order_lines: DataFrame) -> DataFrame:
    """Per calendar month, customers ordering for the first time and the rest.

    A customer is new in the month of its first dated order line and
    returning in every later month it orders in. Lines are first reduced to
    one row per (customer, month), so finding each customer's first month
    works on at most one row per month it ordered in, however many lines it
    has. The null customer id counts as one customer.
    """
    flagged = _customer_months(order_lines).withColumn("_new", F.col("order_month") == F.col("cohort_month"))
    new, returning = F.col("_new"), ~F.col("_new")
    return (
        flagged.groupBy("order_month")
        .agg(
            F.count(F.when(new, 1)).alias("new_customers"),
            F.coalesce(F.sum(F.when(new, F.col("quantity"))), F.lit(0)).alias("new_quantity"),
            F.count(F.when(returning, 1)).alias("returning_customers"),
            F.coalesce(F.sum(F.when(returning, F.col("quantity"))), F.lit(0)).alias("returning_quantity"),
        )
        .orderBy("order_month")
    )


def largest_orders(order_lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` orders with the most units; ties by order id."""
    totals = order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")
    )
    ranked = top_k_ranked(totals, n, [F.col("quantity").desc(), F.col("order_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "order_id", "lines", "quantity")
