"""The order table: listing, single pages and a full paged export.

Pages follow one stable total order: order id, then the row index by length
and then by text (numeric strings sort numerically, '9' before '10'), then
customer, product, quantity and date with nulls first. Rows equal in all of
these are equal in every listed column, so the order is total on output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.dates import date_parts
from spokewise.session import ensure_checkpoint_dir

LISTING_COLUMNS = [
    "row_index",
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "order_date",
    "order_year",
]


def order_listing(order_lines: DataFrame) -> DataFrame:
    """Every order line with date parts, hiding order time and line number."""
    order_date, order_year = date_parts(F.col("order_ts"))
    return order_lines.select(
        "row_index",
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        order_date.alias("order_date"),
        order_year.alias("order_year"),
    )


def listing_order():
    return [
        F.col("order_id").asc_nulls_first(),
        F.length("row_index").asc_nulls_first(),
        F.col("row_index").asc_nulls_first(),
        F.col("customer_id").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
        F.col("quantity").asc_nulls_first(),
        F.col("order_date").asc_nulls_first(),
    ]


def order_page(
    order_lines: DataFrame, page: int = 0, size: int = 10, numbered: bool = False
) -> DataFrame:
    """One page (counted from 0) with 1-based ``position`` over the listing.

    Planned as a top-k with offset: every task keeps ``(page + 1) * size`` rows,
    which suits pages near the start. ``numbered=True`` takes the page from
    ``order_page_walk`` instead, which numbers the whole listing with a sort that
    can spill; use it for deep pages. Both give the same rows and positions.
    """
    if numbered:
        walked = order_page_walk(order_lines, size=size)
        return walked.where(F.col("page") == page).select("position", *LISTING_COLUMNS).orderBy("position")
    order = listing_order()
    rows = order_listing(order_lines).orderBy(*order).offset(page * size).limit(size)
    position = (F.row_number().over(Window.orderBy(*order)) + F.lit(page * size)).cast("bigint")
    return rows.select(position.alias("position"), *LISTING_COLUMNS).orderBy("position")


def order_page_walk(order_lines: DataFrame, size: int = 1000) -> DataFrame:
    """The whole listing with ``page`` and ``position``, as reading every page.

    Reading page after page until a short page is the same as numbering the
    sorted listing once, which is what happens here: the listing is range
    partitioned and sorted, each row gets its place inside its partition,
    and per-partition counts (one row per partition) give the offsets. The
    numbered listing is checkpointed so both uses see the same partitioning.
    The offsets are joined by broadcast, which keeps the sorted partitions in
    place, so rows come out in listing order without a second sort.
    """
    ensure_checkpoint_dir(order_lines.sparkSession)
    # Rows equal in every sort key are copies of one listing row, so their
    # relative order is free. Their read position breaks the tie, so the
    # range partitioner can spread many copies over several tasks instead of
    # sending all of them to one.
    order = listing_order() + [F.col("_read_at").asc()]
    numbered = (
        order_listing(order_lines)
        .withColumn("_read_at", F.monotonically_increasing_id())
        .orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id holds the partition id in its upper bits and
    # the row number within the partition in the lower 33 bits.
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    position = (F.col("_offset") + local + 1).cast("bigint")
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .select(
            F.floor((position - 1) / size).cast("bigint").alias("page"),
            position.alias("position"),
            *LISTING_COLUMNS,
        )
    )
