"""Products that customers buy one after another, from purchase to purchase."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import stored


def _changed(rows: pa.RecordBatch, column: str) -> np.ndarray:
    """Whether each row but the first differs from the row before it."""
    values = rows.column(column)
    now, before = values[1:], values[:-1]
    differs = pc.fill_null(pc.not_equal(now, before), False)
    return pc.or_(differs, pc.xor(pc.is_null(now), pc.is_null(before))).to_numpy(zero_copy_only=False)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the purchases of sorted lines from 0, without repeated rows.

    ``first`` is the number of the customer's first purchase in this part. Only the
    first and the last row have an ``edge``, so a reader of these skips the pages
    between them. One row ``leads`` each purchase.
    """
    part, place, first, last, waiting = TaskContext.get().partitionId(), -1, -1, None, None

    def numbered(kept: pa.RecordBatch, *columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(kept.num_rows, part, np.int32)), *map(pa.array, columns), kept.column("customer_id"), kept.column("product_id")],
            ["part", "edge", "place", "first", "leads", "customer_id", "product"],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if last is None else pa.concat_batches([last, batch])
        start = [True] if last is None else []
        customer = np.concatenate([start, _changed(rows, "customer_id")]).astype(bool)
        purchase = customer | np.concatenate([start, _changed(rows, "order_ts")]).astype(bool)
        new = purchase | np.concatenate([start, _changed(rows, "product_id")]).astype(bool)
        places = place + np.cumsum(purchase)
        firsts = np.maximum.accumulate(np.where(customer, places, first))
        place, first, last = int(places[-1]), int(firsts[-1]), batch.slice(batch.num_rows - 1)
        if new.any():
            edge = np.zeros(new.sum(), bool)
            edge[0] = waiting is None
            if waiting:
                yield numbered(*waiting)
            waiting = batch.filter(pa.array(new)), edge, places[new], firsts[new], purchase[new]
    if waiting:
        waiting[1][-1] = True
        yield numbered(*waiting)


def numbered_purchases(order_lines: DataFrame) -> DataFrame:
    """``(step, customer, product, starts)``: what was bought, in order of customer and time.

    All dated lines of a customer with one time are one purchase. A purchase and the
    next one of its customer have neighbouring steps, and ``customer`` is the step of the
    customer's first purchase. ``starts`` holds for one row of each customer. One
    range-partitioned sort numbers all purchases, so a customer with many of them
    spreads over tasks. A purchase may hold a null product.
    """
    dated = order_lines.where(F.col("order_ts").isNotNull() & F.col("customer_id").isNotNull())
    lines = dated.select("customer_id", "order_ts", "product_id").repartitionByRange("customer_id", "order_ts")
    types = dict(lines.dtypes)
    schema = f"part int, edge boolean, place long, first long, leads boolean, customer_id {types['customer_id']}, product {types['product_id']}"
    placed = stored(lines.sortWithinPartitions(*lines.columns).mapInArrow(_places, schema), "purchases")
    ends = placed.where("edge").groupBy("part").agg(F.max("place"), F.max("first"), F.min("customer_id"), F.max("customer_id"))
    # A customer whose purchases go on in the next part keeps the number from this one.
    offsets, total, number, previous = [], 0, 0, None
    for part, place, first, lowest, highest in sorted(ends.collect()):
        going_on = number if lowest == previous else total
        offsets.append((part, total, going_on))
        number, previous = total + first if first else going_on, highest
        total += place + 1
    names = ["part", "before", "going_on"]
    kinds = [pa.int32(), pa.int64(), pa.int64()]
    columns = zip(*offsets) if offsets else [[]] * 3
    offsets = order_lines.sparkSession.createDataFrame(pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names))
    step = F.col("place") + F.col("before")
    customer = F.when(F.col("first") == 0, F.col("going_on")).otherwise(F.col("first") + F.col("before"))
    return placed.join(F.broadcast(offsets), "part").select(
        step.alias("step"), customer.alias("customer"), "product", (F.col("leads") & (step == customer)).alias("starts")
    )


def purchase_sequences(order_lines: DataFrame, least_customers: int = 3, least_share: float = 1e-3) -> DataFrame:
    """``(products, customers)``: products bought in directly following purchases.

    Lists sequences of two or more products, of any length, that
    ``least_customers`` and ``least_share`` of all customers followed. Sequences grow
    by one product at a time: both parts of a frequent one that leave out its last or
    its first product are frequent. So each place of a frequent sequence is joined with
    those that begin one purchase later and agree where both overlap. Every round stores
    its places, and the last round is the one that finds nothing, so there are as many
    rounds as the longest sequence has products. Places hold numbers for customers and
    sequences, since these are quicker to sort and to move than texts. Lines without a
    time or a customer take no part.
    """
    purchases = numbered_purchases(order_lines)
    counts = purchases.groupBy("product").agg(F.count(F.lit(1)).alias("count"), F.count_if("starts").alias("customers"))
    counts = stored(counts, "purchase_counts")
    customers = counts.agg(F.sum("customers")).first()[0] or 0
    needed = max(least_customers, math.ceil(customers * least_share))

    # A product has at least as many purchases as customers.
    often = counts.where(F.col("product").isNotNull() & (F.col("count") >= needed))
    products = stored(often.select("product", F.monotonically_increasing_id().alias("sequence")), "purchased_products")
    bought = stored(purchases.join(products, "product").select("step", "customer", "sequence"), "purchase_items")
    # Any purchase but a customer's first follows one of the same customer.
    following = bought.where("step != customer").select("step", F.col("sequence").alias("next"))
    places = bought.withColumn("step", F.col("step") + 1).join(following, "step")

    results, pair = [], ["sequence", "next"]
    known = products.select("sequence", F.array("product").alias("products"))
    while True:
        # ``next`` ends at ``step``, one purchase after ``sequence``.
        places = stored(places.select("step", "customer", *pair), "sequence_places")
        # Most have too few places to have enough customers, which take longer to count.
        often = places.groupBy(*pair).count().where(F.col("count") >= needed).select(*pair)
        places = stored(places.join(stored(often, "frequent_pairs"), pair), "frequent_places")
        followed = places.groupBy(*pair).agg(F.countDistinct("customer").alias("customers"))
        found = stored(
            followed.where(F.col("customers") >= needed)
            .join(known, "sequence")
            .join(known.select(F.col("sequence").alias("next"), F.slice("products", -1, 1).alias("added")), "next")
            .select(F.concat("products", "added").alias("products"), "customers", *pair, F.monotonically_increasing_id().alias("longer")),
            "purchase_sequences",
        )
        results += found.inputFiles()
        if found.isEmpty():
            return found.sparkSession.read.schema(found.select("products", "customers").schema).parquet(*results)
        places = places.join(found.select(*pair, "longer"), pair)
        following = places.select("step", F.col("sequence").alias("shared"), F.col("longer").alias("next"))
        places = places.select(
            (F.col("step") + 1).alias("step"), "customer", F.col("longer").alias("sequence"), F.col("next").alias("shared")
        ).join(following, ["step", "shared"])
        known = found.select(F.col("longer").alias("sequence"), "products")
