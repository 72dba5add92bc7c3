"""Approximate answers with bounded memory.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a
  relative standard deviation of 1%.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``);
  reported values are values of the data, with rank error at most
  ``1 / accuracy`` of the row count.
* Heavy customers and products use Misra-Gries summaries: every task keeps
  at most ``k`` counters while it reads its lines and sends only those to
  the final aggregate, so neither memory nor shuffle grows with the number
  of distinct keys. Each estimate is low by at most ``T / (k + 1)``, where ``T`` is
  the total weight.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.ranges import filter_date_range

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group, value: str, alias: str) -> DataFrame:
    return df.groupBy(group).agg(
        F.approx_count_distinct(value, rsd=DISTINCT_RSD).cast("bigint").alias(alias)
    )


def approx_distinct_customers_by_year(order_lines: DataFrame) -> DataFrame:
    dated = order_lines.where(F.col("order_ts").isNotNull())
    return approx_distinct_by(dated, F.year("order_ts").alias("order_year"), "customer_id", "customers")


def approx_daily_distinct_products(order_lines: DataFrame, start=None, end=None) -> DataFrame:
    ranged = filter_date_range(order_lines, start, end)
    return approx_distinct_by(ranged, F.to_date("order_ts").alias("order_date"), "product_id", "products")


def approx_quantity_quantiles(order_lines: DataFrame, fractions=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of line quantity per year (p50, p90, p99 by default)."""
    dated = order_lines.where(F.col("order_ts").isNotNull())
    q = F.percentile_approx("quantity", list(fractions), QUANTILE_ACCURACY)
    names = [f"p{round(f * 100):d}" for f in fractions]
    summary = dated.groupBy(F.year("order_ts").alias("order_year")).agg(q.alias("_q"))
    return summary.select(
        "order_year", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)]
    )


def misra_gries_summarizer(k: int, key: str = "customer_id"):
    """A ``mapInPandas`` function that summarises (key, quantity) batches
    into at most ``k`` counters per task.

    The function is built here rather than defined at module level so that
    it is shipped to the Python workers by value: executors need pandas, but
    not this package.
    """

    def summarize(batches):
        counters = pd.Series(dtype="int64")
        for batch in batches:
            # Merging an exact batch summary and cutting back to k counters
            # keeps the Misra-Gries error bound (summaries are mergeable).
            exact = batch.groupby(key, sort=False, dropna=False)["quantity"].sum()
            counters = counters.add(exact, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({key: counters.index.astype(object), "est": counters.values})

    return summarize


def heavy_hitters(order_lines: DataFrame, key: str, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Keys whose share of all positive units is at least ``share``.

    Lines with quantity 0 or below are ignored. Every key at or above
    ``share`` is reported; a reported key's true share is above
    ``share - 1 / (k + 1)``, and ``est_quantity`` is low by at most
    ``T / (k + 1)`` where ``T`` is the total of positive units.
    """
    positive = order_lines.where(F.col("quantity") > 0).select(key, "quantity")
    summaries = positive.mapInPandas(misra_gries_summarizer(k, key), schema=f"{key} string, est bigint")
    estimates = summaries.groupBy(key).agg(F.sum("est").alias("est_quantity"))
    total = positive.agg(F.sum("quantity")).scalar()
    threshold = (share - 1.0 / (k + 1)) * total
    return estimates.where(F.col("est_quantity") >= threshold)


def heavy_customers(order_lines: DataFrame, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Customers buying at least ``share`` of all positive units."""
    return heavy_hitters(order_lines, "customer_id", share, k)


def heavy_products(order_lines: DataFrame, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Product ids holding at least ``share`` of all positive units."""
    return heavy_hitters(order_lines, "product_id", share, k)
