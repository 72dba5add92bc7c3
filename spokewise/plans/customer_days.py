"""Different customers of any date range, from one small stored summary per day.

A day's summary is a HyperLogLog sketch of its customer ids. Sketches of several
days can be united without counting a customer twice, so a range is answered from
the summaries alone. With 2**14 registers estimates are off by about 0.8 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.session import scratch_dir
from spokewise.sources import tables

REGISTERS_LOG2 = 14


def add_days(order_lines: DataFrame, path: str) -> DataFrame:
    """Append a summary of each order date of ``order_lines``; returns all stored ones.

    Earlier summaries are not read. A date that gets more lines later has several
    summaries, which are united when they are used.
    """
    dated = order_lines.where(F.col("order_ts").isNotNull())
    days = dated.groupBy(F.to_date("order_ts").alias("order_date"))
    days.agg(F.hll_sketch_agg("customer_id", REGISTERS_LOG2).alias("customers")).write.mode("append").parquet(path)
    return order_lines.sparkSession.read.parquet(path)


def customers_between(days: DataFrame, start: str, end: str) -> int:
    """Estimated number of different customers from ``start`` to ``end``, both included."""
    chosen = days.where(F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0))).first()[0]


def customers_by_month_range(days: DataFrame) -> DataFrame:
    """``(from_month, to_month, customers)`` for all ranges of months with orders.

    Days are united into months first. The months of a calendar are few, so every
    month starts a range that grows month by month.
    """
    months = days.groupBy(F.trunc("order_date", "month").alias("to_month")).agg(F.hll_union_agg("customers").alias("customers"))
    starts = months.select(F.col("to_month").alias("from_month"))
    growing = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    united = starts.join(months, F.col("from_month") <= F.col("to_month")).withColumn("customers", F.hll_union_agg("customers").over(growing))
    return united.select("from_month", "to_month", F.hll_sketch_estimate("customers").alias("customers"))


def customers_in_any_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated customers of every range of months, from stored daily summaries."""
    path = scratch_dir(spark, "customer_days")
    days = add_days(tables.order_lines(spark, data_dir), path)
    ranges = scratch_dir(spark, "customer_ranges")
    customers_by_month_range(days).write.parquet(ranges)
    return spark.read.parquet(ranges)
