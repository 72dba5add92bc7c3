"""Calendar series: gap filling, running totals and trailing sums.

A daily or monthly series holds one row per calendar step, so its size is
bounded by the date span, never by the number of order lines. So windows over
the whole series are cheap, and they read it only once. The calendar
runs from the first to the last step that has data (not the requested
bounds); an empty series stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    series: DataFrame, step_col: str, value_col: str, step: str = "day"
) -> DataFrame:
    """Add missing steps between the first and last one with a value of 0.

    ``series`` holds at most one row per step. ``step`` is ``"day"`` or
    ``"month"`` (month steps are first days of months).
    """
    # Every step fills the gap up to the next one, so the series is used once.
    following = F.lead(step_col).over(Window.orderBy(step_col))
    if step == "day":
        increment, last = F.expr("INTERVAL 1 DAY"), F.date_sub(following, 1)
    else:
        increment, last = F.expr("INTERVAL 1 MONTH"), F.add_months(following, -1)
    upto = series.select(step_col, value_col, F.coalesce(last, F.col(step_col)).alias("_last"))
    steps = upto.select(
        F.col(step_col).alias("_from"), value_col, F.explode(F.sequence(step_col, "_last", increment)).alias(step_col)
    )
    value = F.when(F.col(step_col) == F.col("_from"), F.coalesce(F.col(value_col), F.lit(0))).otherwise(F.lit(0))
    return steps.select(step_col, value.cast("bigint").alias(value_col)).orderBy(step_col)


def with_running_total(
    daily: DataFrame, date_col: str = "order_date", value_col: str = "quantity", out: str = "cumulative"
) -> DataFrame:
    """Add the sum of ``value_col`` over all earlier days and this one."""
    upto = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(date_col, value_col, F.sum(value_col).over(upto).cast("bigint").alias(out)).orderBy(date_col)


def with_trailing_sum(
    daily: DataFrame,
    days: int = 7,
    date_col: str = "order_date",
    value_col: str = "quantity",
    out: str = "rolling_7",
) -> DataFrame:
    """Add the sum of ``value_col`` over this day and the ``days - 1`` before.

    Days before the series start count as 0.
    """
    recent = Window.orderBy(F.unix_date(date_col)).rangeBetween(1 - days, Window.currentRow)
    return daily.select(date_col, value_col, F.sum(value_col).over(recent).cast("bigint").alias(out)).orderBy(date_col)
