"""Date-range selection of order lines.

Both bounds are inclusive timestamps: a date-only end means midnight, so a
line at 10:00 on the end day is outside. An omitted bound is open, but a
line with no order time is outside every range. Literal bounds reach the
Parquet scan as pushed filters.

Typed order-line tables written by the load jobs are partitioned by
``order_year``. When that column is present, the range also bounds it (a
predicate implied by the one on ``order_ts``), so whole year folders are
skipped without being listed or opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.dates import timestamp_ntz


def in_date_range(start=None, end=None, ts: str = "order_ts") -> Column:
    """True where ``start <= ts <= end``; false for a line with no time."""
    cond = F.col(ts).isNotNull()
    if start is not None:
        cond = cond & (F.col(ts) >= timestamp_ntz(start))
    if end is not None:
        cond = cond & (F.col(ts) <= timestamp_ntz(end))
    return cond


def filter_date_range(order_lines: DataFrame, start=None, end=None, ts: str = "order_ts") -> DataFrame:
    """Order lines with ``start <= order_ts <= end``; all columns unchanged."""
    cond = in_date_range(start, end, ts)
    if ts == "order_ts" and "order_year" in order_lines.columns:
        if start is not None:
            cond = cond & (F.col("order_year") >= F.year(timestamp_ntz(start)))
        if end is not None:
            cond = cond & (F.col("order_year") <= F.year(timestamp_ntz(end)))
    return order_lines.where(cond)


def order_date_bounds(order_lines: DataFrame) -> DataFrame:
    """One row: the first and last order time, nulls ignored."""
    return order_lines.agg(
        F.min("order_ts").alias("start_ts"), F.max("order_ts").alias("end_ts")
    )
