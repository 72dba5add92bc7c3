"""Which messages the landing job landed, when, and which it skipped.

The job reports its progress as ranges of offsets per topic partition. Ranges
can repeat and overlap, and a topic partition can hold most messages, so messages
and ranges meet by blocks of offsets instead of by partition alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise import schemas

BLOCK_OFFSETS = 1024
# Widths in which a median is narrowed down: an hour, a second, a microsecond.
MEDIAN_STEPS_US = (3_600_000_000, 1_000_000, 1)


def with_landing_time(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Messages with ``landed_at``, the earliest commit that covers them, or null."""
    ranges = (
        progress.where(F.col("committed_at").isNotNull() & (F.col("start_offset") < F.col("end_offset")))
        .groupBy("topic", "partition", "start_offset", "end_offset")
        .agg(F.min("committed_at").alias("committed_at"))
    )
    blocks = F.sequence(F.expr(f"start_offset div {BLOCK_OFFSETS}"), F.expr(f"(end_offset - 1) div {BLOCK_OFFSETS}"))
    by_block = (
        ranges.withColumn("_block", F.explode(blocks))
        .groupBy("topic", "partition", "_block")
        .agg(F.collect_list(F.struct("start_offset", "end_offset", "committed_at")).alias("_ranges"))
    )
    offset = F.col("offset")
    covering = F.filter("_ranges", lambda r: (r["start_offset"] <= offset) & (offset < r["end_offset"]))
    return (
        messages.withColumn("_block", F.expr(f"offset div {BLOCK_OFFSETS}"))
        .join(by_block, ["topic", "partition", "_block"], "left")
        .select(*messages.columns, F.array_min(F.transform(covering, lambda r: r["committed_at"])).alias("landed_at"))
    )


def skipped_messages(
    messages: DataFrame, progress: DataFrame, topics: Sequence[str] = schemas.SUBSCRIBED_TOPICS
) -> DataFrame:
    """Messages that did not land although the job went on at a later offset."""
    latest = (
        progress.where(F.col("committed_at").isNotNull())
        .groupBy("topic", "partition")
        .agg(F.max("start_offset").alias("_latest"))
    )
    landed = with_landing_time(messages.where(F.col("topic").isin(*topics)), progress)
    return (
        landed.where(F.col("landed_at").isNull())
        .join(latest, ["topic", "partition"])
        .where(F.col("offset") < F.col("_latest"))
        .select(*messages.columns)
    )


def landing_lags(
    messages: DataFrame, progress: DataFrame, topics: Sequence[str] = schemas.SUBSCRIBED_TOPICS
) -> DataFrame:
    """``(topic, lag_us)`` per message: microseconds until it landed, or null."""
    landed = with_landing_time(messages.where(F.col("topic").isin(*topics)), progress)
    return landed.select("topic", (F.unix_micros("landed_at") - F.unix_micros("timestamp")).alias("lag_us"))


def _medians(lags: DataFrame) -> DataFrame:
    """``(topic, median)``: the smallest lag that half of the lags do not exceed.

    The median is narrowed down by counting ever finer steps, so no task sorts
    the lags of a topic.
    """
    rest = lags.where(F.col("lag_us").isNotNull())
    ranks = rest.groupBy("topic").agg(F.ceil(F.count(F.lit(1)) / 2).alias("_rank"))
    before = Window.partitionBy("topic").orderBy("_step")
    for width in MEDIAN_STEPS_US:
        rest = rest.withColumn("_step", F.floor(F.col("lag_us") / width))
        counts = rest.groupBy("topic", "_step").agg(F.count(F.lit(1)).alias("_n"))
        counts = counts.withColumn("_upto", F.sum("_n").over(before)).join(ranks, "topic")
        within = F.col("_rank") - F.col("_upto") + F.col("_n")
        found = counts.where((within >= 1) & (within <= F.col("_n"))).select("topic", "_step", within.alias("_rank"))
        ranks = found.select("topic", "_rank")
        rest = rest.join(found.select("topic", "_step"), ["topic", "_step"]).select("topic", "lag_us")
    return found.select("topic", F.col("_step").alias("median"))


def landing_lag(lags: DataFrame) -> DataFrame:
    """Per topic: messages landed or not, and the median and largest lag.

    Takes the rows of ``landing_lags``. They are read several times, so store
    them first.
    """
    totals = lags.groupBy("topic").agg(
        F.count("lag_us").alias("landed"),
        F.count(F.when(F.col("lag_us").isNull(), 1)).alias("not_landed"),
        F.max("lag_us").alias("_max"),
    )
    return totals.join(_medians(lags), "topic", "left").select(
        "topic",
        "landed",
        "not_landed",
        (F.col("median") / 1e6).alias("median_lag_s"),
        (F.col("_max") / 1e6).alias("max_lag_s"),
    )
