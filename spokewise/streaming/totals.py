"""Running totals kept in checkpointed streaming state.

A streaming aggregation keeps one total per key in the state store, which
is saved with the checkpoint. Each micro-batch emits the keys it changed
(update mode); ``foreachBatch`` appends them to a changelog folder under
``epoch=<batch id>``. The current totals are, per key, the row of the
highest epoch. A batch replayed after a failure rewrites identical rows for
its epoch, so replays change nothing, and no folder is ever deleted.

No watermark is set: totals are per calendar day, year or topic, so state
is bounded by the calendar, and late messages still count under their own
key.

For a stream that runs for months, ``compact_totals`` writes the current
totals as a snapshot tagged with the last epoch it covers. Readers then
take the latest snapshot and only the newer epochs, which the ``epoch``
partition filter selects, so a read costs the number of keys plus recent
changes rather than the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spokewise import schemas
from spokewise.operators.parse import parse_orders
from spokewise.sources.feed import Feed
from spokewise.sources.landing import has_started
from spokewise.streaming.runner import await_all, with_trigger


def start_totals(
    totals: DataFrame, changelog: str, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Run a streaming aggregation, appending changed totals per epoch."""

    def append_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").parquet(f"{changelog}/epoch={epoch_id}")

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(append_epoch)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, processing_time).start()


def _read_snapshots(spark: SparkSession, snapshots: str, schema: T.StructType) -> DataFrame | None:
    full = T.StructType(schema.fields + [T.StructField("upto", T.LongType())])
    try:
        return spark.read.schema(full).parquet(snapshots)
    except AnalysisException:
        # No compaction has run yet.
        return None


def _current_totals(
    spark: SparkSession,
    changelog: str,
    schema: T.StructType,
    keys: Sequence[str],
    snapshots: str | None,
    upto: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    try:
        log = spark.read.schema(full).parquet(changelog)
    except AnalysisException:
        if checkpoint is None or not has_started(spark, checkpoint):
            raise
        # No micro-batch has been committed yet.
        log = spark.createDataFrame([], full)
    if upto is not None:
        log = log.where(F.col("epoch") <= upto)
    values = [f.name for f in schema.fields if f.name not in keys]
    snaps = _read_snapshots(spark, snapshots, schema) if snapshots else None
    if snaps is not None:
        covered = snaps.agg(F.max("upto")).scalar()
        base = snaps.where(F.col("upto") == covered).select(*keys, *values, F.col("upto").alias("epoch"))
        log = base.unionByName(log.where(F.col("epoch") > covered))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def read_totals(
    spark: SparkSession,
    changelog: str,
    schema: T.StructType,
    keys: Sequence[str],
    snapshots: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Current totals: for each key, the values of its latest epoch.

    With the stream's ``checkpoint``, totals without a first epoch are empty;
    without it, or if no stream ever used it, a missing changelog is an error.

    With ``snapshots``, the latest snapshot stands in for every epoch it
    covers and only later epochs are read from the changelog.
    """
    return _current_totals(spark, changelog, schema, keys, snapshots, checkpoint=checkpoint)


def compact_totals(
    spark: SparkSession,
    changelog: str,
    snapshots: str,
    schema: T.StructType,
    keys: Sequence[str],
    checkpoint: str | None = None,
) -> int:
    """Write the current totals as a snapshot covering every epoch so far.

    Returns the last epoch covered (-1 when the stream of ``checkpoint`` has not
    committed anything; a changelog without a stream is an error).
    It can run while the stream runs: epochs committed later are read from
    the changelog as usual. Earlier snapshots and epochs stay in place;
    nothing is deleted.
    """
    full = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    try:
        upto = spark.read.schema(full).parquet(changelog).agg(F.max("epoch")).first()[0]
    except AnalysisException:
        if checkpoint is None or not has_started(spark, checkpoint):
            raise
        return -1
    if upto is None:
        return -1
    current = _current_totals(spark, changelog, schema, keys, snapshots, upto=int(upto))
    current.write.mode("errorifexists").parquet(f"{snapshots}/upto={int(upto)}")
    return int(upto)


def topic_counts(stream: DataFrame) -> DataFrame:
    return stream.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


TOPIC_COUNTS = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("messages", T.LongType())]
)


def daily_totals(order_lines: DataFrame) -> DataFrame:
    return (
        order_lines.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.sum("quantity").alias("quantity"))
    )


DAILY_TOTALS = T.StructType(
    [T.StructField("order_date", T.DateType()), T.StructField("quantity", T.LongType())]
)


def yearly_totals(order_lines: DataFrame) -> DataFrame:
    return (
        order_lines.where(F.col("order_year").isNotNull())
        .groupBy("order_year")
        .agg(F.sum("quantity").alias("quantity"))
    )


YEARLY_TOTALS = T.StructType(
    [T.StructField("order_year", T.IntegerType()), T.StructField("quantity", T.LongType())]
)


def count_topics(
    spark: SparkSession,
    feed: Feed,
    root: str,
    topics: Sequence[str] = schemas.SUBSCRIBED_TOPICS,
    timeout_s: float | None = None,
) -> DataFrame:
    """Count all available messages per subscribed topic, keeping state."""
    stream = feed.read_stream(spark, topics).select("topic")
    query = start_totals(topic_counts(stream), f"{root}/totals", f"{root}/_checkpoint")
    await_all([query], timeout_s)
    return read_totals(spark, f"{root}/totals", TOPIC_COUNTS, ["topic"], checkpoint=f"{root}/_checkpoint")


def _order_stream(spark: SparkSession, feed: Feed) -> DataFrame:
    messages = feed.read_stream(spark, [schemas.ORDERS_TOPIC])
    return parse_orders(messages, on_error="drop")


def total_daily_quantity(spark: SparkSession, feed: Feed, root: str, timeout_s: float | None = None) -> DataFrame:
    """Units per order date from the orders stream, late messages included."""
    query = start_totals(daily_totals(_order_stream(spark, feed)), f"{root}/totals", f"{root}/_checkpoint")
    await_all([query], timeout_s)
    return read_totals(spark, f"{root}/totals", DAILY_TOTALS, ["order_date"], checkpoint=f"{root}/_checkpoint")


def total_yearly_quantity(spark: SparkSession, feed: Feed, root: str, timeout_s: float | None = None) -> DataFrame:
    """Units per order year from the orders stream."""
    query = start_totals(yearly_totals(_order_stream(spark, feed)), f"{root}/totals", f"{root}/_checkpoint")
    await_all([query], timeout_s)
    return read_totals(spark, f"{root}/totals", YEARLY_TOTALS, ["order_year"], checkpoint=f"{root}/_checkpoint")
