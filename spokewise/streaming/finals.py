"""Final units per order date, published once when late messages are no longer expected.

An order date closes a fixed number of days after it, by the feed's own clock:
the latest message timestamp read so far. Until then its total is kept in a small
table of open dates, of which each micro-batch writes a new version without the
dates that have closed. A closed date's total is published once and never
changed. Lines that come later are set aside in a table of their own.

Every table has one folder per micro-batch. A batch that is repeated after a
failure writes the same rows again, and readers count equal rows of one batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spokewise import schemas
from spokewise.functions.dates import date_parts
from spokewise.operators.parse import check_orders, keep_rows
from spokewise.sources.feed import Feed
from spokewise.sources.tables import stored_rows
from spokewise.streaming.runner import await_all, with_trigger

#: Days after an order date at whose start (UTC) the date closes.
OPEN_DAYS = 31

_EPOCH = T.StructField("epoch", T.LongType())
TOTALS = T.StructType([T.StructField("order_date", T.DateType()), T.StructField("quantity", T.LongType()), _EPOCH])
CLOCK = T.StructType([T.StructField("latest", T.TimestampType()), _EPOCH])
LATE_LINES = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("row_index", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("quantity", T.LongType()),
        _EPOCH,
    ]
)


def _dated_lines(messages: DataFrame, open_days: int) -> DataFrame:
    columns = ["timestamp", "partition", "offset", "row_index", "order_ts", "quantity"]
    lines = keep_rows(check_orders(messages), columns, F.col("reason").isNull() & F.col("order_ts").isNotNull())
    lines = lines.withColumn("order_date", date_parts(F.col("order_ts"))[0])
    return lines.withColumn("late", F.col("timestamp") >= closing(F.col("order_date"), open_days))


def closing(order_date, open_days: int = OPEN_DAYS):
    """The moment at which an order date closes, midnight UTC whatever the session's zone."""
    return F.timestamp_seconds(F.unix_date(F.date_add(order_date, open_days)).cast("long") * 86400)


def publish_closed_days(batch: DataFrame, epoch: int, root: str, open_days: int = OPEN_DAYS) -> None:
    """Take one micro-batch of orders messages into the tables below ``root``."""
    spark = batch.sparkSession
    before = F.col("epoch") < epoch
    batch.agg(F.max("timestamp").alias("latest")).write.mode("append").parquet(f"{root}/clock/epoch={epoch}")
    # One row per micro-batch.
    latest = stored_rows(spark, f"{root}/clock", CLOCK).where(F.col("epoch") <= epoch).agg(F.max("latest")).first()[0]

    lines = _dated_lines(batch, open_days).persist()
    published = stored_rows(spark, f"{root}/final", TOTALS).where(before).select("order_date", F.lit(True).alias("published")).distinct()
    known = lines.join(published, "order_date", "left")
    set_aside = known.where("late or published").select(*[f.name for f in LATE_LINES.fields[:-1]])
    set_aside.write.mode("append").parquet(f"{root}/late/epoch={epoch}")

    new = known.where("published is null").select("order_date", F.when(F.col("late"), 0).otherwise(F.col("quantity")).alias("quantity"))
    kept = stored_rows(spark, f"{root}/open", TOTALS).where(F.col("epoch") == epoch - 1).select("order_date", "quantity").distinct()
    totals = new.union(kept).groupBy("order_date").agg(F.sum("quantity").alias("quantity"))
    closed = closing(F.col("order_date"), open_days) <= F.lit(latest)
    totals.where(closed).write.mode("append").parquet(f"{root}/final/epoch={epoch}")
    totals.where(F.coalesce(~closed, F.lit(True))).write.mode("append").parquet(f"{root}/open/epoch={epoch}")
    lines.unpersist()


def start_final_days(
    spark: SparkSession, feed: Feed, root: str, open_days: int = OPEN_DAYS, processing_time: str | None = None
) -> StreamingQuery:
    """Publish final daily units from the orders stream while it runs."""
    stream = feed.read_stream(spark, [schemas.ORDERS_TOPIC])
    writer = stream.writeStream.foreachBatch(lambda batch, epoch: publish_closed_days(batch, epoch, root, open_days))
    return with_trigger(writer.option("checkpointLocation", f"{root}/_checkpoint"), processing_time).start()


def read_final_days(spark: SparkSession, root: str) -> DataFrame:
    """``(order_date, quantity, late_lines, late_quantity)`` of every closed date.

    Late lines are those published after their date had closed, and those that
    were read only after its total was published.
    """
    final = stored_rows(spark, f"{root}/final", TOTALS).distinct().select("order_date", "quantity")
    late = stored_rows(spark, f"{root}/late", LATE_LINES).dropDuplicates(["partition", "offset"])
    late = late.groupBy("order_date").agg(F.count(F.lit(1)).alias("late_lines"), F.sum("quantity").alias("late_quantity"))
    return final.join(late, "order_date", "left").fillna(0, ["late_lines", "late_quantity"])


def finish_available_days(spark: SparkSession, feed: Feed, root: str, timeout_s: float | None = None) -> DataFrame:
    """Read every available message, then return the closed dates."""
    await_all([start_final_days(spark, feed, root)], timeout_s)
    return read_final_days(spark, root)
