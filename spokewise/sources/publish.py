"""Publish messages to their topics and count what was delivered.

Messages carry ``key``, ``value`` and ``topic``; the ``topic`` column routes
each one. The target is a Kafka broker (``format="kafka"``) or a topic log:
an append-only Parquet folder with the broker columns, partitioned by topic
so that a reader of one topic lists and opens only that topic's files, and
readable as a ``Feed``. Each publish run gets an id, so delivery counts cover exactly that
run. A failed write raises and fails the job.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise import schemas
from spokewise.sources.exports import export_messages, topic_of
from spokewise.sources.feed import Feed
from spokewise.sources.tables import stored_rows

_log = logging.getLogger(__name__)


# Optional origin of a message (an export file and line) kept in the log.
ORIGIN = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line_number", T.LongType())]
)

_LOG_WITH_ORIGIN = T.StructType(schemas.TOPIC_LOG.fields + ORIGIN.fields)


def publish_to_log(messages: DataFrame, log_path: str, publish_id: str | None = None) -> str:
    """Append messages to a Parquet topic log; returns the publish id.

    Origin columns (``path``, ``line_number``) present on the messages are
    kept with them.
    """
    publish_id = publish_id or uuid.uuid4().hex
    origin = [F.col(f.name) for f in ORIGIN.fields if f.name in messages.columns]
    messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("topic"),
        F.current_timestamp().alias("timestamp"),
        F.lit(publish_id).alias("publish_id"),
        *origin,
    ).write.mode("append").partitionBy("topic").parquet(log_path)
    return publish_id


def read_published(spark: SparkSession, log_path: str, publish_id: str | None = None) -> DataFrame:
    """Messages held by the log, key and value as text, with their origin."""
    log = spark.read.schema(_LOG_WITH_ORIGIN).parquet(log_path)
    if publish_id is not None:
        log = log.where(F.col("publish_id") == publish_id)
    return log.select(
        "path",
        "line_number",
        "topic",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def publish_to_kafka(
    messages: DataFrame,
    options: dict,
    topics: Sequence[str] = schemas.SUBSCRIBED_TOPICS,
    sink: str = "kafka",
) -> dict[str, int]:
    """Write messages to Kafka, each to the topic in its ``topic`` column.

    Returns how many were delivered to each of ``topics``. They are counted
    while they are written. A failed delivery raises.
    """
    delivered = Observation()
    messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
    ).observe(
        delivered, *[F.count(F.when(F.col("topic") == t, 1)).alias(t) for t in topics]
    ).write.format(sink).options(**options).mode("append").save()
    return delivered.get


def export_folder(path: Column) -> Column:
    """The folder of an export file, which names the export."""
    return F.regexp_replace(path, r"/[^/]*\z", "")


@dataclass(frozen=True)
class TopicLog:
    """A file log as the target of exports."""

    path: str

    def deliver(self, messages: DataFrame, publish_id: str) -> None:
        publish_to_log(messages, self.path, publish_id)

    def holds(self, spark: SparkSession, publish_id: str) -> bool:
        return not stored_rows(spark, self.path, schemas.TOPIC_LOG).where(F.col("publish_id") == publish_id).isEmpty()


@dataclass(frozen=True)
class Broker:
    """A message broker as the target of exports.

    It can't be asked what it holds, so exports of a run that was cut off are
    delivered again.
    """

    options: dict
    sink: str = "kafka"

    def deliver(self, messages: DataFrame, publish_id: str) -> None:
        publish_to_kafka(messages, self.options, sink=self.sink)

    def holds(self, spark: SparkSession, publish_id: str) -> bool:
        return False


_PUBLISH_ID = T.StructField("publish_id", T.StringType())
_DELIVERIES = T.StructType(
    [T.StructField("export", T.StringType()), T.StructField("topic", T.StringType()), T.StructField("messages", T.LongType()), _PUBLISH_ID]
)
_FINISHED = T.StructType([_PUBLISH_ID])


def export_deliveries(spark: SparkSession, record: str) -> DataFrame:
    """``(export, topic, messages, publish_id)`` of every export that a record lists."""
    finished = stored_rows(spark, f"{record}/finished", _FINISHED).distinct()
    return stored_rows(spark, f"{record}/exports", _DELIVERIES).join(finished, "publish_id", "left_semi")


def _finish(spark: SparkSession, record: str, publish_id: str) -> None:
    spark.createDataFrame([(publish_id,)], _FINISHED).write.mode("append").parquet(f"{record}/finished")


def publish_new_exports(files: DataFrame, target: TopicLog | Broker, record: str) -> DataFrame:
    """Publish the exports of a listing that were not published before.

    Returns ``(export, topic, messages, publish_id)`` of this run. Exports are told
    apart by folder. The folder ``record`` remembers them with their counts, one row
    per export and topic, so a run reads neither old messages nor old files. A run
    writes its exports there first and marks itself as finished after the delivery;
    if it was cut off between the two, the next run asks the target.
    """
    spark, publish_id = files.sparkSession, uuid.uuid4().hex
    started = stored_rows(spark, f"{record}/exports", _DELIVERIES).select("publish_id").distinct()
    # One row per run that was cut off.
    for row in started.join(stored_rows(spark, f"{record}/finished", _FINISHED), "publish_id", "left_anti").collect():
        if target.holds(spark, row["publish_id"]):
            _finish(spark, record, row["publish_id"])
    published = export_deliveries(spark, record).select(F.col("export").alias("_export")).distinct()
    new = files.join(published, export_folder(files["path"]) == F.col("_export"), "left_anti")
    messages = export_messages(new)
    counts = messages.groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    listed = new.select("path").join(counts, "path", "left")
    listed = listed.groupBy(export_folder(F.col("path")).alias("export"), topic_of(F.col("path")).alias("topic"))
    listed.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("messages")).withColumn("publish_id", F.lit(publish_id)).write.mode(
        "append"
    ).parquet(f"{record}/exports")
    target.deliver(messages, publish_id)
    _finish(spark, record, publish_id)
    return export_deliveries(spark, record).where(F.col("publish_id") == publish_id)


def log_feed(log_path: str) -> Feed:
    """The topic log as a feed for landing or batch reads."""
    return Feed(path=log_path, schema=schemas.TOPIC_LOG)


def delivery_counts(spark: SparkSession, log_path: str, publish_id: str | None = None) -> DataFrame:
    """Messages per topic held by the log (or by one publish run)."""
    log = spark.read.schema(schemas.TOPIC_LOG).parquet(log_path)
    if publish_id is not None:
        log = log.where(F.col("publish_id") == publish_id)
    return log.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


def report_delivery(spark: SparkSession, log_path: str, publish_id: str) -> dict[str, int]:
    """Log and return the messages delivered per topic by one publish run.

    The result has one entry per topic, so it is small whatever the volume.
    """
    counts = {
        row.topic: row.messages for row in delivery_counts(spark, log_path, publish_id).collect()
    }
    for topic, messages in sorted(counts.items()):
        _log.info("published %d messages to topic %s (run %s)", messages, topic, publish_id)
    return counts
