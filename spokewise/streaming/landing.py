"""Land subscribed topics into one CSV folder per topic (fan-out).

Every topic gets its own streaming query, subscription, folder and
checkpoint, so each lands on its own schedule and restarts from its own
progress. The file sink commits each micro-batch in its metadata log
together with the checkpoint, so a stopped or failed job restarted on the
same folders and checkpoints lands every message exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise import schemas
from spokewise.operators.parse import decode_envelope
from spokewise.sources.feed import Feed
from spokewise.sources.landing import CSV_OPTIONS, LANDED_ROWS_PER_FILE, checkpoint_folder, topic_folder
from spokewise.streaming.runner import await_all, await_first, stop_all, with_trigger


def start_landing(
    spark: SparkSession,
    feed: Feed,
    root: str,
    topics: Sequence[str] = schemas.SUBSCRIBED_TOPICS,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start one landing query per topic; returns the running queries.

    If one cannot be started, those before it are stopped.
    """
    queries = []
    try:
        for topic in topics:
            queries.append(_start_topic(spark, feed, root, topic, processing_time))
    except Exception:
        stop_all(queries)
        raise
    return queries


def _start_topic(spark: SparkSession, feed: Feed, root: str, topic: str, processing_time: str | None) -> StreamingQuery:
    stream = feed.read_stream(spark, [topic])
    rows = decode_envelope(stream.select("key", "value", "topic")).where(F.col("topic") == topic)
    writer = (
        rows.writeStream.format("csv")
        .options(**CSV_OPTIONS)
        .option("maxRecordsPerFile", LANDED_ROWS_PER_FILE)
        .outputMode("append")
        .option("path", topic_folder(root, topic))
        .option("checkpointLocation", checkpoint_folder(root, topic))
    )
    return with_trigger(writer, processing_time).start()


def land_available(
    spark: SparkSession,
    feed: Feed,
    root: str,
    topics: Sequence[str] = schemas.SUBSCRIBED_TOPICS,
    timeout_s: float | None = None,
) -> None:
    """Land every message available now, then stop."""
    await_all(start_landing(spark, feed, root, topics), timeout_s)


def run_landing(
    spark: SparkSession,
    feed: Feed,
    root: str,
    topics: Sequence[str] = schemas.SUBSCRIBED_TOPICS,
    processing_time: str = "10 seconds",
) -> None:
    """Land continuously until one of the topics' queries is stopped or fails.

    The other queries are then stopped, and a failure is raised.
    """
    await_first(start_landing(spark, feed, root, topics, processing_time))
