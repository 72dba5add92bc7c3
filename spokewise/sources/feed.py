"""Message feeds: where topic messages are read from.

A feed is either a Kafka broker or a folder of message files with the broker
columns (at least key, value and topic). Streams start at the earliest
message. Each route subscribes to its own topics, so a job landing one
topic does not read the others: Kafka subscribes per topic, and for files
the topic filter reaches the Parquet scan.

The Kafka path needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewise import schemas


@dataclass(frozen=True)
class Feed:
    """A source of topic messages.

    ``format`` is ``"kafka"`` or a file format (default Parquet); ``path``
    is the folder (or glob) of message files; ``options`` go to the reader
    (for Kafka, ``kafka.bootstrap.servers`` and friends).

    ``batch_limit`` bounds one micro-batch of a stream: at most that many
    files, or that many Kafka offsets. A backlog is then worked off in
    several batches of bounded size (``availableNow`` runs honour the limit
    too) instead of one batch holding everything.

    ``min_partitions`` (Kafka only) splits large topic partitions into
    several Spark tasks, so a topic partition holding most of the messages
    is not read by a single task.
    """

    path: str | None = None
    format: str = "parquet"
    schema: StructType = schemas.BROKER_MESSAGE
    options: dict = field(default_factory=dict)
    batch_limit: int | None = None
    min_partitions: int | None = None

    def _stream_limit(self) -> dict:
        limits = {}
        if self.batch_limit is not None:
            key = "maxOffsetsPerTrigger" if self.is_kafka else "maxFilesPerTrigger"
            limits[key] = str(self.batch_limit)
        if self.is_kafka and self.min_partitions is not None:
            limits["minPartitions"] = str(self.min_partitions)
        return limits

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"

    def read_stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        if self.is_kafka:
            return (
                spark.readStream.format("kafka")
                .option("startingOffsets", "earliest")
                .options(**self._stream_limit())
                .options(**self.options)
                .option("subscribe", ",".join(topics))
                .load()
            )
        reader = (
            spark.readStream.schema(self.schema)
            .format(self.format)
            .options(**self._stream_limit())
            .options(**self.options)
        )
        return reader.load(self.path).where(F.col("topic").isin(list(topics)))

    def read_batch(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        if self.is_kafka:
            split = {"minPartitions": str(self.min_partitions)} if self.min_partitions else {}
            return (
                spark.read.format("kafka")
                .option("startingOffsets", "earliest")
                .options(**split)
                .options(**self.options)
                .option("subscribe", ",".join(topics))
                .load()
            )
        reader = spark.read.schema(self.schema).format(self.format).options(**self.options)
        return reader.load(self.path).where(F.col("topic").isin(list(topics)))
