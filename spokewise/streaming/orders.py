"""Load the orders stream into an append-only typed table.

Each message is parsed and validated as it arrives and valid order lines
are appended to a Parquet table partitioned by order year. The file sink and the checkpoint commit
each micro-batch together, so a stop and restart neither loses nor repeats
a row; a payload published twice still gives two rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokewise import schemas
from spokewise.operators.parse import parse_orders
from spokewise.sources.feed import Feed
from spokewise.sources.landing import has_started
from spokewise.streaming.runner import await_all, with_trigger


def start_order_loading(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    checkpoint: str,
    on_error: str = "drop",
    processing_time: str | None = None,
) -> StreamingQuery:
    lines = parse_orders(feed.read_stream(spark, [schemas.ORDERS_TOPIC]), on_error)
    writer = (
        lines.writeStream.format("parquet")
        .partitionBy("order_year")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, processing_time).start()


def read_loaded_orders(spark: SparkSession, table_path: str, checkpoint: str | None = None) -> DataFrame:
    """The committed rows of the loaded table (read at its root).

    With the stream's ``checkpoint``, a table that has no rows yet is empty;
    without it, or if no stream ever used it, a missing table is an error.
    """
    try:
        return spark.read.schema(schemas.ORDER_LINES_WITH_PARTS).parquet(table_path)
    except AnalysisException:
        if checkpoint is None or not has_started(spark, checkpoint):
            raise
        # No micro-batch has been committed yet.
        return spark.createDataFrame([], schemas.ORDER_LINES_WITH_PARTS)


def load_available_orders(
    spark: SparkSession, feed: Feed, root: str, on_error: str = "drop", timeout_s: float | None = None
) -> DataFrame:
    """Load every available orders message, then return the table."""
    table = f"{root}/order_lines"
    query = start_order_loading(spark, feed, table, f"{root}/_checkpoint", on_error)
    await_all([query], timeout_s)
    return read_loaded_orders(spark, table, f"{root}/_checkpoint")
