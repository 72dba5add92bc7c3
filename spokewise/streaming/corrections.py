"""Units per order date that stay right while order lines are corrected.

An order line published anew replaces its old version. Streaming state remembers
the version that counts for each line, in pages, so a micro-batch only looks up the
pages of the lines it brings. A replaced version is taken off its date and the new one is added to
its own, and each batch appends these changes, one row per date, to a log. A date's
total is the sum of its changes.

The state is saved with the checkpoint. A batch that is repeated after a failure
starts from the same state and appends the same rows, which readers count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spokewise import schemas
from spokewise.operators.parse import check_orders, keep_rows
from spokewise.sources.feed import Feed
from spokewise.sources.tables import stored_rows
from spokewise.streaming.pages import PAGES, packed, page_of, unpacked
from spokewise.streaming.runner import await_all, with_trigger

# A version of an order line: its place in the feed, its date as a day number
# (null if blank) and its units.
PLACE = ["at", "partition", "offset"]
_CHANGES = [T.StructField("day", T.IntegerType()), T.StructField("quantity", T.LongType()), T.StructField("lines", T.LongType())]
CHANGES_LOG = T.StructType([*_CHANGES, T.StructField("epoch", T.LongType())])


def _by_day(versions: pd.DataFrame) -> pd.DataFrame:
    return versions.groupby("day")["quantity"].agg(quantity="sum", lines="count")


def replace_versions(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the latest versions of some lines change against those that counted before."""
    before = unpacked(state.get[0]) if state.exists else None
    versions = pd.concat([*([] if before is None else [before]), *(a.drop(columns="page") for a in arrived)])
    after = versions.sort_values(PLACE).drop_duplicates("row_index", keep="last")
    state.update((packed(after),))
    changes = _by_day(after)
    if before is not None:
        changes = changes.sub(_by_day(before), fill_value=0)
    changes = changes[(changes != 0).any(axis=1)].astype("int64")
    if len(changes):
        yield changes.reset_index().astype({"day": "int32"})


def changes_of_totals(messages: DataFrame, pages: int = PAGES) -> DataFrame:
    """The changes of daily totals that a stream of orders messages brings."""
    columns = ["row_index", "timestamp", "partition", "offset", "order_ts", "quantity"]
    lines = keep_rows(check_orders(messages), columns, F.col("reason").isNull())
    versions = lines.select(
        page_of("row_index", pages),
        "row_index",
        F.unix_micros("timestamp").alias("at"),
        "partition",
        "offset",
        F.unix_date(F.to_date("order_ts")).alias("day"),
        "quantity",
    )
    return versions.groupBy("page").applyInPandasWithState(
        replace_versions, T.StructType(_CHANGES), "lines binary", "update", GroupStateTimeout.NoTimeout
    )


def start_corrected_totals(spark: SparkSession, feed: Feed, root: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep corrected daily units from the orders stream while it runs."""

    def append_changes(batch: DataFrame, epoch: int) -> None:
        by_day = batch.groupBy("day").agg(F.sum("quantity").alias("quantity"), F.sum("lines").alias("lines"))
        by_day.write.mode("append").parquet(f"{root}/changes/epoch={epoch}")

    changes = changes_of_totals(feed.read_stream(spark, [schemas.ORDERS_TOPIC]))
    writer = changes.writeStream.outputMode("update").foreachBatch(append_changes)
    return with_trigger(writer.option("checkpointLocation", f"{root}/_checkpoint"), processing_time).start()


def read_corrected_totals(spark: SparkSession, root: str) -> DataFrame:
    """``(order_date, quantity)`` of every date with a line that counts."""
    log = stored_rows(spark, f"{root}/changes", CHANGES_LOG).distinct()
    totals = log.groupBy("day").agg(F.sum("quantity").alias("quantity"), F.sum("lines").alias("lines"))
    return totals.where("lines > 0").select(F.date_from_unix_date("day").alias("order_date"), "quantity")


def correct_available_totals(spark: SparkSession, feed: Feed, root: str, timeout_s: float | None = None) -> DataFrame:
    """Read every available message, then return the daily units."""
    await_all([start_corrected_totals(spark, feed, root)], timeout_s)
    return read_corrected_totals(spark, root)
