"""Order lines stored so that a date, a customer or a product is in few files.

Rows are laid out along a Z-order curve: the bits of their day, customer and product
take turns in one number, and each file holds one stretch of it. So a file covers a
small part of each of the three, and no column has to come first. A small table
beside the lines says which part, and ``find_lines`` opens only the files that can
hold what is asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.operators.ranges import in_date_range
from spokewise.session import STREAMED_PARTS

LEVELS = 8
BINS = 1 << LEVELS
LEAST_FILES = STREAMED_PARTS
LINES_PER_FILE = 4_000_000


def _bin(column: Column | str) -> Column:
    """Which of the bins an id belongs to."""
    return F.pmod(F.xxhash64(column), F.lit(BINS)).cast("int")


def _interleaved(*values: Column) -> Column:
    """One number from the bits of all values, highest bits first."""
    bits = [
        F.shiftleft(F.shiftright(value, level).bitwiseAND(F.lit(1)).cast("long"), level * len(values) + len(values) - 1 - place)
        for level in range(LEVELS)
        for place, value in enumerate(values)
    ]
    return reduce(Column.bitwiseOR, bits)


def _day_bins(order_lines: DataFrame) -> tuple[DataFrame, int]:
    """``(day, day_bin)`` with about equally many lines in each bin, and all lines.

    There is one row per calendar day, so numbering them takes one small task.
    """
    days = order_lines.groupBy(F.to_date("order_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    total = days.agg(F.sum("n")).first()[0] or 0
    earlier = F.sum("n").over(Window.orderBy("day")) - F.col("n")
    return days.select("day", F.floor(earlier * BINS / F.lit(max(1, total))).cast("int").alias("day_bin")), total


def write_clustered(order_lines: DataFrame, path: str) -> None:
    """Write order lines to ``path``/lines and what each file covers to ``path``/files."""
    spark = order_lines.sparkSession
    columns = schemas.ORDER_LINES.fieldNames()
    days, total = _day_bins(order_lines)
    day = F.to_date("order_ts")
    placed = order_lines.join(F.broadcast(days), day.eqNullSafe(F.col("day")), "left").select(
        *columns,
        _interleaved(F.col("day_bin"), _bin("customer_id"), _bin("product_id")).alias("_curve"),
        # Tells copies of a row apart, so that many of them can fill several files.
        F.monotonically_increasing_id().alias("_read_at"),
    )
    files = max(LEAST_FILES, -(-total // LINES_PER_FILE))
    spread = placed.repartitionByRange(files, "_curve", "_read_at").sortWithinPartitions("_curve", "_read_at")
    spread.select(*columns).write.parquet(f"{path}/lines")

    lines = spark.read.schema(schemas.ORDER_LINES).parquet(f"{path}/lines")
    lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min("order_ts").alias("first_ts"),
        F.max("order_ts").alias("last_ts"),
        F.collect_set(_bin("customer_id")).alias("customers"),
        F.collect_set(_bin("product_id")).alias("products"),
    ).coalesce(1).write.parquet(f"{path}/files")


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """All stored order lines."""
    return spark.read.schema(schemas.ORDER_LINES).parquet(f"{path}/lines")


def files_with(spark: SparkSession, path: str, start=None, end=None, customer_id: str | None = None, product_id: str | None = None) -> list[str]:
    """The files that can hold lines of a date range, a customer or a product."""
    files = spark.read.parquet(f"{path}/files")
    if start is not None:
        files = files.where(in_date_range(start, None, "last_ts"))
    if end is not None:
        files = files.where(in_date_range(None, end, "first_ts"))
    if customer_id is not None:
        files = files.where(F.array_contains("customers", _bin(F.lit(customer_id))))
    if product_id is not None:
        files = files.where(F.array_contains("products", _bin(F.lit(product_id))))
    return [r["file"] for r in files.select("file").collect()]


def find_lines(spark: SparkSession, path: str, start=None, end=None, customer_id: str | None = None, product_id: str | None = None) -> DataFrame:
    """Stored lines with ``start <= order_ts <= end`` of a customer and a product.

    What is None is not asked for. Only the files from ``files_with`` are opened.
    """
    files = files_with(spark, path, start, end, customer_id, product_id)
    if not files:
        return spark.createDataFrame([], schemas.ORDER_LINES)
    lines = spark.read.schema(schemas.ORDER_LINES).parquet(*files)
    if start is not None or end is not None:
        lines = lines.where(in_date_range(start, end))
    if customer_id is not None:
        lines = lines.where(F.col("customer_id") == customer_id)
    if product_id is not None:
        lines = lines.where(F.col("product_id") == product_id)
    return lines
