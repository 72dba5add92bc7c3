"""Delimited export files as dropped for publishing.

An export is one file whose name (without ``.csv``) names its topic. Its
first line is a header and is never published. Lines end at LF; a CR just
before the LF is removed, a last line without LF still counts, one leading
byte-order mark is dropped and lines that are empty after that are skipped.
Every other line is carried verbatim: decimal commas, quotes and extra
fields are not touched.

The input is shaped like Spark's ``binaryFile`` listing (path, content), so
``spark.read.format("binaryFile").load(folder)`` is a valid source. A file's
content arrives as one value, so one task splits one file; exports come as
many files, which is what spreads the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BOM = "\ufeff"


def read_export_folder(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """List export files under ``path`` as (path, modificationTime, length, content)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(path)
    )


def topic_of(path_col) -> "F.Column":
    """Topic named by an export file: its last path segment without '.csv'."""
    name = F.regexp_extract(path_col, r"[^/]*$", 0)
    return F.regexp_replace(name, r"\.csv$", "")


def export_lines(files: DataFrame) -> DataFrame:
    """One row per data line: path, line_number (header = 1), topic, line."""
    text = F.regexp_replace(F.col("content").cast("string"), "^" + _BOM, "")
    # The array is a column of its own before exploding: its size is then
    # read per line instead of splitting the whole file again for each line.
    split = files.select("path", F.split(text, "\n", -1).alias("_lines"))
    exploded = split.select(
        "path",
        F.size("_lines").alias("_pieces"),
        F.posexplode("_lines").alias("_pos", "_raw"),
    )
    # Only a line that was followed by LF can lose a CR.
    line = F.when(
        F.col("_pos") < F.col("_pieces") - 1, F.regexp_replace("_raw", r"\r\z", "")
    ).otherwise(F.col("_raw"))
    return (
        exploded.select(
            "path",
            (F.col("_pos") + 1).cast("bigint").alias("line_number"),
            topic_of(F.col("path")).alias("topic"),
            line.alias("line"),
        )
        .where((F.col("line_number") > 1) & (F.col("line") != ""))
    )


def export_messages(files: DataFrame, key: str = "key") -> DataFrame:
    """The message each data line publishes, with its origin."""
    return export_lines(files).select(
        "path", "line_number", "topic", F.lit(key).alias("key"), F.col("line").alias("value")
    )


def read_export_lines(
    spark: SparkSession, folder: str, pattern: str = "*.csv"
) -> DataFrame:
    """Data lines of the export files in a folder, read as splittable text.

    Unlike ``export_lines`` over a binary listing, a large export is read by
    many tasks, one per file block. Line numbers come from counting lines
    per block: a block's first line number is the number of lines in the
    earlier blocks of its file, and within a block lines keep their read
    order. The last line of a file ends with a line feed if the lengths of all
    lines, each with one, add up to the size of the file; a CR at the end of a
    line without line feed stays.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_size").alias("_size"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("_raw"),
        )
    )
    blocks = raw.groupBy("path", "_block").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min("_id").alias("_first_id"),
        F.sum(F.octet_length("_raw") + 1).alias("_bytes"),
    )
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("path")
    offsets = blocks.select(
        "path",
        "_block",
        "_first_id",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_lines").over(whole).alias("_last"),
        F.sum("_bytes").over(whole).alias("_total"),
    )
    numbered = raw.join(offsets, ["path", "_block"])
    line_number = F.col("_offset") + F.col("_id") - F.col("_first_id") + 1
    # One byte too many, or two too few where the reader dropped a byte-order
    # mark of three bytes: the last line has no line feed.
    ended = (line_number < F.col("_last")) | ~(F.col("_total") - F.col("_size")).isin(1, -2)
    return (
        numbered.select(
            "path",
            line_number.cast("bigint").alias("line_number"),
            topic_of(F.col("path")).alias("topic"),
            F.when(ended, F.regexp_replace("_raw", r"\r\z", "")).otherwise(F.col("_raw")).alias("line"),
        )
        .where((F.col("line_number") > 1) & (F.col("line") != ""))
    )
