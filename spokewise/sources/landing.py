"""Landing folders: one append-only, headerless CSV folder per topic.

A landed row is (key, value, topic) as text. Values are written and read
with the same CSV options, so spaces, commas, semicolons and quotes survive
the round trip: surrounding spaces are kept, fields holding a quote or comma
are quoted with quotes doubled, a null key is an empty field and an empty
string is written as ``""``. Folders are read at their root, where the
sink's commit log lists only committed files, and always with a declared
schema (no inference pass).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.sources.tables import stored_rows

CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    # Rows end at LF only, so a carriage return inside a payload is text.
    "lineSep": "\n",
}

# An unquoted empty field is a null and a quoted one is an empty text. No value
# can equal the null text, so empty texts come back as they are.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "mode": "FAILFAST"}

# Payloads may hold line feeds, so a landed file is read whole by one task; this
# bounds its size.
LANDED_ROWS_PER_FILE = 500_000


def topic_folder(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/{topic}"


def checkpoint_folder(root: str, topic: str) -> str:
    """The checkpoint of a topic's landing stream, kept beside its folder.

    Both come from the same root: a new checkpoint over an old folder would
    make the sink skip batch ids it has already committed.
    """
    return f"{root.rstrip('/')}/_checkpoints/{topic}"


def recovered_folder(root: str) -> str:
    """Messages that the landing streams skipped, landed later with their offsets.

    A stream's own folder only lists what that stream committed, so these rows
    are kept beside it, partitioned by topic. Scans of a topic include them.
    """
    return f"{root.rstrip('/')}/_recovered"


def land_skipped(skipped: DataFrame, root: str) -> DataFrame:
    """Land skipped messages that are not recovered yet; returns all that are.

    Messages are told apart by topic, partition and offset, so a repeated or
    restarted run adds none again.
    """
    spark, path = skipped.sparkSession, recovered_folder(root)
    known = stored_rows(spark, path, schemas.RECOVERED_MESSAGE)
    place = ["topic", "partition", "offset"]
    rows = skipped.select(*[F.col(f.name).cast(f.dataType) for f in schemas.RECOVERED_MESSAGE.fields])
    rows.join(known.select(*place), place, "left_anti").write.mode("append").partitionBy("topic").parquet(path)
    return stored_rows(spark, path, schemas.RECOVERED_MESSAGE)


def has_started(spark: SparkSession, checkpoint: str) -> bool:
    """True if a stream has ever run with this checkpoint."""
    try:
        spark.read.text(f"{checkpoint}/metadata")
    except AnalysisException:
        return False
    return True


def scan_landing_folder(
    spark: SparkSession, root: str, topic: str, infer: bool = False, multi_line: bool = True
) -> DataFrame:
    """The committed rows of one topic folder as (key, value, topic).

    By default the envelope schema is declared. ``infer=True`` lets Spark
    infer column types in an extra pass over the files, then names the
    three columns; payloads are text either way.

    The sink quotes a payload holding a line feed, and files are read whole to
    keep it together. ``multi_line=False`` splits large files over several
    tasks, which is only right for payloads without line feeds.

    A topic whose stream has started but not landed anything is empty. A folder
    without a stream raises an error.
    """
    options = {**CSV_READ_OPTIONS, "multiLine": str(multi_line).lower()}
    try:
        if infer:
            rows = (
                spark.read.options(**options)
                .option("inferSchema", "true")
                .csv(topic_folder(root, topic))
                .toDF("key", "value", "topic")
            )
        else:
            rows = (
                spark.read.schema(schemas.LANDING_ENVELOPE)
                .options(**options)
                .csv(topic_folder(root, topic))
            )
    except AnalysisException:
        if not has_started(spark, checkpoint_folder(root, topic)):
            raise
        # The landing stream has not committed a batch for this topic yet.
        rows = spark.createDataFrame([], schemas.LANDING_ENVELOPE)
    recovered = stored_rows(spark, recovered_folder(root), schemas.RECOVERED_MESSAGE).where(F.col("topic") == topic)
    return rows.select("key", "value").union(recovered.select("key", "value")).withColumn("topic", F.lit(topic))


def scan_landing(
    spark: SparkSession,
    root: str,
    topics: Sequence[str] = schemas.SUBSCRIBED_TOPICS,
    infer: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """The union of the landing folders of ``topics``."""
    parts = [scan_landing_folder(spark, root, t, infer, multi_line) for t in topics]
    return reduce(DataFrame.unionByName, parts)
