"""Typed tables stored as Parquet, one folder or file per table.

Tables are read with their declared schema, so no footer has to be sampled
to learn it and a changed column type fails loudly. Callers pass the folder
holding the tables; nothing here names a particular location.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokewise import schemas

# Table names inside a data folder.
ORDER_LINES = "order_lines"
BIKE_CATALOG = "bike_catalog"
BIKE_SHOPS = "bike_shops"
TOPIC_MESSAGES = "topic_messages"
EXPORT_FILES = "export_files"
LANDING_PROGRESS = "landing_progress"

_SCHEMAS = {
    ORDER_LINES: schemas.ORDER_LINES,
    BIKE_CATALOG: schemas.PRODUCTS,
    BIKE_SHOPS: schemas.SHOPS,
    TOPIC_MESSAGES: schemas.BROKER_MESSAGE,
    EXPORT_FILES: schemas.EXPORT_FILE,
    LANDING_PROGRESS: schemas.LANDING_PROGRESS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = _SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_LINES)


def bike_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BIKE_CATALOG)


def bike_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BIKE_SHOPS)


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC_MESSAGES)


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_FILES)


def landing_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_PROGRESS)


def stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a table that jobs append to; none before the first append."""
    try:
        # Partition columns are read last; the schema's order holds.
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stream_path(data_dir: str, name: str) -> str:
    """A path a file stream source accepts for a table stored as one file.

    A file stream source needs a folder or a glob; ``{name}`` is a glob that
    matches exactly that file (or folder) and nothing else.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
