"""Helpers shared by the text operators: tables, Arrow columns, rolling hashes."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.sources.tables import table_path

# Stands for a null id inside joins; such rows sort before all others.
NULL_ID = -(2**63)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def keyed(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """``(doc, part, text)``: a join key that survives repeated and null ids.

    ``doc`` is the id (``NULL_ID`` for null) and ``part`` a checksum of the
    text, which tells rows apart that share an id but not their text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_ID)).alias("doc"),
        F.hash(text).alias("part"),
        text.alias("text"),
        *more,
    )


def original_id(column: str = "doc") -> Column:
    return F.when(F.col(column) != NULL_ID, F.col(column))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column as one array, and where each row starts.

    The second array has one more entry than rows; nulls are empty rows.
    """
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    kind = np.int64 if wide else np.int32
    bounds = np.frombuffer(ends, kind, len(column) + 1, column.offset * kind().itemsize).astype(np.int64)
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def release_memory() -> None:
    """Give memory that is no longer used back to the system.

    Arrow and the C library keep what was freed, and Python workers live on between
    tasks, so each would hold the most that any of its tasks needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def pieces(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``most_bytes`` of text.

    Keeps what a task holds at once in proportion to one document, however
    many rows Spark puts into a batch. Memory of earlier batches and tasks is
    released first.
    """
    for batch in batches:
        release_memory()
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix64 finisher)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every window of ``width`` values, by doubling.

    Two overlapping windows of a power of two cover the width, so ``join``
    gets the left half, the right half and the distance between them.
    """
    out, span = values, 1
    while span * 2 <= width:
        out = join(out[:-span], out[span:], span)
        span *= 2
    rest = width - span
    return join(out[:-rest], out[rest:], rest) if rest else out


def rolling_hash(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every window of ``width`` codes."""
    if len(codes) < width:
        return np.zeros(0, np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    return mix(rolling(codes, width, lambda a, b, d: (a * (factor + np.uint64(2 * d))) + (b ^ (b >> np.uint64(29)))))


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code for each word: equal words, equal codes in any process."""
    import xxhash

    code = xxhash.xxh3_64_intdigest
    return np.fromiter(map(code, words), np.uint64, len(words))
