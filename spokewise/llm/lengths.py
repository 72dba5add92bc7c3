"""Exact token counts for every context length from one length histogram.

Documents are encoded once and counted by their encoded length. Sums over all
longer lengths then give, for any context limit, how many documents exceed it
and how many tokens remain when they are truncated.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.text import pieces, table
from spokewise.llm.tokens import chunk_ids, default_tokenizer
from spokewise.session import scratch_dir

BLOCK = 1024


def encoded_lengths(docs: DataFrame, text_col: str, tokenizer: str) -> DataFrame:
    """``(length)`` per document, in tokens; nulls have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = chunk_ids(tokenizer)
        for batch in pieces(batches, "text", 1 << 24):
            texts = (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array([len(ids.of(t)) // 4 for t in texts], pa.int64())], ["length"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "length long")


def length_histogram(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``(length, documents)``: how many documents have each encoded length.

    The counts are stored and read back, so later uses do not encode again.
    """
    lengths = encoded_lengths(docs, text_col, tokenizer or default_tokenizer())
    path = scratch_dir(docs.sparkSession, "length-histogram")
    lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def context_totals(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length keeps.

    ``(length, documents, longer, quantile, truncated_tokens, total_tokens)``:
    documents of that length and longer ones, the share of documents up to it,
    the tokens left when all are cut to it, and the tokens of all documents.
    Between two occurring lengths ``a < b`` a limit ``x`` leaves
    ``truncated_tokens(a) + (x - a) * longer(a)``, so the table answers every
    limit. An empty table gives no rows.

    Lengths are summed in blocks and the blocks among themselves, so no task
    orders the whole histogram.
    """
    tokens = F.col("length") * F.col("documents")
    cells = histogram.withColumn("block", F.floor(F.col("length") / BLOCK))
    blocks = cells.groupBy("block").agg(F.sum("documents").alias("docs"), F.sum(tokens).alias("tokens"))
    upto = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(upto), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("tokens").over(upto), F.lit(0)).alias("tokens_before"),
        F.sum("docs").over(whole).alias("all_docs"),
        F.sum("tokens").over(whole).alias("total_tokens"),
    )
    inside = Window.partitionBy("block").orderBy("length")
    upto_docs = F.col("docs_before") + F.sum("documents").over(inside)
    upto_tokens = F.col("tokens_before") + F.sum(tokens).over(inside)
    longer = F.col("all_docs") - upto_docs
    return cells.join(before, "block").select(
        "length",
        "documents",
        longer.alias("longer"),
        (upto_docs / F.col("all_docs")).alias("quantile"),
        (upto_tokens + longer * F.col("length")).alias("truncated_tokens"),
        "total_tokens",
    )


def context_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the documents for every context limit."""
    return context_totals(length_histogram(table(spark, data_dir, "documents")))
