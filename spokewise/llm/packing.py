"""Packing documents into training sequences of bounded length.

Only lengths decide a packing, and there are at most ``capacity`` of them. So
documents are counted by length, the counts are packed, and every document
finds its sequence from its rank among those of equal length. The packing is as
good as if one task had seen all documents, and no task does.

Counts are packed in two steps. A sequence holds at most two pieces above a
third of its capacity, so these are matched greedily, each with the longest
partner that fits. Shorter pieces then fill the gaps, longest first, each into
the smallest gap that takes it; new sequences are opened when no gap does.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.text import pieces, release_memory, table
from spokewise.llm.tokens import ChunkIds, default_tokenizer
from spokewise.session import scratch_dir

CAPACITY = 4096
END_OF_TEXT = 1


class _Gaps:
    """Groups of sequences with equal contents, found by their free space."""

    def __init__(self) -> None:
        self.sizes: list[int] = []
        self.groups: dict[int, list] = {}

    def add(self, gap: int, count: int, contents: tuple) -> None:
        if count:
            if gap not in self.groups:
                insort(self.sizes, gap)
                self.groups[gap] = []
            self.groups[gap].append((count, contents))

    def take(self, least: int) -> tuple[int, int, tuple] | None:
        at = bisect_left(self.sizes, least)
        if at == len(self.sizes):
            return None
        gap = self.sizes[at]
        count, contents = self.groups[gap].pop()
        if not self.groups[gap]:
            del self.groups[gap], self.sizes[at]
        return gap, count, contents


def pack_counts(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple]]:
    """Pack ``length -> count`` into ``(sequences, ((length, copies), ...))``."""
    left = {length: count for length, count in counts.items() if count}
    large = sorted(length for length in left if 3 * length > capacity)
    gaps = _Gaps()
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        if at < 0:
            gaps.add(capacity - longest, left[longest], ((longest, 1),))
            large.pop()
            continue
        partner = large[at]
        if partner == longest:
            gaps.add(capacity - 2 * longest, left[longest] // 2, ((longest, 2),))
            left[longest] %= 2
            if left[longest]:
                # The odd one takes the next shorter partner, if there is one.
                large.pop()
                if large:
                    gaps.add(capacity - longest - large[-1], 1, ((longest, 1), (large[-1], 1)))
                    left[large[-1]] -= 1
                    if not left[large[-1]]:
                        large.pop()
                else:
                    gaps.add(capacity - longest, 1, ((longest, 1),))
            else:
                large.pop()
            continue
        pairs = min(left[longest], left[partner])
        gaps.add(capacity - longest - partner, pairs, ((longest, 1), (partner, 1)))
        for length in (longest, partner):
            left[length] -= pairs
            if not left[length]:
                large.remove(length)
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        rest = left[length]
        while rest:
            gap, count, contents = gaps.take(length) or (capacity, rest, ())
            copies = min(gap // length, rest)
            used = min(count, rest // copies)
            if contents:
                gaps.add(gap, count - used, contents)
            gaps.add(gap - copies * length, used, (*contents, (length, copies)))
            rest -= used * copies
    return [group for groups in gaps.groups.values() for group in groups]


def placements(packed: list[tuple[int, tuple]]) -> np.ndarray:
    """Rows ``(length, first rank, first sequence, copies, offset)``, sorted."""
    rows, ranks, sequence = [], {}, 0
    for count, contents in packed:
        offset = 0
        for length, copies in contents:
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, copies, offset))
            ranks[length] = rank + count * copies
            offset += length * copies
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, capacity: int, keep_ids: bool) -> DataFrame:
    """Documents as token pieces of at most ``capacity``, an end token last."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * keep_ids]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Not kept for later tasks, so other jobs have the worker's memory.
        ids, end, step = ChunkIds(tokenizer), END_OF_TEXT.to_bytes(4, "little"), 4 * capacity
        for batch in pieces(batches, "text", 1 << 21):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                tokens = (ids.of(text.as_buffer().to_pybytes()) if text.is_valid else b"") + end
                for piece, at in enumerate(range(0, len(tokens), step)):
                    part = tokens[at : at + step]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), *[part] * keep_ids))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from encode(batches)
        release_memory()

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    tokenizer: str | None = None,
    keep_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document and its place in a training sequence.

    ``(doc_id, piece, start, length, ids_crc32[, ids], sequence_id, offset)``.
    ``ids`` holds the piece's token ids (little-endian, 32 bits each). A null
    or empty text is its end token alone. Repeated rows are packed each for
    themselves, null ids stay null, and other columns are ignored. An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "token-pieces")
    token_pieces(docs, id_col, text_col, tokenizer or default_tokenizer(), capacity, keep_ids).write.parquet(path)
    # A length may be very frequent, so its pieces are ranked in several parts.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = spark.read.parquet(path).withColumn("part", F.pmod(F.hash("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    sizes = found.groupBy("length", "part").agg(F.count(F.lit(1)).alias("count"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    # At most ``capacity`` rows.
    counts = {r["length"]: r["total"] for r in sizes.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    places = spark.sparkContext.broadcast(placements(pack_counts(counts, capacity)))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = found.withColumn("rank", F.row_number().over(inside) - 1).join(starts, ["length", "part"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table_ = places.value
        most = int(table_[:, 1].max()) + 1 if len(table_) else 1
        keys = table_[:, 0] * most + table_[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = table_[np.searchsorted(keys, length * most + np.minimum(rank, most - 1), side="right") - 1]
            nth = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * length)],
                [*kept, "sequence_id", "offset"],
            )

    kept = [c for c in found.columns if c != "part"]
    types = dict(found.dtypes)
    schema = ", ".join(f"{c} {types[c]}" for c in kept) + ", sequence_id long, offset long"
    return ranked.select(*kept, (F.col("rank") + F.col("before")).alias("rank")).mapInArrow(place, schema)


def packed_sequences_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return pack_documents(table(spark, data_dir, "documents"), keep_ids=False)
