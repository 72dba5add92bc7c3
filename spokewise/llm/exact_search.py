"""Exact nearest vectors by inner product, with score histograms.

Every query is scored against all candidates several times. The first times only
histograms leave the tasks. Added up, they tell in which range of scores a
query's k-th best lies, and the next histogram covers that range alone, until it
is a single score. The last time, candidates with at least that score are taken,
and ties go to the smallest id.

Queries are worked off in blocks of bounded size that every task gets; the
candidates stay where they are and are never held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.text import table
from spokewise.session import scratch_dir

SCALE = 64
#: Queries that a task holds at once, with a histogram for each.
MOST_QUERIES = 1 << 15
BINS = 256
#: Queries and candidates whose scores are computed together.
ROWS, COLUMNS = 1024, 4096
#: Scaled components are held within this, so that scores fit in 64 bits.
LARGEST = 2**27


def scaled_vectors(ids: pa.Array, vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole-number vectors of the rows that have both, ordered by id.

    Short vectors end with zeros. Rows with a component that is null or not
    finite are left out.
    """
    there = pc.and_(pc.is_valid(ids), pc.is_valid(vectors))
    ids, vectors = ids.filter(there), vectors.filter(there)
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    full = np.zeros((len(ids), int(sizes.max(initial=0))))
    full[np.arange(full.shape[1]) < sizes[:, None]] = values
    keep = np.isfinite(full).all(axis=1)
    found = ids.to_numpy(zero_copy_only=False).astype(np.int64)[keep]
    order = np.argsort(found, kind="stable")
    codes = np.clip(np.floor(scale * full[keep]), -LARGEST, LARGEST).astype(np.int32)
    return found[order], codes[order]


def _lengths(codes: np.ndarray) -> np.ndarray:
    return np.sqrt((codes.astype(float) ** 2).sum(axis=1))


def _packed(scale: float):
    """Blocks of queries as one row each, numbered within their task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, codes = scaled_vectors(batch.column(0), batch.column(1), scale)
            for at in range(0, len(ids), ROWS):
                part = slice(at, at + ROWS)
                row = {"first": int(ids[at]), "ids": ids[part].tobytes(), "codes": codes[part].tobytes(), "size": codes.shape[1]}
                yield pa.RecordBatch.from_pylist([row])

    return run


def _longest(scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max((_lengths(scaled_vectors(*b.columns, scale)[1]).max(initial=0) for b in batches), default=0)
        yield pa.RecordBatch.from_pydict({"length": [float(most)]})

    return run


class Block:
    """Queries with the range in which the k-th best score of each lies."""

    def __init__(self, rows: list) -> None:
        self.ids = np.concatenate([np.frombuffer(r["ids"], np.int64) for r in rows])
        self.codes = np.zeros((len(self.ids), max(r["size"] for r in rows)), np.int32)
        at = 0
        for r in rows:
            codes = np.frombuffer(r["codes"], np.int32).reshape(-1, r["size"]) if r["size"] else np.zeros((len(r["ids"]) // 8, 0))
            self.codes[at : at + len(codes), : r["size"]] = codes
            at += len(codes)
        self.low = np.zeros(len(self.ids), np.int64)

    def scores(self, part: slice, ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Inner products; those of a query with its own row are the lowest number."""
        own = self.codes[part]
        bound = own.shape[1] * float(np.abs(own).max(initial=0)) * float(np.abs(codes).max(initial=0))
        # Floating-point products are exact, and much faster, up to these bounds.
        kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
        found = own.astype(kind) @ codes.astype(kind).T
        for i in np.flatnonzero(np.isin(self.ids[part], ids)):
            found[i, ids == self.ids[part][i]] = np.iinfo(np.int64).min
        return found

    def scored(self, batches: Iterator[pa.RecordBatch], scale: float, floor: np.ndarray) -> Iterator[tuple]:
        """``(part, ids, row, column, score)`` of the scores of at least ``floor``."""
        size = self.codes.shape[1]
        for batch in batches:
            ids, codes = scaled_vectors(*batch.columns, scale)
            codes = np.pad(codes[:, :size], ((0, 0), (0, max(0, size - codes.shape[1]))))
            for first in range(0, len(ids), COLUMNS):
                some = ids[first : first + COLUMNS]
                for at in range(0, len(self.ids), ROWS):
                    part = slice(at, at + ROWS)
                    scores = self.scores(part, some, codes[first : first + COLUMNS])
                    row, column = np.nonzero(scores >= np.maximum(floor[part], np.iinfo(np.int64).min + 1)[:, None])
                    yield part, some, row, column, scores[row, column].astype(np.int64)


def _histograms(block: Block, k: int, width: int, scale: float):
    """Counts of scores by ranges of ``width`` from ``block.low`` on.

    The last range holds all higher scores. Once a task has seen ``k`` scores
    in some ranges, lower ones can't matter and are no longer counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(block.ids), BINS + 1), np.int64)
        lowest = np.zeros(len(block.ids), np.int64)
        floor = block.low.copy()
        for part, _, row, _, score in block.scored(batches, scale, floor):
            place = np.minimum((score - block.low[part][row]) // width, BINS)
            own = counts[part]
            own += np.bincount(row * (BINS + 1) + place, minlength=own.size).reshape(own.shape)
            enough = own[:, ::-1].cumsum(axis=1) >= k
            lowest[part] = np.where(enough[:, -1], BINS - enough.argmax(axis=1), 0)
            floor[part] = block.low[part] + lowest[part] * width
        row, place = np.nonzero(counts * (np.arange(BINS + 1) >= lowest[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(place), pa.array(counts[row, place])], ["query", "bin", "n"])

    return run


def _winners(block: Block, k: int, scale: float):
    """Candidates above the k-th best score, and the first ``k`` that equal it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, row, column, score in block.scored(batches, scale, block.low):
            tie = score == block.low[part][row]
            ties = np.cumsum(tie)
            before = np.append(0, ties)[np.searchsorted(row, row, side="left")]
            keep = ~tie | (ties - before <= k)
            columns = [block.ids[part][row[keep]], ids[column[keep]], score[keep]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

    return run


def _located(block: Block, rows: DataFrame, k: int, scale: float, longest: float) -> None:
    """Set ``block.low`` to the k-th best score of each query.

    A query with fewer candidates keeps a bound below all its scores.
    """
    most = int(_lengths(block.codes).max(initial=0) * longest) + 1
    block.low[:] = -most
    width, span = 2 * most + 1, Window.partitionBy("query").orderBy(F.desc("bin"))
    while width > 1:
        width = -(-width // BINS)
        counts = rows.mapInArrow(_histograms(block, k, width, scale), "query long, bin long, n long")
        summed = counts.groupBy("query", "bin").agg(F.sum("n").alias("n")).withColumn("seen", F.sum("n").over(span))
        # One row for each query of the block.
        reached = summed.where(F.col("seen") >= k).groupBy("query").agg(F.max("bin").alias("bin")).toArrow()
        block.low[reached["query"].to_numpy()] += reached["bin"].to_numpy() * width


def nearest_vectors(
    queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = SCALE
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` best rows for each query.

    Components become ``floor(scale * x)`` and a score is the inner product of
    these whole numbers. Equal scores are ranked by id. Rows with the id of the
    query are never its results; a query with fewer than ``k`` others gets all.

    Rows without an id, and vectors that are null or hold a null, NaN or infinite
    component, take no part. Of vectors of different lengths the shorter one
    counts as ending with zeros. Queries and candidates that repeat an id are rows
    of their own, except that a repeated query is answered once for each id.
    Scaled components beyond 2**27 count as 2**27, so scores of up to 500
    components fit in 64 bits. Other columns are ignored.
    """
    spark, rows = vectors.sparkSession, vectors.select(id_col, vector_col)
    path, out = scratch_dir(spark, "queries"), scratch_dir(spark, "nearest")
    wanted = queries.select(id_col, vector_col).dropDuplicates([id_col]).hint("rebalance")
    wanted.mapInArrow(_packed(scale), "first long, ids binary, codes binary, size long").write.parquet(path)
    packed = spark.read.parquet(path)
    firsts = sorted(r["first"] for r in packed.select("first").collect())
    longest = rows.mapInArrow(_longest(scale), "length double").agg(F.max("length")).first()[0] or 0.0
    kind = vectors.schema[id_col].dataType.simpleString()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    at_once = MOST_QUERIES // ROWS
    for number, start in enumerate(range(0, max(1, len(firsts)), at_once)):
        chosen = packed.where(F.col("first").isin(firsts[start : start + at_once])).collect()
        if chosen:
            block = Block(chosen)
            _located(block, rows, k, scale, longest)
            found = rows.mapInArrow(_winners(block, k, scale), "query_id long, id long, score long")
        else:
            found = spark.createDataFrame([], "query_id long, id long, score long")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        ranked.write.parquet(f"{out}/block={number}")
    return spark.read.parquet(out).select(
        F.col("query_id").cast(kind), "rank", F.col("id").cast(kind).alias(id_col), "score"
    )


def nearest_embeddings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors.where(F.col("vec_id") % 20 == 0), vectors, 20)
