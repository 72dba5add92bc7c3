"""Text quality from labelled neighbours in a latent-semantic space.

Texts are described by hashed terms: groups of three bytes, and words that
repeat the one before. Weighted term counts of a bounded labelled sample give a
latent-semantic space. The sample's vectors are broadcast; every document is
compared with all of them in blocks of exact cosine products, and its nearest
neighbours vote with their similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.labels import fold, labelled_texts
from spokewise.llm.text import flat, pieces, table

TERMS = 4096
DIMENSIONS = 64
NEIGHBOURS = 25
#: Labelled documents used for each label.
MOST_LABELLED = 2000
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 256


def term_counts(column: pa.Array) -> np.ndarray:
    """Hashed term counts, one row per text."""
    data, bounds = flat(column)
    rows = len(column)
    counts = np.zeros(rows * TERMS, np.float32)
    if len(data) > 2:
        codes = (data[:-2].astype(np.uint32) * 0x9E3779B1 + data[1:-1]) * np.uint32(0x85EBCA6B) + data[2:]
        codes = (codes * np.uint32(0xC2B2AE35)) >> np.uint32(20)
        row = np.repeat(np.arange(rows), np.diff(bounds))[:-2]
        inside = np.arange(len(codes)) + 2 < bounds[row + 1]
        counts += np.bincount((row * TERMS + codes)[inside], minlength=rows * TERMS)
    counts = counts.reshape(rows, TERMS)
    for i, text in enumerate(zip(bounds[:-1], bounds[1:])):
        words = data[text[0] : text[1]].tobytes().split()
        counts[i, 0] = 8 * sum(map(bytes.__eq__, words, words[1:]))
    return counts


@dataclass
class Space:
    """Term weights, the projection to the latent space, and the voters."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weighted(counts, self.weights) @ self.projection)

    def scores(self, counts: np.ndarray, neighbours: int) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest neighbours."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        likeness = np.maximum(self.place(counts) @ self.vectors.T, 0)
        k = min(neighbours, likeness.shape[1])
        near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(likeness, near, 1).astype(float) ** 8
        total = weight.sum(1)
        return np.where(total > 0, (weight * self.labels[near]).sum(1) / np.maximum(total, 1e-300), 0.0)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    rows = np.sqrt(counts)
    rows *= weights
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
    return rows


def fit_space(counts: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> Space:
    """Latent-semantic space of labelled term counts (randomised SVD).

    The counts are replaced by their weighted form, so they are held only once.
    """
    blocks = [counts[at : at + BLOCK_ROWS] for at in range(0, len(counts), BLOCK_ROWS)]
    seen = sum(((block > 0).sum(0) for block in blocks), np.zeros(counts.shape[1], np.int64))
    weights = np.log((len(counts) + 1) / (seen + 1)).astype(np.float32) + 0.1
    for block in blocks:
        block[:] = _weighted(block, weights)
    rows = counts
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], min(dimensions + 16, max(1, len(rows))))).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    _, _, right = np.linalg.svd(rows @ basis, full_matrices=False)
    projection = (basis @ right.T)[:, :dimensions]
    return Space(weights, projection, _unit(rows @ projection), labels.astype(np.float32))


def fit_quality(sample: DataFrame, dimensions: int = DIMENSIONS) -> Space:
    """Fit on ``(label, text)`` rows; only their term counts reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BLOCK_BYTES):
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                counts = term_counts(part.column("text"))
                terms = [np.flatnonzero(c).astype(np.uint16) for c in counts]
                packed = ([zlib.compress(t, 1) for t in terms], [zlib.compress(c[t], 1) for c, t in zip(counts, terms)])
                yield pa.RecordBatch.from_arrays([part.column("label"), *(pa.array(p, pa.binary()) for p in packed)], ["label", "terms", "counts"])

    rows = sample.mapInArrow(run, "label int, terms binary, counts binary").collect()
    # Tables have no order.
    rows = sorted((r["label"], zlib.decompress(r["terms"]), zlib.decompress(r["counts"])) for r in rows)
    counts = np.zeros((len(rows), TERMS), np.float32)
    for (_, terms, found), own in zip(rows, counts):
        own[np.frombuffer(terms, np.uint16)] = np.frombuffer(found, np.float32)
    labels = np.array([label for label, _, _ in rows])
    del rows
    return fit_space(counts, labels, dimensions)


def score_batches(space, neighbours: int, column: str = "text"):
    """``batch -> (batch, scores)`` for use inside ``mapInArrow``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in pieces(batches, column, BLOCK_BYTES):
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                yield part, space.value.scores(term_counts(part.column(column)), neighbours)

    return run


def score_quality(docs: DataFrame, space: Space, id_col: str = "doc_id", text_col: str = "text", neighbours: int = NEIGHBOURS) -> DataFrame:
    """``(id, score)`` for every document: how likely it is a good one.

    Null and empty texts share no term with any neighbour and score 0. Without
    labelled neighbours every score is 0.5. Repeated rows are scored alike and
    other columns are ignored.
    """
    scored = score_batches(docs.sparkSession.sparkContext.broadcast(space), neighbours)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in scored(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, space: Space, text_col: str = "text", least: float = 0.3, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    scored = score_batches(docs.sparkSession.sparkContext.broadcast(space), neighbours, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in scored(batches):
            yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(run, docs.schema)


def document_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned outside the held-out fold."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    sample = labelled_texts(docs, labels.where(fold("doc_id", 5) != 0), "doc_id", "text", "quality", MOST_LABELLED)
    found = score_quality(docs, fit_quality(sample))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
