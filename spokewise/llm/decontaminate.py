"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is looked for in windows of ``size`` consecutive words. For a
document to contain a window it must contain all its words, so it is enough to
join on one: the word that is rarest in the corpus. Where that word occurs, its
place in the window says where the window would have to start. Starts outside
the document are dropped by their position and length, and the words of the
others are compared one by one.

The windows are the query set and every task sees all of them, in blocks of
bounded size, with one pass over the documents for each block.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.text import keyed, original_id, pieces, table

SIZE = 10
BLOCK_BYTES = 1 << 23
PIECE_BYTES = 1 << 24

# Words are ASCII letters and digits and anything beyond ASCII, in lower case.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

FOUND_SCHEMA = "doc long, part int, n_words long, hits array<int>, items array<string>"


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


def item_windows(items: Iterable[tuple[str, str]], size: int) -> dict[tuple[bytes, ...], set[str]]:
    """Each window of the items with the ids of those that hold it."""
    windows = defaultdict(set)
    for item, text in items:
        words = split_words(text.encode())
        for at in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[at : at + size])].add(item)
    return windows


def by_rarest_word(windows: dict[tuple[bytes, ...], set[str]], counts: dict[bytes, int]) -> dict[bytes, list]:
    """Rarest word of each window -> ``(its place, window, items)``."""
    index = defaultdict(list)
    for window, items in windows.items():
        place = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i], i))
        index[window[place]].append((place, list(window), sorted(items)))
    return dict(index)


def find_windows(words: list[bytes], index: dict[bytes, list]) -> tuple[list[int], list[str]]:
    """The places of words inside any window, and the items concerned."""
    joined = index.keys() & set(words)
    if not joined:
        return [], []
    hit = np.zeros(len(words), bool)
    found = set()
    for at, word in enumerate(words):
        if word in joined:
            for place, window, items in index[word]:
                start = at - place
                if start >= 0 and words[start : start + len(window)] == window:
                    hit[start : start + len(window)] = True
                    found.update(items)
    return np.flatnonzero(hit).tolist(), sorted(found)


def _word_counts(texts: DataFrame, vocabulary: frozenset) -> dict[bytes, int]:
    """How often the documents use the words of a block's windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in pieces(batches, "text", PIECE_BYTES):
            for text in batch.column("text"):
                counts.update(filter(vocabulary.__contains__, split_words(text.as_buffer().to_pybytes())))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    rows = texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r["word"]): r["n"] for r in rows}


def _search(index, every: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in pieces(batches, "text", PIECE_BYTES):
            rows = []
            for text in batch.column("text"):
                words = split_words(text.as_buffer().to_pybytes())
                rows.append((len(words), *find_windows(words, known)))
            kinds = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()))
            arrays = [batch.column("doc"), batch.column("part"), *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds))]
            out = pa.RecordBatch.from_arrays(arrays, ["doc", "part", "n_words", "hits", "items"])
            yield out if every else out.filter(pa.array([bool(r[1]) for r in rows]))

    return run


def window_indexes(texts: DataFrame, items: DataFrame, item_id_col: str, item_text_col: str, size: int, block_bytes: int) -> Iterator:
    """Broadcast indexes over all windows, each of items of about ``block_bytes``."""
    wanted = items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    total = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct()
        windows = item_windows(((r["item"], r["text"]) for r in part.collect()), size)
        counts = _word_counts(texts, frozenset(w for window in windows for w in window)) if windows else {}
        yield texts.sparkSession.sparkContext.broadcast(by_rarest_word(windows, counts))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""

    def without(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, text_col, PIECE_BYTES):
                texts = (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(text_col))
                yield batch.filter(pa.array([not find_windows(split_words(t), index.value)[0] for t in texts], pa.bool_()))

        return run

    clean = docs
    for index in window_indexes(keyed(docs, id_col, text_col), items, "item_id", "text", size, block_bytes):
        clean = clean.mapInArrow(without(index), docs.schema)
    return clean


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    size: int = SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``(id, n_words, hits, items)`` for every document.

    ``hits`` lists the places of the words inside a benchmark window and
    ``items`` the ids of the items found, as text. An item of fewer than
    ``size`` words is one window; one without words is never found. Null texts
    have no words, an item without an id is named by an empty text, and other
    columns are ignored. Repeated documents are reported each for themselves.
    """
    texts = keyed(docs, id_col, text_col)
    indexes = window_indexes(texts, items, item_id_col, item_text_col, size, block_bytes)
    found = texts.mapInArrow(_search(next(indexes), True), FOUND_SCHEMA)
    for index in indexes:
        other = texts.mapInArrow(_search(index, False), FOUND_SCHEMA)
        rest = other.dropDuplicates(["doc", "part"]).select("doc", "part", F.col("hits").alias("more_hits"), F.col("items").alias("more_items"))
        found = found.join(rest, ["doc", "part"], "left").select(
            "doc",
            "part",
            "n_words",
            F.when(F.col("more_hits").isNull(), F.col("hits")).otherwise(F.array_union("hits", "more_hits")).alias("hits"),
            F.when(F.col("more_items").isNull(), F.col("items")).otherwise(F.array_union("items", "more_items")).alias("items"),
        )
    return found.select(original_id().alias(id_col), "n_words", "hits", "items")


def benchmark_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items every document repeats, and how many of its words."""
    found = find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.sort_array("items")), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
