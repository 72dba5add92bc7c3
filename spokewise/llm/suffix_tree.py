"""Removal of repeated word passages with prefix-partitioned suffix trees.

Every word covered by a window of ``length`` words that also starts in a
document with a smaller id is removed.

Candidate passages come from :mod:`spokewise.llm.repeats`. In each task their
suffixes are split by prefixes of variable length: whole prefixes are packed
into groups of bounded size, and a prefix with too many suffixes is made longer
by a word. Each group gives one subtree. Sorting its suffixes puts the leaves of
the subtree in order; neighbours that share ``length`` words lie below the same
deep internal node, and such a node is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import repeats
from spokewise.llm.text import table

LENGTH = 13
MOST_SUFFIXES = 1 << 16


def prefix_groups(words: np.ndarray, suffixes: np.ndarray, length: int, most: int, depth: int = 0) -> Iterator[np.ndarray]:
    """Split suffixes into groups of at most ``most`` by their first words.

    Suffixes with equal first ``length`` words stay together, so only a repeat
    with more than ``most`` places makes a larger group.
    """
    if len(suffixes) <= most or depth == length:
        yield suffixes
        return
    following = words[suffixes + depth]
    order = np.argsort(following, kind="stable")
    ends = np.append(np.flatnonzero(np.diff(following[order])) + 1, len(order))
    start = 0
    while start < len(order):
        stop = ends[max(np.searchsorted(ends, start + most, side="right") - 1, np.searchsorted(ends, start, side="right"))]
        group = suffixes[order[start:stop]]
        if len(group) > most:
            yield from prefix_groups(words, group, length, most, depth + 1)
        else:
            yield group
        start = stop


def deep_nodes(words: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """The node at depth ``length`` above each suffix, numbered from 0."""
    labels = words[suffixes[:, None] + np.arange(length)]
    order = np.lexsort(labels.T[::-1])
    ordered = labels[order]
    parted = np.concatenate([[False], (ordered[1:] != ordered[:-1]).any(axis=1)])
    node = np.empty(len(suffixes), np.int64)
    node[order] = np.cumsum(parted)
    return node


def word_classes(passages: list[bytes], length: int) -> list[np.ndarray]:
    known: dict[bytes, int] = {}
    texts = [p.split() for p in passages]
    words = np.array([known.setdefault(w, len(known)) for text in texts for w in text], np.int32)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    suffixes = np.concatenate([np.arange(end - size, end - length + 1) for end, size in zip(ends, sizes)])
    number = np.empty(len(words), np.int64)
    used = 0
    for group in prefix_groups(words, suffixes, length, MOST_SUFFIXES):
        node = deep_nodes(words, group, length)
        number[group] = node + used
        used += int(node.max()) + 1
    return [number[end - size : end - length + 1] for end, size in zip(ends, sizes)]


def word_windows(length: int = LENGTH, **more: int) -> repeats.Windows:
    return repeats.Windows(length, max(1, length * 4 // 13), True, False, word_classes, **more)


def _kept(text: bytes, spans: list[tuple[int, int]]) -> tuple:
    words = text.split()
    edges = [0, *(x for span in spans for x in span), len(words)]
    kept = b" ".join(w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b])
    return len(words), [{"start": a, "end": b} for a, b in spans], kept.decode()


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", windows: repeats.Windows | None = None) -> DataFrame:
    """``(id, n_words, spans, kept)`` per document.

    Words are parted by ASCII white space and compared unchanged. ``spans`` are
    the removed word ranges ``{start, end}`` and ``kept`` the remaining words
    joined by one space. A passage repeated only inside one document stays.
    Nulls have no words, and texts under the window length lose nothing. A null
    id counts as the smallest. Rows with one id and one text are the same
    document and stay alike; rows that share an id but not their text are
    ordered by a checksum of the text. Other columns are ignored.
    """
    schema = "n_words long, spans array<struct<start: int, end: int>>, kept string"
    return repeats.remove_repeats(docs.select(id_col, text_col), id_col, text_col, windows or word_windows(), _kept, schema).drop("row")


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing 13-word windows of earlier documents leaves of each."""
    found = remove_repeated_words(table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
