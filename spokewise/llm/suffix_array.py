"""Exact removal of repeated byte strings through the Burrows-Wheeler transform.

Every byte covered by a string of ``length`` bytes that also starts earlier
(in a document with a smaller id, or earlier in the same one) is removed.

Candidate passages come from :mod:`spokewise.llm.repeats`. In each task they
are joined into one text, whose suffix array and Burrows-Wheeler transform are
built. Common prefixes of neighbouring suffixes are then found in increasing
order: extending every interval of the transform by one byte to the left turns
the boundaries of prefix length ``n`` into those of length ``n + 1``, and
extending it by ``n`` bytes into those of length ``2 * n``. So repetitive text,
which stays together for long, takes no more steps than other text. The
search stops at ``length``; suffixes that are still together by then start with
the same ``length`` bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import repeats
from spokewise.llm.text import table

LENGTH = 100


def suffix_array(text: np.ndarray, length: int) -> np.ndarray:
    """Order of the rotations of ``text`` by at least their first ``length``
    bytes, by prefix doubling from 8 bytes."""
    size = len(text)
    ring = np.resize(text, size + 8)
    key = np.zeros(size, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | ring[i : i + size]
    width = 8
    while True:
        order = np.argsort(key)
        ordered = key[order]
        new = np.concatenate([[False], ordered[1:] != ordered[:-1]])
        if width >= min(length, size) or new.sum() == size - 1:
            return order
        rank = np.empty(size, np.uint64)
        rank[order] = np.cumsum(new).astype(np.uint64)
        key = rank * np.uint64(size) + np.roll(rank, -width)
        width *= 2


def long_prefix_classes(text: np.ndarray, length: int) -> np.ndarray:
    """For each position, a number shared by positions whose next ``length``
    bytes (wrapping around) are equal."""
    size = len(text)
    order = suffix_array(text, length)
    before = text[order - 1]
    # The row of the suffix one byte longer, for each row of the transform,
    # inverted: rows of the same first byte, in the order of their rest.
    rest = np.argsort(before, kind="stable").astype(np.int32)
    first = before[rest]
    boundary = np.concatenate([[True], first[1:] != first[:-1]])

    def part(later: np.ndarray) -> None:
        """Part neighbours whose texts are parted by now in the rows of ``later``."""
        passed = np.cumsum(boundary, dtype=np.int32)[later]
        boundary[1:] |= passed[1:] != passed[:-1]

    # Rows are parted by their first bytes, as many as the digits of ``length`` read
    # so far say, and ``beyond`` has the rows of the suffixes that many bytes later.
    beyond = rest
    for digit in f"{length:b}"[1:]:
        part(beyond)
        beyond = beyond[beyond]
        if digit == "1":
            part(rest)
            beyond = rest[beyond]
    number = np.empty(size, np.int64)
    number[order] = np.cumsum(boundary)
    return number


def byte_classes(passages: list[bytes], length: int) -> list[np.ndarray]:
    number = long_prefix_classes(np.frombuffer(b"".join(passages), np.uint8), length)
    ends = np.cumsum([len(p) for p in passages])
    return [number[end - len(p) : end - length + 1] for p, end in zip(passages, ends)]


def byte_windows(length: int = LENGTH, **more: int) -> repeats.Windows:
    return repeats.Windows(length, max(1, length * 36 // 100), False, True, byte_classes, **more)


def _kept(text: bytes, spans: list[tuple[int, int]]) -> tuple:
    edges = [0, *(x for span in spans for x in span), len(text)]
    return len(text), [{"start": a, "end": b} for a, b in spans], b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", windows: repeats.Windows | None = None) -> DataFrame:
    """``(id, n_bytes, spans, kept)`` per document.

    ``spans`` are the removed byte ranges ``{start, end}``, apart from each
    other, and ``kept`` holds the remaining bytes. Nulls count as empty texts,
    and texts under the window length lose nothing. A null id counts as the
    smallest. Rows with one id and one text are the same document and stay
    alike; rows that share an id but not their text are ordered by a checksum
    of the text. Other columns are ignored.
    """
    schema = "n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return repeats.remove_repeats(docs.select(id_col, text_col), id_col, text_col, windows or byte_windows(), _kept, schema).drop("row")


def _kept_text(text: bytes, spans: list[tuple[int, int]]) -> tuple:
    """The remaining text; a character that is only partly covered stays."""
    inside = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
    out, last = [], 0
    for start, end in spans:
        while inside(start):
            start += 1
        while inside(end):
            end -= 1
        out.append(text[last:start])
        last = max(start, end)
    return (b"".join([*out, text[last:]]).decode(),)


def cut_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", windows: repeats.Windows | None = None) -> DataFrame:
    """The documents with their repeated passages cut out of the text.

    All columns stay as they are but for the text. Nulls become empty texts,
    and a character is removed whole or not at all. See
    :func:`remove_repeated_bytes` for what counts as repeated.
    """
    found = repeats.remove_repeats(docs, id_col, text_col, windows or byte_windows(), _kept_text, "kept string")
    return found.select(*((F.col("kept") if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 100-byte strings leaves of every document."""
    found = remove_repeated_bytes(table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
