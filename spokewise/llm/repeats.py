"""Windows that repeat across a corpus: candidates, groups and what to remove.

Two operators remove repeated passages, one over bytes and one over words. A
*window* is a fixed number of consecutive units (bytes or words) of one
document. Both operators need all occurrences of a repeated window in one
task, without moving every window of the corpus:

1. Copies of a whole text repeat all of its first document, so only that one
   is looked at further.
2. Every window has an *anchor*, the smallest hash among its shingles of
   ``shingle`` units. Equal windows have equal anchors. Consecutive windows
   with the same anchor form a *run*, so a document gives one small row per
   run instead of one per window.
3. Anchors with a single place cannot belong to a repeated window. Only the
   runs of the others are cut out of the texts and dealt out by their anchor.
   Runs with equal text are merged before the shuffle. A passage that repeats
   itself at a short distance is one run, which then holds its anchor at
   several places.
4. An anchor with more than ``max_group`` occurrences is not used as a key.
   Its windows are dealt out one by one, each under its own hash, so merged
   copies are all that meets in a task and no group outgrows memory.
5. In every task the operator's own method says which windows are equal. The
   first of them is reported, and everything else repeats an earlier text.

Nothing is sampled or capped. All steps are exact but for the anchors, and an
anchor collision only adds candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from spokewise.llm.text import flat, keyed, original_id, pieces, rolling, rolling_hash, word_codes

PIECE_BYTES = 1 << 22
BLOCK = 1 << 17
_BYTE_CODES = np.random.default_rng(7).integers(0, 2**63, 256).astype(np.uint64)

RUN_SCHEMA = "anchor long, doc long, part int, start int, count int, places int"
CANDIDATE_SCHEMA = "anchor long, passage binary, doc long, part int, start int"
FIRST_SCHEMA = "doc long, part int, start int, count int"


@dataclass(frozen=True)
class Windows:
    """What counts as a repeated passage.

    ``size``: units in a window. ``shingle``: units in an anchor. ``words``:
    units are words (runs of anything but ASCII white space), else bytes.
    ``within``: a window repeated inside one document is kept only once;
    otherwise only other documents count. ``classes``: the operator's method,
    from the passages and the window size to one array per passage with an
    equal number for equal windows.
    """

    size: int
    shingle: int
    words: bool
    within: bool
    classes: Callable[[list[bytes], int], np.ndarray]
    max_group: int = 100_000
    chunk_bytes: int = 1 << 19

    def codes(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all units of a column, and where each row starts."""
        data, bounds = flat(column)
        if not self.words:
            return _BYTE_CODES[data], bounds
        words = [data[a:b].tobytes().split() for a, b in zip(bounds[:-1], bounds[1:])]
        return np.concatenate([word_codes(w) for w in words]), np.cumsum([0, *map(len, words)])

    def units(self, text: bytes) -> bytes | list[bytes]:
        return text.split() if self.words else text

    def cut(self, units: bytes | list[bytes], start: int, count: int) -> bytes:
        """The text of ``count`` consecutive windows."""
        part = units[start : start + count + self.size - 1]
        return b" ".join(part) if self.words else bytes(part)


def _minimum(a: np.ndarray, b: np.ndarray, _: int) -> np.ndarray:
    return np.minimum(a, b)


def find_runs(codes: np.ndarray, bounds: np.ndarray, size: int, shingle: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: ``(anchor, row, start, count, again)``.

    ``again``: the anchor's shingle comes again inside the run. Otherwise no two
    windows of the run are equal, as each holds the shingle at another offset.
    """
    edges, anchors, entries, last = [], [], [], None
    for at in range(0, max(0, len(codes) - size + 1), BLOCK):
        hashes = rolling_hash(codes[at : at + BLOCK + size - 1], shingle)
        lowest = rolling(hashes, size - shingle + 1, _minimum)
        new = np.flatnonzero(np.concatenate([[lowest[0] != last if last is not None else True], lowest[1:] != lowest[:-1]]))
        edges.append(new + at)
        anchors.append(lowest[new])
        # Windows whose last shingle is their anchor.
        entries.append(np.flatnonzero(hashes[size - shingle :] == lowest) + at)
        last = lowest[-1]
    if not edges:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    changed, values = np.concatenate(edges), np.concatenate(anchors)
    # A run also ends where a document's last window does.
    starts = np.unique(np.concatenate([changed, bounds[:-1][bounds[:-1] < len(codes)]]))
    row = np.searchsorted(bounds, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], bounds[-1]), bounds[row + 1] - size + 1)
    real = ends > starts
    starts, ends, row = starts[real], ends[real], row[real]
    anchor = values[np.searchsorted(changed, starts, side="right") - 1]
    # Past its first window, a run has the anchor already when it comes in.
    entered = np.concatenate(entries)
    again = np.searchsorted(entered, ends) > np.searchsorted(entered, starts, side="right")
    return anchor.view(np.int64), row, starts - bounds[row], ends - starts, again


def _runs(windows: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", PIECE_BYTES):
            batch = batch.filter(pc.is_null(batch.column("copy")))
            if not batch.num_rows:
                continue
            codes, bounds = windows.codes(batch.column("text"))
            anchor, row, start, count, again = find_runs(codes, bounds, windows.size, windows.shingle)
            places = 1 + (again & windows.within)
            doc, part = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "part"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(doc[row]), pa.array(part[row]), *(pa.array(c.astype(np.int32)) for c in (start, count, places))],
                ["anchor", "doc", "part", "start", "count", "places"],
            )

    return run


def _keep_first(best: dict, key: tuple, doc: int, part: int, start: int, within: bool) -> None:
    """Merge equal passages: the first document's, at all or its first place."""
    have = best.get(key)
    if have is None or (doc, part) < have[:2]:
        best[key] = (doc, part, [start])
    elif (doc, part) == have[:2]:
        if not within:
            have[2].append(start)
        elif start < have[2][0]:
            have[2][0] = start


def _candidates(windows: Windows):
    from xxhash import xxh3_64_intdigest

    def emit(best: dict) -> pa.RecordBatch:
        rows = [(anchor, passage, doc, part, start) for (anchor, passage), (doc, part, starts) in best.items() for start in starts]
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["anchor", "passage", "doc", "part", "start"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict = {}
        held = 0
        for batch in batches:
            for doc, part, text, runs in zip(*(batch.column(c) for c in ("doc", "part", "text", "runs"))):
                if not runs.is_valid:
                    continue
                units = windows.units(text.as_buffer().to_pybytes())
                found = runs.values
                doc, part = doc.as_py(), part.as_py()
                for start, count, anchor, many in zip(*(found.field(c).to_pylist() for c in ("start", "count", "anchor", "many"))):
                    if many:
                        for at in range(start, start + count):
                            passage = windows.cut(units, at, 1)
                            key = xxh3_64_intdigest(passage) - 2**63
                            _keep_first(best, (key, passage), doc, part, at, windows.within)
                        held += count * windows.size
                    else:
                        passage = windows.cut(units, start, count)
                        held += len(passage)
                        _keep_first(best, (anchor, passage), doc, part, start, windows.within)
                if held > 4 * PIECE_BYTES:
                    yield emit(best)
                    best, held = {}, 0
        yield emit(best)

    return run


def first_windows(passages: list[bytes], owners: np.ndarray, starts: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """Of equal windows, those of the first owner: ``(passage, start, count)``.

    ``owners`` ranks the documents. With ``within`` only the owner's first
    place counts, else all its places.
    """
    numbers = windows.classes(passages, windows.size)
    counts = np.array([len(x) for x in numbers], np.int64)
    index = np.repeat(np.arange(len(passages)), counts)
    place = np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[index]
    number = np.concatenate(numbers)
    order = np.lexsort((place, owners[index], number))
    sorted_number = number[order]
    leads = np.concatenate([[True], sorted_number[1:] != sorted_number[:-1]])
    first = np.zeros(len(index), bool)
    if windows.within:
        first[order[leads]] = True
    else:
        owner = owners[index][order]
        first[order] = owner == owner[np.flatnonzero(leads)[np.cumsum(leads) - 1]]
    kept = np.flatnonzero(first)
    if not len(kept):
        return (kept,) * 3
    new = np.concatenate([[True], (np.diff(kept) != 1) | (np.diff(index[kept]) != 0)])
    at = np.flatnonzero(new)
    return index[kept[at]], place[kept[at]], np.diff(np.append(at, len(kept)))


def _firsts(windows: Windows):
    def settle(best: dict) -> pa.RecordBatch:
        rows = [(passage, doc, part, start) for (_, passage), (doc, part, starts) in best.items() for start in starts]
        doc, part, start = (np.array([r[i] for r in rows], np.int64) for i in (1, 2, 3))
        rank = np.unique(np.stack([doc, part], 1), axis=0, return_inverse=True)[1].ravel()
        index, place, count = first_windows([r[0] for r in rows], rank, start, windows)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[index]), pa.array(part[index].astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(count.astype(np.int32))],
            ["doc", "part", "start", "count"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict = {}
        held, last = 0, None
        for batch in batches:
            for anchor, passage, doc, part, start in zip(*(batch.column(c).to_pylist() for c in ("anchor", "passage", "doc", "part", "start"))):
                if anchor != last and held > windows.chunk_bytes:
                    yield settle(best)
                    best, held = {}, 0
                last = anchor
                if (anchor, passage) not in best:
                    held += len(passage)
                _keep_first(best, (anchor, passage), doc, part, start, windows.within)
        if best:
            yield settle(best)

    return run


def _spans(windows: Windows):
    """The spans of units to remove from one document."""

    def spans(runs: tuple[np.ndarray, np.ndarray], firsts: tuple[np.ndarray, np.ndarray] | None) -> list[tuple[int, int]]:
        starts, counts = runs
        end = int((starts + counts).max())
        delta = np.zeros(end + windows.size + 1, np.int32)
        np.add.at(delta, starts, 1)
        np.add.at(delta, starts + counts, -1)
        repeated = np.cumsum(delta[: end + 1]) > 0
        if firsts is not None:
            delta[:] = 0
            np.add.at(delta, firsts[0], 1)
            np.add.at(delta, firsts[0] + firsts[1], -1)
            repeated &= np.cumsum(delta[: end + 1]) == 0
        at = np.flatnonzero(repeated)
        if not len(at):
            return []
        new = np.flatnonzero(np.diff(at) > windows.size)
        return list(zip(at[np.append(0, new + 1)].tolist(), (at[np.append(new, len(at) - 1)] + windows.size).tolist()))

    return spans


def _remove(windows: Windows, finish: Callable, names: list[str], kinds: list[pa.DataType]):
    spans = _spans(windows)

    def pair(value: pa.ListScalar) -> tuple[np.ndarray, np.ndarray] | None:
        if not value.is_valid:
            return None
        return tuple(value.values.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("start", "count"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 4 * PIECE_BYTES):
            rows = []
            for text, copy, runs, firsts in zip(*(batch.column(c) for c in ("text", "copy", "runs", "firsts"))):
                found, text = pair(runs), text.as_buffer().to_pybytes()
                if copy.is_valid:
                    count = len(windows.units(text))
                    rows.append(finish(text, [(0, count)] if count >= windows.size else []))
                else:
                    rows.append(finish(text, spans(found, pair(firsts)) if found else []))
            arrays = [batch.column("doc"), batch.column("row"), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc", "row", *names])

    return run


def later_copies(texts: DataFrame) -> DataFrame:
    """``(doc, part, copy)`` of the texts that a smaller document has as well."""
    digests = texts.select("doc", "part", F.unhex(F.md5("text")).alias("digest")).distinct()
    first = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return digests.join(first, "digest").where("doc != first").select("doc", "part", F.lit(True).alias("copy"))


def remove_repeats(docs: DataFrame, id_col: str, text_col: str, windows: Windows, finish: Callable, schema: str) -> DataFrame:
    """One row per document: its id and what ``finish(text, spans)`` returns.

    ``spans`` are the ``(start, end)`` units to remove. ``schema`` declares the
    columns that ``finish`` fills. ``row`` holds the document's other columns.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    texts = keyed(docs, id_col, text_col, F.struct(*others).alias("row"))
    texts = texts.join(later_copies(texts), ["doc", "part"], "left")
    runs = texts.mapInArrow(_runs(windows), RUN_SCHEMA)
    seen = runs.groupBy("anchor").agg(F.sum("places").alias("seen")).where("seen > 1")
    shared = runs.drop("places").join(seen, "anchor").groupBy("doc", "part").agg(
        F.collect_list(F.struct("start", "count", "anchor", (F.col("seen") > windows.max_group).alias("many"))).alias("runs")
    )
    # All uses of the texts read them from one shuffle.
    marked = texts.join(shared, ["doc", "part"], "left")
    candidates = marked.mapInArrow(_candidates(windows), CANDIDATE_SCHEMA)
    firsts = candidates.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_firsts(windows), FIRST_SCHEMA)
    firsts = firsts.groupBy("doc", "part").agg(F.collect_list(F.struct("start", "count")).alias("firsts"))
    fields = StructType.fromDDL(schema)
    names = fields.fieldNames()
    kinds = [to_arrow_type(f.dataType) for f in fields]
    row = texts.schema["row"].dataType.simpleString()
    out = marked.join(firsts, ["doc", "part"], "left").mapInArrow(_remove(windows, finish, names, kinds), f"doc long, row {row}, {schema}")
    return out.select(original_id().alias(id_col), "row", *names)
