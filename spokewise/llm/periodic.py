"""Periodic runs of words: passages that say the same thing again and again.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that no neighbouring word extends. Runs of at least 24 words
and three periods are reported, and all but their first period can be cut.

Candidates lie on harmonic grids. A run of period ``q`` covers a place of every
grid that is no coarser than its length less ``q``, so few places have to be
tried for long periods. From each place the run reaches as far as the texts that
start there and ``q`` words later agree, forward and backward. These common
lengths come from a suffix order of *sampled* places only: the residues of a
difference cover. Any two places reach sampled ones together within a few words,
which are compared directly; from there a range minimum over the common lengths
of sorted neighbours gives the rest at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.text import flat, pieces, word_codes

LEAST_LENGTH = 24
LEAST_PERIODS = 3
PIECE_BYTES = 1 << 20
#: Places tried at once.
MOST_PLACES = 1 << 18
#: Every difference modulo 13 is one of two of these residues.
CYCLE = 13
COVER = np.array([0, 1, 3, 9])


def _steps_to_cover() -> np.ndarray:
    """For residues ``a`` and ``b``, the words until both are in the cover."""
    step = np.arange(CYCLE)
    sampled = np.isin(np.arange(CYCLE), COVER)
    a, b = step[:, None, None], step[None, :, None]
    return (sampled[(a + step) % CYCLE] & sampled[(b + step) % CYCLE]).argmax(axis=2)


STEPS = _steps_to_cover()


def _dense(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows by ``keys``, the first one first, and each row's rank."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    rank = np.empty(len(order), np.int32)
    rank[order] = np.cumsum(new)
    return order, rank


class CommonLengths:
    """How many words agree from two different places of a text on.

    The last word must be unlike all others.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.append(words, np.full(2 * CYCLE, -1, words.dtype))
        self.across = len(words) // CYCLE + 1
        places = (COVER[:, None] + CYCLE * np.arange(self.across)).ravel()
        self.row = np.zeros(CYCLE, np.int64)
        self.row[COVER] = np.arange(len(COVER)) * self.across
        # Blocks of one cycle are ranked first, then twice as many each time.
        order, rank = _dense(*(self.words[places + i] for i in range(CYCLE)))
        levels, reach = [rank], 1
        while reach < self.across and rank[order[-1]] < len(order) - 1:
            order, rank = _dense(rank, self._later(rank, reach))
            levels.append(rank)
            reach *= 2
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.lowest = [self._between_neighbours(order, levels, places)]
        width = 1
        while 2 * width <= len(order) - 1:
            last = self.lowest[-1]
            self.lowest.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _later(self, rank: np.ndarray, reach: int) -> np.ndarray:
        """The rank ``reach`` cycles on, -1 beyond the end."""
        out = np.full((len(COVER), self.across), -1, rank.dtype)
        out[:, : self.across - reach] = rank.reshape(out.shape)[:, reach:]
        return out.ravel()

    def _between_neighbours(self, order: np.ndarray, levels: list[np.ndarray], places: np.ndarray) -> np.ndarray:
        a, b = order[:-1].copy(), order[1:].copy()
        length = np.zeros(len(a), np.int32)
        for level in range(len(levels) - 1, -1, -1):
            # A place past the end of its row has no equal and is never moved on.
            inside = np.maximum(a % self.across, b % self.across) + (1 << level) < self.across
            same = inside & (levels[level][a] == levels[level][b])
            a[same] += 1 << level
            b[same] += 1 << level
            length[same] += CYCLE << level
        return length + self._direct(places[a], places[b], np.full(len(a), 2 * CYCLE - 1))

    def _direct(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words in common from ``a`` and ``b`` on, ``most`` at the most."""
        length = np.zeros(len(a), np.int32)
        going = np.flatnonzero(most > 0)
        step = 0
        while len(going):
            end = len(self.words) - 1
            x, y = np.minimum(a[going] + step, end), np.minimum(b[going] + step, end)
            going = going[self.words[x] == self.words[y]]
            step += 1
            length[going] = step
            going = going[most[going] > step]
        return length

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        steps = STEPS[a % CYCLE, b % CYCLE]
        length = self._direct(a, b, steps).astype(np.int64)
        on = np.flatnonzero(length == steps)
        x, y = a[on] + steps[on], b[on] + steps[on]
        x, y = (self.rank[self.row[p % CYCLE] + p // CYCLE] for p in (x, y))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.zeros(len(on), np.int64)
        for i in np.unique(level):
            at = level == i
            found[at] = np.minimum(self.lowest[i][low[at]], self.lowest[i][high[at] - (1 << int(i))])
        length[on] += found
        return length


def _grid_places(starts: np.ndarray, sizes: np.ndarray, least: int, periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places to try and their periods, for texts of ``sizes`` words at ``starts``."""
    most = np.where(sizes >= least, sizes // periods, 0)
    ends = np.cumsum(most)
    first = 0
    while first < ends[-1]:
        # A row is a text with one period; rows come in slices of bounded size.
        rows = np.arange(first, min(first + MOST_PLACES // 8, ends[-1]))
        text = np.searchsorted(ends, rows, side="right")
        period = rows - (ends - most)[text] + 1
        apart = np.maximum(least, periods * period) - period
        count = (sizes[text] - period - 1) // apart + 1
        total = np.cumsum(count)
        keep = max(1, int(np.searchsorted(total, MOST_PLACES, side="right")))
        text, period, apart, count = (x[:keep] for x in (text, period, apart, count))
        number = np.arange(total[keep - 1]) - np.repeat(total[:keep] - count, count)
        yield np.repeat(starts[text], count) + number * np.repeat(apart, count), np.repeat(period, count)
        first += keep


def _near_matches(words: np.ndarray, place: np.ndarray, period: np.ndarray, needed: int) -> np.ndarray:
    """Which places have ``needed`` matching words on one side, themselves included."""
    hit = np.zeros(len(place), bool)
    for way in (1, -1):
        going = np.flatnonzero(words[place] == words[place + period])
        for step in range(1, needed):
            at = np.clip(place[going] + way * step, 0, len(words) - 1 - period[going])
            going = going[words[at] == words[at + period[going]]]
        hit[going] = True
    return hit


def find_runs(words: np.ndarray, sizes: np.ndarray, least: int = LEAST_LENGTH, periods: int = LEAST_PERIODS) -> np.ndarray:
    """``(text, start, length, period)`` of every run, ordered by these.

    ``words`` are the codes of all texts, one text after another.
    """
    none = np.zeros((0, 4), np.int64)
    sizes = np.asarray(sizes, np.int64)
    starts = np.cumsum(sizes) - sizes
    if not (sizes >= least).any():
        return none
    # A run matches itself over at least this many places around a grid place.
    around = min(max(least, periods * p) - p for p in range(1, least + 1))
    needed = (around + 1) // 2
    repeats = np.zeros(len(sizes), bool)
    for place, period in _grid_places(starts, sizes, least, periods):
        hits = place[_near_matches(words, place, period, needed)]
        repeats[np.searchsorted(starts + sizes, hits, side="right")] = True
    chosen = np.flatnonzero(repeats)
    if not len(chosen):
        return none
    # Only these texts need a suffix order. Each gets a last word of its own.
    known = np.unique(np.concatenate([words[starts[t] : starts[t] + sizes[t]] for t in chosen]), return_inverse=True)[1]
    ends = np.cumsum(sizes[chosen])
    joined = np.insert(known, ends, known.max() + 1 + np.arange(len(chosen)))
    starts = ends - sizes[chosen] + np.arange(len(chosen))
    forward = CommonLengths(joined)
    # Backward, a text ends at the last word of the text before it.
    backward, last = CommonLengths(np.append(joined[-2::-1], joined[-1])), len(joined) - 1
    found = none
    for place, period in _grid_places(starts, sizes[chosen], least, periods):
        hit = _near_matches(joined, place, period, needed)
        place, period = place[hit], period[hit]
        text = np.searchsorted(starts, place, side="right") - 1
        before = np.zeros(len(place), np.int64)
        inner = np.flatnonzero(place > starts[text])
        before[inner] = backward(last - place[inner], last - place[inner] - period[inner])
        length = period + before + forward(place, place + period)
        rows = np.stack([chosen[text], place - before - starts[text], length, period], axis=1)
        found = _smallest_periods(np.concatenate([found, rows[length >= np.maximum(least, periods * period)]]))
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _smallest_periods(rows: np.ndarray) -> np.ndarray:
    """One row for each stretch, which is also found with multiples of its period."""
    rows = rows[np.lexsort(rows.T[::-1])]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    return rows[first]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    if not len(runs):
        return b" ".join(words)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)])


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _collapsed(id_col: str, least: int, periods: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", PIECE_BYTES):
            data, bounds = flat(batch.column("text"))
            texts = [data[a:b].tobytes().split() for a, b in zip(bounds[:-1], bounds[1:])]
            sizes = np.array([len(t) for t in texts])
            found = find_runs(word_codes([w for t in texts for w in t]), sizes, least, periods)
            cuts = np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
            own = [found[a:b, 1:] for a, b in zip(cuts[:-1], cuts[1:])]
            runs = pa.ListArray.from_arrays(
                pa.array(cuts, pa.int32()), pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (1, 2, 3)], fields=list(RUN))
            )
            kept = pa.array([_without_repeats(t, r).decode() for t, r in zip(texts, own)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(sizes, pa.int64()), runs, kept], [id_col, "n_words", "runs", "kept"])

    return run


def collapse_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_LENGTH, periods: int = LEAST_PERIODS
) -> DataFrame:
    """``(id, n_words, runs, kept)`` per document.

    Words are parted by ASCII white space and compared unchanged. ``runs`` are
    ``{start, length, period}`` in words, ordered by start and period; ``least``
    is their least length and ``periods`` the least number of periods in one.
    ``kept`` joins the words that are in no run, or in the first period of every
    run they are in, by one space.

    Each row is a document of its own, so ids may repeat or be null. A null text
    has no words. Other columns are ignored, and an empty table gives no rows. A
    task holds about 1 MB of text at once, or one document if that is longer.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string"
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(_collapsed(id_col, least, periods), schema)
