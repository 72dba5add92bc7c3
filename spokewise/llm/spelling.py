"""Spelling variants of words, found with k-d trees over letter counts.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. The letter counts of such words differ by two at most: one letter
more, one less, or both. A k-d tree splits the words of one length by how often
they hold a letter, so a word only has to be looked for in boxes that one letter
more and one less can reach. Words of the same length and of one letter more are
searched for separately, the latter without a letter less. What is found there is
compared letter by letter.

The upper part of each tree deals the vocabulary out over tasks, and every task
grows its own tree below that. A word goes to each part that may hold words near
it, with its count, and only the number of its near words there and the most
frequent one come back.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.text import pieces
from spokewise.session import scratch_dir

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A form occurs at least this many times as often as its variant.
TIMES = 10
PIECE_BYTES = 1 << 20
#: Different words a task counts before it passes the counts on.
MOST_COUNTED = 200_000
#: Words of one length in a part of the upper tree, about.
PART_WORDS = 1 << 15
#: Words, about, that decide where the upper trees split. They only affect balance.
MOST_SAMPLED = 100_000
LEAF_WORDS = 64
LETTERS = 32


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each word (a row of Latin-1 letters) has each letter.

    Accented letters share a place with others, which never adds to a distance.
    """
    place = np.arange(len(words))[:, None] * LETTERS + (words & (LETTERS - 1))
    return np.bincount(place.ravel(), minlength=len(words) * LETTERS).reshape(-1, LETTERS)


def letter_bits(counts: np.ndarray) -> np.ndarray:
    """64 bits for each word, which differ no more than the letter counts do."""
    place = np.arange(LETTERS, dtype=np.uint64)
    once = ((counts > 0).astype(np.uint64) << place).sum(axis=1, dtype=np.uint64)
    twice = ((counts > 1).astype(np.uint64) << (place + np.uint64(32))).sum(axis=1, dtype=np.uint64)
    return once | twice


def letter_rows(words: list[str]) -> np.ndarray:
    """Words of one length as rows of Latin-1 letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def grow(counts: np.ndarray, size: int, leaves: list[np.ndarray]) -> tuple | int:
    """A k-d tree with leaves of about ``size`` rows.

    An inner node is ``(letter, most, fewer, more)``: rows with at most ``most``
    of the letter are below ``fewer``. A leaf is its number in ``leaves``, to
    which its rows are added. Rows with equal counts stay together.
    """

    def below(rows: np.ndarray) -> tuple | int:
        if len(rows) > size:
            own = counts[rows]
            most = own.mean(axis=0).astype(np.int64)
            share = (own > most).mean(axis=0)
            letter = int(np.abs(share - 0.5).argmin())
            if 0 < share[letter] < 1:
                more = own[:, letter] > most[letter]
                return letter, int(most[letter]), below(rows[~more]), below(rows[more])
        leaves.append(rows)
        return len(leaves) - 1

    return below(np.arange(len(counts)))


def within_reach(tree: tuple | int, counts: np.ndarray, added: int, removed: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(leaf, rows)``: the rows that reach the leaf's box.

    A row may gain ``added`` letters and lose ``removed``.
    """
    rows = np.arange(len(counts))
    none = np.zeros(len(counts), np.int64)
    stack = [(tree, rows, none, none, {}, {})]
    while stack:
        node, rows, gained, lost, low, high = stack.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        letter, most, fewer, more = node
        own = counts[rows, letter]
        # Only what the new side of the box adds to the way is counted.
        up = gained + np.maximum(0, most + 1 - own) - np.maximum(0, low.get(letter, 0) - own)
        down = lost + np.maximum(0, own - most)
        if letter in high:
            down = down - np.maximum(0, own - high[letter])
        keep = up <= added
        stack.append((more, rows[keep], up[keep], lost[keep], {**low, letter: most + 1}, high))
        keep = down <= removed
        stack.append((fewer, rows[keep], gained[keep], down[keep], low, {**high, letter: most}))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(axis=1) == 1


def one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of ``b`` are those of ``a`` with one letter more."""
    size = a.shape[1]
    front, back = a != b[:, :-1], (a != b[:, 1:])[:, ::-1]
    same = [np.where(x.any(axis=1), x.argmax(axis=1), size) for x in (front, back)]
    return same[0] + same[1] >= size


def near_pairs(words: np.ndarray, others: np.ndarray, leaf_words: int = LEAF_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(i, j)`` of all near ``words[i]`` and ``others[j]``.

    ``others`` are as long as ``words`` or have one letter more.
    """
    longer = others.shape[1] - words.shape[1]
    check = one_inserted if longer else one_replaced
    counts, other_counts = letter_counts(words), letter_counts(others)
    bits, other_bits = letter_bits(counts), letter_bits(other_counts)
    leaves: list[np.ndarray] = []
    tree = grow(other_counts, leaf_words, leaves)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for leaf, rows in within_reach(tree, counts, 1, 1 - longer):
        for at in range(0, len(rows), 1 << 14):
            some = rows[at : at + (1 << 14)]
            # Words with equal letters in one leaf may be many.
            for first in range(0, len(leaves[leaf]), 4 * leaf_words):
                there = leaves[leaf][first : first + 4 * leaf_words]
                i, j = np.nonzero(np.bitwise_count(bits[some][:, None] ^ other_bits[there]) <= 2 - longer)
                i, j = some[i], there[j]
                near = check(words[i], others[j])
                found.append((i[near], j[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _counted(pattern: str, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import re

        letters = re.compile(pattern + "{%d,}" % least)
        counts: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in pieces(batches, "text", PIECE_BYTES):
            for text in batch.column("text"):
                # Lowering bytes only changes A-Z.
                counts.update(letters.findall(text.as_buffer().to_pybytes().lower().decode()))
            if len(counts) > MOST_COUNTED:
                yield passed_on()
        yield passed_on()

    return run


def letter_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: unbroken runs of Latin letters and how often they occur.

    Only A-Z are lower-cased. Null texts have no words.
    """
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    counts = texts.mapInArrow(_counted("[a-zÀ-ÿ]", least_letters), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _dealt(trees: dict[int, tuple | int]):
    """Each word beside every part that may hold words near it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sizes = batch.column("word"), batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                counts = letter_counts(letter_rows(words.take(pa.array(own)).to_pylist()))
                for longer in (0, 1):
                    if size + longer not in trees:
                        continue
                    tree = trees[size + longer]
                    home = np.full(len(own), -1)
                    if not longer:
                        for part, rows in within_reach(tree, counts, 0, 0):
                            home[rows] = part
                    for part, rows in within_reach(tree, counts, 1, 1 - longer):
                        out = batch.take(pa.array(own[rows]))
                        columns = [pa.array(np.full(len(rows), x), pa.int64()) for x in (size + longer, part)]
                        yield pa.RecordBatch.from_arrays(
                            [*columns, pa.array(home[rows] == part), out.column("word"), out.column("n")], ["length", "part", "home", "word", "n"]
                        )

    return run


def _nearest_forms(rows: pa.Table) -> pa.Table:
    """Near words of all rows among the part's own ones: how many, and the most frequent."""
    length = rows["length"][0].as_py()
    rows = rows.sort_by("word")
    words, n = np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy()
    home = np.flatnonzero(rows["home"].to_numpy())
    sizes = np.array([len(w) for w in words])
    pairs = []
    if len(home):
        here = letter_rows(words[home].tolist())
        for shorter in (0, 1):
            own = np.flatnonzero(sizes == length - shorter)
            if len(own):
                i, j = near_pairs(letter_rows(words[own].tolist()), here)
                pairs.append((own[i], home[j]))
                if shorter:
                    pairs.append((home[j], own[i]))
    word, near = (np.concatenate([p[k] for p in pairs] or [np.zeros(0, np.int64)]) for k in (0, 1))
    # Rows are in the order of the words, which settles ties.
    order = np.lexsort((near, -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(word)))
    take = lambda x: pa.array(words[x].tolist(), pa.string())
    return pa.table({"word": take(word[first]), "n_near": count, "near": take(near[first]), "near_n": n[near[first]]})


def _upper_trees(words: DataFrame, part_words: int) -> dict[int, tuple | int]:
    """A tree for each length, with parts of about ``part_words`` words."""
    totals = {r["size"]: r["n"] for r in words.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = defaultdict(list)
    if max(totals.values(), default=0) > part_words:
        one_in = -(-sum(totals.values()) // MOST_SAMPLED)
        for row in words.where(F.pmod(F.xxhash64("word"), F.lit(one_in)) == 0).select("word").collect():
            sample[len(row["word"])].append(row["word"])
    share = sum(map(len, sample.values())) / max(1, sum(totals.values()))
    trees = {}
    for size, total in totals.items():
        large = total > part_words and sample[size]
        trees[size] = grow(letter_counts(letter_rows(sample[size])), max(1, int(part_words * share)), []) if large else 0
    return trees


def _stored(frame: DataFrame, label: str) -> DataFrame:
    path = scratch_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last form reached from each word that has one.

    Each step doubles the distance. A form is more frequent than its variant,
    so no way leads back.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = _stored(moved, "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_forms(words: DataFrame, times: int = TIMES, part_words: int = PART_WORDS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for words with their counts ``n``.

    ``n_near`` counts the words that one letter inserted, deleted or replaced
    makes of this one. ``form`` is the most frequent of them (of equals the first
    in code-point order) if it occurs at least ``times`` as often, else null.
    ``root`` is the last word reached by following forms, or the word itself.

    Words hold letters up to U+00FF, as :func:`letter_words` finds them. Repeated
    words are added up; rows with a null, or an empty word, are left out. Other
    columns are ignored, and an empty table gives no rows.
    """
    known = words.where("word != '' and n is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    known = _stored(known.withColumn("size", F.length("word")), "words")
    schema = "length long, part long, home boolean, word string, n long"
    dealt = known.mapInArrow(_dealt(_upper_trees(known, part_words)), schema)
    near = dealt.groupBy("length", "part").applyInArrow(_nearest_forms, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    found = known.join(near, "word", "left").select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n"))
    is_form = F.col("near_n") >= times * F.col("n")
    found = _stored(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("near")).alias("form"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
