"""Repeated passages against a brute-force pass over all windows."""

import random

import numpy as np
import pytest

from spokewise.llm import suffix_array, suffix_tree

SCHEMA = "doc_id long, text string, start string, anchor int"


def made_up_rows(seed: int) -> list[tuple]:
    """Invented documents with shared passages, runs of one letter and copies."""
    rng = random.Random(seed)
    words = ["ab", "cde", "f", "ghij", "éü", "k,", "zz"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "  "]) for _ in range(n))
    shared = [text(40) for _ in range(4)]
    rows = [(i, "".join(rng.choice([text(15), rng.choice(shared), rng.choice(shared)[:90]]) for _ in range(rng.randint(0, 6)))) for i in range(60)]
    rows += [(100, "a" * 700), (101, "a" * 130 + "b" + "a" * 99), (102, None), (103, ""), (104, " \n "), (None, shared[0]), (105, rows[7][1]), (105, rows[7][1])]
    rng.shuffle(rows)
    return [(i, t, "x", 1) for i, t in rows]


def brute_force(rows: list[tuple], size: int, words: bool) -> dict:
    first: dict = {}
    order = sorted({(-1 if r[0] is None else r[0], r[1] or "") for r in rows})
    units = {i: t.encode().split() if words else t.encode() for i, t in order}
    for i, _ in order:
        for at in range(len(units[i]) - size + 1):
            first.setdefault(tuple(units[i][at : at + size]), (i, at))
    out = {}
    for i, _ in order:
        gone = np.zeros(len(units[i]), bool)
        for at in range(len(units[i]) - size + 1):
            found = first[tuple(units[i][at : at + size])]
            if found[0] != i or not words and found != (i, at):
                gone[at : at + size] = True
        kept = [u for u, g in zip(units[i], gone) if not g]
        out[i] = (int(gone.sum()), " ".join(w.decode() for w in kept) if words else bytes(kept))
    return out


@pytest.mark.parametrize("limits", [{}, {"max_group": 3, "chunk_bytes": 500}])
@pytest.mark.parametrize("words", [False, True])
def test_removal_matches_brute_force(spark, words, limits):
    rows = made_up_rows(3)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    if words:
        size, found = 13, suffix_tree.remove_repeated_words(docs, windows=suffix_tree.word_windows(**limits))
    else:
        size, found = 100, suffix_array.remove_repeated_bytes(docs, windows=suffix_array.byte_windows(**limits))
    expected = brute_force(rows, size, words)
    got = found.collect()
    assert len(got) == len(rows)
    for row in got:
        removed = sum(s["end"] - s["start"] for s in row["spans"])
        kept = row["kept"] if words else bytes(row["kept"])
        assert (removed, kept) == expected[-1 if row["doc_id"] is None else row["doc_id"]], row["doc_id"]


@pytest.mark.parametrize("limits", [{}, {"max_group": 1}])
def test_passages_that_repeat_only_themselves(spark, limits):
    """Made-up texts, each with a passage of its own that starts over and over."""
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    units = ["-", "=", "#", "*", *(noise(n) for n in (2, 4, 17, 40, 60, 64, 65, 66, 99, 100, 130) for _ in range(4))]
    lengths = [99 + len(unit) + (1, 2, 30, 400)[i % 4] for i, unit in enumerate(units)]
    rows = [(i, noise(150) + (unit * 600)[:length] + noise(150), "x", 1) for i, (unit, length) in enumerate(zip(units, lengths))]
    found = suffix_array.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), windows=suffix_array.byte_windows(**limits)).collect()
    expected = brute_force(rows, 100, False)
    assert all(removed for removed, _ in expected.values())
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == {i: kept for i, (_, kept) in expected.items()}


@pytest.mark.parametrize("remove", [suffix_tree.remove_repeated_words, suffix_array.remove_repeated_bytes])
def test_empty_table(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_prefix_classes_match_slices():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 3, 3000).astype(np.uint8)
    text[1000:1400] = text[200:600]
    ring = np.concatenate([text, text[:50]]).tobytes()
    number = suffix_array.long_prefix_classes(text, 50)
    slices = [ring[i : i + 50] for i in range(len(text))]
    assert len(set(slices)) == len(set(number)) == len(set(zip(slices, number)))


def test_prefix_groups_keep_repeats_together():
    words = np.random.default_rng(2).integers(0, 2, 5000)
    suffixes = np.arange(4990)
    groups = list(suffix_tree.prefix_groups(words, suffixes, 10, 100))
    assert sorted(np.concatenate(groups)) == list(suffixes)
    where = {}
    for number, group in enumerate(groups):
        for at in group:
            assert where.setdefault(tuple(words[at : at + 10]), number) == number
    assert max(map(len, groups)) <= 100


@pytest.mark.parametrize("length", [1, 2, 13, 36, 100])
def test_repetitive_text_takes_few_steps(monkeypatch, length):
    # Made-up text in which nearly all places stay alike for long.
    text = b"jacibo " * 60 + b"end" + b"jacibo " * 50 + b"a" * 300
    steps, cumsum = [], np.cumsum
    monkeypatch.setattr(np, "cumsum", lambda *args, **more: steps.append(1) or cumsum(*args, **more))
    found = suffix_array.long_prefix_classes(np.frombuffer(text, np.uint8), length)
    assert len(steps) < 25
    windows = [(text * 2)[i : i + length] for i in range(len(text))]
    assert len(set(zip(windows, found.tolist()))) == len(set(windows)) == len(set(found.tolist()))
