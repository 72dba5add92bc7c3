"""Periodic runs against a search that tries every period at every place."""

import random

import numpy as np
import pytest

from spokewise.llm.periodic import CommonLengths, collapse_runs, find_runs


def direct_runs(words, least=24, periods=3):
    found = {}
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least, periods * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def direct_kept(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def made_up_text(rng, parts):
    words = []
    for _ in range(parts):
        unit = [str(rng.randint(0, rng.choice([1, 3, 30]))) for _ in range(rng.randint(1, 12))]
        repeated = (unit * 20)[: rng.randint(1, 120)]
        words += repeated if rng.random() < 0.6 else [str(rng.randint(0, 50)) for _ in range(rng.randint(0, 40))]
    return words


def test_common_lengths():
    rng = np.random.default_rng(0)
    words = np.append(np.tile(rng.integers(0, 3, 40), 5), 9)
    a, b = rng.integers(0, len(words), (2, 500))
    a, b = a[a != b], b[a != b]
    expected = [next(k for k in range(len(words)) if words[min(x + k, 200)] != words[min(y + k, 200)] or max(x, y) + k >= 200) for x, y in zip(a, b)]
    assert CommonLengths(words)(a, b).tolist() == expected


@pytest.mark.parametrize("least,periods", [(24, 3), (10, 2), (3, 3)])
def test_runs_match_direct_search(least, periods):
    rng = random.Random(least)
    for _ in range(60):
        texts = [made_up_text(rng, rng.randint(0, 6)) for _ in range(rng.randint(1, 6))]
        codes = np.array([int(w) for t in texts for w in t], np.uint64)
        got = find_runs(codes, np.array([len(t) for t in texts]), least, periods).tolist()
        assert got == [[i, *run] for i, t in enumerate(texts) for run in direct_runs(t, least, periods)]


def test_collapsed_texts(spark):
    rng = random.Random(5)
    texts = [" ".join(made_up_text(rng, 5)) for _ in range(40)]
    texts += ["", None, "la " * 5000, "a b\tc\n" * 8, "ü é " * 12 + "end", texts[0]]
    rows = [(i if i % 7 else None, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, kept int").repartition(3)
    got = sorted(((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["kept"]) for r in collapse_runs(docs).collect()), key=str)
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = direct_runs(words) if len(words) < 5000 else [(0, 5000, 1)]
        expected.append((doc_id, len(words), runs, direct_kept(words, runs)))
    assert got == sorted(expected, key=str)
    assert collapse_runs(docs.limit(0)).count() == 0
