"""Near-duplicate classes against all pairs, and the signatures' estimates."""

import random
from collections import Counter

import numpy as np

from spokewise.llm.bag_minhash import near_duplicate_classes, signatures
from spokewise.llm.components import components

SCHEMA = "doc_id long, text string, key string, node int"


def similarity(a, b):
    x, y = (Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter() for w in (a.split(), b.split()))
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def direct_classes(rows):
    top = {i: i for i, *_ in rows}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, a in rows:
        for j, b in rows:
            if j < i and (a == b or similarity(a, b) >= 0.8):
                x, y = find(i), find(j)
                top[max(x, y)] = min(x, y)
    return {i: find(i) for i in top}


def test_signatures_estimate_weighted_overlap():
    rng = np.random.default_rng(3)
    elements = rng.integers(0, 2**48, 60).astype(np.uint64)
    a, b = rng.integers(0, 12, 60), rng.integers(0, 12, 60)
    b[:40] = a[:40]
    both = np.concatenate([elements[a > 0], elements[b > 0]])
    rows = np.repeat([0, 1], [(a > 0).sum(), (b > 0).sum()])
    found = signatures(both, np.concatenate([a[a > 0], b[b > 0]]), rows, 2, 20_000)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((found[0] == found[1]).mean() - expected) < 0.015


def test_classes_match_all_pairs(spark):
    """Made-up texts with copies, light and heavy edits, and chains of edits."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = []
    for _ in range(25):
        text = [word() for _ in range(rng.choice([3, 6, 40, 120, 300]))]
        for _ in range(rng.choice([1, 1, 2, 6, 12])):
            rows.append(" ".join(text))
            copy = list(text)
            for _ in range(rng.choice([0, 1, 2, len(text) // 15])):
                copy[rng.randrange(len(copy))] = word()
            text = copy if rng.random() < 0.5 else text
            rows.append(" ".join(copy))
    rows += ["", "", " ", "one", "one", "la " * 300, "la " * 290]
    rng.shuffle(rows)
    numbered = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t or None if i % 2 else t, "x", 1) for i, t in numbered], SCHEMA).repartition(4)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert got == direct_classes(numbered)


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(0)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300)]
    rng.shuffle(links)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 300: 300, 301: 300}


def test_odd_tables(spark):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", "x", 1), (4, "a b c d e f", "x", 1), (4, "a b c d e f", "x", 1), (4, "other", None, None)]
    got = sorted(map(str, near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == sorted(map(str, spark.createDataFrame([(None, None), (4, None), (4, None), (4, 4)], "doc_id long, class_id long").collect()))
