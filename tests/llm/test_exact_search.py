"""Nearest vectors against a full sort of all scores."""

import math
import random

import pytest

from spokewise.llm import exact_search
from spokewise.llm.exact_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


def direct(queries, vectors, k):
    def codes(row):
        if row[0] is None or row[1] is None or any(x is None or not math.isfinite(x) for x in row[1]):
            return None
        return [math.floor(64 * x) for x in row[1]]

    found = []
    for query in queries:
        if (own := codes(query)) is None:
            continue
        others = [(-sum(a * b for a, b in zip(own, c)), v[0]) for v in vectors if v[0] != query[0] and (c := codes(v)) is not None]
        found += [(query[0], rank, vec_id, -score) for rank, (score, vec_id) in enumerate(sorted(others)[:k], 1)]
    return sorted(found)


def rows_of(frame):
    return sorted(map(tuple, frame.collect()))


@pytest.mark.parametrize("spread", [0.3, 40.0, 4e5])
def test_matches_full_sort(spark, monkeypatch, spread):
    """Small blocks, many copies of one vector, ties, and vectors that don't count."""
    monkeypatch.setattr(exact_search, "ROWS", 7)
    monkeypatch.setattr(exact_search, "COLUMNS", 16)
    monkeypatch.setattr(exact_search, "MOST_QUERIES", 21)
    rng = random.Random(int(spread))
    vector = lambda n=6: [float(rng.choice([0.0, spread, -spread, rng.gauss(0, spread)])) for _ in range(n)]
    common = vector()
    rows = [(i, common if i % 3 == 0 else vector(), "x", 1) for i in range(150)]
    rows += [(200, None, "x", 1), (201, [1.0, None, 0.0], "x", 1), (202, [math.nan] * 6, "x", 1), (203, [math.inf] * 6, "x", 1)]
    rows += [(None, vector(), "x", 1), (204, [], "x", 1), (205, vector(3), "x", 1), (206, vector(9), None, None)]
    rng.shuffle(rows)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    stored = [tuple(r) for r in vectors.collect()]
    chosen = [r for r in stored if r[0] is not None and r[0] % 5 == 0 or r[0] in (201, 204, 206)]
    queries = vectors.where("vec_id % 5 = 0 or vec_id in (201, 204, 206)")
    assert rows_of(nearest_vectors(queries, vectors, 8)) == direct(chosen, stored, 8)


def test_small_tables(spark):
    rows = [(1, [1.0, 0.5], "x", 1), (2, [0.5, 0.5], "x", 1), (3, [0.5, 0.5], "x", 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert rows_of(nearest_vectors(vectors, vectors, 20)) == direct(rows, rows, 20)
    empty = vectors.limit(0)
    assert nearest_vectors(empty, vectors, 3).count() == 0
    assert nearest_vectors(vectors, empty, 3).count() == 0
    assert nearest_vectors(vectors, vectors, 3).columns == ["query_id", "rank", "vec_id", "score"]
