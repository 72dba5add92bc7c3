"""Benchmark passages against a search of every window."""

import random
import re

import pytest

from spokewise.llm.decontaminate import find_benchmark_passages

DOCS = "doc_id long, text string, items string, part int"
ITEMS = "item_id long, text string, hits int"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, other in items:
        own = words_of(other)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[i : i + size]:
                    hit.update(range(at, at + size))
                    found.add("" if item is None else str(item))
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_passages_match_brute_force(spark, block_bytes):
    rng = random.Random(1)
    say = lambda n: " ".join(rng.choice(["The", "a", "é2", "ox-cart", "RUN", "ß", "my"]) for _ in range(n))
    items = [(i, say(rng.choice([3, 9, 10, 14, 30]))) for i in range(20)] + [(20, None), (21, " ,"), (None, say(12)), (3, say(11))]
    texts = [say(200), None, "", "!?", *(f"{say(40)} {rng.choice(items)[1]}. {say(5)}" for _ in range(40))]
    rows = [(None if i == 7 else i, t, "x", 1) for i, t in enumerate(texts)] + [(5, texts[5], "x", 1), (5, texts[6], "x", 1)]
    found = find_benchmark_passages(
        spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame([(*r, 1) for r in items], ITEMS), block_bytes=block_bytes
    )
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_words"], sorted(r["hits"]), sorted(r["items"])) for r in found.collect())
    assert got == sorted((-1 if i is None else i, *brute_force(t, items)) for i, t, *_ in rows)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "x", 1)], DOCS), spark.createDataFrame([], ITEMS)
    assert [(r["n_words"], r["hits"], r["items"]) for r in find_benchmark_passages(docs, items).collect()] == [(2, [], [])]
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
