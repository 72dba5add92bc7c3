"""Token ids, length totals and packing against direct computations."""

import random
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from spokewise.llm.lengths import context_totals, length_histogram
from spokewise.llm.packing import pack_counts, pack_documents
from spokewise.llm.text import table
from spokewise.llm.tokens import chunk_ids, default_tokenizer
from tests.conftest import data_dir

# Made-up texts that a tokenizer may trip over.
ODD = [None, "", " \n ", "it's WE'LL 12 x_y__z", "<|endoftext|> a<|startoftext|>b", "ΣΑΣ Ünï é ́x", "a\x1cb\x85c d", "ŉ ǅ ª º µ İI ñ¿?", "日本 語🙂", "\x00\x07 a\x7fb", "word " * 5000]
SCHEMA = "doc_id long, text string, length string, part int"


@lru_cache
def full_ids(text):
    return encoder().encode(text or "", add_special_tokens=False).ids


@lru_cache
def encoder():
    return Tokenizer.from_file(default_tokenizer())


def test_chunk_ids_equal_whole_text_ids(spark):
    texts = [r["text"] for r in table(spark, data_dir("sf0.001"), "documents").collect()] + ODD
    ids = chunk_ids(default_tokenizer())
    for text in texts:
        got = np.frombuffer(ids.of((text or "").encode()), "<u4").tolist()
        assert got == full_ids(text), repr(text)[:80]


def test_packing_places_every_token_once(spark):
    rng = random.Random(5)
    texts = ODD + ["a b c " * rng.choice([1, 30, 400, 700, 1300]) for _ in range(80)] + ["same text"] * 40
    rows = [(None if i == 3 else i // 2 * 2, t, "x", 1) for i, t in enumerate(texts)]
    found = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), capacity=1024).collect()
    expected = sorted(zlib.crc32(np.array([*full_ids(t), 1][at : at + 1024], "<u4").tobytes()) for t in texts for at in range(0, len(full_ids(t)) + 1, 1024))
    assert sorted(r["ids_crc32"] for r in found) == expected
    bins = defaultdict(list)
    for r in found:
        assert len(r["ids"]) == 4 * r["length"] and r["start"] == 1024 * r["piece"]
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in bins.values():
        ends = [sum(p) for p in sorted(places)]
        assert [p[0] for p in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    total = sum(r["length"] for r in found)
    assert len(bins) <= -(-total // 1024) + 1


@pytest.mark.parametrize("seed", range(20))
def test_pack_counts_is_complete_and_tight(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 50, 100])
    counts = {rng.randint(1, capacity): rng.randint(0, 9) for _ in range(rng.randint(1, 40))}
    packed = pack_counts(counts, capacity)
    total = defaultdict(int)
    for count, contents in packed:
        assert sum(n * c for n, c in contents) <= capacity
        for length, copies in contents:
            total[length] += count * copies
    assert total == {k: v for k, v in counts.items() if v}
    items = sorted((k for k, v in counts.items() for _ in range(v)), reverse=True)
    gaps: list[int] = []  # plain best-fit decreasing
    for item in items:
        fitting = [g for g in gaps if g >= item]
        gaps.append((gaps.pop(gaps.index(min(fitting))) if fitting else capacity) - item)
    assert sum(c for c, _ in packed) <= len(gaps) + 1


def test_context_totals_match_direct_sums(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(ODD + ["a b"] * 3)], SCHEMA)
    lengths = [len(full_ids(t)) for t in ODD + ["a b"] * 3]
    for r in context_totals(length_histogram(docs)).collect():
        limit = r["length"]
        assert r["documents"] == lengths.count(limit)
        assert r["longer"] == sum(n > limit for n in lengths)
        assert r["truncated_tokens"] == sum(min(n, limit) for n in lengths)
        assert r["total_tokens"] == sum(lengths)
        assert abs(r["quantile"] - sum(n <= limit for n in lengths) / len(lengths)) < 1e-12


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert pack_documents(empty).count() == 0
    assert context_totals(length_histogram(empty)).count() == 0
