"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import numpy as np
import pytest

from spokewise.llm.spelling import letter_rows, letter_words, near_pairs, spelling_forms


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def direct_forms(counts, times=10):
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    found = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        found.append((word, form[word], root, n, len(near[word]), counts[form[word]] if form[word] else None))
    return sorted(found)


def made_up_words(rng, n, letters="abcdeé"):
    words = set()
    while len(words) < n:
        word = "".join(rng.choice(letters) for _ in range(rng.randint(4, 7)))
        at = rng.randrange(len(word))
        words |= {word, word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at:]}
    return sorted(words)


@pytest.mark.parametrize("longer", [0, 1])
def test_near_pairs(longer):
    words = made_up_words(random.Random(longer), 3000, "abcdefghijÿà")
    a, b = ([w for w in words if len(w) == size] for size in (6, 6 + longer))
    i, j = near_pairs(letter_rows(a), letter_rows(b), 8)
    expected = {(x, y) for x, v in enumerate(a) for y, w in enumerate(b) if is_near(v, w)}
    assert len(i) == len(expected) and set(zip(i.tolist(), j.tolist())) == expected


@pytest.mark.parametrize("part_words", [1 << 15, 50])
def test_forms_match_all_pairs(spark, part_words):
    rng = random.Random(part_words)
    counts = {w: int(10 ** rng.uniform(0, 5)) for w in made_up_words(rng, 900)}
    counts["x" * 3000] = 40
    counts["x" * 3001] = 4
    rows = [(w, n, 1) for w, n in counts.items()] + [(None, 3, 1), ("", 4, 1), ("null", None, 1)]
    found = spelling_forms(spark.createDataFrame(rows, "word string, n long, form int"), part_words=part_words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == direct_forms(counts)


def test_words_of_texts(spark):
    texts = ["Straßen STRAßEN straßen-Bahnen", "a1b ÉCOLIERS écoliers", None, "", "écoliers,écoliersĀbcdefgh", "×÷×÷×÷×", "kurz " * 9]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = {r["word"]: r["n"] for r in letter_words(docs, least_count=1).collect()}
    assert got == {"straßen": 3, "Écoliers": 1, "écoliers": 3, "bcdefgh": 1, "×÷×÷×÷×": 1}
    assert [r["word"] for r in letter_words(docs).orderBy("word").collect()] == ["straßen", "écoliers"]
    assert spelling_forms(letter_words(docs.limit(0))).count() == 0
