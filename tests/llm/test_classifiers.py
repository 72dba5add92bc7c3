"""Held-out accuracy of the classifiers on made-up labelled texts."""

import random

import pytest

from spokewise.llm.labels import fold, labelled_texts
from spokewise.llm.neighbours import fit_quality, score_quality
from spokewise.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, score double, id int, label int"


def made_up(kind: str):
    """Invented words; bad texts are shouted or hold invented insults."""
    rng = random.Random(1)
    syllables = ["ta", "ro", "mi", "ne", "su", "lo", "ka", "vi"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(900):
        words, marked = [word() for _ in range(rng.randint(60, 200))], i % 4 == 0
        if marked and kind == "toxic":
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(["grumbold", "fizzwit", "Snarg!"])
        elif marked:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), int(marked == (kind == "toxic"))))
    return rows


@pytest.mark.parametrize("kind, fit, score", [("quality", fit_quality, score_quality), ("toxic", fit_toxicity, score_toxicity)])
def test_held_out_accuracy_and_odd_rows(spark, kind, fit, score):
    rows = made_up(kind)
    odd = [(1000, None), (1001, ""), (None, "a b"), (5, rows[5][1]), (1002, "ta ro " * 50_000)]
    docs = spark.createDataFrame([(i, t, 0.0, 1, 1) for i, t, _ in rows] + [(i, t, None, None, None) for i, t in odd], DOCS)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (7, None), (5000, 1)], f"doc_id long, {kind} int")
    model = fit(labelled_texts(docs, labels.where(fold("doc_id", 3) != 1), "doc_id", "text", kind, 400))
    held = {r["doc_id"] for r in labels.where(fold("doc_id", 3) == 1).collect()}
    found = score(docs, model).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in found)
    scores = {r["doc_id"]: r["score"] for r in found}
    right = [(scores[i] >= 0.5) == bool(y) for i, _, y in rows if i in held]
    assert len(right) > 200 and sum(right) > 0.97 * len(right)


@pytest.mark.parametrize("kind, fit, score", [("quality", fit_quality, score_quality), ("toxic", fit_toxicity, score_toxicity)])
def test_without_labels_or_documents(spark, kind, fit, score):
    docs = spark.createDataFrame([(1, "a b c", 0.0, 1, 1)], DOCS)
    model = fit(labelled_texts(docs, spark.createDataFrame([], f"doc_id long, {kind} int"), "doc_id", "text", kind, 10))
    assert [r["score"] for r in score(docs, model).collect()] == [0.5]
    assert score(docs.limit(0), model).count() == 0
