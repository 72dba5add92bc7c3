"""Groups of edited copies that are only alike through other texts."""

import random

from spokewise.llm.bag_minhash import _likely_in, elements_of, near_duplicate_classes, sharing_rare_elements
from tests.llm.test_near_duplicates import similarity


def edited_copies(rng, copies, length=300, edits=5):
    """A made-up text and copies of it with a few words replaced in each."""
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    text = [word() for _ in range(length)]
    out = [text]
    for _ in range(copies):
        out.append(list(text))
        for at in rng.sample(range(10, length - 10), edits):
            out[-1][at] = word()
    return [" ".join(words) for words in out]


def test_edited_copies_share_the_class_of_their_source(spark):
    """The source may come anywhere among its copies."""
    rng = random.Random(5)
    rows = []
    for group, copies in enumerate([3, 20, 60, 150]):
        source, *others = edited_copies(rng, copies)
        rows += [(group, text) for text in (source, *others) if similarity(source, text) >= 0.8]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string").repartition(4)
    first = {}
    for i, (group, _) in enumerate(rows):
        first.setdefault(group, i)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert got == {i: first[group] for i, (group, _) in enumerate(rows)}


def test_chains_of_revisions_stay_in_one_class(spark):
    """Made-up texts whose versions are like their neighbours, not like distant ones."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = []
    for chain in range(150):
        text = [word() for _ in range(300)]
        for _ in range(20):
            rows.append((chain, " ".join(text)))
            for at in rng.sample(range(300), rng.choice([5, 6])):
                text[at] = word()
    assert all(similarity(a[1], b[1]) >= 0.8 for a, b in zip(rows, rows[1:]) if a[0] == b[0])
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert got == {i: chain * 20 for i, (chain, _) in enumerate(rows)}


def pairs_of_classes(spark, texts, classes):
    """Pairs of texts of one area that are compared because of their shingles."""
    rows = [(i, 0, 7, c, t) for i, (c, t) in enumerate(zip(classes, texts))]
    frame = spark.createDataFrame(rows, "doc long, part int, area long, class long, text string").repartition(3)
    found = sharing_rare_elements(elements_of(frame, 5), 0.8).collect()
    return {tuple(sorted((r["a"]["doc"], r["b"]["doc"]))) for r in found}


def test_all_similar_texts_of_different_classes_are_compared(spark):
    rng = random.Random(12)
    source, *others = edited_copies(rng, 30, edits=5)
    texts = [*others, *edited_copies(rng, 9, length=40, edits=1), source[:1300], "la " * 90, "la " * 80, "la " * 60]
    classes = [*[0] * 10, *range(1, len(texts) - 9)]
    found = pairs_of_classes(spark, texts, classes)
    pairs = [(i, j) for j in range(len(texts)) for i in range(j) if classes[i] != classes[j]]
    assert {(i, j) for i, j in pairs if similarity(texts[i], texts[j]) >= 0.8} <= found <= set(pairs)


def test_pages_of_one_template_are_not_compared(spark):
    """Made-up pages that share two thirds of their words."""
    rng = random.Random(13)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    template = " ".join(word() for _ in range(200))
    pages = [template + " " + " ".join(word() for _ in range(100)) for _ in range(200)]
    assert pairs_of_classes(spark, pages, list(range(200))) == set()


def test_texts_in_pairs_are_found_without_a_join(spark):
    texts = spark.range(3000).selectExpr("named_struct('doc', id, 'part', cast(id % 7 as int)) as node", "'x' as text")
    wanted = texts.where("node.doc % 100 = 3").select("node")
    found = {r["node"]["doc"] for r in _likely_in(texts, wanted).collect()}
    assert set(range(3, 3000, 100)) <= found and len(found) < 33
