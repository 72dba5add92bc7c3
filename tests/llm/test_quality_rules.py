"""Text counts against direct ones, and cutoffs that keep their promise."""

import random
import re
from math import comb

from spokewise.llm.quality_rules import apply_quality_rules, at_most, strictest, text_stats

DOCS = "doc_id long, text string, lang string, failed string, n_words int"


def direct(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    dups = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), dups, len(covered)


def test_stats_match_direct_counts():
    rng = random.Random(4)
    texts = ["", " \n", "a a a a", "é x $%\n\x1c\n\n \x1c\n"]
    texts += ["".join(rng.choice(["a ", "bé ", "c|\n", "a b\n", "<>\t"]) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    for text in texts:
        assert text_stats(text.encode()) == direct(text), repr(text)


def test_binomial_bound_is_exact():
    for k, n, p in [(0, 10, 0.1), (3, 20, 0.2), (5, 5, 0.5)]:
        assert abs(at_most(k, n, p) - sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))) < 1e-12


def test_cutoffs_stop_at_the_first_failure():
    assert strictest([0, 1, 500, 0], 10_000, [4, 3, 2, 1], 0.01, 0.01) == 3
    assert strictest([0, 0], 10, [2, 1], 0.01, 0.01) is None


def test_rules_reject_junk_and_keep_good_documents(spark):
    rng = random.Random(2)
    good = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(60))
    rows = [(i, good(), "en", "x", 1) for i in range(4000)]
    rows += [(5000 + i, good().replace(" ", "### "), "en", "x", 1) for i in range(20)]
    rows += [(6000, good().replace(" ", "### "), None, "x", 1), (6001, None, "en", "x", 1), (None, "", "en", "x", 1), (1, rows[1][1], "en", "x", 1)]
    labels = spark.createDataFrame([(i, 1) for i in range(4000)] + [(5000, 0), (None, 1), (7, None), (9999, 1)], "doc_id long, quality int")
    found = apply_quality_rules(spark.createDataFrame(rows, DOCS), labels).collect()
    assert len(found) == len(rows)
    failed = {r["doc_id"]: r["failed"] for r in found}
    assert all("symbols" in failed[5000 + i] for i in range(20))
    assert sum(bool(failed[i]) for i in range(4000)) <= 0.004 * 5 * 4000
    assert failed[6000] == []  # too few labelled documents without a language


def test_small_strata_share_their_cutoffs(spark):
    """Made-up documents in languages that cannot prove a cutoff by themselves."""
    rng = random.Random(3)
    good = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(60))
    rows = [(i, good(), ["en", "de", "fr", "es"][i % 4], "x", 1) for i in range(400)]
    rows += [(1000 + i, good().replace(" ", "### "), lang, "x", 1) for i, lang in enumerate(["en", "de", "fr", "es", "xx"])]
    labels = spark.createDataFrame([(i, 1) for i in range(400)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in apply_quality_rules(spark.createDataFrame(rows, DOCS), labels).collect()}
    assert all("symbols" in found[1000 + i]["failed"] and found[1000 + i]["ruled"] for i in range(4))
    assert found[1004]["failed"] == [] and not found[1004]["ruled"]  # no label in this language
    assert sum(bool(found[i]["failed"]) for i in range(400)) <= 0.015 * 5 * 400


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert apply_quality_rules(spark.createDataFrame([], DOCS), labels).count() == 0
