"""Quality rules whose cutoffs bound how many good documents they reject.

Each rule rejects documents above a cutoff of one ratio (symbols per word,
repeated lines, and so on). The cutoffs are chosen on labelled documents, apart
for each stratum, so that with high confidence a rule rejects at most a given
share of the good ones:

* A rule's cutoffs are tried from the loosest to the strictest. One passes if
  an exact binomial test rules out a false-rejection rate above ``risk``. The
  first failure ends the sequence, which keeps the error of the whole sequence
  at that of one test.
* The allowed error is divided by the number of rules and strata, so all
  cutoffs together hold with confidence ``1 - error``.

Strata with too few labelled documents to prove anything share one test and its
cutoffs. Its bound is ``pooled_risk``, which a few hundred documents can prove,
and holds for these strata as a whole. A stratum without any document labelled
good, or whose shared test proves nothing, gets no cutoffs and loses no document
to these rules; ``ruled`` is false for its documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import exp, lgamma, log

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.text import pieces, table
from spokewise.session import scratch_dir

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\x0c"

RISK = 0.004
POOLED_RISK = 0.015
ERROR = 0.05

#: Ratio of each rule and its cutoffs, the loosest first.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols": ("n_symbols / greatest(n_words, 1)", [3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1]),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3]),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", [0.5, 0.4, 0.3, 0.25, 0.2, 0.15]),
    "long_words": ("word_chars / greatest(n_words, 1)", [40.0, 30.0, 20.0, 15.0, 12.0, 10.0]),
    "short_words": ("-word_chars / greatest(n_words, 1)", [-1.2, -1.5, -2.0, -2.5, -3.0]),
}
STATS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, total = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            total += at + 3 - max(covered, at)
            covered = at + 3
    return total


def text_stats(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = len(text.translate(None, SPACE).decode())
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated_words(words)


def with_stats(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    names = [c.split()[0] for c in STATS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 24):
            rows = [text_stats(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("stratum"), *(pa.array(c, pa.int64()) for c in zip(*rows))], ["doc_id", "stratum", *names]
            )

    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit(""))
    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), stratum.alias("stratum"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(run, f"doc_id long, stratum string, {STATS}")


def at_most(k: int, n: int, rate: float) -> float:
    """Exact probability of at most ``k`` successes in ``n`` binomial trials."""
    if k >= n:
        return 1.0
    terms = (lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(rate) + (n - i) * log(1 - rate) for i in range(k + 1))
    return min(1.0, sum(map(exp, terms)))


def strictest(rejected: list[int], n: int, cutoffs: list[float], risk: float, error: float) -> float | None:
    """The last cutoff of the sequence before the first that fails its test."""
    best = None
    for cutoff, k in zip(cutoffs, rejected):
        if k > risk * n or at_most(k, n, risk) > error:
            break
        best = cutoff
    return best


def choose_cutoffs(good: DataFrame, risk: float = RISK, error: float = ERROR, pooled_risk: float = POOLED_RISK) -> DataFrame:
    """``(stratum, <rule> ...)`` from the stats of documents labelled good."""
    counts = [F.sum((F.expr(ratio) > cutoff).cast("long")).alias(f"{rule}_{i}") for rule, (ratio, cutoffs) in RULES.items() for i, cutoff in enumerate(cutoffs)]
    strata = good.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), *counts)
    # Documents that prove the risk if a rule rejects none of them.
    least = log(error / len(RULES) / max(1, strata.count())) / log(1 - risk)
    strata = strata.withColumn("pool", F.when(F.col("n") >= least, F.col("stratum")))
    pools = strata.groupBy("pool").agg(*(F.sum(c).alias(c) for c in strata.columns if c not in ("stratum", "pool")))
    share = error / len(RULES) / max(1, pools.count())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.to_dict("records"):
                shared = pd.isna(row["pool"])
                allowed = max(risk, pooled_risk) if shared else risk
                found = (strictest([row[f"{rule}_{i}"] for i in range(len(c))], row["n"], c, allowed, share) for rule, (_, c) in RULES.items())
                rows.append((None if shared else row["pool"], *found))
            yield pd.DataFrame(rows, columns=["pool", *RULES])

    cutoffs = pools.mapInPandas(run, "pool string, " + ", ".join(f"{rule} double" for rule in RULES)).withColumnRenamed("pool", "of")
    return strata.select("stratum", "pool").join(cutoffs, F.col("pool").eqNullSafe(F.col("of"))).select("stratum", *RULES)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
    risk: float = RISK,
    error: float = ERROR,
    pooled_risk: float = POOLED_RISK,
) -> DataFrame:
    """``(doc_id, stratum, <stats>, failed, ruled)`` for every document.

    ``failed`` lists the rules that reject it, and ``ruled`` says whether its
    stratum has any cutoff. ``labels`` holds ``doc_id`` and
    a label of 1 for good documents; other labels, nulls and ids without a
    document are left out. Nulls are empty texts, a null stratum is one of its
    own, repeated rows are judged alike, and other columns are ignored.
    """
    path = scratch_dir(docs.sparkSession, "text-stats")
    with_stats(docs, id_col, text_col, stratum_col).write.parquet(path)
    stats = docs.sparkSession.read.parquet(path)
    good = labels.where(F.col(label_col) == 1).select(F.col(id_col).cast("long").alias("doc_id")).distinct()
    cutoffs = choose_cutoffs(stats.join(good, "doc_id", "left_semi"), risk, error, pooled_risk)
    failed = F.array_compact(F.array(*(F.when(F.expr(ratio) > F.col(rule), F.lit(rule)) for rule, (ratio, _) in RULES.items())))
    return stats.join(cutoffs, "stratum", "left").select(*stats.columns, failed.alias("failed"), F.coalesce(*RULES).isNotNull().alias("ruled"))


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules, and whether each document is kept.

    Documents under 50 words, or with more than half of their words in repeated
    windows, fail before any learned rule.
    """
    found = apply_quality_rules(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), (~base & (F.size("failed") == 0)).alias("kept")
    )
