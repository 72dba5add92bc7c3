"""Toxicity from compression distance between two zstandard dictionaries.

One dictionary is trained on ordinary text, the other also on toxic text. A
window of toxic text is shorter when compressed with the second. Savings are
small on raw text, where a short insult costs about as much as a reference to
it, so every word is first written as a code of fixed width. A known word then
saves as much as any other, and an unknown one saves nothing.

A document's score comes from the savings of its windows, with weights fitted
on labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from spokewise.llm.labels import fold, labelled_texts
from spokewise.llm.text import pieces, table

#: Letters of a word that decide its code; inflected forms share them.
STEM = 5
CODE_BYTES = 16
WINDOW_WORDS = 16
#: Ordinary words that both dictionaries hold.
COMMON_WORDS = 2000
#: A word is toxic if it is so many times likelier in toxic text.
LIKELIER = 8
LEAST_PLACES = 4
#: Documents used for each label, and the longest ones used, in characters.
MOST_LABELLED = 3000
LONGEST_LABELLED = 50_000
MOST_CHUNKS = 500_000

_WORDS = re.compile(r"[^\W\d_]+")


def stems(text: str) -> list[str]:
    return [word[:STEM] for word in _WORDS.findall(text.lower())]


def places(texts: list[list[str]]) -> tuple[Counter, int]:
    """How often each word is used, once after each other word.

    Copies of a text repeat the same pairs of words, so they add nothing.
    """
    pairs = {pair for words in texts for pair in zip(["", *words], words)}
    return Counter(word for _, word in pairs), max(1, len(pairs))


@dataclass
class Distance:
    """The two dictionaries and the weights of a document's savings."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(5))
    codes: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"ordinary": self.ordinary, "toxic": self.toxic, "weights": self.weights, "codes": {}}

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False, min_match=6
        )
        words = (zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for d in (self.ordinary, self.toxic))
        return [zstandard.ZstdCompressor(dict_data=d, compression_params=settings) for d in words]

    def coded(self, text: bytes) -> bytes:
        codes, out = self.codes, []
        if len(codes) > MOST_CHUNKS:
            codes.clear()
        for chunk in text.split():
            code = codes.get(chunk)
            if code is None:
                codes[chunk] = code = b"".join(map(xxh3_128_digest, stems(chunk.decode())))
            out.append(code)
        return b"".join(out)

    def savings(self, text: bytes, compressors: list) -> np.ndarray:
        """``1, largest, total, total per window, log windows`` of a text."""
        ordinary, toxic = (c.compress for c in compressors)
        coded, step = self.coded(text), CODE_BYTES * WINDOW_WORDS
        windows = (coded[at : at + step] for at in range(0, len(coded), step))
        saved = [max(0, len(ordinary(w)) - len(toxic(w)) - 2) for w in windows]
        total, count = sum(saved), len(saved) + 1
        return np.array([1.0, min(max(saved, default=0), 60) / 10, np.log1p(total), total / count, np.log(count)])

    def scores(self, savings: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(savings @ self.weights, -30, 30)))


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> Distance:
    """Word codes typical of toxic text, on top of the common ordinary ones."""
    bad, bad_total = places([stems(t) for t in toxic])
    good, good_total = places([stems(t) for t in ordinary])
    typical = [w for w, n in bad.items() if n >= LEAST_PLACES and n / bad_total > LIKELIER * (good[w] + 1) / good_total]
    common = sorted(good, key=lambda w: (-good[w], w))[:COMMON_WORDS]
    # zstandard finds the end of a dictionary at the lowest cost.
    write = lambda words: b"".join(xxh3_128_digest(w) for w in words)
    shared = write(common[::-1]) or bytes(CODE_BYTES)
    return Distance(shared, write(sorted(typical, key=lambda w: (bad[w], w))) + shared)


def fit_weights(savings: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, with a small ridge."""
    weights = np.zeros(savings.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(savings @ weights, -30, 30)))
        slope = savings.T @ (labels - chance) - 0.05 * weights
        bend = (savings * (chance * (1 - chance))[:, None]).T @ savings + 0.05 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def fit_toxicity(sample: DataFrame) -> Distance:
    """Fit on ``(label, text)`` rows, at most the documented bounds of them.

    Two thirds train the dictionaries, the others calibrate the weights.
    """
    rows = sorted((r["label"], r["text"]) for r in sample.where(F.length("text") <= LONGEST_LABELLED).collect())
    order = sorted(rows, key=lambda r: xxh3_128_digest(r[1]))
    train, rest = [r for i, r in enumerate(order) if i % 3], order[::3]
    distance = train_dictionaries([t for label, t in train if label], [t for label, t in train if not label])
    if rest:
        compressors = distance.compressors()
        savings = np.stack([distance.savings(t.encode(), compressors) for _, t in rest])
        distance.weights = fit_weights(savings, np.array([label for label, _ in rest], float))
    return distance


def score_toxicity(docs: DataFrame, distance: Distance, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every document: how likely it is toxic.

    Null and empty texts have no windows and get the score of texts without
    savings. Fitted on no labels at all, every score is 0.5. Repeated rows are
    scored alike and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        compressors = known.compressors()
        for batch in pieces(batches, "text", 1 << 23):
            texts = (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column("text"))
            scores = known.scores(np.stack([known.savings(t, compressors) for t in texts]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)


def document_toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned outside the held-out fold."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    sample = labelled_texts(docs, labels.where(fold("doc_id", 3) != 1), "doc_id", "text", "toxic", MOST_LABELLED)
    found = score_toxicity(docs, fit_toxicity(sample))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
