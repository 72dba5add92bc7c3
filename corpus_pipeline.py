"""From raw documents to packed training sequences, in five stages.

    python corpus_pipeline.py /data/corpus /out/sequences

Each stage takes the documents its predecessor kept, and its result is stored
before the next one starts, so a failed run loses one stage at most. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.bag_minhash import drop_near_duplicates
from spokewise.llm.decontaminate import drop_contaminated
from spokewise.llm.labels import fold, labelled_texts
from spokewise.llm.neighbours import MOST_LABELLED, fit_quality, keep_good
from spokewise.llm.packing import pack_documents
from spokewise.llm.suffix_array import cut_repeated_text
from spokewise.llm.text import table
from spokewise.session import build_session, scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose labelled neighbours are mostly of low quality.

    One fold of the labels is left out, so the result can be measured on it.
    """
    labels = table(spark, sf_dir, "labels").where(fold("doc_id", 5) != 0)
    return keep_good(docs, fit_quality(labelled_texts(docs, labels, "doc_id", "text", "quality", MOST_LABELLED)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of all documents but the first that has them.

    Character counts follow the new texts. A document of which nothing is left
    goes.
    """
    cut = cut_repeated_text(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where(F.length("text") > 0).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark as <name>.parquet")
    parser.add_argument("output", help="new folder for the sequences (Parquet)")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(arguments.output)
