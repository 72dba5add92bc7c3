"""Labelled documents for the classifiers: folds and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from a checksum of its id; a null id counts as empty."""
    text = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> DataFrame:
    """``(label, text)`` of at most ``most`` documents for each label, 0 and 1.

    The sample is those with the smallest hashes of their ids, so it does not
    depend on the order of the tables. An id with several labels counts by the
    smallest; nulls and other labels are left out.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("labelled")).agg(F.min(label_col).cast("int").alias("label"))
    order = F.xxhash64("labelled"), F.col("labelled")
    chosen = known.where("label = 0").orderBy(*order).limit(most).union(known.where("label = 1").orderBy(*order).limit(most))
    texts = docs.select(F.col(id_col).alias("labelled"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The chosen ids are at most ``2 * most`` rows.
    return texts.join(F.broadcast(chosen), "labelled").select("label", "text")
