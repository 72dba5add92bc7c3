"""Top-k selection with deterministic tie-breaks.

A global top-k is a sort with a limit, which Spark plans as a per-partition
top-k followed by one small merge. A per-group top-k filters ``row_number``
by ``k``; Spark then keeps only the best ``k`` rows per group in every task
before the shuffle, so a huge group never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_ranked(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows with ``rank`` = 1..k (ties already broken)."""
    limited = top_k(df, k, order)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order))).orderBy(rank)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``rank`` = 1..k."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)
