"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import scratch_dir


def _stored(links: DataFrame, label: str) -> DataFrame:
    """Write and reread a table, so a lost executor costs one step at most."""
    path = scratch_dir(links.sparkSession, label)
    links.write.parquet(path)
    return links.sparkSession.read.parquet(path)


def _stars(links: DataFrame, small: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest among them.

    The small star only looks at smaller neighbours, the large star moves the
    larger ones. A node with very many neighbours is reduced to one minimum
    before it is joined, so its links stay spread over tasks. Links may repeat in
    the result, but there are never more than twice as many as before.
    """
    if small:
        both = links
    else:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = both.join(lowest, "a")
    if small:
        moved = moved.select("low", F.explode(F.array("a", "b")).alias("b"))
    else:
        moved = moved.where(F.col("b") > F.col("a"))
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for all nodes of ``links(a, b)``.

    The component is its smallest node. Alternates large and small stars until
    every node hangs on the smallest of its component, which takes a number of
    steps that grows with the logarithm of the graph.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    current = _stored(ordered, "links")
    before = None
    while True:
        row = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if row == before:
            break
        before = row
        current = _stored(_stars(_stars(current, small=False), small=True).distinct(), "links")
    tops = current.select("b").distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops.select("b", "b"))
