"""As-of joins: each row with the version of its key that was in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force(rows: DataFrame, versions: DataFrame, key: str, time: str, values: Sequence[str], ties: Sequence[str] = (), period: str = "day") -> DataFrame:
    """``rows`` with the ``values`` of the latest version of their ``key``.

    A version is in force from its ``time`` on, that moment included, until the
    next one of the same key. Among versions of one time the largest by ``ties``
    counts. Rows before the first version of their key, or without a key or time,
    get nulls. No row is lost or repeated.

    Both sides are cut into periods of time, and every key and period with rows
    starts from the version that the periods before it end with. So rows only meet
    the versions of their own period, and those of a popular key are spread over as
    many tasks as there are periods.
    """
    since = F.date_trunc(period, time).alias("_since")
    version = F.struct(*values).alias("_version")
    known = versions.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), since, F.col(time).alias("_time"), F.struct(F.lit(0), *ties).alias("_tie"), version
    )
    lines = rows.select(F.col(key).alias("_key"), since, F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))

    last_of_period = known.groupBy("_key", "_since").agg(F.max_by("_version", F.struct("_time", "_tie")).alias("_version"))
    periods = (
        lines.groupBy("_key", "_since")
        .agg(F.lit(True).alias("_wanted"))
        .join(last_of_period, ["_key", "_since"], "full")
        .withColumn(
            "_version",
            F.last("_version", ignorenulls=True).over(
                Window.partitionBy("_key").orderBy("_since").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    carried = periods.where("_wanted and _version is not null").select("_key", "_since", F.col("_since").alias("_time"), "_version")

    # At one time the carried version comes first, then new ones, then the rows.
    events = (
        carried.withColumn("_kind", F.lit(0))
        .unionByName(known.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
        .unionByName(lines.withColumn("_kind", F.lit(2)), allowMissingColumns=True)
    )
    so_far = Window.partitionBy("_key", "_since").orderBy("_time", "_kind", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).where("_kind = 2")
    return found.select("_row.*", *[F.col(f"_version.{v}").alias(v) for v in values])
