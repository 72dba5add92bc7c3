"""The nearest other shops of each shop, searched in cells around it.

Places are points on the unit sphere, cut into cubes, so neither a pole nor the
180th meridian needs a case of its own. A place looks into its own cell and those
around it, which hold everything within one cell's width. Places that find too few
shops there go on with wider cells, and only they do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.session import scratch_dir

EARTH_KM = 6371.0
#: Cell widths in radii of the earth: about 12 km at first; the last covers everything.
WIDTHS = (2.0**-9, 2.0**-7, 2.0**-5, 2.0**-3, 2.0**-1, 2.001)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance, accurate for close places too."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half)))


def _cells(width: float, around: int) -> Column:
    """The cell of a place, or with ``around`` the 27 cells that touch it."""
    axes = [F.floor(F.col(c) / width) for c in ("x", "y", "z")]
    if not around:
        return F.struct(*axes)
    steps = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    return F.explode(F.array(*[F.struct(*[a + d for a, d in zip(axes, step)]) for step in steps]))


def nearest_shops(shops: DataFrame, n: int = 5) -> DataFrame:
    """``(shop_id, neighbour_id, rank, distance_km)``: the ``n`` nearest others of each shop.

    Rows without valid coordinates don't count. A shop id with several places is as
    near as its nearest one. Equal distances are ranked by id.
    """
    spark = shops.sparkSession
    valid = F.col("shop_id").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    known = shops.where(valid).select("shop_id", (F.col("latitude") + 0.0).alias("lat"), (F.col("longitude") + 0.0).alias("lon")).distinct()
    # Of many shops in one place only the first n + 1 can be among anyone's nearest.
    first = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("shop_id"))
    places = known.withColumn("i", first).where(F.col("i") <= n + 1).groupBy("lat", "lon").agg(F.collect_list("shop_id").alias("ids"))
    lat, lon = F.radians("lat"), F.radians("lon")
    points = places.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    path, found = scratch_dir(spark, "places"), scratch_dir(spark, "near-places")
    points.write.parquet(path)
    points = spark.read.parquet(path)

    there = points.select(F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "ids", "x", "y", "z")
    searching = points
    for number, width in enumerate(WIDTHS):
        asked = searching.select("lat", "lon", _cells(width, 1).alias("cell"))
        near = asked.join(there.select("lat_b", "lon_b", "ids", _cells(width, 0).alias("cell")), "cell")
        near = near.withColumn("km", distance_km(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b")))
        # Cells around a place are only complete up to their width.
        near = near.where(F.asin(F.lit(min(1.0, width / 2))) * (2 * EARTH_KM * (1 + 1e-9)) >= F.col("km"))
        near = near.select("lat", "lon", "km", F.explode("ids").alias("neighbour_id")).groupBy("lat", "lon", "neighbour_id").agg(F.min("km").alias("km"))
        best = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("km", "neighbour_id"))
        near.withColumn("i", best).where(F.col("i") <= n + 1).write.parquet(f"{found}/round={number}")
        done = spark.read.parquet(f"{found}/round={number}").where(F.col("i") == n + 1).select("lat", "lon")
        searching = searching.join(done, ["lat", "lon"], "left_anti")
        if searching.isEmpty():
            break
    # A place's last round is its complete one.
    rounds = spark.read.parquet(found)
    last = rounds.groupBy("lat", "lon").agg(F.max("round").alias("round"))
    pairs = known.join(rounds.join(last, ["lat", "lon", "round"]), ["lat", "lon"]).where("shop_id != neighbour_id")
    pairs = pairs.groupBy("shop_id", "neighbour_id").agg(F.min("km").alias("distance_km"))
    rank = F.row_number().over(Window.partitionBy("shop_id").orderBy("distance_km", "neighbour_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= n).select("shop_id", "neighbour_id", "rank", "distance_km")
