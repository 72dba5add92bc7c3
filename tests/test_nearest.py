"""Nearest shops against the distances of all pairs."""

import math
import random

import pytest

from spokewise.operators.nearest import nearest_shops
from spokewise.sources import tables
from tests.conftest import data_dir


def km(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in place] for place in (a, b))
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def check(found, rows, n=5):
    places = {}
    for shop, lat, lon in rows:
        if None not in (shop, lat, lon) and abs(lat) <= 90 and abs(lon) <= 180:
            places.setdefault(shop, set()).add((lat, lon))
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r["shop_id"], r["rank"])):
        got.setdefault(r["shop_id"], []).append((r["distance_km"], r["neighbour_id"]))
    assert got.keys() == (places.keys() if len(places) > 1 else set())
    for shop, own in places.items():
        expected = sorted((min(km(a, b) for a in own for b in theirs), other) for other, theirs in places.items() if other != shop)[:n]
        assert [d for d, _ in got.get(shop, [])] == pytest.approx([d for d, _ in expected], abs=1e-6)
        exact = [other for d, other in expected if d == 0]
        assert [other for _, other in got.get(shop, [])][: len(exact)] == exact


def test_shops_of_the_tables(spark):
    shops = tables.bike_shops(spark, data_dir("odd"))
    check(nearest_shops(shops), [(r["shop_id"], r["latitude"], r["longitude"]) for r in shops.collect()])


def test_poles_meridian_and_crowded_places(spark):
    rng = random.Random(4)
    rows = [(str(i), 10.0, 20.0) for i in range(30)] + [("a", 89.9, 10.0), ("b", 89.9, -170.0), ("c", 0.0, 179.99), ("d", 0.0, -179.99)]
    rows += [(str(rng.randrange(60)), rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    rows += [("x", math.nan, 1.0), ("y", None, 1.0), ("z", 91.0, 1.0), (None, 1.0, 1.0)]
    frame = spark.createDataFrame(rows, "shop_id string, latitude double, longitude double")
    check(nearest_shops(frame), [r for r in rows if r[0] != "x"])
    assert nearest_shops(frame.where("shop_id = 'a'")).count() == 0
