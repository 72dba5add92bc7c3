"""Prices in force: against SQL on the tables, and a direct search on built rows."""

import random

import pytest

from spokewise.operators.asof import in_force
from spokewise.plans import pricing
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_lines_match_reference_sql(spark, folder):
    found = pricing.order_lines_at_price_in_force_job(spark, data_dir(folder))
    assert_same(found, pricing.ORDER_LINES_AT_PRICE_IN_FORCE_SQL, data_dir(folder))


def test_latest_version_counts(spark):
    """Many versions at the same times, one very popular key, nulls and repeated rows."""
    rng = random.Random(2)
    hour = lambda: rng.choice([None, *range(200)]) if rng.random() < 0.1 else rng.randrange(200)
    rows = [(i // 2, rng.choice(["a", "a", "b", "c", None]), hour()) for i in range(400)]
    versions = [(rng.choice(["a", "b", "b", "d", None]), hour(), i, rng.choice([None, i * 10])) for i in range(150)]
    as_time = "timestamp'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, hour) as at"
    left = spark.createDataFrame(rows, "id int, key string, hour int").selectExpr("id", "key", "hour", as_time).repartition(3)
    right = spark.createDataFrame(versions, "key string, hour int, tie int, price int").selectExpr("key", "tie", "price", as_time)
    got = in_force(left, right, "key", "at", ["tie", "price"], ["tie"]).drop("at").collect()

    def latest(key, hour):
        known = [(h, t, p) for k, h, t, p in versions if None not in (k, h, key, hour) and k == key and h <= hour]
        return max(known, key=lambda v: v[:2])[1:] if known else (None, None)

    expected = [(i, k, h, *latest(k, h)) for i, k, h in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
