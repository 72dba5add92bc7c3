"""Jobs that keep track of what is published, landed and current."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.operators import progress
from spokewise.plans import analytics, current_sales, messaging
from spokewise.sources import publish, tables
from spokewise.sources.landing import land_skipped
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "products_ordered_together": (analytics.products_ordered_together_job, analytics.PRODUCTS_ORDERED_TOGETHER_SQL),
    "customer_cohort_retention": (analytics.customer_cohort_retention_job, analytics.CUSTOMER_COHORT_RETENTION_SQL),
    "feed_to_current_sales": (current_sales.feed_to_current_sales_job, current_sales.FEED_TO_CURRENT_SALES_SQL),
    "publish_new_exports": (messaging.publish_new_exports_job, messaging.PUBLISH_NEW_EXPORTS_SQL),
    "land_missed_messages": (messaging.land_missed_messages_job, messaging.LAND_MISSED_MESSAGES_SQL),
    "landing_lag": (messaging.landing_lag_job, messaging.LANDING_LAG_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))


def split_listing(spark):
    """The export files of the tables, dealt over three drop folders."""
    files = tables.export_files(spark, data_dir("sf0.001"))
    folder = F.concat(F.lit("drop/more"), F.pmod(F.hash("path"), F.lit(3)), F.lit("/"), F.col("path"))
    return files.withColumn("path", folder)


@pytest.mark.parametrize("kind", ["log", "broker"])
def test_exports_arriving_over_several_runs_are_published_once(spark, tmp_path, kind):
    target = publish.TopicLog(str(tmp_path / "log")) if kind == "log" else publish.Broker({}, sink="noop")
    listing, record = split_listing(spark), str(tmp_path / "record")
    early = listing.where(F.col("path").startswith("drop/more0"))
    runs = [publish.publish_new_exports(arrived, target, record).count() for arrived in (early, listing, listing)]
    assert runs[2] == 0 and sum(runs) == publish.export_deliveries(spark, record).count()
    publish.publish_new_exports(listing, publish.Broker({}, sink="noop"), str(tmp_path / "whole"))
    columns = ["export", "topic", "messages"]
    whole = publish.export_deliveries(spark, str(tmp_path / "whole")).select(columns)
    assert sorted(publish.export_deliveries(spark, record).select(columns).collect()) == sorted(whole.collect())
    if kind == "log":
        assert publish.read_published(spark, target.path).count() == whole.agg(F.sum("messages")).first()[0]


@pytest.mark.parametrize("delivered", [False, True])
def test_a_run_that_was_cut_off_loses_and_repeats_nothing(spark, tmp_path, delivered):
    """The first run fails before or after its messages are in the log."""

    class Failing(publish.TopicLog):
        def deliver(self, messages, publish_id):
            if delivered:
                super().deliver(messages, publish_id)
            raise OSError("cut off")

    listing, record, log = split_listing(spark), str(tmp_path / "record"), str(tmp_path / "log")
    with pytest.raises(OSError, match="cut off"):
        publish.publish_new_exports(listing, Failing(log), record)
    assert publish.export_deliveries(spark, record).count() == 0
    publish.publish_new_exports(listing, publish.TopicLog(log), record)
    counted = publish.export_deliveries(spark, record).agg(F.sum("messages")).first()[0]
    assert counted == publish.read_published(spark, log).count() > 0


def test_deliveries_to_a_broker_are_counted_while_written(spark):
    messages = spark.createDataFrame([("k", "a", "orders"), ("k", "b", "orders"), ("k", "c", "bikes")], "key string, value string, topic string")
    assert publish.publish_to_kafka(messages, {}, sink="noop") == {"bikes": 1, "bikeshops": 0, "orders": 2}


def test_current_sales_do_not_depend_on_how_messages_arrive(spark, tmp_path):
    messages = tables.topic_messages(spark, data_dir("sf0.001"))
    whole = current_sales.update_sales(messages, str(tmp_path / "whole"))
    odd = F.col("offset") % 2 == 1
    current_sales.update_sales(messages.where(odd), str(tmp_path / "1"))
    current_sales.update_sales(messages.where(~odd), str(tmp_path / "2"), previous=str(tmp_path / "1"))
    again = current_sales.update_sales(messages, str(tmp_path / "3"), previous=str(tmp_path / "2"))
    assert again.count() == whole.count()
    assert again.exceptAll(whole).count() == 0


def test_skipped_messages_land_once(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    rows = [(b"k" if i else None, b"v%d" % i, "bikes", 0, i, at, 0) for i in range(3000)]
    messages = spark.createDataFrame(rows, schemas.BROKER_MESSAGE)
    # A crashed batch, an empty one, and a long one that starts late.
    reported = [(1, "bikes", 0, 0, 0, 2000, None), (2, "bikes", 0, 1, 5, 5, at), (3, "bikes", 0, 2, 10, 2500, at)]
    found = progress.skipped_messages(messages, spark.createDataFrame(reported, schemas.LANDING_PROGRESS))
    for _ in range(2):
        landed = land_skipped(found, str(tmp_path / "landing"))
        assert sorted((r["offset"], r["key"], r["value"]) for r in landed.collect()) == [(i, "k" if i else None, f"v{i}") for i in range(10)]


def test_median_lag_of_few_and_no_landed_messages(spark):
    rows = [("a", 5_000_001), ("a", -1), ("a", 7_200_000_000), ("a", None), ("b", None), ("c", 3), ("c", 3)]
    found = progress.landing_lag(spark.createDataFrame(rows, "topic string, lag_us long")).collect()
    assert sorted(map(tuple, found)) == [("a", 3, 1, 5.000001, 7200.0), ("b", 0, 1, None, None), ("c", 2, 0, 3e-06, 3e-06)]
