"""Landing and loading survive a stop and restart without loss or repeats."""

import os
import tempfile
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.plans.dashboard import refresh_dashboard
from spokewise.sources.feed import Feed
from spokewise.sources.landing import scan_landing
from spokewise.streaming import landing, orders, totals


def _rows(n_per_topic):
    # Messages made up for the test, with awkward values for the CSV round trip.
    rows = []
    tricky = [' 3 ', 'a,b', 'say "hi"', ';;', '', '40,5', "x\\y", "cr\rinside", "'quoted'"]
    for topic in ["bikes", "bikeshops", "orders", "orders_test"]:
        for i in range(n_per_topic):
            value = f"{i};{tricky[i % len(tricky)]};2021-01-0{1 + i % 9};1;1;{i % 5}"
            key = None if i % 11 == 0 else b"key"
            rows.append((key, value.encode(), topic, 0, i, None, 0))
    return rows


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_landing_restart_lands_each_message_once(spark):
    work = tempfile.mkdtemp(prefix="landing-restart-")
    feed_path, root = os.path.join(work, "feed"), os.path.join(work, "landing")
    rows = _rows(60)
    first = [r for r in rows if r[4] < 30]
    second = [r for r in rows if r[4] >= 30]
    spark.createDataFrame(first, schemas.BROKER_MESSAGE).write.parquet(feed_path)
    feed = Feed(path=feed_path)
    landing.land_available(spark, feed, root)

    spark.createDataFrame(second, schemas.BROKER_MESSAGE).repartition(4).write.mode("append").parquet(feed_path)
    # One file per micro-batch, so the stop can fall between batches.
    feed = Feed(path=feed_path, batch_limit=1)
    running = landing.start_landing(spark, feed, root, processing_time="0 seconds")
    time.sleep(0.5)
    for q in running:
        q.stop()
    landing.land_available(spark, feed, root)

    landed = scan_landing(spark, root).select("topic", "key", "value")
    expected = spark.createDataFrame(rows, schemas.BROKER_MESSAGE).where(
        F.col("topic").isin("bikes", "bikeshops", "orders")
    ).select("topic", F.col("key").cast("string"), F.col("value").cast("string"))
    assert _bag(landed) == _bag(expected)
    inferred = scan_landing(spark, root, infer=True).select("topic", "key", "value")
    assert _bag(inferred) == _bag(expected)


def test_payloads_with_line_feeds_land_whole(spark):
    work = tempfile.mkdtemp(prefix="landing-lines-")
    feed_path, root = os.path.join(work, "feed"), os.path.join(work, "landing")
    # Payloads made up for the test: line feeds inside, at the end, doubled.
    values = ["1;Road\nBike;Road;Race;Carbon;100", "2;Gravel;Road;\n;Alloy;90\n", "\n\n", "3;plain;a;b;c;1"]
    rows = [(b"key", v.encode(), "bikes", 0, i, None, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, schemas.BROKER_MESSAGE).write.parquet(feed_path)
    landing.land_available(spark, Feed(path=feed_path), root, topics=["bikes"])

    landed = scan_landing(spark, root, topics=["bikes"])
    assert sorted(r.value for r in landed.collect()) == sorted(values)


def test_order_loading_and_totals_resume_from_checkpoint(spark):
    work = tempfile.mkdtemp(prefix="order-stream-")
    feed_path = os.path.join(work, "feed")
    # Order payloads made up for the test: valid ones, blank dates and a bad one.
    rows = [
        (b"key", f"{i};{100 + i // 3};{1 + i % 3};{'' if i % 13 == 0 else f'2021-01-0{1 + i % 9}'};c{i % 4};p{i % 5};{i % 7}".encode(),
         "orders", 0, i, None, 0)
        for i in range(40)
    ]
    rows.append((b"key", b"bad;x;1;soon;1;1;1", "orders", 0, 998, None, 0))
    # Same payload published twice counts twice.
    rows.append((b"key", rows[1][1], "orders", 0, 999, None, 0))
    spark.createDataFrame(rows[:20], schemas.BROKER_MESSAGE).write.parquet(feed_path)
    feed = Feed(path=feed_path)
    table, ck = os.path.join(work, "table"), os.path.join(work, "ck")
    q = orders.start_order_loading(spark, feed, table, ck)
    q.awaitTermination(120)
    daily_root = os.path.join(work, "daily")
    totals.total_daily_quantity(spark, feed, daily_root)
    spark.createDataFrame(rows[20:], schemas.BROKER_MESSAGE).write.mode("append").parquet(feed_path)
    q = orders.start_order_loading(spark, feed, table, ck)
    q.awaitTermination(120)
    loaded = orders.read_loaded_orders(spark, table)
    assert loaded.count() == len(rows) - 1
    daily = totals.total_daily_quantity(spark, feed, daily_root)
    expected = loaded.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(F.sum("quantity").alias("quantity"))
    assert _bag(daily) == _bag(expected)


def test_compacted_totals_equal_the_full_changelog(spark):
    work = tempfile.mkdtemp(prefix="compaction-")
    feed_path = os.path.join(work, "feed")
    changelog, ck, snaps = (os.path.join(work, n) for n in ("totals", "ck", "snapshots"))
    # Order payloads made up for the test, arriving in three rounds.
    rounds = [
        [(b"key", f"{r}{i};{i};1;2021-0{1 + i % 3}-01;c;p;{1 + i % 4}".encode(), "orders", 0, 100 * r + i, None, 0)
         for i in range(12)]
        for r in range(3)
    ]
    feed = Feed(path=feed_path)
    for number, rows in enumerate(rounds):
        spark.createDataFrame(rows, schemas.BROKER_MESSAGE).write.mode("append").parquet(feed_path)
        lines = totals._order_stream(spark, feed)
        query = totals.start_totals(totals.daily_totals(lines), changelog, ck)
        query.awaitTermination(120)
        if number == 1:
            assert totals.compact_totals(spark, changelog, snaps, totals.DAILY_TOTALS, ["order_date"]) >= 0
    compacted = totals.read_totals(spark, changelog, totals.DAILY_TOTALS, ["order_date"], snapshots=snaps)
    full = totals.read_totals(spark, changelog, totals.DAILY_TOTALS, ["order_date"])
    assert _bag(compacted) == _bag(full)
    assert sum(r.quantity for r in full.collect()) == sum(1 + i % 4 for i in range(12)) * 3


def test_empty_feed_gives_empty_tables(spark):
    work = tempfile.mkdtemp(prefix="empty-feed-")
    feed_path = os.path.join(work, "feed")
    os.makedirs(feed_path)
    feed = Feed(path=feed_path)
    root = os.path.join(work, "landing")
    landing.land_available(spark, feed, root)
    assert scan_landing(spark, root).count() == 0
    assert orders.load_available_orders(spark, feed, os.path.join(work, "orders")).count() == 0
    assert totals.count_topics(spark, feed, os.path.join(work, "counts")).count() == 0
    assert totals.compact_totals(
        spark,
        os.path.join(work, "counts", "totals"),
        os.path.join(work, "snaps"),
        totals.TOPIC_COUNTS,
        ["topic"],
        checkpoint=os.path.join(work, "counts", "_checkpoint"),
    ) == -1


def test_folders_without_a_stream_are_errors(spark, tmp_path):
    missing = str(tmp_path / "nowhere")
    with pytest.raises(AnalysisException):
        scan_landing(spark, missing)
    with pytest.raises(AnalysisException):
        refresh_dashboard(spark, missing, str(tmp_path / "out"))
    with pytest.raises(AnalysisException):
        orders.read_loaded_orders(spark, missing, str(tmp_path / "checkpoint"))
    with pytest.raises(AnalysisException):
        totals.read_totals(spark, missing, totals.DAILY_TOTALS, ["order_date"])


def test_landed_values_come_back_unchanged(spark, tmp_path):
    # Keys and values made up for the test.
    values = ["", None, " ", '""', '"', "a,b", "\n", "x\ny\n", "\r", "\\", "null", ";", '\\"', "é"]
    rows = [(k and k.encode() if k else (b"" if k == "" else None), None if v is None else v.encode(), "bikes", 0, i, None, 0)
            for i, (k, v) in enumerate([(k, v) for k in ("", None, "k") for v in values])]
    spark.createDataFrame(rows, schemas.BROKER_MESSAGE).write.parquet(str(tmp_path / "feed"))
    landing.land_available(spark, Feed(path=str(tmp_path / "feed")), str(tmp_path / "landing"), topics=["bikes"])
    landed = scan_landing(spark, str(tmp_path / "landing"), topics=["bikes"]).select("key", "value")
    assert _bag(landed) == sorted([tuple(x if x is None else x.decode() for x in r[:2]) for r in rows], key=repr)


def test_continuous_landing_waits_for_its_own_queries(spark, tmp_path):
    feed_path, root = str(tmp_path / "feed"), str(tmp_path / "landing")
    spark.createDataFrame(_rows(5), schemas.BROKER_MESSAGE).write.parquet(feed_path)
    feed = Feed(path=feed_path)
    landing.land_available(spark, feed, str(tmp_path / "earlier"))  # a stream that ended before
    before = {q.id for q in spark.streams.active}
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(landing.run_landing, spark, feed, root, ["bikes", "orders"], "0 seconds")
        time.sleep(5)
        assert not running.done()
        own = [q for q in spark.streams.active if q.id not in before]
        assert len(own) == 2
        own[0].stop()
        running.result(timeout=60)
    assert not any(q.isActive for q in own)
    # A payload that cannot be landed: the folder of one topic is a file.
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "orders").write_text("")
    with pytest.raises(Exception):
        landing.run_landing(spark, feed, str(tmp_path / "broken"), ["bikes", "orders"], "0 seconds")
    assert {q.id for q in spark.streams.active} <= before
