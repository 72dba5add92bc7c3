"""Physical plans have the shape the reports rely on at scale."""

import re

import pytest

from spokewise.plans import reports
from tests.conftest import data_dir


def _plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_date_range_reaches_the_scan(spark, capsys):
    plan = _plan(reports.filter_date_range_report(spark, data_dir("sf0.001")), capsys)
    assert "GreaterThanOrEqual(order_ts,2021-01-01T00:00)" in plan
    assert "LessThanOrEqual(order_ts,2022-06-30T00:00)" in plan


def test_top_k_is_a_per_task_limit(spark, capsys):
    plan = _plan(reports.top_products_report(spark, data_dir("sf0.001")), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<order_ts:timestamp_ntz,product_id:string,quantity:bigint>" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, capsys):
    plan = _plan(reports.top_products_per_year_report(spark, data_dir("sf0.001")), capsys)
    assert "WindowGroupLimit" in plan


def test_yearly_price_sums_lines_before_the_join_and_starts_no_job(spark, capsys):
    spark.sparkContext.setJobGroup("building", "")
    report = reports.price_by_year_report(spark, data_dir("sf0.001"))
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("building")) == 0
    plan = _plan(report, capsys)
    # In the plan's tree, the lines are summed in their task below the join.
    assert plan.index("LeftOuter") < plan.index("HashAggregate", plan.index("LeftOuter")) < plan.index("Scan parquet")


@pytest.mark.parametrize(
    "job",
    [reports.daily_quantity_report, reports.monthly_quantity_report, reports.cumulative_daily_quantity_report,
     reports.rolling_7_day_quantity_report, reports.year_over_year_quantity_report],
)
def test_time_series_scan_the_lines_once(spark, capsys, job):
    plan = _plan(job(spark, data_dir("sf0.001")), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.MULTILINE)) == 1


@pytest.mark.parametrize(
    "job",
    [reports.price_by_year_report, reports.daily_quantity_report, reports.top_shops_report,
     reports.cumulative_daily_quantity_report, reports.rolling_7_day_quantity_report],
)
def test_reports_run_without_python(spark, capsys, job):
    plan = _plan(job(spark, data_dir("sf0.001")), capsys)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_year_partitioned_order_lines_skip_years(spark, capsys, tmp_path):
    from spokewise.operators.ranges import filter_date_range
    from spokewise.plans.ingest import ORDER_LINES_PARTITIONING, write_typed_table
    from spokewise.operators.parse import with_date_parts
    from spokewise.sources import tables

    lines = with_date_parts(tables.order_lines(spark, data_dir("sf0.001")))
    stored = write_typed_table(lines, str(tmp_path / "order_lines"), ORDER_LINES_PARTITIONING)
    plan = _plan(filter_date_range(stored, "2021-01-01", "2022-06-30"), capsys)
    assert "PartitionFilters: [isnotnull(order_year" in plan and "(order_year" in plan
    assert filter_date_range(stored, "2021-01-01", "2022-06-30").count() == filter_date_range(
        lines, "2021-01-01", "2022-06-30"
    ).count()


def test_order_lines_are_stored_by_time_within_each_year(spark, tmp_path):
    import glob

    import pyarrow.parquet as pq

    from spokewise.operators.parse import with_date_parts
    from spokewise.plans.ingest import ORDER_LINES_PARTITIONING, ORDER_LINES_SORT, write_typed_table
    from spokewise.sources import tables

    lines = with_date_parts(tables.order_lines(spark, data_dir("odd"))).repartition(3)
    folder = tmp_path / "order_lines"
    stored = write_typed_table(lines, str(folder), ORDER_LINES_PARTITIONING, ORDER_LINES_SORT)
    files = glob.glob(str(folder / "*" / "*.parquet"))
    assert len(files) > 1
    for path in files:
        times = [t for t in pq.ParquetFile(path).read(columns=["order_ts"]).column("order_ts").to_pylist() if t]
        assert times == sorted(times)
    assert stored.count() == lines.count()
    assert stored.columns == lines.columns


def test_topic_log_reader_opens_one_topic(spark, capsys, tmp_path):
    from spokewise.sources import publish

    # Messages made up for the test.
    messages = spark.createDataFrame(
        [("key", "1;a", "bikes"), ("key", "2;b", "orders")], "key string, value string, topic string"
    )
    log = str(tmp_path / "log")
    publish.publish_to_log(messages, log)
    batch = publish.log_feed(log).read_batch(spark, ["bikes"])
    plan = _plan(batch, capsys)
    assert "PartitionFilters: [isnotnull(topic" in plan
    assert [r.value for r in batch.select(batch.value.cast("string").alias("value")).collect()] == ["1;a"]


def test_page_walk_spreads_copies_of_one_row(spark):
    from spokewise.operators.paging import order_page_walk

    # Rows made up for the test: one row copied many times plus a few others.
    row = ("7", 1, "1", None, "c", "p", 2)
    rows = [row] * 3000 + [(str(i), i, "1", None, "c", "p", 1) for i in range(2, 50)]
    lines = spark.createDataFrame(
        rows, "row_index string, order_id bigint, order_line string, order_ts timestamp_ntz, "
        "customer_id string, product_id string, quantity bigint"
    ).repartition(4)
    walked = order_page_walk(lines, size=1000)
    got = walked.orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    assert [r.page for r in got[:1001:1000]] == [0, 1]
    assert all(r.row_index == "7" for r in got[:3000])


def test_kafka_feed_options():
    from spokewise.sources.feed import Feed

    feed = Feed(format="kafka", batch_limit=1000, min_partitions=64)
    assert feed._stream_limit() == {"maxOffsetsPerTrigger": "1000", "minPartitions": "64"}
    assert Feed(path="/x", batch_limit=5)._stream_limit() == {"maxFilesPerTrigger": "5"}


def test_page_walk_returns_rows_in_listing_order(spark):
    positions = [r.position for r in reports.order_page_walk_report(spark, data_dir("odd")).select("position").collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_deep_pages_come_from_the_numbered_listing(spark):
    from spokewise.operators.paging import order_page

    lines = reports._orders(spark, data_dir("odd"))
    # The last page lies past the end of the listing and is empty both ways.
    for page in (0, 3, 7, 20_000):
        by_top_k = order_page(lines, page=page, size=4).collect()
        by_walk = order_page(lines, page=page, size=4, numbered=True).collect()
        assert by_walk == by_top_k


def test_only_shallow_pages_are_a_top_k(spark, capsys):
    from spokewise.operators.paging import order_page

    lines = reports._orders(spark, data_dir("sf0.001"))
    assert "TakeOrderedAndProject" in _plan(order_page(lines, page=2, size=10), capsys)
    deep = _plan(order_page(lines, page=2, size=10, numbered=True), capsys)
    assert "TakeOrderedAndProject" not in deep


def test_dashboard_totals_scan_the_lines_once(spark, capsys):
    from spokewise.operators import reports as ops

    lines = reports._orders(spark, data_dir("sf0.001"))
    plan = _plan(ops.dashboard_totals(lines, "2021-01-01", "2021-12-31"), capsys)
    # Each node has one numbered detail header, e.g. "(1) Scan parquet".
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.MULTILINE)) == 1
    assert "Expand" in plan and "partial_sum" in plan
