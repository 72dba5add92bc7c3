"""Publishing, landing, streaming and feed jobs against reference SQL."""

import pytest

from spokewise.plans import dashboard
from spokewise.plans import messaging as p
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "publish_export_files": (p.publish_export_files_job, p.PUBLISH_EXPORT_FILES_SQL, False),
    "publish_delivery_counts": (p.publish_delivery_counts_job, p.PUBLISH_DELIVERY_COUNTS_SQL, False),
    "land_topic_stream": (p.land_topic_stream_job, p.LAND_TOPIC_STREAM_SQL, False),
    "scan_landing_snapshot": (p.scan_landing_snapshot_job, p.SCAN_LANDING_SNAPSHOT_SQL, False),
    "exports_to_quantity_by_year": (p.exports_to_quantity_by_year_job, p.EXPORTS_TO_QUANTITY_BY_YEAR_SQL, True),
    "feed_to_daily_quantity": (p.feed_to_daily_quantity_job, p.FEED_TO_DAILY_QUANTITY_SQL, True),
    "feed_to_price_by_year": (p.feed_to_price_by_year_job, p.FEED_TO_PRICE_BY_YEAR_SQL, True),
    "feed_to_top_products": (p.feed_to_top_products_job, p.FEED_TO_TOP_PRODUCTS_SQL, True),
    "stream_topic_counts": (p.stream_topic_counts_job, p.STREAM_TOPIC_COUNTS_SQL, False),
    "stream_load_order_lines": (p.stream_load_order_lines_job, p.STREAM_LOAD_ORDER_LINES_SQL, False),
    "stream_daily_quantity": (p.stream_daily_quantity_job, p.STREAM_DAILY_QUANTITY_SQL, False),
    "change_dashboard_range": (dashboard.change_dashboard_range_job, dashboard.CHANGE_DASHBOARD_RANGE_SQL, False),
    "stream_quantity_by_year": (p.stream_quantity_by_year_job, p.STREAM_QUANTITY_BY_YEAR_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql, ordered = CASES[name]
    path = data_dir(folder)
    assert_same(job(spark, path), sql, path, ordered=ordered)
