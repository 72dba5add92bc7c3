"""Results do not depend on the session time zone."""

import pytest

from spokewise.plans import ingest, quality, reports
from tests.conftest import data_dir

JOBS = [
    ingest.load_order_lines_job,
    ingest.encode_order_payloads_job,
    quality.late_order_arrivals_job,
    reports.daily_quantity_report,
    reports.monthly_top_products_report,
]


@pytest.mark.parametrize("job", JOBS)
def test_same_result_in_every_time_zone(spark, job):
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(repr, job(spark, data_dir("odd")).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]
