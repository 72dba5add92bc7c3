"""Clustered order lines: nothing lost, and lookups that open few files."""

import pytest
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.operators.ranges import filter_date_range
from spokewise.session import scratch_dir
from spokewise.sources import clustered, tables
from tests.conftest import data_dir


def bag(frame):
    return sorted(map(str, frame.collect()))


@pytest.fixture(scope="module")
def stored(spark):
    path = scratch_dir(spark, "clustered")
    lines = tables.order_lines(spark, data_dir("odd"))
    clustered.write_clustered(lines, path)
    return lines, path


def test_every_row_is_kept(spark, stored):
    lines, path = stored
    found = clustered.read_clustered(spark, path)
    assert found.dtypes == lines.dtypes and bag(found) == bag(lines)


@pytest.mark.parametrize(
    "asked",
    [
        {"start": "2021-03-01", "end": "2021-03-31"},
        {"customer_id": "17"},
        {"product_id": "9"},
        {"customer_id": "1", "start": "2022-01-01"},
        {"customer_id": "", "product_id": "3", "end": "2022-01-01"},
        {"customer_id": "no such customer"},
        {"start": "1900-01-01", "end": "1900-01-02"},
    ],
)
def test_lookups_equal_filters(spark, stored, asked):
    lines, path = stored
    expected = filter_date_range(lines, asked.get("start"), asked.get("end")) if {"start", "end"} & asked.keys() else lines
    for column in {"customer_id", "product_id"} & asked.keys():
        expected = expected.where(F.col(column) == asked[column])
    assert bag(clustered.find_lines(spark, path, **asked)) == bag(expected)


def test_lookups_open_few_files(spark, stored):
    lines, path = stored
    files = clustered.read_clustered(spark, path).inputFiles()
    share = lambda **asked: len(clustered.files_with(spark, path, **asked)) / len(files)
    assert len(files) > 100
    ids = [r[0] for r in lines.select("customer_id").where("customer_id > '1'").distinct().orderBy("customer_id").limit(40).collect()]
    assert sum(share(customer_id=i) for i in ids) / len(ids) < 0.25
    ids = [r[0] for r in lines.select("product_id").where("product_id is not null").distinct().orderBy("product_id").limit(40).collect()]
    assert sum(share(product_id=i) for i in ids) / len(ids) < 0.25
    months = [f"2021-{m:02}" for m in range(1, 13)]
    assert sum(share(start=f"{m}-01", end=f"{m}-28") for m in months) / len(months) < 0.25


def test_rows_are_dealt_to_files_as_they_are_read(spark, stored):
    files = clustered.read_clustered(spark, stored[1]).inputFiles()
    assert len(files) <= int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def test_no_lines(spark):
    path = scratch_dir(spark, "clustered")
    clustered.write_clustered(spark.createDataFrame([], schemas.ORDER_LINES), path)
    assert clustered.read_clustered(spark, path).count() == 0
    assert clustered.find_lines(spark, path, customer_id="1").count() == 0
