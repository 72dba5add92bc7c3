"""Export files read as whole contents and as splittable text agree."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spokewise.sources import exports, tables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_splittable_reader_matches_whole_file_reader(spark, folder):
    files = tables.export_files(spark, data_dir(folder))
    root = tempfile.mkdtemp(prefix="exports-")
    for row in files.select("path", "content").collect():
        target = os.path.join(root, row.path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            out.write(bytes(row.content))
    expected = exports.export_lines(files)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Small blocks so that each export is split into several of them.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = exports.read_export_lines(spark, root)
        relative = F.regexp_extract("path", r"(drop/.*)$", 1)
        got_rows = sorted(tuple(r) for r in got.select(relative, "line_number", "topic", "line").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got_rows == sorted(tuple(r) for r in expected.collect())


def test_line_rules_on_made_up_files(spark):
    # File contents made up for the test: BOM, CRLF, blank and trailing lines.
    content = "\ufeffa;b\r\nx;1\r\n\r\n y ;2 \n\nz;3".encode()
    df = spark.createDataFrame(
        [("drop/e-1/orders.csv", content), ("drop/e-1/bikes.csv", "h\r\n".encode())], "path string, content binary"
    )
    rows = [tuple(r) for r in exports.export_messages(df).orderBy("line_number").collect()]
    assert rows == [
        ("drop/e-1/orders.csv", 2, "orders", "key", "x;1"),
        ("drop/e-1/orders.csv", 4, "orders", "key", " y ;2 "),
        ("drop/e-1/orders.csv", 6, "orders", "key", "z;3"),
    ]


def test_publish_export_folder_counts(spark):
    from spokewise.plans.messaging import publish_export_folder

    root = tempfile.mkdtemp(prefix="export-folder-")
    os.makedirs(os.path.join(root, "drop", "e-1"))
    # File contents made up for the test.
    with open(os.path.join(root, "drop", "e-1", "orders.csv"), "wb") as out:
        out.write(b"h\r\n1;1;1;2021-01-01;1;1;1\r\n2;1;2;2021-01-01;1;1;1\r\n")
    with open(os.path.join(root, "drop", "e-1", "bikes.csv"), "wb") as out:
        out.write(b"h\n")
    counts = {r.topic: r.messages for r in publish_export_folder(spark, root, os.path.join(root, "log")).collect()}
    assert counts == {"orders": 2}


def test_delivery_report_counts_each_topic(spark, tmp_path, caplog):
    import logging

    from spokewise.sources import publish

    # Messages made up for the test.
    messages = spark.createDataFrame(
        [("key", "1;a", "bikes"), ("key", "2;b", "orders"), ("key", "2;b", "orders")],
        "key string, value string, topic string",
    )
    log = str(tmp_path / "log")
    run = publish.publish_to_log(messages, log)
    with caplog.at_level(logging.INFO, logger="spokewise.sources.publish"):
        assert publish.report_delivery(spark, log, run) == {"bikes": 1, "orders": 2}
    assert "published 2 messages to topic orders" in caplog.text
