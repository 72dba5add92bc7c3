"""The command-line runner stores a job's result."""

import pytest

from spokewise import cli
from tests.conftest import data_dir


def test_cli_writes_the_job_result(spark, tmp_path):
    out = str(tmp_path / "top")
    cli.main(["reports.top_products_report", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() == 10


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        cli.resolve("reports.no_such_job")
    with pytest.raises(SystemExit):
        cli.resolve("top_products_report")
