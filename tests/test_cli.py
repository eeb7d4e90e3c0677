"""The command-line runner finds every job and runs one with parameters."""

from thermolog import cli
from thermolog.session import new_work_dir


def test_catalog_lists_jobs():
    names = set(cli.jobs())
    assert {"temp_range_on_day", "ingest_topic_batch", "device_sessions", "sql_report"} <= names


def test_run_writes_result(spark, small_dir):
    out = new_work_dir(spark, "test-cli")
    assert cli.main(["run", "temp_range_on_day", "--tables", small_dir, "--param", "day=2024-03-05", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["deviceId", "day", "maxTemperature", "minTemperature"]
