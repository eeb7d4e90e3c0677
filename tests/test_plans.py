"""Plan shapes: work stays in the JVM, scans read only what they need, day
filters reach the scan, and ordered per-device windows are bucketed."""

import re

import pytest

from tests.compare import plan_text
from thermolog.plans import maintenance, models, sql_reports, store, topics
from thermolog.sinks.keyed_table import LOG_SCHEMA, survivors

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    store.temp_range_per_device, store.device_report, store.daily_device_stats, store.reading_gaps,
    store.device_sessions, store.moving_average_temp, store.consecutive_overheat_runs, store.fill_gaps_linear,
    store.zscore_anomalies, store.temp_median_per_device, sql_reports.sql_report, topics.parse_envelopes,
    topics.out_of_order_readings, topics.same_second_collisions, topics.reconcile_store_with_topic,
    topics.approx_heavy_hitter_devices, maintenance.conform_readings, models.temperature_forecast,
]


@pytest.mark.parametrize("fn", BATCH_JOBS, ids=[f.__name__ for f in BATCH_JOBS])
def test_no_python_evaluation(spark, small_dir, fn):
    kwargs = {"show": False} if fn in (store.device_report, sql_reports.sql_report) else {}
    plan = plan_text(fn(spark, small_dir, **kwargs))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(store.temp_range_per_device(spark, small_dir))
    assert "ReadSchema: struct<deviceId:string,temperature:int>" in plan


def test_day_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = plan_text(store.temp_range_on_day(spark, small_dir))
    assert re.search(r"PushedFilters: \[IsNotNull\(time\), GreaterThanOrEqual\(time,2024-03-05", plan)
    assert "LessThan(time,2024-03-06" in plan


def test_as_of_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = plan_text(topics.readings_as_of(spark, small_dir))
    assert "LessThanOrEqual(timestamp,2024-03-08" in plan


@pytest.mark.parametrize("fn", [store.reading_gaps, store.device_sessions, store.temperature_spikes,
                                store.consecutive_overheat_runs, store.moving_average_temp])
def test_device_windows_are_bucketed_by_day(spark, small_dir, fn):
    plan = plan_text(fn(spark, small_dir))
    specs = re.findall(r"windowspecdefinition\(([^)]*)", plan)
    big = [s for s in specs if "deviceId" in s and "time" in s]
    assert big, plan
    assert all("_bucket" in s for s in big)


def before_shuffle(df):
    """The steps of a plan with a single shuffle that run ahead of it."""
    tree = plan_text(df).split("\n\n")[0]
    _, ahead = tree.split("Exchange (")
    return ahead


def test_payloads_are_not_gathered_before_the_shuffle(spark, small_dir):
    assert "Aggregate" not in before_shuffle(topics.decode_values(spark, small_dir))


def test_topic_reads_gather_no_payloads_before_the_shuffle(spark, small_dir):
    assert "Aggregate" not in before_shuffle(topics.read_topic(spark, small_dir))


def test_surviving_rows_come_dealt_by_day(spark):
    log = spark.createDataFrame([("a", 1, None, None, None, None, "t", 0, 0, None)], LOG_SCHEMA)
    assert "Aggregate" not in before_shuffle(survivors(log))
    assert re.search(r"hashpartitioning\(day#\d+, _part#", plan_text(survivors(log)))
