"""Store reports against their DuckDB statements on the sf0.01 tables and the odd copy."""

import pytest

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from thermolog.plans import store

CASES = [
    (store.temp_range_per_device, store.TEMP_RANGE_PER_DEVICE_SQL),
    (store.temp_range_on_day, store.TEMP_RANGE_ON_DAY_SQL),
    (store.count_per_device, store.COUNT_PER_DEVICE_SQL),
    (store.readings_per_day, store.READINGS_PER_DAY_SQL),
    (store.device_activity_summary, store.DEVICE_ACTIVITY_SUMMARY_SQL),
    (store.silent_devices_on_day, store.SILENT_DEVICES_ON_DAY_SQL),
    (store.device_position_changes, store.DEVICE_POSITION_CHANGES_SQL),
    (store.daily_device_stats, store.DAILY_DEVICE_STATS_SQL),
    (store.hourly_profile, store.HOURLY_PROFILE_SQL),
    (store.temp_histogram, store.TEMP_HISTOGRAM_SQL),
    (store.temp_median_per_device, store.TEMP_MEDIAN_PER_DEVICE_SQL),
    (store.top_hottest_devices_on_day, store.TOP_HOTTEST_DEVICES_ON_DAY_SQL),
    (store.busiest_devices, store.BUSIEST_DEVICES_SQL),
    (store.latest_reading_per_device, store.LATEST_READING_PER_DEVICE_SQL),
    (store.invalid_device_ids, store.INVALID_DEVICE_IDS_SQL),
    (store.geo_grid_stats, store.GEO_GRID_STATS_SQL),
    (store.temp_trend_per_device, store.TEMP_TREND_PER_DEVICE_SQL),
    (store.day_over_day_max_change, store.DAY_OVER_DAY_MAX_CHANGE_SQL),
    (store.zscore_anomalies, store.ZSCORE_ANOMALIES_SQL),
    (store.tumbling_window_stats, store.TUMBLING_WINDOW_STATS_SQL),
    (store.sliding_window_avg, store.SLIDING_WINDOW_AVG_SQL),
    (store.downsample_per_minute, store.DOWNSAMPLE_PER_MINUTE_SQL),
    (store.device_uptime_per_day, store.DEVICE_UPTIME_PER_DAY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    kwargs = {"show": False} if fn is store.device_report else {}
    df = fn(spark, base, **kwargs)
    assert_same(rows_of_spark(df), rows_of_duck(duck(base), sql), fn.__name__)


def test_device_report(spark, mid_dir):
    df = store.device_report(spark, mid_dir, show=False)
    assert_same(rows_of_spark(df), rows_of_duck(duck(mid_dir), store.DEVICE_REPORT_SQL))


SERIES = [
    (store.reading_gaps, store.READING_GAPS_SQL),
    (store.device_sessions, store.DEVICE_SESSIONS_SQL),
    (store.temperature_spikes, store.TEMPERATURE_SPIKES_SQL),
    (store.consecutive_overheat_runs, store.CONSECUTIVE_OVERHEAT_RUNS_SQL),
    (store.moving_average_temp, store.MOVING_AVERAGE_TEMP_SQL),
    (store.fill_gaps_linear, store.FILL_GAPS_LINEAR_SQL),
]


@pytest.mark.parametrize("fn,sql", SERIES, ids=[c[0].__name__ for c in SERIES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_series_match_duckdb(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(rows_of_spark(fn(spark, base)), rows_of_duck(duck(base), sql), fn.__name__)
