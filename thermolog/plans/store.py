"""Reports over the keyed reading store, one function per report.

Each function takes a SparkSession and the folder holding the tables
(``<base_dir>/<table>.parquet``) and returns a lazy DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over views named after the
tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolog.operators import aggregates as agg
from thermolog.operators import series
from thermolog.operators import windows as win
from thermolog.session import ensure_checkpoint_dir
from thermolog.sinks.preview import preview
from thermolog.sources.store import read_readings
from thermolog.sources.tables import table_path

#: Report day used when a caller names none.
DEFAULT_REPORT_DAY = "2024-03-05"

STORE = "sensor_readings"


def _store(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    return read_readings(spark, table_path(base_dir, STORE), day=day)


def read_readings_report(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """Every stored reading, or those of one UTC day."""
    return _store(spark, base_dir, day)


def temp_range_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest and lowest temperature of each device over the whole store."""
    return agg.temp_range_per_device(_store(spark, base_dir))


TEMP_RANGE_PER_DEVICE_SQL = """
SELECT deviceId, max(temperature) AS maxTemperature, min(temperature) AS minTemperature
FROM sensor_readings GROUP BY deviceId
"""


def temp_range_on_day(spark: SparkSession, base_dir: str, day=DEFAULT_REPORT_DAY) -> DataFrame:
    """Highest and lowest temperature of each device on one UTC day; silent devices are absent."""
    return agg.temp_range_on_day(_store(spark, base_dir), day)


TEMP_RANGE_ON_DAY_SQL = """
SELECT deviceId, DATE '2024-03-05' AS day, max(temperature) AS maxTemperature,
       min(temperature) AS minTemperature
FROM sensor_readings
WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2024-03-05'
GROUP BY deviceId
"""


def count_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of non-null temperatures per device (a device of only nulls has 0)."""
    return agg.count_per_device(_store(spark, base_dir))


COUNT_PER_DEVICE_SQL = """
SELECT deviceId, count(temperature) AS count FROM sensor_readings GROUP BY deviceId
"""


def device_report(spark: SparkSession, base_dir: str, day=DEFAULT_REPORT_DAY, show: bool = True) -> DataFrame:
    """Overall range and count plus the report day's range, from one scan.

    With ``show`` the three answers (range, count, day range) are printed with
    their schemas; the single aggregate is written to the shared checkpoint folder
    first, so that printing does not scan the store again.
    """
    report = agg.device_report(_store(spark, base_dir), day)
    if show:
        ensure_checkpoint_dir(spark)
        report = report.checkpoint()
        for answer in agg.device_report_answers(report):
            preview(answer)
    return report.drop("dayReadings")


DEVICE_REPORT_SQL = """
SELECT deviceId, max(temperature) AS maxTemperature, min(temperature) AS minTemperature,
       count(temperature) AS count,
       max(temperature) FILTER (WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2024-03-05') AS dayMaxTemperature,
       min(temperature) FILTER (WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2024-03-05') AS dayMinTemperature
FROM sensor_readings GROUP BY deviceId
"""


def readings_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored readings, active devices and missing temperatures per UTC day."""
    return agg.readings_per_day(_store(spark, base_dir))


READINGS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS readings,
       count(DISTINCT deviceId) AS devices,
       count(*) FILTER (WHERE temperature IS NULL) AS null_temperatures
FROM sensor_readings GROUP BY 1
"""


def device_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last reading, reading count and active UTC days of every device."""
    return agg.device_activity_summary(_store(spark, base_dir))


DEVICE_ACTIVITY_SUMMARY_SQL = """
SELECT deviceId, min(time) AS first_time, max(time) AS last_time, count(*) AS readings,
       count(DISTINCT CAST(timezone('UTC', time) AS DATE)) AS active_days
FROM sensor_readings GROUP BY deviceId
"""


def silent_devices_on_day(spark: SparkSession, base_dir: str, day=DEFAULT_REPORT_DAY) -> DataFrame:
    """Devices that reported before a day but not on it, with their last earlier time."""
    return agg.silent_devices_on_day(_store(spark, base_dir), day)


SILENT_DEVICES_ON_DAY_SQL = """
SELECT deviceId, max(time) FILTER (WHERE time < TIMESTAMPTZ '2024-03-05 00:00:00+00') AS last_time
FROM sensor_readings GROUP BY deviceId
HAVING count(*) FILTER (WHERE time < TIMESTAMPTZ '2024-03-05 00:00:00+00') > 0
   AND count(*) FILTER (WHERE time >= TIMESTAMPTZ '2024-03-05 00:00:00+00'
                          AND time < TIMESTAMPTZ '2024-03-06 00:00:00+00') = 0
"""


def device_position_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct positions per device, to tell fixed sensors from moving ones."""
    return agg.device_position_changes(_store(spark, base_dir))


DEVICE_POSITION_CHANGES_SQL = """
SELECT deviceId, count(DISTINCT (latitude, longitude)) AS distinct_positions,
       count(DISTINCT (latitude, longitude)) > 1 AS moved
FROM sensor_readings WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY deviceId
"""


def daily_device_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and UTC day: rows, counted temperatures, max, min and mean."""
    return agg.daily_device_stats(_store(spark, base_dir))


DAILY_DEVICE_STATS_SQL = """
SELECT deviceId, CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS readings,
       count(temperature) AS count, max(temperature) AS maxTemperature,
       min(temperature) AS minTemperature, avg(temperature) AS avgTemperature
FROM sensor_readings GROUP BY 1, 2
"""


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fleet-wide readings and mean temperature by UTC hour of day."""
    return agg.hourly_profile(_store(spark, base_dir))


HOURLY_PROFILE_SQL = """
SELECT CAST(hour(timezone('UTC', time)) AS INTEGER) AS hour, count(*) AS readings,
       avg(temperature) AS avgTemperature
FROM sensor_readings GROUP BY 1
"""


def temp_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored temperatures per ten-degree bucket, nulls in a bucket of their own."""
    return agg.temp_histogram(_store(spark, base_dir))


TEMP_HISTOGRAM_SQL = """
SELECT CAST(floor(temperature / 10) * 10 AS INTEGER) AS bucket, count(*) AS readings
FROM sensor_readings GROUP BY 1
"""


def temp_median_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median temperature of each device."""
    return agg.temp_median_per_device(_store(spark, base_dir))


TEMP_MEDIAN_PER_DEVICE_SQL = """
SELECT deviceId, count(temperature) AS count,
       CAST(quantile_cont(temperature, 0.5) AS DOUBLE) AS medianTemperature
FROM sensor_readings GROUP BY deviceId
"""


def approx_temp_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 temperature per device from a mergeable sketch."""
    return agg.approx_temp_quantiles(_store(spark, base_dir))


def approx_distinct_devices_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct reporting devices per UTC day (HyperLogLog++)."""
    return agg.approx_distinct_devices_per_day(_store(spark, base_dir))


def top_hottest_devices_on_day(spark: SparkSession, base_dir: str, day=DEFAULT_REPORT_DAY) -> DataFrame:
    """The ten devices with the highest temperature on a UTC day."""
    return agg.top_hottest_devices_on_day(_store(spark, base_dir), day)


TOP_HOTTEST_DEVICES_ON_DAY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY maxTemperature DESC, deviceId) AS INTEGER) AS rank,
       deviceId, maxTemperature
FROM (SELECT deviceId, max(temperature) AS maxTemperature FROM sensor_readings
      WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2024-03-05' AND temperature IS NOT NULL
      GROUP BY deviceId)
QUALIFY rank <= 10
"""


def busiest_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty devices with the most stored readings."""
    return agg.busiest_devices(_store(spark, base_dir))


BUSIEST_DEVICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY readings DESC, deviceId) AS INTEGER) AS rank, deviceId, readings
FROM (SELECT deviceId, count(*) AS readings FROM sensor_readings GROUP BY deviceId)
QUALIFY rank <= 20
"""


def latest_reading_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's most recent stored reading, all columns."""
    return agg.latest_reading_per_device(_store(spark, base_dir))


LATEST_READING_PER_DEVICE_SQL = """
SELECT deviceId, temperature, latitude, longitude, time FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY deviceId ORDER BY time DESC) = 1
"""


def invalid_device_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device ids that are not canonical lower-case UUID text, with row counts."""
    return agg.invalid_device_ids(_store(spark, base_dir))


INVALID_DEVICE_IDS_SQL = """
SELECT deviceId, count(*) AS readings FROM sensor_readings
WHERE NOT regexp_full_match(deviceId, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
GROUP BY deviceId
"""


def geo_grid_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices, readings and mean temperature per one-degree cell."""
    return agg.geo_grid_stats(_store(spark, base_dir))


GEO_GRID_STATS_SQL = """
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(DISTINCT deviceId) AS devices, count(*) AS readings, avg(temperature) AS avgTemperature
FROM sensor_readings WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""


def temp_trend_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares temperature trend of each device in degrees per hour."""
    return agg.temp_trend_per_device(_store(spark, base_dir))


TEMP_TREND_PER_DEVICE_SQL = """
SELECT deviceId, count(*) AS readings,
       regr_slope(CAST(temperature AS DOUBLE), epoch(time) / 3600.0) AS slope_per_hour
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY deviceId
"""


def day_over_day_max_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's daily maximum next to the previous calendar day's."""
    return agg.day_over_day_max_change(_store(spark, base_dir))


DAY_OVER_DAY_MAX_CHANGE_SQL = """
WITH daily AS (
  SELECT deviceId, CAST(timezone('UTC', time) AS DATE) AS day, max(temperature) AS maxTemperature
  FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY 1, 2)
SELECT d.deviceId, d.day, d.maxTemperature, p.maxTemperature AS prev_day_max,
       d.maxTemperature - p.maxTemperature AS change
FROM daily d LEFT JOIN daily p ON p.deviceId = d.deviceId AND p.day = d.day - INTERVAL 1 DAY
"""


def zscore_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their device's daily mean."""
    return agg.zscore_anomalies(_store(spark, base_dir))


ZSCORE_ANOMALIES_SQL = """
WITH s AS (
  SELECT deviceId, time, temperature,
         avg(temperature) OVER w AS mean, stddev_pop(temperature) OVER w AS stddev
  FROM sensor_readings WHERE temperature IS NOT NULL
  WINDOW w AS (PARTITION BY deviceId, CAST(timezone('UTC', time) AS DATE)))
SELECT deviceId, time, temperature, mean, stddev, (temperature - mean) / stddev AS zscore
FROM s WHERE stddev > 0 AND abs((temperature - mean) / stddev) > 3
"""


def tumbling_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device statistics over consecutive five-minute windows."""
    return win.tumbling_window_stats(_store(spark, base_dir))


TUMBLING_WINDOW_STATS_SQL = """
SELECT deviceId, to_timestamp(floor(epoch(time) / 300) * 300) AS window_start,
       to_timestamp(floor(epoch(time) / 300) * 300 + 300) AS window_end,
       count(*) AS readings, max(temperature) AS maxTemperature, min(temperature) AS minTemperature,
       avg(temperature) AS avgTemperature
FROM sensor_readings GROUP BY 1, 2, 3
"""


def sliding_window_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device mean temperature over 15-minute windows sliding by five minutes."""
    return win.sliding_window_avg(_store(spark, base_dir))


SLIDING_WINDOW_AVG_SQL = """
WITH w AS (
  SELECT deviceId, temperature, floor(epoch(time) / 300) * 300 - k * 300 AS s
  FROM sensor_readings, (VALUES (0), (1), (2)) AS t(k))
SELECT deviceId, to_timestamp(s) AS window_start, to_timestamp(s + 900) AS window_end,
       count(*) AS readings, avg(temperature) AS avgTemperature
FROM w GROUP BY deviceId, s
"""


def downsample_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per device and minute: rows, last and highest temperature."""
    return win.downsample_per_minute(_store(spark, base_dir))


DOWNSAMPLE_PER_MINUTE_SQL = """
SELECT deviceId, to_timestamp(floor(epoch(time) / 60) * 60) AS minute, count(*) AS readings,
       arg_max_null(temperature, time) AS last_temperature, max(temperature) AS maxTemperature
FROM sensor_readings GROUP BY 1, 2
"""


def preview_readings(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Print the store's schema and up to ``n`` rows untruncated; return up to ``n`` stored rows."""
    return preview(_store(spark, base_dir), n)


def reading_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silences longer than thirty minutes between a device's stored readings."""
    return series.gaps_longer_than(_store(spark, base_dir), 1800)


READING_GAPS_SQL = """
SELECT deviceId, prev AS gap_start, time AS gap_end, CAST(epoch(time) - epoch(prev) AS BIGINT) AS gap_seconds
FROM (SELECT deviceId, time, lag(time) OVER (PARTITION BY deviceId ORDER BY time) AS prev FROM sensor_readings)
WHERE prev IS NOT NULL AND epoch(time) - epoch(prev) > 1800
"""


def device_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity sessions of each device, split at silences over thirty minutes."""
    return series.sessions(_store(spark, base_dir), 1800)


DEVICE_SESSIONS_SQL = """
WITH f AS (
  SELECT deviceId, time, temperature,
         CASE WHEN lag(time) OVER w IS NULL OR epoch(time) - epoch(lag(time) OVER w) > 1800 THEN 1 ELSE 0 END AS s
  FROM sensor_readings WINDOW w AS (PARTITION BY deviceId ORDER BY time)),
g AS (SELECT *, sum(s) OVER (PARTITION BY deviceId ORDER BY time) AS sid FROM f)
SELECT deviceId, min(time) AS session_start, max(time) AS session_end, count(*) AS readings,
       max(temperature) AS maxTemperature
FROM g GROUP BY deviceId, sid
"""


def temperature_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that jump by twenty degrees or more from the previous one."""
    return series.temperature_spikes(_store(spark, base_dir), 20)


TEMPERATURE_SPIKES_SQL = """
SELECT deviceId, time, temperature, pt AS previous_time, pv AS previous_temperature, temperature - pv AS delta
FROM (SELECT deviceId, time, temperature, lag(time) OVER w AS pt, lag(temperature) OVER w AS pv
      FROM sensor_readings WHERE temperature IS NOT NULL WINDOW w AS (PARTITION BY deviceId ORDER BY time))
WHERE pt IS NOT NULL AND abs(temperature - pv) >= 20
"""


def consecutive_overheat_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of three or more consecutive readings above 100 degrees."""
    return series.overheat_runs(_store(spark, base_dir), 100, 3)


CONSECUTIVE_OVERHEAT_RUNS_SQL = """
WITH f AS (
  SELECT deviceId, time, temperature, coalesce(temperature > 100, false) AS hot,
         row_number() OVER (PARTITION BY deviceId ORDER BY time) AS rn
  FROM sensor_readings),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY deviceId, hot ORDER BY time) AS grp FROM f)
SELECT deviceId, min(time) AS run_start, max(time) AS run_end, count(*) AS readings,
       max(temperature) AS maxTemperature
FROM g WHERE hot GROUP BY deviceId, grp HAVING count(*) >= 3
"""


def moving_average_temp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature over each reading and the nine before it."""
    return series.moving_average(_store(spark, base_dir), 10)


MOVING_AVERAGE_TEMP_SQL = """
SELECT deviceId, time, temperature,
       avg(temperature) OVER (PARTITION BY deviceId ORDER BY time ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
         AS moving_avg
FROM sensor_readings
"""


def fill_gaps_linear(spark: SparkSession, base_dir: str, day=DEFAULT_REPORT_DAY) -> DataFrame:
    """A device's temperatures on one day on a minute grid, interpolated linearly."""
    return series.fill_gaps_linear(_store(spark, base_dir), day)


FILL_GAPS_LINEAR_SQL = """
WITH r AS (
  SELECT deviceId, epoch(time)::BIGINT AS s, temperature::DOUBLE AS v FROM sensor_readings
  WHERE timezone('UTC', time) >= TIMESTAMP '2024-03-05' AND timezone('UTC', time) < TIMESTAMP '2024-03-06'
    AND temperature IS NOT NULL),
span AS (SELECT deviceId, min(s) AS lo, max(s) AS hi FROM r GROUP BY deviceId HAVING count(DISTINCT s) >= 2),
grid AS (SELECT deviceId, unnest(range(CAST(ceil(lo / 60) * 60 AS BIGINT), CAST(floor(hi / 60) * 60 AS BIGINT) + 1, 60)) AS m
         FROM span),
b AS (SELECT g.deviceId, g.m, arg_max(r.v, r.s) AS bv, max(r.s) AS bs FROM grid g JOIN r
        ON r.deviceId = g.deviceId AND r.s <= g.m GROUP BY g.deviceId, g.m),
a AS (SELECT g.deviceId, g.m, arg_min(r.v, r.s) AS av, min(r.s) AS as_ FROM grid g JOIN r
        ON r.deviceId = g.deviceId AND r.s >= g.m GROUP BY g.deviceId, g.m)
SELECT b.deviceId, to_timestamp(b.m) AS minute,
       CASE WHEN bs = b.m THEN bv WHEN as_ = b.m THEN av
            ELSE bv + (av - bv) * (b.m - bs)::DOUBLE / (as_ - bs)::DOUBLE END AS temperature
FROM b JOIN a ON a.deviceId = b.deviceId AND a.m = b.m
"""


def device_uptime_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each UTC day's five-minute slots in which a device reported."""
    return agg.device_uptime_per_day(_store(spark, base_dir), 300)


DEVICE_UPTIME_PER_DAY_SQL = """
SELECT deviceId, CAST(timezone('UTC', time) AS DATE) AS day,
       count(DISTINCT floor(epoch(time) / 300)) AS active_slots,
       count(DISTINCT floor(epoch(time) / 300)) / 288.0 AS uptime
FROM sensor_readings GROUP BY 1, 2
"""
