"""The store exposed to Spark SQL as a view, and reports written in SQL.

The view is registered over ``read_readings``, so it shows one row per key
whatever the storage layout, and Spark pushes the SQL filters and column
pruning down to the scan exactly as for the DataFrame reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolog.functions.timefn import SECONDS_PER_DAY, day_start_seconds, parse_day
from thermolog.plans.store import DEFAULT_REPORT_DAY, STORE
from thermolog.sinks.preview import preview
from thermolog.sources.store import read_readings
from thermolog.sources.tables import table_path

VIEW = "sensor"

MAX_TEMP_BY_DEVICE = "SELECT deviceId, max(temperature) AS maxTemp FROM sensor GROUP BY deviceId"
COUNT_BY_DEVICE = "SELECT deviceId, count(temperature) AS count FROM sensor GROUP BY deviceId"
REPORT_BY_DEVICE = (
    "SELECT deviceId, max(temperature) AS maxTemp, count(temperature) AS count FROM sensor GROUP BY deviceId"
)
# A half-open range of UTC instants; independent of the session time zone and
# pushed to the scan as a range filter.
READINGS_ON_DAY = (
    "SELECT deviceId, temperature, latitude, longitude, time FROM sensor "
    "WHERE time >= timestamp_seconds(:start) AND time < timestamp_seconds(:stop)"
)


def register_view(spark: SparkSession, path: str, name: str = VIEW, **read_options) -> DataFrame:
    """Expose the store at ``path`` to SQL as the temporary view ``name``."""
    readings = read_readings(spark, path, **read_options)
    readings.createOrReplaceTempView(name)
    return readings


def _register(spark: SparkSession, base_dir: str) -> None:
    register_view(spark, table_path(base_dir, STORE))


def readings_on_day_sql(spark: SparkSession, day) -> DataFrame:
    """All readings of one UTC day from the registered view."""
    start = day_start_seconds(parse_day(day))
    return spark.sql(READINGS_ON_DAY, args={"start": start, "stop": start + SECONDS_PER_DAY})


def sql_max_temp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest temperature per device through SQL over the sensor view."""
    _register(spark, base_dir)
    return spark.sql(MAX_TEMP_BY_DEVICE)


SQL_MAX_TEMP_SQL = "SELECT deviceId, max(temperature) AS maxTemp FROM sensor_readings GROUP BY deviceId"


def sql_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted temperatures per device through SQL over the sensor view."""
    _register(spark, base_dir)
    return spark.sql(COUNT_BY_DEVICE)


SQL_COUNT_SQL = "SELECT deviceId, count(temperature) AS count FROM sensor_readings GROUP BY deviceId"


def sql_readings_on_day(spark: SparkSession, base_dir: str, day=DEFAULT_REPORT_DAY) -> DataFrame:
    """All readings of one UTC day through SQL over the sensor view."""
    parse_day(day)
    _register(spark, base_dir)
    return readings_on_day_sql(spark, day)


SQL_READINGS_ON_DAY_SQL = """
SELECT deviceId, temperature, latitude, longitude, time FROM sensor_readings
WHERE time >= TIMESTAMPTZ '2024-03-05 00:00:00+00' AND time < TIMESTAMPTZ '2024-03-06 00:00:00+00'
"""


def sql_report(spark: SparkSession, base_dir: str, day=DEFAULT_REPORT_DAY, show: bool = True) -> DataFrame:
    """Highest and counted temperatures per device through SQL; with ``show``
    the report and the day's readings are printed (schema and 20 rows each)."""
    parse_day(day)
    _register(spark, base_dir)
    report = spark.sql(REPORT_BY_DEVICE)
    if show:
        preview(report)
        preview(readings_on_day_sql(spark, day))
    return report


SQL_REPORT_SQL = (
    "SELECT deviceId, max(temperature) AS maxTemp, count(temperature) AS count "
    "FROM sensor_readings GROUP BY deviceId"
)
