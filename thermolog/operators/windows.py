"""Event-time windows over stored readings.

Windows are aligned to multiples of their slide since 1970-01-01 00:00:00 UTC
(Spark's ``window`` works on epoch microseconds, so no session zone enters).
Grouping by (device, window) is a plain aggregate with map-side partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolog.functions.timefn import truncate_to

def _temp():
    return F.col("temperature")


def tumbling_window_stats(readings: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Per device and consecutive ``width`` window: rows, max, min, mean."""
    return readings.groupBy("deviceId", F.window("time", width).alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(_temp()).alias("maxTemperature"),
        F.min(_temp()).alias("minTemperature"),
        F.avg(_temp()).alias("avgTemperature"),
    ).select(
        "deviceId",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "readings",
        "maxTemperature",
        "minTemperature",
        "avgTemperature",
    )


def sliding_window_avg(readings: DataFrame, width: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """Per device mean temperature over ``width`` windows advancing by ``slide``."""
    return readings.groupBy("deviceId", F.window("time", width, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(_temp()).alias("avgTemperature")
    ).select(
        "deviceId",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "readings",
        "avgTemperature",
    )


def downsample_per_minute(readings: DataFrame) -> DataFrame:
    """One row per device and UTC minute: rows, last temperature (even if null), max."""
    return readings.groupBy("deviceId", truncate_to("time", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max_by(_temp(), F.col("time")).alias("last_temperature"),
        F.max(_temp()).alias("maxTemperature"),
    )
