"""Hourly figures in the place of old readings, from which temperature reports still give exact answers.

A thinned table holds rows that cover either one reading (``seconds`` is 1) or all
readings of one device and UTC hour (3600). Both carry the same figures, so a
report adds them up without telling them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolog.functions.timefn import instant_literal, parse_hour, truncate_to, utc_day

HOUR = 3600
FIGURES = ["readings", "temperatures", "maxTemperature", "minTemperature", "sumTemperature"]
THINNED_COLUMNS = ["deviceId", "start", "seconds", *FIGURES, "latitude", "longitude"]


def as_figures(readings: DataFrame) -> DataFrame:
    """Stored readings as rows of a thinned table, each covering itself alone."""
    temperature = F.col("temperature")
    return readings.select(
        "deviceId", F.col("time").alias("start"), F.lit(1).alias("seconds"), F.lit(1).cast("long").alias("readings"),
        temperature.isNotNull().cast("long").alias("temperatures"), temperature.alias("maxTemperature"),
        temperature.alias("minTemperature"), temperature.cast("long").alias("sumTemperature"), "latitude", "longitude",
    )


def _summed() -> list:
    return [F.sum("readings").alias("readings"), F.sum("temperatures").alias("temperatures"),
            F.max("maxTemperature").alias("maxTemperature"), F.min("minTemperature").alias("minTemperature"),
            F.sum("sumTemperature").alias("sumTemperature")]


def thin(figures: DataFrame, cutoff) -> DataFrame:
    """Merge all rows before ``cutoff``, a full UTC hour, into one for each device and hour.

    An hour takes the position of its latest row with both coordinates. Rows from
    the cutoff on pass through without a shuffle. Thinning again changes nothing,
    and readings that were added to an hour since are merged into it.
    """
    at = instant_literal(parse_hour(cutoff))
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    latest = F.max(F.when(placed, F.struct("start", "latitude", "longitude"))).alias("_latest")
    hours = figures.where(F.col("start") < at).groupBy("deviceId", truncate_to("start", HOUR).alias("_hour")).agg(*_summed(), latest)
    merged = hours.select("deviceId", F.col("_hour").alias("start"), F.lit(HOUR).alias("seconds"), *FIGURES,
                          "_latest.latitude", "_latest.longitude")
    return merged.unionByName(figures.where(F.col("start") >= at).select(*THINNED_COLUMNS))


def daily_figures(figures: DataFrame) -> DataFrame:
    """Readings, counted temperatures and their highest, lowest and mean value for each device and UTC day."""
    days = figures.groupBy("deviceId", utc_day("start").alias("day")).agg(*_summed())
    return days.select("deviceId", "day", "readings", "temperatures", "maxTemperature", "minTemperature",
                       F.try_divide("sumTemperature", "temperatures").alias("avgTemperature"))
