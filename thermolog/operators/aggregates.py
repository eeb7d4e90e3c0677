"""Grouped questions over the keyed reading table.

Each is one grouped aggregate: partial aggregation on the map side, one
shuffle on the grouping key, final aggregation. A device that sends a large
share of the readings is absorbed by the partial step, so no task receives
more than one partial row per key per upstream task. Null temperatures are
skipped by ``max``/``min``/``avg``/``count(col)``; ``count(*)`` counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermolog.functions.ids import is_canonical_device_id
from thermolog.functions.timefn import (
    day_start_seconds,
    epoch_seconds,
    instant_literal,
    on_utc_day,
    parse_day,
    utc_day,
    utc_hour_of_day,
)

def _temp():
    return F.col("temperature")


def temp_range_per_device(readings: DataFrame) -> DataFrame:
    """Highest and lowest non-null temperature of each device (null, null if none)."""
    return readings.groupBy("deviceId").agg(F.max(_temp()).alias("maxTemperature"), F.min(_temp()).alias("minTemperature"))


def count_per_device(readings: DataFrame) -> DataFrame:
    """Number of non-null temperatures per device; a device of only nulls has 0."""
    return readings.groupBy("deviceId").agg(F.count(_temp()).alias("count"))


def readings_on_day(readings: DataFrame, day) -> DataFrame:
    """All rows whose time lies in the UTC calendar day (a pushed-down range)."""
    return readings.where(on_utc_day("time", day))


def temp_range_on_day(readings: DataFrame, day) -> DataFrame:
    """Highest and lowest temperature per device on one UTC day.

    Devices silent that day are absent; ``day`` is validated before planning.
    """
    d = parse_day(day)
    return (
        readings_on_day(readings, d)
        .groupBy("deviceId")
        .agg(F.max(_temp()).alias("maxTemperature"), F.min(_temp()).alias("minTemperature"))
        .select("deviceId", F.lit(d).alias("day"), "maxTemperature", "minTemperature")
    )


def device_report(readings: DataFrame, day) -> DataFrame:
    """Overall range and count plus the range on ``day``, in one aggregate.

    One scan and one shuffle answer all three report questions: the day's
    figures are conditional aggregates, not a second pass over the table.
    ``dayReadings`` counts the device's readings of that day, with or without a
    temperature.
    """
    d = parse_day(day)
    on_day = on_utc_day("time", d)
    return readings.groupBy("deviceId").agg(
        F.max(_temp()).alias("maxTemperature"),
        F.min(_temp()).alias("minTemperature"),
        F.count(_temp()).alias("count"),
        F.max(F.when(on_day, _temp())).alias("dayMaxTemperature"),
        F.min(F.when(on_day, _temp())).alias("dayMinTemperature"),
        F.count_if(on_day).alias("dayReadings"),
    )


def device_report_answers(report: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three answers of a ``device_report``: per-device range, counted
    temperatures, and range on the report day (devices silent that day are
    absent). All three are projections of the one aggregate."""
    ranges = report.select("deviceId", "maxTemperature", "minTemperature")
    counts = report.select("deviceId", "count")
    on_day = report.where(F.col("dayReadings") > 0).select(
        "deviceId",
        F.col("dayMaxTemperature").alias("maxTemperature"),
        F.col("dayMinTemperature").alias("minTemperature"),
    )
    return ranges, counts, on_day


def daily_device_stats(readings: DataFrame) -> DataFrame:
    """Per device and UTC day: rows, counted temperatures, max, min and mean."""
    return readings.groupBy("deviceId", utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(_temp()).alias("count"),
        F.max(_temp()).alias("maxTemperature"),
        F.min(_temp()).alias("minTemperature"),
        F.avg(_temp()).alias("avgTemperature"),
    )


def readings_per_day(readings: DataFrame) -> DataFrame:
    """Per UTC day: stored rows, distinct devices, rows with a null temperature."""
    return readings.groupBy(utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("deviceId").alias("devices"),
        F.count(F.when(_temp().isNull(), 1)).alias("null_temperatures"),
    )


def device_activity_summary(readings: DataFrame) -> DataFrame:
    """First and last reading, row count and distinct active UTC days per device."""
    return readings.groupBy("deviceId").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct(utc_day("time")).alias("active_days"),
    )


def silent_devices_on_day(readings: DataFrame, day) -> DataFrame:
    """Devices seen before ``day`` (UTC) that have no row within it.

    One aggregate computes both the last earlier time and the day's row count.
    """
    start = day_start_seconds(day)
    before = F.col("time") < instant_literal(start)
    agg = readings.groupBy("deviceId").agg(
        F.max(F.when(before, F.col("time"))).alias("last_time"),
        F.count(F.when(on_utc_day("time", day), 1)).alias("_on_day"),
    )
    return agg.where(F.col("last_time").isNotNull() & (F.col("_on_day") == 0)).select("deviceId", "last_time")


def device_position_changes(readings: DataFrame) -> DataFrame:
    """Distinct (latitude, longitude) pairs per device; moved when more than one."""
    located = readings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    agg = located.groupBy("deviceId").agg(F.countDistinct("latitude", "longitude").alias("distinct_positions"))
    return agg.select("*", (F.col("distinct_positions") > 1).alias("moved"))


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Fleet-wide rows and mean temperature by UTC hour of day."""
    return readings.groupBy(utc_hour_of_day("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(_temp()).alias("avgTemperature")
    )


def temp_histogram(readings: DataFrame, width: int = 10) -> DataFrame:
    """Rows per ``width``-degree bucket (floor), nulls in one bucket of their own."""
    bucket = (F.floor(_temp() / F.lit(width)) * F.lit(width)).cast("int")
    return readings.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("readings"))


def temp_median_per_device(readings: DataFrame) -> DataFrame:
    """Exact median (mean of the middle two for an even count) per device.

    ``median`` keeps a value -> count map per group, bounded by the number of
    distinct temperatures, and merges partial maps across tasks.
    """
    return readings.groupBy("deviceId").agg(
        F.count(_temp()).alias("count"), F.median(_temp()).cast("double").alias("medianTemperature")
    )


def approx_temp_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 per device with a mergeable quantile sketch.

    Relative rank error is ``1/accuracy``; devices without a temperature are out.
    """
    q = F.percentile_approx(_temp(), [0.5, 0.9, 0.99], accuracy)
    agg = readings.where(_temp().isNotNull()).groupBy("deviceId").agg(q.alias("_q"))
    return agg.select(
        "deviceId",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_distinct_devices_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per UTC day."""
    return readings.groupBy(utc_day("time").alias("day")).agg(
        F.approx_count_distinct("deviceId", rsd).alias("devices")
    )


def latest_reading_per_device(readings: DataFrame) -> DataFrame:
    """Each device's row with the greatest time, all five columns, nulls kept."""
    newest = F.max(F.struct("time", "temperature", "latitude", "longitude")).alias("_w")
    latest = readings.groupBy("deviceId").agg(newest)
    return latest.select("deviceId", "_w.temperature", "_w.latitude", "_w.longitude", "_w.time")


def invalid_device_ids(readings: DataFrame) -> DataFrame:
    """Device ids that are not canonical lower-case UUID text, with row counts."""
    return (
        readings.where(~is_canonical_device_id("deviceId"))
        .groupBy("deviceId")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def geo_grid_stats(readings: DataFrame) -> DataFrame:
    """Devices, rows and mean temperature per one-degree cell (floor of position)."""
    located = readings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"), F.floor("longitude").cast("int").alias("cell_lon")
    ).agg(
        F.countDistinct("deviceId").alias("devices"),
        F.count(F.lit(1)).alias("readings"),
        F.avg(_temp()).alias("avgTemperature"),
    )


def temp_trend_per_device(readings: DataFrame) -> DataFrame:
    """Least-squares slope of temperature on time (degrees per hour) per device."""
    hours = epoch_seconds("time").cast("double") / F.lit(3600.0)
    used = readings.where(_temp().isNotNull())
    return used.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("readings"),
        F.regr_slope(_temp().cast("double"), hours).alias("slope_per_hour"),
    )


def _ranked(top: DataFrame, order, columns) -> DataFrame:
    # `top` holds at most k rows after a distributed top-k, so numbering them
    # in one partition costs nothing.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns)


def busiest_devices(readings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` devices with the most stored rows; ties by id in binary order."""
    counts = readings.groupBy("deviceId").agg(F.count(F.lit(1)).alias("readings"))
    order = [F.col("readings").desc(), F.col("deviceId").asc()]
    top = counts.orderBy(*order).limit(n)
    return _ranked(top, order, ["deviceId", "readings"])


def top_hottest_devices_on_day(readings: DataFrame, day, n: int = 10) -> DataFrame:
    """The ``n`` devices with the highest temperature on a UTC day."""
    hottest = (
        readings_on_day(readings, day)
        .where(_temp().isNotNull())
        .groupBy("deviceId")
        .agg(F.max(_temp()).alias("maxTemperature"))
    )
    order = [F.col("maxTemperature").desc(), F.col("deviceId").asc()]
    top = hottest.orderBy(*order).limit(n)
    return _ranked(top, order, ["deviceId", "maxTemperature"])


def day_over_day_max_change(readings: DataFrame) -> DataFrame:
    """Each device's daily maximum next to the previous calendar day's maximum.

    The daily table is small (devices x days); it is joined with itself shifted
    by one day, and Spark reuses one exchange for both sides.
    """
    daily = (
        readings.where(_temp().isNotNull())
        .groupBy("deviceId", utc_day("time").alias("day"))
        .agg(F.max(_temp()).alias("maxTemperature"))
    )
    prev = daily.select(
        F.col("deviceId").alias("_d"),
        F.date_add("day", 1).alias("_day"),
        F.col("maxTemperature").alias("prev_day_max"),
    )
    joined = daily.join(
        prev, (daily["deviceId"] == prev["_d"]) & (daily["day"] == prev["_day"]), "left"
    )
    return joined.select(
        "deviceId",
        "day",
        "maxTemperature",
        "prev_day_max",
        (F.col("maxTemperature") - F.col("prev_day_max")).alias("change"),
    )


def zscore_anomalies(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from
    their device's mean for that UTC day.

    The window is partitioned by (device, day); the keyed table holds at most
    86,400 rows per device and day, so no window partition grows with the data.
    """
    used = readings.where(_temp().isNotNull()).select("deviceId", "time", "temperature", utc_day("time").alias("_day"))
    w = Window.partitionBy("deviceId", "_day")
    stats = used.select(
        "deviceId",
        "time",
        "temperature",
        F.avg(_temp()).over(w).alias("mean"),
        F.stddev_pop(_temp()).over(w).alias("stddev"),
    )
    z = (F.col("temperature") - F.col("mean")) / F.col("stddev")
    return stats.where(F.col("stddev") > 0).select("*", z.alias("zscore")).where(F.abs("zscore") > threshold)


def device_uptime_per_day(readings: DataFrame, slot_seconds: int = 300) -> DataFrame:
    """Per device and UTC day: how many ``slot_seconds`` slots held at least one
    reading, and that count as a share of the day's slots."""
    slots_per_day = 86_400 // slot_seconds
    slot = F.floor(epoch_seconds("time") / F.lit(slot_seconds))
    agg = readings.groupBy("deviceId", utc_day("time").alias("day")).agg(
        F.countDistinct(slot).alias("active_slots")
    )
    return agg.select("*", (F.col("active_slots") / F.lit(float(slots_per_day))).alias("uptime"))
