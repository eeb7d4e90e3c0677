"""Scan the keyed reading store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.functions.timefn import on_utc_day, parse_day
from thermolog.schemas import READING_SCHEMA
from thermolog.sinks.keyed_table import is_log, read_log
from thermolog.sources.tables import bind_columns


def read_readings(
    spark: SparkSession,
    path: str,
    day=None,
    format: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """The keyed store, one row per (deviceId, time), optionally one UTC day.

    Works on three layouts:

    * a versioned log written by this package (resolved, day folders pruned);
    * a compact table partitioned by ``day`` (day folders pruned);
    * any table with the five stored columns, e.g. a Cassandra table through
      ``format="org.apache.spark.sql.cassandra"`` and its options.

    Columns are bound by name to the stored types; a missing one is an error.
    The day filter is a half-open range on ``time`` that Parquet can use to
    skip row groups, plus a partition filter where the layout has ``day``.
    """
    d = parse_day(day) if day is not None else None
    raw = spark.read.format(format).options(**(options or {})).load(path)
    if is_log(raw):
        return read_log(spark, path, d)
    if d is not None and "day" in raw.columns:
        raw = raw.where(F.col("day") == F.lit(d))
    df = bind_columns(raw, READING_SCHEMA)
    if d is not None:
        df = df.where(on_utc_day("time", d))
    return df
