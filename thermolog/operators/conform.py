"""Bring older store layouts to the stored reading types.

* ``conform_readings``: any table with the five stored columns, bound by name.
* ``conform_legacy``: 64-bit temperatures and zoned text times
  (``yyyy-MM-dd HH:mm:ss`` then ``Z`` or ``+HH:MM``/``-HH:MM``).
* ``conform_float``: single-precision positions, widened exactly to double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolog.functions.envelope import INT32_MAX, INT32_MIN
from thermolog.schemas import (
    CORRUPT,
    FLOAT_STORE_SCHEMA,
    KEPT,
    LEGACY_STORE_SCHEMA,
    OUT_OF_RANGE,
    READING_COLUMNS,
    READING_SCHEMA,
)
from thermolog.sources.tables import bind_columns

#: The only accepted layout of a legacy time: local time then its UTC offset.
LEGACY_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"
LEGACY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def conform_readings(df: DataFrame) -> DataFrame:
    """Bind the five stored columns by name and cast them; fail if one is missing."""
    return bind_columns(df, READING_SCHEMA)


def _legacy_labelled(legacy: DataFrame) -> DataFrame:
    bound = bind_columns(legacy, LEGACY_STORE_SCHEMA)
    text = F.col("time")
    shaped = text.rlike(LEGACY_TIME_PATTERN)
    # try_to_timestamp returns null for impossible dates and offsets instead of
    # raising, so a bad row is labelled rather than failing the job.
    instant = F.when(shaped, F.try_to_timestamp(text, F.lit(LEGACY_TIME_FORMAT)))
    t = F.col("temperature")
    reason = (
        F.when(instant.isNull(), F.lit(CORRUPT))
        .when(t.isNotNull() & ((t < INT32_MIN) | (t > INT32_MAX)), F.lit(OUT_OF_RANGE))
        .otherwise(F.lit(KEPT))
    )
    return bound.select("*", instant.alias("_instant"), reason.alias("reason"))


def conform_legacy(legacy: DataFrame, keep_text: bool = False) -> DataFrame:
    """Legacy rows whose time parses and whose temperature fits 32 bits, as
    stored readings (time is the UTC instant: local time minus offset).

    Rows denoting the same device and instant are all kept. With ``keep_text``
    the original time text is kept as ``time_text`` to break such ties later.
    """
    rows = _legacy_labelled(legacy).where(F.col("reason") == KEPT)
    cols = [
        "deviceId",
        F.col("temperature").cast("int").alias("temperature"),
        "latitude",
        "longitude",
        F.col("_instant").alias("time"),
    ]
    if keep_text:
        cols.append(F.col("time").alias("time_text"))
    return rows.select(*cols)


def legacy_rejects(legacy: DataFrame) -> DataFrame:
    """Legacy rows that cannot be converted, with ``corrupt`` or ``out_of_range``."""
    rows = _legacy_labelled(legacy).where(F.col("reason") != KEPT)
    return rows.select("deviceId", "time", "temperature", "reason")


def conform_float(df: DataFrame) -> DataFrame:
    """Single-precision positions widened to double (exact: 27.616677f reads
    back as 27.616676330566406, no decimal re-rounding)."""
    bound = bind_columns(df, FLOAT_STORE_SCHEMA)
    return bound.select(
        "deviceId",
        "temperature",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        "time",
    ).select(*READING_COLUMNS)
