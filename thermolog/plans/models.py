"""Learning jobs over the keyed store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolog.operators import learning
from thermolog.plans.store import STORE
from thermolog.sources.store import read_readings
from thermolog.sources.tables import table_path


def device_clustering(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Devices grouped by their 24-hour temperature profile (KMeans)."""
    readings = read_readings(spark, table_path(base_dir, STORE))
    return learning.cluster_profiles(learning.daily_profiles(readings), k=k)


def temperature_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-device next-hour maximum temperature models, scored on held-out hours."""
    readings = read_readings(spark, table_path(base_dir, STORE))
    hourly = learning.hourly_maxima(readings)
    return learning.fit_device_models(learning.training_pairs(hourly), learning.latest_hours(hourly))
