"""Streaming jobs over the record dump, run to completion.

Each function replays ``sensor_records`` as a file-backed topic stream with an
``availableNow`` trigger into a fresh folder below the shared checkpoint
folder, waits for it to finish and returns the view's current result. The
same ``thermolog.streaming`` functions run continuously against Kafka with a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolog.plans.topics import DEFAULT_READ_TOPICS, LABELLED_RECORDS_SQL, record_source
from thermolog.session import new_work_dir
from thermolog.sinks.keyed_table import read_log
from thermolog.sources.tables import load_table
from thermolog.sources.topics import DEFAULT_TOPICS, read_topic_stream as subscribe
from thermolog.streaming import ingest, views


def _run(query) -> None:
    query.awaitTermination()


def _all_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscribe(spark, record_source(base_dir), starting_offsets="earliest", all_topics=True)


def ingest_stream(spark: SparkSession, base_dir: str, topics=DEFAULT_TOPICS) -> DataFrame:
    """Ingest the subscribed topics into the keyed table; return the table."""
    out = new_work_dir(spark, "ingest-stream")
    stream = subscribe(spark, record_source(base_dir), topics, starting_offsets="earliest")
    _run(ingest.ingest_stream(stream, f"{out}/readings", f"{out}/checkpoint", f"{out}/rejects", available_now=True))
    return read_log(spark, f"{out}/readings")


def resume_ingest(spark: SparkSession, base_dir: str, group: str = "sensor-ingest", topics=DEFAULT_TOPICS) -> DataFrame:
    """Ingest from the group's saved positions; return the keyed table built."""
    out = new_work_dir(spark, "resume-ingest")
    offsets = load_table(spark, base_dir, "consumer_offsets")
    _run(
        ingest.resume_ingest(
            spark, record_source(base_dir), offsets, f"{out}/readings", f"{out}/checkpoint",
            f"{out}/rejects", f"{out}/commits", group=group, topics=topics, available_now=True,
        )
    )
    return read_log(spark, f"{out}/readings")


def read_topic_stream(spark: SparkSession, base_dir: str, topics=DEFAULT_READ_TOPICS) -> DataFrame:
    """Land the subscribed topics' records; return them, one row per record."""
    out = new_work_dir(spark, "record-log")
    stream = subscribe(spark, record_source(base_dir), topics, starting_offsets="earliest")
    _run(views.record_log(stream, f"{out}/records", f"{out}/checkpoint", available_now=True))
    return views.read_record_log(spark, f"{out}/records")


def stream_temp_range_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-device temperature ranges kept current from the record stream."""
    out = new_work_dir(spark, "stream-ranges")
    _run(
        views.temp_ranges(
            _all_records(spark, base_dir), f"{out}/readings", f"{out}/rejects", f"{out}/ranges",
            f"{out}/checkpoint", available_now=True,
        )
    )
    return views.read_temp_ranges(spark, f"{out}/ranges")


def device_shadow_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's latest reading kept current from the record stream."""
    out = new_work_dir(spark, "device-shadow")
    _run(views.device_shadow(_all_records(spark, base_dir), f"{out}/shadow", f"{out}/checkpoint", available_now=True))
    return views.read_device_shadow(spark, f"{out}/shadow")


def overheat_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per streamed reading above 100 degrees."""
    out = new_work_dir(spark, "overheat-alerts")
    _run(views.overheat_alerts(_all_records(spark, base_dir), f"{out}/alerts", f"{out}/checkpoint", available_now=True))
    return views.read_overheat_alerts(spark, f"{out}/alerts")


def stream_window_stats_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute event-time window statistics closed by a watermark."""
    out = new_work_dir(spark, "window-stats")
    _run(views.window_stats(_all_records(spark, base_dir), f"{out}/windows", f"{out}/checkpoint", available_now=True))
    return views.read_window_stats(spark, f"{out}/windows")


INGEST_STREAM_SQL = LABELLED_RECORDS_SQL.replace(
    "FROM sensor_records)", "FROM sensor_records WHERE topic IN ('sensor-test'))"
) + """
SELECT * FROM resolved
"""

RESUME_INGEST_SQL = LABELLED_RECORDS_SQL.replace(
    "FROM sensor_records)",
    """FROM sensor_records r WHERE topic IN ('sensor-test') AND "offset" >= (
    SELECT committed_offset FROM consumer_offsets c
    WHERE c.group_id = 'sensor-ingest' AND c.topic = r.topic AND c."partition" = r."partition"
    ORDER BY commit_time DESC, committed_offset DESC LIMIT 1))""",
) + """
SELECT * FROM resolved
"""

READ_TOPIC_STREAM_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") "key", "value", topic, "partition", "offset", "timestamp", timestampType
FROM sensor_records WHERE topic IN ('sensor-events', 'sensor-test')
"""

STREAM_TEMP_RANGE_PER_DEVICE_SQL = LABELLED_RECORDS_SQL + """
SELECT deviceId, max(temperature) AS maxTemperature, min(temperature) AS minTemperature FROM resolved GROUP BY deviceId
"""

DEVICE_SHADOW_STREAM_SQL = LABELLED_RECORDS_SQL + """
SELECT deviceId, temperature, latitude, longitude, time FROM resolved
QUALIFY row_number() OVER (PARTITION BY deviceId ORDER BY time DESC) = 1
"""

OVERHEAT_ALERTS_SQL = LABELLED_RECORDS_SQL + """
SELECT topic, "partition", "offset", deviceId, time, CAST(temperature AS INTEGER) AS temperature
FROM kept WHERE temperature > 100
"""

# One availableNow run over the dump is a single batch: every window that ends at or
# before the final watermark is emitted, counting each record once. The watermark is ten
# minutes behind the latest reading, or its arrival if that was earlier. Readings stamped
# after their arrival belong to the window in which they arrived until that closes.
STREAM_WINDOW_STATS_WATERMARKED_SQL = LABELLED_RECORDS_SQL + """
, seen AS (SELECT *, least(time, "timestamp") AS seen FROM kept),
w AS (
  SELECT deviceId, to_timestamp(floor(epoch(time) / 300) * 300) AS ws, temperature FROM seen
  WHERE to_timestamp(floor(epoch(seen) / 300) * 300) + INTERVAL 5 MINUTE <= (SELECT max(seen) FROM seen) - INTERVAL 10 MINUTE)
SELECT deviceId, ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, count(*) AS readings,
       CAST(max(temperature) AS INTEGER) AS maxTemperature, CAST(min(temperature) AS INTEGER) AS minTemperature,
       avg(temperature) AS avgTemperature
FROM w GROUP BY deviceId, ws
"""
