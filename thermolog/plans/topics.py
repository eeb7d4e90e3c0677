"""Jobs over the topic record dump (``sensor_records``) and the commit log.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables, starting from
``LABELLED_RECORDS_SQL``, which labels every distinct record as the envelope
parser does; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.operators import records as rec
from thermolog.operators import topic_audit as audit
from thermolog.operators.infer import infer_payload_fields
from thermolog.operators.keyed import resolve_readings
from thermolog.operators.series import offset_gaps as offset_gap_runs
from thermolog.schemas import KEPT
from thermolog.sources.tables import load_table, table_path
from thermolog.sources.topics import TopicSource, check_start, read_all_topics, read_topic as read_topic_records, split_topics
from thermolog.functions.timefn import instant_literal, parse_instant

RECORDS = "sensor_records"
OFFSETS = "consumer_offsets"

#: Topics read when a caller names none: the producers' event and test topics.
DEFAULT_READ_TOPICS = "sensor-events,sensor-test"

#: All topics, with the connectivity probes.
ALL_TOPICS = "sensor-events,sensor-test,sensor"

#: Instant used by the as-of view when a caller names none.
DEFAULT_AS_OF = "2024-03-08T00:00:00+00:00"


def record_source(base_dir: str) -> TopicSource:
    return TopicSource(path=table_path(base_dir, RECORDS))


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_all_topics(spark, record_source(base_dir))


def _labelled(spark: SparkSession, base_dir: str, keep_payload: bool = False) -> DataFrame:
    return rec.label_records(_records(spark, base_dir), keep_payload)


def _kept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct kept readings with arrival columns (copies dropped after narrowing)."""
    return rec.distinct_records(rec.kept_readings(_labelled(spark, base_dir)))


LABELLED_RECORDS_SQL = """
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", "key", "value"
  FROM sensor_records),
txt AS (SELECT *, decode("value") AS v FROM rec),
typ AS (
  SELECT *,
    CASE WHEN v IS NULL OR v = '' OR NOT json_valid(v) THEN NULL ELSE json_type(v) END AS t_root,
    CASE WHEN json_valid(v) THEN coalesce(json_type(v, '$.data'), 'NULL') END AS t_data,
    CASE WHEN json_valid(v) THEN coalesce(json_type(v, '$.data.deviceId'), 'NULL') END AS t_dev,
    CASE WHEN json_valid(v) THEN coalesce(json_type(v, '$.data.temperature'), 'NULL') END AS t_temp,
    CASE WHEN json_valid(v) THEN coalesce(json_type(v, '$.data.time'), 'NULL') END AS t_time,
    CASE WHEN json_valid(v) THEN coalesce(json_type(v, '$.data.location'), 'NULL') END AS t_loc,
    CASE WHEN json_valid(v) THEN coalesce(json_type(v, '$.data.location.latitude'), 'NULL') END AS t_lat,
    CASE WHEN json_valid(v) THEN coalesce(json_type(v, '$.data.location.longitude'), 'NULL') END AS t_lon
  FROM txt),
lab AS (
  SELECT *,
    CASE
      WHEN v IS NULL OR v = '' THEN 'missing_key'
      WHEN t_root IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
      WHEN t_data NOT IN ('OBJECT', 'NULL') THEN 'corrupt'
      WHEN t_dev NOT IN ('VARCHAR', 'NULL') THEN 'corrupt'
      WHEN t_temp NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'corrupt'
      WHEN t_time NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'corrupt'
      WHEN t_loc NOT IN ('OBJECT', 'NULL') THEN 'corrupt'
      WHEN t_lat NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN 'corrupt'
      WHEN t_lon NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN 'corrupt'
      WHEN t_data = 'NULL' OR t_dev = 'NULL' OR t_time = 'NULL' THEN 'missing_key'
      WHEN CAST(json_extract(v, '$.data.temperature') AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647
        OR CAST(json_extract(v, '$.data.time') AS HUGEINT) NOT BETWEEN -62135596800999 AND 253402300799999
        THEN 'out_of_range'
      ELSE 'kept'
    END AS reason
  FROM typ),
labelled AS (
  SELECT topic, "partition", "offset", "timestamp", "key", "value", v, reason,
    CASE WHEN reason = 'kept' THEN json_extract_string(v, '$.data.deviceId') END AS deviceId,
    CASE WHEN reason = 'kept' THEN CAST(json_extract(v, '$.data.temperature') AS BIGINT) END AS temperature,
    CASE WHEN reason = 'kept' THEN CAST(json_extract(v, '$.data.location.latitude') AS DOUBLE) END AS latitude,
    CASE WHEN reason = 'kept' THEN CAST(json_extract(v, '$.data.location.longitude') AS DOUBLE) END AS longitude,
    CASE WHEN reason = 'kept' THEN CAST(json_extract(v, '$.data.time') AS BIGINT) END AS time_ms
  FROM lab),
kept AS (
  SELECT *, to_timestamp(CAST(trunc(time_ms / 1000.0) AS BIGINT)) AS time,
         epoch_ms("timestamp") - time_ms AS delay_ms
  FROM labelled WHERE reason = 'kept'),
resolved AS (
  SELECT deviceId, CAST(temperature AS INTEGER) AS temperature, latitude, longitude, time FROM kept
  QUALIFY row_number() OVER (PARTITION BY deviceId, time
                             ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1)
"""


def decode_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct record's payload as text, key dropped."""
    return rec.distinct_records(rec.decode_values(_records(spark, base_dir)))


DECODE_VALUES_SQL = LABELLED_RECORDS_SQL + """
SELECT v AS value, topic, "partition", "offset", "timestamp" FROM labelled
"""


def parse_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct record parsed with the fixed envelope schema and labelled."""
    labelled = rec.distinct_records(_labelled(spark, base_dir).drop("timestamp"))
    return labelled.select(
        "topic", "partition", "offset", "deviceId", "temperature", "latitude", "longitude", "time", "reason"
    )


PARSE_ENVELOPES_SQL = LABELLED_RECORDS_SQL + """
SELECT topic, "partition", "offset", deviceId, temperature, latitude, longitude, time_ms AS time, reason
FROM labelled
"""


def flatten_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept messages as flat wire readings with their record identity."""
    return rec.distinct_records(rec.flatten_readings(_labelled(spark, base_dir)))


FLATTEN_READINGS_SQL = LABELLED_RECORDS_SQL + """
SELECT deviceId, latitude, longitude, temperature, time_ms AS time, topic, "partition", "offset" FROM kept
"""


def normalize_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept readings' times cut to whole seconds, as timestamp and zoned text; copies are dropped before these are made."""
    sent = _labelled(spark, base_dir).select("topic", "partition", "offset", "time", "reason")
    return rec.normalize_time(rec.distinct_records(sent.where(F.col("reason") == KEPT)))


NORMALIZE_TIME_SQL = LABELLED_RECORDS_SQL + """
SELECT topic, "partition", "offset", time_ms, time,
       strftime(timezone('UTC', time), '%Y-%m-%d %H:%M:%S') || 'Z' AS time_text
FROM kept
"""


def quarantine_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable messages with payload and reason; copies are dropped after the
    filter, so only the rejected few are shuffled."""
    return rec.distinct_records(rec.rejects(_labelled(spark, base_dir, keep_payload=True)))


QUARANTINE_REJECTS_SQL = LABELLED_RECORDS_SQL + """
SELECT v AS value, reason, topic, "partition", "offset" FROM labelled WHERE reason <> 'kept'
"""


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct unusable records per topic and reason."""
    return audit.reject_summary(_labelled(spark, base_dir))


REJECT_SUMMARY_SQL = LABELLED_RECORDS_SQL + """
SELECT topic, reason, count(*) AS records FROM labelled WHERE reason <> 'kept' GROUP BY 1, 2
"""


def replayed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record identities present more than once in the dump, with copy counts."""
    return audit.replayed_records(_records(spark, base_dir))


REPLAYED_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM sensor_records GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    return offset_gap_runs(_records(spark, base_dir))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM sensor_records),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""


def topic_volume_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and payload bytes per topic and UTC hour of arrival."""
    return audit.topic_volume_by_hour(_records(spark, base_dir))


TOPIC_VOLUME_BY_HOUR_SQL = LABELLED_RECORDS_SQL + """
SELECT topic, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour, count(*) AS records,
       CAST(sum(coalesce(octet_length("value"), 0)) AS BIGINT) AS payload_bytes
FROM rec GROUP BY 1, 2
"""


def partition_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, key spread and payload bytes per topic partition."""
    return audit.partition_load(_records(spark, base_dir))


PARTITION_LOAD_SQL = LABELLED_RECORDS_SQL + """
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE "key" IS NULL) AS null_key_records,
       count(*) FILTER (WHERE octet_length("key") = 0) AS empty_key_records,
       count(DISTINCT "key") FILTER (WHERE octet_length("key") > 0) AS distinct_keys,
       CAST(sum(coalesce(octet_length("value"), 0)) AS BIGINT) AS payload_bytes
FROM rec GROUP BY 1, 2
"""


def ingest_volume_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per topic and arrival day, with per-topic and grand totals."""
    return audit.ingest_volume_rollup(_records(spark, base_dir))


INGEST_VOLUME_ROLLUP_SQL = LABELLED_RECORDS_SQL + """
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS records
FROM rec GROUP BY ROLLUP (topic, CAST(timezone('UTC', "timestamp") AS DATE))
"""


def arrival_delay_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic arrival delays of kept readings: late, early, max and mean."""
    return audit.arrival_delay_stats(_kept(spark, base_dir))


ARRIVAL_DELAY_STATS_SQL = LABELLED_RECORDS_SQL + """
SELECT topic, count(*) AS readings, count(*) FILTER (WHERE delay_ms > 60000) AS late_readings,
       count(*) FILTER (WHERE delay_ms < 0) AS early_readings, max(delay_ms) AS max_delay_ms,
       avg(delay_ms) AS avg_delay_ms
FROM kept GROUP BY topic
"""


def approx_arrival_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and tail arrival delays per topic."""
    return audit.approx_arrival_delay_quantiles(_kept(spark, base_dir))


def late_readings_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices with readings arriving over a minute late, with how late."""
    return audit.late_readings_per_device(_kept(spark, base_dir))


LATE_READINGS_PER_DEVICE_SQL = LABELLED_RECORDS_SQL + """
SELECT deviceId, count(*) AS late_readings, max(delay_ms) AS max_delay_ms
FROM kept WHERE delay_ms > 60000 GROUP BY deviceId
"""


def out_of_order_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings arriving after a newer reading of the same device."""
    return audit.out_of_order(_kept(spark, base_dir))


OUT_OF_ORDER_READINGS_SQL = LABELLED_RECORDS_SQL + """
SELECT topic, "partition", "offset", deviceId, time_ms, prior AS prior_max_time_ms FROM (
  SELECT *, max(time_ms) OVER (PARTITION BY deviceId ORDER BY "timestamp", topic, "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM kept)
WHERE time_ms < prior
"""


def same_second_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device seconds with several messages and the value that survives."""
    return audit.same_second_collisions(_kept(spark, base_dir))


SAME_SECOND_COLLISIONS_SQL = LABELLED_RECORDS_SQL + """
SELECT deviceId, time, count(*) AS messages, count(DISTINCT temperature) AS distinct_temperatures,
       CAST(arg_max_null(temperature, ("timestamp", topic, "partition", "offset")) AS INTEGER) AS survivor_temperature
FROM kept GROUP BY deviceId, time HAVING count(*) >= 2
"""


def readings_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept message ranked within its device second, latest first."""
    return audit.version_history(_kept(spark, base_dir))


READINGS_VERSION_HISTORY_SQL = LABELLED_RECORDS_SQL + """
SELECT topic, "partition", "offset", deviceId, time, CAST(temperature AS INTEGER) AS temperature,
       CAST(row_number() OVER w AS INTEGER) AS version, row_number() OVER w > 1 AS superseded
FROM kept WINDOW w AS (PARTITION BY deviceId, time ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC)
"""


def approx_heavy_hitter_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices sending at least one percent of all kept messages."""
    return audit.heavy_hitters(_kept(spark, base_dir), 0.01)


APPROX_HEAVY_HITTER_DEVICES_SQL = LABELLED_RECORDS_SQL + """
SELECT deviceId, count(*) AS messages FROM kept GROUP BY deviceId
HAVING count(*) >= 0.01 * (SELECT count(*) FROM kept)
"""


def read_topic(spark: SparkSession, base_dir: str, topics=DEFAULT_READ_TOPICS, starting_offsets="earliest") -> DataFrame:
    """Chosen topics as a bounded table from the earliest offset, copies once."""
    return read_topic_records(spark, record_source(base_dir), topics, starting_offsets)


READ_TOPIC_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") "key", "value", topic, "partition", "offset", "timestamp", timestampType
FROM sensor_records WHERE topic IN ('sensor-events', 'sensor-test')
"""


def readings_as_of(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The keyed table as it stood at ``as_of``: only records that had arrived count.

    The arrival filter is a range on the record timestamp and reaches the scan.
    """
    cutoff = instant_literal(parse_instant(as_of))
    arrived = _records(spark, base_dir).where(F.col("timestamp") <= cutoff)
    return resolve_readings(rec.kept_readings(rec.label_records(arrived)))


READINGS_AS_OF_SQL = LABELLED_RECORDS_SQL.replace(
    "FROM sensor_records)", "FROM sensor_records WHERE \"timestamp\" <= TIMESTAMPTZ '2024-03-08 00:00:00+00')"
) + """
SELECT * FROM resolved
"""


def reconcile_store_with_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose stored row is missing from, or disagrees with, the topics.

    The topic side is grouped by (deviceId, time) already, so the full outer
    join reuses that partitioning and shuffles only the store side.
    """
    topic = resolve_readings(rec.kept_readings(_labelled(spark, base_dir)))
    store = load_table(spark, base_dir, "sensor_readings").select(
        "deviceId", "time", "temperature", "latitude", "longitude"
    )
    t = topic.select(
        "deviceId", "time",
        F.col("temperature").alias("t_temp"), F.col("latitude").alias("t_lat"),
        F.col("longitude").alias("t_lon"), F.lit(True).alias("_in_topic"),
    )
    s = store.select(
        "deviceId", "time",
        F.col("temperature").alias("s_temp"), F.col("latitude").alias("s_lat"),
        F.col("longitude").alias("s_lon"), F.lit(True).alias("_in_store"),
    )
    j = s.join(t, ["deviceId", "time"], "full_outer")
    same = (
        F.col("s_temp").eqNullSafe(F.col("t_temp"))
        & F.col("s_lat").eqNullSafe(F.col("t_lat"))
        & F.col("s_lon").eqNullSafe(F.col("t_lon"))
    )
    status = (
        F.when(F.col("_in_store").isNull(), F.lit("topic_only"))
        .when(F.col("_in_topic").isNull(), F.lit("store_only"))
        .when(~same, F.lit("differs"))
    )
    return j.select(
        "deviceId", "time", status.alias("status"),
        F.col("s_temp").alias("store_temperature"), F.col("t_temp").alias("topic_temperature"),
    ).where(F.col("status").isNotNull())


RECONCILE_STORE_WITH_TOPIC_SQL = LABELLED_RECORDS_SQL + """
SELECT coalesce(s.deviceId, r.deviceId) AS deviceId, coalesce(s.time, r.time) AS time,
       CASE WHEN s.deviceId IS NULL THEN 'topic_only' WHEN r.deviceId IS NULL THEN 'store_only' ELSE 'differs' END AS status,
       s.temperature AS store_temperature, r.temperature AS topic_temperature
FROM sensor_readings s FULL OUTER JOIN resolved r ON s.deviceId = r.deviceId AND s.time = r.time
WHERE s.deviceId IS NULL OR r.deviceId IS NULL
   OR s.temperature IS DISTINCT FROM r.temperature OR s.latitude IS DISTINCT FROM r.latitude
   OR s.longitude IS DISTINCT FROM r.longitude
"""


def latest_committed_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each consumer group's saved position per topic partition."""
    return audit.latest_commits(load_table(spark, base_dir, OFFSETS))


LATEST_COMMITTED_OFFSETS_SQL = """
SELECT group_id, topic, "partition", committed_offset, commit_time FROM consumer_offsets
QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_time DESC, committed_offset DESC) = 1
"""


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records each consumer group still has to read per topic partition."""
    return audit.consumer_lag(load_table(spark, base_dir, OFFSETS), _records(spark, base_dir))


CONSUMER_LAG_SQL = """
WITH c AS (""" + LATEST_COMMITTED_OFFSETS_SQL + """),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM sensor_records GROUP BY 1, 2)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, coalesce(e.end_offset, 0) AS end_offset,
       coalesce(e.end_offset, 0) - c.committed_offset AS lag
FROM c LEFT JOIN e ON e.topic = c.topic AND e."partition" = c."partition"
"""


def infer_payloads(spark: SparkSession, base_dir: str, topic: str = "sensor-events") -> DataFrame:
    """Infer one schema from every payload of ``topic`` and list its fields, each with its type and how many payloads have it."""
    return infer_payload_fields(_records(spark, base_dir), topic)


def late_reading_backlog_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading day, readings that reached the topics on a later day."""
    return audit.late_backlog_by_day(_kept(spark, base_dir))


LATE_READING_BACKLOG_BY_DAY_SQL = LABELLED_RECORDS_SQL + """
SELECT CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE CAST(timezone('UTC', "timestamp") AS DATE) > CAST(timezone('UTC', time) AS DATE))
         AS arrived_later,
       CAST(max(CAST(timezone('UTC', "timestamp") AS DATE) - CAST(timezone('UTC', time) AS DATE)) AS INTEGER)
         AS max_days_late
FROM kept GROUP BY 1
"""


def ingest_start_positions(
    spark: SparkSession, base_dir: str, group: str = "sensor-audit", topics=ALL_TOPICS, starting_offset: str = "latest"
) -> DataFrame:
    """A start position for every partition of the topics: the group's saved one, else the end or the beginning."""
    check_start(starting_offset, ("latest", "earliest"))
    place = F.max("offset") + 1 if starting_offset == "latest" else F.min("offset")
    ends = _records(spark, base_dir).groupBy("topic", "partition").agg(place.alias("start_offset"))
    return audit.start_positions(ends, load_table(spark, base_dir, OFFSETS), group, split_topics(topics))


INGEST_START_POSITIONS_SQL = """
WITH saved AS (
  SELECT topic, "partition", committed_offset FROM consumer_offsets WHERE group_id = 'sensor-audit'
  QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY commit_time DESC, committed_offset DESC) = 1),
known AS (SELECT topic, "partition" FROM sensor_records UNION SELECT topic, "partition" FROM consumer_offsets),
ends AS (SELECT topic, "partition", max("offset") + 1 AS next FROM sensor_records GROUP BY 1, 2)
SELECT topic, "partition", coalesce(committed_offset, next, 0) AS start_offset, committed_offset IS NOT NULL AS saved
FROM known LEFT JOIN saved USING (topic, "partition") LEFT JOIN ends USING (topic, "partition")
WHERE topic IN ('sensor-events', 'sensor-test', 'sensor')
"""


def restated_daily_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily device figures that late or corrected readings changed after the day's report was published."""
    return audit.restated_days(rec.kept_readings(_labelled(spark, base_dir)))


RESTATED_DAILY_REPORTS_SQL = LABELLED_RECORDS_SQL + """
, ranked AS (
  SELECT deviceId, time, CAST(timezone('UTC', time) AS DATE) AS day, CAST(temperature AS INTEGER) AS temperature, "timestamp", topic, "partition", "offset"
  FROM kept),
published AS (
  SELECT deviceId, day, max(temperature) AS hi, min(temperature) AS lo, count(temperature) AS n FROM (
    SELECT * FROM ranked WHERE "timestamp" <= timezone('UTC', CAST(day + 1 AS TIMESTAMP))
    QUALIFY row_number() OVER (PARTITION BY deviceId, time ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1)
  GROUP BY 1, 2),
now AS (
  SELECT deviceId, CAST(timezone('UTC', time) AS DATE) AS day, max(temperature) AS hi, min(temperature) AS lo, count(temperature) AS n
  FROM resolved GROUP BY 1, 2)
SELECT now.deviceId, now.day, p.hi AS published_max, p.lo AS published_min, coalesce(p.n, 0) AS published_count,
       now.hi AS current_max, now.lo AS current_min, now.n AS current_count
FROM now LEFT JOIN published p ON p.deviceId = now.deviceId AND p.day = now.day
WHERE p.hi IS DISTINCT FROM now.hi OR p.lo IS DISTINCT FROM now.lo OR coalesce(p.n, 0) <> now.n
"""
