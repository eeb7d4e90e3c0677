"""Jobs that write: conversions of older stores, upserts, merges, compaction,
batch ingest and publishing.

Every job writes under a fresh folder below the session's shared checkpoint
folder (``spark.checkpoint.dir``) and returns what it wrote, read back, so the
result reflects the stored table and not just the plan that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.operators import conform
from thermolog.operators import records as rec
from thermolog.operators.keyed import overlay, resolve_readings
from thermolog.plans.topics import LABELLED_RECORDS_SQL, record_source
from thermolog.schemas import ARRIVAL_ORDER, READING_COLUMNS, READING_KEY, READING_SCHEMA
from thermolog.session import new_work_dir
from thermolog.sinks import keyed_table
from thermolog.sinks.records import append_records, placed_records, time_after, to_records, topic_ends
from thermolog.sinks.records import encode_envelopes as encode_readings
from thermolog.sinks.records import publish_readings as publish
from thermolog.sources.tables import load_table
from thermolog.sources.topics import DEFAULT_TOPICS, TopicSource, read_all_topics, read_topic

STORE = "sensor_readings"
FLOAT_STORE = "readings_float"
LEGACY_STORE = "legacy_readings"


def _read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(READING_SCHEMA).parquet(path).select(*READING_COLUMNS)


def conform_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text-time store as stored readings; unconvertible rows are dropped."""
    return conform.conform_legacy(load_table(spark, base_dir, LEGACY_STORE))


CONFORM_READINGS_SQL = """
SELECT deviceId, CAST(temperature AS INTEGER) AS temperature, latitude, longitude,
       strptime(regexp_replace(time, 'Z$', '+00:00'), '%Y-%m-%d %H:%M:%S%z') AS time
FROM legacy_readings
WHERE regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
  AND try_strptime(regexp_replace(time, 'Z$', '+00:00'), '%Y-%m-%d %H:%M:%S%z') IS NOT NULL
  AND (temperature IS NULL OR temperature BETWEEN -2147483648 AND 2147483647)
"""


def legacy_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the text-time store that cannot be converted, with the reason."""
    return conform.legacy_rejects(load_table(spark, base_dir, LEGACY_STORE))


LEGACY_REJECTS_SQL = """
SELECT deviceId, time, temperature,
       CASE WHEN NOT coalesce(regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})'), false)
                 OR try_strptime(regexp_replace(time, 'Z$', '+00:00'), '%Y-%m-%d %H:%M:%S%z') IS NULL THEN 'corrupt'
            ELSE 'out_of_range' END AS reason
FROM legacy_readings
WHERE NOT coalesce(regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})'), false)
   OR try_strptime(regexp_replace(time, 'Z$', '+00:00'), '%Y-%m-%d %H:%M:%S%z') IS NULL
   OR temperature NOT BETWEEN -2147483648 AND 2147483647
"""


def conform_float_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single-precision store as stored readings, positions widened exactly."""
    return conform.conform_float(load_table(spark, base_dir, FLOAT_STORE))


CONFORM_FLOAT_READINGS_SQL = """
SELECT deviceId, temperature, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, time
FROM readings_float
"""


def upsert_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the store, then the converted float store as a later batch, into a
    keyed table; a batch row replaces the stored row with its key."""
    path = new_work_dir(spark, "upsert")
    store = load_table(spark, base_dir, STORE).select(*READING_COLUMNS)
    batch = conform.conform_float(load_table(spark, base_dir, FLOAT_STORE))
    keyed_table.upsert_readings(store, path, version_time=0, label="store")
    keyed_table.upsert_readings(batch, path, version_time=1, label="batch")
    return keyed_table.read_log(spark, path)


UPSERT_READINGS_SQL = """
SELECT deviceId, temperature, latitude, longitude, time FROM (
  SELECT *, 0 AS layer FROM sensor_readings
  UNION ALL
  SELECT deviceId, temperature, CAST(latitude AS DOUBLE), CAST(longitude AS DOUBLE), time, 1 FROM readings_float)
QUALIFY row_number() OVER (PARTITION BY deviceId, time ORDER BY layer DESC) = 1
"""


def merge_records_into_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert every topic's readings into the store and write the merged table.

    Stored rows and record readings are resolved in one grouped aggregate
    (store first, then arrival order), one shuffle for the whole merge.
    """
    store = load_table(spark, base_dir, STORE).select(*READING_COLUMNS)
    kept = rec.kept_readings(rec.label_records(read_all_topics(spark, record_source(base_dir))))
    merged = overlay([store, kept], extra_order=ARRIVAL_ORDER)
    path = new_work_dir(spark, "merged")
    keyed_table.write_partitioned(merged, path)
    return _read_back(spark, path)


MERGE_RECORDS_INTO_STORE_SQL = LABELLED_RECORDS_SQL + """
SELECT deviceId, temperature, latitude, longitude, time FROM (
  SELECT *, 0 AS layer FROM sensor_readings UNION ALL SELECT *, 1 FROM resolved)
QUALIFY row_number() OVER (PARTITION BY deviceId, time ORDER BY layer DESC) = 1
"""


def backfill_legacy_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold the float and text-time stores into the current store.

    Precedence per key: current store, then float store, then legacy store;
    among legacy rows of one instant the greatest original time text wins.
    Legacy rows that cannot be converted are written to a quarantine folder.
    """
    legacy = load_table(spark, base_dir, LEGACY_STORE)
    out = new_work_dir(spark, "backfill")
    conform.legacy_rejects(legacy).write.mode("overwrite").parquet(f"{out}/rejects")
    layers = [
        conform.conform_legacy(legacy, keep_text=True),
        conform.conform_float(load_table(spark, base_dir, FLOAT_STORE)),
        load_table(spark, base_dir, STORE).select(*READING_COLUMNS),
    ]
    merged = overlay(layers, extra_order=["time_text"])
    keyed_table.write_partitioned(merged, f"{out}/readings")
    return _read_back(spark, f"{out}/readings")


BACKFILL_LEGACY_READINGS_SQL = """
WITH legacy AS (
  SELECT deviceId, CAST(temperature AS INTEGER) AS temperature, latitude, longitude,
         strptime(regexp_replace(time, 'Z$', '+00:00'), '%Y-%m-%d %H:%M:%S%z') AS time, time AS txt
  FROM legacy_readings
  WHERE regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
    AND try_strptime(regexp_replace(time, 'Z$', '+00:00'), '%Y-%m-%d %H:%M:%S%z') IS NOT NULL
    AND (temperature IS NULL OR temperature BETWEEN -2147483648 AND 2147483647)),
layers AS (
  SELECT deviceId, temperature, latitude, longitude, time, 2 AS layer, NULL AS txt FROM sensor_readings
  UNION ALL
  SELECT deviceId, temperature, CAST(latitude AS DOUBLE), CAST(longitude AS DOUBLE), time, 1, NULL FROM readings_float
  UNION ALL
  SELECT deviceId, temperature, latitude, longitude, time, 0, txt FROM legacy)
SELECT deviceId, temperature, latitude, longitude, time FROM layers
QUALIFY row_number() OVER (PARTITION BY deviceId, time ORDER BY layer DESC, CAST(txt AS BLOB) DESC) = 1
"""


def compact_keyed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest every topic into a versioned log, then rewrite the log as a
    compact table partitioned by UTC day holding only surviving rows."""
    out = new_work_dir(spark, "compact")
    kept = rec.kept_readings(rec.label_records(read_all_topics(spark, record_source(base_dir))))
    keyed_table.append_log(keyed_table.versioned_from_records(kept), f"{out}/log")
    table = keyed_table.compact(spark, f"{out}/log", f"{out}/table")
    return table.select(*READING_COLUMNS, "day")


COMPACT_KEYED_TABLE_SQL = LABELLED_RECORDS_SQL + """
SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM resolved
"""


def ingest_topic_batch(
    spark: SparkSession, base_dir: str, topics=DEFAULT_TOPICS, starting_offsets: str = "earliest"
) -> DataFrame:
    """Read the subscribed topics from the earliest offset, quarantine unusable
    messages and write the keyed table in one batch run.

    The read is a pushed-down topic filter. Messages are parsed once and written with
    their labels, without the payloads of usable ones; rejects and readings are both
    taken from that, and keys are resolved with one partial-aggregated shuffle.
    """
    source = record_source(base_dir)
    return ingest_records_batch(spark, source, topics, starting_offsets)


def ingest_records_batch(
    spark: SparkSession, source: TopicSource, topics=DEFAULT_TOPICS, starting_offsets: str = "earliest",
    out: str | None = None,
) -> DataFrame:
    """Batch ingest of ``topics`` from ``source`` into a keyed table at ``out``."""
    records = read_topic(spark, source, topics, starting_offsets, distinct=False)
    out = out or new_work_dir(spark, "ingest-batch")
    rec.label_records(records, keep_payload=True).write.mode("overwrite").parquet(f"{out}/labelled")
    labelled = spark.read.parquet(f"{out}/labelled")
    rec.distinct_records(rec.rejects(labelled)).write.mode("overwrite").parquet(f"{out}/rejects")
    table = resolve_readings(rec.kept_readings(labelled))
    keyed_table.write_partitioned(table, f"{out}/readings")
    return _read_back(spark, f"{out}/readings")


INGEST_TOPIC_BATCH_SQL = LABELLED_RECORDS_SQL.replace(
    "FROM sensor_records)", "FROM sensor_records WHERE topic IN ('sensor-test'))"
) + """
SELECT * FROM resolved
"""


def encode_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored readings as (device id, JSON envelope text)."""
    return encode_readings(load_table(spark, base_dir, STORE).select(*READING_COLUMNS))


def publish_readings(
    spark: SparkSession, base_dir: str, topic: str = DEFAULT_TOPICS, partitions: int = 8
) -> DataFrame:
    """Publish the store to a record folder keyed by device, and read it back."""
    out = new_work_dir(spark, "published")
    store = load_table(spark, base_dir, STORE).select(*READING_COLUMNS)
    publish(store, TopicSource(path=out), topic=topic, partitions=partitions)
    return spark.read.parquet(out).select("key", "value", "topic")


def publish_store_changes(spark: SparkSession, base_dir: str, topic: str = "sensor-events") -> DataFrame:
    """Append to ``topic`` a record for each stored reading that it lacks or holds differently.

    Returns these readings with the place of their records, which lie in a folder of
    their own; the topic's earlier records stay as they are.
    """
    records = read_topic(spark, record_source(base_dir), topic, distinct=False)
    store = load_table(spark, base_dir, STORE)
    placed, ends = changes_for_topic(store, records, topic)
    append_records(to_records(placed, topic, time_after(ends)), TopicSource(path=new_work_dir(spark, "appended")))
    return placed


def changes_for_topic(store: DataFrame, records: DataFrame, topic: str) -> tuple[DataFrame, DataFrame]:
    """Stored readings that bring ``topic`` into line with the store, placed behind its records, and where these end."""
    held = resolve_readings(rec.kept_readings(rec.label_records(records)))
    values = [c for c in READING_COLUMNS if c not in READING_KEY]
    held = held.select(*READING_KEY, F.struct(*values).alias("_held"))
    changed = store.select(*READING_COLUMNS).join(held, READING_KEY, "left").where(~F.struct(*values).eqNullSafe(F.col("_held")))
    ends = topic_ends(records, topic)
    partitions = sorted(r.partition for r in ends.select("partition").collect()) or [0]
    return placed_records(changed, partitions, ends).select(*READING_COLUMNS, "partition", "offset"), ends


PUBLISH_STORE_CHANGES_SQL = LABELLED_RECORDS_SQL.replace(
    "FROM sensor_records)", "FROM sensor_records WHERE topic = 'sensor-events')"
) + """
SELECT s.deviceId, s.temperature, s.latitude, s.longitude, s.time
FROM sensor_readings s LEFT JOIN resolved r ON s.deviceId = r.deviceId AND s.time = r.time
WHERE r.deviceId IS NULL OR s.temperature IS DISTINCT FROM r.temperature
   OR s.latitude IS DISTINCT FROM r.latitude OR s.longitude IS DISTINCT FROM r.longitude
"""
