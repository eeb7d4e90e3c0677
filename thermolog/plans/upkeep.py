"""Upkeep of the keyed table over its life: mixed writes, compaction, repairs and reloads.

Each job works on a table of its own below the session's shared checkpoint folder
and returns what that table holds in the end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.functions.repairs import repair_records
from thermolog.functions.timefn import instant_literal, parse_day, parse_hour, parse_instant, utc_day
from thermolog.operators import erasure, rekey
from thermolog.operators import records as rec
from thermolog.operators.conform import conform_float
from thermolog.operators.keyed import READING_VALUES, latest_per_key
from thermolog.operators.thinning import THINNED_COLUMNS, as_figures, thin
from thermolog.plans.topics import LABELLED_RECORDS_SQL, OFFSETS, RECORDS, record_source
from thermolog.schemas import ARRIVAL_ORDER, KEPT, READING_COLUMNS, READING_KEY
from thermolog.session import new_work_dir
from thermolog.sinks import keyed_table
from thermolog.sources.tables import load_table
from thermolog.sources.topics import read_all_topics, read_topic, read_topic_stream
from thermolog.streaming.ingest import ingest_stream

#: Misspelled field names that devices are known to send, with the right ones.
MISSPELLED = {"temperture": "temperature", "lat": "latitude", "lon": "longitude"}

#: Stores that hold readings by device.
STORES = ["sensor_readings", "legacy_readings", "readings_float"]


def shared_store_lifecycle(spark: SparkSession, base_dir: str, cutover="2024-03-08T00:00:00+00:00") -> DataFrame:
    """One table that takes the store, streamed messages, a batch correction at ``cutover``, a compaction and the rest of the stream.

    The versions of rows decide which one survives, not the order of these steps, so
    any of them may run again, and old messages read again revive nothing.
    """
    out = new_work_dir(spark, "shared-store")
    table = f"{out}/readings"
    at = parse_instant(cutover)
    keyed_table.upsert_readings(load_table(spark, base_dir, "sensor_readings"), table, version_time=None, label="store")

    def stream(name: str, part) -> None:
        messages = read_topic_stream(spark, record_source(base_dir), starting_offsets="earliest", all_topics=True).where(part)
        ingest_stream(messages, table, f"{out}/checkpoint-{name}", f"{out}/rejects", available_now=True).awaitTermination()

    stream("before", F.col("timestamp") < instant_literal(at))
    # The empty label ranks the batch before all messages of that very instant.
    keyed_table.upsert_readings(conform_float(load_table(spark, base_dir, "readings_float")), table, version_time=at, label="")
    keyed_table.compact_in_place(spark, table)
    stream("after", F.col("timestamp") >= instant_literal(at))
    return keyed_table.read_log(spark, table)


SHARED_STORE_LIFECYCLE_SQL = LABELLED_RECORDS_SQL + """
, writes AS (
  SELECT deviceId, temperature, latitude, longitude, time, 0 AS layer, NULL AS "timestamp", NULL AS topic, NULL AS "partition", NULL AS "offset"
  FROM sensor_readings
  UNION ALL
  SELECT deviceId, CAST(temperature AS INTEGER), latitude, longitude, time,
         CASE WHEN "timestamp" < TIMESTAMPTZ '2024-03-08 00:00:00+00' THEN 1 ELSE 3 END, "timestamp", topic, "partition", "offset" FROM kept
  UNION ALL
  SELECT deviceId, temperature, CAST(latitude AS DOUBLE), CAST(longitude AS DOUBLE), time, 2, NULL, NULL, NULL, NULL FROM readings_float)
SELECT deviceId, temperature, latitude, longitude, time FROM writes
QUALIFY row_number() OVER (PARTITION BY deviceId, time
                           ORDER BY layer DESC, "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
"""


def rebuild_store_day(spark: SparkSession, base_dir: str, day="2024-03-05") -> DataFrame:
    """Reload one UTC day of the store from the topics; other days keep their files."""
    date = parse_day(day)
    table = f"{new_work_dir(spark, 'rebuilt-day')}/readings"
    keyed_table.upsert_readings(load_table(spark, base_dir, "sensor_readings"), table, version_time=None, label="store")
    reload_day(read_all_topics(spark, record_source(base_dir)), table, date)
    return keyed_table.read_log(spark, table)


def reload_day(records: DataFrame, table: str, day) -> None:
    """Replace what ``table`` holds for one UTC day by the readings of that day in ``records``, whenever they arrived."""
    date = parse_day(day)
    rows = keyed_table.versioned_from_records(rec.kept_readings(rec.label_records(records))).where(F.col("day") == F.lit(date))
    keyed_table.replace_day(keyed_table.survivors(rows), table, date)


REBUILD_STORE_DAY_SQL = LABELLED_RECORDS_SQL + """
SELECT * FROM sensor_readings WHERE CAST(timezone('UTC', time) AS DATE) <> DATE '2024-03-05'
UNION ALL
SELECT * FROM resolved WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2024-03-05'
"""


def reprocess_with_repairs(spark: SparkSession, base_dir: str, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Build the keyed table anew from all topics after repairing what devices misnamed, quoted or misscaled.

    ``repaired`` marks readings whose surviving message needed it. What stays
    unusable goes to a quarantine folder, as it reads after the repairs.
    """
    out = new_work_dir(spark, "repaired")
    records = repair_records(read_all_topics(spark, record_source(base_dir)), MISSPELLED if renames is None else renames)
    rec.label_records(records, keep_payload=True, extra=["repaired"]).write.parquet(f"{out}/labelled")
    labelled = spark.read.parquet(f"{out}/labelled")
    rec.distinct_records(rec.rejects(labelled)).write.parquet(f"{out}/rejects")
    kept = rec.kept_readings(labelled, extra=["repaired"])
    latest_per_key(kept, READING_KEY, ARRIVAL_ORDER, [*READING_VALUES, "repaired"]).write.parquet(f"{out}/readings")
    return spark.read.parquet(f"{out}/readings").select(*READING_COLUMNS, "repaired")


def thin_old_readings(spark: SparkSession, base_dir: str, cutoff="2024-03-08T00:00:00+00:00") -> DataFrame:
    """Replace readings before ``cutoff``, a full UTC hour, by hourly figures that answer temperature reports alike.

    The thinned table is laid out by UTC day, as the store is.
    """
    parse_hour(cutoff)
    table = f"{new_work_dir(spark, 'thinned')}/readings"
    rows = thin(as_figures(load_table(spark, base_dir, "sensor_readings")), cutoff)
    rows.withColumn("day", utc_day("start")).hint("rebalance", "day").write.partitionBy("day").parquet(table)
    return spark.read.parquet(table).select(*THINNED_COLUMNS)


THIN_OLD_READINGS_SQL = """
WITH rows AS (
  SELECT *, time < TIMESTAMPTZ '2024-03-08 00:00:00+00' AS old, to_timestamp(floor(epoch(time) / 3600) * 3600) AS hour FROM sensor_readings)
SELECT deviceId, hour AS start, 3600 AS seconds, count(*) AS readings, count(temperature) AS temperatures,
       max(temperature) AS maxTemperature, min(temperature) AS minTemperature, CAST(sum(temperature) AS BIGINT) AS sumTemperature,
       arg_max(latitude, time) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS latitude,
       arg_max(longitude, time) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS longitude
FROM rows WHERE old GROUP BY deviceId, hour
UNION ALL
SELECT deviceId, time, 1, 1, CASE WHEN temperature IS NULL THEN 0 ELSE 1 END, temperature, temperature, temperature, latitude, longitude
FROM rows WHERE NOT old
"""


def gateways(spark: SparkSession, base_dir: str) -> list[str]:
    """Ids of the devices in the store that are gateways."""
    ids = load_table(spark, base_dir, "sensor_readings").where(F.col("deviceId").startswith("gw-")).select("deviceId").distinct()
    return [row.deviceId for row in ids.limit(erasure.MOST_DEVICES + 1).collect()]


def erase_devices(spark: SparkSession, base_dir: str, devices: Sequence[str] | None = None) -> DataFrame:
    """Write all stores and the topics without ``devices`` (all gateways, unless given) and return what that removed.

    The ids are kept in a table of their own, written first: ``erased_devices`` gives
    them to later ingests, which leave out old messages with ``erasure.records_without``.
    """
    ids = erasure.listed(gateways(spark, base_dir) if devices is None else devices)
    out = new_work_dir(spark, "erased")
    stores = {name: load_table(spark, base_dir, name) for name in STORES}
    records = read_all_topics(spark, record_source(base_dir))
    spark.createDataFrame([(i,) for i in ids], "deviceId string").write.parquet(f"{out}/erased")
    for name, rows in stores.items():
        erasure.rows_without(rows, ids).write.parquet(f"{out}/{name}.parquet")
    erasure.records_without(records, ids).write.parquet(f"{out}/{RECORDS}.parquet")
    return erasure.receipt(stores, {RECORDS: records}, ids)


def erased_devices(spark: SparkSession, path: str) -> list[str]:
    """The ids that an erasure kept at ``path``."""
    return [row.deviceId for row in spark.read.schema("deviceId string").parquet(path).collect()]


ERASE_DEVICES_SQL = """
WITH ids AS (SELECT DISTINCT deviceId FROM sensor_readings WHERE deviceId LIKE 'gw-%'),
removed AS (
  SELECT deviceId, 'sensor_readings' AS source FROM sensor_readings
  UNION ALL SELECT deviceId, 'legacy_readings' FROM legacy_readings
  UNION ALL SELECT deviceId, 'readings_float' FROM readings_float
  UNION ALL SELECT deviceId, 'sensor_records' FROM ids JOIN sensor_records
    ON "key" = encode(deviceId) OR contains(decode("value"), '"' || deviceId || '"'))
SELECT deviceId, source, count(removed.deviceId) AS removed
FROM (SELECT deviceId, unnest(['sensor_readings', 'legacy_readings', 'readings_float', 'sensor_records']) AS source FROM ids)
LEFT JOIN removed USING (deviceId, source) GROUP BY ALL
"""


def rekey_topic(spark: SparkSession, base_dir: str, topic: str = "sensor-events", partitions: int = 8) -> DataFrame:
    """Copy a topic to a new one keyed by device, and translate its consumers' positions.

    Writes the new records, with the place each came from, a position for every group
    and new partition, and the unusable messages with their reason. Returns where each record went.
    """
    if partitions < 1:
        raise ValueError("a topic needs a partition")
    out = new_work_dir(spark, "rekeyed")
    records = read_topic(spark, record_source(base_dir), topic, distinct=False).withColumn("payload", F.col("value"))
    moving = ["deviceId", "payload", "timestampType", *ARRIVAL_ORDER]
    labelled = rec.label_records(records, keep_payload=True, extra=["payload", "timestampType"])
    labelled.select(*moving, "reason", "value").write.parquet(f"{out}/labelled")
    labelled = spark.read.parquet(f"{out}/labelled")
    rec.distinct_records(rec.rejects(labelled)).write.parquet(f"{out}/rejects")
    kept = labelled.where(F.col("reason") == KEPT).select(*moving)
    rekey.keyed_by_device(kept, f"{topic}-by-device", partitions).write.parquet(f"{out}/records")
    moved = spark.read.parquet(f"{out}/records")
    positions = rekey.translated_positions(moved, load_table(spark, base_dir, OFFSETS), topic, partitions)
    positions.write.parquet(f"{out}/positions")
    return moved.select(*rekey.ORIGIN, F.col("key").cast("string").alias("deviceId"), "partition", "offset")
