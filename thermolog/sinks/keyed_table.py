"""The keyed reading table on plain files: an append-only versioned log.

A store such as Cassandra overwrites a row when a write shares its key. Files
cannot, so writes append each reading with its *version* and reads keep the
greatest version per (deviceId, time):

* rows are partitioned by the UTC ``day`` of ``time``, so a day filter prunes
  whole folders, and ``day`` is a grouping key of the read, so the filter is
  pushed below the resolution to the scan;
* the version of a record-derived reading is its record's (timestamp, topic,
  partition, offset). A replayed or re-executed batch appends rows with the
  same versions and values, which the read collapses, so appends are safe to
  repeat. Batch versions never come from batch ids or wall-clock time, which a
  new checkpoint or a rerun would change;
* every write adds files to the days it touches. ``compact_in_place`` merges them
  and drops superseded rows; survivors keep their versions, so that old messages
  read again still lose against them. ``compact`` writes a plain copy elsewhere.

Any number of jobs may append at the same time. Compacting and replacing a day
rewrite folders, so no other job may write to those days meanwhile.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermolog.functions.timefn import parse_day, parse_instant, utc_day
from thermolog.operators.keyed import READING_VALUES, latest_per_key
from thermolog.schemas import READING_COLUMNS, READING_KEY, READING_SCHEMA
from thermolog.session import ensure_checkpoint_dir

#: Version columns stored with every row of the log, compared in this order.
VERSION_COLUMNS = ["v_time", "v_topic", "v_partition", "v_offset"]
LOG_COLUMNS = READING_COLUMNS + VERSION_COLUMNS + ["day"]
LOG_SCHEMA = T.StructType([
    *READING_SCHEMA.fields,
    T.StructField("v_time", T.TimestampType()), T.StructField("v_topic", T.StringType()),
    T.StructField("v_partition", T.IntegerType()), T.StructField("v_offset", T.LongType()), T.StructField("day", T.DateType()),
])
#: Into so many parts, by device, a day's rows are dealt when they are resolved to be written.
PARTS_OF_DAY = 16
#: Spark names all files of one write after it.
WRITE_OF_FILE = re.compile(r"/day=([^/]+)/part-\d+-([0-9a-f-]{36})")


def versioned_from_records(readings: DataFrame) -> DataFrame:
    """Readings carrying record arrival columns -> log rows."""
    return readings.select(
        *READING_COLUMNS,
        F.col("timestamp").alias("v_time"),
        F.col("topic").alias("v_topic"),
        F.col("partition").alias("v_partition"),
        F.col("offset").alias("v_offset"),
        utc_day("time").alias("day"),
    )


def versioned_batch(readings: DataFrame, version_time, label: str = "batch") -> DataFrame:
    """A batch of stored-type readings stamped with one explicit version.

    ``version_time`` orders this batch against other writes (a later instant
    wins) and must be supplied by the caller, e.g. the batch's extraction time,
    so that writing the same batch again gives the same rows. Among writes of the
    same instant the greater ``label`` wins, records being labelled by their topic.
    None ranks a batch before all other writes.
    """
    seconds = version_time if version_time is None or isinstance(version_time, int) else parse_instant(version_time)
    return readings.select(
        *READING_COLUMNS,
        F.timestamp_seconds(F.lit(seconds).cast("long")).alias("v_time"),
        F.lit(label).alias("v_topic"),
        F.lit(0).alias("v_partition"),
        F.lit(0).cast("long").alias("v_offset"),
        utc_day("time").alias("day"),
    )


def append_log(log_rows: DataFrame, path: str) -> None:
    """Add versioned rows to the table, which is created if there is none yet.

    Rows are clustered by day, so that a task writes to few folders, while adaptive
    execution spreads a large day over several tasks.
    """
    rows = log_rows.select(*LOG_COLUMNS).hint("rebalance", "day")
    rows.write.mode("append").partitionBy("day").parquet(path)


def append_latest(log_rows: DataFrame, path: str) -> None:
    """Add the rows that no other of them replaces, one for each key."""
    survivors(log_rows).write.mode("append").partitionBy("day").parquet(path)


def create_table(spark: SparkSession, path: str) -> None:
    """Make an empty table at ``path``; one that is there stays as it is."""
    append_log(spark.createDataFrame([], LOG_SCHEMA), path)


def upsert_readings(readings: DataFrame, path: str, version_time, label: str = "batch") -> None:
    """Write readings so a later write to the same (deviceId, time) replaces the
    earlier row in full, nulls included. Repeating a write changes nothing."""
    append_log(versioned_batch(readings, version_time, label), path)


def read_log(spark: SparkSession, path: str, day=None) -> DataFrame:
    """The keyed table held by a log: one row per key, greatest version wins.

    A table without rows reads as an empty one; a path without a table is an error.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(path)
    if day is not None:
        log = log.where(F.col("day") == F.lit(parse_day(day)))
    return survivors(log).select(*READING_COLUMNS)


def survivors(log: DataFrame) -> DataFrame:
    """The rows of the log that no later write has replaced, one for each key.

    They come dealt by day and part of its devices. So they can be written by day
    without another shuffle, and a device's rows, which lie together, compress well in this one.
    """
    part = F.pmod(F.xxhash64("deviceId"), F.lit(PARTS_OF_DAY)).alias("_part")
    dealt = log.select(*LOG_COLUMNS, part).repartition("day", "_part")
    return latest_per_key(dealt, ["day", "_part", *READING_KEY], VERSION_COLUMNS, READING_VALUES, with_order=True).select(*LOG_COLUMNS)


def compact_in_place(spark: SparkSession, path: str) -> None:
    """Merge what several writes left in a day, without the rows that later ones replaced.

    Days that one write made are left alone, so repeating this changes nothing. The
    merged rows lie in the shared checkpoint folder before they take a day's place.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(path)
    writes = defaultdict(set)
    for file in log.inputFiles():
        day, write = WRITE_OF_FILE.search(file).groups()
        writes[day].add(write)
    days = [parse_day(day) for day, found in writes.items() if len(found) > 1]
    if not days:
        return
    ensure_checkpoint_dir(spark)
    merged = survivors(log.where(F.col("day").isin(days))).sortWithinPartitions("day", *READING_KEY)
    (merged.checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def replace_day(log_rows: DataFrame, path: str, day) -> None:
    """Put ``log_rows`` of one UTC day in the place of all that the table holds for it; nothing else is written.

    Rows of other days are left out. Without any row the day becomes empty.
    """
    date = parse_day(day)
    ensure_checkpoint_dir(log_rows.sparkSession)
    rows = log_rows.select(*LOG_COLUMNS).where(F.col("day") == F.lit(date)).drop("day").checkpoint()
    rows.write.mode("overwrite").parquet(f"{path}/day={date.isoformat()}")


def compact(spark: SparkSession, log_path: str, out_path: str) -> DataFrame:
    """Rewrite a log into one row per key, partitioned by UTC day.

    The target is replaced, so a rerun gives the same table rather than a
    second copy. Returns the written table read back (with ``day``).
    """
    if out_path.rstrip("/") == log_path.rstrip("/"):
        raise ValueError("compact into a different folder than the log it reads")
    table = read_log(spark, log_path)
    write_partitioned(table, out_path)
    return spark.read.parquet(out_path)


def write_partitioned(readings: DataFrame, out_path: str) -> None:
    """Replace ``out_path`` with readings partitioned by UTC day.

    Rows are clustered by day with a ``rebalance`` hint before the write, so
    each task writes to few day folders, while adaptive execution splits a
    large day over as many tasks as its size needs (a plain repartition by
    day would send a whole day to one task).
    """
    with_day = readings.select(*READING_COLUMNS, utc_day("time").alias("day"))
    clustered = with_day.hint("rebalance", "day").sortWithinPartitions("day", "deviceId", "time")
    clustered.write.mode("overwrite").partitionBy("day").parquet(out_path)


def is_log(df: DataFrame) -> bool:
    return all(c in df.columns for c in VERSION_COLUMNS)


def latest_in_batch(readings: DataFrame) -> DataFrame:
    """One row per (deviceId, time) of a batch of record-derived readings: the
    last to arrive (record timestamp, topic, partition, offset)."""
    from thermolog.operators.keyed import resolve_readings

    return resolve_readings(readings)


def upsert_native(readings: DataFrame, format: str, options: dict) -> None:
    """Append a batch to a store that overwrites rows by key on its own (for
    example ``format="org.apache.spark.sql.cassandra"`` with ``keyspace`` and
    ``table`` options).

    The batch is first reduced to its last arrival per key, so the store's own
    overwrite keeps the right row whatever order the batch's rows are written
    in. Rows from later batches overwrite earlier ones by key, as the store
    does for any write.
    """
    latest_in_batch(readings).write.format(format).options(**options).mode("append").save()
