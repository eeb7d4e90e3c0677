"""Continuous ingest of device messages into the keyed reading table.

Each micro-batch is labelled with the fixed envelope schema; unusable
messages go to a quarantine table with payload and reason, kept readings are
appended to the versioned keyed log (``sinks.keyed_table``). Reads resolve
the log to one row per (deviceId, time), last arrival winning, so the table
does not depend on batch boundaries, replays or restarts:

* progress is saved in the checkpoint after the batch's writes succeed; a
  restart re-runs the unfinished batch with the same id and the same records;
* versions come from the records (timestamp, topic, partition, offset), never
  from batch ids or clocks, so readings that a re-run adds again are the same
  versions of the same rows;
* rejects and saved positions go to a folder for each batch, which a re-run
  replaces (dynamic partition overwrite on ``batch``).

Every batch adds files to the days it touches. ``compact_every`` merges them now
and then, between two batches, when nothing else writes to the table.

Failures are not caught: a failing batch stops the query and the next start
resumes from the last committed batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermolog.operators import records as rec
from thermolog.operators.topic_audit import latest_commits, start_positions
from thermolog.sinks.keyed_table import (
    append_latest, compact_in_place, create_table, upsert_native, versioned_from_records,
)
from thermolog.sinks.preview import preview
from thermolog.schemas import READING_COLUMNS
from thermolog.sources.topics import DEFAULT_TOPICS, TopicSource, read_topic_stream, split_topics


def write_batch_output(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch=<query>-<id>``, replacing a
    previous attempt of the same batch and nothing else.

    Batch ids start at 0 with every new checkpoint. The query's own id belongs
    to its checkpoint, so a restart keeps it and a new checkpoint gets another.
    """
    query = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    out = df.withColumn("batch", F.lit(f"{query}-{batch_id}"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    table: str,
    rejects: str,
    preview_rows: int = 0,
    after_write: Callable[[DataFrame, int], None] | None = None,
    native_store: dict | None = None,
    compact_every: int | None = None,
) -> None:
    """Process one micro-batch of records (see module doc).

    With ``native_store`` (``{"format": ..., "options": {...}}``) readings go
    to a store that overwrites by key itself, one row per key per batch,
    instead of the versioned log at ``table``.
    """
    if batch.isEmpty():
        return
    labelled = rec.label_records(batch, keep_payload=True).persist()
    try:
        write_batch_output(rec.distinct_records(rec.rejects(labelled)), rejects, batch_id)
        readings = rec.kept_readings(labelled)
        if preview_rows:
            preview(readings.select(*READING_COLUMNS), preview_rows)
        if native_store is not None:
            upsert_native(readings, native_store["format"], native_store.get("options", {}))
        else:
            # One row per key and batch keeps the log small.
            append_latest(versioned_from_records(readings), table)
            if compact_every and (batch_id + 1) % compact_every == 0:
                compact_in_place(batch.sparkSession, table)
        if after_write is not None:
            after_write(labelled, batch_id)
    finally:
        labelled.unpersist()


def ingest_stream(
    records: DataFrame,
    table: str,
    checkpoint: str,
    rejects: str,
    trigger: str = "5 seconds",
    available_now: bool = False,
    preview_rows: int = 0,
    after_write: Callable[[DataFrame, int], None] | None = None,
    query_name: str | None = None,
    native_store: dict | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start ingesting a stream of records (``sources.topics.read_topic_stream``).

    ``available_now`` processes what is there and stops (tests, backfills);
    otherwise a processing-time trigger fires every ``trigger``. See
    ``ingest_batch`` for ``native_store``. With ``compact_every`` the table is
    compacted after so many batches, again and again.
    """
    if native_store is None:
        create_table(records.sparkSession, table)
    writer = records.writeStream.foreachBatch(
        lambda df, bid: ingest_batch(df, bid, table, rejects, preview_rows, after_write, native_store, compact_every)
    ).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def saved_positions(offsets: DataFrame, group: str, topics: list[str]) -> DataFrame:
    """The group's latest commit per topic partition (rewinds honoured)."""
    mine = offsets.where((F.col("group_id") == group) & F.col("topic").isin(topics))
    return latest_commits(mine).select("topic", "partition", "committed_offset")


def from_saved_positions(spark: SparkSession, records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's saved position.

    Partitions without a saved position start at the latest offset, i.e.
    contribute nothing to a dump replay.
    """
    joined = records.join(positions, ["topic", "partition"], "inner")
    return joined.where(F.col("offset") >= F.col("committed_offset")).drop("committed_offset")


#: What Kafka takes for the end and the beginning of a partition.
KAFKA_PLACES = {"latest": -1, "earliest": -2}


def kafka_starting_offsets(
    offsets: DataFrame, group: str, partitions: Mapping[str, int], starting_offset: str = "latest"
) -> str:
    """Kafka ``startingOffsets`` JSON: the group's saved position of each partition, else ``starting_offset``.

    Kafka wants every partition named, so ``partitions`` gives their number for each topic.
    """
    place = KAFKA_PLACES[starting_offset]
    rows = [(topic, number, place) for topic, count in partitions.items() for number in range(count)]
    ends = offsets.sparkSession.createDataFrame(rows, "topic string, partition int, start_offset long")
    spec: dict = {}
    for r in start_positions(ends, offsets, group, list(partitions)).collect():
        spec.setdefault(r["topic"], {})[str(r["partition"])] = r["start_offset"]
    return json.dumps(spec)


def resume_ingest(
    spark: SparkSession,
    source: TopicSource,
    offsets: DataFrame,
    table: str,
    checkpoint: str,
    rejects: str,
    commits: str,
    group: str = "sensor-ingest",
    topics=DEFAULT_TOPICS,
    available_now: bool = False,
    trigger: str = "5 seconds",
    partitions: Mapping[str, int] | None = None,
) -> StreamingQuery:
    """Restart the ingest from ``group``'s saved positions; partitions without one start at their end.

    For Kafka, ``partitions`` gives the number of partitions of each topic.
    Positions are loaded before reading. After each batch's writes succeed
    the next position of every partition it read is appended to ``commits``
    (group, topic, partition, committed_offset, commit_time), so positions
    only advance past records that are stored.
    """
    names = split_topics(topics)
    if source.is_kafka:
        if set(names) != set(partitions or {}):
            raise ValueError("for Kafka, give the number of partitions of every topic")
        stream = read_topic_stream(spark, source, names, starting_offsets=kafka_starting_offsets(offsets, group, partitions))
    else:
        positions = saved_positions(offsets, group, names)
        stream = from_saved_positions(spark, read_topic_stream(spark, source, names, "earliest"), positions)

    def commit(labelled: DataFrame, batch_id: int) -> None:
        nxt = labelled.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
        nxt = nxt.select(F.lit(group).alias("group_id"), "topic", "partition", "committed_offset",
                         F.current_timestamp().alias("commit_time"))
        write_batch_output(nxt, commits, batch_id)

    return ingest_stream(stream, table, checkpoint, rejects, trigger, available_now, after_write=commit)
