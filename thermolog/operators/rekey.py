"""Moving a topic to one keyed by device, with the positions of its consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolog.operators.series import number_records
from thermolog.operators.topic_audit import latest_commits

#: Where a moved record came from.
ORIGIN = ["old_partition", "old_offset"]


def keyed_by_device(kept: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Records of ``topic`` with their device as key, and the place each came from.

    ``kept`` has deviceId, payload, timestamp, timestampType, partition and offset; copies
    of a record are moved once. All records of a device share one of ``partitions``, in which
    offsets run from 0 by time of the record, then by its old place.
    """
    number = F.pmod(F.xxhash64("deviceId"), F.lit(partitions)).cast("int")
    rows = kept.select(
        F.encode("deviceId", "UTF-8").alias("key"), F.col("payload").alias("value"), F.lit(topic).alias("topic"),
        number.alias("partition"), "timestamp", "timestampType", F.col("partition").alias("old_partition"),
        F.col("offset").alias("old_offset"),
    )
    return number_records(rows, "partition", ["timestamp", *ORIGIN], "offset")


def translated_positions(moved: DataFrame, commits: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Where each consumer group of ``topic`` has to go on in every new partition so that it misses no record.

    That is the first record that the group hasn't read, else the partition's end.
    Old partitions without a commit of the group count as unread. Some records may
    be read again, as their order is a new one.
    """
    saved = latest_commits(commits.where(F.col("topic") == topic)).select(
        "group_id", F.col("partition").alias("old_partition"), "committed_offset")
    # The names of the consumer groups: as many as there are applications, not records.
    groups = [row.group_id for row in saved.select("group_id").distinct().collect()]
    each_group = F.explode(F.array(*[F.lit(g) for g in groups]).cast("array<string>")).alias("group_id")
    read = moved.select("partition", "offset", *ORIGIN, each_group).join(saved, ["group_id", "old_partition"], "left")
    unread = F.col("committed_offset").isNull() | (F.col("old_offset") >= F.col("committed_offset"))
    found = read.groupBy("group_id", "partition").agg(
        F.coalesce(F.min(F.when(unread, F.col("offset"))), F.max("offset") + 1).alias("position"))
    every = moved.sparkSession.range(partitions).select(F.col("id").cast("int").alias("partition"), each_group)
    return every.join(found, ["group_id", "partition"], "left").select(
        "group_id", "partition", F.coalesce("position", F.lit(0)).cast("long").alias("committed_offset"))
