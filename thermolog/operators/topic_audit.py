"""Questions about the feed itself: replays, load, volume, delays, collisions.

Inputs are topic records (raw, copies included) or labelled records from
``records.label_records``. Where a replayed copy must count once, rows are
narrowed first and copies dropped on the record identity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolog.operators.records import distinct_records
from thermolog.operators.series import rank_within_groups, with_running_max
from thermolog.functions.timefn import SECONDS_PER_DAY, ms_to_second, truncate_to, utc_day
from thermolog.schemas import ARRIVAL_ORDER, KEPT, RECORD_ID


def replayed_records(records: DataFrame) -> DataFrame:
    """Record identities that occur in two or more rows, with their copy count."""
    counts = records.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


def _narrow_distinct(records: DataFrame, *extra) -> DataFrame:
    return distinct_records(records.select(*RECORD_ID, *extra))


def partition_load(records: DataFrame) -> DataFrame:
    """Per topic partition: records, null and empty keys, distinct keys, payload bytes."""
    rows = _narrow_distinct(
        records, "key", F.coalesce(F.length("value"), F.lit(0)).cast("long").alias("_bytes")
    )
    return rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_key_records"),
        F.count(F.when(F.length("key") == 0, 1)).alias("empty_key_records"),
        F.countDistinct(F.when(F.length("key") > 0, F.col("key"))).alias("distinct_keys"),
        F.sum("_bytes").alias("payload_bytes"),
    )


def topic_volume_by_hour(records: DataFrame) -> DataFrame:
    """Records and payload bytes per topic and UTC hour of arrival."""
    rows = _narrow_distinct(
        records,
        truncate_to("timestamp", 3600).alias("hour"),
        F.coalesce(F.length("value"), F.lit(0)).cast("long").alias("_bytes"),
    )
    return rows.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_bytes").alias("payload_bytes")
    )


def ingest_volume_rollup(records: DataFrame) -> DataFrame:
    """Records per (topic, arrival day), per topic (day null) and in total."""
    rows = _narrow_distinct(records, utc_day("timestamp").alias("day"))
    return rows.rollup("topic", "day").agg(F.count(F.lit(1)).alias("records"))


def with_delay(kept: DataFrame) -> DataFrame:
    """Kept readings plus ``delay_ms``: record time minus payload time."""
    return kept.withColumn("delay_ms", F.unix_millis("timestamp") - F.col("time_ms"))


def arrival_delay_stats(kept: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per topic: readings, late (> ``late_ms``) and early (< 0) ones, max and mean delay."""
    d = with_delay(kept)
    return d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("delay_ms") > late_ms, 1)).alias("late_readings"),
        F.count(F.when(F.col("delay_ms") < 0, 1)).alias("early_readings"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.avg("delay_ms").alias("avg_delay_ms"),
    )


def approx_arrival_delay_quantiles(kept: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic approximate p50, p95 and p99 arrival delay (mergeable sketch)."""
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    agg = with_delay(kept).groupBy("topic").agg(q.alias("_q"))
    return agg.select(
        "topic",
        F.col("_q")[0].alias("p50_delay_ms"),
        F.col("_q")[1].alias("p95_delay_ms"),
        F.col("_q")[2].alias("p99_delay_ms"),
    )


def late_readings_per_device(kept: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Devices with readings arriving more than ``late_ms`` after being taken."""
    late = with_delay(kept).where(F.col("delay_ms") > late_ms)
    return late.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("late_readings"), F.max("delay_ms").alias("max_delay_ms")
    )


def _arrival_struct(*values) -> F.Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER], *values)


def same_second_collisions(kept: DataFrame) -> DataFrame:
    """Device seconds that received two or more records, with the survivor's value."""
    return (
        kept.groupBy("deviceId", "time")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.countDistinct("temperature").alias("distinct_temperatures"),
            F.max(_arrival_struct(F.col("temperature"))).alias("_w"),
        )
        .where(F.col("messages") >= 2)
        .select("deviceId", "time", "messages", "distinct_temperatures", F.col("_w.temperature").alias("survivor_temperature"))
    )


def version_history(kept: DataFrame) -> DataFrame:
    """Every kept record ranked within its (deviceId, second), latest arrival first.

    A busy device can send a flood of messages within one second, so the rank
    is computed with ``rank_within_groups``, which splits a large device
    second over several tasks instead of ranking it in one window partition.
    """
    base = kept.select("topic", "partition", "offset", "deviceId", "time", "temperature", "timestamp")
    order = [F.col(c).desc() for c in ARRIVAL_ORDER]
    ranked = rank_within_groups(base, ["deviceId", "time"], order, "version")
    return ranked.select("topic", "partition", "offset", "deviceId", "time", "temperature", F.col("version").cast("int").alias("version"),
                         (F.col("version") > 1).alias("superseded"))


def heavy_hitters(kept: DataFrame, share: float = 0.01) -> DataFrame:
    """Devices sending at least ``share`` of all kept messages, with exact counts.

    Counting is a hash aggregate with map-side partials (bounded memory, spills
    if needed). The total is a scalar subquery summing the per-device counts,
    so it reuses their exchange rather than reading the messages again, and no
    join is involved.
    """
    counts = kept.groupBy("deviceId").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.select(F.sum("messages")).scalar()
    return counts.where(F.col("messages") >= F.lit(share) * total)


def out_of_order(kept: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Readings whose payload time is older than a reading of the same device
    that arrived before them, with that earlier maximum.

    Arrival order is (timestamp, topic, partition, offset); the running maximum
    is computed per (device, arrival minute) and carried across minutes, so a
    window holds what one device sends in ``bucket_ms``, however busy it is.
    """
    base = kept.select("topic", "partition", "offset", "timestamp", "deviceId", "time_ms")
    bucket = F.floor(F.unix_millis("timestamp") / F.lit(bucket_ms))
    prior = with_running_max(
        base, ["deviceId"], bucket, ARRIVAL_ORDER, F.col("time_ms"), "prior_max_time_ms", include_current=False
    )
    return prior.where(F.col("time_ms") < F.col("prior_max_time_ms")).select(
        "topic", "partition", "offset", "deviceId", "time_ms", "prior_max_time_ms"
    )


def reject_summary(labelled: DataFrame) -> DataFrame:
    """Distinct unusable records per topic and reason."""
    rejected = distinct_records(labelled.where(F.col("reason") != KEPT).select(*RECORD_ID, "reason"))
    return rejected.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Each group's saved position per topic partition: the commit with the
    greatest commit_time, then the greatest offset. A rewind is honoured."""
    newest = F.max(F.struct("commit_time", "committed_offset")).alias("_w")
    return offsets.groupBy("group_id", "topic", "partition").agg(newest).select(
        "group_id", "topic", "partition",
        F.col("_w.committed_offset").alias("committed_offset"),
        F.col("_w.commit_time").alias("commit_time"),
    )


def end_offsets(records: DataFrame) -> DataFrame:
    """One past the largest offset seen in each topic partition."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Records each group still has to read per committed topic partition."""
    saved = latest_commits(offsets)
    ends = end_offsets(records)
    joined = saved.join(ends, ["topic", "partition"], "left")
    end = F.coalesce(F.col("end_offset"), F.lit(0).cast("long"))
    return joined.select(
        "group_id", "topic", "partition", "committed_offset",
        end.alias("end_offset"), (end - F.col("committed_offset")).alias("lag"),
    )


def late_backlog_by_day(kept: DataFrame) -> DataFrame:
    """Per UTC reading day: readings, those that arrived on a later UTC day,
    and the largest number of days between reading and arrival. Sizes the
    reprocessing needed when a day is closed before its stragglers arrive."""
    reading_day = utc_day(F.timestamp_seconds(ms_to_second("time_ms")))
    arrival_day = utc_day("timestamp")
    lag_days = F.datediff(arrival_day, reading_day)
    rows = kept.select(reading_day.alias("day"), lag_days.alias("_lag"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("_lag") > 0, 1)).alias("arrived_later"),
        F.max("_lag").alias("max_days_late"),
    )


def start_positions(ends: DataFrame, offsets: DataFrame, group: str, topics: Sequence[str]) -> DataFrame:
    """Where ``group`` starts to read each partition of ``topics``: none is left out.

    ``ends`` gives a fallback ``start_offset`` for every known (topic, partition);
    partitions that only the commit log knows fall back to 0. ``saved`` tells
    whether the group has a position of its own, which then is the start.
    """
    wanted = F.col("topic").isin(list(topics))
    committed = latest_commits(offsets.where(wanted))
    known = ends.where(wanted).select("topic", "partition", "start_offset")
    of_group = F.max(F.when(F.col("group_id") == group, F.col("committed_offset"))).alias("committed")
    positions = committed.groupBy("topic", "partition").agg(of_group)
    return known.join(positions, ["topic", "partition"], "full_outer").select(
        "topic", "partition", F.coalesce("committed", "start_offset", F.lit(0)).cast("long").alias("start_offset"),
        F.col("committed").isNotNull().alias("saved"),
    )


def restated_days(kept: DataFrame) -> DataFrame:
    """Devices and days whose temperature figures have changed since the day closed.

    Both states of the keyed table come from one pass: of each reading, the version
    that arrived last, and the one that had arrived last by the midnight that ends
    the reading's day.
    """
    day = utc_day("time")
    closed = F.timestamp_seconds((F.unix_date(day).cast("long") + 1) * SECONDS_PER_DAY)
    version = _arrival_struct(F.col("temperature"))
    states = kept.groupBy("deviceId", "time").agg(
        F.max(F.when(F.col("timestamp") <= closed, version))["temperature"].alias("published"), F.max(version)["temperature"].alias("current"))
    figures = [f(state).alias(f"{state}_{name}") for state in ("published", "current")
               for name, f in (("max", F.max), ("min", F.min), ("count", F.count))]
    reports = states.groupBy("deviceId", day.alias("day")).agg(*figures)
    same = [F.col(f"published_{n}").eqNullSafe(F.col(f"current_{n}")) for n in ("max", "min", "count")]
    return reports.where(~(same[0] & same[1] & same[2]))
