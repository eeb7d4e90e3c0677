"""Streaming jobs: final results against DuckDB, and independence from batch
boundaries, replays and restarts."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from thermolog.operators.records import distinct_records, label_records
from thermolog.plans import maintenance, streams
from thermolog.session import new_work_dir
from thermolog.sinks.keyed_table import read_log, upsert_readings
from thermolog.sources.topics import TopicSource, read_topic_stream
from thermolog.streaming import ingest

CASES = [
    (streams.ingest_stream, streams.INGEST_STREAM_SQL),
    (streams.resume_ingest, streams.RESUME_INGEST_SQL),
    (streams.read_topic_stream, streams.READ_TOPIC_STREAM_SQL),
    (streams.stream_temp_range_per_device, streams.STREAM_TEMP_RANGE_PER_DEVICE_SQL),
    (streams.device_shadow_stream, streams.DEVICE_SHADOW_STREAM_SQL),
    (streams.overheat_alerts, streams.OVERHEAT_ALERTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(rows_of_spark(fn(spark, base)), rows_of_duck(duck(base), sql), fn.__name__)


def _split_dump(spark, base, parts):
    """Copy the record dump into ``parts`` files (plus a replayed copy of the
    first) so a file stream sees several batches."""
    folder = new_work_dir(spark, "test-dump")
    records = spark.read.parquet(os.path.join(base, "sensor_records.parquet"))
    chunks = records.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, chunk in enumerate(chunks + [chunks[0]]):
        p = f"{folder}/part{i}"
        chunk.coalesce(1).write.parquet(p)
        paths.append(p)
    return folder, paths


def test_batches_replays_and_restart_do_not_change_the_table(spark, mid_dir):
    folder, paths = _split_dump(spark, mid_dir, 3)
    out = new_work_dir(spark, "test-restart")
    table, ck, rej = f"{out}/t", f"{out}/ck", f"{out}/rej"
    # Stream the first two parts one file per batch, stop, then add the rest and restart.
    staging = f"{out}/incoming"
    for p in paths[:2]:
        spark.read.parquet(p).write.mode("append").parquet(staging)
    source = TopicSource(path=staging, options={"maxFilesPerTrigger": "1"})
    q = ingest.ingest_stream(read_topic_stream(spark, source, "sensor-events,sensor-test,sensor", "earliest"),
                             table, ck, rej, available_now=True)
    q.awaitTermination()
    for p in paths[2:]:
        spark.read.parquet(p).write.mode("append").parquet(staging)
    q = ingest.ingest_stream(read_topic_stream(spark, source, "sensor-events,sensor-test,sensor", "earliest"),
                             table, ck, rej, available_now=True)
    q.awaitTermination()
    streamed = read_log(spark, table)
    batch = maintenance.ingest_topic_batch(spark, mid_dir, topics="sensor-events,sensor-test,sensor")
    assert rows_of_spark(streamed) == rows_of_spark(batch)
    # Rejects are quarantined with reasons; a replayed reject appears once on read.
    rejects = spark.read.parquet(rej).dropDuplicates(["topic", "partition", "offset"])
    assert rejects.where(F.col("reason").isNull()).count() == 0
    assert rejects.count() == distinct_records(spark.read.parquet(rej).drop("batch")).count()


def _record(offset, second, temperature):
    """A made-up topic record of one device."""
    value = '{"data": {"deviceId": "a", "temperature": %d, "time": %d}}\n' % (temperature, second * 1000)
    arrived = datetime.fromtimestamp(1709600000 + offset, timezone.utc)
    return None, value.encode(), "sensor-events", 0, offset, arrived, 0


@pytest.mark.parametrize("after,reason", [("\n", "kept"), (" \t\r\n", "kept"), ('{"data": {}}', "corrupt"), (',{"a": 1}', "corrupt"), ("x", "corrupt")])
def test_text_after_the_object(spark, after, reason):
    value = '{"data": {"deviceId": "a", "temperature": 1, "time": 1709600000000}}' + after
    row = spark.createDataFrame([(value.encode(), "t", 0, 0, datetime(2024, 3, 5))],
                                "value binary, topic string, partition int, offset long, timestamp timestamp")
    assert label_records(row).first()["reason"] == reason


def test_batch_of_only_rejects_succeeds(spark):
    out = new_work_dir(spark, "test-rejects-only")
    # Made-up records for the test: two payloads that are not JSON.
    rows = [(b"k", b"ping 1", "sensor-test", 0, 0, None, 0), (None, b"{oops", "sensor-test", 0, 1, None, 0)]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    spark.createDataFrame(rows, schema).withColumn("timestamp", F.current_timestamp()).write.parquet(f"{out}/in")
    q = ingest.ingest_stream(read_topic_stream(spark, TopicSource(path=f"{out}/in"), "sensor-test", "earliest"),
                             f"{out}/t", f"{out}/ck", f"{out}/rej", available_now=True)
    q.awaitTermination()
    assert q.exception() is None
    assert spark.read.parquet(f"{out}/rej").count() == 2


def test_window_stats_close_by_watermark(spark, small_dir):
    df = streams.stream_window_stats_watermarked(spark, small_dir)
    assert set(df.columns) >= {"deviceId", "window_start", "window_end", "readings"}
    bad = df.where((F.unix_seconds("window_end") - F.unix_seconds("window_start")) != 300)
    assert bad.count() == 0


def test_window_stats_match_brute_force(spark, mid_dir):
    """One availableNow run: every window ending at or before the watermark
    (latest reading time minus ten minutes) is emitted, with exact figures."""
    got = rows_of_spark(streams.stream_window_stats_watermarked(spark, mid_dir))
    assert_same(got, rows_of_duck(duck(mid_dir), streams.STREAM_WINDOW_STATS_WATERMARKED_SQL))


def test_empty_input_gives_an_empty_table(spark):
    out = new_work_dir(spark, "test-empty")
    spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset bigint, "
                              "timestamp timestamp, timestampType int").write.parquet(f"{out}/in")
    q = ingest.ingest_stream(read_topic_stream(spark, TopicSource(path=f"{out}/in"), "sensor-test", "earliest"),
                             f"{out}/t", f"{out}/ck", f"{out}/rej", available_now=True)
    q.awaitTermination()
    table = read_log(spark, f"{out}/t")
    assert table.count() == 0 and table.columns == ["deviceId", "temperature", "latitude", "longitude", "time"]


def test_native_store_receives_one_row_per_key_per_batch(spark, small_dir):
    """A store that overwrites by key gets each batch reduced to its last
    arrival per key; Parquet stands in for it here."""
    out = new_work_dir(spark, "test-native")
    source = TopicSource(path=f"{small_dir}/sensor_records.parquet")
    q = ingest.ingest_stream(read_topic_stream(spark, source, "sensor-events,sensor-test", "earliest"),
                             f"{out}/unused", f"{out}/ck", f"{out}/rej", available_now=True,
                             native_store={"format": "parquet", "options": {"path": f"{out}/store"}})
    q.awaitTermination()
    written = spark.read.parquet(f"{out}/store")
    batch = maintenance.ingest_topic_batch(spark, small_dir, topics="sensor-events,sensor-test")
    assert rows_of_spark(written) == rows_of_spark(batch)
