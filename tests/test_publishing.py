"""What is published comes back as it was last published, and topics tell what they hold. All rows are made up."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from thermolog.operators.infer import infer_payload_fields
from thermolog.plans import maintenance as m
from thermolog.schemas import READING_COLUMNS, READING_SCHEMA
from thermolog.session import new_work_dir
from thermolog.sinks.records import append_records, publish_readings, time_after, to_records
from thermolog.sources.topics import TopicSource

NOON = datetime(2024, 3, 5, 12, tzinfo=timezone.utc)


def readings(spark, *rows):
    return spark.createDataFrame([(d, t, 1.5, None, NOON) for d, t in rows], READING_SCHEMA)


def test_the_last_publication_wins_whatever_the_partitions(spark):
    sink = TopicSource(path=new_work_dir(spark, "test-publish-twice"))
    publish_readings(readings(spark, ("a", 9), ("b", 5)), sink, "t", partitions=3)
    publish_readings(readings(spark, ("a", 1)), sink, "t", partitions=7)
    publish_readings(readings(spark, ("a", 2)), sink, "other", partitions=3)
    records = spark.read.parquet(sink.path)
    assert records.select("topic", "partition", "offset").distinct().count() == records.count() == 4
    assert {(r.deviceId, r.temperature) for r in m.ingest_records_batch(spark, sink, "t").collect()} == {("a", 1), ("b", 5)}


def test_store_changes(spark, mid_dir, odd_dir):
    for base in (mid_dir, odd_dir):
        got = m.publish_store_changes(spark, base)
        assert_same(rows_of_spark(got.select(*READING_COLUMNS)), rows_of_duck(duck(base), m.PUBLISH_STORE_CHANGES_SQL))
        ends = {r.partition: r.last for r in spark.read.parquet(f"{base}/sensor_records.parquet").where("topic = 'sensor-events'")
                .groupBy("partition").agg(F.max("offset").alias("last")).collect()}
        for r in got.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.countDistinct("offset").alias("n")).collect():
            assert (r.lo, r.hi) == (ends[r.partition] + 1, ends[r.partition] + r.n)
        assert got.groupBy("deviceId").agg(F.countDistinct("partition").alias("n")).where("n > 1").isEmpty()


def test_after_publishing_changes_the_topic_holds_the_store(spark, small_dir):
    folder = TopicSource(path=new_work_dir(spark, "test-changes"))
    store = spark.read.parquet(f"{small_dir}/sensor_readings.parquet")
    append_records(spark.read.parquet(f"{small_dir}/sensor_records.parquet").where("topic = 'sensor-events'"), folder)
    placed, ends = m.changes_for_topic(store, spark.read.parquet(folder.path), "sensor-events")
    append_records(to_records(placed, "sensor-events", time_after(ends)), folder)
    again, _ = m.changes_for_topic(store, spark.read.parquet(folder.path), "sensor-events")
    assert not placed.isEmpty() and again.isEmpty()


def test_a_topic_of_unusable_messages_gives_an_empty_table(spark, small_dir):
    assert m.ingest_topic_batch(spark, small_dir, topics="sensor").count() == 0


def test_inferred_fields(spark):
    payloads = ['{"a": 1,\n "b": {"c.d": 2.5, "e": null}}', '{"a": 3000000000, "A": "x", "b": {"e": [1, 2]}}', '{"a": null, "b": 7}', "no json", "", None]
    records = spark.createDataFrame([(None if p is None else p.encode(), "t") for p in payloads] + [(b'{"z": 1}', "u")], "value binary, topic string")
    got = {r.field: (r.data_type, r.payloads, r.total) for r in infer_payload_fields(records, "t").collect()}
    assert got == {"a": ("BIGINT", 2, 4), "A": ("STRING", 1, 4), "b": ("VARIANT", 3, 4), "b.`c.d`": ("DECIMAL(2,1)", 1, 4),
                   "b.e": ("ARRAY<BIGINT>", 1, 4), "_corrupt_record": ("STRING", 1, 4)}
    assert infer_payload_fields(records, "nothing").count() == 0
