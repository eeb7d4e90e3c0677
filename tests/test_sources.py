"""Topic sources: topic lists, starting positions, saved positions as Kafka
JSON. Kafka itself is not reachable in the tests; these check what is handed
to it."""

import json

import pytest

from thermolog.sources.topics import TopicSource, read_topic, read_topic_stream, split_topics
from thermolog.streaming.ingest import kafka_starting_offsets


def test_split_topics():
    assert split_topics("sensor-events, sensor-test,,") == ["sensor-events", "sensor-test"]
    assert split_topics(["a", " b "]) == ["a", "b"]
    with pytest.raises(ValueError):
        split_topics(" , ")


def test_bounded_read_refuses_latest(spark, small_dir):
    with pytest.raises(ValueError, match="latest"):
        read_topic(spark, TopicSource(path=f"{small_dir}/sensor_records.parquet"), "sensor-test", "latest")


def test_file_stream_starts_at_earliest_only(spark, small_dir):
    with pytest.raises(ValueError):
        read_topic_stream(spark, TopicSource(path=f"{small_dir}/sensor_records.parquet"), "sensor-test", "latest")
    df = read_topic_stream(spark, TopicSource(path=f"{small_dir}/sensor_records.parquet"), "sensor-test", "earliest")
    assert df.isStreaming


def test_bounded_read_keeps_listed_topics_once(spark, small_dir):
    df = read_topic(spark, TopicSource(path=f"{small_dir}/sensor_records.parquet"), "sensor-test")
    assert {r.topic for r in df.select("topic").distinct().collect()} == {"sensor-test"}
    assert df.count() == df.select("topic", "partition", "offset").distinct().count()


def test_saved_positions_as_kafka_json(spark):
    # Made-up commit log: a rewind, a retry and another group.
    rows = [
        ("sensor-ingest", "sensor-test", 0, 10, "2024-03-01 00:00:00", None),
        ("sensor-ingest", "sensor-test", 0, 4, "2024-03-02 00:00:00", ""),
        ("sensor-ingest", "sensor-test", 0, 4, "2024-03-02 00:00:00", ""),
        ("sensor-ingest", "sensor-test", 1, 7, "2024-03-01 00:00:00", None),
        ("sensor-audit", "sensor-test", 0, 99, "2024-03-03 00:00:00", None),
    ]
    offsets = spark.createDataFrame(rows, "group_id string, topic string, partition int, committed_offset long, "
                                          "commit_time string, metadata string").selectExpr(
        "group_id", "topic", "partition", "committed_offset", "CAST(commit_time AS TIMESTAMP) AS commit_time", "metadata")
    got = kafka_starting_offsets(offsets, "sensor-ingest", {"sensor-test": 3, "sensor": 1})
    assert json.loads(got) == {"sensor-test": {"0": 4, "1": 7, "2": -1}, "sensor": {"0": -1}}
    assert json.loads(kafka_starting_offsets(offsets, "sensor-audit", {"sensor-test": 2}, "earliest")) == {"sensor-test": {"0": 99, "1": -2}}
