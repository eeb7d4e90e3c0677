"""Write jobs: results against DuckDB, plus idempotence and round trips."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck, plan_text, rows_of_duck, rows_of_spark
from thermolog.operators import conform, records as rec
from thermolog.operators.keyed import overlay
from thermolog.plans import maintenance as m
from thermolog.schemas import READING_COLUMNS
from thermolog.session import new_work_dir
from thermolog.sinks import keyed_table
from thermolog.sources.tables import load_table
from thermolog.sources.topics import TopicSource

CASES = [
    (m.conform_readings, m.CONFORM_READINGS_SQL),
    (m.legacy_rejects, m.LEGACY_REJECTS_SQL),
    (m.conform_float_readings, m.CONFORM_FLOAT_READINGS_SQL),
    (m.upsert_readings, m.UPSERT_READINGS_SQL),
    (m.merge_records_into_store, m.MERGE_RECORDS_INTO_STORE_SQL),
    (m.backfill_legacy_readings, m.BACKFILL_LEGACY_READINGS_SQL),
    (m.compact_keyed_table, m.COMPACT_KEYED_TABLE_SQL),
    (m.ingest_topic_batch, m.INGEST_TOPIC_BATCH_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(rows_of_spark(fn(spark, base)), rows_of_duck(duck(base), sql), fn.__name__)


def test_float_widening_is_exact(spark):
    df = spark.createDataFrame([("a", 27.616677, 85.25, 1, None)],
                               "deviceId string, latitude float, longitude float, temperature int, time timestamp")
    row = conform.conform_float(df).first()
    assert row.latitude == 27.616676330566406


def test_conform_fails_on_missing_column(spark):
    df = spark.createDataFrame([("a", 1)], "deviceId string, temperature int")
    with pytest.raises(ValueError, match="missing required column"):
        conform.conform_readings(df)


def test_repeated_upsert_changes_nothing(spark, small_dir):
    path = new_work_dir(spark, "test-upsert")
    store = load_table(spark, small_dir, "sensor_readings").select(*READING_COLUMNS)
    batch = conform.conform_float(load_table(spark, small_dir, "readings_float"))
    keyed_table.upsert_readings(store, path, 0, "store")
    keyed_table.upsert_readings(batch, path, 1, "batch")
    once = rows_of_spark(keyed_table.read_log(spark, path))
    keyed_table.upsert_readings(batch, path, 1, "batch")
    assert rows_of_spark(keyed_table.read_log(spark, path)) == once


def test_merge_twice_gives_same_table(spark, small_dir):
    merged = m.merge_records_into_store(spark, small_dir)
    kept = rec.kept_readings(rec.label_records(spark.read.parquet(f"{small_dir}/sensor_records.parquet")))
    again = overlay([merged, kept], extra_order=["timestamp", "topic", "partition", "offset"])
    assert rows_of_spark(again) == rows_of_spark(merged)


def test_compact_day_filter_prunes(spark, small_dir):
    table = m.compact_keyed_table(spark, small_dir)
    files = table.inputFiles()
    path = files[0].split("/day=")[0]
    one_day = spark.read.parquet(path).where(F.col("day") == "2024-03-05")
    plan = plan_text(one_day)
    assert "PartitionFilters: [isnotnull(day" in plan and "(day#" in plan and "= 2024-03-05)]" in plan
    assert one_day.count() == table.where(F.col("day") == "2024-03-05").count()


def test_latest_is_refused_for_batch(spark, small_dir):
    with pytest.raises(ValueError, match="latest"):
        m.ingest_topic_batch(spark, small_dir, starting_offsets="latest")


def test_publish_round_trip(spark, small_dir):
    out = new_work_dir(spark, "test-publish")
    store = load_table(spark, small_dir, "sensor_readings").select(*READING_COLUMNS)
    from thermolog.sinks.records import publish_readings

    publish_readings(store, TopicSource(path=out), topic="sensor-test", partitions=4)
    records = spark.read.parquet(out)
    # offsets are dense per partition and a device stays in one partition
    per_part = records.groupBy("partition").agg(F.count("*").alias("n"), F.min("offset").alias("lo"),
                                                F.max("offset").alias("hi"), F.countDistinct("offset").alias("d"))
    for r in per_part.collect():
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n
    assert records.groupBy("key").agg(F.countDistinct("partition").alias("p")).where("p > 1").count() == 0
    back = m.ingest_records_batch(spark, TopicSource(path=out), "sensor-test")
    assert rows_of_spark(back) == rows_of_spark(store)


def test_encode_then_parse_is_identity(spark, odd_dir):
    store = load_table(spark, odd_dir, "sensor_readings").select(*READING_COLUMNS)
    enc = m.encode_envelopes(spark, odd_dir)
    records = enc.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                         F.monotonically_increasing_id().alias("offset"),
                         F.current_timestamp().alias("timestamp"), F.encode("value", "UTF-8").alias("value"))
    back = rec.kept_readings(rec.label_records(records)).select(*READING_COLUMNS)
    assert rec.label_records(records).where("reason <> 'kept'").count() == 0
    assert rows_of_spark(back) == rows_of_spark(store)


def test_publish_stream_round_trip(spark, small_dir):
    from thermolog.sinks.records import publish_stream
    from thermolog.schemas import READING_SCHEMA

    out = new_work_dir(spark, "test-publish-stream")
    store = load_table(spark, small_dir, "sensor_readings").select(*READING_COLUMNS)
    store.repartition(3).write.parquet(f"{out}/in")
    stream = spark.readStream.schema(READING_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{out}/in")
    publish_stream(stream, TopicSource(path=f"{out}/records"), f"{out}/ck", available_now=True).awaitTermination()
    records = spark.read.parquet(f"{out}/records")
    assert records.select("partition", "offset").distinct().count() == records.count()
    back = m.ingest_records_batch(spark, TopicSource(path=f"{out}/records"), "sensor-test")
    assert rows_of_spark(back) == rows_of_spark(store)


def test_read_readings_same_on_every_layout(spark, small_dir):
    from thermolog.sources.store import read_readings

    plain = f"{small_dir}/sensor_readings.parquet"
    store = read_readings(spark, plain)
    log = new_work_dir(spark, "test-layout-log")
    keyed_table.upsert_readings(store, log, 0, "store")
    keyed_table.upsert_readings(store, log, 1, "store-again")
    compact = new_work_dir(spark, "test-layout-compact")
    keyed_table.compact(spark, log, compact)
    for day in (None, "2024-03-05"):
        expected = rows_of_spark(read_readings(spark, plain, day=day))
        assert rows_of_spark(read_readings(spark, log, day=day)) == expected
        assert rows_of_spark(read_readings(spark, compact, day=day)) == expected
    assert "PartitionFilters: [isnotnull(day" in plan_text(read_readings(spark, compact, day="2024-03-05"))
