"""Topic-record jobs against their DuckDB statements on sf0.01 and the odd copy."""

import pytest

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from thermolog.plans import topics

CASES = [
    (topics.decode_values, topics.DECODE_VALUES_SQL),
    (topics.parse_envelopes, topics.PARSE_ENVELOPES_SQL),
    (topics.flatten_readings, topics.FLATTEN_READINGS_SQL),
    (topics.normalize_time, topics.NORMALIZE_TIME_SQL),
    (topics.quarantine_rejects, topics.QUARANTINE_REJECTS_SQL),
    (topics.reject_summary, topics.REJECT_SUMMARY_SQL),
    (topics.replayed_records, topics.REPLAYED_RECORDS_SQL),
    (topics.offset_gaps, topics.OFFSET_GAPS_SQL),
    (topics.topic_volume_by_hour, topics.TOPIC_VOLUME_BY_HOUR_SQL),
    (topics.partition_load, topics.PARTITION_LOAD_SQL),
    (topics.ingest_volume_rollup, topics.INGEST_VOLUME_ROLLUP_SQL),
    (topics.arrival_delay_stats, topics.ARRIVAL_DELAY_STATS_SQL),
    (topics.late_readings_per_device, topics.LATE_READINGS_PER_DEVICE_SQL),
    (topics.out_of_order_readings, topics.OUT_OF_ORDER_READINGS_SQL),
    (topics.same_second_collisions, topics.SAME_SECOND_COLLISIONS_SQL),
    (topics.readings_version_history, topics.READINGS_VERSION_HISTORY_SQL),
    (topics.approx_heavy_hitter_devices, topics.APPROX_HEAVY_HITTER_DEVICES_SQL),
    (topics.read_topic, topics.READ_TOPIC_SQL),
    (topics.readings_as_of, topics.READINGS_AS_OF_SQL),
    (topics.reconcile_store_with_topic, topics.RECONCILE_STORE_WITH_TOPIC_SQL),
    (topics.latest_committed_offsets, topics.LATEST_COMMITTED_OFFSETS_SQL),
    (topics.consumer_lag, topics.CONSUMER_LAG_SQL),
    (topics.late_reading_backlog_by_day, topics.LATE_READING_BACKLOG_BY_DAY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(rows_of_spark(fn(spark, base)), rows_of_duck(duck(base), sql), fn.__name__)


def test_rank_within_groups_splits_a_hot_group(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from thermolog.operators.series import rank_within_groups

    # Made-up rows: one key holds a third of them, the rest are spread thin.
    hot = spark.range(3000).select(F.lit("hot").alias("k"), F.col("id").alias("v"))
    cold = spark.range(6000).select((F.col("id") % 1500).cast("string").alias("k"), F.col("id").alias("v"))
    df = hot.unionByName(cold)
    spread = df.repartitionByRange(8, "k", F.col("v").desc()).select("k", F.spark_partition_id().alias("p"))
    assert spread.where("k = 'hot'").select("p").distinct().count() >= 2
    ranked = rank_within_groups(df, ["k"], [F.col("v").desc()], "rank", partitions=8)
    brute = df.select("*", F.row_number().over(Window.partitionBy("k").orderBy(F.col("v").desc())).alias("rank"))
    assert sorted(ranked.collect()) == sorted(brute.collect())
