"""Properties: encoding then parsing is the identity, and resolving the keyed
table does not depend on how records are split into batches."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from thermolog.operators import records as rec
from thermolog.operators.keyed import resolve_readings
from thermolog.schemas import READING_COLUMNS
from thermolog.sinks.records import encode_envelopes

UTC = dt.timezone.utc
device_ids = st.text(min_size=1, max_size=12).filter(lambda s: "\x00" not in s)
readings = st.lists(
    st.tuples(
        device_ids,
        st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
        st.one_of(st.none(), st.floats(-90, 90, allow_nan=False)),
        st.integers(-2_000_000_000, 4_000_000_000),
    ),
    min_size=1, max_size=25, unique_by=lambda r: (r[0], r[3]),
)
SCHEMA = "deviceId string, temperature int, latitude double, longitude double, time timestamp"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings)
def test_encode_parse_round_trip(spark, rows):
    data = [(d, t, lat, None if lat is None else -lat, dt.datetime.fromtimestamp(s, UTC)) for d, t, lat, s in rows]
    df = spark.createDataFrame(data, SCHEMA)
    enc = encode_envelopes(df)
    records = enc.select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.encode("value", "UTF-8").alias("value"),
    )
    back = rec.kept_readings(rec.label_records(records)).select(*READING_COLUMNS)
    assert rows_of_spark(back) == rows_of_spark(df)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), cut=st.floats(0.1, 0.9))
def test_split_batches_resolve_the_same(spark, small_dir, seed, cut):
    records = spark.read.parquet(f"{small_dir}/sensor_records.parquet")
    whole = resolve_readings(rec.kept_readings(rec.label_records(records)))
    a, b = records.randomSplit([cut, 1 - cut], seed=seed)
    parts = rec.kept_readings(rec.label_records(a)).unionByName(rec.kept_readings(rec.label_records(b)))
    assert rows_of_spark(resolve_readings(parts)) == rows_of_spark(whole)
