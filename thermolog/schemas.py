"""The shapes data takes on its way from a device to the keyed table."""

from pyspark.sql import types as T

#: Rows as a topic source delivers them (the Kafka source's columns).
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: Columns that identify one record of a topic.
RECORD_ID = ["topic", "partition", "offset"]

#: Arrival order of records: later timestamp wins, then topic, partition, offset.
ARRIVAL_ORDER = ["timestamp", "topic", "partition", "offset"]

LOCATION_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

#: The JSON payload a device sends: one ``data`` object with a nested location.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("deviceId", T.StringType()),
        T.StructField("temperature", T.LongType()),
        T.StructField("location", LOCATION_SCHEMA),
        T.StructField("time", T.LongType()),
    ])),
])

#: Flat readings as sent: epoch milliseconds, temperature as a 64-bit integer.
WIRE_SCHEMA = T.StructType([
    T.StructField("deviceId", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("temperature", T.LongType()),
    T.StructField("time", T.LongType()),
])

#: The keyed table: one row per (deviceId, time), time cut to whole seconds.
READING_SCHEMA = T.StructType([
    T.StructField("deviceId", T.StringType()),
    T.StructField("temperature", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("time", T.TimestampType()),
])
READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]
READING_KEY = ["deviceId", "time"]

#: An older store with single-precision positions.
FLOAT_STORE_SCHEMA = T.StructType([
    T.StructField("deviceId", T.StringType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("temperature", T.IntegerType()),
    T.StructField("time", T.TimestampType()),
])

#: An older store with 64-bit temperatures and zoned text times.
LEGACY_STORE_SCHEMA = T.StructType([
    T.StructField("deviceId", T.StringType()),
    T.StructField("temperature", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("time", T.StringType()),
])

#: Unusable messages, kept with their payload so they can be replayed.
REJECT_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

#: The commit log of consumer groups.
OFFSETS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

#: Labels given to every parsed message.
KEPT = "kept"
CORRUPT = "corrupt"
MISSING_KEY = "missing_key"
OUT_OF_RANGE = "out_of_range"
REJECT_REASONS = (CORRUPT, MISSING_KEY, OUT_OF_RANGE)
