"""Publish readings as topic records.

Each reading becomes a record keyed by its device id, so all records of a
device land in one partition and keep their order there, while devices spread
over partitions. The value is the JSON envelope.

Kafka gets the records through Spark's Kafka sink. Offline, records are
written in the Kafka source's column layout to a folder. As a broker would, this
gives them offsets that go on where the topic's partition ends, without gaps,
and a time after its newest record, so that what is published last wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.functions.envelope import envelope_json
from thermolog.functions.timefn import epoch_seconds
from thermolog.operators.series import rank_within_groups
from thermolog.schemas import READING_COLUMNS, RECORD_SCHEMA
from thermolog.sources.topics import TopicSource


def encode_envelopes(readings: DataFrame, *others: str) -> DataFrame:
    """Stored readings -> (key, value): device id and JSON envelope text, then ``others``.

    ``time`` is written as integer epoch milliseconds of the whole second.
    """
    time_ms = epoch_seconds("time") * F.lit(1000)
    value = envelope_json(
        F.col("deviceId"), F.col("temperature"), F.col("latitude"), F.col("longitude"), time_ms
    )
    return readings.select(F.col("deviceId").alias("key"), value.alias("value"), *others)


def topic_ends(records: DataFrame, topic: str) -> DataFrame:
    """The next offset and the newest time of each partition that ``topic`` has."""
    return records.where(F.col("topic") == topic).groupBy("partition").agg(
        (F.max("offset") + 1).alias("next"), F.unix_micros(F.max("timestamp")).alias("newest"))


def placed_records(readings: DataFrame, partitions: Sequence[int], ends: DataFrame | None = None) -> DataFrame:
    """Readings with the ``partition`` and ``offset`` their records get.

    A device stays in one of ``partitions``, where its readings follow one another in
    time. Offsets continue those in ``ends`` (partition, next), else start at 0.
    """
    if not partitions:
        raise ValueError("a topic needs a partition")
    number = F.pmod(F.xxhash64("deviceId"), F.lit(len(partitions)))
    known = F.array(*[F.lit(p) for p in partitions])
    rows = readings.select(*READING_COLUMNS, F.get(known, number.cast("int")).alias("partition"))
    ranked = rank_within_groups(rows, ["partition"], [F.col("time"), F.col("deviceId")], "_rank")
    if ends is None:
        return ranked.select(*rows.columns, (F.col("_rank") - 1).alias("offset"))
    # One row for each partition of the topic.
    return ranked.join(F.broadcast(ends.select("partition", "next")), "partition", "left").select(
        *rows.columns, (F.coalesce("next", F.lit(0)) + F.col("_rank") - 1).alias("offset"))


def to_records(placed: DataFrame, topic: str, timestamp: Column) -> DataFrame:
    """Placed readings in the Kafka source's column layout, created at ``timestamp``."""
    enc = encode_envelopes(placed, "partition", "offset")
    return enc.select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), F.lit(topic).alias("topic"),
        "partition", "offset", timestamp.alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def append_records(records: DataFrame, sink: TopicSource) -> None:
    """Add records to a topic's record folder; its earlier files stay as they are."""
    records.select(RECORD_SCHEMA.names).write.mode("append").format(sink.format).options(**sink.options).save(sink.path)


def time_after(ends: DataFrame) -> Column:
    """A millisecond after the newest record; 1970 for a topic without records."""
    newest = ends.agg(F.max("newest")).first()[0]
    return F.timestamp_micros(F.lit(0 if newest is None else newest + 1000))


def _held(spark: SparkSession, sink: TopicSource) -> DataFrame:
    """The records in a folder; none where it doesn't exist yet."""
    try:
        return spark.read.schema(RECORD_SCHEMA).format(sink.format).options(**sink.options).load(sink.path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORD_SCHEMA)


def publish_readings(
    readings: DataFrame,
    sink: TopicSource,
    topic: str = "sensor-test",
    partitions: int = 8,
) -> None:
    """Send readings to ``topic``: through Kafka, or to a record folder offline.

    Kafka assigns offsets and times itself and partitions by key; the options
    of ``sink`` (``kafka.bootstrap.servers``, ``kafka.acks``, ``kafka.linger.ms``
    ...) are passed through. The offline folder is appended to; one publisher at a
    time may write to it.
    """
    if sink.is_kafka:
        enc = encode_envelopes(readings)
        (
            enc.select(F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))
            .write.format("kafka")
            .options(**sink.options)
            .option("topic", topic)
            .save()
        )
        return
    ends = topic_ends(_held(readings.sparkSession, sink), topic)
    append_records(to_records(placed_records(readings, range(partitions), ends), topic, time_after(ends)), sink)


def publish_stream(
    readings: DataFrame,
    sink: TopicSource,
    checkpoint: str,
    topic: str = "sensor-test",
    partitions: int = 8,
    available_now: bool = False,
    trigger: str = "5 seconds",
):
    """Publish a stream of readings to ``topic`` as it arrives.

    Kafka gets the encoded records through Spark's Kafka sink (offsets and
    times assigned by the broker). Offline, each micro-batch becomes record
    files keyed by device; its offsets continue after the batch id's block
    (``batch_id * 2**32`` plus the dense offset within the batch), so they
    are unique and ordered per partition across batches, and a re-run batch
    rewrites the same records.
    """
    if sink.is_kafka:
        enc = encode_envelopes(readings).select(
            F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value")
        )
        writer = enc.writeStream.format("kafka").options(**sink.options).option("topic", topic)
    else:
        def write(batch: DataFrame, batch_id: int) -> None:
            records = to_records(placed_records(batch, range(partitions)), topic, F.timestamp_seconds(F.lit(batch_id)))
            records = records.withColumn("offset", F.col("offset") + F.lit(batch_id * 2**32))
            out = records.withColumn("batch", F.lit(batch_id).cast("long"))
            (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").format(sink.format).options(**sink.options).save(sink.path))

        writer = readings.writeStream.foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
