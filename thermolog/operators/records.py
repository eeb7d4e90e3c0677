"""From topic records to readings: decode, parse, label, flatten, cut time.

Every step is built from Spark expressions and runs within each task with no
shuffle: the projections, label filter and partial aggregates of a job are
compiled by whole-stage codegen, and the JSON parse runs once per message in
the Generate node between them. Replayed copies of a record are identical
rows, so where copies must count once the caller drops them *after*
narrowing the rows (``distinct_records``), which shuffles a few typed columns
instead of raw payloads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolog.functions.envelope import parse_payload, reject_reason
from thermolog.functions.timefn import ms_to_second, zoned_text
from thermolog.schemas import ARRIVAL_ORDER, KEPT, RECORD_ID

#: Columns that travel with every record-derived row: its identity and arrival.
TRACE_COLUMNS = ["topic", "partition", "offset", "timestamp"]


def decode_values(records: DataFrame) -> DataFrame:
    """Payload bytes as UTF-8 text; the message key is dropped.

    A null payload stays null and an empty one becomes empty text.
    """
    return records.select(F.col("value").cast("string").alias("value"), *TRACE_COLUMNS)


def label_records(records: DataFrame, keep_payload: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Parse each payload against the fixed envelope schema and label it.

    Output: trace columns, ``deviceId``, ``temperature`` (bigint), ``latitude``,
    ``longitude``, ``time`` (epoch ms as sent) and ``reason``. The five fields
    are filled only for kept messages. With ``keep_payload`` the decoded text
    of unusable messages is kept as ``value`` for quarantine (null for kept).
    ``extra`` names further columns of the records to pass on.
    """
    text = F.col("value").cast("string")
    stage = records.select(*TRACE_COLUMNS, text.alias("value"), *extra)
    # The parse sits in a one-element explode (a Generate node): filters on the
    # label cannot be pushed below it, so from_json runs once per message
    # instead of once per reference in every pushed-down predicate.
    stage = stage.select("*", F.explode(F.array(parse_payload("value"))).alias("_p"))
    data = F.col("_p.message.data")
    stage = stage.select("*", reject_reason(F.col("value"), F.col("_p")).alias("reason"))
    kept = F.col("reason") == KEPT

    def field(expr, name):
        return F.when(kept, expr).alias(name)

    cols = [
        *TRACE_COLUMNS,
        field(data.getField("deviceId"), "deviceId"),
        field(data.getField("temperature"), "temperature"),
        field(data.getField("location").getField("latitude"), "latitude"),
        field(data.getField("location").getField("longitude"), "longitude"),
        field(data.getField("time"), "time"),
        "reason",
        *extra,
    ]
    if keep_payload:
        # Only unusable messages need their payload (for quarantine and replay);
        # dropping it from kept rows keeps cached batches small.
        cols.append(F.when(~kept, F.col("value")).alias("value"))
    return stage.select(*cols)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record identity.

    Replayed copies are identical rows, so every column derived from a record
    is identical across its copies and an exact ``distinct`` keeps one per
    identity (``df`` must carry topic, partition and offset). Unlike
    ``dropDuplicates``, which keeps ``first()`` of the other columns and falls
    back to a sort-based aggregate for string columns, this is a plain hash
    aggregate. Rows are dealt out by identity first: copies are few, so looking
    for them before the shuffle would hold a task's whole input in memory to
    save next to nothing.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"distinct_records needs the record identity columns, missing {missing}")
    return df.repartition(*RECORD_ID).distinct()


def flatten_readings(labelled: DataFrame) -> DataFrame:
    """Kept messages as flat wire readings, position lifted out of ``location``.

    Columns: deviceId, latitude, longitude, temperature (bigint), time (epoch ms,
    not cut), then topic, partition, offset. No upsert happens here.
    """
    return labelled.where(F.col("reason") == KEPT).select(
        "deviceId", "latitude", "longitude", "temperature", "time", "topic", "partition", "offset"
    )


def normalize_time(labelled: DataFrame) -> DataFrame:
    """Kept readings with time cut toward zero to whole seconds, as a timestamp
    and as ``yyyy-MM-dd HH:mm:ss`` plus the session zone's offset."""
    kept = labelled.where(F.col("reason") == KEPT)
    cut = kept.select("topic", "partition", "offset", F.col("time").alias("time_ms"))
    cut = cut.select("*", F.timestamp_seconds(ms_to_second("time_ms")).alias("time"))
    return cut.select("*", zoned_text("time").alias("time_text"))


def kept_readings(labelled: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Kept messages as stored-type readings plus their arrival version.

    ``time`` is cut toward zero to whole seconds; ``time_ms`` keeps the payload
    time. Columns: deviceId, temperature (int), latitude, longitude, time,
    time_ms, timestamp, topic, partition, offset, and those in ``extra``.
    """
    kept = labelled.where(F.col("reason") == KEPT)
    return kept.select(
        "deviceId",
        F.col("temperature").cast("int").alias("temperature"),
        "latitude",
        "longitude",
        F.timestamp_seconds(ms_to_second("time")).alias("time"),
        F.col("time").alias("time_ms"),
        *ARRIVAL_ORDER,
        *extra,
    )


def rejects(labelled: DataFrame) -> DataFrame:
    """Unusable messages with payload text and reason, for inspection or replay."""
    return labelled.where(F.col("reason") != KEPT).select("value", "reason", "topic", "partition", "offset")
