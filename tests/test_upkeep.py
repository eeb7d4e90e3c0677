"""The keyed table over its life: jobs against DuckDB, and steps that are repeated, left out or run late."""

import glob
import json
import os
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from thermolog.functions.repairs import repair_records
from thermolog.operators.records import label_records
from thermolog.operators.topic_audit import restated_days
from thermolog.plans import topics, upkeep
from thermolog.schemas import READING_SCHEMA, RECORD_SCHEMA
from thermolog.session import new_work_dir
from thermolog.sinks import keyed_table
from thermolog.sources.topics import TopicSource, read_topic_stream
from thermolog.streaming.ingest import ingest_stream

CASES = [
    (upkeep.shared_store_lifecycle, upkeep.SHARED_STORE_LIFECYCLE_SQL),
    (upkeep.rebuild_store_day, upkeep.REBUILD_STORE_DAY_SQL),
    (topics.restated_daily_reports, topics.RESTATED_DAILY_REPORTS_SQL),
    (topics.ingest_start_positions, topics.INGEST_START_POSITIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(rows_of_spark(fn(spark, base)), rows_of_duck(duck(base), sql), fn.__name__)


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def record(offset, arrived, device, time, temperature):
    """A made-up topic record."""
    data = {"deviceId": device, "time": int(at(time).timestamp() * 1000)} | ({} if temperature is None else {"temperature": temperature})
    return None, json.dumps({"data": data}).encode(), "sensor-events", 0, offset, at(arrived), 0


def readings(spark, rows):
    return spark.createDataFrame([(d, t, None, None, at(s)) for d, s, t in rows], READING_SCHEMA)


class Life:
    """A table and the steps of its life; every step may run any number of times."""

    def __init__(self, spark):
        self.spark, self.out, self.runs = spark, new_work_dir(spark, "test-life"), 0
        self.table = f"{self.out}/table"
        old = [record(0, "2024-03-05 10:00", "a", "2024-03-05 09:00", 1), record(1, "2024-03-05 10:01", "b", "2024-03-05 09:00", 2)]
        new = [record(2, "2024-03-07 10:00", "a", "2024-03-05 09:00", None), record(3, "2024-03-07 10:00", "c", "2024-03-07 09:00", 3)]
        for name, rows in (("old", old), ("new", new)):
            spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{self.out}/{name}")

    def store(self):
        rows = [("a", "2024-03-05 09:00", 90), ("b", "2024-03-05 09:00", 91), ("d", "2024-03-04 09:00", 92)]
        keyed_table.upsert_readings(readings(self.spark, rows), self.table, None, "store")

    def correct(self):
        rows = [("b", "2024-03-05 09:00", 50), ("a", "2024-03-05 09:00", 51), ("c", "2024-03-07 09:00", 52)]
        keyed_table.upsert_readings(readings(self.spark, rows), self.table, at("2024-03-06 00:00"), "")

    def compact(self):
        keyed_table.compact_in_place(self.spark, self.table)

    def stream(self, name, **options):
        self.runs += 1
        records = read_topic_stream(self.spark, TopicSource(path=f"{self.out}/{name}"), starting_offsets="earliest", all_topics=True)
        ingest_stream(records, self.table, f"{self.out}/checkpoint-{self.runs}", f"{self.out}/rejects", available_now=True, **options).awaitTermination()

    def rows(self):
        return {(r.deviceId, r.temperature) for r in keyed_table.read_log(self.spark, self.table).collect()}


@pytest.mark.parametrize("compactions", [0, 1, 2])
def test_no_step_loses_or_revives_a_reading(spark, compactions):
    life = Life(spark)
    for _ in range(1 + (compactions == 2)):
        life.store()
        life.stream("old")
        life.correct()
        for _ in range(compactions):
            life.compact()
        life.stream("new", compact_every=1 if compactions == 2 else None)
        life.stream("old")  # a new checkpoint reads old messages again
    assert life.rows() == {("a", None), ("b", 50), ("c", 3), ("d", 92)}


def test_compaction_drops_superseded_rows_and_leaves_single_writes_alone(spark):
    life = Life(spark)
    life.store()
    life.stream("old")
    life.correct()
    alone = glob.glob(f"{life.table.removeprefix('file:')}/day=2024-03-04/part-*")
    assert spark.read.parquet(life.table).count() == 8
    life.compact()
    assert spark.read.parquet(life.table).count() == 4
    files = sorted(spark.read.parquet(life.table).inputFiles())
    life.compact()
    assert sorted(spark.read.parquet(life.table).inputFiles()) == files
    assert alone and all(os.path.exists(f) for f in alone)


def test_reloading_a_day_touches_no_other_and_may_leave_it_empty(spark):
    life = Life(spark)
    life.store()
    others = [f for f in spark.read.parquet(life.table).inputFiles() if "day=2024-03-05" not in f]
    upkeep.reload_day(spark.read.parquet(f"{life.out}/old"), life.table, "2024-03-05")
    assert life.rows() == {("a", 1), ("b", 2), ("d", 92)}
    assert set(others) <= set(spark.read.parquet(life.table).inputFiles())
    upkeep.reload_day(spark.read.parquet(f"{life.out}/old").where("offset > 5"), life.table, "2024-03-05")
    assert life.rows() == {("d", 92)}
    with pytest.raises(ValueError):
        upkeep.rebuild_store_day(spark, "/nowhere", "2024-02-30")


def test_a_path_without_a_table_is_an_error(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        keyed_table.read_log(spark, new_work_dir(spark, "misspelled"))


def test_restated_days_by_hand(spark):
    rows = [("late", "2024-03-05 08:00", 10, "2024-03-05 08:01"), ("late", "2024-03-05 09:00", 20, "2024-03-06 00:01"),
            ("corrected", "2024-03-05 08:00", 10, "2024-03-05 08:01"), ("corrected", "2024-03-05 08:00", 11, "2024-03-07 00:00"),
            ("emptied", "2024-03-05 08:00", 10, "2024-03-05 08:01"), ("emptied", "2024-03-05 08:00", None, "2024-03-07 00:00"),
            ("in time", "2024-03-05 08:00", 10, "2024-03-06 00:00"), ("null and late", "2024-03-05 08:00", None, "2024-03-09 00:00")]
    kept = spark.createDataFrame([(d, at(t), x, at(a), "t", 0, k) for k, (d, t, x, a) in enumerate(rows)],
                                 "deviceId string, time timestamp, temperature int, timestamp timestamp, topic string, partition int, offset long")
    got = {r.deviceId: tuple(r)[2:] for r in restated_days(kept).collect()}
    assert got == {"late": (10, 10, 1, 20, 10, 2), "corrected": (10, 10, 1, 11, 11, 1), "emptied": (10, 10, 1, None, None, 0)}


def test_start_positions_reject_other_offsets(spark, small_dir):
    with pytest.raises(ValueError, match="newest"):
        topics.ingest_start_positions(spark, small_dir, starting_offset="newest")
    rows = topics.ingest_start_positions(spark, small_dir, group="nobody", starting_offset="earliest").collect()
    assert rows and not any(r.saved for r in rows)


ARRIVED = "2024-03-05 00:00"
MS = 1709596800000
REPAIRS = [  # payload after {"data": and what it becomes: None where it stays as it is
    ('{"deviceId":"a","temperature":1,"time":%d}' % MS, None),
    ('{"deviceId":"a","temperture":1,"time":%d}' % MS, (1, None, MS)),
    ('{"deviceId":"a","temperature":null,"temperture":1,"time":%d}' % MS, None),
    ('{"deviceId":"a","temperature":"46","time":"%d"}' % MS, (46, None, MS)),
    ('{"deviceId":"a","temperature":"46 ","time":%d}' % MS, "corrupt"),
    ('{"deviceId":"a","temperature":"046","time":%d}' % MS, "corrupt"),
    ('{"deviceId":"a","temperature":"46.0","time":%d}' % MS, "corrupt"),
    ('{"deviceId":"a","temperature":46.0,"time":"%d"}' % MS, "corrupt"),
    ('{"deviceId":"a","location":{"lat":"1.50","lon":2},"time":%d}' % MS, (None, 1.5, MS)),
    ('{"deviceId":"a","time":"2024-03-05 00:00:00.000"}', (None, None, MS)),
    ('{"deviceId":"a","time":"2024-03-05T00:00:00.000Z"}', (None, None, MS)),
    ('{"deviceId":"a","time":"2024-02-30 00:00:00.000"}', "corrupt"),
    ('{"deviceId":"a","time":"2024-03-05 00:00:00"}', "corrupt"),
    ('{"deviceId":"a","time":%d}' % (MS // 1000), (None, None, MS)),
    ('{"deviceId":"a","time":1709596800.5}', (None, None, MS + 500)),
    ('{"deviceId":12,"temperature":"1","time":%d}' % MS, "corrupt"),
    ('{"deviceId":"q\\"\\u00e9","temperature":"1","time":%d}' % MS, (1, None, MS)),
    ('{"deviceId":"a","location":"here","temperature":"1","time":%d}' % MS, "corrupt"),
    ('{"deviceId":"a","temperature":"1","time":%d}} x' % MS, "corrupt"),
    ('{"temperature":"1","time":%d}' % MS, "missing_key"),
    ('{"deviceId":"a","temperature":"3000000000","time":%d}' % MS, "out_of_range"),
]


def test_each_repair_by_hand(spark):
    rows = [(None, ('{"data":' + p + "}").encode(), "t", 0, k, at(ARRIVED), 0) for k, (p, _) in enumerate(REPAIRS)]
    repaired = repair_records(spark.createDataFrame(rows, RECORD_SCHEMA), upkeep.MISSPELLED)
    texts = {r.offset: r for r in repaired.collect()}
    for r in label_records(repaired, extra=["repaired"]).collect():
        payload, expected = REPAIRS[r.offset]
        if expected is None:
            assert not r.repaired and texts[r.offset].value == '{"data":' + payload + "}"
        elif isinstance(expected, str):
            assert r.reason == expected, payload
        else:
            assert r.repaired and (r.temperature, r.latitude, r.time) == expected, payload
            assert r.deviceId == json.loads(payload)["deviceId"]


NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")


def reprocessed(records):
    """The same job in plain Python: {(deviceId, second): (temperature, latitude, longitude, repaired)}."""
    best = {}
    for r in {(r.topic, r.partition, r.offset): r for r in records}.values():
        try:
            data = json.loads(bytes(r.value or b"").decode())["data"]
            place = data.get("location") or {}
            known = {k: data[k] for k in ("deviceId", "temperature", "time") if k in data} | {k: place[k] for k in ("latitude", "longitude") if k in place}
        except (ValueError, TypeError, KeyError, AttributeError):
            continue
        repaired = False
        for wrong, right in upkeep.MISSPELLED.items():
            if right not in known and wrong in (data if right == "temperature" else place):
                known[right], repaired = (data if right == "temperature" else place)[wrong], True
        for k, v in known.items():
            if k != "deviceId" and isinstance(v, str) and NUMBER.fullmatch(v):
                known[k], repaired = json.loads(v), True
        time, arrived = known.get("time"), r.timestamp.replace(tzinfo=timezone.utc).timestamp() * 1000
        if isinstance(time, str) and re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\.\d{3}Z?", time):
            time, repaired = round(at(time[:23]).timestamp() * 1000), True
        if isinstance(time, (int, float)) and abs(time * 1000 - arrived) < abs(time - arrived):
            time, repaired = time * 1000, True
        temperature, where = known.get("temperature"), [known.get("latitude"), known.get("longitude")]
        if (not isinstance(known.get("deviceId"), str) or type(time) is not int or type(temperature) not in (int, type(None))
                or any(isinstance(x, (str, bool)) for x in where)):
            continue
        second = int(time / 1000) if abs(time) < 2**53 else time // 1000
        if abs(temperature or 0) >= 2**31 or not -62135596800 <= second <= 253402300799:
            continue
        key, version = (known["deviceId"], second), (r.timestamp, r.topic, r.partition, r.offset)
        if key not in best or best[key][0] < version:
            best[key] = version, (temperature, *[None if x is None else float(x) for x in where], repaired)
    return {k: v for k, (_, v) in best.items()}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reprocessing_equals_plain_python(spark, request, which):
    base = request.getfixturevalue(which)
    got = upkeep.reprocess_with_repairs(spark, base).withColumn("time", F.unix_seconds("time")).collect()
    expected = reprocessed(spark.read.parquet(f"{base}/sensor_records.parquet").collect())
    assert len(got) == len(expected)
    assert {(r.deviceId, r.time): (r.temperature, r.latitude, r.longitude, r.repaired) for r in got} == expected
    assert sum(v[3] for v in expected.values()) > 0
