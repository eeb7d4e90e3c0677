"""Thinning old readings, erasing devices and moving a topic to device keys."""

import glob
import json
import os
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from thermolog.operators import aggregates, erasure, rekey, thinning
from thermolog.plans import topics, upkeep
from thermolog.schemas import OFFSETS_SCHEMA, READING_SCHEMA, RECORD_SCHEMA
from thermolog.sources.tables import load_table

CASES = [(upkeep.thin_old_readings, upkeep.THIN_OLD_READINGS_SQL), (upkeep.erase_devices, upkeep.ERASE_DEVICES_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(rows_of_spark(fn(spark, base)), rows_of_duck(duck(base), sql), fn.__name__)


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_thinned_table_reports_the_same_days_and_can_be_thinned_again(spark, small_dir):
    readings = load_table(spark, small_dir, "sensor_readings")
    single = thinning.as_figures(readings)
    early, late = "2024-03-05T07:00:00Z", "2024-03-08T00:00:00Z"
    once = rows_of_spark(thinning.thin(single, late))
    assert rows_of_spark(thinning.thin(thinning.thin(single, late), late)) == once
    assert rows_of_spark(thinning.thin(thinning.thin(single, early), late)) == once
    days = aggregates.daily_device_stats(readings)
    assert_same(rows_of_spark(thinning.daily_figures(thinning.thin(single, late))), rows_of_spark(days))


def test_an_hour_takes_its_latest_whole_position(spark):
    rows = [("a", 1, 1.0, 2.0, at("2024-03-05 09:00:00")), ("a", None, 3.0, 4.0, at("2024-03-05 09:30:00")),
            ("a", 5, 6.0, None, at("2024-03-05 09:59:59")), ("a", None, None, None, at("1969-12-31 23:59:59"))]
    thinned = thinning.thin(thinning.as_figures(spark.createDataFrame(rows, READING_SCHEMA)), "2024-03-05T10:00:00Z")
    assert {tuple(r)[2:] for r in thinned.collect()} == {(3600, 3, 2, 5, 1, 6, 3.0, 4.0), (3600, 1, 0, None, None, None, None, None)}


@pytest.mark.parametrize("cutoff", ["2024-03-08T00:30:00Z", "2024-03-08T00:00:00.5", "soon"])
def test_only_a_full_hour_is_a_cutoff(cutoff):
    with pytest.raises(ValueError):
        upkeep.thin_old_readings(None, "", cutoff)


def made_up_records(spark, *messages):
    """Topic records made up for the test, from (key, payload)."""
    return spark.createDataFrame([(key and key.encode(), value if value is None else value.encode(), "t", 0, n, at("2024-03-05 09:00"), 0)
                                  for n, (key, value) in enumerate(messages)], RECORD_SCHEMA)


def test_messages_that_name_a_device_in_any_form_are_found(spark):
    nested = json.dumps({"diag": json.dumps({"of": "gw 1"})})
    named = [("gw 1", None), (None, '{"data":{"deviceId":"gw 1"'), (None, '{"a":"\\u0067w 1"}'), (None, 'x" {"a": "gw 1", "b'), (None, nested),
             (None, json.dumps({"long": "y" * 100_000, "id": "gw 1"}))]
    others = [(None, None), ("gw 11", ""), (None, '{"a":"gw 11"}'), (None, '{"a":"GW 1"}'), (None, '{"a":"gw 1 "}'), (None, '{"a":"gw 1'), (None, "gw 1")]
    records = made_up_records(spark, *named, *others)
    left = erasure.records_without(records, ["gw 1", "b"])
    assert sorted(r.offset for r in left.collect()) == list(range(len(named), len(named) + len(others)))
    both = made_up_records(spark, ("a", '{"x":"b","y":"b"}'))
    assert {tuple(r) for r in erasure.receipt({}, {"t": both}, ["a", "b", "c"]).collect()} == {("a", "t", 1), ("b", "t", 1), ("c", "t", 0)}


def newest(spark, purpose):
    """The folder of the job's last run."""
    root = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    return max(glob.glob(f"{root}/thermolog/{purpose}-*"), key=lambda p: os.stat(p).st_mtime_ns)


def test_erasing_again_removes_nothing(spark, small_dir):
    store = load_table(spark, small_dir, "sensor_readings")
    ids = [r.deviceId for r in store.select("deviceId").distinct().orderBy("deviceId").limit(3).collect()]
    first = upkeep.erase_devices(spark, small_dir, [*ids, ids[0]]).collect()
    assert len(first) == 12 and all(r.removed > 0 for r in first if r.source == "sensor_readings")
    out = newest(spark, "erased")
    assert sorted(upkeep.erased_devices(spark, f"{out}/erased")) == sorted(ids)
    for name in [*upkeep.STORES, "sensor_records"]:
        removed = load_table(spark, small_dir, name).count() - load_table(spark, out, name).count()
        assert removed == sum(r.removed for r in first if r.source == name)
    assert {r.removed for r in upkeep.erase_devices(spark, out, ids).collect()} == {0}


@pytest.mark.parametrize("devices", ["gw-1", [None], [str(i) for i in range(erasure.MOST_DEVICES + 1)]])
def test_a_list_that_cannot_be_meant_is_refused(devices):
    with pytest.raises(ValueError):
        erasure.listed(devices)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_moved_topic_holds_every_usable_record_in_order(spark, request, which):
    base = request.getfixturevalue(which)
    moved = upkeep.rekey_topic(spark, base).collect()
    sql = topics.LABELLED_RECORDS_SQL + """SELECT "partition", "offset", deviceId, "timestamp", "value" FROM kept WHERE topic = 'sensor-events'"""
    kept = {row[:2]: row[2:] for row in duck(base).execute(sql).fetchall()}
    assert {(r.old_partition, r.old_offset): r.deviceId for r in moved} == {k: v[0] for k, v in kept.items()}
    assert len(moved) == len(kept) and len({(r.deviceId, r.partition) for r in moved}) == len({r.deviceId for r in moved})
    order = defaultdict(list)
    for r in sorted(moved, key=lambda r: r.offset):
        order[r.partition].append(r)
    for partition, rows in order.items():
        assert 0 <= partition < 8 and [r.offset for r in rows] == list(range(len(rows)))
        places = [(kept[r.old_partition, r.old_offset][1], r.old_partition, r.old_offset) for r in rows]
        assert places == sorted(places)
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{newest(spark, 'rekeyed')}/records")
    held = {(r.partition, r.offset): (r.key.decode(), bytes(r.value)) for r in records.collect()}
    assert held == {(r.partition, r.offset): (r.deviceId, bytes(kept[r.old_partition, r.old_offset][2])) for r in moved}


def test_copies_of_a_record_move_once(spark):
    rows = [("a", b"x", at("2024-03-05 09:00"), 0, 0, 7), ("a", b"y", at("2024-03-05 08:00"), 0, 1, 3), ("a", b"z", at("2024-03-05 09:00"), 0, 0, 8)]
    kept = spark.createDataFrame(rows + rows[:1], "deviceId string, payload binary, timestamp timestamp, timestampType int, partition int, offset long")
    moved = rekey.keyed_by_device(kept, "t", 1).collect()
    assert sorted((r.offset, bytes(r.value), r.old_partition, r.old_offset) for r in moved) == [(0, b"y", 1, 3), (1, b"x", 0, 7), (2, b"z", 0, 8)]


def test_positions_lead_to_the_first_unread_record(spark):
    moved = spark.createDataFrame([(0, 0, 0, 5), (0, 1, 1, 0), (0, 2, 0, 6), (1, 0, 0, 4), (1, 1, 0, 3)],
                                  "partition int, offset long, old_partition int, old_offset long")
    commits = [("g", "t", 0, 9, at("2024-03-05 09:00"), None), ("g", "t", 0, 6, at("2024-03-05 10:00"), None),
               ("h", "t", 0, 5, at("2024-03-05 09:00"), None), ("h", "t", 1, 1, at("2024-03-05 09:00"), None),
               ("other", "u", 0, 0, at("2024-03-05 09:00"), None)]
    found = rekey.translated_positions(moved, spark.createDataFrame(commits, OFFSETS_SCHEMA), "t", 3)
    assert {tuple(r) for r in found.collect()} == {("g", 0, 1), ("g", 1, 2), ("g", 2, 0), ("h", 0, 0), ("h", 1, 2), ("h", 2, 0)}
