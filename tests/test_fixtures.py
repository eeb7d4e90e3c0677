"""Hand-computed cases: one message, awkward messages, a small store, an
upsert with late and same-second arrivals, and time rendering in two zones.
All rows here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from thermolog.operators import aggregates as agg
from thermolog.operators import records as rec
from thermolog.operators.keyed import resolve_readings
from thermolog.schemas import RECORD_SCHEMA

UTC = dt.timezone.utc


def _records(spark, payloads, start_offset=0):
    base = dt.datetime(2018, 6, 5, tzinfo=UTC)
    rows = [
        (None, None if p is None else p.encode("utf-8"), "sensor-test", 0, start_offset + i,
         base + dt.timedelta(seconds=i), 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_valid_message(spark):
    p = '{"data": {"deviceId": "a","temperature": 46,"location": {"latitude": 27.5,"longitude": 85.25},"time": 1528156800999}}'
    row = rec.kept_readings(rec.label_records(_records(spark, [p]))).first()
    assert (row.deviceId, row.temperature, row.latitude, row.longitude) == ("a", 46, 27.5, 85.25)
    assert row.time.replace(tzinfo=UTC) == dt.datetime(2018, 6, 5, tzinfo=UTC)


AWKWARD = [
    ('{"not json "}', "corrupt"),
    ('{"data":{"deviceId":"b","temperaure":"46","location":{"latitude":"27.5","longtitude":"85.25"},'
     '"time":"2018-06-04 09:00:00.000"}}', "corrupt"),
    ('{"data":{"deviceId":"c","temperature":"46","time":1000}}', "corrupt"),
    ('{"data":{"deviceId":"d","temperature":46.5,"time":1000}}', "corrupt"),
    ("{'data':{'deviceId':'q','time':1000}}", "corrupt"),
    ("ping 12", "corrupt"),
    ("   ", "corrupt"),
    ('{"data":{"deviceId":"t","time":1000}} trailing', "corrupt"),
    ('{"data":{"deviceId":12,"time":1000}}', "corrupt"),
    ('{"data":{"deviceId":true,"time":1000}}', "corrupt"),
    ('{"data":{"deviceId":{"id":"x"},"time":1000}}', "corrupt"),
    ('{"data":{"deviceId":"12","time":1000}}', "kept"),
    ('{"data":{"deviceId":"o1","temperature":99999999999999999999999,"time":1000}}', "out_of_range"),
    ('{"data":{"deviceId":"o2","time":-99999999999999999999999}}', "out_of_range"),
    ('{"data":{"temperature":99999999999999999999999,"time":1000}}', "missing_key"),
    ('{"data":{"deviceId":"o3","temperature":"99999999999999999999999","time":1000}}', "corrupt"),
    ('{"data":{"deviceId":"o4","temperature":1.5e30,"time":1000}}', "corrupt"),
    ('{"data":{"deviceId":"o5","temperature":99999999999999999999999,"time":"soon"}}', "corrupt"),
    ('{"data":{"deviceId" : "true","time":1000}}', "kept"),
    ('  {"data":{"deviceId":"w","time":1000}}  ', "kept"),
    ('{"other":1}', "missing_key"),
    ('{"data":null}', "missing_key"),
    ('{"data":{"temperature":1,"time":1000}}', "missing_key"),
    ('{"data":{"deviceId":null,"temperature":1,"time":1000}}', "missing_key"),
    ('{"data":{"deviceId":"e","temperature":1}}', "missing_key"),
    ("", "missing_key"),
    (None, "missing_key"),
    ('{"data":{"deviceId":"p1","time":1000}}}', "corrupt"),
    ('{"data":{"deviceId":"p2","time":1000}}]}', "corrupt"),
    ('{"data":{"deviceId":"p3","time":1000}} x}', "corrupt"),
    ('{"data":{"deviceId":"p4","time":1000}},"_end_of_message":true}', "corrupt"),
    ('{"data":{"deviceId":"p5","temperature":99999999999999999999999,"time":1000}}}', "corrupt"),
    ('{"deviceId":"decoy","data":{"deviceId":12,"time":1000}}', "corrupt"),
    ('{"temperature":1,"data":{"deviceId":"o6","temperature":"99999999999999999999999","time":1000}}', "corrupt"),
    ('[{"data":{"deviceId":"p6","time":1000}}]', "corrupt"),
    ("null", "corrupt"),
    ("12", "corrupt"),
    ("{}", "missing_key"),
    ('{"data":{"deviceId":"f","temperature":3000000000,"time":1000}}', "out_of_range"),
    ('{"data":{"deviceId":"g","temperature":1,"time":9223372036854775807}}', "out_of_range"),
    ('{"data":{"deviceId":"g2","temperature":1,"time":-62135596801000}}', "out_of_range"),
    ('{"data":{"deviceId":"h","time":1000,"extra":1}}', "kept"),
    ('{"data":{"deviceId":"i","temperature":-40,"time":1000}}', "kept"),
    ('{"data":{"deviceId":"j ","temperature":2147483647,"time":-62135596800999}}', "kept"),
    ('{"data":{"deviceId":"caf\\u00e9 \\"x\\"","time":253402300799999}}', "kept"),
]


def test_awkward_messages(spark):
    labelled = rec.label_records(_records(spark, [p for p, _ in AWKWARD])).orderBy("offset").collect()
    got = [r.reason for r in labelled]
    assert got == [reason for _, reason in AWKWARD]
    h = labelled[[p for p, _ in AWKWARD].index('{"data":{"deviceId":"h","time":1000,"extra":1}}')]
    assert (h.deviceId, h.temperature, h.latitude, h.time) == ("h", None, None, 1000)
    assert labelled[-2].deviceId == "j "
    assert labelled[-1].deviceId == 'café "x"'
    assert all(r.deviceId is None for r in labelled if r.reason != "kept")


def test_rejects_keep_payload_and_reason(spark):
    rej = rec.rejects(rec.label_records(_records(spark, [p for p, _ in AWKWARD]), keep_payload=True))
    rows = {r.offset: r for r in rej.collect()}
    assert rows[0].value == '{"not json "}' and rows[0].reason == "corrupt"
    payloads = [p for p, _ in AWKWARD]
    assert rows[payloads.index("")].value == "" and rows[payloads.index(None)].value is None


STORE = [
    ("a", 10, "2018-06-04 23:59:59"), ("a", 46, "2018-06-05 00:00:00"), ("a", 130, "2018-06-05 23:59:59"),
    ("a", 0, "2018-06-06 00:00:00"), ("b", None, "2018-06-05 12:00:00"), ("b", 20, "2018-06-05 13:00:00"),
    ("c", None, "2018-06-05 08:00:00"), ("d", 7, "2018-06-07 00:00:00"),
]


@pytest.fixture()
def small_store(spark):
    rows = [(d, t, 27.5, 85.25, dt.datetime.fromisoformat(s).replace(tzinfo=UTC)) for d, t, s in STORE]
    return spark.createDataFrame(rows, "deviceId string, temperature int, latitude double, longitude double, time timestamp")


def test_store_aggregates(spark, small_store):
    rng = {r.deviceId: (r.maxTemperature, r.minTemperature) for r in agg.temp_range_per_device(small_store).collect()}
    assert rng == {"a": (130, 0), "b": (20, 20), "c": (None, None), "d": (7, 7)}
    cnt = {r.deviceId: r["count"] for r in agg.count_per_device(small_store).collect()}
    assert cnt == {"a": 4, "b": 1, "c": 0, "d": 1}
    day = {r.deviceId: (r.maxTemperature, r.minTemperature) for r in agg.temp_range_on_day(small_store, "2018-06-05").collect()}
    assert day == {"a": (130, 46), "b": (20, 20), "c": (None, None)}
    assert agg.readings_on_day(small_store, "2018-06-05").count() == 5
    assert agg.readings_on_day(small_store, "2018-06-08").count() == 0


def test_day_is_utc_whatever_the_session_zone(spark, small_store):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        assert agg.readings_on_day(small_store, "2018-06-05").count() == 5
        days = {r.day.isoformat() for r in agg.daily_device_stats(small_store).collect()}
        assert days == {"2018-06-04", "2018-06-05", "2018-06-06", "2018-06-07"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


UPSERT = [  # offset, device, temperature, epoch ms
    (0, "a", 40, 1528156800100), (1, "a", 41, 1528156800999), (2, "a", 42, 1528156801000),
    (3, "b", 50, 1528156800100), (4, "b", None, 1528156800500), (5, "a", 39, 1528156800050),
    (6, "a", 5, 1528070400000),
]


def _upsert_records(spark, rows):
    payloads = []
    for _, d, t, ms in rows:
        temp = "" if t is None else f',"temperature":{t}'
        payloads.append(f'{{"data":{{"deviceId":"{d}"{temp},"time":{ms}}}}}')
    return _records(spark, payloads)


def _table(df):
    return {(r.deviceId, r.time.replace(tzinfo=UTC).isoformat()): r.temperature for r in df.collect()}


EXPECTED_UPSERT = {
    ("a", "2018-06-04T00:00:00+00:00"): 5,
    ("a", "2018-06-05T00:00:00+00:00"): 39,
    ("a", "2018-06-05T00:00:01+00:00"): 42,
    ("b", "2018-06-05T00:00:00+00:00"): None,
}


def test_upsert_last_arrival_wins(spark):
    table = resolve_readings(rec.kept_readings(rec.label_records(_upsert_records(spark, UPSERT))))
    assert _table(table) == EXPECTED_UPSERT


def test_upsert_ignores_replays_and_batch_order(spark):
    records = _upsert_records(spark, UPSERT)
    replayed = records.unionByName(records.where("offset IN (1, 4)"))
    shuffled = replayed.orderBy(F.rand(3))
    assert _table(resolve_readings(rec.kept_readings(rec.label_records(shuffled)))) == EXPECTED_UPSERT


@pytest.mark.parametrize("zone,text", [
    ("UTC", "2018-06-05 00:00:00Z"),
    ("Asia/Kathmandu", "2018-06-05 05:45:00+05:45"),
])
def test_zoned_text(spark, zone, text):
    p = '{"data":{"deviceId":"a","time":1528156800999}}'
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = rec.normalize_time(rec.label_records(_records(spark, [p]))).first()
        assert row.time_text == text
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_negative_epoch_truncates_toward_zero(spark):
    p = '{"data":{"deviceId":"a","time":-1500}}'
    row = rec.normalize_time(rec.label_records(_records(spark, [p]))).first()
    assert row.time_text == "1969-12-31 23:59:59Z"


def test_device_report_answers(spark, small_store):
    ranges, counts, on_day = agg.device_report_answers(agg.device_report(small_store, "2018-06-05"))
    assert {r.deviceId: (r.maxTemperature, r.minTemperature) for r in ranges.collect()} == {
        "a": (130, 0), "b": (20, 20), "c": (None, None), "d": (7, 7)}
    assert {r.deviceId: r["count"] for r in counts.collect()} == {"a": 4, "b": 1, "c": 0, "d": 1}
    assert {r.deviceId: (r.maxTemperature, r.minTemperature) for r in on_day.collect()} == {
        "a": (130, 46), "b": (20, 20), "c": (None, None)}
