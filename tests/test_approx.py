"""Approximate answers against exact ones computed with DuckDB, within the
stated error; and the payload schema listing and preview."""

import math

from tests.compare import duck
from thermolog.plans import store, topics


def _within_rank(values_sorted, v, q, tol):
    n = len(values_sorted)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values_sorted) if x == v]
    return any(abs(r - target) <= tol * n for r in ranks)


def test_approx_temp_quantiles(spark, mid_dir):
    got = {r.deviceId: r for r in store.approx_temp_quantiles(spark, mid_dir).collect()}
    con = duck(mid_dir)
    rows = con.execute("SELECT deviceId, list(temperature ORDER BY temperature) FROM sensor_readings "
                       "WHERE temperature IS NOT NULL GROUP BY deviceId").fetchall()
    assert set(got) == {d for d, _ in rows}
    for d, vals in rows:
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _within_rank(vals, got[d][col], q, 0.01), (d, col)


def test_approx_distinct_devices(spark, mid_dir):
    got = {r.day: r.devices for r in store.approx_distinct_devices_per_day(spark, mid_dir).collect()}
    exact = dict(duck(mid_dir).execute(
        "SELECT CAST(timezone('UTC', time) AS DATE), count(DISTINCT deviceId) FROM sensor_readings GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert math.floor(n * 0.95) <= got[day] <= math.ceil(n * 1.05)


def test_approx_arrival_delay_quantiles(spark, mid_dir):
    got = {r.topic: r for r in topics.approx_arrival_delay_quantiles(spark, mid_dir).collect()}
    rows = duck(mid_dir).execute(topics.LABELLED_RECORDS_SQL + (
        "SELECT topic, list(delay_ms ORDER BY delay_ms) FROM kept GROUP BY topic")).fetchall()
    assert set(got) == {t for t, _ in rows}
    for t, vals in rows:
        for q, col in [(0.5, "p50_delay_ms"), (0.95, "p95_delay_ms"), (0.99, "p99_delay_ms")]:
            assert _within_rank(vals, got[t][col], q, 0.01), (t, col)


def test_preview_returns_stored_rows(spark, mid_dir):
    shown = store.preview_readings(spark, mid_dir, n=20).collect()
    assert len(shown) == 20 and len(set(shown)) == 20
    stored = set(store.read_readings_report(spark, mid_dir).collect())
    assert set(shown) <= stored
