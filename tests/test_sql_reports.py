"""SQL-view reports against DuckDB and against the DataFrame forms."""

import pytest

from tests.compare import assert_same, duck, plan_text, rows_of_duck, rows_of_spark
from thermolog.plans import sql_reports as q
from thermolog.plans import store

CASES = [
    (q.sql_max_temp, q.SQL_MAX_TEMP_SQL),
    (q.sql_count, q.SQL_COUNT_SQL),
    (q.sql_readings_on_day, q.SQL_READINGS_ON_DAY_SQL),
    (q.sql_report, q.SQL_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(rows_of_spark(fn(spark, base)), rows_of_duck(duck(base), sql), fn.__name__)


def test_sql_and_dataframe_agree(spark, mid_dir):
    assert rows_of_spark(q.sql_count(spark, mid_dir)) == rows_of_spark(store.count_per_device(spark, mid_dir))
    a = rows_of_spark(q.sql_readings_on_day(spark, mid_dir))
    b = rows_of_spark(store.read_readings_report(spark, mid_dir, day="2024-03-05"))
    assert a == b


def test_day_filter_reaches_scan(spark, mid_dir):
    plan = plan_text(q.sql_readings_on_day(spark, mid_dir))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,2024-03-05" in plan


def test_bad_day_is_refused_before_work(spark, mid_dir):
    with pytest.raises(ValueError):
        q.sql_readings_on_day(spark, mid_dir, day="2024-02-30")
    with pytest.raises(ValueError):
        store.temp_range_on_day(spark, mid_dir, day="05/03/2024")
