"""UTC time arithmetic that does not depend on the session time zone.

Spark's ``to_date``/``date_trunc`` follow ``spark.sql.session.timeZone``.
Readings are UTC instants, so days, hours and minutes are derived from epoch
seconds instead; the results are the same whatever zone the session uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

#: Epoch seconds of 0001-01-01 00:00:00 UTC and 9999-12-31 23:59:59 UTC, the
#: range a stored timestamp may take.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799

#: Render pattern of the zoned text form of a reading time.
ZONED_TEXT_PATTERN = "yyyy-MM-dd HH:mm:ssXXX"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_second(ms_column: str) -> Column:
    """Epoch milliseconds divided by 1000 with the fraction dropped toward zero.

    ``div`` is integral division, which truncates like Java: -1500 ms gives
    -1 s (1969-12-31 23:59:59), not -2 s as ``floor`` would.
    """
    return F.expr(f"`{ms_column}` div 1000")


def second_in_range(seconds) -> Column:
    """True when epoch seconds fall in the years 0001 to 9999."""
    s = col_of(seconds)
    return (s >= F.lit(MIN_EPOCH_SECOND)) & (s <= F.lit(MAX_EPOCH_SECOND))


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp (floor)."""
    return F.unix_seconds(col_of(ts))


def utc_day(ts) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_of_day(ts) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return (F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def truncate_to(ts, seconds: int) -> Column:
    """Instant cut down to a multiple of ``seconds`` since the epoch (UTC)."""
    s = epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def zoned_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus the session zone's offset (``Z`` for UTC)."""
    return F.date_format(col_of(ts), ZONED_TEXT_PATTERN)


def parse_day(day) -> dt.date:
    """Validate a report day given as a ``date`` or an ISO ``yyyy-MM-dd`` string.

    Raises ``ValueError`` before any Spark work is planned.
    """
    if isinstance(day, dt.datetime):
        raise ValueError(f"day must be a date, not a datetime: {day!r}")
    if isinstance(day, dt.date):
        return day
    if not isinstance(day, str) or len(day) != 10:
        raise ValueError(f"day must be an ISO date yyyy-MM-dd: {day!r}")
    return dt.date.fromisoformat(day)


def day_start_seconds(day) -> int:
    d = parse_day(day)
    return (d - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def instant_literal(epoch_second: int) -> Column:
    """A timestamp literal built from epoch seconds, folded to a constant."""
    return F.timestamp_seconds(F.lit(epoch_second))


def on_utc_day(ts, day) -> Column:
    """Half-open range test ``[day 00:00 UTC, next day 00:00 UTC)``.

    Written as a range on the raw column so Parquet can skip row groups and a
    partition filter can prune when the table is laid out by day.
    """
    start = day_start_seconds(day)
    t = col_of(ts)
    return (t >= instant_literal(start)) & (t < instant_literal(start + SECONDS_PER_DAY))


def _instant(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if not isinstance(value, dt.datetime):
        raise ValueError(f"not an instant: {value!r}")
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def parse_instant(value) -> int:
    """Epoch seconds of an instant given as a datetime (naive means UTC) or ISO text."""
    return int(_instant(value).timestamp())


def parse_hour(value) -> int:
    """Epoch seconds of an instant that must be the start of a UTC hour."""
    seconds = _instant(value).timestamp()
    if seconds % 3600:
        raise ValueError(f"not a full hour: {value!r}")
    return int(seconds)
