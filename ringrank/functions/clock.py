"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Results are independent of the session time zone. Durations are differences between wall-clock
times, so they ignore daylight saving time (DST) transitions.
"""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    datediff,
    dayofweek,
    expr,
    from_utc_timestamp,
    hour,
    lit,
    make_dt_interval,
    trunc,
    when,
)

from ringrank.functions.columns import Expression, to_column


def resolve_utc_time(as_of: datetime | None) -> datetime:
    """Return ``as_of`` as a naive UTC datetime. Naive input is treated as UTC; None means now."""
    as_of = as_of or datetime.now(timezone.utc)
    if as_of.tzinfo is None:
        return as_of
    return as_of.astimezone(timezone.utc).replace(tzinfo=None)


def resolve_local_time(as_of: datetime | None, zone: str) -> datetime:
    """Return ``as_of`` as a naive local datetime in ``zone``."""
    utc_time = resolve_utc_time(as_of).replace(tzinfo=timezone.utc)
    return utc_time.astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def to_local_time(utc_time: Expression, zone: str) -> Column:
    """Convert a stored UTC timestamp to local time in ``zone``.

    ``from_utc_timestamp`` is about five times faster than ``convert_timezone``, but exact only in
    a UTC session. The condition is constant-folded, so the optimizer keeps only one branch.
    """
    utc_time = to_column(utc_time)
    return when(
        expr("current_timezone() IN ('UTC', 'Etc/UTC', 'GMT')"),
        from_utc_timestamp(utc_time, zone).cast("timestamp_ntz"),
    ).otherwise(convert_timezone(lit("UTC"), lit(zone), utc_time))


def hour_boundaries_between(start: Expression, end: Expression) -> Column:
    """Count the hour boundaries crossed from ``start`` to ``end``, so 10:59 to 11:01 gives 1.0."""
    start, end = to_column(start), to_column(end)
    return (datediff(end, start) * 24 + hour(end) - hour(start)).cast("double")


def whole_days_between(start: Expression, end: Expression) -> Column:
    """Return the days elapsed from ``start`` to ``end``, floored, so minus two minutes gives -1."""
    start, end = to_column(start), to_column(end)
    calendar_days = datediff(end, start)
    is_last_day_partial = start + make_dt_interval(calendar_days) > end
    return calendar_days - is_last_day_partial.cast("bigint")


def seconds_between(start: Expression, end: Expression) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return (to_column(end) - to_column(start)).cast("decimal(20,6)").cast("double")


def weekday_from_sunday(timestamp: Expression) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(to_column(timestamp)) - 1


def week_start(timestamp: Expression) -> Column:
    """Return the Monday of the week as a date."""
    return trunc(to_column(timestamp).cast("date"), "week")


def month_start(timestamp: Expression) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_column(timestamp).cast("date"), "month")
