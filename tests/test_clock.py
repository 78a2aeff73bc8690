"""Tests that wall-clock arithmetic matches Python's regardless of the session time zone."""

from datetime import datetime, timedelta

import pytest

from ringrank.functions import clock
from ringrank.functions.scores import round_score
from ringrank.sources.literals import create_literal_df
from tests.support import session_settings

# Timestamps in and around the DST gaps and overlaps in North America and Europe.
TIMESTAMPS = [
    base + timedelta(minutes=minutes, microseconds=minutes % 2)
    for base in (datetime(2023, 3, 12), datetime(2023, 3, 26), datetime(2023, 11, 5))
    for minutes in range(0, 600, 59)
] + [datetime(1900, 1, 1, 12), datetime(2024, 12, 30, 23, 59, 59, 999_999)]


@pytest.mark.parametrize("session_zone", ["UTC", "America/Chicago", "Europe/Berlin"])
def test_clock_functions_match_python_datetime(spark, session_zone):
    pairs = [(start, end) for start in TIMESTAMPS for end in TIMESTAMPS]
    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        actual = (
            create_literal_df(spark, pairs, "a timestamp_ntz, b timestamp_ntz")
            .select(
                clock.to_local_time("a", "America/Chicago"),
                clock.hour_boundaries_between("a", "b"),
                clock.whole_days_between("a", "b"),
                clock.seconds_between("a", "b"),
                clock.weekday_from_sunday("a"),
                clock.week_start("a"),
            )
            .collect()
        )

    def truncate_to_hour(timestamp):
        return timestamp.replace(minute=0, second=0, microsecond=0)

    assert [tuple(row) for row in actual] == [
        (
            clock.resolve_local_time(a, "America/Chicago"),
            (truncate_to_hour(b) - truncate_to_hour(a)) / timedelta(hours=1),
            (b - a).days,
            (b - a).total_seconds(),
            a.isoweekday() % 7,
            a.date() - timedelta(days=a.weekday()),
        )
        for a, b in pairs
    ]


def test_round_score_rounds_half_to_even(spark):
    midpoints = [(points + 0.5) / 1e5 for points in range(0, 100_000, 997)]
    df = create_literal_df(spark, [(value,) for value in midpoints], "p double")
    actual = [row[0] for row in df.select(round_score("p")).collect()]
    assert actual == [round(value * 1e5) / 1e5 for value in midpoints]
