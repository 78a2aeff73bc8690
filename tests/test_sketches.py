"""Estimates stay within their stated error of the exact values."""

import bisect
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ringrank.definitions import sql_definition
from ringrank.plans.queues import approx_score_cutoffs
from ringrank.plans.sketches import (
    approx_frequent_callers,
    approx_rolling_reach,
    approx_talk_quantiles,
)
from tests.support import AS_OF, collect_by_key, run_sql, sample_folder


@pytest.fixture(params=["odd rows", "sample"])
def location(request, messy):
    return messy if request.param == "odd rows" else sample_folder("sf0.01")


def is_within_rank_error(sorted_values, value, quantile, error):
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    tolerance = error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_rolling_reach(spark, location):
    facts_by_date = defaultdict(list)
    for fact in run_sql(sql_definition("call_facts"), location).to_pylist():
        if fact["contact_id"] is not None and fact["call_created_at"]:
            facts_by_date[fact["call_created_at"].date()].append(fact)
    actual = approx_rolling_reach(spark, location).collect()
    assert sorted(row.call_date for row in actual) == sorted(facts_by_date)
    for row in actual:
        dates = (row.call_date - timedelta(days=offset) for offset in range(28))
        window_facts = [fact for day in dates for fact in facts_by_date.get(day, [])]
        called = {fact["contact_id"] for fact in window_facts}
        reached = {fact["contact_id"] for fact in window_facts if fact["cc90"]}
        assert row.calls == len(window_facts)
        assert row.contacts_called == pytest.approx(len(called), rel=0.05, abs=2)
        assert row.contacts_reached == pytest.approx(len(reached), rel=0.05, abs=2)


def test_talk_quantiles(spark, location):
    groups = defaultdict(list)
    for fact in run_sql(sql_definition("call_facts"), location).to_pylist():
        if (
            fact["is_answered"]
            and fact["talk_duration"] is not None
            and fact["talk_duration"] >= 0
        ):
            groups[fact["provider"], fact["is_inbound"]].append(fact["talk_duration"])
    actual = approx_talk_quantiles(spark, location).collect()
    assert len(actual) == len(groups)
    for row in actual:
        durations = sorted(groups[row.provider, row.is_inbound])
        assert row.calls == len(durations)
        assert row.calls_90_plus == sum(seconds >= 90 for seconds in durations)
        for value, quantile in zip(row[-4:], (0.25, 0.5, 0.9, 0.99), strict=True):
            assert is_within_rank_error(durations, value, quantile, error=0.005)


def test_frequent_callers(spark, location):
    distinct_inbound_sql = (
        "SELECT DISTINCT id, caller_id FROM v_call_logs WHERE call_type = 1"
    )
    inbound = run_sql(distinct_inbound_sql, location)
    counts = Counter(filter(None, inbound["caller_id"].to_pylist()))
    assert collect_by_key(
        approx_frequent_callers(spark, location), "caller_id", "estimated_calls"
    ) == {
        caller_id: calls
        for caller_id, calls in counts.items()
        if calls >= 0.0015 * counts.total()
    }


def test_score_cutoffs(spark, location):
    scores = sorted(
        run_sql(sql_definition("score_leads"), location)["score_final"].to_pylist()
    )
    actual = sorted(approx_score_cutoffs(spark, location, as_of=AS_OF).collect())
    assert [row[:2] for row in actual] == [
        (percentile, len(scores)) for percentile in range(1, 100)
    ]
    for row in actual:
        assert is_within_rank_error(
            scores, row.cutoff, row.score_percentile / 100, error=0.001
        )
