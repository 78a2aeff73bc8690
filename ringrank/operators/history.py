"""Window aggregates over each contact's call history.

History is ordered by call id, not by time: ids follow logging order, and some calls are logged
weeks late. ``previous_*`` and ``total_*`` values include the current call. ``prior_cc90s`` is the
exception to both rules: it is ordered by time and counts only strictly earlier calls.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import dayofmonth, expr, hour, weekofyear, when

from ringrank.config import Rules
from ringrank.functions.clock import (
    hour_boundaries_between,
    resolve_local_time,
    timestamp_ntz_lit,
    weekday_from_sunday,
)
from ringrank.functions.columns import named
from ringrank.operators.timeline import (
    WindowAggregate,
    WindowFrame,
    Timeline,
    max_over,
    last_non_null,
    min_over,
    previous_non_null,
    total,
)

RUNNING_TOTALS = (
    "previous_attempts",
    "total_connects",
    "total_inbounds",
    "previous_cc90s",
    "cumulative_talktime_secs",
)
CC90_TIME = "if(cc90 = 1, call_created_at, NULL)"
TIMED_CC90_ID = "if(cc90 = 1 AND call_created_at IS NOT NULL, call_id, NULL)"
_IS_ELIGIBLE_PRIOR_CC90 = (
    "cc90 = 1 AND contact_id IS NOT NULL AND call_created_at IS NOT NULL"
)


def timeline_by_call_id(facts: DataFrame) -> Timeline:
    """Build a per-contact timeline ordered by call id. ``facts`` should be materialized."""
    return Timeline(facts, "contact_id", ["call_id"])


def running_call_counts() -> dict[str, WindowAggregate]:
    """Return running counts of all calls, inbound calls and CC90s."""
    return {
        "attempt_ord": total("1"),
        "total_inbounds": total("is_inbound"),
        "previous_cc90s": total("cc90"),
    }


def ordinals() -> dict[str, Column]:
    """Derive each call's inbound, outbound and CC90 ordinals from ``running_call_counts``."""
    return {
        "ib_attempt_ordinal": expr("if(is_inbound = 1, total_inbounds, NULL)"),
        "ob_attempt_ordinal": expr(
            "if(is_inbound = 0, attempt_ord - total_inbounds, NULL)"
        ),
        "cc90_ordinal": expr("if(cc90 = 1, previous_cc90s, NULL)"),
    }


def running_totals() -> dict[str, WindowAggregate]:
    """Return ``running_call_counts`` plus the remaining ``RUNNING_TOTALS`` aggregates."""
    return {
        **running_call_counts(),
        "previous_attempts": total("1"),
        "total_connects": total("is_answered"),
        "cumulative_talktime_secs": total("talk_duration"),
    }


def recency_measures() -> dict[str, WindowAggregate]:
    """Return aggregates for the previous call's CC90 flag and the last CC90 timestamp so far."""
    return {
        "last_call_cc90": previous_non_null("cc90"),
        "last_cc90_timestamp": last_non_null(CC90_TIME),
    }


def lifetime_totals() -> dict[str, WindowAggregate]:
    """Return aggregates over all of a contact's calls; both CC90 values are null without a CC90."""
    return {
        "total_attempts": total("1", WindowFrame.WHOLE),
        "total_cc90s": total("if(cc90 = 1, 1, NULL)", WindowFrame.WHOLE),
        "last_cc90_call_id": max_over("if(cc90 = 1, call_id, NULL)", WindowFrame.WHOLE),
    }


def last_cc90_flag() -> Column:
    """Return 1 for a contact's final CC90, otherwise 0. Requires ``lifetime_totals``."""
    return expr("int(contact_id IS NOT NULL AND call_id <=> last_cc90_call_id)")


def first_call_measures() -> dict[str, WindowAggregate]:
    """Return an aggregate for the id and time of the contact's first call, as a struct."""
    return {"first_call": min_over("struct(call_id, call_created_at)")}


def response_hours() -> Column:
    """Count hour boundaries from a web lead's creation to its first call; null for phone leads.

    Requires ``first_call_measures``.
    """
    wait_hours = hour_boundaries_between(
        "contact_created_at", "first_call.call_created_at"
    )
    return when(expr("is_phone_lead = 0"), wait_hours)


def nullify_without_contact(*columns: str) -> dict[str, Column]:
    """Return the given columns, set to null for calls that have no contact."""
    return {name: expr(f"if(contact_id IS NULL, NULL, {name})") for name in columns}


def calendar_and_age() -> dict[str, Column]:
    """Return local calendar fields for the call and lead creation, plus lead age in hours."""
    return {
        "hr_call_made": hour("call_created_at"),
        "day_call_made": dayofmonth("call_created_at"),
        "dow_call_made": weekday_from_sunday("call_created_at"),
        "week_call_made": weekofyear("call_created_at"),
        "hr_contact_created": hour("contact_created_at"),
        "dow_contact_created": weekday_from_sunday("contact_created_at"),
        "lead_age_at_call": hour_boundaries_between(
            "contact_created_at", "call_created_at"
        ),
    }


def current_age(as_of: datetime, rules: Rules) -> Column:
    """Return the lead's age at ``as_of``, in hour boundaries crossed."""
    return hour_boundaries_between(
        "contact_created_at", timestamp_ntz_lit(resolve_local_time(as_of, rules.zone))
    )


def count_prior_cc90s(facts: DataFrame) -> DataFrame:
    """Add ``prior_cc90s``: the contact's count of strictly earlier CC90s, or null if none.

    Each CC90 emits a marker row (``tick = 1``) that sorts after all calls with the same timestamp.
    A running sum of the markers avoids a quadratic self-join, even with many tied timestamps.
    ``facts`` should be materialized.
    """
    exploded = facts.selectExpr(
        "*", f"explode(if({_IS_ELIGIBLE_PRIOR_CC90}, array(0, 1), array(0))) AS tick"
    )
    timeline = Timeline(exploded, "contact_id", ["call_created_at", "tick", "call_id"])
    return (
        timeline.scan(prior_cc90s=total("if(tick = 1, 1, NULL)"))
        .filter("tick = 0")
        .drop("tick")
    )


def with_history(
    facts: DataFrame, leads: DataFrame, **aggregates: WindowAggregate
) -> DataFrame:
    """Add ``aggregates`` in call id order, ``prior_cc90s`` in time order, and ``leads`` columns.

    For most contacts, all three share one shuffle. Only hot keys, which must be partitioned
    differently for the two sort orders, need a separate pass to count prior CC90s.
    """
    timeline = timeline_by_call_id(facts)
    regular_calls, hot_key_calls = timeline.split()
    calls = regular_calls.selectExpr(
        "*", "bigint(NULL) AS prior_cc90s", "false AS is_counted"
    )
    if hot_key_calls is not None:
        calls = calls.unionByName(
            count_prior_cc90s(hot_key_calls).selectExpr("*", "true AS is_counted")
        )
    prior_cc90s_expr = (
        f"sum(if({_IS_ELIGIBLE_PRIOR_CC90}, 1, NULL)) "
        "OVER (PARTITION BY {partition} ORDER BY call_created_at "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prior_in_place"
    )
    return timeline.scan(calls, leads, [prior_cc90s_expr], **aggregates).selectExpr(
        "* EXCEPT (prior_cc90s, is_counted, prior_in_place)",
        "if(is_counted, prior_cc90s, prior_in_place) AS prior_cc90s",
    )


def apply_tag_fanout(history: DataFrame) -> DataFrame:
    """Scale running totals as if each call appeared ``tag_rows`` times.

    The values match those of a call's last duplicate, whose preceding row is the same call.
    """
    existing_cols = set(history.columns)
    fanout_cols = {
        name: expr(f"{name} * greatest(tag_rows, 1)")
        for name in RUNNING_TOTALS
        if name in existing_cols
    }
    if "last_call_cc90" in existing_cols:
        fanout_cols["last_call_cc90"] = expr("if(tag_rows > 1, cc90, last_call_cc90)")
    return history.withColumns(fanout_cols)


def contact_totals(facts: DataFrame) -> DataFrame:
    """Aggregate lifetime counts and key timestamps for each contact that has calls."""
    return (
        facts.filter("contact_id IS NOT NULL")
        .groupBy("contact_id")
        .agg(
            *named(
                calls="count(*)",
                connects="sum(is_answered)",
                cc90s="sum(cc90)",
                last_cc90_call_id="max(if(cc90 = 1, call_id, NULL))",
                first_cc90_at=f"min({CC90_TIME})",
                last_outbound_at="max(if(is_inbound = 0, call_created_at, NULL))",
            )
        )
    )
