"""Column expressions for the call, originator and dial logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, length, regexp_replace, when

from ringrank.config import INBOUND, OUTBOUND, Rules

MIN_PHONE_DIGITS = 7


def is_countable(rules: Rules) -> Column:
    """Match inbound and outbound sales calls that have a result and were not discarded."""
    return expr(
        f"call_type IN ({INBOUND}, {OUTBOUND}) AND call_result != {rules.discarded_result}"
    ) & col("line_type").isin(*rules.line_types)


def screening_status(rules: Rules) -> Column:
    """Return ``kept`` for a countable call, otherwise the first matching rejection reason."""
    return (
        when(is_countable(rules), "kept")
        .when(
            expr(f"call_type IS NULL OR call_type NOT IN ({INBOUND}, {OUTBOUND})"),
            "bad_type",
        )
        .when(expr("call_result IS NULL"), "no_result")
        .when(expr(f"call_result = {rules.discarded_result}"), "discarded")
        .otherwise("other_line")
    )


def is_answered(rules: Rules) -> Column:
    """Match answered calls."""
    return col("call_result").isin(*rules.answered_results)


def is_long_leg(rules: Rules) -> Column:
    """Match connected dial legs whose talk time meets the CC90 threshold."""
    return expr(
        f"dial_result = {rules.connected_result} AND talk_duration >= {rules.cc90_seconds}"
    )


def is_dialer(rules: Rules) -> Column:
    """Match originator rows that belong to an auto-dialler user."""
    return expr("originator_type = 'User'") & col("originator_id").isin(
        *rules.dialer_users
    )


def external_phone_number() -> Column:
    """Normalize the external party's phone number to digits; null if withheld or too short."""
    number = expr(f"if(call_type = {INBOUND}, caller_id, dialed_number)")
    digits = regexp_replace(number, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)
