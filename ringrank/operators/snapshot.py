"""Call features and labels, and the lead snapshot: each lead's latest call with its history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringrank.config import Rules
from ringrank.functions.columns import to_column, named
from ringrank.operators import history
from ringrank.operators.attribution import closing_calls
from ringrank.operators.calls import resolve_calls
from ringrank.operators.joins import lookup_join
from ringrank.operators.leads import (
    classify_channel,
    join_leads,
    purchases,
    with_lead_attributes,
)
from ringrank.sources.schemas import CALL_FEATURE_SCHEMA, column_names
from ringrank.sources.tables import Sources

# The call fact columns needed to compute all call-derived features.
LEAD_CALL_SCHEMA = (
    "call_id bigint, contact_id bigint, call_created_at timestamp_ntz, "
    "contact_created_at timestamp_ntz, is_inbound int, is_answered int, talk_duration int, cc90 int"
)
LEAD_CALL_COLUMNS = column_names(LEAD_CALL_SCHEMA)
CALL_FEATURE_COLUMNS = column_names(CALL_FEATURE_SCHEMA)


def get_active_lead_calls(sources: Sources, *extra_cols: str) -> DataFrame:
    """Return the calls of active leads, selecting ``LEAD_CALL_COLUMNS`` and ``extra_cols``."""
    return (
        resolve_calls(sources)
        .filter("is_active")
        .selectExpr(*LEAD_CALL_COLUMNS, *extra_cols)
    )


def get_latest_calls(calls_df: DataFrame, with_predecessor: bool = False) -> DataFrame:
    """Return each contact's highest-id call, with the history columns a ``Timeline`` would add.

    The final value of a running aggregate equals a plain group aggregate, so no window is needed
    and hot keys benefit from map-side aggregation. Only ``prior_cc90s`` depends on which call is
    the latest, so only CC90 calls are joined back to it. ``calls_df`` is read more than once and
    should be materialized.

    Args:
        with_predecessor: Add ``last_call_cc90``, the outcome of the call before the latest. This
            requires joining back all calls and is not needed for scoring.
    """
    latest_call_cols = (
        "call_created_at",
        "contact_created_at",
        "is_inbound",
        "talk_duration",
        "cc90",
    )
    agg_exprs = {
        "call_id": "max(call_id)",
        **{name: f"max_by({name}, call_id)" for name in latest_call_cols},
        "attempt_ord": "count(*)",
        "previous_attempts": "count(*)",
        "total_connects": "sum(is_answered)",
        "total_inbounds": "sum(is_inbound)",
        "cumulative_talktime_secs": "sum(talk_duration)",
        "last_cc90_timestamp": f"max_by(call_created_at, {history.TIMED_CC90_ID})",
        "first_call": "named_struct('call_created_at', min_by(call_created_at, call_id))",
        "last_outbound_at": "max(if(is_inbound = 0, call_created_at, NULL))",
    }
    latest_df = calls_df.groupBy("contact_id").agg(
        *named(latest_id="max(call_id)", latest_at="max_by(call_created_at, call_id)")
    )

    def aggregate_with_prior_cc90s(df: DataFrame, **aggregates: str) -> DataFrame:
        prior_cc90s_expr = "sum(if(cc90 = 1 AND call_created_at < latest_at, 1, NULL))"
        joined_df = lookup_join(df, latest_df, "contact_id", spread_by="call_id")
        return joined_df.groupBy("contact_id").agg(
            *named(**aggregates, prior_cc90s=prior_cc90s_expr)
        )

    if with_predecessor:
        previous_cc90_expr = "max_by(cc90, if(call_id < latest_id, call_id, NULL))"
        return aggregate_with_prior_cc90s(
            calls_df, **agg_exprs, last_call_cc90=previous_cc90_expr
        )
    totals_df = calls_df.groupBy("contact_id").agg(*named(**agg_exprs))
    return join_leads(
        totals_df, aggregate_with_prior_cc90s(calls_df.filter("cc90 = 1"))
    )


def derive_call_features(calls_df: DataFrame, rules: Rules) -> DataFrame:
    """Derive call features from calls enriched with history columns and lead attributes."""
    if rules.tag_fanout:
        calls_df = history.apply_tag_fanout(calls_df)
    feature_exprs = {
        "date_call": "call_created_at",
        "date_contact": "contact_created_at",
        "hrs_response_weblead": history.response_hours(),
        "lead_age": "lead_age_at_call",
        "total_talktime_mins": "cumulative_talktime_secs / 60",
        "talk_duration_mins": "talk_duration / 60",
        # Integer division: the result is 1 only if every call so far was inbound.
        "percent_inbounds": "total_inbounds div attempt_ord",
        "frequency_cc90s": "if(lead_age_at_call > 0, prior_cc90s / (lead_age_at_call / 24), 0D)",
    }
    return calls_df.withColumns(history.calendar_and_age()).withColumns(
        {name: to_column(expression) for name, expression in feature_exprs.items()}
    )


def build_lead_states(
    calls_df: DataFrame, sources: Sources, with_predecessor: bool = False
) -> DataFrame:
    """Build the lead snapshot from ``get_latest_calls``, without channel class or labels."""
    latest_df = get_latest_calls(calls_df, with_predecessor)
    return derive_call_features(with_lead_attributes(latest_df, sources), sources.rules)


def with_lead_outcomes(
    leads_df: DataFrame, facts_df: DataFrame, sources: Sources
) -> DataFrame:
    """Add the channel class, account and closing call to leads that already have lead attributes.

    ``facts_df`` must include the CC90s of inactive contacts, which are also attribution candidates.
    """
    accounts_df = purchases(sources).select("contact_id", "client_id")
    return classify_channel(
        join_leads(leads_df, accounts_df, closing_calls(facts_df, sources)), sources
    )


def project_call_features(calls_df: DataFrame) -> DataFrame:
    """Label enriched calls with their lead's outcome and select ``CALL_FEATURE_COLUMNS``."""
    labelled_df = calls_df.selectExpr(
        "*",
        "int(call_id <=> closing_call_id) AS closed_that_call",
        "int(client_id IS NOT NULL) AS closed_ever",
    )
    return labelled_df.selectExpr(*CALL_FEATURE_COLUMNS)
