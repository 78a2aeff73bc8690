"""Feature tables per call and per lead, for current scoring and as point-in-time history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first, expr

from ringrank.functions.clock import (
    resolve_local_time,
    timestamp_ntz_lit,
    weekday_from_sunday,
)
from ringrank.functions.columns import named
from ringrank.operators import history, snapshot
from ringrank.operators.audit import deduplicate_with_counts, audit_contact_ids
from ringrank.operators.calls import resolve_calls
from ringrank.operators.features import (
    FEATURES,
    LABELS,
    STATE_COLUMNS,
    features_at,
    compute_features_at,
)
from ringrank.operators.leads import active_leads, with_lead_attributes
from ringrank.operators.scoring import build_lead_features
from ringrank.operators.timeline import WindowFrame, previous_non_null, total
from ringrank.sources.models import ID_COLUMNS
from ringrank.sources.tables import Location, Sources
from ringrank.storage.scratch import materialize

FILLED_METRICS = (
    "hrs_response_weblead",
    "frequency_cc90s",
    "total_connects",
    "total_inbounds",
    "total_talktime_mins",
    "last_call_cc90",
    "prior_cc90s",
    "last_cc90_timestamp",
)


def call_features(spark: SparkSession, location: Location) -> DataFrame:
    """Build features and outcome labels for every call of every active lead."""
    sources = Sources.at(spark, location)
    facts = _get_labelling_facts(sources)
    leads = with_lead_attributes(active_leads(sources), sources)
    call_history = history.with_history(
        facts.filter("is_active"),
        snapshot.with_lead_outcomes(leads, facts, sources),
        **history.running_totals(),
        **history.recency_measures(),
        **history.first_call_measures(),
    )
    return snapshot.project_call_features(
        snapshot.derive_call_features(call_history, sources.rules)
    )


def lead_snapshot(spark: SparkSession, location: Location) -> DataFrame:
    """Return each active lead's highest-id row of ``call_features``, most recently called first."""
    return build_unsorted_snapshot(Sources.at(spark, location)).orderBy(
        desc_nulls_first("date_call"), "contact_id"
    )


def scoring_features(
    spark: SparkSession, location: Location, as_of: datetime | None = None
) -> DataFrame:
    """Build the model dataset: two ids, the 19 features of a call at ``as_of``, and three labels.

    Deduplicates the snapshot and logs the duplicate row counts, along with the null and duplicate
    contact id counts.
    """
    sources = Sources.at(spark, location)
    required_columns = dict.fromkeys((*STATE_COLUMNS, *LABELS))
    states = build_unsorted_snapshot(sources).selectExpr(*required_columns)
    deduplicated = materialize(deduplicate_with_counts(states))
    audit_contact_ids(deduplicated)
    features = features_at(
        deduplicated, timestamp_ntz_lit(resolve_local_time(as_of, sources.rules.zone))
    )
    return features.selectExpr(*ID_COLUMNS, *FEATURES, *LABELS)


def filled_lead_metrics(spark: SparkSession, location: Location) -> DataFrame:
    """Return each lead's engagement metrics with nulls imputed, and the count of imputed values."""
    sources = Sources.at(spark, location)
    calls = materialize(snapshot.get_active_lead_calls(sources))
    states = snapshot.build_lead_states(calls, sources, with_predecessor=True)
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in FILLED_METRICS)
    return compute_features_at(
        states.selectExpr("*", f"{null_count_expr} AS filled_values")
    ).selectExpr(
        "contact_id",
        *FILLED_METRICS,
        "prior_cc90s / attempt_ord AS percent_cc90s",
        "filled_values",
    )


def next_call_features(spark: SparkSession, location: Location) -> DataFrame:
    """Return point-in-time features as of just before each past outbound call, with its outcome."""
    examples = build_historical_call_features(Sources.at(spark, location))
    return examples.selectExpr("call_id", "contact_id", "date_call", *FEATURES, "cc90")


def build_unsorted_snapshot(sources: Sources) -> DataFrame:
    """Build ``lead_snapshot`` without the final sort."""
    facts = _get_labelling_facts(sources)
    states = snapshot.build_lead_states(
        facts.filter("is_active"), sources, with_predecessor=True
    )
    labelled = snapshot.with_lead_outcomes(states, facts, sources)
    return snapshot.project_call_features(labelled).selectExpr("*", "1 AS rn")


def build_current_features(sources: Sources, as_of: datetime) -> DataFrame:
    """Build the features of ``scoring_features`` without the cost of computing labels."""
    return build_lead_features(
        materialize(snapshot.get_active_lead_calls(sources)), sources, as_of
    )


def build_historical_call_features(
    sources: Sources, calls: DataFrame | None = None
) -> DataFrame:
    """Build ``next_call_features``, plus each call's ``is_answered`` and ``talk_duration``.

    Every measure covers only calls with a lower id, which prevents target leakage.
    That includes ``prior_cc90s``, which is ordered by id here rather than by time.

    Args:
        calls: The materialized result of ``get_active_lead_calls``, if already available.
    """
    if calls is None:
        calls = materialize(snapshot.get_active_lead_calls(sources))
    prior_history = history.timeline_by_call_id(calls).scan(
        attach=with_lead_attributes(active_leads(sources), sources),
        predecessor=previous_non_null("struct(cc90, contact_created_at)"),
        previous_attempts=total("1", WindowFrame.BEFORE),
        total_connects=total("is_answered", WindowFrame.BEFORE),
        total_inbounds=total("is_inbound", WindowFrame.BEFORE),
        earlier_cc90s=total("cc90", WindowFrame.BEFORE),
        cumulative_talktime_secs=total("talk_duration", WindowFrame.BEFORE),
        last_cc90_timestamp=previous_non_null(history.CC90_TIME),
    )
    if sources.rules.tag_fanout:
        prior_history = history.apply_tag_fanout(prior_history)
    created_at_col = "predecessor.contact_created_at"
    states = prior_history.filter(
        f"is_inbound = 0 AND call_created_at IS NOT NULL AND {created_at_col} IS NOT NULL"
    ).select(
        expr("* EXCEPT (cc90)"),
        *named(
            outcome="cc90",
            cc90="predecessor.cc90",
            prior_cc90s="earlier_cc90s - predecessor.cc90",
            total_talktime_mins="cumulative_talktime_secs / 60",
            date_call="call_created_at",
            date_contact=created_at_col,
            hr_contact_created=f"hour({created_at_col})",
            dow_contact_created=weekday_from_sunday(created_at_col),
        ),
    )
    return features_at(states, "date_call").selectExpr(
        "call_id",
        "contact_id",
        "date_call",
        *FEATURES,
        "outcome AS cc90",
        "is_answered",
        "talk_duration",
    )


def _get_labelling_facts(sources: Sources) -> DataFrame:
    """Return active leads' calls and all CC90s, as sales may be attributed to inactive contacts."""
    facts = resolve_calls(sources).filter("is_active OR cc90 = 1")
    return materialize(facts.selectExpr(*snapshot.LEAD_CALL_COLUMNS, "is_active"))
