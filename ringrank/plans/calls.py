"""Call-level tables, from the base fact table to the master call history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringrank.functions.columns import named
from ringrank.functions.leads import phone_lead_flag
from ringrank.operators import history, leads
from ringrank.operators.attribution import (
    CONVERSATION_COLUMNS,
    attribute_sales,
    closing_calls,
)
from ringrank.operators.calls import (
    CALL_DETAILS,
    FACT_COLUMNS,
    cc90_calls,
    classify_dialer,
    expand_legs,
    resolve_calls,
)
from ringrank.sources.tables import Location, Sources
from ringrank.storage.scratch import materialize

CALL_HISTORY_COLUMNS = (
    FACT_COLUMNS
    + (
        "auto_1_manual_2 total_connects total_inbounds previous_attempts previous_cc90s "
        "cumulative_talktime_secs last_call_cc90 last_cc90_timestamp jurisdiction_id date_call "
        "date_contact hr_call_made day_call_made dow_call_made week_call_made hr_contact_created "
        "dow_contact_created lead_age_at_call lead_age_current valid_lead contact_status "
        "contact_status_id connects lead_source is_phone_lead hrs_response_weblead device ew_gw "
        "subject_type subject client_id client_created_at attempt_ord ib_attempt_ordinal "
        "ob_attempt_ordinal cc90_ordinal prior_cc90s last_cc90 client_closed_ever "
        "client_closed_this_call how_soon grade_level who_needs_tutor total_cc90s total_attempts"
    ).split()
)


def materialize_facts(
    sources: Sources, *columns: str, where: str = "true"
) -> DataFrame:
    """Materialize the ids and the given fact columns for plans that read them repeatedly."""
    facts_df = resolve_calls(sources).filter(where)
    return materialize(facts_df.selectExpr("call_id", "contact_id", *columns))


def materialize_cc90_calls(sources: Sources) -> DataFrame:
    """Materialize CC90 calls with only the columns needed for attribution."""
    return materialize(cc90_calls(sources).selectExpr(*CONVERSATION_COLUMNS))


def call_facts(spark: SparkSession, location: Location) -> DataFrame:
    """Return one row per countable call, with its contact, talk time and CC90 flag."""
    return resolve_calls(Sources.at(spark, location), CALL_DETAILS).selectExpr(
        *FACT_COLUMNS
    )


def call_legs(spark: SparkSession, location: Location) -> DataFrame:
    """Return leg-level rows for tracing how each call's contact and CC90 flag were derived."""
    return expand_legs(Sources.at(spark, location))


def dialer_classification(spark: SparkSession, location: Location) -> DataFrame:
    """Classify each logged call as 1 if placed solely by the auto-dialer and 2 otherwise."""
    return classify_dialer(Sources.at(spark, location))


def call_ordinals(spark: SparkSession, location: Location) -> DataFrame:
    """Number each call within its contact's history: overall, by direction and among CC90s.

    Calls with a null ``contact_id`` are numbered as a single group.
    """
    facts_df = materialize_facts(Sources.at(spark, location), "is_inbound", "cc90")
    counts_df = history.timeline_by_call_id(facts_df).scan(
        **history.running_call_counts()
    )
    return counts_df.select(
        "call_id", "contact_id", "attempt_ord", *named(**history.ordinals())
    )


def call_running_totals(spark: SparkSession, location: Location) -> DataFrame:
    """Compute per-contact running totals of attempts, connects, inbounds, CC90s and talk time."""
    sources = Sources.at(spark, location)
    facts_df = materialize_facts(
        sources, "is_inbound", "is_answered", "talk_duration", "cc90"
    )
    masked_totals = history.nullify_without_contact(*history.RUNNING_TOTALS)
    totals_df = history.timeline_by_call_id(facts_df).scan(**history.running_totals())
    return totals_df.select("call_id", "contact_id", *named(**masked_totals))


def tag_fanout_totals(spark: SparkSession, location: Location) -> DataFrame:
    """Compute running totals with tag fan-out, counting each call once per tag on its contact."""
    sources = Sources.at(spark, location)
    metric_cols = ("is_inbound", "is_answered", "talk_duration", "cc90")
    facts_df = materialize_facts(sources, *metric_cols, where="contact_id IS NOT NULL")
    totals_df = history.timeline_by_call_id(facts_df).scan(
        attach=leads.tag_counts(sources), **history.running_totals()
    )
    return history.apply_tag_fanout(totals_df).selectExpr(
        "call_id",
        "contact_id",
        "coalesce(tag_rows, 0) AS tag_rows",
        "attempt_ord",
        *history.RUNNING_TOTALS,
    )


def call_cc90_recency(spark: SparkSession, location: Location) -> DataFrame:
    """Return each call with the previous call's outcome and the contact's most recent CC90 time."""
    facts_df = materialize_facts(Sources.at(spark, location), "call_created_at", "cc90")
    recency_df = history.timeline_by_call_id(facts_df).scan(
        **history.recency_measures(), **history.lifetime_totals()
    )
    return recency_df.select(
        "call_id",
        "contact_id",
        *named(date_cc90=history.CC90_TIME),
        "last_call_cc90",
        "last_cc90_timestamp",
        history.last_cc90_flag().alias("last_cc90"),
    )


def prior_cc90_counts(spark: SparkSession, location: Location) -> DataFrame:
    """For each call, count the contact's CC90s with a strictly earlier local timestamp."""
    facts_df = materialize_facts(Sources.at(spark, location), "call_created_at", "cc90")
    return history.count_prior_cc90s(facts_df).select(
        "call_id", "contact_id", "call_created_at", "prior_cc90s"
    )


def call_calendar_ages(
    spark: SparkSession, location: Location, as_of: datetime | None = None
) -> DataFrame:
    """Return local call and lead calendar fields, plus lead age at call time and at ``as_of``."""
    sources = Sources.at(spark, location)
    current_age = history.current_age(as_of, sources.rules)
    output_cols = named(**history.calendar_and_age(), lead_age_current=current_age)
    return resolve_calls(sources).select("call_id", *output_cols)


def first_response_hours(spark: SparkSession, location: Location) -> DataFrame:
    """Return the hours from a web lead's creation to its first call, repeated on all its calls."""
    sources = Sources.at(spark, location)
    facts_df = materialize_facts(sources, "call_created_at", "contact_created_at")
    origins_df = leads.lead_origins(sources).select("contact_id", "lead_source")
    return (
        history.timeline_by_call_id(facts_df)
        .scan(attach=origins_df, **history.first_call_measures())
        .withColumn("is_phone_lead", phone_lead_flag(sources.rules))
        .select(
            "call_id",
            "contact_id",
            *named(
                first_call_id="if(contact_id IS NULL, NULL, first_call.call_id)",
                hrs_response_weblead=history.response_hours(),
            ),
        )
    )


def contact_call_totals(spark: SparkSession, location: Location) -> DataFrame:
    """Return lifetime attempt and CC90 counts and the last CC90 for each contact with calls."""
    return history.contact_totals(
        resolve_calls(Sources.at(spark, location))
    ).selectExpr(
        "contact_id",
        "calls AS total_attempts",
        "nullif(cc90s, 0) AS total_cc90s",
        "last_cc90_call_id",
    )


def sale_attribution(spark: SparkSession, location: Location) -> DataFrame:
    """Attribute each purchase to the last CC90 before it, across all contacts of the account."""
    sources = Sources.at(spark, location)
    return attribute_sales(materialize_cc90_calls(sources), sources).drop(
        "qualifying_cc90s"
    )


def call_history(
    spark: SparkSession, location: Location, as_of: datetime | None = None
) -> DataFrame:
    """Build the master call table: every countable call with its history, lead record and outcome.

    Calls of inactive contacts and calls without a contact are included. ``as_of`` only affects
    ``lead_age_current``; it does not filter the history.
    """
    sources = Sources.at(spark, location)
    resolved_df = resolve_calls(sources, CALL_DETAILS, with_dialer=True)
    facts_df = materialize(resolved_df.selectExpr(*FACT_COLUMNS, "auto_1_manual_2"))
    leads_df = leads.join_leads(
        leads.contact_records(sources).drop("date_contact"),
        leads.classify_channel(leads.lead_campaigns(sources), sources),
        leads.purchases(sources),
        closing_calls(facts_df, sources),
    )
    if sources.rules.tag_fanout:
        leads_df = leads.join_leads(leads_df, leads.tag_counts(sources))
    calls_df = history.with_history(
        facts_df,
        leads_df,
        **history.running_totals(),
        **history.recency_measures(),
        **history.lifetime_totals(),
        **history.first_call_measures(),
    )
    calls_df = calls_df.select(
        "*",
        *named(
            **history.ordinals(),
            **history.calendar_and_age(),
            lead_age_current=history.current_age(as_of, sources.rules),
            last_cc90=history.last_cc90_flag(),
            is_phone_lead=phone_lead_flag(sources.rules),
            date_call="call_created_at",
            date_contact="contact_created_at",
            connects="string(is_answered)",
            client_closed_ever="int(client_id IS NOT NULL)",
            client_closed_this_call="int(call_id <=> closing_call_id)",
        ),
    )
    if sources.rules.tag_fanout:
        calls_df = history.apply_tag_fanout(calls_df)
    masked_totals = history.nullify_without_contact(
        *history.RUNNING_TOTALS, "total_cc90s", "total_attempts"
    )
    return calls_df.withColumns(
        {**masked_totals, "hrs_response_weblead": history.response_hours()}
    ).selectExpr(*CALL_HISTORY_COLUMNS)
