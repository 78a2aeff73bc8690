"""Conversion reports on reached leads (with a CC90) and closed leads (with an account)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, try_divide

from ringrank.functions.clock import week_start, whole_days_between
from ringrank.functions.columns import named
from ringrank.functions.leads import FORM_LABELS, phone_lead_flag
from ringrank.operators import history, leads
from ringrank.operators.calls import resolve_calls
from ringrank.operators.joins import lookup_join
from ringrank.plans.calls import materialize_facts
from ringrank.sources.tables import Location, Sources

# Response time bands, mapped to their inclusive upper bound in hours until the first call.
RESPONSE_BANDS = {"negative": -1, "0": 0, "1": 1, "2-4": 4, "5-24": 24, "25-72": 72}
SLOWEST_BAND = "73+"

LEAD_ATTRIBUTES = (*FORM_LABELS, "subject", "device", "browser_name", "first_page")


def speed_to_lead_conversion(spark: SparkSession, location: Location) -> DataFrame:
    """Compute reach and close rates of web leads, grouped by hours until the first call."""
    sources = Sources.at(spark, location)
    first_calls = (
        resolve_calls(sources)
        .filter("contact_id IS NOT NULL")
        .groupBy("contact_id")
        .agg(
            *named(
                first_call="named_struct('call_created_at', min_by(call_created_at, call_id))",
                contact_created_at="min_by(contact_created_at, call_id)",
                cc90s="sum(cc90)",
            )
        )
    )
    band_cases = " ".join(
        f"WHEN waited <= {max_hours} THEN '{band}'"
        for band, max_hours in RESPONSE_BANDS.items()
    )
    return (
        leads.join_leads(
            first_calls, leads.lead_origins(sources), leads.purchases(sources)
        )
        .withColumn("is_phone_lead", phone_lead_flag(sources.rules))
        .withColumn("waited", history.response_hours())
        .filter("waited IS NOT NULL")
        .groupBy(*named(response_band=f"CASE {band_cases} ELSE '{SLOWEST_BAND}' END"))
        .agg(*_conversion_metrics())
    )


def channel_funnel(spark: SparkSession, location: Location) -> DataFrame:
    """Build the lead-to-purchase funnel per channel, with class subtotals and a grand total."""
    sources = Sources.at(spark, location)
    channels = leads.classify_channel(leads.lead_campaigns(sources), sources)
    return (
        leads.join_leads(_build_lead_outcomes(sources), channels)
        .rollup("ew_gw", "lead_source")
        .agg(
            *named(
                grain="CASE grouping_id() WHEN 0 THEN 'source' WHEN 1 THEN 'class' ELSE 'all' END",
                leads="count(*)",
                valid_leads="count_if(valid_lead = 1)",
                called="count(calls)",
                connected="count_if(connects > 0)",
                reached="count_if(cc90s > 0)",
                closed="count(client_id)",
                accounts="count(DISTINCT client_id)",
            )
        )
        .filter("leads > 0")
        .selectExpr("grain", "* EXCEPT (grain)", "closed / leads AS close_rate")
    )


def lead_attribute_conversion(spark: SparkSession, location: Location) -> DataFrame:
    """Compute reach and close rates of valid leads per ``LEAD_ATTRIBUTES`` column and value."""
    sources = Sources.at(spark, location)
    visits = leads.profiles_with_visits(sources).selectExpr(
        "contact_id",
        "browser_name",
        "substring_index(first_page, '?', 1) AS first_page",
    )
    return (
        leads.join_leads(
            _build_lead_outcomes(sources), leads.lead_campaigns(sources), visits
        )
        .filter("valid_lead = 1")
        .unpivot(
            ["cc90s", "client_id"],
            list(LEAD_ATTRIBUTES),
            "attribute",
            "attribute_value",
        )
        .groupBy("attribute", "attribute_value")
        .agg(*_conversion_metrics())
    )


def tag_call_outcomes(spark: SparkSession, location: Location) -> DataFrame:
    """Count calls and purchases per tag; ``close_lift`` is relative to the overall close rate."""
    sources = Sources.at(spark, location)
    contact_tags = (
        leads.contact_taggings(sources).filter("tag_id IS NOT NULL").distinct()
    )
    buyer_count, contact_count = (
        df.select(count("*")).scalar()
        for df in (leads.purchases(sources), sources["contacts"])
    )
    return (
        contact_tags.join(_build_lead_outcomes(sources), "contact_id")
        .groupBy("tag_id")
        .agg(
            *named(
                leads="count(*)",
                calls="coalesce(sum(calls), 0)",
                cc90s="coalesce(sum(cc90s), 0)",
                closed="count(client_id)",
            )
        )
        .withColumn(
            "close_lift",
            try_divide(expr("closed / leads"), buyer_count / contact_count),
        )
    )


def cohort_conversion(spark: SparkSession, location: Location) -> DataFrame:
    """Count valid leads reached within 1, 7 and 30 days and closed within 30, per weekly cohort."""

    def count_within_days(timestamp_col: str, days: int) -> str:
        return f"count_if({timestamp_col} < date_contact + INTERVAL {days * 24} HOURS)"

    return (
        _build_lead_outcomes(Sources.at(spark, location))
        .filter("valid_lead = 1 AND date_contact IS NOT NULL")
        .groupBy(week_start("date_contact").alias("cohort_week"))
        .agg(
            *named(
                leads="count(*)",
                **{
                    f"reached_{days}d": count_within_days("first_cc90_at", days)
                    for days in (1, 7, 30)
                },
                closed_30d=count_within_days("sold_at", 30),
            )
        )
    )


def effort_to_close(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the calls, talk time and days to close each account, across all its contacts."""
    sources = Sources.at(spark, location)
    fact_columns = ("call_created_at", "talk_duration", "cc90")
    facts = materialize_facts(sources, *fact_columns, where="contact_id IS NOT NULL")
    presale_totals = (
        lookup_join(facts, leads.purchases(sources), "contact_id")
        .filter("call_created_at <= sold_at")
        .groupBy("client_id")
        .agg(
            *named(
                calls="count(*)",
                cc90s="sum(cc90)",
                talk_secs="sum(talk_duration)",
                first_call_at="min(call_created_at)",
            )
        )
    )
    contact_counts = (
        sources["contacts"].groupBy("client_id").agg(*named(contacts="count(*)"))
    )
    return (
        leads.client_accounts(sources)
        .select("client_id", "sold_at")
        .join(contact_counts, "client_id", "left")
        .join(presale_totals, "client_id", "left")
        .fillna(0, ["contacts", "calls", "cc90s", "talk_secs"])
        .withColumn("days_to_close", whole_days_between("first_call_at", "sold_at"))
    )


def _build_lead_outcomes(sources: Sources) -> DataFrame:
    """Join every contact to its call totals and purchase, leaving nulls where it has none."""
    call_totals = history.contact_totals(resolve_calls(sources))
    return leads.join_leads(
        leads.contact_records(sources), call_totals, leads.purchases(sources)
    )


def _conversion_metrics() -> list[Column]:
    return named(
        leads="count(*)",
        reached="count_if(cc90s > 0)",
        closed="count(client_id)",
        reach_rate="count_if(cc90s > 0) / count(*)",
        close_rate="count(client_id) / count(*)",
    )
