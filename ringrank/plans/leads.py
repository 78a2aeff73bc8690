"""Per-lead tables that need no call data: status, channel, subject, form answers and profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringrank.functions.columns import named
from ringrank.functions.leads import FORM_LABELS, phone_lead_flag, subject_flags
from ringrank.operators import leads
from ringrank.sources.tables import Location, Sources


def contact_dimensions(spark: SparkSession, location: Location) -> DataFrame:
    """Build one row per contact: status, account, acquisition channel and advertised subject."""
    sources = Sources.at(spark, location)
    return leads.join_leads(
        _with_campaign(sources), leads.purchases(sources)
    ).selectExpr(
        "contact_id",
        "jurisdiction_id",
        "valid_lead",
        "contact_status_id",
        "contact_status",
        "client_id",
        "client_created_at",
        "int(client_id IS NOT NULL) AS client_closed_ever",
        "lead_source",
        "device",
        "subject_type",
        "subject",
    )


def lead_channel_class(spark: SparkSession, location: Location) -> DataFrame:
    """Classify each contact's acquisition channel as EW or GW, and flag phone leads."""
    sources = Sources.at(spark, location)
    return leads.classify_channel(_with_campaign(sources), sources).select(
        "contact_id",
        "channel_key",
        "ew_gw",
        "is_ew_lead",
        phone_lead_flag(sources.rules).alias("is_phone_lead"),
    )


def campaign_subject_flags(spark: SparkSession, location: Location) -> DataFrame:
    """Flag whether the subject advertised to each contact is test preparation or empty."""
    sources = Sources.at(spark, location)
    contacts = _with_campaign(sources)
    return contacts.select(
        "contact_id", "subject", *named(**subject_flags(sources.rules))
    )


def lead_form_fields(spark: SparkSession, location: Location) -> DataFrame:
    """Extract urgency, grade level and who needs the tutor from each contact's web form text."""
    return leads.contact_records(Sources.at(spark, location)).select(
        "contact_id", *FORM_LABELS
    )


def external_lead_profiles(spark: SparkSession, location: Location) -> DataFrame:
    """Return the profiles of recent, externally created leads, with their web visits."""
    return leads.profiles_with_visits(Sources.at(spark, location))


def _with_campaign(sources: Sources) -> DataFrame:
    return leads.join_leads(
        leads.contact_records(sources), leads.lead_campaigns(sources)
    )
