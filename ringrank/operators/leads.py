"""One-row-per-lead tables: status, purchase, acquisition channel, profile and tags.

Joining these to each other first means the large calls table is joined only once. The lookups
have no broadcast hint: Spark broadcasts them based on their size, and falls back to a
skew-tolerant shuffle join if they exceed the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from ringrank.functions.clock import to_local_time
from ringrank.functions.columns import flag, named
from ringrank.functions.leads import (
    channel_key,
    form_answers,
    is_active,
    phone_lead_flag,
    subject_flags,
)
from ringrank.operators.joins import lookup_join
from ringrank.sources.tables import Sources

DEFAULT_CHANNEL_CLASS = "GW"
IS_CONTACT_TAGGING = "taggable_type = 'Contact'"

# Defaults for missing profiles and null profile fields. Models are trained on these values.
PROFILE_DEFAULTS = {
    "latitude": -200.0,
    "longitude": -200.0,
    "tags_name": "None",
    "lead_source_roll_up": "None",
    "created_internally": 0,
    "requested_specific_tutor": 0,
    "is_email_id_given": 0,
}


def contact_records(sources: Sources) -> DataFrame:
    """Return each contact's base columns, local creation time and parsed form answers."""
    return sources["contacts"].select(
        *named(
            contact_id="id",
            date_contact=to_local_time("created_at", sources.rules.zone),
        ),
        "jurisdiction_id",
        "valid_lead",
        "contact_status_id",
        "contact_status",
        *named(**form_answers()),
    )


def active_leads(sources: Sources) -> DataFrame:
    """Return the contact id and jurisdiction of every valid, active lead."""
    active_contacts = sources["contacts"].filter(is_active(sources.rules))
    return active_contacts.selectExpr("id AS contact_id", "jurisdiction_id")


def purchases(sources: Sources) -> DataFrame:
    """Return one row per contact that has an account, with UTC and local purchase times."""
    contacts = sources["contacts"].selectExpr("id AS contact_id", "client_id")
    return lookup_join(
        contacts.filter("client_id IS NOT NULL"), client_accounts(sources), "client_id"
    )


def client_accounts(sources: Sources) -> DataFrame:
    """Return all accounts, with ``client_created_at`` as stored and ``sold_at`` in local time."""
    return sources["accounts"].select(
        *named(
            client_id="id",
            client_created_at="created_at",
            sold_at=to_local_time("created_at", sources.rules.zone),
        )
    )


def lead_origins(sources: Sources) -> DataFrame:
    """Return each lead's channel, device and ad group, deduplicated."""
    return sources["lead_sources"].withColumnRenamed("lead_id", "contact_id").distinct()


def lead_campaigns(sources: Sources) -> DataFrame:
    """Enrich ``lead_origins`` with the subject and subject type of each lead's ad campaign."""
    campaigns = sources["campaigns"].distinct()
    return (
        lead_origins(sources).join(campaigns, "ad_group_id", "left").drop("ad_group_id")
    )


def classify_channel(leads: DataFrame, sources: Sources) -> DataFrame:
    """Add channel key and class to ``lead_campaigns`` rows; the class is null without a source."""
    classes = (
        sources["channel_classes"]
        .selectExpr("identifier AS channel_key", "ew_gw")
        .distinct()
    )
    channel_class = (
        f"if(lead_source IS NULL, NULL, coalesce(ew_gw, '{DEFAULT_CHANNEL_CLASS}'))"
    )
    return (
        leads.withColumn("channel_key", channel_key(sources.rules))
        .join(classes, "channel_key", "left")
        .withColumn("ew_gw", expr(channel_class))
        .withColumn("is_ew_lead", flag("ew_gw = 'EW'"))
    )


def lead_profiles(sources: Sources, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Return the profiles of leads created externally on or after ``rules.profiles_since``."""
    is_recent = col("contact_created_date") >= lit(
        sources.rules.profiles_since.isoformat()
    )
    return (
        sources["profiles"]
        .filter(is_recent & expr("created_internally = 0"))
        .selectExpr(
            "* EXCEPT (email, contact_created_date)",
            "int(email IS NOT NULL) AS is_email_id_given",
        )
        .select(*columns)
        .distinct()
    )


def profiles_with_visits(sources: Sources) -> DataFrame:
    """Enrich ``lead_profiles`` with each lead's web visit summary."""
    return lead_profiles(sources).join(
        sources["visits"].distinct(), "contact_id", "left"
    )


def contact_taggings(sources: Sources) -> DataFrame:
    """Return the tagging rows for contacts, including duplicates."""
    taggings = sources["taggings"].filter(IS_CONTACT_TAGGING)
    return taggings.selectExpr("taggable_id AS contact_id", "tag_id")


def tag_counts(sources: Sources) -> DataFrame:
    """Count the tagging rows for each tagged contact."""
    return (
        contact_taggings(sources).groupBy("contact_id").agg(*named(tag_rows="count(*)"))
    )


def join_leads(leads: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Left-join tables that have at most one row per ``contact_id``."""
    for lookup in lookups:
        leads = leads.join(lookup, "contact_id", "left")
    return leads


def get_lead_attribute_roles(sources: Sources) -> list[str]:
    """Return the roles of the contact-keyed tables that ``with_lead_attributes`` reads."""
    return [
        "lead_sources",
        "profiles",
        *(["taggings"] if sources.rules.tag_fanout else []),
    ]


def with_lead_attributes(leads: DataFrame, sources: Sources) -> DataFrame:
    """Add the model inputs that do not depend on call history: channel, subject and profile."""
    rules = sources.rules
    profiles = lead_profiles(sources, ["contact_id", *PROFILE_DEFAULTS])
    filled_cols = {
        name: coalesce(name, lit(value)) for name, value in PROFILE_DEFAULTS.items()
    }
    leads = join_leads(leads, lead_campaigns(sources), profiles).withColumns(
        {"is_phone_lead": phone_lead_flag(rules), **subject_flags(rules), **filled_cols}
    )
    return join_leads(leads, tag_counts(sources)) if rules.tag_fanout else leads
