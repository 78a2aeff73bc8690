"""Identity resolution for calls and contacts, using shared phone numbers, emails and accounts."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from ringrank.functions.calls import external_phone_number
from ringrank.functions.columns import named
from ringrank.operators.calls import resolve_calls
from ringrank.operators.components import connected_components, link_by_shared_value
from ringrank.operators.joins import lookup_join
from ringrank.operators.leads import join_leads
from ringrank.sources.tables import Location, Sources
from ringrank.storage.scratch import ScratchFolder, materialize

_PHONE_COLUMNS = ("caller_id", "dialed_number")


def unmatched_call_recovery(spark: SparkSession, location: Location) -> DataFrame:
    """For each unmatched call, suggest the contact that most often used the same phone number.

    Candidates are aggregated to one row per number first, so shared numbers do not fan out the
    join. Ties go to the highest contact id.
    """
    facts = resolve_calls(Sources.at(spark, location), _PHONE_COLUMNS)
    calls = materialize(
        facts.select("call_id", "contact_id", external_phone_number().alias("phone"))
    )
    phone_lookup = (
        calls.filter("contact_id IS NOT NULL AND phone IS NOT NULL")
        .groupBy("phone", "contact_id")
        .agg(*named(calls="count(*)"))
        .groupBy("phone")
        .agg(*named(candidates="count(*)", best="max(struct(calls, contact_id))"))
    )
    return lookup_join(
        calls.filter("contact_id IS NULL"), phone_lookup, "phone", "left"
    ).selectExpr(
        "call_id",
        "phone",
        "coalesce(candidates, 0) AS candidates",
        "best.contact_id AS suggested_contact_id",
        "coalesce(best.calls, 0) AS supporting_calls",
    )


def duplicate_contact_clusters(spark: SparkSession, location: Location) -> DataFrame:
    """Cluster contacts into households and compute call totals per cluster.

    Contacts are linked transitively by a shared account, email or phone number. The cluster id is
    the lowest contact id in the cluster.
    """
    sources = Sources.at(spark, location)
    contacts = sources["contacts"].selectExpr("id AS contact_id", "client_id")
    with ScratchFolder(spark) as scratch:
        contact_phones = scratch.keep(
            resolve_calls(sources, _PHONE_COLUMNS)
            .filter("contact_id IS NOT NULL")
            .groupBy("contact_id", external_phone_number().alias("phone"))
            .agg(*named(calls="count(*)", cc90s="sum(cc90)"))
        )
        identity_keys = scratch.keep(
            _extract_identity_keys(contacts, sources["profiles"], contact_phones)
        )
        components = connected_components(
            link_by_shared_value(identity_keys, "contact_id", "handle")
        )
        call_totals = contact_phones.groupBy("contact_id").agg(
            *named(calls="sum(calls)", cc90s="sum(cc90s)")
        )
        members = materialize(
            join_leads(
                contacts,
                components.withColumnRenamed("node", "contact_id"),
                call_totals,
            ).selectExpr(
                "contact_id",
                "coalesce(root, contact_id) AS cluster_id",
                "calls",
                "cc90s",
            )
        )
    clusters = members.groupBy("cluster_id").agg(
        *named(
            cluster_size="count(*)",
            cluster_calls="coalesce(sum(calls), 0)",
            cluster_cc90s="coalesce(sum(cc90s), 0)",
        )
    )
    return lookup_join(
        members.select("contact_id", "cluster_id"), clusters, "cluster_id"
    )


def _extract_identity_keys(
    contacts: DataFrame, profiles: DataFrame, contact_phones: DataFrame
) -> DataFrame:
    """Return each contact's account, email and phone keys, prefixed by type to avoid collisions."""
    normalized_email = f"translate(trim(email), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    emails = profiles.selectExpr(
        "contact_id", f"'email:' || nullif({normalized_email}, '')"
    ).distinct()
    return (
        contacts.selectExpr("contact_id", "'account:' || client_id AS handle")
        .union(emails.join(contacts, "contact_id", "left_semi"))
        .union(contact_phones.selectExpr("contact_id", "'phone:' || phone"))
        .filter("handle IS NOT NULL")
    )
