"""Data quality checks on the source tables and on the results that dirty data can distort."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ringrank.functions.clock import seconds_between
from ringrank.functions.columns import named
from ringrank.operators import history, leads
from ringrank.operators.attribution import buyer_conversations, precedes_sale
from ringrank.operators.audit import (
    audit_key,
    audit_foreign_key,
    deduplicate_with_counts,
)
from ringrank.operators.timeline import WindowFrame, max_over
from ringrank.plans.calls import materialize_cc90_calls, materialize_facts
from ringrank.sources.schemas import TABLES
from ringrank.sources.tables import Location, Sources

# (child role, foreign key column, parent role). Each key references the parent's first column.
FOREIGN_KEYS = (
    ("originators", "v_call_log_id", "calls"),
    ("dials", "v_call_log_id", "calls"),
    ("contacts", "client_id", "accounts"),
    ("lead_sources", "ad_group_id", "campaigns"),
    ("lead_sources", "lead_id", "contacts"),
    ("profiles", "contact_id", "contacts"),
    ("visits", "contact_id", "contacts"),
    ("taggings", "taggable_id", "contacts"),
)


def source_load_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Report duplicate rows and null, duplicate and conflicting keys for every source table.

    Raises:
        SourceError: if a table or column is missing or mistyped. Duplicates are only reported.
    """
    sources = Sources.at(spark, location)
    sources.verify()
    audits = (
        audit_key(deduplicate_with_counts(sources[role]), table.key).selectExpr(
            f"'{table.name}' AS table_name", f"'{table.key}' AS key_column", "*"
        )
        for role, table in TABLES.items()
    )
    return reduce(DataFrame.union, audits)


def source_link_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Audit every foreign key for unmatched rows that would silently produce nulls in a join."""
    sources = Sources.at(spark, location)
    sources = sources.replace(
        taggings=sources["taggings"].filter(leads.IS_CONTACT_TAGGING)
    )
    audits = (
        audit_foreign_key(
            sources[child], column, sources[parent], TABLES[parent].key
        ).selectExpr(
            f"'{TABLES[child].name}' AS table_name", f"'{column}' AS column_name", "*"
        )
        for child, column, parent in FOREIGN_KEYS
    )
    return reduce(DataFrame.union, audits)


def out_of_order_calls(spark: SparkSession, location: Location) -> DataFrame:
    """Find calls that predate a lower-id call of the same contact, with the gap in seconds."""
    predicate = "contact_id IS NOT NULL AND call_created_at IS NOT NULL"
    facts = materialize_facts(
        Sources.at(spark, location), "call_created_at", where=predicate
    )
    return (
        history.timeline_by_call_id(facts)
        .scan(latest_before=max_over("call_created_at", WindowFrame.BEFORE))
        .filter("call_created_at < latest_before")
        .withColumn("behind_secs", seconds_between("call_created_at", "latest_before"))
    )


def attribution_clock_check(spark: SparkSession, location: Location) -> DataFrame:
    """Compare each purchase's attributed call using UTC and local call timestamps."""
    sources = Sources.at(spark, location)
    attribution_exprs = {
        name: F.max(when(precedes_sale(same_timezone), col("call_id")))
        for name, same_timezone in (
            ("mixed_call_id", False),
            ("same_clock_call_id", True),
        )
    }
    conversations = buyer_conversations(materialize_cc90_calls(sources), sources)
    attributed_calls = conversations.groupBy("client_id").agg(
        *named(**attribution_exprs)
    )
    mismatch_expr = "int(mixed_call_id IS DISTINCT FROM same_clock_call_id) AS differs"
    accounts = leads.client_accounts(sources)
    comparison = accounts.join(attributed_calls, "client_id", "left")
    return comparison.selectExpr("client_id", *attribution_exprs, mismatch_expr)
