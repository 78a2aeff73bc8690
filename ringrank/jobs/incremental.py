"""Stored tables that are updated incrementally with each load instead of being rebuilt.

Loads are idempotent by name: reapplying a completed load is a no-op. A partially applied load is
not visible to readers until it is retried, and it must be retried before the next load.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringrank.config import PRODUCTION_MODEL
from ringrank.functions.leads import is_active
from ringrank.operators import calls, snapshot
from ringrank.operators.leads import (
    active_leads,
    classify_channel,
    join_leads,
    purchases,
    get_lead_attribute_roles,
)
from ringrank.operators.narrowing import (
    prune_sources_for_calls,
    prune_sources_for_legs,
    prune_sources,
    get_party_ids,
)
from ringrank.operators.scoring import build_lead_features, score
from ringrank.sources.models import load_model
from ringrank.sources.schemas import CALL_FEATURE_SCHEMA, column_names
from ringrank.sources.tables import Sources
from ringrank.storage.scratch import ScratchFolder
from ringrank.storage.tables import ACTION_COLUMN, DELETED, AppendTable, KeyedTable


class CallFactStore:
    """Call fact table, updated incrementally as new calls and late legs arrive in any order.

    Each load's legs are stored as one summary row per call. Every call affected by a load is
    recomputed from all of its summaries, so a leg may even arrive before its call.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._legs = AppendTable(
            spark, f"{path}/leg_summaries", calls.LEG_SUMMARY_SCHEMA
        )
        self.facts = KeyedTable(spark, f"{path}/facts", calls.FACT_SCHEMA, ["call_id"])

    def apply(self, load: str, batch: Sources) -> DataFrame:
        """Merge new call log rows by call id. ``batch`` holds only new log rows, but all contacts.

        Returns the full table, with each call marked ``inserted``, ``updated`` or ``unchanged``.
        """
        if not self.facts.has(load):
            new_legs = self._legs.append(
                load, calls.summarize_legs(prune_sources_for_legs(batch))
            )
            call_ids = new_legs.select("call_id").union(batch["calls"].select("id"))
            with ScratchFolder(self._spark) as scratch:
                if self.facts.revision:
                    affected_ids = scratch.keep(call_ids.distinct())
                    existing_facts = scratch.keep(
                        self.facts.read(matching=affected_ids)
                    )
                    summaries = new_legs.union(
                        self._legs.read(matching=affected_ids, before=load)
                    )
                else:
                    existing_facts, summaries = self.facts.read(), self._legs.read()
                existing_headers = existing_facts.select(
                    *column_names(calls.HEADER_SCHEMA)
                )
                batch_headers = calls.call_headers(
                    batch["calls"], batch.rules, calls.CALL_DETAILS
                )
                new_headers = batch_headers.select(*existing_headers.columns).join(
                    existing_headers, "call_id", "left_anti"
                )
                legs = calls.merge_leg_summaries(summaries)
                self.facts.merge(
                    load,
                    calls.join_leg_summaries(new_headers.union(existing_headers), legs),
                    existing_facts,
                )
        return self.facts.outcome_of(load)


class CallLedger:
    """Append-only history of the call facts needed for features, for active and inactive contacts.

    A reactivated lead therefore retains its full history. A call's contact is resolved at
    ingestion, so a contact must be loaded no later than its calls.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.calls = AppendTable(
            spark, f"{path}/calls", snapshot.LEAD_CALL_SCHEMA, "contact_id"
        )
        self._seen = AppendTable(spark, f"{path}/call_ids", "call_id bigint")

    def add(self, load: str, batch: Sources, scratch: ScratchFolder) -> DataFrame:
        """Append the calls not seen in earlier loads and return their contact ids."""
        facts = calls.resolve_calls(batch).filter("contact_id IS NOT NULL")
        facts = scratch.keep(facts.select(*snapshot.LEAD_CALL_COLUMNS))
        new_calls = facts.join(self._seen.read(matching=facts), "call_id", "left_anti")
        appended_calls = self.calls.append(load, new_calls)
        self._seen.append(load, appended_calls)
        return appended_calls.select("contact_id")


class SnapshotStore:
    """Lead snapshot, refreshed only for contacts with new calls or a status change.

    Calls may arrive out of order by id or time, so each affected contact is recomputed from its
    full history in the call ledger. ``closed_that_call`` is not stored because a call to another
    contact of the same account can change it.
    """

    SCHEMA = CALL_FEATURE_SCHEMA.replace("closed_that_call int, ", "")

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._ledger = CallLedger(spark, path)
        self.leads = KeyedTable(spark, f"{path}/leads", self.SCHEMA, ["contact_id"])

    def apply(
        self, load: str, batch: Sources, changed: DataFrame | None = None
    ) -> DataFrame:
        """Ingest new call log rows. ``batch`` holds only new log rows, but other tables in full.

        Returns the full snapshot, with each lead marked ``inserted``, ``refreshed`` or
        ``untouched``.

        Args:
            changed: The ``contact_id`` of every contact whose record changed since the last load.
                If omitted, status changes are detected by comparing all active and stored ids.
        """
        if not self.leads.has(load):
            if changed is None:
                changed = find_out_of_sync_leads(self.leads, batch)
            with ScratchFolder(self._spark) as scratch:
                called_ids = self._ledger.add(
                    load, prune_sources_for_calls(batch, batch["calls"]), scratch
                )
                affected_ids = scratch.keep(
                    called_ids.union(changed.select("contact_id")).distinct()
                )
                self.leads.upsert(load, self._changes(affected_ids, batch, scratch))
        return self.leads.outcome_of(load, otherwise="untouched")

    def _changes(
        self, affected_ids: DataFrame, sources: Sources, scratch: ScratchFolder
    ) -> DataFrame:
        sources = prune_sources(
            sources, affected_ids, "contacts", *get_lead_attribute_roles(sources)
        )
        active_ids = scratch.keep(
            affected_ids.join(active_leads(sources), "contact_id", "left_semi")
        )
        call_history = scratch.keep(self._ledger.calls.read(matching=active_ids))
        states = snapshot.build_lead_states(
            call_history, sources, with_predecessor=True
        )
        sources = prune_sources(
            sources, sources["contacts"].select("client_id"), "accounts"
        )
        states = classify_channel(join_leads(states, purchases(sources)), sources)
        existing_leads = self.leads.read(matching=affected_ids).selectExpr(
            "contact_id", "true AS known"
        )
        return states.join(existing_leads, "contact_id", "full").selectExpr(
            "*",
            "int(client_id IS NOT NULL) AS closed_ever",
            f"if(call_id IS NULL, '{DELETED}', if(known, 'refreshed', 'inserted')) AS {ACTION_COLUMN}",
        )


class LeadScoreStore:
    """Scores of all active leads, updated incrementally from new calls, changed contacts or both.

    Lost, won and do-not-call leads are deleted. A reactivated lead is reinserted, and its score
    includes calls made while it was inactive. Only leads affected by a load are read or written.
    """

    _CONTACTS = (
        "id bigint, created_at timestamp_ntz, valid_lead int, contact_status_id int"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._contacts = KeyedTable(spark, f"{path}/contacts", self._CONTACTS, ["id"])
        self._ledger = CallLedger(spark, path)
        schema = "contact_id bigint, previous_attempts bigint, score_final double"
        self.scores = KeyedTable(spark, f"{path}/scores", schema, ["contact_id"])

    def apply(
        self,
        load: str,
        batch: Sources,
        model_name: str = PRODUCTION_MODEL,
        as_of: datetime | None = None,
    ) -> DataFrame:
        """Apply a load and return the scores as of that load, with the action taken on each row.

        ``batch`` holds only the new calls and the new or changed contacts, either of which may be
        empty, but all other tables in full.
        """
        if not self.scores.has(load):
            model = load_model(batch["models"], model_name)
            changed_ids = self._contacts.upsert(load, batch["contacts"]).select("id")
            with ScratchFolder(self._spark) as scratch:
                called_ids = self._ledger.add(
                    load, self._for_calls(batch, scratch), scratch
                )
                affected_ids = scratch.keep(called_ids.union(changed_ids).distinct())
                contacts = self._contacts.read(matching=affected_ids.toDF("id"))
                active_ids = contacts.filter(is_active(batch.rules)).selectExpr(
                    "id AS contact_id"
                )
                call_history = scratch.keep(
                    self._ledger.calls.read(matching=scratch.keep(active_ids))
                )
                sources = prune_sources(
                    batch, affected_ids, *get_lead_attribute_roles(batch)
                )
                scored = score(build_lead_features(call_history, sources, as_of), model)
                scored = scratch.keep(scored.select(*self.scores.columns))
                self.scores.merge(
                    load, scored, replacing=self.scores.read(matching=affected_ids)
                )
        return self.scores.outcome_of(load)

    def _for_calls(self, batch: Sources, scratch: ScratchFolder) -> Sources:
        """Prune sources to the new calls, their legs and stored contacts the legs may reference."""
        sources = prune_sources(
            batch, batch["calls"].select("id"), "originators", "dials"
        )
        return sources.replace(
            contacts=scratch.keep(self._contacts.read(get_party_ids(sources)))
        )


def find_out_of_sync_leads(lead_table: KeyedTable, sources: Sources) -> DataFrame:
    """Return the ids of leads that are stored but no longer active, or active but not stored."""
    all_ids = (
        lead_table.read()
        .select("contact_id")
        .union(active_leads(sources).select("contact_id"))
    )
    return all_ids.groupBy("contact_id").count().filter("count = 1").drop("count")


class CurrentScores:
    """Table holding the latest score for each active lead."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "contact_id bigint, score_final double"
        self.scores = KeyedTable(spark, path, schema, ["contact_id"])

    def merge(self, load: str, new_scores: DataFrame) -> DataFrame:
        """Sync the table with a scoring run, writing only the changed rows.

        Returns the change log: every lead in the table or the run, with its old and new score,
        marked ``inserted``, ``updated``, ``deleted`` or ``unchanged``.
        """
        existing_scores = self.scores.read(before=load)
        changes = self.scores.merge(load, new_scores, replacing=existing_scores)
        old_scores = existing_scores.withColumnRenamed("score_final", "old_score")
        return old_scores.join(changes, "contact_id", "full").selectExpr(
            "contact_id",
            "old_score",
            f"if({ACTION_COLUMN} IS NULL, old_score, score_final) AS new_score",
            f"coalesce({ACTION_COLUMN}, 'unchanged') AS {ACTION_COLUMN}",
        )
