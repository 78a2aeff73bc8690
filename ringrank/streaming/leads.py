"""Streaming lead tables: intake, lifetime call totals and scores."""

from __future__ import annotations

import time
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ringrank.config import PRODUCTION_MODEL
from ringrank.functions.clock import (
    resolve_local_time,
    timestamp_ntz_lit,
    weekday_from_sunday,
)
from ringrank.functions.columns import named
from ringrank.functions.leads import is_active, phone_lead_flag, subject_flags
from ringrank.jobs.incremental import find_out_of_sync_leads
from ringrank.operators import history, leads
from ringrank.operators.features import features_at
from ringrank.operators.joins import lookup_join
from ringrank.operators.narrowing import prune_sources
from ringrank.operators.scoring import score
from ringrank.operators.snapshot import LEAD_CALL_COLUMNS
from ringrank.sources.models import load_model
from ringrank.sources.tables import Sources
from ringrank.storage.scratch import ScratchFolder
from ringrank.storage.tables import ACTION_COLUMN, AppendTable, KeyedTable
from ringrank.streaming.job import StreamJob


class LeadIntake(StreamJob):
    """Classifies each new active lead and parses its form, so it can be queued before any call."""

    role = "contacts"

    @cached_property
    def intake(self) -> AppendTable:
        schema = (
            "contact_id bigint, date_contact timestamp_ntz, jurisdiction_id bigint, ew_gw string, "
            "is_phone_lead int, is_test_prep int, how_soon string, grade_level string, "
            "who_needs_tutor string"
        )
        return AppendTable(self.spark, f"{self.store}/intake", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        active_contacts = stream.filter(is_active(self.sources.rules))
        return leads.contact_records(self.sources.replace(contacts=active_contacts))

    def apply(self, load: str, batch: DataFrame, scratch: ScratchFolder) -> None:
        rules = self.sources.rules
        pruned = prune_sources(self.sources, batch.select("contact_id"), "lead_sources")
        with_campaigns = leads.join_leads(batch, leads.lead_campaigns(pruned))
        flags = {"is_phone_lead": phone_lead_flag(rules), **subject_flags(rules)}
        self.intake.append(
            load, leads.classify_channel(with_campaigns, pruned).withColumns(flags)
        )

    def result(self) -> DataFrame:
        return self.intake.read()


class ContactState(StreamJob):
    """Maintains each contact's lifetime totals and latest call outcome.

    A contact's state has a fixed size, and states merge by summing totals and taking the other
    values from the higher call id. This allows map-side aggregation of a batch, however many
    calls a single contact has.
    """

    @cached_property
    def states(self) -> KeyedTable:
        schema = (
            "contact_id bigint, last_call_id bigint, date_call timestamp_ntz, last_call_cc90 int, "
            "previous_attempts bigint, total_connects bigint, total_inbounds bigint, "
            "total_cc90s bigint, talk_secs bigint, last_cc90_timestamp timestamp_ntz, "
            "last_timed_cc90_id bigint, date_contact timestamp_ntz"
        )
        return KeyedTable(self.spark, f"{self.store}/states", schema, ["contact_id"])

    def apply(self, load: str, batch: DataFrame, scratch: ScratchFolder) -> None:
        calls = self.resolve(batch).filter("contact_id IS NOT NULL")
        self.add_calls(load, scratch.keep(calls.selectExpr(*LEAD_CALL_COLUMNS)))

    def add_calls(self, load: str, calls: DataFrame) -> DataFrame:
        """Merge materialized calls into their contacts' states and return the updated states."""
        per_call_states = calls.select(
            *named(
                contact_id="contact_id",
                last_call_id="call_id",
                date_call="call_created_at",
                last_call_cc90="cc90",
                previous_attempts="1L",
                total_connects="is_answered",
                total_inbounds="is_inbound",
                total_cc90s="cc90",
                talk_secs="talk_duration",
                last_cc90_timestamp=history.CC90_TIME,
                last_timed_cc90_id=history.TIMED_CC90_ID,
                date_contact="contact_created_at",
            )
        )
        last_call_cols = ("last_call_id", "date_call", "last_call_cc90", "date_contact")
        sum_cols = (
            "previous_attempts",
            "total_connects",
            "total_inbounds",
            "total_cc90s",
            "talk_secs",
        )
        agg_exprs = named(
            **{name: f"max_by({name}, last_call_id)" for name in last_call_cols},
            **{name: f"sum({name})" for name in sum_cols},
            last_cc90_timestamp="max_by(last_cc90_timestamp, last_timed_cc90_id)",
            last_timed_cc90_id="max(last_timed_cc90_id)",
        )
        existing = self.states.read(matching=calls)
        combined = per_call_states.unionByName(existing)
        return self.states.upsert(
            load, combined.groupBy("contact_id").agg(*agg_exprs)
        ).drop(ACTION_COLUMN)

    def result(self) -> DataFrame:
        return self.states.read().drop("last_timed_cc90_id", "date_contact")


class LeadScores(ContactState):
    """Rescores an active lead whenever one of its calls arrives.

    Features are computed at ``as_of`` if given, otherwise at each batch's processing time. One
    feature cannot be derived from fixed-size state: the number of CC90s before the lead's last
    call. It is counted from a narrow append-only table of all CC90 timestamps.

    State is stored for every contact, and status only determines whether it is scored. Statuses
    can change without a call, so all are reconciled at startup and every ``status_seconds``.
    """

    status_seconds = 3_600

    def __init__(
        self,
        sources: Sources,
        store: str,
        forget_after: str | None = None,
        model_name: str = PRODUCTION_MODEL,
        as_of: datetime | None = None,
    ):
        super().__init__(sources, store, forget_after)
        self._model = load_model(sources["models"], model_name)
        self._as_of = as_of
        self._statuses_read_at = time.monotonic()
        cc90_schema = "contact_id bigint, call_created_at timestamp_ntz"
        self._cc90s = AppendTable(self.spark, f"{self.store}/cc90_times", cc90_schema)
        score_schema = "contact_id bigint, last_call_id bigint, score_final double"
        self.scores = KeyedTable(
            self.spark, f"{self.store}/scores", score_schema, ["contact_id"]
        )

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        self.follow_statuses()
        return super().start(stream, **trigger)

    def apply(self, load: str, batch: DataFrame, scratch: ScratchFolder) -> None:
        calls = self.resolve(batch).filter("contact_id IS NOT NULL")
        calls = scratch.keep(calls.selectExpr(*LEAD_CALL_COLUMNS))
        self._cc90s.append(load, calls.filter("cc90 = 1"))
        self._rescore(load, self.add_calls(load, calls), scratch)
        if time.monotonic() - self._statuses_read_at >= self.status_seconds:
            self.follow_statuses()

    def follow_statuses(self) -> None:
        """Delete the scores of inactive leads and rescore reactivated leads."""
        self._statuses_read_at = time.monotonic()
        if self.scores.revision:
            with ScratchFolder(self.spark) as scratch:
                changed_leads = scratch.keep(
                    find_out_of_sync_leads(self.scores, self.sources)
                )
                states = scratch.keep(self.states.read(matching=changed_leads))
                if not states.isEmpty():
                    self._rescore(
                        f"statuses-after-{self.scores.revision}", states, scratch
                    )

    def result(self) -> DataFrame:
        return self.scores.read()

    def _rescore(self, load: str, states: DataFrame, scratch: ScratchFolder) -> None:
        ids = states.select("contact_id")
        pruned = prune_sources(
            self.sources, ids, "contacts", *leads.get_lead_attribute_roles(self.sources)
        )
        active = states.join(leads.active_leads(pruned), "contact_id", "left_semi")
        scored = score(self._features(active, pruned), self._model).select(
            *self.scores.columns
        )
        self.scores.merge(
            load, scratch.keep(scored), replacing=self.scores.read(matching=ids)
        )

    def _features(self, states: DataFrame, sources: Sources) -> DataFrame:
        cc90s = self._cc90s.read(matching=states)
        prior_cc90_counts = (
            lookup_join(cc90s, states.select("contact_id", "date_call"), "contact_id")
            .filter("call_created_at < date_call")
            .groupBy("contact_id")
            .agg(*named(prior_cc90s="count(*)"))
        )
        states = leads.with_lead_attributes(
            leads.join_leads(states, prior_cc90_counts), sources
        )
        states = states.withColumnsRenamed(
            {"last_call_cc90": "cc90", "talk_secs": "cumulative_talktime_secs"}
        )
        if self.sources.rules.tag_fanout:
            states = history.apply_tag_fanout(states)
        derived_cols = named(
            total_talktime_mins="cumulative_talktime_secs / 60",
            hr_contact_created="hour(date_contact)",
            dow_contact_created=weekday_from_sunday("date_contact"),
        )
        now = timestamp_ntz_lit(resolve_local_time(self._as_of, sources.rules.zone))
        return features_at(states.select("*", *derived_cols), now)
