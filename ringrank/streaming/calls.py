"""Streaming call tables: facts, late dial legs, hourly volume and sale attribution."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import window

from ringrank.config import INBOUND
from ringrank.functions.calls import is_answered, is_long_leg
from ringrank.functions.columns import flag, named
from ringrank.operators.attribution import CONVERSATION_COLUMNS, attribute_sales
from ringrank.operators.calls import CALL_DETAILS, FACT_SCHEMA, call_headers
from ringrank.operators.narrowing import prune_sources
from ringrank.storage.scratch import ScratchFolder
from ringrank.storage.tables import AppendTable, KeyedTable
from ringrank.streaming.job import StreamJob


class CallFacts(StreamJob):
    """Builds call facts from the call log stream, processing each call exactly once."""

    @cached_property
    def facts(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.store}/facts", FACT_SCHEMA)

    def apply(self, load: str, batch: DataFrame, scratch: ScratchFolder) -> None:
        self.facts.append(load, self.resolve(batch, CALL_DETAILS))

    def result(self) -> DataFrame:
        return self.facts.read()


class LateDialLegs(StreamJob):
    """Updates each countable call's talk time and CC90 flag as its dial legs arrive."""

    role = "dials"

    @cached_property
    def calls(self) -> KeyedTable:
        schema = "call_id bigint, distinct_legs bigint, talk_duration int, cc90 int"
        return KeyedTable(self.spark, f"{self.store}/calls", schema, ["call_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.first_arrivals(stream, stream.columns)

    def apply(self, load: str, batch: DataFrame, scratch: ScratchFolder) -> None:
        legs = batch.groupBy(*named(call_id="v_call_log_id")).agg(
            *named(
                distinct_legs="count(*)",
                talk_duration="max(talk_duration)",
                long_leg=F.max(flag(is_long_leg(self.sources.rules))),
            )
        )
        call_ids = batch.selectExpr("v_call_log_id AS call_id")
        headers = call_headers(
            prune_sources(self.sources, call_ids, "calls")["calls"], self.sources.rules
        )
        incoming = legs.join(headers, "call_id").selectExpr(
            "*", "is_answered * long_leg AS cc90"
        )
        combined = incoming.select(*self.calls.columns).union(
            self.calls.read(matching=call_ids)
        )
        agg_exprs = named(
            distinct_legs="sum(distinct_legs)",
            talk_duration="max(talk_duration)",
            cc90="max(cc90)",
        )
        self.calls.upsert(load, combined.groupBy("call_id").agg(*agg_exprs))

    def result(self) -> DataFrame:
        return self.calls.read()


class HourlyCallVolume(StreamJob):
    """Counts calls and answers per carrier and UTC hour. Late calls are counted by event time."""

    @cached_property
    def hours(self) -> KeyedTable:
        schema = (
            "hour_start timestamp_ntz, provider string, calls bigint, inbounds bigint, "
            "connects bigint"
        )
        return KeyedTable(
            self.spark, f"{self.store}/hours", schema, ["hour_start", "provider"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        timestamped = stream.filter("created_at IS NOT NULL").drop(
            "caller_id", "dialed_number"
        )
        return super().prepare(timestamped)

    def apply(self, load: str, batch: DataFrame, scratch: ScratchFolder) -> None:
        incoming = batch.select(
            *named(
                hour_start=window("created_at", "1 hour")["start"],
                provider="provider",
                calls="1L",
                inbounds=flag(f"call_type = {INBOUND}"),
                connects=flag(is_answered(self.sources.rules)),
            )
        )
        combined = incoming.union(self.hours.read(matching=incoming))
        agg_exprs = named(
            **{name: f"sum({name})" for name in ("calls", "inbounds", "connects")}
        )
        self.hours.upsert(
            load, combined.groupBy("hour_start", "provider").agg(*agg_exprs)
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class SaleAttribution(StreamJob):
    """Updates the call attributed to each purchase. The attributed call id never decreases."""

    @cached_property
    def credits(self) -> KeyedTable:
        schema = "client_id bigint, call_id bigint, contact_id bigint, qualifying_cc90s bigint"
        return KeyedTable(self.spark, f"{self.store}/credits", schema, ["client_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream.filter(is_answered(self.sources.rules)))

    def apply(self, load: str, batch: DataFrame, scratch: ScratchFolder) -> None:
        cc90s = scratch.keep(
            self.resolve(batch).filter("cc90 = 1").select(*CONVERSATION_COLUMNS)
        )
        pruned = prune_sources(self.sources, cc90s.select("contact_id"), "contacts")
        pruned = prune_sources(
            pruned, pruned["contacts"].select("client_id"), "accounts"
        )
        incoming = scratch.keep(
            attribute_sales(cc90s, pruned).select(*self.credits.columns)
        )
        existing = self.credits.read(matching=incoming)
        agg_exprs = named(
            call_id="max(call_id)",
            contact_id="max_by(contact_id, call_id)",
            qualifying_cc90s="sum(qualifying_cc90s)",
        )
        self.credits.upsert(
            load, incoming.union(existing).groupBy("client_id").agg(*agg_exprs)
        )

    def result(self) -> DataFrame:
        return self.credits.read()
