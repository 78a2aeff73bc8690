"""Streaming alerts on calling behaviour: redial bursts and unreturned missed calls.

A late call can extend, merge or clear an alert at any time, which watermarked session windows and
stream-stream joins cannot express. Both jobs instead aggregate a number's calls to one row per
fixed time bucket, so even the busiest number's row count is bounded by the number of buckets.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from ringrank.config import OUTBOUND
from ringrank.functions.calls import is_answered, external_phone_number
from ringrank.functions.columns import named
from ringrank.operators.joins import skew_join
from ringrank.storage.scratch import ScratchFolder
from ringrank.storage.tables import ACTION_COLUMN, DELETED, AppendTable, KeyedTable
from ringrank.streaming.job import StreamJob


def _time_bucket_sql(timestamp_col: str, minutes: int) -> str:
    return f"({timestamp_col} - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL {minutes} MINUTES"


class RedialBursts(StreamJob):
    """Finds runs of at least ``min_calls`` calls to one number with no gap over ``gap_minutes``."""

    gap_minutes = 30
    min_calls = 3

    @cached_property
    def bursts(self) -> KeyedTable:
        """All bursts, including those still below the ``min_calls`` threshold."""
        schema = (
            "dialed_number string, first_call_at timestamp_ntz, last_call_at timestamp_ntz, "
            "calls bigint, connects bigint"
        )
        key_cols = ["dialed_number", "first_call_at"]
        return KeyedTable(self.spark, f"{self.store}/bursts", schema, key_cols)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_dial = f"call_type = {OUTBOUND} AND created_at IS NOT NULL AND dialed_number IS NOT NULL"
        return super().prepare(stream.filter(is_dial).drop("caller_id", "provider"))

    def apply(self, load: str, batch: DataFrame, scratch: ScratchFolder) -> None:
        # A time bucket is no longer than the maximum gap, so all its calls belong to one burst.
        incoming = batch.groupBy(
            "dialed_number", expr(_time_bucket_sql("created_at", self.gap_minutes))
        ).agg(
            *named(
                first_call_at="min(created_at)",
                last_call_at="max(created_at)",
                calls="count(*)",
                connects=count_if(is_answered(self.sources.rules)),
            )
        )
        existing = self.bursts.read(matching=batch)
        intervals = incoming.select(*existing.columns).union(existing)
        self.bursts.merge(load, self._join_spans(intervals), replacing=existing)

    def result(self) -> DataFrame:
        return self.bursts.read().filter(col("calls") >= self.min_calls)

    def _join_spans(self, intervals: DataFrame) -> DataFrame:
        window_spec = "PARTITION BY dialed_number ORDER BY first_call_at"
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        max_previous_end = f"max(last_call_at) OVER ({window_spec} {preceding_frame})"
        is_new_burst = (
            f"first_call_at > {max_previous_end} + INTERVAL {self.gap_minutes} MINUTES"
        )
        return (
            intervals.selectExpr("*", f"{is_new_burst} AS opens_burst")
            .selectExpr("*", f"count_if(opens_burst) OVER ({window_spec}) AS burst")
            .groupBy("dialed_number", "burst")
            .agg(
                *named(
                    first_call_at="min(first_call_at)",
                    last_call_at="max(last_call_at)",
                    calls="sum(calls)",
                    connects="sum(connects)",
                )
            )
        )


class UnreturnedInbounds(StreamJob):
    """Lists missed inbound calls that were not returned within ``wait_minutes``.

    An alert is inserted as soon as a missed call arrives, and deleted when its callback arrives.
    """

    wait_minutes = 60

    @cached_property
    def alerts(self) -> KeyedTable:
        schema = "call_id bigint, phone string, missed_at timestamp_ntz, slot bigint"
        return KeyedTable(
            self.spark, f"{self.store}/alerts", schema, ["call_id"], "slot"
        )

    @cached_property
    def dialled(self) -> AppendTable:
        """The first and last outbound call times per phone, time bucket and batch."""
        schema = (
            "phone string, slot bigint, first_at timestamp_ntz, last_at timestamp_ntz"
        )
        return AppendTable(self.spark, f"{self.store}/dialled", schema, "slot")

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_outbound = expr(f"call_type = {OUTBOUND}")
        calls = (
            stream.filter(is_outbound | ~is_answered(self.sources.rules))
            .withColumns({"phone": external_phone_number(), "outbound": is_outbound})
            .filter("phone IS NOT NULL AND created_at IS NOT NULL")
            .drop("caller_id", "dialed_number", "provider")
        )
        return super().prepare(calls).select("id", "phone", "created_at", "outbound")

    def apply(self, load: str, batch: DataFrame, scratch: ScratchFolder) -> None:
        batch = batch.select(
            "*", *named(slot=_time_bucket_sql("created_at", self.wait_minutes))
        )
        by_bucket = batch.filter("outbound").groupBy("phone", "slot")
        intervals = by_bucket.agg(
            *named(first_at="min(created_at)", last_at="max(created_at)")
        )
        self.dialled.append(load, intervals)

        # A call only affects its own time bucket and the adjacent ones, so read only those.
        buckets = batch.selectExpr("explode(sequence(slot - 1, slot + 1)) AS slot")
        existing = self.alerts.read(matching=buckets).selectExpr("*", "true AS listed")
        missed = batch.filter("NOT outbound").selectExpr("* EXCEPT (outbound)", "false")
        flagged = self._check(
            existing.union(missed), self.dialled.read(matching=buckets)
        )
        changes = flagged.filter("listed = returned").selectExpr(
            "*", f"if(returned, '{DELETED}', 'inserted') AS {ACTION_COLUMN}"
        )
        self.alerts.upsert(load, changes)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("slot")

    def _check(self, missed: DataFrame, outbound: DataFrame) -> DataFrame:
        """Add a ``returned`` flag to each missed call.

        A time bucket is ``wait_minutes`` long, so a call is returned if and only if the last
        outbound call in its bucket is later, or the first in the next bucket is within the limit.
        """
        stack_expr = "stack(2, slot, last_at, NULL, slot - 1, NULL, first_at)"
        callback_times = (
            outbound.selectExpr("phone", f"{stack_expr} AS (slot, own, next)")
            .groupBy(*named(phone_slot="phone || '@' || slot"))
            .agg(*named(last_own="max(own)", first_next="min(next)"))
        )
        missed_with_key = missed.selectExpr("*", "phone || '@' || slot AS phone_slot")
        within_deadline = (
            f"first_next <= missed_at + INTERVAL {self.wait_minutes} MINUTES"
        )
        return skew_join(
            missed_with_key, callback_times, "phone_slot", "left"
        ).selectExpr(
            "*",
            f"coalesce(last_own > missed_at OR {within_deadline}, false) AS returned",
        )
