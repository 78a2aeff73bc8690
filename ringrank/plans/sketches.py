"""Call statistics from mergeable sketches, whose size does not depend on the number of calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from ringrank.config import INBOUND
from ringrank.functions.columns import named
from ringrank.operators.calls import answered_calls, resolve_calls
from ringrank.sources.tables import Location, Sources

# With 2^14 registers, HyperLogLog distinct counts have a standard error of 0.8%.
_HLL_BITS = 14

# At this accuracy, the quantile sketch has a relative rank error of at most 1/2,000.
_QUANTILE_ACCURACY = 2_000
_TALK_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_rolling_reach(
    spark: SparkSession, location: Location, days: int = 28
) -> DataFrame:
    """For each day, estimate distinct contacts called and reached in a rolling window of ``days``.

    Calls are aggregated into daily sketches once. Only those sketches are replicated across the
    windows that include them.
    """
    daily_sketches = (
        resolve_calls(Sources.at(spark, location))
        .filter("contact_id IS NOT NULL AND call_created_at IS NOT NULL")
        .groupBy(*named(day="date(call_created_at)"))
        .agg(
            *named(
                calls="count(*)",
                called=f"hll_sketch_agg(contact_id, {_HLL_BITS})",
                reached=f"hll_sketch_agg(if(cc90 = 1, contact_id, NULL), {_HLL_BITS})",
            )
        )
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {int(days) - 1})) AS later"
        )
        .groupBy(*named(call_date="date_add(day, later)"))
        .agg(
            *named(
                calls="sum(calls)",
                contacts_called="hll_sketch_estimate(hll_union_agg(called))",
                contacts_reached="hll_sketch_estimate(hll_union_agg(reached))",
                has_own_calls="min(later) = 0",
            )
        )
        .filter("has_own_calls")
        .drop("has_own_calls")
    )


def approx_talk_quantiles(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate talk time quantiles for answered calls, per carrier and direction."""
    sources = Sources.at(spark, location)
    fractions = list(_TALK_QUANTILES.values())
    return (
        answered_calls(sources, ["provider"])
        .filter("talk_duration >= 0")
        .groupBy("provider", "is_inbound")
        .agg(
            *named(
                calls="count(*)",
                calls_90_plus=f"count_if(talk_duration >= {sources.rules.cc90_seconds})",
                quantiles=percentile_approx(
                    "talk_duration", fractions, _QUANTILE_ACCURACY
                ),
            )
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(
                f"quantiles[{index}] AS {name}"
                for index, name in enumerate(_TALK_QUANTILES)
            ),
        )
    )


def approx_frequent_callers(
    spark: SparkSession, location: Location, min_share: float = 0.0015
) -> DataFrame:
    """Find numbers that place at least ``min_share`` of all inbound calls, such as robocallers.

    The counts are exact. Deduplicating calls already requires a shuffle, and the per-number
    aggregation that follows is smaller, so a sketch would save little here.
    """
    call_logs = Sources.at(spark, location)["calls"]
    inbound = call_logs.filter(f"call_type = {INBOUND} AND caller_id != ''")
    calls = inbound.select("id", "caller_id").distinct()
    threshold = calls.select(count("*") * min_share).scalar()
    counts = calls.groupBy("caller_id").agg(*named(estimated_calls="count(*)"))
    return counts.filter(col("estimated_calls") >= threshold)
