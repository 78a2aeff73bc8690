"""Call operations reports: connect rates, dialer and agent performance, and carrier outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from ringrank.functions.clock import month_start, seconds_between, week_start
from ringrank.functions.columns import named
from ringrank.operators import history
from ringrank.operators.attribution import attribute_sales
from ringrank.operators.calls import call_headers, outbound_calls, resolve_calls
from ringrank.operators.joins import skew_join
from ringrank.operators.timeline import Timeline, last_non_null
from ringrank.plans.calls import materialize_facts
from ringrank.sources.tables import Location, Sources
from ringrank.storage.scratch import materialize

_IS_TIMESTAMPED_OUTBOUND = "is_inbound = 0 AND call_created_at IS NOT NULL"
_CALL_COUNTS = {
    "calls": "count(*)",
    "connects": "sum(is_answered)",
    "cc90s": "sum(cc90)",
}


def cc90_rate_by_hour_weekday(spark: SparkSession, location: Location) -> DataFrame:
    """Compute connect and CC90 rates of outbound calls by local weekday (Monday = 0) and hour."""
    return (
        outbound_calls(Sources.at(spark, location))
        .filter("call_created_at IS NOT NULL")
        .groupBy(
            *named(
                call_weekday="weekday(call_created_at)",
                call_hour="hour(call_created_at)",
            )
        )
        .agg(
            *named(
                calls="count(*)",
                contacts="count(DISTINCT contact_id)",
                connects="sum(is_answered)",
                cc90s="sum(cc90)",
                connect_rate="sum(is_answered) / count(*)",
                cc90_rate="sum(cc90) / count(*)",
            )
        )
    )


def attempt_yield_curve(
    spark: SparkSession, location: Location, last_attempt: int = 30
) -> DataFrame:
    """Compute outbound call yield by attempt number, to help decide when to stop calling.

    ``first_cc90s`` counts the calls that were their contact's first CC90. Attempts numbered
    ``last_attempt`` or higher are grouped into one row.
    """
    sources = Sources.at(spark, location)
    metric_cols = ("is_inbound", "is_answered", "cc90")
    facts_df = materialize_facts(sources, *metric_cols, where="contact_id IS NOT NULL")
    capped_attempt = least(
        history.ordinals()["ob_attempt_ordinal"], lit(last_attempt)
    ).cast("int")
    curve_df = (
        history.timeline_by_call_id(facts_df)
        .scan(**history.running_call_counts())
        .filter("is_inbound = 0")
        .groupBy(capped_attempt.alias("attempt"))
        .agg(
            *named(
                **_CALL_COUNTS,
                cc90_rate="sum(cc90) / count(*)",
                first_cc90s="count_if(cc90 = 1 AND previous_cc90s = 1)",
            )
        )
    )
    # Unpartitioned windows are safe here because they cover at most `last_attempt` rows.
    share_expr = (
        "try_divide(sum(first_cc90s) OVER (ORDER BY attempt), sum(first_cc90s) OVER ())"
    )
    return curve_df.selectExpr("*", f"{share_expr} AS cumulative_first_share")


def dialer_weekly_performance(spark: SparkSession, location: Location) -> DataFrame:
    """Compare auto-dialer (1) and manual (2) call performance by local week."""
    sources = Sources.at(spark, location)
    group_cols = ["week_start", "auto_1_manual_2"]
    facts_df = materialize(
        resolve_calls(sources, with_dialer=True)
        .filter(f"{_IS_TIMESTAMPED_OUTBOUND} OR cc90 = 1")
        .withColumn("week_start", week_start("call_created_at"))
        .select(
            *group_cols,
            *("call_id", "contact_id", "call_created_at"),
            *("is_inbound", "is_answered", "talk_duration", "cc90"),
        )
    )
    weekly_df = (
        facts_df.filter(_IS_TIMESTAMPED_OUTBOUND)
        .groupBy(*group_cols)
        .agg(*named(**_CALL_COUNTS, talk_secs="coalesce(sum(talk_duration), 0)"))
    )
    sales_df = attribute_sales(facts_df, sources, "is_inbound", *group_cols).filter(
        "is_inbound = 0"
    )
    return weekly_df.join(
        sales_df.groupBy(*group_cols).count(), group_cols, "left"
    ).selectExpr(
        "* EXCEPT (count)",
        "coalesce(count, 0) AS closing_calls",
        "cc90s / calls AS cc90_rate",
    )


def agent_leaderboard(spark: SparkSession, location: Location) -> DataFrame:
    """Rank sales agents within each month by closing calls, then by CC90 count."""
    sources = Sources.at(spark, location)
    has_timestamp = "call_created_at IS NOT NULL"
    facts_df = materialize_facts(
        sources, "call_created_at", "is_inbound", "cc90", where=has_timestamp
    )
    sales_df = attribute_sales(facts_df, sources).select("call_id", "client_id")
    monthly_df = (
        skew_join(
            _get_call_agents(sources),
            facts_df.join(sales_df, "call_id", "left"),
            "call_id",
        )
        .filter("is_inbound = on_inbound")
        .groupBy(month_start("call_created_at").alias("call_month"), "agent_id")
        .agg(
            *named(
                calls="count(*)", cc90s="sum(cc90)", closing_calls="count(client_id)"
            )
        )
    )
    # Window partitions stay small: each month has one row per agent.
    rank_expr = (
        "rank() OVER (PARTITION BY call_month ORDER BY closing_calls DESC, cc90s DESC)"
    )
    return monthly_df.selectExpr("*", f"bigint({rank_expr}) AS month_rank")


def _get_call_agents(sources: Sources) -> DataFrame:
    """Return the distinct agents who placed or answered (``on_inbound = 1``) each call."""
    rules = sources.rules
    placed_df = sources["originators"].filter("originator_type = 'User'")
    answered_df = sources["dials"].filter(f"dial_result = {rules.connected_result}")
    return (
        placed_df.selectExpr("v_call_log_id", "originator_id", "0")
        .union(answered_df.selectExpr("v_call_log_id", "dialed_id", "1"))
        .toDF("call_id", "agent_id", "on_inbound")
        .filter(
            col("agent_id").isNotNull() & ~col("agent_id").isin(*rules.dialer_users)
        )
        .distinct()
    )


def provider_outage_days(
    spark: SparkSession, location: Location, base_days: int = 28, min_calls: int = 20
) -> DataFrame:
    """Return daily counts per carrier, flagging answer rates below half the trailing baseline."""
    sources = Sources.at(spark, location)
    daily_df = (
        call_headers(sources["calls"], sources.rules, ["provider"])
        .filter("call_created_at IS NOT NULL")
        .groupBy("provider", *named(call_date="date(call_created_at)"))
        .agg(*named(calls="count(*)", connects="sum(is_answered)"))
    )
    # Window partitions stay small: each carrier has one row per day, regardless of call volume.
    baseline_window = (
        "OVER (PARTITION BY provider ORDER BY unix_date(call_date) "
        f"RANGE BETWEEN {int(base_days)} PRECEDING AND 1 PRECEDING)"
    )
    # Cross-multiply as decimals to compare the rates exactly and without overflow.
    outage_condition = (
        "2 * connects::DECIMAL(18) * base_calls < base_connects::DECIMAL(18) * calls "
        f"AND least(calls, base_calls) >= {int(min_calls)}"
    )
    return daily_df.selectExpr(
        "*",
        f"coalesce(sum(calls) {baseline_window}, 0) AS base_calls",
        f"coalesce(sum(connects) {baseline_window}, 0) AS base_connects",
    ).selectExpr("*", f"int({outage_condition}) AS is_outage")


def missed_inbound_callbacks(spark: SparkSession, location: Location) -> DataFrame:
    """Return each missed inbound call with the contact's next outbound call and the wait time.

    Each contact's calls are sorted by descending time and the last outbound call is forward-filled.
    The missed call sorts first on timestamp ties, so a callback is always strictly later.
    """
    is_outbound_or_missed = (
        "contact_id IS NOT NULL AND call_created_at IS NOT NULL "
        "AND (is_inbound = 0 OR is_answered = 0)"
    )
    sources = Sources.at(spark, location)
    facts_df = materialize_facts(
        sources, "call_created_at", "is_inbound", "cc90", where=is_outbound_or_missed
    )
    order_by = ["call_created_at", "is_inbound", "call_id"]
    return (
        Timeline(facts_df, "contact_id", order_by, descending=True)
        .scan(
            callback=last_non_null(
                "if(is_inbound = 0, struct(call_id, call_created_at, cc90), NULL)"
            )
        )
        .filter("is_inbound = 1")
        .select(
            "call_id",
            "contact_id",
            *named(
                missed_at="call_created_at",
                callback_id="callback.call_id",
                callback_cc90="callback.cc90",
                wait_secs=seconds_between(
                    "call_created_at", "callback.call_created_at"
                ),
            ),
        )
    )
