"""Archival jobs for the monthly CC90 archive and the screened raw call log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringrank.functions.calls import screening_status
from ringrank.functions.clock import to_local_time, resolve_utc_time
from ringrank.functions.columns import named
from ringrank.operators.calls import CALL_DETAILS, FACT_SCHEMA, cc90_calls
from ringrank.operators.narrowing import prune_sources_for_calls
from ringrank.sources.schemas import TABLES
from ringrank.sources.tables import Location, Sources
from ringrank.storage.partitions import PartitionedOutput
from ringrank.storage.scratch import resolve_output_folder


def open_archive(spark: SparkSession, folder: str) -> PartitionedOutput:
    """Open the CC90 archive in ``folder``; ``read([("2023-07",)])`` returns a single month."""
    return PartitionedOutput(spark, folder, FACT_SCHEMA, ["call_month"])


def open_screened_log(spark: SparkSession, folder: str) -> PartitionedOutput:
    """Open the screened log in ``folder``; ``read([("kept",)])`` returns the countable calls."""
    return PartitionedOutput(
        spark, folder, f"{TABLES['calls'].schema}, copies bigint", ["verdict"]
    )


def cc90_call_archive(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Write CC90 call facts partitioned by local month, then read back and return the archive.

    Args:
        months: Rebuild only these partitions, such as ``2023-07``, or ``unknown`` for calls with a
            null timestamp.
    """
    sources = Sources.at(spark, location)
    archive = open_archive(spark, resolve_output_folder(spark, output))
    partitions = (
        archive.finished() if months is None else [(month,) for month in months]
    )
    if months is not None:
        predicate = (
            " OR ".join(
                _build_month_filter(month, sources.rules.zone) for month in months
            )
            or "false"
        )
        sources = prune_sources_for_calls(sources, sources["calls"].filter(predicate))
    month_expr = "coalesce(date_format(date(call_created_at), 'yyyy-MM'), 'unknown') AS call_month"
    cc90_df = cc90_calls(sources, CALL_DETAILS).selectExpr("*", month_expr)
    if months is not None:
        cc90_df = cc90_df.filter(col("call_month").isin(*months))
    archive.write(cc90_df.hint("rebalance", "call_month"), partitions)
    return archive.read()


def _build_month_filter(month: str, zone: str) -> str:
    """Build a UTC timestamp predicate covering a local month, even if DST changes at midnight."""
    if month == "unknown":
        return "created_at IS NULL"
    month_start = datetime.strptime(month, "%Y-%m").replace(tzinfo=ZoneInfo(zone))
    next_month_start = (month_start + timedelta(days=31)).replace(day=1)
    utc_bounds = [
        resolve_utc_time(day.replace(fold=fold))
        for day in (month_start, next_month_start)
        for fold in (0, 1)
    ]
    start, end = (
        f"TIMESTAMP_NTZ '{bound}'" for bound in (min(utc_bounds), max(utc_bounds))
    )
    return f"created_at >= {start} AND created_at < {end}"


def call_log_screening(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Deduplicate calls and write them partitioned by verdict: ``kept`` or a quarantine reason.

    Returns each call's local date, verdict and row count in the raw log.
    """
    sources = Sources.at(spark, location)
    calls_df = sources["calls"]
    aggregations = {name: f"first({name})" for name in calls_df.columns if name != "id"}
    deduplicated_df = calls_df.groupBy("id").agg(
        *named(**aggregations, copies="count(*)")
    )
    screened_log = open_screened_log(spark, resolve_output_folder(spark, output))
    labelled_df = deduplicated_df.withColumn("verdict", screening_status(sources.rules))
    screened_log.write(labelled_df, covering=screened_log.finished())
    local_date = to_local_time("created_at", sources.rules.zone).cast("date")
    return screened_log.read().select(
        *named(call_id="id", call_date=local_date), "copies", "verdict"
    )
