"""Tests that physical plans keep the properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from ringrank import Sources
from ringrank.operators.joins import lookup_join, skew_join
from ringrank.operators.narrowing import (
    prune_sources_for_calls,
    compute_key_ranges,
    build_range_filter,
)
from ringrank.operators.snapshot import get_active_lead_calls, get_latest_calls
from ringrank.plans.calls import call_facts, call_history, contact_call_totals
from ringrank.plans.queues import call_queue_top_leads, compute_current_scores
from ringrank.sources.literals import create_literal_df
from ringrank.storage.scratch import materialize
from tests.support import AS_OF, assert_same_table, session_settings

# Disable automatic broadcast joins and scale the skew thresholds down to test-sized data.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "64",
}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [call_history, call_queue_top_leads])
def test_plan_has_no_cartesian_joins_python_udfs_or_single_partitions(
    spark, messy, query
):
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        plan = physical_plan(query(spark, messy))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_call_facts_use_four_shuffles_and_predicate_pushdown(spark, messy):
    with session_settings(
        spark, {**LARGE_INPUT_SETTINGS, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = physical_plan(call_facts(spark, messy))
    assert plan.count("Exchange hashpartitioning") == 4
    assert re.search(
        r"PushedFilters: \[.*In\(call_type, \[1,2\]\).*In\(line_type", plan
    )


def test_call_facts_salt_hot_key_without_sort_aggregate_or_extra_scans(spark, messy):
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        plan = physical_plan(call_facts(spark, messy))
    assert "_salt" in plan and "SortAggregate" not in plan
    assert len(re.findall(r"FileScan parquet \[v_call_log_id", plan)) == 2


def test_latest_calls_self_join_reads_only_cc90_calls(spark, messy):
    calls_df = materialize(get_active_lead_calls(Sources(spark, messy)))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(get_latest_calls(calls_df))
    join_scan = re.search(r"Join [^\n]*Inner.*?FileScan ([^\n]*)", plan, re.DOTALL)[1]
    assert "EqualTo(cc90,1)" in join_scan


def test_sources_are_pruned_despite_one_old_call_in_batch(spark, messy):
    call_ids = sorted({row.id for row in Sources(spark, messy)["calls"].collect()})
    with session_settings(
        spark, {**LARGE_INPUT_SETTINGS, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        sources = Sources(spark, messy)
        batch_df = sources["calls"].filter(col("id").isin(call_ids[0], *call_ids[-5:]))
        pruned = prune_sources_for_calls(sources, batch_df)
        assert "GreaterThanOrEqual(v_call_log_id" in physical_plan(pruned["dials"])
        assert pruned["dials"].count() < sources["dials"].count() / 10
        assert pruned["contacts"].count() < sources["contacts"].count() / 2
        assert_same_table(
            call_facts(spark, pruned),
            call_facts(spark, sources.replace(calls=batch_df)),
        )


def test_range_filter_covers_extreme_keys_with_bounded_range_count(spark):
    keys = [
        -(2**63),
        -1,
        0,
        2**63 - 1,
        *(3**power for power in range(39)),
        *range(0, 90_000, 9),
    ]
    keys_df = create_literal_df(spark, zip([None, *keys]), "id bigint")
    condition = build_range_filter("id", compute_key_ranges(keys_df))
    assert keys_df.filter(condition).count() == len(keys)
    assert condition.count("BETWEEN") == 64


def test_unused_columns_are_pruned(spark, messy):
    plan = physical_plan(contact_call_totals(spark, messy))
    assert not re.search("message|caller_id|provider|originator_type|created_at", plan)


def test_scoring_does_not_read_label_only_tables(spark, messy):
    scores_df = compute_current_scores(Sources(spark, messy), "production", AS_OF)
    assert not any(
        "client_accounts" in file or "ew_gw" in file for file in scores_df.inputFiles()
    )


def test_top_leads_limit_is_applied_before_shuffle(spark, messy):
    plan = physical_plan(call_queue_top_leads(spark, messy))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS v"
    )
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        max_df = skewed_df.groupBy("key").agg({"v": "max"}).toDF("key", "peak")
        below_max_df = (
            skew_join(skewed_df, max_df, "key")
            .filter("v < peak")
            .groupBy("key")
            .count()
        )
        assert [tuple(row) for row in below_max_df.collect()] == [(0, 29_999)]
    assert "skew=true" in physical_plan(below_max_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_hot_keys_without_aqe(spark, how):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END AS key"
    )
    skewed_df = spark.range(0, 8000, 1, 16).selectExpr("id", key_expr)
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    no_aqe_settings = {**LARGE_INPUT_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    with session_settings(spark, no_aqe_settings):
        joined_df = lookup_join(skewed_df, lookup_df, "key", how)
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
        assert_same_table(
            joined_df,
            skewed_df.join(lookup_df, "key", how).select("id", "key", "value"),
        )
    assert max(size for _, size in partition_sizes) <= 8000 / 16
