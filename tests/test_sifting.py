"""Tests that a load with sparse keys shuffles only a small part of a large table."""

import uuid

from ringrank import Sources
from ringrank.operators.joins import split_by_bloom_filter
from ringrank.operators.narrowing import prune_sources
from ringrank.storage.tables import KeyedTable
from tests.support import collect_by_key, session_settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def measure_shuffled_rows(spark, action):
    """Run ``action`` with auto-broadcast disabled and return its result and shuffled row count."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        with session_settings(spark, NO_BROADCASTS):
            result = action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    )
    attempts = map(jvm_sc.statusStore().lastStageAttempt, tracked_stage_ids)
    return result, sum(attempt.shuffleWriteRecords() for attempt in attempts)


def test_bloom_filter_split_preserves_rows_without_false_negatives(spark):
    df = spark.range(-5000, 5000).selectExpr("nullif(id, 1) AS id")
    keys_df = spark.range(-5000, 5000, 10).selectExpr("int(id) AS id")
    candidates, unmatched = (
        [row.id for row in split_df.collect()]
        for split_df in split_by_bloom_filter(df, keys_df, 1000)
    )
    assert set(range(-5000, 5000, 10)) <= set(candidates) and len(candidates) < 1500
    assert len(candidates + unmatched) == len({*candidates, *unmatched}) == 10_000


def test_sparse_merge_and_read_avoid_full_table_shuffle(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id bigint, value string", ["id"])
    table.upsert("large", spark.range(20_000).selectExpr("id", "'old' AS value"))
    changes_df = spark.range(0, 20_001, 100).selectExpr("id", "'new' AS value")

    def merge_and_collect():
        table.merge("scattered", changes_df, replacing=table.read(matching=changes_df))
        return collect_by_key(
            table.outcome_of("scattered"), "id", "value", "merge_action"
        )

    merge_result, shuffled_row_count = measure_shuffled_rows(spark, merge_and_collect)
    assert merge_result == {
        **dict.fromkeys(range(20_000), ("old", "unchanged")),
        **dict.fromkeys(range(0, 20_000, 100), ("new", "updated")),
        20_000: ("new", "inserted"),
    }
    assert 0 < shuffled_row_count < 10_000


def test_prunes_legs_to_sparse_call_ids_without_broadcast(spark):
    sources = Sources(spark).replace(dials=spark.range(20_000).toDF("v_call_log_id"))
    with session_settings(spark, NO_BROADCASTS):
        legs = prune_sources(sources, spark.range(0, 20_000, 20), "dials")[
            "dials"
        ].collect()
    assert set(range(0, 20_000, 20)) <= {leg.v_call_log_id for leg in legs}
    assert len(legs) < 2000


def test_range_filter_splits_on_large_gaps_and_merges_nearby_ranges(spark):
    sources = Sources(spark).replace(contacts=spark.range(200_000))
    ids_df = spark.range(5, 6).union(spark.range(100_000, 150_000))
    with session_settings(spark, NO_BROADCASTS):
        contacts_df = prune_sources(sources, ids_df, "contacts")["contacts"]
    plan = contacts_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(">=") == 2
    assert ids_df.subtract(contacts_df).isEmpty() and contacts_df.count() == 50_001
