"""Range-partitioned window aggregates match a Python reference and spread hot keys over tasks."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from ringrank.operators.ranking import lower_medians, rank_by_score
from ringrank.operators.sizing import HOT_KEY_ROWS_SETTING
from ringrank.operators.timeline import (
    WindowFrame,
    Timeline,
    max_over,
    last_non_null,
    min_over,
    previous_non_null,
    total,
)
from ringrank.sources.literals import create_literal_df
from tests.support import collect_by_key, session_settings

SCHEMA = "id bigint, key string, step int, value bigint"


def build_aggregates():
    return {
        "through": total("value"),
        "before": total("value", WindowFrame.BEFORE),
        "whole": total("value", WindowFrame.WHOLE),
        "peak": max_over("value", WindowFrame.BEFORE),
        "floor": min_over("value", WindowFrame.WHOLE),
        "filled": last_non_null("value"),
        "lagged": previous_non_null("value"),
    }


def compute_expected_aggregates(rows, descending):
    def aggregate(agg_func, frame):
        values = [row[3] for row in frame if row[3] is not None]
        return agg_func(values) if values else None

    def last(values):
        return values[-1]

    expected = {}
    for key in {row[1] for row in rows}:
        group = [row for row in rows if row[1] == key]
        group.sort(
            key=lambda row: (row[2] is not None, row[2], row[0]), reverse=descending
        )
        for i, row in enumerate(group):
            cumulative_rows, preceding_rows = group[: i + 1], group[:i]
            expected[row[0]] = (
                *(
                    aggregate(sum, frame)
                    for frame in (cumulative_rows, preceding_rows, group)
                ),
                aggregate(max, preceding_rows),
                aggregate(min, group),
                aggregate(last, cumulative_rows),
                aggregate(last, preceding_rows),
            )
    return expected


def scan(spark, rows, descending):
    timeline = Timeline(
        create_literal_df(spark, rows, SCHEMA), "key", ["step", "id"], descending
    )
    return collect_by_key(
        timeline.scan(**build_aggregates()), "id", *build_aggregates()
    )


@pytest.mark.parametrize("descending", [False, True])
def test_hot_and_null_keys_with_ties_and_sparse_values(spark, descending):
    rng = random.Random(1)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"cold {row_id % 40}"]),
            rng.choice([None, 5, 5, 5, rng.randint(0, 99)]),
            rng.choice([None] * 30 + [rng.randint(-50, 50)]),
        )
        for row_id in range(1200)
    ]
    assert scan(spark, rows, descending) == compute_expected_aggregates(
        rows, descending
    )


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.none() | st.integers(0, 3),
            st.none() | st.integers(-(10**9), 10**9),
        ),
        max_size=40,
    ),
    st.booleans(),
)
def test_aggregates_with_hot_key_threshold_of_one_row(
    spark, generated_rows, descending
):
    rows = [(row_id, *row) for row_id, row in enumerate(generated_rows)]
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "1"}):
        assert scan(spark, rows, descending) == compute_expected_aggregates(
            rows, descending
        )


def test_hot_key_is_distributed_across_tasks_and_joined_to_lookup(spark):
    skewed_df = spark.range(40_000).selectExpr(
        "id * id AS id", "if(id % 10 < 9, -1, id) AS key"
    )
    lookup_df = create_literal_df(
        spark, [(-1, "hot"), (9, "cold")], "key bigint, name string"
    )
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_conf):
        result_df = Timeline(skewed_df, "key", ["id"]).scan(
            attach=lookup_df, place=total("1")
        )
        tasks = (
            result_df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .agg(count("*").alias("rows"), count("name").alias("named"), F.max("place"))
            .collect()
        )
    assert max(task.rows for task in tasks) < 40_000 / 3
    assert sum(task.rows for task in tasks) == 40_000
    assert sum(task.named for task in tasks) == 36_001
    assert max(task[-1] for task in tasks) == 36_000


def test_ranking_with_skewed_scores(spark):
    rng = random.Random(2)
    common_scores = [0.25, 0.25, 0.25, 0.0, 1.0]
    rows = [
        (row_id, rng.choice([*common_scores, rng.randint(0, 300) / 1e5]))
        for row_id in range(503)
    ]
    ranked_df = rank_by_score(
        create_literal_df(spark, rows, "id bigint, score double"), "score", "id"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert collect_by_key(
        ranked_df, "id", "queue_position", "decile", "expected_cc90s"
    ) == {
        row[0]: (
            i + 1,
            i * 10 // 503 + 1,
            pytest.approx(sum(s for _, s in sorted_rows[: i + 1])),
        )
        for i, row in enumerate(sorted_rows)
    }


def test_lower_medians(spark):
    groups = {
        "odd": [5, 1, 3],
        "even": [4, 1, 3, 2],
        "tied": [7, 7, 7, 9],
        "long": range(400),
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = lower_medians(
        create_literal_df(spark, rows, "key string, value int"), "key", "value"
    )
    assert collect_by_key(medians_df, "key", "value") == {
        "odd": 3,
        "even": 2,
        "tied": 7,
        "long": 199,
    }
