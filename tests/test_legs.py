"""Tests that calls are joined to their legs in a single pass, regardless of leg count."""

from datetime import datetime

from ringrank.definitions import sql_definition
from ringrank.operators.sizing import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from ringrank.plans.calls import call_legs
from tests.support import assert_same_table, run_sql, session_settings, write_tables
from tests.worked_example import WORKED_EXAMPLE, make_call, make_dial

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_scans_each_log_once_without_aggregating_leg_ids(spark, example):
    settings = {**NO_BROADCASTS, HOT_KEY_ROWS_SETTING: str(DEFAULT_HOT_KEY_ROWS)}
    with session_settings(spark, settings):
        plan = (
            call_legs(spark, example)._jdf.queryExecution().optimizedPlan().toString()
        )
    scans = [line for line in plan.splitlines() if "Relation [" in line]
    assert sum("v_call_log_id" in scan for scan in scans) == 2
    assert sum("line_type" in scan for scan in scans) == plan.count("Aggregate") == 1


def test_handles_skew_on_one_both_or_neither_side(spark, tmp_path):
    originator_counts = {1: 40, 3: 30, 5: 1, 99: 40}
    dial_counts = {2: 40, 3: 30, 5: 2, 99: 40}
    tables = {
        **WORKED_EXAMPLE,
        "calls": [
            make_call(call_id, datetime(2023, 12, 1)) for call_id in (1, 1, 2, 3, 4, 5)
        ],
        "originators": [
            {"v_call_log_id": call_id, "originator_id": i % 3}
            for call_id, count in originator_counts.items()
            for i in range(count)
        ],
        "dials": [
            make_dial(call_id, i % 3)
            for call_id, count in dial_counts.items()
            for i in range(count)
        ],
    }
    input_path = write_tables(tmp_path, tables)
    expected = run_sql(sql_definition("call_legs"), input_path)
    assert expected.num_rows == 40 + 40 + 900 + 1 + 2
    with session_settings(spark, NO_BROADCASTS):
        assert_same_table(call_legs(spark, input_path), expected)
