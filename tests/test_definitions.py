"""Tests that every query with a SQL definition matches DuckDB's result for that SQL."""

import pytest

from ringrank.catalog import BATCH_JOBS
from ringrank.definitions import has_definition, sql_definition
from ringrank.operators.sizing import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_table,
    bind_test_dates,
    run_concurrently,
    run_sql,
    sample_folder,
    session_settings,
    write_tables,
)

JOBS_WITH_DEFINITIONS = [name for name in BATCH_JOBS if has_definition(name)]

# Maps each scenario name to (input tables, session settings).
SCENARIOS = {
    "odd rows": (
        generate_messy_tables(seed=7),
        {HOT_KEY_ROWS_SETTING: str(DEFAULT_HOT_KEY_ROWS)},
    ),
    "hot keys, no broadcasts, another zone": (
        generate_messy_tables(seed=8),
        {
            HOT_KEY_ROWS_SETTING: "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "America/New_York",
        },
    ),
    "empty tables": ({"models": generate_messy_tables(seed=7)["models"]}, {}),
}


def assert_matches_definition(spark, name, input_path):
    actual_df = bind_test_dates(BATCH_JOBS[name])(spark, input_path)
    assert_same_table(actual_df, run_sql(sql_definition(name), input_path))


@pytest.fixture(scope="module", params=SCENARIOS)
def outcomes(request, spark, tmp_path_factory):
    """Check the selected queries concurrently and return completed futures by query name."""
    tables, settings = SCENARIOS[request.param]
    input_path = write_tables(tmp_path_factory.mktemp("tables"), tables)
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [item.callspec.params for item in selected_tests]
    query_names = [
        case["name"] for case in cases if case[request.fixturename] == request.param
    ]
    with session_settings(spark, settings):
        return run_concurrently(
            lambda name: assert_matches_definition(spark, name, input_path), query_names
        )


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_definition_on_generated_tables(outcomes, name):
    outcomes[name].result()


@pytest.mark.parametrize(
    "name", ["call_history", "score_leads", "provider_outage_days"]
)
def test_matches_definition_on_sample_tables(spark, name):
    assert_matches_definition(spark, name, sample_folder("sf0.01"))
