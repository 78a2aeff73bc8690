"""Tests that the CLI passes its options through to batch jobs, stores and streams."""

import uuid

import pyarrow.parquet as pq
import pytest

from ringrank import Sources
from ringrank.cli import main
from ringrank.definitions import sql_definition
from ringrank.jobs.scoring import ScoreHistory
from ringrank.sources.literals import create_literal_df
from ringrank.sources.models import ID_COLUMNS, TreeModel
from ringrank.training.registry import ModelRegistry
from tests.support import create_arrow_table, assert_same_table, collect_by_key, run_sql
from tests.worked_example import EXPECTED_SCORES, WORKED_EXAMPLE

AS_OF_ARGS = ("--as-of", "2024-02-01T12:00:00-06:00")


@pytest.fixture
def run(spark, example, tmp_path):
    def run_and_read(command, *options):
        output_path = str(tmp_path / f"rows-{uuid.uuid4().hex}")
        main([command, "--input", example, "--save", output_path, *map(str, options)])
        return spark.read.parquet(output_path)

    return run_and_read


def test_score_leads_writes_run_partition(spark, run, tmp_path):
    run("score_leads", "--output", tmp_path, *AS_OF_ARGS)
    scores_df = ScoreHistory(spark, tmp_path).scores.read([("2024-02-01", "180000")])
    assert collect_by_key(scores_df, "contact_id", "score_final") == EXPECTED_SCORES


def test_merge_scores_applies_two_models_with_same_as_of(spark, run, tmp_path):
    store_args = ("--store", tmp_path / "store", *AS_OF_ARGS)
    assert (
        collect_by_key(run("merge_scores", *store_args), "contact_id", "new_score")
        == EXPECTED_SCORES
    )
    ModelRegistry(spark, tmp_path).save(TreeModel("even", 0.0, ID_COLUMNS, nodes=()))
    changes_df = run(
        "merge_scores", *store_args, "--registry", tmp_path, "--model-name", "even"
    )
    assert collect_by_key(changes_df, "contact_id", "new_score") == {1: 0.5, 2: 0.5}


def test_publish_scores_with_catalog_tables_and_status_lookup(
    spark, example, run, tmp_path
):
    spark.sql(f"CREATE SCHEMA crm LOCATION '{tmp_path / 'crm'}'")
    Sources(spark, example)["contacts"].drop("contact_status").write.saveAsTable(
        "crm.people"
    )
    statuses_df = create_literal_df(
        spark, [(1, "new"), (1, "new"), (9, "other")], "id int, name string"
    )
    statuses_df.write.parquet(str(tmp_path / "names"))
    options = ("--name", "crm.scores", "--output", tmp_path / "runs", *AS_OF_ARGS)
    options += ("--table", "contacts=crm.people")
    with pytest.raises(SystemExit, match="crm.people.contact_status is missing"):
        run("publish_scores", *options)
    with pytest.raises(SystemExit, match="table crm.absent is missing"):
        run("publish_scores", *options, "--table", "statuses=crm.absent")

    options += ("--table", f"statuses={tmp_path / 'names'}")
    published_df = run("publish_scores", *options)
    assert collect_by_key(
        published_df, "contact_id", "contact_status", "score_final"
    ) == {
        1: ("new", EXPECTED_SCORES[1]),
        2: (None, EXPECTED_SCORES[2]),
    }
    ModelRegistry(spark, tmp_path).save(TreeModel("even", 0.0, ID_COLUMNS, nodes=()))
    run("publish_scores", *options, "--registry", tmp_path, "--model-name", "even")
    assert collect_by_key(spark.table("crm.scores"), "contact_id", "score_final") == {
        1: 0.5,
        2: 0.5,
    }
    with pytest.raises(SystemExit, match="does not hold published scores"):
        run("publish_scores", *options, "--name", "crm.people")


def test_applies_rule_option(run):
    assert collect_by_key(
        run("sale_attribution", "--same-clock"), "client_id", "call_id"
    ) == {900: 102}


def test_runs_multiple_queries_on_shared_facts(spark, example, run, tmp_path):
    query_names = [
        "call_history",
        "sale_attribution",
        "cc90_rate_by_hour_weekday",
        "lead_score_ranking",
    ]
    outputs_df = run(
        "run_several", "--queries", *query_names, "--into", tmp_path, *AS_OF_ARGS
    )
    output_paths = collect_by_key(outputs_df, "query", "folder")
    for name in query_names:
        assert_same_table(
            spark.read.parquet(output_paths[name]),
            run_sql(sql_definition(name), example),
        )


def test_loads_model_from_registry(spark, run, tmp_path):
    ModelRegistry(spark, tmp_path).save(TreeModel("even", 0.0, ID_COLUMNS, nodes=()))
    ranked_df = run(
        "lead_score_ranking", "--registry", tmp_path, "--model-name", "even"
    )
    assert collect_by_key(ranked_df, "contact_id", "score_final") == {1: 0.5, 2: 0.5}


def test_upsert_call_facts_applies_load(run, tmp_path):
    assert (
        run(
            "upsert_call_facts", "--store", tmp_path / "store", "--load", "monday"
        ).count()
        == 6
    )


def test_sync_lead_scores_applies_load(run, tmp_path):
    scores_df = run(
        "sync_lead_scores",
        "--store",
        tmp_path / "store",
        "--load",
        "monday",
        *AS_OF_ARGS,
    )
    assert collect_by_key(scores_df, "contact_id", "score_final") == EXPECTED_SCORES


def test_erase_contacts_reports_remaining_rows(spark, run, tmp_path):
    spark.range(3, 4).toDF("contact_id").write.parquet(str(tmp_path / "asked"))
    report_df = run(
        "erase_contacts", "--store", tmp_path / "kept", "--requests", tmp_path / "asked"
    )
    remaining_counts = collect_by_key(
        report_df.filter("rows_erased > 0"), "table_name", "rows_after"
    )
    assert remaining_counts == {
        "contacts": 3,
        "v_call_logs": 6,
        "v_call_originator_logs": 6,
        "v_call_dial_logs": 6,
    }


def test_stream_lead_intake_processes_inbox(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    contacts = create_arrow_table("contacts", WORKED_EXAMPLE["contacts"])
    pq.write_table(contacts, tmp_path / "inbox" / "0.parquet")
    leads_df = run(
        "stream_lead_intake",
        "--inbox",
        tmp_path / "inbox",
        "--store",
        tmp_path / "store",
    )
    assert collect_by_key(leads_df, "contact_id", "is_test_prep") == {1: 1, 2: 0, 4: 0}


def test_unknown_model_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="stored model named 'absent'"):
        run("lead_score_ranking", "--model-name", "absent")
