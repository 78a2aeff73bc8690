"""Tests that scoring jobs write the expected output exactly once and are safe to retry."""

import json
from datetime import datetime, timedelta

import pytest

from ringrank import Rules, Sources
from ringrank.functions.clock import resolve_utc_time
from ringrank.jobs import scoring
from ringrank.jobs.archive import (
    call_log_screening,
    cc90_call_archive,
    open_archive,
    open_screened_log,
)
from ringrank.jobs.scoring import RunConflictError, ScoreHistory
from ringrank.plans.features import build_unsorted_snapshot
from ringrank.sources.models import load_model
from ringrank.storage.files import Folder
from ringrank.storage.partitions import PartitionedOutput
from ringrank.storage.scratch import materialize
from tests.support import (
    AS_OF,
    INJECTED_FAILURE_MESSAGE,
    collect_by_key,
    bind_test_dates,
    read_file_contents,
    session_settings,
    write_tables,
)
from tests.worked_example import (
    EXPECTED_SCORES,
    TWO_STUMP_MODEL,
    WORKED_EXAMPLE,
    make_call,
    make_contact,
    make_dial,
)

score_backfill = bind_test_dates(scoring.score_backfill)
score_leads = bind_test_dates(scoring.score_leads)
score_run_export = bind_test_dates(scoring.score_run_export)
score_snapshot = bind_test_dates(scoring.score_snapshot)

EVEN_ODDS_MODEL = {
    **TWO_STUMP_MODEL,
    "model_name": "candidate",
    "intercept": 0.0,
    "nodes": [],
}
EXPECTED_RECORDS = [
    {"contact_id": 2, "score_final": 0.24974},
    {"contact_id": 1, "score_final": 0.40131},
]


@pytest.fixture(scope="module")
def with_undated_lead(spark, tmp_path_factory):
    """Write the worked example plus lead 5, whose age is null, and return the path."""
    extra_rows = {
        "calls": [make_call(501, datetime(2023, 12, 5))],
        "dials": [make_dial(501, 5)],
        "contacts": [make_contact(5, None)],
    }
    tables = {
        role: rows + extra_rows.get(role, []) for role, rows in WORKED_EXAMPLE.items()
    }
    return write_tables(tmp_path_factory.mktemp("undated"), tables)


def read_committed_records(path):
    (marker,) = path.rglob("_FINISHED")
    part_files = sorted(marker.parent.glob("part-*"))
    return [
        json.loads(line)
        for file in part_files
        for line in file.read_text().splitlines()
    ]


def test_interrupted_run_completes_on_retry_and_is_idempotent(
    spark, with_undated_lead, tmp_path, monkeypatch, caplog
):
    original_create = Folder.create

    def fail_before_scores_commit(folder, name, text=""):
        if folder.path.endswith("/scores"):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_create(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Folder, "create", fail_before_scores_commit)
        score_leads(spark, with_undated_lead, output=tmp_path)
    assert ScoreHistory(spark, tmp_path).read().count() == 0

    scores_df = score_leads(spark, with_undated_lead, output=tmp_path)
    run_partition = "run_date=2024-02-01/run_time=180000"
    assert collect_by_key(scores_df, "contact_id", "score_final") == EXPECTED_SCORES
    assert (
        read_committed_records(tmp_path / "scores" / run_partition) == EXPECTED_RECORDS
    )
    quarantined_df = ScoreHistory(spark, tmp_path).set_aside.read()
    assert collect_by_key(quarantined_df, "contact_id", "null_inputs") == {
        5: "lead_age"
    }
    assert "1 leads set aside" in caplog.text

    files_before = read_file_contents(tmp_path)
    assert score_leads(spark, with_undated_lead, output=tmp_path).count() == 2
    assert read_file_contents(tmp_path) == files_before


def test_changed_model_rules_or_input_triggers_new_run(spark, tmp_path):
    tables = {**WORKED_EXAMPLE, "models": [TWO_STUMP_MODEL, EVEN_ODDS_MODEL]}
    input_path = write_tables(tmp_path / "in", tables)
    output_path = tmp_path / "out"

    def run_scoring(source, **options):
        scores_df = score_leads(spark, source, output=output_path, **options)
        return collect_by_key(scores_df, "contact_id", "score_final")

    assert run_scoring(input_path, model_name="candidate") == {1: 0.5, 2: 0.5}
    assert (
        run_scoring(Sources(spark, input_path, Rules(cc90_seconds=999)))[1] == 0.15447
    )
    assert run_scoring(input_path) == EXPECTED_SCORES
    write_tables(tmp_path / "in", {**tables, "contacts": tables["contacts"][:1]})
    assert run_scoring(input_path).keys() == {1}


def test_backfill_does_not_reuse_live_run_output(spark, example, tmp_path):
    run_time = datetime(2024, 1, 8, 18)
    assert score_leads(spark, example, output=tmp_path, as_of=run_time).count() == 2
    backfill_df = score_backfill(spark, example, output=tmp_path, run_times=[run_time])
    assert collect_by_key(backfill_df, "contact_id", "score_final") == {1: 0.54983}


def test_as_of_defaults_to_current_time(spark, example, tmp_path):
    scoring.score_leads(spark, example, output=tmp_path)
    run_time = ScoreHistory(spark, tmp_path).read().first().as_of
    assert timedelta(0) <= resolve_utc_time(None) - run_time < timedelta(hours=1)


def test_export_is_overwritten_only_with_redo(spark, tmp_path, caplog):
    input_path = write_tables(
        tmp_path / "in",
        {**WORKED_EXAMPLE, "models": [TWO_STUMP_MODEL, EVEN_ODDS_MODEL]},
    )
    score_run_export(spark, input_path, output=tmp_path)
    assert "copied by this process" in caplog.text
    files_before = read_file_contents(tmp_path)
    score_run_export(spark, input_path, output=tmp_path)
    with pytest.raises(RunConflictError):
        score_run_export(spark, input_path, "candidate", tmp_path)
    assert read_file_contents(tmp_path) == files_before

    new_export_df = score_run_export(
        spark, input_path, "candidate", tmp_path, redo=True
    )
    assert collect_by_key(new_export_df, "contact_id", "score_final") == {
        1: 0.5,
        2: 0.5,
    }
    (superseded_file,) = tmp_path.glob("*/_runs/*.json")
    assert json.loads(superseded_file.read_text()) == EXPECTED_RECORDS


def test_same_time_exports_on_different_days_write_separate_sorted_arrays(
    spark, example, tmp_path
):
    export_df = score_run_export(spark, example, output=tmp_path)
    score_run_export(spark, example, output=tmp_path, as_of=AS_OF + timedelta(days=5))
    files = sorted(tmp_path.glob("*/scores_180000.json"))
    first_export, second_export = (json.loads(file.read_text()) for file in files)
    assert first_export == EXPECTED_RECORDS
    assert second_export == [
        {"contact_id": 2, "score_final": 0.15447},
        EXPECTED_RECORDS[1],
    ]
    assert sorted(map(tuple, export_df.collect())) == [
        (AS_OF.date(), "scores_180000.json", 1, 2, 0.24974),
        (AS_OF.date(), "scores_180000.json", 2, 1, 0.40131),
    ]


def test_backfill_is_point_in_time_and_recomputes_only_required_runs(
    spark, example, tmp_path
):
    after_second_call = datetime(2024, 1, 8, 18)
    after_third_call = datetime(2024, 1, 10, 6)
    run_times = [after_second_call, after_third_call]
    first_run_path = tmp_path / "scores" / "run_date=2024-01-08"
    score_backfill(spark, example, output=tmp_path, run_times=[after_second_call])
    files_before = read_file_contents(first_run_path)

    score_backfill(spark, example, output=tmp_path, run_times=run_times)
    score_backfill(
        spark, example, output=tmp_path, run_times=[after_third_call], redo=True
    )
    assert read_file_contents(first_run_path) == files_before
    assert collect_by_key(
        ScoreHistory(spark, tmp_path).read(), "as_of", "contact_id", "score_final"
    ) == {
        after_second_call: (1, 0.54983),
        after_third_call: (1, 0.24974),
    }


def test_external_snapshot_is_audited_and_scored(
    spark, with_undated_lead, tmp_path, caplog
):
    sources = Sources(spark, with_undated_lead)
    snapshot_df = materialize(build_unsorted_snapshot(sources))
    input_df = snapshot_df.union(snapshot_df.filter("contact_id = 2"))
    scores_df = score_snapshot(
        input_df, load_model(sources["models"], "production"), tmp_path
    )
    assert collect_by_key(scores_df, "contact_id", "copies", "score_final") == {
        1: (1, EXPECTED_SCORES[1]),
        2: (2, EXPECTED_SCORES[2]),
    }
    assert read_committed_records(tmp_path / "scores") == EXPECTED_RECORDS
    assert "4 lead rows, 3 after dropping repeats; 0 null and 1 repeated" in caplog.text


def test_archive_rebuild_overwrites_only_requested_month(
    spark, example, with_undated_lead, tmp_path
):
    cc90_call_archive(spark, with_undated_lead, tmp_path)
    december_df = open_archive(spark, tmp_path).read([("2023-12",)])
    assert collect_by_key(december_df, "call_id", "call_month") == {501: "2023-12"}

    january_files = read_file_contents(tmp_path / "call_month=2024-01")
    rebuilt_df = cc90_call_archive(spark, example, tmp_path, months=["2023-12"])
    assert collect_by_key(rebuilt_df, "call_id", "call_month") == dict.fromkeys(
        [102, 104, 301], "2024-01"
    )
    assert read_file_contents(tmp_path / "call_month=2024-01") == january_files


def test_month_filter_is_pushed_down_and_handles_dst(spark, tmp_path, monkeypatch):
    midnight_utc_hours = [(3, 6), (4, 5), (11, 5), (12, 6)]
    month_starts = [
        datetime(2023, month, 1, hour) for month, hour in midnight_utc_hours
    ]
    call_times = [
        None,
        *(
            start - timedelta(microseconds=offset)
            for start in month_starts
            for offset in (1, 0)
        ),
    ]
    tables = {
        "calls": [
            make_call(call_id, call_time)
            for call_id, call_time in enumerate(call_times)
        ],
        "dials": [make_dial(call_id, 1) for call_id in range(len(call_times))],
    }
    original_write = PartitionedOutput.write
    plans = []

    def capture_plan_and_write(output, df, covering):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(output, df, covering)

    monkeypatch.setattr(PartitionedOutput, "write", capture_plan_and_write)
    input_path = write_tables(tmp_path / "in", tables)
    months = ["2023-03", "2023-11", "unknown"]
    large_input_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_settings(spark, large_input_settings):
        rebuilt_df = cc90_call_archive(spark, input_path, tmp_path / "out", months)
    expected = {0: "unknown", 2: "2023-03", 3: "2023-03", 6: "2023-11", 7: "2023-11"}
    assert collect_by_key(rebuilt_df, "call_id", "call_month") == expected
    assert "GreaterThanOrEqual(created_at,2023-03-01T06:00)" in plans[0]
    assert "GreaterThanOrEqual(v_call_log_id,6)" in plans[0]


def test_screening_separates_valid_and_quarantined_rows(spark, example, tmp_path):
    call_log_screening(spark, example, tmp_path)
    screened_log = open_screened_log(spark, tmp_path)
    assert screened_log.read([("kept",)]).count() == 6
    assert collect_by_key(screened_log.read([("discarded",)]), "id", "line_type") == {
        105: "lead"
    }
