"""Tests that incrementally loaded stores match a full batch recomputation."""

import random

import pytest

from ringrank import Sources
from ringrank.definitions import sql_definition
from ringrank.jobs.incremental import (
    CallFactStore,
    CurrentScores,
    LeadScoreStore,
    SnapshotStore,
)
from ringrank.sources.literals import create_literal_df
from ringrank.storage.tables import KeyedTable
from tests.support import (
    AS_OF,
    INJECTED_FAILURE_MESSAGE,
    assert_same_table,
    collect_by_key,
    read_file_contents,
    run_sql,
    stop,
    write_tables,
)
from tests.worked_example import EXPECTED_SCORES, WORKED_EXAMPLE, contacts_with_statuses

WORKING, LOST, DO_NOT_CALL = 2, 3, 5


def split_into_two_loads(spark, tables, roles, base_path):
    """Randomly split the given tables into two loads, so duplicates and legs arrive separately."""
    rng = random.Random(5)
    assignments = {
        role: [(rng.random() < 0.1, row) for row in tables[role]] for role in roles
    }
    for late in (False, True):
        load_tables = {
            role: [row for is_late, row in rows if is_late == late]
            for role, rows in assignments.items()
        }
        yield Sources(
            spark, write_tables(base_path / f"late={late}", {**tables, **load_tables})
        )


def apply_with_failure_and_replay(store, store_path, loads, monkeypatch):
    first_load, second_load = loads
    before_rows = store.apply("first", first_load).collect()
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(KeyedTable, "upsert", stop)
        store.apply("second", second_load)
    store.apply("second", second_load)
    files_before = read_file_contents(store_path)
    after_df = store.apply("second", second_load)
    assert read_file_contents(store_path) == files_before
    return before_rows, after_df


def test_call_facts_handle_early_and_late_arriving_legs(
    spark, messy, messy_rows, tmp_path, monkeypatch
):
    loads = split_into_two_loads(
        spark, messy_rows, ["calls", "originators", "dials"], tmp_path
    )
    store = CallFactStore(spark, tmp_path / "store")
    before_rows, after_df = apply_with_failure_and_replay(
        store, tmp_path / "store", loads, monkeypatch
    )
    assert_same_table(
        after_df.drop("merge_action"), run_sql(sql_definition("call_facts"), messy)
    )

    facts_before = {row.call_id: row[:-1] for row in before_rows}
    after_rows = after_df.collect()
    for row in after_rows:
        matched_action = (
            "unchanged" if facts_before.get(row.call_id) == row[:-1] else "updated"
        )
        assert row.merge_action == (
            matched_action if row.call_id in facts_before else "inserted"
        )
    assert {row.merge_action for row in after_rows} == {
        "inserted",
        "updated",
        "unchanged",
    }


def test_snapshot_refreshes_only_contacts_with_new_calls(
    spark, messy, messy_rows, tmp_path, monkeypatch
):
    loads = split_into_two_loads(spark, messy_rows, ["calls"], tmp_path)
    store = SnapshotStore(spark, tmp_path / "store")
    before_rows, after_df = apply_with_failure_and_replay(
        store, tmp_path / "store", loads, monkeypatch
    )
    expected = run_sql(sql_definition("lead_snapshot"), messy).drop(
        ["closed_that_call", "rn"]
    )
    assert_same_table(after_df.drop("merge_action"), expected)

    attempts_before = {row.contact_id: row.previous_attempts for row in before_rows}
    after_rows = after_df.collect()
    for row in after_rows:
        is_unchanged = attempts_before.get(row.contact_id) == row.previous_attempts
        matched_action = "untouched" if is_unchanged else "refreshed"
        assert row.merge_action == (
            matched_action if row.contact_id in attempts_before else "inserted"
        )
    assert {"untouched", "refreshed"} <= {row.merge_action for row in after_rows}


def create_example_load(spark, path, calls, contacts):
    tables = {**WORKED_EXAMPLE, "calls": calls, "contacts": contacts}
    return Sources(spark, write_tables(path, tables))


def test_snapshot_reflects_status_changes_without_new_calls(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path / "store")
    calls = WORKED_EXAMPLE["calls"]
    first_load = create_example_load(
        spark, tmp_path / "1", calls, contacts_with_statuses(LOST, WORKING)
    )
    second_load = create_example_load(
        spark, tmp_path / "2", [], contacts_with_statuses(WORKING, DO_NOT_CALL)
    )
    assert collect_by_key(
        store.apply("first", first_load), "contact_id", "previous_attempts"
    ) == {2: 1}
    assert collect_by_key(
        store.apply("second", second_load), "contact_id", "previous_attempts"
    ) == {1: 4}


def test_score_store_applies_calls_and_contact_updates_separately(
    spark, tmp_path, monkeypatch
):
    store = LeadScoreStore(spark, tmp_path / "store")

    def apply_load(load_id, calls, contacts):
        sources = create_example_load(spark, tmp_path / load_id, calls, contacts)
        result_df = store.apply(load_id, sources, as_of=AS_OF)
        return collect_by_key(
            result_df, "contact_id", "previous_attempts", "merge_action"
        )

    calls = WORKED_EXAMPLE["calls"]
    assert apply_load("both", calls[2:], contacts_with_statuses(LOST, WORKING)) == {
        2: (1, "inserted")
    }
    assert apply_load("calls", calls[:3], []) == {2: (1, "unchanged")}
    updated_contacts = contacts_with_statuses(WORKING, DO_NOT_CALL)[:2]
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(KeyedTable, "merge", stop)
        apply_load("contacts", [], updated_contacts)
    assert collect_by_key(store.scores.read(), "contact_id", "score_final") == {
        2: EXPECTED_SCORES[2]
    }
    assert apply_load("contacts", [], updated_contacts) == {1: (4, "inserted")}
    files_before = read_file_contents(tmp_path / "store")
    apply_load("contacts", [], updated_contacts)
    assert read_file_contents(tmp_path / "store") == files_before
    assert collect_by_key(store.scores.read(), "contact_id", "score_final") == {
        1: EXPECTED_SCORES[1]
    }


def test_merge_syncs_score_table_to_latest_run(spark, tmp_path):
    def create_scores_df(scores):
        return create_literal_df(
            spark, scores.items(), "contact_id bigint, score_final double"
        )

    table = CurrentScores(spark, tmp_path)
    table.merge("monday", create_scores_df({1: 0.1, 2: 0.2, 3: 0.3}))
    new_scores = {1: 0.1, 2: 0.25, 4: 0.4}
    for _ in range(2):
        changes_df = table.merge("tuesday", create_scores_df(new_scores))
        assert collect_by_key(
            changes_df, "contact_id", "old_score", "new_score", "merge_action"
        ) == {
            1: (0.1, 0.1, "unchanged"),
            2: (0.2, 0.25, "updated"),
            3: (0.3, None, "deleted"),
            4: (None, 0.4, "inserted"),
        }
    rerun_df = table.merge(
        "the same run under another name", create_scores_df(new_scores)
    )
    assert collect_by_key(rerun_df, "contact_id", "merge_action") == dict.fromkeys(
        new_scores, "unchanged"
    )
    assert (
        collect_by_key(table.scores.read(), "contact_id", "score_final") == new_scores
    )
