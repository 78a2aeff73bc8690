"""Tests that erasure deletes exactly the requested contacts' rows from all eligible versions."""

import pyarrow.parquet as pq
import pytest

from ringrank import Sources
from ringrank.jobs.erasure import CALL_ROLES, LEAD_ROLES, PersonalRecords
from ringrank.sources.literals import create_literal_df
from ringrank.sources.schemas import TABLES
from ringrank.storage.journal import Journal
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    create_arrow_table,
    assert_same_table,
    collect_by_key,
    read_file_contents,
    stop,
)


def requests(spark, contact_ids):
    return create_literal_df(
        spark, zip([*contact_ids, *contact_ids, None]), "contact_id bigint"
    )


def make_erasure_predicate(tables, contact_ids):
    call_types = {row["id"]: row["call_type"] for row in tables["calls"]}
    call_ids = {
        leg["v_call_log_id"]
        for role, party_col, exempt_type in (
            ("originators", "originator_id", 2),
            ("dials", "dialed_id", 1),
        )
        for leg in tables[role]
        if leg[party_col] in contact_ids
        and call_types.get(leg["v_call_log_id"]) != exempt_type
    }

    def should_erase(role, row):
        key_matches = row[TABLES[role].key] in (
            call_ids if role in CALL_ROLES else contact_ids
        )
        return key_matches and (role != "taggings" or row["taggable_type"] == "Contact")

    return should_erase


def test_interrupted_erasure_completes_on_retry_and_is_idempotent(
    spark, messy, messy_rows, tmp_path, monkeypatch
):
    contact_ids = {500, *(row["id"] for row in messy_rows["contacts"][::3])}
    records = PersonalRecords(spark, tmp_path)
    records.store(Sources(spark, messy))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Journal, "append", stop)
        records.erase(requests(spark, contact_ids))
    report = records.erase(requests(spark, contact_ids))

    report = collect_by_key(report, *report.columns)
    should_erase = make_erasure_predicate(messy_rows, contact_ids)
    for role in (*CALL_ROLES, *LEAD_ROLES):
        table, rows = TABLES[role], messy_rows[role]
        retained = [row for row in rows if not should_erase(role, row)]
        erased_keys = {row[table.key] for row in rows if should_erase(role, row)}
        assert report[table.name] == (
            len(rows),
            len(rows) - len(retained),
            len(retained),
            len(erased_keys),
        )
        assert_same_table(
            pq.read_table(tmp_path / table.name), create_arrow_table(role, retained)
        )

    files_before = read_file_contents(tmp_path)
    assert (
        records.erase(requests(spark, contact_ids)).filter("rows_erased > 0").isEmpty()
    )
    assert read_file_contents(tmp_path) == files_before


def test_versions_from_another_run_are_reported_not_deleted(
    spark, example, tmp_path, caplog
):
    PersonalRecords(spark, tmp_path).store(Sources(spark, example))
    reopened_records = PersonalRecords(spark, tmp_path)
    reopened_records.erase(requests(spark, [4]))
    assert reopened_records.read("contacts").count() == 3
    (stale_version_path,) = reopened_records.leftovers()
    assert (
        stale_version_path in caplog.text
        and spark.read.parquet(stale_version_path).count() == 4
    )
