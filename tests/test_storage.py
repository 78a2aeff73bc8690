"""Stored tables and outputs stay consistent across failures, retries and rebuilds."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from ringrank.sources.literals import create_literal_df
from ringrank.storage.files import Folder
from ringrank.storage.json_array import read_json_array, write_json_array
from ringrank.storage.partitions import PartitionedOutput
from ringrank.storage.scratch import ScratchFolder, materialize, get_shared_root
from ringrank.storage.tables import AppendTable, KeyedTable
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    collect_by_key,
    read_file_contents,
    session_settings,
    stop,
    with_injected_failure,
)

SCHEMA = "id bigint, value string"


@pytest.fixture
def rows(spark):
    return lambda values: create_literal_df(spark, values.items(), SCHEMA)


def test_append_is_idempotent(spark, rows, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA)
    assert table.read().count() == 0
    table.append("day 1/a.b:c", rows({1: "a"}))
    retry_df = table.append("day 1/a.b:c", rows({9: "ignored"}))
    table.append("day 2", rows({2: None}))
    assert collect_by_key(retry_df, "id", "value") == {1: "a"}
    assert collect_by_key(table.read(), "id", "value") == {1: "a", 2: None}


def test_merge_writes_only_changed_rows(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"])
    table.merge(
        "first", rows({1: "same", 2: "old", 3: None, 4: "gone", 5: None}), table.read()
    )
    second_load = {1: "same", 2: None, 3: None, 5: "set", 6: None}
    changes_df = table.merge("second", rows(second_load), replacing=table.read())
    expected_actions = {2: "updated", 5: "updated", 6: "inserted"}
    assert collect_by_key(changes_df, "id", "merge_action") == {
        **expected_actions,
        4: "deleted",
    }
    assert collect_by_key(table.read(), "id", "value") == second_load
    actual_actions = collect_by_key(table.outcome_of("second"), "id", "merge_action")
    assert actual_actions == {**expected_actions, 1: "unchanged", 3: "unchanged"}
    assert table.merge("third", rows(second_load), replacing=table.read()).count() == 0


def test_failed_upsert_is_not_committed_and_can_be_retried(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"])
    table.upsert("first", rows({1: "a", 2: "b"}))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.upsert("second", with_injected_failure(rows({1: "x", 2: "y"}), "value"))
    assert not table.has("second")
    assert collect_by_key(table.read(), "id", "value") == {1: "a", 2: "b"}
    table.upsert("second", rows({1: "x"}))
    assert collect_by_key(table.read(), "id", "value") == {1: "x", 2: "b"}


def test_compaction_limits_read_amplification(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"], compact_after=2)
    table.upsert("start", rows({-1: "doomed", -2: "kept"}))
    table.upsert("delete", rows({-1: None}).withColumn("merge_action", lit("deleted")))
    for i in range(4):
        table.upsert(f"load {i}", rows({0: str(i)}))
    assert collect_by_key(table.read(), "id", "value") == {-2: "kept", 0: "3"}
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert collect_by_key(table.read(before="load 2"), "id", "value") == {
        -2: "kept",
        0: "1",
    }


def test_lookups_skip_files_and_small_upserts_do_not_rewrite_large_table(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"], compact_after=2)
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
        table.upsert(
            "large",
            spark.range(30_000).selectExpr("id", "'old' AS value").repartition(3),
        )
    base_files = set(table.read().inputFiles())
    table.upsert("delete", rows({7: None}).withColumn("merge_action", lit("deleted")))
    for i in range(3):
        table.upsert(f"load {i}", rows({29_000: str(i)}))

    matched_df = table.read(matching=rows(dict.fromkeys([7, 8, 29_000, 10**9])))
    assert collect_by_key(matched_df, "id", "value") == {8: "old", 29_000: "2"}
    assert len(base_files) >= 30 and len(base_files & set(matched_df.inputFiles())) == 2
    assert base_files < set(table.read().inputFiles())


def test_string_key_lookup_works_without_listing_history(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "find", stop)
    for i in range(5):
        table = AppendTable(
            spark, tmp_path, SCHEMA, ordered_by="value", compact_after=2
        )
        table.append(f"load {i}", rows({i: "ab"[i % 2]}))
    assert table.revision == 5 and table.has("load 0") and not table.has("load 5")
    assert collect_by_key(
        table.read(matching=rows({0: "b", 1: "b"})), "id", "value"
    ) == {1: "b", 3: "b"}


def test_supersede_retains_only_latest_scratch_table(spark, rows, tmp_path):
    scratch = ScratchFolder(spark, str(tmp_path))
    df = scratch.keep(rows({1: "a"}))
    for _ in range(2):
        df = scratch.supersede(df.union(df))
    assert df.count() == 4 and len(list(tmp_path.rglob("_SUCCESS"))) == 1


def test_partitions_are_rebuilt_independently(spark, rows, tmp_path):
    output = PartitionedOutput(spark, tmp_path, "id bigint", ["value"])
    output.write(rows({1: "007", 2: "b", 3: "c"}))
    original_contents = read_file_contents(tmp_path / "value=007")
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        output.write(with_injected_failure(rows({4: "b"}), "id"), covering=[("c",)])
    assert collect_by_key(output.read(), "id", "value") == {1: "007", 2: "b", 3: "c"}

    # Simulate the orphaned output of a completed task whose job was killed before cleanup.
    orphan_path = tmp_path / "_temporary/0/task_0_0000_m_000000/value=b/revision=2"
    rows({99: "b"}).select("id").write.parquet(str(orphan_path))
    output.write(rows({4: "b"}), covering=[("c",)])
    assert collect_by_key(output.read(), "id", "value") == {1: "007", 4: "b"}
    assert collect_by_key(output.read([("b",), ("never written",)]), "id", "value") == {
        4: "b"
    }
    assert read_file_contents(tmp_path / "value=007") == original_contents


def test_rejects_path_traversal_in_partition_value(spark, rows, tmp_path):
    output = PartitionedOutput(spark, tmp_path, SCHEMA, ["name"])
    with pytest.raises(ValueError, match="partition"):
        output.write_partition(("../elsewhere",), rows({}))


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_json_array_round_trip_across_many_parts_and_splits(spark, tmp_path, size):
    df = materialize(
        spark.range(size).selectExpr(f"{2**62} + id AS id", "-id AS place")
    )
    file = tmp_path / "array.json"
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "9000",
    }
    with session_settings(spark, small_partition_conf):
        write_json_array(df, ["place"], ["id"], str(file))
        actual = collect_by_key(
            read_json_array(spark, str(file), "id bigint"), "array_position", "id"
        )
    ids = [2**62 + i for i in reversed(range(size))]
    assert json.loads(file.read_text()) == [{"id": row_id} for row_id in ids]
    assert actual == dict(enumerate(ids, start=1))


def test_json_array_write_is_atomic_and_never_overwrites(spark, rows, tmp_path):
    file = tmp_path / "array.json"
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        write_json_array(
            with_injected_failure(rows({1: "a"}), "value"), ["id"], ["value"], str(file)
        )
    assert not read_file_contents(tmp_path)
    write_json_array(rows({1: "a"}), ["id"], ["value"], str(file))
    with pytest.raises(FileExistsError):
        write_json_array(rows({1: "b"}), ["id"], ["value"], str(file))
    assert json.loads(file.read_text()) == [{"value": "a"}]


def test_concatenate_uses_native_concat_when_supported(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    concat_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for name, value in concat_fs_conf.items():
        hadoop_conf.set(name, value)
    folder = Folder(spark, tmp_path)
    for name in concat_fs_conf:
        hadoop_conf.unset(name)
    for name, text in {"a": "first ", "b": "", "c": "second"}.items():
        folder.create(name, text)
    folder.concatenate(["a", "b", "c"], "joined")
    assert (tmp_path / "joined").read_text() == "first second"


def test_scratch_uses_shared_root_and_cleans_up_only_its_own_files(
    spark, rows, tmp_path
):
    assert (
        get_shared_root(spark).removeprefix("file://")
        in materialize(rows({1: "a"})).inputFiles()[0]
    )
    (tmp_path / "bystander").write_text("stays")
    with ScratchFolder(spark, str(tmp_path)) as scratch:
        assert scratch.keep(rows({1: "a"})).count() == 1
    assert [path.name for path in tmp_path.iterdir()] == ["bystander"]
