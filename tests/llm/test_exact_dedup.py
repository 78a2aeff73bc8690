"""Test exact deduplication against reference SQL for different merge tree shapes."""

import pytest

from ringrank.llm.corpus import read_table, deduplicate_by_doc_id
from ringrank.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicates,
    merge_digests,
)
from ringrank.llm.queries import exact_dedup, sql_definition
from ringrank.sources.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_sorted_rows,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_table, sample_folder


@pytest.mark.parametrize(("fan_in", "run_entries"), [(2, 16), (8, 2_048)])
def test_matches_reference_sql_for_any_merge_tree(spark, fan_in, run_entries):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["hot text"] * 100,
        "hot \n text",
        "hot\ttext",
        "hot text ",
    ]
    texts += [generate_text(5, i % 70) for i in range(170)]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (3, "one"),
        (None, "one"),
        (None, "no id"),
        (-5, ""),
    ]
    docs_df = create_documents_df(spark, rows, partitions=8)
    expected = run_reference_sql(sql_definition("equal_texts"), docs_df)
    assert_same_table(
        find_duplicates(with_conflicting_columns(docs_df), fan_in, run_entries),
        expected,
    )


def test_query_matches_reference_sql(spark):
    folder = sample_folder("sf0.01")
    expected = run_reference_sql(
        sql_definition("equal_texts"), read_table(spark, folder, "documents")
    )
    assert_same_table(exact_dedup(spark, folder), expected)


def test_resolves_digest_collisions_at_every_merge_level(spark):
    rows = [(doc_id, doc_id % 4, 7, bytes([doc_id % 3])) for doc_id in range(12)]
    digests_df = create_literal_df(
        spark, rows, "doc_id bigint, node bigint, digest bigint, sha256 binary"
    )
    merged_df = merge_digests(digests_df, fan_in=2, run_entries=100)
    assert collect_sorted_rows(merged_df, "keep_id", "group_size") == [
        (0, 4),
        (1, 4),
        (2, 4),
    ]


def test_drop_exact_duplicates_preserves_schema_and_keeps_one_row_per_text(spark):
    rows = [(2, "a  b"), (1, "a b"), (1, "a b"), (3, None), (4, ""), (None, "a b")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (None, "kept"),
        (1, "kept"),
        (3, "kept"),
    ]


def test_deduplicate_by_doc_id_keeps_max_text(spark):
    rows = [
        (1, "a"),
        (1, None),
        (1, "b"),
        (2, None),
        (2, None),
        (None, "c"),
        (None, "c"),
    ]
    deduped_df = deduplicate_by_doc_id(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "c"),
        (None, "c"),
        (1, "b"),
        (2, None),
    ]


def test_handles_empty_input(spark):
    assert find_duplicates(create_documents_df(spark, [])).isEmpty()
