"""Tests that shard loads match a sequential longest-processing-time-first (LPT) schedule."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from ringrank.llm.corpus import read_table
from ringrank.llm.queries import balanced_shards
from ringrank.llm.sharding import assign_shards, assign_to_least_loaded, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    collect_by_key,
    sample_folder,
    session_settings,
)

TEXTS = [
    *EDGE_CASE_TEXTS[:-2],
    *["hot"] * 150,
    *(f"{number:04}" for number in range(150)),
]
TEXTS += [
    generate_text(random.Random(seed).randrange(300), seed) for seed in range(150)
]


def assert_valid_schedule(assigned_df, texts, num_shards):
    group_sizes = Counter()
    loads = Counter()
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    rows = assigned_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text_bytes = (texts[row.doc_id] or "").encode()
        assert (row["size"], row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        group_sizes[text_bytes] += row["size"]
        loads[row.shard] += row["size"]
        shards_by_text[text_bytes].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    heap = [(0, shard) for shard in range(num_shards)]
    for size in sorted(group_sizes.values(), reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    assert loads == Counter({shard: load for load, shard in heap})
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_matches_sequential_schedule_regardless_of_partitioning(spark):
    assigned_df = assign_shards(
        with_conflicting_columns(create_documents_df(spark, enumerate(TEXTS))), 7
    )
    assert_valid_schedule(assigned_df, dict(enumerate(TEXTS)), 7)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_table(
            assign_shards(create_documents_df(spark, enumerate(TEXTS), 1), 7),
            assigned_df,
        )


def test_balanced_shards_query_returns_valid_schedule(spark):
    folder = sample_folder("sf0.01")
    texts = collect_by_key(read_table(spark, folder, "documents"), "doc_id", "text")
    assigned_df = balanced_shards(spark, folder)
    assert_valid_schedule(assigned_df, texts, 8)
    assert set(collect_sorted_rows(assigned_df, "law", "grown_shard")) == {
        ("bytes", None)
    }


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.integers(0, 200), min_size=1, max_size=9),
    st.integers(1, 40),
    st.integers(1, 60),
)
def test_bulk_assignment_matches_sequential_assignment(loads, size, count):
    bulk_heap = sorted((load, shard) for shard, load in enumerate(loads))
    sequential_heap = list(bulk_heap)
    expected_counts = Counter()
    for _ in range(count):
        expected_counts[
            heapq.heapreplace(
                sequential_heap, (sequential_heap[0][0] + size, sequential_heap[0][1])
            )[1]
        ] += 1
    assert assign_to_least_loaded(bulk_heap, size, count) == expected_counts
    assert sorted(bulk_heap) == sorted(sequential_heap)


def test_bulk_assignment_does_not_iterate_per_group():
    assert assign_to_least_loaded([(0, 0), (0, 1), (10**15, 2)], 3, 10**12) == {
        0: 10**12 // 2,
        1: 10**12 // 2,
    }


def test_write_shards_colocates_rows_by_grouping_key(spark, tmp_path):
    rows = [(doc_id, "x" * doc_id, "en", f"site{doc_id % 5}") for doc_id in range(40)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (40, None, None, None)])
    )
    write_shards(docs_df, str(tmp_path / "shards"), 3, together="source")
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert set(written_df.columns) == set(docs_df.columns)
    assert written_df.select("source", "shard").distinct().count() == 6
    expected_df = assign_shards(docs_df, 3, together="source")
    assert collect_by_key(written_df, "doc_id", "shard") == collect_by_key(
        expected_df, "doc_id", "shard"
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    assigned_df = assign_shards(
        create_documents_df(spark, [(1, "aa"), (1, "aa"), (None, None)]), 4
    )
    assert collect_sorted_rows(assigned_df, "doc_id", "shard", "slot") == [
        (None, 1, 0),
        (1, 0, 0),
        (1, 0, 1),
    ]
    assert assign_shards(create_documents_df(spark, []), 4).isEmpty()
