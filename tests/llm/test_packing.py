"""Test that packing places every token exactly once, matching sequential deficit round-robin."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringrank.llm.corpus import read_table
from ringrank.llm.packing import (
    CREDITS_PER_PACKET,
    MixtureConfig,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
)
from ringrank.llm.queries import mixture_packing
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

SOURCES = ["web", "web", "web", "books", "books", "code"]
ROWS = [
    (n, generate_text(random.Random(n).randrange(200), n), "en", SOURCES[n % 6])
    for n in range(240)
]
EDGE_CASE_ROWS = [
    (-1 - n, text, None, [None, f"rare{n}"][n % 2])
    for n, text in enumerate(EDGE_CASE_TEXTS)
]


def assert_valid_packing(chunks, texts, reference_tokenizer, window, checksum_fn):
    """Assert that chunks cover documents and sequences exactly once, with the correct token IDs."""
    ids_by_doc = {
        doc_id: [*reference_tokenizer.encode(text or "").ids, 1]
        for doc_id, text in texts.items()
    }
    doc_offsets = Counter()
    sequence_offsets = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(token_ids),
        )
        doc_offsets[chunk.doc_id] += chunk.length
        assert checksum_fn(chunk) == zlib.crc32(
            np.array(token_ids[chunk.start : doc_offsets[chunk.doc_id]], "<u4")
        )
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_offsets[chunk.sequence_id] and chunk.length > 0
        sequence_offsets[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    num_full, remainder = divmod(doc_offsets.total(), window)
    assert sequence_offsets == Counter(
        {**dict.fromkeys(range(num_full), window), num_full: remainder}
    )


def tokens_by_window(chunks_df):
    windows = defaultdict(Counter)
    for chunk in chunks_df.collect():
        windows[chunk.sequence_id][chunk.source] += chunk.length
    return [windows[sequence_id] for sequence_id in range(len(windows))]


@pytest.mark.parametrize(
    "mixture",
    [
        MixtureConfig(500, max_queues=5),
        MixtureConfig(100, {"web": 1, "rare5": 9, "absent": 1}, packet=7),
    ],
)
def test_packs_every_token_exactly_once(spark, tokenizer, library, mixture):
    rows = [*ROWS, *EDGE_CASE_ROWS]
    chunks = pack_documents(
        with_conflicting_columns(create_documents_df(spark, rows)),
        tokenizer,
        1,
        mixture,
    ).collect()
    texts = {row[0]: row[1] for row in rows}
    assert_valid_packing(
        chunks, texts, library, mixture.window, lambda chunk: zlib.crc32(chunk.ids)
    )


def test_query_produces_valid_packing(spark, library):
    folder = sample_folder("sf0.001")
    texts = collect_by_key(read_table(spark, folder, "documents"), "doc_id", "text")
    chunks = mixture_packing(spark, folder).collect()
    assert_valid_packing(chunks, texts, library, 2_048, lambda chunk: chunk.ids_crc32)


def test_windows_match_corpus_mixture_for_any_partitioning(spark, tokenizer):
    mixture = MixtureConfig(window=512, packet=4)
    chunks_df = pack_documents(create_documents_df(spark, ROWS), tokenizer, 1, mixture)
    windows = tokens_by_window(chunks_df)
    totals = sum(windows, Counter())
    for window in windows[:-1]:
        assert all(
            abs(window[s] - 512 * totals[s] / totals.total()) <= 12 for s in totals
        )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_table(
            pack_documents(create_documents_df(spark, ROWS, 1), tokenizer, 1, mixture),
            chunks_df,
        )


def test_respects_weights_until_source_is_exhausted(spark, tokenizer):
    mixture = MixtureConfig(512, {"web": 1, "books": 1, "code": 2}, packet=4)
    windows = tokens_by_window(
        pack_documents(create_documents_df(spark, ROWS), tokenizer, 1, mixture)
    )
    with_code = [window for window in windows if window["code"]][:-1]
    with_books = [
        window for window in windows if window["books"] and not window["code"]
    ][:-1]
    assert with_code and all(
        w == {"web": 128, "books": 128, "code": 256} for w in with_code
    )
    assert with_books and all(w == {"web": 256, "books": 256} for w in with_books)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(2**16, 2**22)), min_size=1, max_size=5
    ),
    st.integers(1, 8),
)
def test_closed_form_matches_sequential_deficit_round_robin(queues, packet_size):
    totals, quanta = np.array(queues).T
    deficits = np.zeros_like(totals)
    sent = np.zeros_like(totals)
    stream = []
    while (sent < totals).any():
        for queue in range(len(queues)):
            deficits[queue] += quanta[queue]
            while deficits[queue] >= CREDITS_PER_PACKET and sent[queue] < totals[queue]:
                end = min(sent[queue] + packet_size, totals[queue])
                stream += [(queue, token) for token in range(sent[queue], end)]
                deficits[queue], sent[queue] = deficits[queue] - CREDITS_PER_PACKET, end
    queue, token = np.array(stream, np.int64).reshape(-1, 2).T
    positions = DeficitRoundRobin(totals, quanta, packet_size).position(queue, token)
    assert positions.tolist() == list(range(len(stream)))


def test_assembles_sequences_and_packs_duplicate_rows(spark, tokenizer):
    docs_df = create_documents_df(spark, [(1, "a"), (1, "a"), (None, "a")])
    chunks_df = pack_documents(docs_df, tokenizer, 70_000, MixtureConfig(window=4))
    sequences = collect_sorted_rows(
        assemble_sequences(chunks_df, 4, 9), "sequence_id", "n_tokens", "ids"
    )
    actual = [
        (n, size, np.frombuffer(ids, "<u4").tolist()) for n, size, ids in sequences
    ]
    assert actual == [(0, 4, [64, 70_000, 64, 70_000]), (1, 2, [64, 70_000, 9, 9])]


def test_handles_empty_input(spark, tokenizer):
    assert pack_documents(create_documents_df(spark, []), tokenizer, 1).isEmpty()
