"""Tests BPE against the ``tokenizers`` library and, for random vocabularies, a naive encoder."""

import hashlib
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringrank.llm.arrays import to_flat_bytes
from ringrank.llm.bpe import BytePairModel
from ringrank.llm.byte_level import load_codec
from ringrank.llm.corpus import read_table
from ringrank.llm.queries import bpe_round_trip
from ringrank.llm.tokens import Tokenizer
from ringrank.sources.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, sample_folder

FRAGMENTS = [
    *"'''stdmSa1!<|   \n\t\x1c\x85\u00a0\u3000é漢²",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
]
FRAGMENTS += ["<|endof", "text|>", "\U0001f600"]


@pytest.fixture(scope="module")
def codec(tokenizer_file):
    return load_codec(tokenizer_file.read_text(encoding="utf-8"))


def as_lists(ids, offsets):
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def assert_encodings_match(codec, library, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert as_lists(*codec.encode(pa.array(texts, pa.string()))) == expected


def test_encodes_mixed_apostrophes_whitespace_and_special_tokens(codec, library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert_encodings_match(codec, library, texts)


def test_encodes_long_single_character_runs(codec, library):
    assert_encodings_match(
        codec, library, [c * n for c in "a0 \n=-.é" for n in (*range(70), 5_001)]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text(), max_size=5))
def test_encodes_arbitrary_unicode(codec, library, texts):
    assert_encodings_match(codec, library, texts)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300), max_size=20))
def test_decodes_arbitrary_token_ids(codec, library, ids):
    expected = library.decode(ids, skip_special_tokens=False)
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))) == [expected]


@pytest.mark.parametrize("seed", range(10))
def test_encoding_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if len(merged_token := b"".join(pair)) < 7 and merged_token not in tokens:
            tokens.append(merged_token)
            merges.append(pair)
    byte_tokens = (bytes([byte]) for byte in range(256))
    vocabulary = {
        token: token_id for token_id, token in enumerate([*byte_tokens, *tokens[2:]])
    }

    def naive_encode(piece):
        parts = [bytes([byte]) for byte in piece]
        while candidates := [
            (merges.index(p), i) for i, p in enumerate(pairwise(parts)) if p in merges
        ]:
            i = min(candidates)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [vocabulary[part] for part in parts]

    pieces = [bytes(rng.choices(b"ab", k=rng.randrange(25))) for _ in range(300)]
    actual = BytePairModel(vocabulary, merges).encode(*to_flat_bytes(pa.array(pieces)))
    assert as_lists(*actual) == list(map(naive_encode, pieces))


def test_round_trip_preserves_edge_case_rows(spark, tokenizer, library):
    docs_df = create_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one")]
    )
    encoded_df = tokenizer.encode(with_conflicting_columns(docs_df))
    expected = [
        (doc_id, text or "")
        for doc_id, text in collect_sorted_rows(docs_df, "doc_id", "text")
    ]
    assert collect_sorted_rows(encoded_df, "doc_id", "ids") == [
        (doc_id, library.encode(text).ids) for doc_id, text in expected
    ]
    assert (
        collect_sorted_rows(tokenizer.decode(encoded_df), "doc_id", "text") == expected
    )


def test_handles_null_token_ids_invalid_utf8_and_empty_input(spark, tokenizer):
    tokens_df = create_literal_df(
        spark, [(1, None), (2, [None, -1, 64])], "doc_id bigint, ids array<int>"
    )
    assert collect_sorted_rows(tokenizer.decode(tokens_df), "doc_id", "text") == [
        (1, ""),
        (2, "a"),
    ]
    # Deliberately include the byte 0xFF, which is never valid in UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert tokenizer.round_trip(invalid_utf8_df).first().decoded == "a\ufffd"
    assert tokenizer.round_trip(create_documents_df(spark, [])).isEmpty()


def test_bpe_round_trip_query_matches_reference_tokenizer(spark, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    folder, expected = sample_folder("sf0.001"), {}
    for doc_id, text in collect_by_key(
        read_table(spark, folder, "documents"), "doc_id", "text"
    ).items():
        ids = library.encode(text, add_special_tokens=False).ids
        expected[doc_id] = (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
    result_df = bpe_round_trip(spark, folder)
    assert collect_by_key(result_df, *result_df.columns) == expected


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(spark, tokenizer_file.with_name("word_bpe_49k.json"))
