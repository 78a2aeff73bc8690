"""Test that each pipeline stage filters the previous one's output and preserves clean documents."""

import numpy as np

import corpus_pipeline
from ringrank.storage.scratch import materialize
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import collect_by_key


def test_stages_remove_low_quality_and_duplicate_text_in_order(spark, library):
    clean_texts = {n: generate_text(150 + n, n) for n in range(60)}
    dirty_texts = {
        100: None,
        101: "too short",
        # Synthetic text, deliberately corrupted for this test.
        102: " ".join(f"{word}$$$" for word in generate_words(100, "junk")),
        200: clean_texts[1].replace(" ", "  "),
        300: apply_random_edits(clean_texts[2], 2, 0),
        400: f"{generate_text(100, 'own')} {' '.join(clean_texts[3].split()[:70])}",
    }
    rows = [
        (n, text, ["en", None][n % 2], [None, "a", "b"][n % 3])
        for n, text in clean_texts.items()
    ]
    docs_df = create_documents_df(spark, [*rows, rows[0], *dirty_texts.items()])
    docs_df = with_conflicting_columns(
        docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    expected_dtypes = docs_df.dtypes
    remaining_dirty_ids = []

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == expected_dtypes
        remaining_dirty_ids.append(
            {row.doc_id for row in docs_df.select("doc_id").collect()}
            - clean_texts.keys()
        )
    assert remaining_dirty_ids == [{200, 300, 400}, {300, 400}, {400}, {400}]
    expected = {**clean_texts, 400: f"{generate_text(100, 'own')} "}
    assert collect_by_key(docs_df, "doc_id", "text") == expected
    assert collect_by_key(docs_df, "doc_id", "n_chars") == {
        n: len(text) for n, text in expected.items()
    }

    packed = dict.fromkeys(expected, b"")
    for chunk in (
        corpus_pipeline.pack_sequences(spark, docs_df, "unused")
        .orderBy("start")
        .collect()
    ):
        packed[chunk.doc_id] += chunk.ids
    for doc_id, ids in packed.items():
        assert np.frombuffer(ids, "<u4").tolist() == [
            *library.encode(expected[doc_id]).ids,
            1,
        ]


def test_returns_empty_result_when_all_documents_are_filtered_out(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, None), (None, "short")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
