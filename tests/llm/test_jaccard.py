"""Test the Jaccard join against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from ringrank.llm import jaccard
from ringrank.llm.corpus import read_table
from ringrank.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicates,
)
from ringrank.llm.queries import ngram_jaccard_join, sql_definition
from ringrank.llm.rtree import RTree, count_vectors
from ringrank.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    collect_sorted_rows,
    run_reference_sql,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_table, sample_folder


def generate_adversarial_texts() -> list[str | None]:
    """Generate texts with near-threshold pairs, a large cluster, a long chain and boilerplate."""
    base = generate_text(120, "base")
    chain_words = generate_words(400, "chain")
    footer = generate_text(14, "footer")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        apply_random_edits(EDGE_CASE_TEXTS[-1], 500, 0),
        base,
        base,
        base.upper(),
    ]
    texts += [apply_random_edits(base, 1 + seed % 5, seed) for seed in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [f"{generate_text(seed % 5, seed)} {footer}" for seed in range(60)]
    texts += [generate_text(size, "threshold") for size in (7, 8, 10, 79, 104, 139)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("part_shingles", [500_000, 15_000])
def test_links_and_components_match_brute_force_for_any_block_size(
    spark, part_shingles
):
    docs_df = create_documents_df(spark, enumerate(generate_adversarial_texts(), -20))
    result_df = jaccard_join(
        with_conflicting_columns(docs_df), SimilarityConfig(part_shingles=part_shingles)
    )
    assert_same_table(
        result_df, run_reference_sql(sql_definition("shingle_components"), docs_df)
    )


def test_components_are_exact_without_comparing_all_pairs_in_large_cluster(
    spark, monkeypatch
):
    cluster_texts = [
        apply_random_edits(generate_text(200, "tight"), 1, seed) for seed in range(300)
    ]
    docs_df = create_documents_df(
        spark, enumerate([*generate_adversarial_texts(), *cluster_texts])
    )
    original_search = jaccard._search_blocks
    verified_counts = []

    def search_and_count(*args):
        result_df = materialize(original_search(*args))
        verified_counts.append(
            result_df.selectExpr("coalesce(sum(partners), 0)").first()[0]
        )
        return result_df

    monkeypatch.setattr(jaccard, "_search_blocks", search_and_count)
    components_df = find_near_duplicates(
        docs_df, SimilarityConfig(part_shingles=15_000)
    )
    expected = run_reference_sql(sql_definition("shingle_components"), docs_df)
    assert_same_table(components_df, expected.drop(["n_links"]))
    assert sum(verified_counts) < expected["n_links"].to_numpy().sum() / 4


def test_query_matches_reference_sql(spark):
    folder = sample_folder("sf0.01")
    docs_df = read_table(spark, folder, "documents")
    expected = run_reference_sql(sql_definition("shingle_components"), docs_df)
    assert_same_table(ngram_jaccard_join(spark, folder), expected)


def test_rtree_keeps_all_similar_pairs_and_prunes_most_others():
    rng = np.random.default_rng(0)
    bases = [rng.integers(-(2**63), 2**63, size) for size in rng.integers(50, 200, 30)]
    sets = [base[rng.random(len(base)) < 0.88] for base in bases for _ in range(10)]
    points = count_vectors(sets)
    set_ids = np.arange(len(sets))
    results = RTree(points, set_ids).search(points, set_ids, 75)
    candidate_pairs = {
        (query_id, match_id)
        for query_id, match_ids in results
        for match_id in match_ids
    }
    indexed_sets = list(enumerate(map(set, sets)))
    similar_pairs = {
        (i, j)
        for i, a in indexed_sets
        for j, b in indexed_sets
        if 4 * len(a & b) >= 3 * len(a | b)
    }
    assert len(similar_pairs) > 2 * len(sets)
    assert similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < len(sets) ** 2 / 20


def test_keeps_one_document_per_component_and_handles_null_and_duplicate_ids(spark):
    text = generate_text(200, "text")
    rows = [
        (5, text),
        (5, text),
        (2, apply_random_edits(text, 2, 0)),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (9, "a"), (9, text)])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id") == [(None,), (2,), (7,), (8,)]


def test_handles_empty_input(spark):
    assert jaccard_join(create_documents_df(spark, [])).isEmpty()
