"""Tests that text statistics match the reference SQL and MCD estimates are robust to outliers."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ringrank.llm.corpus import read_table
from ringrank.llm.quality import drop_low_quality, evaluate_quality
from ringrank.llm.queries import quality_rules, sql_definition
from ringrank.llm.robust import chi_square_quantile, fit_mcd
from ringrank.sources.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_sorted_rows,
    run_reference_sql,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_table, collect_by_key, sample_folder


def generate_corrupted_text(seed):
    """Generate synthetic corrupted text by appending symbols to every word."""
    return " ".join(f"{word}###" for word in generate_words(80, seed))


def generate_repetitive_text(span_length, total_words):
    span = generate_words(span_length, "run")
    return " ".join(
        [*span, *generate_words(total_words - 2 * span_length, total_words), *span]
    )


GROUPS = {
    "clean": [(generate_text(60 + n, n), "en", "web") for n in range(100)],
    "junk among clean": [(generate_corrupted_text(n), "en", "web") for n in range(30)],
    "copies of junk": [(generate_corrupted_text("copied"), "en", "web")] * 200,
    "shouting": [(generate_text(80, "loud").upper(), "en", "web")],
    "normal for its source": [
        (generate_corrupted_text(("code", n)), "en", "code") for n in range(55)
    ],
    "other clean": [(generate_text(200 + n, n), "en", None) for n in range(120)],
    "clean in a small source": [
        (generate_text(90, "a"), "en", "tiny"),
        (generate_text(90, "b"), None, None),
    ],
    "junk in a small source": [
        (generate_corrupted_text("a"), "en", "tiny"),
        (generate_corrupted_text("b"), None, None),
    ],
    "limits": [
        (generate_text(19, 0),),
        (generate_text(20, 0),),
        (generate_repetitive_text(15, 100),),
        (generate_repetitive_text(15, 99),),
    ],
    "odd": [
        (text,)
        for text in [
            *EDGE_CASE_TEXTS,
            "a " * 8,
            "a " * 9,
            generate_repetitive_text(7, 40),
        ]
    ],
}
ROWS = [(name, row) for name, rows in GROUPS.items() for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(
        spark, [(doc_id, *row) for doc_id, (_, row) in enumerate(ROWS)]
    )


@pytest.fixture(scope="module")
def verdicts(docs):
    return evaluate_quality(with_conflicting_columns(docs))


def get_group_outcomes(verdicts, group, column="kept"):
    outcomes = collect_by_key(verdicts, "doc_id", column)
    return [outcomes[doc_id] for doc_id, (name, _) in enumerate(ROWS) if name == group]


def test_text_statistics_match_reference_sql(docs, verdicts):
    expected = run_reference_sql(sql_definition("text_statistics"), docs)
    assert_same_table(verdicts.drop("kept", "distance"), expected)
    assert get_group_outcomes(verdicts, "limits", "base_failed") == [
        True,
        False,
        False,
        True,
    ]
    assert verdicts.filter(
        "kept IS NULL OR base_failed AND (kept OR distance > 0)"
    ).isEmpty()


@pytest.mark.parametrize(
    "group", ["clean", "normal for its source", "clean in a small source"]
)
def test_keeps_peer_group_inliers(verdicts, group):
    assert all(get_group_outcomes(verdicts, group))


@pytest.mark.parametrize(
    "group",
    ["junk among clean", "copies of junk", "shouting", "junk in a small source"],
)
def test_drops_outliers_even_when_numerous(verdicts, group):
    assert not any(get_group_outcomes(verdicts, group))


def test_quality_rules_query_matches_reference_sql_and_labels(spark):
    folder = sample_folder("sf0.01")
    verdicts_df = quality_rules(spark, folder)
    docs_df = read_table(spark, folder, "documents")
    expected = run_reference_sql(sql_definition("text_statistics"), docs_df)
    assert_same_table(verdicts_df.drop("kept", "distance"), expected)
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.35


def test_mcd_estimate_is_robust_to_contamination(spark):
    rng = np.random.default_rng(0)
    center = [1, -2, 3]
    covariance = np.array([[1, 0.6, 0], [0.6, 2, -0.5], [0, -0.5, 1]])
    inliers = rng.multivariate_normal(center, covariance, 4_000)
    groups = {
        "clean": inliers,
        "dirty": np.vstack([inliers, rng.normal(15, 1, (1_000, 3))]),
    }
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    points_df = create_literal_df(spark, rows, "peers string, x array<double>")
    estimates = collect_by_key(
        fit_mcd(points_df, [0.01] * 3), "peers", "center", "precision"
    )
    assert np.allclose(
        [estimates["clean"][0], estimates["dirty"][0]], center, atol=0.15
    )
    scatter = {
        name: np.linalg.inv(np.reshape(fit[1], (3, 3)))
        for name, fit in estimates.items()
    }
    assert np.allclose(scatter["clean"], covariance, atol=0.25)
    assert np.allclose(scatter["dirty"] / scatter["dirty"][0, 0], covariance, atol=0.25)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_drop_low_quality_filters_by_content_regardless_of_id(spark):
    clean_text = generate_text(100, "good")
    rows = [
        (1, clean_text),
        (1, clean_text),
        (1, "short"),
        (None, clean_text),
        (None, None),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (None, clean_text),
        (1, clean_text),
        (1, clean_text),
    ]


def test_handles_empty_input(spark):
    assert evaluate_quality(create_documents_df(spark, [])).isEmpty()
