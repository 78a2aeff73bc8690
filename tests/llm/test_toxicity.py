"""Tests that the classifier is accurate on held-out data, sparse, and uses only text features."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ringrank.llm.corpus import read_table
from ringrank.llm.ftrl import Ftrl
from ringrank.llm.queries import toxicity_scores
from ringrank.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    build_feature_vectors,
    train_toxicity,
)
from ringrank.sources.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_by_key, sample_folder

LABEL_SCHEMA = "doc_id bigint, toxic int"
THREE_SHARD_CONFIG = TrainingConfig(hash_bits=20, shard_examples=400)


def make_example(doc_id):
    """Generate synthetic text. Both classes share the marker words; only their order differs."""
    markers = ["you", "gronk"] if doc_id % 4 == 0 else ["gronk", "you"]
    return f"{generate_text(20, doc_id)} {markers[0]} {generate_text(1, -doc_id)} {markers[1]} {generate_text(20, (doc_id,))}"


def train(spark, config=THREE_SHARD_CONFIG, partitions=3):
    rows = [
        *((n, make_example(n)) for n in range(1_100)),
        (-1, None),
        (-2, "no label"),
        (None, "no id"),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(1_100)]
    labels += [(0, 0), (1, 0), (-1, 0), (-2, None), (None, 1), (10**6, 1), (2, 7)]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows, partitions))
    return train_toxicity(
        docs_df, create_literal_df(spark, labels, LABEL_SCHEMA), config
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def test_sparse_skip_gram_model_classifies_unseen_texts(spark, model):
    unseen_df = create_documents_df(
        spark, [(n, make_example(n)) for n in range(2_000, 2_200)]
    )
    scores = collect_by_key(model.score(unseen_df), "doc_id", "score")
    assert all((score >= 0.7) == (doc_id % 4 == 0) for doc_id, score in scores.items())
    assert len(model.features) < 200


def test_training_is_independent_of_partitioning(spark, model):
    single_partition_model = train(spark, partitions=1)
    assert np.array_equal(single_partition_model.features, model.features)
    assert np.allclose(single_partition_model.weights, model.weights)


def test_scores_edge_case_rows_without_truncation(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model"))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "zzz " * 200_000 + "YOU big, Gronk!"),
        (0, None),
    ]
    scores = collect_sorted_rows(
        loaded_model.score(with_conflicting_columns(create_documents_df(spark, rows))),
        "doc_id",
        "score",
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert scores[0][1] > 0.7
    assert {score for _, score in scores[1:5]} == set(
        model.probabilities(pa.array([""]))
    )


def test_features_do_not_cross_document_boundaries():
    texts = ["a b c d", "", "e", None, "f g"]
    batch_indices = [
        indices.tolist() for indices, _ in build_feature_vectors(pa.array(texts), 22)
    ]
    unbatched_vectors = [
        build_feature_vectors(pa.array([text], pa.string()), 22)[0] for text in texts
    ]
    assert batch_indices == [indices.tolist() for indices, _ in unbatched_vectors]
    assert [len(indices) for indices in batch_indices] == [15, 1, 3, 1, 6]


def test_ftrl_updates_match_published_algorithm():
    optimizer = Ftrl(0.5, beta=1, l1=0.4, l2=0.2, positive_weight=1)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6
    for _ in range(200):
        features, x = np.flatnonzero(rng.random(6) < 0.5), 1 + rng.random(6)
        label, weights = int(0 in features), {}
        optimizer.learn(state, features, x[features], label)
        for i in features:
            thresholded_z = 0 if abs(z[i]) <= 0.4 else z[i] - math.copysign(0.4, z[i])
            weights[i] = -thresholded_z / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)
        probability = 1 / (1 + math.exp(-sum(weights[i] * x[i] for i in features)))
        for i in features:
            gradient = (probability - label) * x[i]
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weights[i]
            )
            n[i] += gradient**2
    assert np.allclose(state, [z, n])


def test_toxicity_scores_query_is_accurate_without_label_leakage(spark, tmp_path):
    folder = sample_folder("sf0.1")
    scores_df = toxicity_scores(spark, folder)
    labels_df = read_table(spark, folder, "labels")
    held_out = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in held_out)
    assert np.mean([row.predicted for row in held_out if row.toxic]) > 0.8
    assert np.mean([row.predicted for row in held_out if not row.toxic]) < 0.01

    flipped_label_expr = (
        "if(crc32(binary(string(doc_id))) % 3 = 1, 1 - toxic, toxic) AS toxic"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert_same_table(toxicity_scores(spark, str(tmp_path)), scores_df)


def test_empty_training_set_yields_neutral_scores(spark, caplog):
    empty_model = train_toxicity(
        create_documents_df(spark, []), create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert "0 examples" in caplog.text
    assert collect_sorted_rows(
        empty_model.score(create_documents_df(spark, [(1, "text")])), "score"
    ) == [(0.5,)]
    assert empty_model.score(create_documents_df(spark, [])).isEmpty()
