"""Tests that an imported model produces the same scores as its source classifier."""

from types import SimpleNamespace

import numpy as np
import pytest

from ringrank.operators.scoring import predict
from ringrank.sources.literals import create_literal_df
from ringrank.training.scikit import from_gradient_boosting


class FakeRegressionTree:
    """Test double with the public attributes of a fitted scikit-learn regression tree."""

    def __init__(self, feature, threshold, left_value, right_value):
        self.tree_ = SimpleNamespace(
            node_count=3,
            children_left=np.array([1, -1, -1]),
            children_right=np.array([2, -1, -1]),
            feature=np.array([feature, -2, -2]),
            threshold=np.array([threshold, -2, -2]),
            value=np.array([0, left_value, right_value], dtype=float).reshape(3, 1, 1),
        )

    def predict(self, samples):
        feature_values = samples.astype(np.float32)[:, self.tree_.feature[0]].astype(
            float
        )
        return self.tree_.value[
            np.where(feature_values <= self.tree_.threshold[0], 1, 2), 0, 0
        ]


class FakeClassifier:
    """Test double for a fitted ``GradientBoostingClassifier``."""

    learning_rate = 0.1
    estimators_ = (
        [FakeRegressionTree(0, 0.1, -3, 4)],
        [FakeRegressionTree(1, 38.6, 2, -1)],
        [FakeRegressionTree(1, -0.5, 5, 0)],
    )

    def decision_function(self, samples):
        return -0.7 + self.learning_rate * sum(
            tree.predict(samples) for (tree,) in self.estimators_
        )


def test_scores_match_classifier_near_split_thresholds(spark):
    column_names = ["latitude", "contact_id", "date_contact", "avg_talktime"]
    model = from_gradient_boosting(FakeClassifier(), "imported", column_names)
    thresholds = [node.threshold for node in model.nodes if node.feature] + [
        0.1,
        38.6,
        -0.5,
    ]
    values = [
        np.nextafter(t, direction)
        for t in thresholds
        for direction in (-np.inf, t, np.inf)
    ]
    samples = np.array([(value, value) for value in values])

    features_df = create_literal_df(
        spark, samples.tolist(), "avg_talktime double, latitude double"
    )
    actual = [row.probability for row in predict(features_df, model).collect()]
    assert actual == pytest.approx(
        1 / (1 + np.exp(-FakeClassifier().decision_function(samples)))
    )


def test_rejects_multiclass_classifier():
    with pytest.raises(ValueError, match="two classes"):
        from_gradient_boosting(SimpleNamespace(estimators_=[[1, 2, 3]]), "wide", [])
