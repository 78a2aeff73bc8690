"""Convert trained scikit-learn models to the stored model format.

Run this once in an environment that can load the model, and save the result with
``ModelRegistry`` or ``TreeModel.to_table``. Scoring does not depend on scikit-learn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import numpy as np

from ringrank.sources.models import ID_COLUMNS, Node, TreeModel


def from_gradient_boosting(
    classifier: Any, name: str, dimensions: Iterable[str]
) -> TreeModel:
    """Convert a fitted binary ``GradientBoostingClassifier`` to a ``TreeModel``.

    Args:
        dimensions: The two ID columns and the feature columns. The classifier must have been
            trained on those features sorted by name.
    """
    dimensions = tuple(dimensions)
    if any(len(stage) != 1 for stage in classifier.estimators_):
        raise ValueError("only a classifier of two classes can be stored")
    regressors = [stage[0] for stage in classifier.estimators_]
    features = sorted(set(dimensions) - set(ID_COLUMNS))
    learning_rate = classifier.learning_rate

    # For any row, the intercept equals the decision function minus the trees' contribution.
    dummy_row = np.zeros((1, len(features)))
    tree_contribution = learning_rate * sum(
        regressor.predict(dummy_row)[0] for regressor in regressors
    )
    intercept = float(classifier.decision_function(dummy_row)[0] - tree_contribution)
    nodes = tuple(
        node
        for tree_id, regressor in enumerate(regressors)
        for node in _nodes(tree_id, regressor.tree_, features, learning_rate)
    )
    return TreeModel(name, intercept, dimensions, nodes)


def _nodes(
    tree_id: int, tree: Any, features: Sequence[str], learning_rate: float
) -> Iterator[Node]:
    for node_id in range(tree.node_count):
        left = int(tree.children_left[node_id])
        right = int(tree.children_right[node_id])
        if left < 0:
            yield Node(
                tree_id,
                node_id,
                leaf_value=float(learning_rate * tree.value[node_id, 0, 0]),
            )
        else:
            threshold = _to_float64_threshold(float(tree.threshold[node_id]))
            yield Node(
                tree_id,
                node_id,
                features[tree.feature[node_id]],
                threshold,
                left,
                right,
            )


def _to_float64_threshold(threshold: float) -> float:
    """Return the largest float64 that takes the left branch after scikit-learn's float32 cast."""
    lower = np.float32(threshold)
    if float(lower) > threshold:
        lower = np.nextafter(lower, np.float32("-inf"))
    midpoint = (float(lower) + float(np.nextafter(lower, np.float32("inf")))) / 2
    return (
        midpoint
        if np.float32(midpoint) == lower
        else float(np.nextafter(midpoint, -np.inf))
    )
