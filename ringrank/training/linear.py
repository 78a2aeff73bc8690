"""Ridge-penalised linear models, fitted by MLlib and applied as a column expression.

Each input is named after its source column. ``log_<column>`` applies a signed log transform to
limit the influence of outliers such as day-long calls and the catch-all contact's counts.
``no_<column>`` is a missing-value indicator. Missing values are imputed as 0.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, from_json, lit

from ringrank.operators.encoding import DUMMY_PREFIX
from ringrank.operators.features import CHANNEL_GROUP
from ringrank.sources.literals import create_literal_df
from ringrank.training.examples import TrainingSet

logger = logging.getLogger(__name__)

LINEAR_MODEL_SCHEMA = (
    "model_name string, intercept double, inputs array<string>, weights array<double>"
)

# Ridge penalty as an equivalent row count, so regularisation weakens as the training set grows.
_PENALTY_ROWS = 100


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per named input."""

    name: str
    intercept: float
    inputs: tuple[str, ...]
    weights: tuple[float, ...]

    @classmethod
    def from_row(cls, row: Row) -> LinearModel:
        """Deserialize a model from a row produced by ``to_table``."""
        return cls(row.model_name, row.intercept, tuple(row.inputs), tuple(row.weights))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        row = (self.name, self.intercept, list(self.inputs), list(self.weights))
        return create_literal_df(spark, [row], LINEAR_MODEL_SCHEMA)

    def margin(self) -> Column:
        """Return the intercept plus the weighted inputs. Channel groups use a single map lookup."""
        weights = dict(zip(self.inputs, self.weights, strict=True))
        dummies = [name for name in self.inputs if name.startswith(DUMMY_PREFIX)]
        by_group = {
            name.removeprefix(DUMMY_PREFIX): weights.pop(name) for name in dummies
        }
        group_weight = from_json(lit(json.dumps(by_group)), "map<string,double>")[
            col(CHANNEL_GROUP)
        ]
        offset = self.intercept + coalesce(group_weight, lit(0.0))
        return sum(
            (_input_column(name) * weight for name, weight in weights.items()), offset
        )


def fit_logistic(
    training: TrainingSet, name: str, inputs: Sequence[str]
) -> LinearModel:
    """Fit a logistic regression of a binary label on ``inputs`` and the channel group."""
    if not training.has_both_outcomes:
        return _intercept_only_model(training, name, training.base_log_odds)
    estimator = LogisticRegression(regParam=_PENALTY_ROWS / training.size, tol=1e-4)
    return _fit(estimator, training, name, inputs)


def fit_least_squares(
    training: TrainingSet, name: str, inputs: Sequence[str]
) -> LinearModel:
    """Fit a linear regression of the label on ``inputs`` and the channel group."""
    if training.size < 2:
        return _intercept_only_model(training, name, training.label_sum)
    return _fit(
        LinearRegression(regParam=_PENALTY_ROWS / training.size), training, name, inputs
    )


def _intercept_only_model(
    training: TrainingSet, name: str, intercept: float
) -> LinearModel:
    logger.warning(
        "model %r is constant: %d examples have nothing to teach", name, training.size
    )
    return LinearModel(name, intercept, (), ())


def _fit(
    estimator: LogisticRegression | LinearRegression,
    training: TrainingSet,
    name: str,
    inputs: Sequence[str],
) -> LinearModel:
    model = estimator.fit(
        training.for_mllib(array(*map(_input_column, inputs)), training.dummies)
    )
    weights = tuple(model.coefficients.toArray().tolist())
    return LinearModel(name, model.intercept, (*inputs, *training.dummies), weights)


def _input_column(name: str) -> Column:
    if name.startswith("no_"):
        return expr(f"double({name.removeprefix('no_')} IS NULL)")
    value = f"coalesce(double({name.removeprefix('log_')}), 0)"
    return expr(
        f"sign({value}) * log1p(abs({value}))" if name.startswith("log_") else value
    )
