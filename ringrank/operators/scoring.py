"""Score a boosted-tree model in the JVM as a single column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from ringrank.functions.clock import resolve_local_time, timestamp_ntz_lit
from ringrank.functions.scores import logistic, round_score
from ringrank.operators.encoding import has_inputs, model_input
from ringrank.operators.features import features_at
from ringrank.operators.snapshot import build_lead_states
from ringrank.sources.models import Node, TreeModel
from ringrank.sources.tables import Sources


def predict(features_df: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``probability`` and ``score_final``, the probability rounded to five decimals.

    Both columns are null if any model input is null.
    """
    return (
        with_margin(features_df, model)
        .withColumn("probability", when(has_inputs(model.inputs), logistic("margin")))
        .withColumn("score_final", round_score("probability"))
        .drop("margin")
    )


def with_margin(features_df: DataFrame, model: TreeModel) -> DataFrame:
    """Add the model's log-odds as ``margin``. Null inputs are treated as 0."""
    builder = _TreeSqlBuilder(model)
    return builder.evaluate(features_df, margin=builder.margin())


def with_margin_deltas(
    features_df: DataFrame, model: TreeModel, overrides: Mapping[str, float]
) -> DataFrame:
    """Add ``shifts``, an array of the margin deltas from applying each override independently.

    For each override, only the branches that lead to a split on that input are evaluated.
    """
    builder = _TreeSqlBuilder(model)
    deltas_sql = ", ".join(
        builder.shift(name, value) for name, value in overrides.items()
    )
    return builder.evaluate(features_df, shifts=f"array({deltas_sql})::array<double>")


def score(features_df: DataFrame, model: TreeModel) -> DataFrame:
    """Run ``predict`` on the rows whose model inputs are all non-null."""
    return predict(features_df.filter(has_inputs(model.inputs)), model)


def score_with_models(
    features_df: DataFrame, models: Mapping[str, TreeModel]
) -> DataFrame:
    """Add each model's ``score_final`` under the given column name, in one pass over the rows."""
    for name, model in models.items():
        features_df = predict(features_df, model).selectExpr(
            "* EXCEPT (probability, score_final)", f"score_final AS {name}"
        )
    return features_df


def build_lead_features(
    calls_df: DataFrame, sources: Sources, as_of: datetime
) -> DataFrame:
    """Build each lead's features for a call placed at ``as_of``.

    ``calls_df`` should be the materialized output of ``get_active_lead_calls``.
    """
    as_of_ts = timestamp_ntz_lit(resolve_local_time(as_of, sources.rules.zone))
    return features_at(build_lead_states(calls_df, sources), as_of_ts)


class _TreeSqlBuilder:
    """Compile a model's trees to SQL strings, which build much faster than nested Columns."""

    def __init__(self, model: TreeModel):
        self._intercept = model.intercept
        self._nodes = {(node.tree_id, node.node_id): node for node in model.nodes}
        self._roots = sorted(node for node in model.nodes if node.node_id == 0)
        self._slots = {
            name: f"_input_{i}" for i, name in enumerate(sorted(model.split_counts))
        }

    def evaluate(self, features_df: DataFrame, **expressions: str) -> DataFrame:
        """Add a column for each SQL expression generated by ``margin`` or ``shift``."""
        # Non-nullable inputs avoid a null check at each of the thousands of splits.
        zero = lit(0.0)
        input_cols = {
            alias: coalesce(model_input(name), zero)
            for name, alias in self._slots.items()
        }
        output_cols = {name: expr(sql) for name, sql in expressions.items()}
        return (
            features_df.withColumns(input_cols)
            .withColumns(output_cols)
            .drop(*input_cols)
        )

    def margin(self) -> str:
        """Return SQL for the model's log-odds."""
        return _balanced_sum(
            [_codegen_barrier(self._intercept), *map(self._leaf, self._roots)]
        )

    def shift(self, feature: str, value: float) -> str:
        """Return SQL for the change in log-odds when ``feature`` is set to ``value``."""
        deltas = (self._shift(root, feature, value) for root in self._roots)
        return _balanced_sum([_codegen_barrier(0), *filter(None, deltas)])

    def _leaf(
        self, node: Node, feature: str | None = None, value: float = math.nan
    ) -> str:
        """Return SQL for a row's leaf value under ``node``, with ``feature`` fixed at ``value``."""
        if node.feature is None:
            return _double_literal(node.leaf_value)
        left, right = (
            self._leaf(child, feature, value) for child in self._children(node)
        )
        if node.feature == feature:
            return left if value <= node.threshold else right
        return self._choose(node, left, right)

    def _shift(self, node: Node, feature: str, value: float) -> str | None:
        if node.feature is None:
            return None
        children = self._children(node)
        deltas = [self._shift(child, feature, value) for child in children]
        if node.feature == feature:
            branch = 0 if value <= node.threshold else 1
            new_leaf = self._leaf(children[branch], feature, value)
            old_leaf = self._leaf(children[1 - branch])
            deltas[1 - branch] = f"({new_leaf} - {old_leaf})"
        return (
            self._choose(node, *(delta or "0D" for delta in deltas))
            if any(deltas)
            else None
        )

    def _children(self, node: Node) -> tuple[Node, Node]:
        return (
            self._nodes[node.tree_id, node.left_id],
            self._nodes[node.tree_id, node.right_id],
        )

    def _choose(self, node: Node, left: str, right: str) -> str:
        return f"if({self._slots[node.feature]} <= {_double_literal(node.threshold)}, {left}, {right})"


def _codegen_barrier(value: float) -> str:
    """Wrap a constant in a higher-order function to disable whole-stage codegen for a projection.

    Whole-stage codegen would put all trees in a single method too large for the JVM to compile.
    Without it, Spark emits many small methods, which run about seven times faster.
    """
    return f"aggregate(array({_double_literal(value)}), 0D, (a, b) -> a + b)"


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum of logarithmic depth to avoid a stack overflow on large ensembles."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
