"""Load and serialize boosted-tree models, stored as one table row per model."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from ringrank.sources.literals import create_literal_df
from ringrank.sources.schemas import TABLES
from ringrank.sources.tables import SourceError

# Columns that identify the scored row. Required in every model's dimensions, never used in splits.
ID_COLUMNS = ("contact_id", "date_contact")


class Node(NamedTuple):
    """A tree node: a split (left when ``feature <= threshold``) or a leaf with only a value."""

    tree_id: int
    node_id: int
    feature: str | None = None
    threshold: float | None = None
    left_id: int | None = None
    right_id: int | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble that predicts the log-odds of a CC90.

    The prediction is the intercept plus one leaf value per tree. Node 0 is each tree's root.
    """

    name: str
    intercept: float
    dimensions: tuple[str, ...]
    nodes: tuple[Node, ...]

    def __post_init__(self) -> None:
        missing_columns = [name for name in ID_COLUMNS if name not in self.dimensions]
        if missing_columns:
            raise SourceError(
                f"the dimensions of model {self.name!r} lack {', '.join(missing_columns)}"
            )
        undeclared = sorted(set(self.split_counts) - set(self.inputs))
        if undeclared:
            raise SourceError(
                f"model {self.name!r} splits on undeclared inputs {undeclared}"
            )

    @property
    def inputs(self) -> list[str]:
        """Sorted input feature names: all dimensions except the ID columns."""
        return sorted(set(self.dimensions) - set(ID_COLUMNS))

    @cached_property
    def split_counts(self) -> Counter[str]:
        """The number of split nodes per feature."""
        return Counter(node.feature for node in self.nodes if node.feature is not None)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame with the model table's schema."""
        nodes = [node._asdict() for node in self.nodes]
        row = (self.name, self.intercept, list(self.dimensions), nodes)
        return create_literal_df(spark, [row], TABLES["models"].schema)


def load_model(models_df: DataFrame, name: str) -> TreeModel:
    """Load the named model, including its dimensions, from the model table."""
    rows = models_df.filter(col("model_name") == name).take(2)
    if len(rows) != 1:
        raise SourceError(
            f"expected one stored model named {name!r}, found {len(rows)}"
        )
    return _from_row(rows[0])


def load_models(models_df: DataFrame) -> list[TreeModel]:
    """Load all stored models, sorted by name."""
    return sorted(map(_from_row, models_df.collect()), key=lambda model: model.name)


def _from_row(row: Row) -> TreeModel:
    nodes = tuple(Node(**node.asDict()) for node in row.nodes)
    return TreeModel(row.model_name, row.intercept, tuple(row.dimensions), nodes)
