"""Save and load fitted models along with their input feature lists.

Saving under an existing name adds a revision. Earlier revisions are retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringrank.sources.models import TreeModel, load_model
from ringrank.sources.schemas import TABLES
from ringrank.sources.tables import SourceError
from ringrank.storage.partitions import PartitionedOutput
from ringrank.storage.scratch import resolve_output_folder
from ringrank.training.linear import LINEAR_MODEL_SCHEMA, LinearModel


class ModelRegistry:
    """Versioned model store backed by ``folder``, or by a scratch folder if none is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        folder = resolve_output_folder(spark, folder)
        self._trees = PartitionedOutput(
            spark, f"{folder}/trees", TABLES["models"].schema, ["name"]
        )
        self._linear = PartitionedOutput(
            spark, f"{folder}/linear", LINEAR_MODEL_SCHEMA, ["name"]
        )

    def save(self, model: TreeModel | LinearModel) -> None:
        """Save ``model`` as the latest revision under its name."""
        output = self._trees if isinstance(model, TreeModel) else self._linear
        output.write_partition((model.name,), model.to_table(self._spark))

    def tree_table(self) -> DataFrame:
        """Return the latest tree models as a model table for ``Sources.replace(models=...)``."""
        return self._trees.read().drop("name")

    def load_trees(self, name: str) -> TreeModel:
        """Load the latest revision of the named tree model."""
        return load_model(self.tree_table(), name)

    def load_linear(self, name: str) -> LinearModel:
        """Load the latest revision of the named linear model."""
        row = self._linear.read([(name,)]).first()
        if row is None:
            raise SourceError(f"there is no saved linear model named {name!r}")
        return LinearModel.from_row(row)
