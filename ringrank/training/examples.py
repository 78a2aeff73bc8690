"""Preparation of labelled examples for model training."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from ringrank.functions.clock import resolve_utc_time, timestamp_ntz_lit
from ringrank.functions.columns import Expression, to_column, flag, named
from ringrank.operators.encoding import DUMMY_PREFIX
from ringrank.operators.features import CHANNEL_GROUP

# By default, calls in this trailing window form the holdout set.
DEFAULT_HOLDOUT = timedelta(days=90)

# MLlib caches about 300 bytes per example, far more than Parquet uses, so size tasks by row count.
TASK_ROWS_SETTING = "spark.ringrank.fitTaskRows"
DEFAULT_TASK_ROWS = 500_000
# When the size of a cached example depends on the data, tasks also have a byte limit.
TASK_BYTES_SETTING = "spark.ringrank.fitTaskBytes"
DEFAULT_TASK_BYTES = 64 * 2**20

# MLlib rejects infinite values, which an invalid coordinate can produce.
_INFINITY_REPLACEMENTS = {math.inf: 1e30, -math.inf: -1e30}


def holdout_flag(holdout_from: datetime | None) -> Column:
    """Return the ``is_holdout`` column: 1 for calls at or after ``holdout_from`` (local time)."""
    holdout_from = holdout_from or resolve_utc_time(None) - DEFAULT_HOLDOUT
    return flag(col("date_call") >= timestamp_ntz_lit(holdout_from)).alias("is_holdout")


def get_max_task_rows(spark: SparkSession, row_bytes: int | None = None) -> int:
    """Return the approximate row limit per training task, given ``row_bytes`` read per row."""
    max_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if row_bytes is None:
        return max_rows
    max_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    return max(1, min(max_rows, max_bytes // row_bytes))


def repartition_if_oversized(df: DataFrame, row_bytes: int | None = None) -> DataFrame:
    """Repartition a materialized ``df`` evenly if any partition exceeds ``get_max_task_rows``."""
    spark = df.sparkSession
    partition_sizes = df.groupBy(spark_partition_id()).count()
    total_rows, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    row_limit = get_max_task_rows(spark, row_bytes)
    if not total_rows or max_partition_rows <= row_limit:
        return df
    parallelism = spark.sparkContext.defaultParallelism
    # Round-robin partitioning is only approximately even, so leave 10% headroom.
    return df.repartition(
        parallelism * math.ceil(total_rows / (0.9 * row_limit * parallelism))
    )


class TrainingSet:
    """Materialized labelled rows and the summary statistics needed for training.

    Attributes:
        size: The number of rows.
        label_sum: The sum of the labels.
        dummies: The dummy variable name of every channel group in the data, however rare. Unseen
            groups have no dummy variable and share the baseline.
    """

    def __init__(self, df: DataFrame, label: Expression):
        self._rows = df
        self._bounded_rows: dict[int | None, DataFrame] = {}
        self._label = to_column(label).cast("double")
        self.size, label_sum = df.agg(count("*"), F.sum(self._label)).first()
        self.label_sum = label_sum or 0.0
        levels = df.select(CHANNEL_GROUP).dropna().distinct().collect()
        self.dummies = sorted(DUMMY_PREFIX + level for (level,) in levels)

    @property
    def has_both_outcomes(self) -> bool:
        """Whether both classes of a binary label are present, as required to fit a classifier."""
        return 0 < self.label_sum < self.size

    @property
    def base_log_odds(self) -> float:
        """The log-odds of a binary label, with add-one smoothing to keep it finite."""
        return math.log((self.label_sum + 1) / (self.size - self.label_sum + 1))

    def for_mllib(
        self,
        numeric_features: Column,
        dummies: Sequence[str],
        row_bytes: int | None = None,
    ) -> DataFrame:
        """Return the ``label`` and ``features`` columns that MLlib expects.

        The feature vector is the ``numeric_features`` array followed by ``dummies``. The dummy
        variables are sparse, so row size does not depend on how many there are.

        Args:
            row_bytes: Bytes the estimator reads per example, if it densifies the features.
        """
        if row_bytes not in self._bounded_rows:
            self._bounded_rows[row_bytes] = repartition_if_oversized(
                self._rows, row_bytes
            )
        df = self._bounded_rows[row_bytes]
        double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
        finite_df = (
            df.replace(_INFINITY_REPLACEMENTS, subset=double_cols)
            if double_cols
            else df
        )
        dummy_expr = f"'{DUMMY_PREFIX}' || {CHANNEL_GROUP}"
        df = finite_df.select(
            *named(
                label=self._label,
                numbers=array_to_vector(numeric_features),
                dummy=dummy_expr,
            )
        )
        if not dummies:
            return df.selectExpr("label", "numbers AS features")
        df = StringIndexerModel.from_labels(dummies, "dummy", "slot", "keep").transform(
            df
        )
        df = OneHotEncoder(inputCol="slot", outputCol="flags").fit(df).transform(df)
        assembler = VectorAssembler(
            inputCols=["numbers", "flags"], outputCol="features"
        )
        return assembler.transform(df).select("label", "features")
