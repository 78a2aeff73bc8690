"""Encode features as the named numeric inputs that a model expects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, equal_null, expr, lit, when

from ringrank.operators.features import CHANNEL_GROUP, NUMERIC_FEATURES
from ringrank.sources.literals import create_literal_df

DUMMY_PREFIX = f"is_{CHANNEL_GROUP}_"


def model_input(name: str) -> Column:
    """Return the named model input as a double column.

    ``is_lead_source_roll_up_X`` tests the lead's own channel group, so a score never depends on
    the other leads in the batch. Non-feature names evaluate to 0, which prevents label leakage.
    """
    if name in NUMERIC_FEATURES:
        return expr(f"double({name})")
    if name.startswith(DUMMY_PREFIX):
        level = lit(name.removeprefix(DUMMY_PREFIX))
        return when(equal_null(CHANNEL_GROUP, level), 1.0).otherwise(0.0)
    return lit(0.0)


def input_vector(input_names: Sequence[str]) -> Column:
    """Assemble the named inputs into an array, in the order given."""
    return array(*map(model_input, input_names)).cast("array<double>")


def has_inputs(input_names: Sequence[str]) -> Column:
    """Return whether all the named inputs are non-null."""
    conditions = [
        f"{name} IS NOT NULL" for name in input_names if name in NUMERIC_FEATURES
    ]
    return expr(" AND ".join(conditions) or "true")


def null_inputs(input_names: Sequence[str]) -> Column:
    """Return the comma-separated names of null inputs, or an empty string if there are none."""
    exprs = [
        f"if({name} IS NULL, '{name}', NULL)"
        for name in input_names
        if name in NUMERIC_FEATURES
    ]
    return expr(f"concat_ws(',', array({', '.join(exprs)})::array<string>)")


def one_hot(features: DataFrame, levels: Sequence[str] | None = None) -> DataFrame:
    """One-hot encode the channel group as ``column_name`` and ``flag``, with one row per level.

    Long format distinguishes levels that differ only in case, which column names would not. To
    support any cardinality, rows are hashed into even buckets and the levels replicated to each.

    Args:
        features: Should be materialized.
        levels: Defaults to this batch's levels, dropping the first as the reference level.
    """
    spark = features.sparkSession
    if levels is None:
        all_levels = features.selectExpr(f"{CHANNEL_GROUP} AS level").distinct()
        levels_df = all_levels.filter(
            col("level") > all_levels.select(F.min("level")).scalar()
        )
    else:
        levels_df = create_literal_df(spark, zip(levels), "level string")
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    replicated = levels_df.selectExpr(
        "level", f"explode(sequence(0, {num_buckets - 1})) AS _block"
    )
    return (
        features.selectExpr("*", f"pmod(hash(*), {num_buckets}) AS _block")
        .join(replicated.hint("merge"), "_block")
        .selectExpr(
            "* EXCEPT (_block, level)",
            f"concat('{DUMMY_PREFIX}', level) AS column_name",
            f"int({CHANNEL_GROUP} <=> level) AS flag",
        )
    )
