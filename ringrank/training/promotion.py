"""Promote a model to production only if its improvement is statistically significant."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from ringrank.config import PRODUCTION_MODEL
from ringrank.functions.columns import named
from ringrank.functions.scores import SCORE_SCALE
from ringrank.operators.scoring import score_with_models
from ringrank.plans.features import build_historical_call_features
from ringrank.sources.literals import create_literal_df
from ringrank.sources.models import load_model, load_models
from ringrank.sources.tables import Location, Sources
from ringrank.storage.partitions import PartitionedOutput
from ringrank.storage.scratch import resolve_output_folder
from ringrank.training.registry import ModelRegistry

REPLACED_MODEL = "replaced"
COMPARISON_SCHEMA = "model_name string, leads bigint, mean_gain double, std_error double, passes int, is_chosen int"


def model_promotion_gate(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    z_score: float = 1.96,
) -> DataFrame:
    """Evaluate stored models against production on past calls and promote the best passing one.

    A lead's gain is the mean reduction in log loss across its calls. Calls to the same lead are
    not independent, so each lead counts as one observation. A model passes if its mean gain
    exceeds ``z_score`` standard errors.

    The selected model is saved as ``production`` in the registry at ``output``, and the model it
    replaces is backed up as ``replaced``. The returned comparison is also written to ``output``.
    """
    sources = Sources.at(spark, location)
    output = resolve_output_folder(spark, output)
    production_model = load_model(sources["models"], PRODUCTION_MODEL)
    models = {
        f"score_{i}": model for i, model in enumerate(load_models(sources["models"]))
    }
    baseline_col = next(
        col for col, model in models.items() if model.name == PRODUCTION_MODEL
    )
    gains_df = (
        score_with_models(build_historical_call_features(sources), models)
        .groupBy("contact_id")
        .agg(
            *named(
                **{
                    col: f"avg({_log_loss_sql(baseline_col)} - {_log_loss_sql(col)})"
                    for col in models
                }
            )
        )
    )
    summaries = gains_df.selectExpr(*map(_gain_summary_sql, models)).first()
    results = list(zip(models.values(), summaries, strict=True))
    passing_models = {
        model.name: (gain, model)
        for model, (_, gain, std_error) in results
        if std_error is not None and gain > z_score * std_error
    }
    _, best_model = max(
        passing_models.values(),
        key=lambda entry: entry[0],
        default=(0, production_model),
    )
    rows = [
        (
            model.name,
            *summary,
            int(model.name in passing_models),
            int(model.name == best_model.name),
        )
        for model, summary in results
    ]

    # Save the production model last, so its comparison record and rollback copy always exist.
    comparison_df = create_literal_df(spark, rows, COMPARISON_SCHEMA)
    comparison_output = PartitionedOutput(
        spark, f"{output}/comparisons", COMPARISON_SCHEMA, ["name"]
    )
    comparison_output.write_partition((PRODUCTION_MODEL,), comparison_df)
    registry = ModelRegistry(spark, output)
    if passing_models:
        registry.save(dataclasses.replace(production_model, name=REPLACED_MODEL))
    registry.save(dataclasses.replace(best_model, name=PRODUCTION_MODEL))
    return comparison_df


def restore_replaced_model(spark: SparkSession, output: str) -> None:
    """Roll back the last promotion in the registry at ``output``."""
    registry = ModelRegistry(spark, output)
    registry.save(
        dataclasses.replace(registry.load_trees(REPLACED_MODEL), name=PRODUCTION_MODEL)
    )


def _log_loss_sql(score_col: str) -> str:
    """Return SQL for a call's log loss, clipping the score away from 0 and 1 to keep it finite."""
    clipped = f"least(greatest({score_col}, 1 / {SCORE_SCALE}), 1 - 1 / {SCORE_SCALE})"
    return f"(-ln(if(cc90 = 1, {clipped}, 1 - {clipped})))"


def _gain_summary_sql(gain: str) -> str:
    std_error = f"try_divide(stddev_samp({gain}), sqrt(count(*)))"
    return f"struct(count(*) AS leads, avg({gain}) AS gain, {std_error} AS error)"
