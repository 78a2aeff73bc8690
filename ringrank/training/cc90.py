"""Retraining and calibration of the model that predicts whether the next call is a CC90."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from ringrank.config import PRODUCTION_MODEL
from ringrank.functions.clock import (
    resolve_local_time,
    resolve_utc_time,
    timestamp_ntz_lit,
)
from ringrank.functions.columns import named
from ringrank.operators.features import FEATURES
from ringrank.operators.scoring import (
    build_lead_features,
    predict,
    score,
    score_with_models,
)
from ringrank.operators.snapshot import get_active_lead_calls
from ringrank.plans.features import build_historical_call_features
from ringrank.sources.literals import create_literal_df
from ringrank.sources.models import load_model
from ringrank.sources.tables import Location, SourceError, Sources
from ringrank.storage.scratch import materialize
from ringrank.training.boosting import (
    DEFAULT_TREE_SETTINGS,
    TreeSettings,
    fit_tree_model,
)
from ringrank.training.examples import TrainingSet, holdout_flag
from ringrank.training.registry import ModelRegistry


def train_cc90_model(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    holdout_from: datetime | None = None,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Fit boosted trees on pre-holdout calls, save them as ``cc90`` and score all past calls.

    Each call also gets the production model's score, so the two models can be compared on the
    holdout set.
    """
    sources = Sources.at(spark, location)
    examples = materialize(
        build_historical_call_features(sources).select(
            "call_id", holdout_flag(holdout_from), "cc90", *FEATURES
        )
    )
    registry = ModelRegistry(spark, output)
    training = TrainingSet(examples.filter("is_holdout = 0"), "cc90")
    registry.save(fit_tree_model(training, "cc90", settings=settings))

    baseline_models = {
        "production_score": load_model(sources["models"], PRODUCTION_MODEL)
    }
    baseline_scored = score_with_models(examples, baseline_models)
    return predict(baseline_scored, registry.load_trees("cc90")).selectExpr(
        "call_id", "is_holdout", "cc90", "production_score", "probability AS prob_cc90"
    )


def retrain_and_rescore_leads(
    spark: SparkSession,
    location: Location,
    model_name: str = "retrained",
    output: str | None = None,
    as_of: datetime | None = None,
    lookback: timedelta = timedelta(days=365),
    features: Sequence[str] = FEATURES,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Retrain on the ``lookback`` window up to ``as_of``, publish the model and score active leads.

    The model is published with the model table's schema. Each lead's new ``score_final`` is
    returned alongside its ``production_score`` to show the impact of switching models.

    Raises:
        SourceError: if the training calls do not include both classes. No model is published.
    """
    sources = Sources.at(spark, location)
    as_of = resolve_utc_time(as_of)
    calls = materialize(get_active_lead_calls(sources))
    now = resolve_local_time(as_of, sources.rules.zone)
    in_window = col("date_call").between(
        timestamp_ntz_lit(now - lookback), timestamp_ntz_lit(now)
    )
    history = build_historical_call_features(sources, calls)
    training = TrainingSet(
        materialize(history.filter(in_window).select("cc90", *FEATURES)), "cc90"
    )
    if not training.has_both_outcomes:
        raise SourceError(
            f"the {training.size} calls before {now} do not have both outcomes"
        )
    registry = ModelRegistry(spark, output)
    registry.save(fit_tree_model(training, model_name, features, settings))

    baseline_models = {
        "production_score": load_model(sources["models"], PRODUCTION_MODEL)
    }
    leads = score_with_models(
        build_lead_features(calls, sources, as_of), baseline_models
    )
    return score(leads, registry.load_trees(model_name)).select(
        "contact_id",
        lit(model_name).alias("model_name"),
        "score_final",
        "production_score",
    )


def calibrate_lead_scores(
    spark: SparkSession,
    location: Location,
    model_name: str = PRODUCTION_MODEL,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return current lead scores, calibrated against historical CC90 rates."""
    sources = Sources.at(spark, location)
    model = load_model(sources["models"], model_name)
    calls = materialize(get_active_lead_calls(sources))
    scores = score(build_lead_features(calls, sources, as_of), model).select(
        "contact_id", "score_final"
    )
    return calibrate(
        scores, predict(build_historical_call_features(sources, calls), model)
    )


def calibrate(scores: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``calibrated_score`` using an isotonic regression of ``cc90`` on historical scores.

    The mapping is a step function: a score takes the fitted value of the greatest historical score
    not above it, falling back to the lowest one. The result is null if ``history`` is empty. The
    fit uses one weighted row per distinct score, so there are at most 100,001 rows and steps.
    """
    rates = materialize(
        history.groupBy("score_final").agg(*named(rate="avg(cc90)", calls="count(*)"))
    )
    if rates.isEmpty():
        return scores.withColumn("calibrated_score", lit(None).cast("double"))
    model = IsotonicRegression(
        featuresCol="score_final", labelCol="rate", weightCol="calls"
    ).fit(rates)
    boundaries = model.boundaries.toArray().tolist()
    values = model.predictions.toArray().tolist()
    steps = create_literal_df(
        scores.sparkSession,
        enumerate([values[0], *values]),
        "step double, calibrated_score double",
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="score_final",
        outputCol="step",
    )
    return (
        bucketizer.transform(scores).join(broadcast(steps), "step", "left").drop("step")
    )
