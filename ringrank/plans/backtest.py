"""Backtest stored models against historical call outcomes and measure feature drift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from ringrank.config import PRODUCTION_MODEL
from ringrank.functions.clock import month_start
from ringrank.functions.columns import named
from ringrank.operators.features import NUMERIC_FEATURES
from ringrank.operators.metrics import compute_score_metrics
from ringrank.operators.ranking import rank_by_score
from ringrank.operators.scoring import build_lead_features, predict, score_with_models
from ringrank.operators.snapshot import get_active_lead_calls
from ringrank.plans.features import build_historical_call_features
from ringrank.sources.models import load_model, load_models
from ringrank.sources.tables import Location, Sources
from ringrank.storage.scratch import materialize


def backtest_model_metrics(spark: SparkSession, location: Location) -> DataFrame:
    """Compute Brier score, log loss and exact AUC on historical calls by stored model and month."""
    sources = Sources.at(spark, location)
    models = {
        f"score_{i}": model for i, model in enumerate(load_models(sources["models"]))
    }
    score_structs = [
        struct(lit(model.name), col(name).alias("score"))
        for name, model in models.items()
    ]
    model_scores = array(*score_structs).cast(
        "array<struct<model_name:string,score_final:double>>"
    )
    scored_df = score_with_models(
        build_historical_call_features(sources), models
    ).select(month_start("date_call").alias("call_month"), "cc90", inline(model_scores))
    return compute_score_metrics(scored_df, ["model_name", "call_month"])


def backtest_gain_table(
    spark: SparkSession, location: Location, model_name: str = PRODUCTION_MODEL
) -> DataFrame:
    """Compute CC90 lift and cumulative gain on historical calls by descending score decile."""
    sources = Sources.at(spark, location)
    scored_df = predict(
        build_historical_call_features(sources),
        load_model(sources["models"], model_name),
    )
    ranked_df = rank_by_score(
        materialize(scored_df.select("call_id", "cc90", "score_final")),
        "score_final",
        "call_id",
    )
    deciles_df = ranked_df.groupBy("decile").agg(
        *named(
            calls="count(*)",
            cc90s="sum(cc90)",
            mean_score="avg(score_final)",
            cc90_rate="avg(cc90)",
        )
    )
    # Unpartitioned windows are safe here because they cover only ten rows.
    return deciles_df.selectExpr(
        "*",
        "try_divide(cc90_rate, sum(cc90s) OVER () / sum(calls) OVER ()) AS lift",
        "try_divide(sum(cc90s) OVER (ORDER BY decile), sum(cc90s) OVER ()) AS captured_share",
    )


def feature_drift_report(
    spark: SparkSession, location: Location, as_of: datetime | None = None
) -> DataFrame:
    """Compare each numeric feature between current leads and historical calls to detect drift.

    ``mean_shift`` is the change in the mean, measured in historical standard deviations.
    """
    sources = Sources.at(spark, location)
    calls_df = materialize(get_active_lead_calls(sources))
    baseline_df = _summarize_features(
        build_historical_call_features(sources, calls_df)
    ).alias("past")
    current_df = _summarize_features(
        build_lead_features(calls_df, sources, as_of)
    ).alias("now")
    return baseline_df.join(current_df, "feature").selectExpr(
        "feature",
        "past.known AS past_count",
        "past.mean AS past_mean",
        "past.stddev AS past_stddev",
        "now.known AS current_count",
        "now.unknown AS current_nulls",
        "now.mean AS current_mean",
        "now.stddev AS current_stddev",
        "try_divide(now.mean - past.mean, past.stddev) AS mean_shift",
    )


def _summarize_features(features_df: DataFrame) -> DataFrame:
    """Return one row of summary statistics per numeric feature, even for empty input."""
    stats_sql = ", ".join(
        f"('{name}' AS feature, count({name}) AS known, count(*) - count({name}) AS unknown, "
        f"avg({name}) AS mean, if(min({name}) = max({name}), 0, stddev_pop({name})) AS stddev)"
        for name in NUMERIC_FEATURES
    )
    return features_df.selectExpr(f"array({stats_sql}) AS each").selectExpr(
        "inline(each)"
    )
