"""Models for call outcomes other than CC90: eventual purchase, closing call and talk time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expm1, greatest, lit

from ringrank.functions.scores import logistic
from ringrank.plans.features import call_features, build_historical_call_features
from ringrank.sources.tables import Location, Sources
from ringrank.storage.scratch import materialize
from ringrank.training.examples import TrainingSet, holdout_flag
from ringrank.training.linear import LinearModel, fit_least_squares, fit_logistic
from ringrank.training.registry import ModelRegistry

# See ``ringrank.training.linear`` for the meaning of the ``log_`` and ``no_`` prefixes.
_LEAD_INPUTS = (
    "is_phone_lead",
    "is_test_prep",
    "is_ew_lead",
    "is_email_id_given",
    "requested_specific_tutor",
    "log_hrs_response_weblead",
    "no_hrs_response_weblead",
)
FIRST_CALL_INPUTS = (
    *_LEAD_INPUTS,
    "is_inbound",
    "total_connects",
    "cc90",
    "log_talk_duration_mins",
    "no_talk_duration_mins",
)
CLOSING_CALL_INPUTS = (
    *_LEAD_INPUTS,
    "is_inbound",
    "last_call_cc90",
    "log_talk_duration_mins",
    "log_total_talktime_mins",
    "log_previous_attempts",
    "log_prior_cc90s",
    "log_lead_age",
)
TALK_TIME_INPUTS = (
    "is_phone_lead",
    "is_test_prep",
    "last_call_cc90",
    "percent_connect",
    "percent_inbounds",
    "log_previous_attempts",
    "log_prior_cc90s",
    "log_avg_talktime",
    "log_lead_age",
    "log_days_since_last_cc90",
)


def train_lead_close_model(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    holdout_from: datetime | None = None,
) -> DataFrame:
    """Train and save ``lead_close``, then predict each lead's conversion from its first call."""
    calls = call_features(spark, location)
    first_calls = _materialize_with_holdout_flag(
        calls.filter("attempt_ord = 1"), holdout_from
    )
    label = "closed_ever"
    margin = _fit_and_predict_margin(
        fit_logistic, first_calls, label, "lead_close", FIRST_CALL_INPUTS, output
    )
    return first_calls.select(
        "contact_id", "is_holdout", "closed_ever", logistic(margin).alias("prob_close")
    )


def train_closing_call_model(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    holdout_from: datetime | None = None,
) -> DataFrame:
    """Train and save ``closing_call``, then predict which CC90 calls close a sale."""
    cc90s = _materialize_with_holdout_flag(
        call_features(spark, location).filter("cc90 = 1"), holdout_from
    )
    label = "closed_that_call"
    margin = _fit_and_predict_margin(
        fit_logistic, cc90s, label, "closing_call", CLOSING_CALL_INPUTS, output
    )
    return cc90s.select(
        "call_id", "is_holdout", label, logistic(margin).alias("prob_closing")
    )


def train_talk_time_model(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    holdout_from: datetime | None = None,
) -> DataFrame:
    """Train and save ``talk_time``, then predict the duration of answered outbound calls.

    The target is ``ln(1 + minutes)``, so a few day-long calls do not dominate the fit.
    """
    answered = _materialize_with_holdout_flag(
        build_historical_call_features(Sources.at(spark, location))
        .filter("is_answered = 1 AND talk_duration >= 0")
        .selectExpr("*", "talk_duration / 60 AS talk_duration_mins"),
        holdout_from,
    )
    label = "log1p(talk_duration_mins)"
    margin = _fit_and_predict_margin(
        fit_least_squares, answered, label, "talk_time", TALK_TIME_INPUTS, output
    )
    predicted_mins = greatest(expm1(margin), lit(0.0)).alias("predicted_mins")
    return answered.select(
        "call_id", "is_holdout", "talk_duration_mins", predicted_mins
    )


def _materialize_with_holdout_flag(
    calls: DataFrame, holdout_from: datetime
) -> DataFrame:
    return materialize(
        calls.filter("date_call IS NOT NULL").select("*", holdout_flag(holdout_from))
    )


def _fit_and_predict_margin(
    fit_fn: Callable[[TrainingSet, str, Sequence[str]], LinearModel],
    examples: DataFrame,
    label: str,
    model_name: str,
    inputs: Sequence[str],
    output: str | None,
) -> Column:
    """Fit on the non-holdout rows, save the model and return the reloaded model's margin."""
    registry = ModelRegistry(examples.sparkSession, output)
    registry.save(
        fit_fn(
            TrainingSet(examples.filter("is_holdout = 0"), label), model_name, inputs
        )
    )
    return registry.load_linear(model_name).margin()
