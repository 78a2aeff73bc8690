"""Call queues, rankings, schedules and score explanations built from current lead scores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from ringrank.config import CANDIDATE_MODEL, PRODUCTION_MODEL
from ringrank.functions.clock import resolve_local_time, timestamp_ntz_lit
from ringrank.functions.columns import named
from ringrank.functions.scores import SCORE_SCALE, logistic, to_scaled_score
from ringrank.operators.assignment import assign_slots
from ringrank.operators.calls import resolve_calls
from ringrank.operators.encoding import has_inputs, input_vector
from ringrank.operators.features import FEATURES, features_at
from ringrank.operators.history import contact_totals
from ringrank.operators.leads import active_leads, join_leads
from ringrank.operators.ranking import lower_medians, rank_by_score
from ringrank.operators.scoring import (
    score,
    score_with_models,
    with_margin,
    with_margin_deltas,
)
from ringrank.operators.snapshot import get_active_lead_calls, build_lead_states
from ringrank.plans.features import build_current_features
from ringrank.sources.models import load_model
from ringrank.sources.tables import Location, Sources
from ringrank.storage.scratch import materialize

CALLING_HOURS = range(8, 21)

# At this accuracy, the quantile sketch has a relative rank error of at most 1/10,000.
_SKETCH_ACCURACY = 10_000


def compute_current_scores(
    sources: Sources, model_name: str, as_of: datetime
) -> DataFrame:
    """Return the features and score of every scorable lead, without writing a scoring run."""
    model = load_model(sources["models"], model_name)
    return score(build_current_features(sources, as_of), model)


def lead_score_ranking(
    spark: SparkSession,
    location: Location,
    model_name: str = PRODUCTION_MODEL,
    as_of: datetime | None = None,
) -> DataFrame:
    """Rank all scored leads globally, with deciles and cumulative expected CC90s."""
    scores = compute_current_scores(Sources.at(spark, location), model_name, as_of)
    return rank_by_score(
        materialize(scores.select("contact_id", "score_final")),
        "score_final",
        "contact_id",
    )


def approx_score_cutoffs(
    spark: SparkSession,
    location: Location,
    model_name: str = PRODUCTION_MODEL,
    as_of: datetime | None = None,
) -> DataFrame:
    """Estimate the 99 score percentiles used as dialler cut-offs, with a sketch to avoid a sort."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in range(1, 100))
    cutoffs = f"percentile_approx(score_final, array({fractions}), {_SKETCH_ACCURACY})"
    return (
        compute_current_scores(Sources.at(spark, location), model_name, as_of)
        .agg(*named(leads="count(*)", cutoffs=cutoffs))
        .selectExpr("leads", "posexplode(cutoffs) AS (place, cutoff)")
        .selectExpr("place + 1 AS score_percentile", "leads", "cutoff")
    )


def call_queue_top_leads(
    spark: SparkSession,
    location: Location,
    model_name: str = PRODUCTION_MODEL,
    as_of: datetime | None = None,
    per_area: int = 50,
    rest: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return the top leads per sales area, excluding those dialled within the ``rest`` cooldown.

    Spark keeps only each task's top ``per_area`` rows before the shuffle, so a large area is
    never fully sorted in a single partition.
    """
    sources = Sources.at(spark, location)
    last_dialled = col("last_outbound_at")
    is_eligible = last_dialled.isNull() | (
        last_dialled
        <= timestamp_ntz_lit(resolve_local_time(as_of, sources.rules.zone) - rest)
    )
    rank_expr = "row_number() OVER (PARTITION BY jurisdiction_id ORDER BY score_final DESC, contact_id)"
    return (
        join_leads(
            compute_current_scores(sources, model_name, as_of).filter(is_eligible),
            active_leads(sources),
        )
        .selectExpr(
            "jurisdiction_id",
            f"{rank_expr} AS queue_position",
            "contact_id",
            "score_final",
        )
        .filter(col("queue_position") <= per_area)
    )


def neglected_leads(
    spark: SparkSession,
    location: Location,
    as_of: datetime | None = None,
    quiet: timedelta = timedelta(days=14),
) -> DataFrame:
    """Return active leads not dialled within ``quiet``, including unscored leads with no calls."""
    sources = Sources.at(spark, location)
    inactivity_cutoff = timestamp_ntz_lit(
        resolve_local_time(as_of, sources.rules.zone) - quiet
    )
    reason = (
        when(expr("calls IS NULL"), "no_calls")
        .when(expr("last_outbound_at IS NULL"), "never_dialled")
        .when(col("last_outbound_at") < inactivity_cutoff, "gone_quiet")
    )
    call_totals = contact_totals(resolve_calls(sources).filter("is_active"))
    return (
        join_leads(active_leads(sources), call_totals)
        .select(
            "contact_id",
            "jurisdiction_id",
            *named(
                calls="coalesce(calls, 0)",
                last_outbound_at="last_outbound_at",
                reason=reason,
            ),
        )
        .filter("reason IS NOT NULL")
    )


def best_call_hour_per_lead(
    spark: SparkSession,
    location: Location,
    model_name: str = PRODUCTION_MODEL,
    as_of: datetime | None = None,
    hours: Sequence[int] = CALLING_HOURS,
) -> DataFrame:
    """Find each lead's highest-scoring local hour tomorrow; ties go to the earliest hour."""
    hourly_scores = _compute_hourly_scores(
        Sources.at(spark, location), model_name, as_of, hours
    )
    ranking_key = to_scaled_score("score_final") * 24 - col("hr_call_made")
    return hourly_scores.groupBy("contact_id").agg(
        *named(
            best_hour=max_by("hr_call_made", ranking_key),
            best_score="max(score_final)",
            worst_score="min(score_final)",
        )
    )


def daily_call_plan(
    spark: SparkSession,
    location: Location,
    model_name: str = PRODUCTION_MODEL,
    as_of: datetime | None = None,
    hours: Sequence[int] = CALLING_HOURS,
) -> DataFrame:
    """Assign each lead a local call hour tomorrow, approximately maximizing expected CC90s.

    Most leads score highest in the same few hours, but each hour is capped at an equal share.
    """
    hours = sorted(set(hours))
    hourly_scores = _compute_hourly_scores(
        Sources.at(spark, location), model_name, as_of, hours
    )
    scaled_score = to_scaled_score("score_final")
    score_exprs = (
        F.max(when(col("hr_call_made") == hour, scaled_score)) for hour in hours
    )
    leads = hourly_scores.groupBy(*named(id="contact_id")).agg(
        *named(values=array(*score_exprs))
    )
    return assign_slots(materialize(leads), len(hours)).select(
        *named(
            contact_id="id",
            call_hour=get(lit(hours), expr("int(slot)")),
            planned_score=f"value / {SCORE_SCALE}",
        )
    )


def _compute_hourly_scores(
    sources: Sources, model_name: str, as_of: datetime | None, hours: Sequence[int]
) -> DataFrame:
    """Score each lead at each of the given local hours on the day after ``as_of``."""
    model = load_model(sources["models"], model_name)
    tomorrow = resolve_local_time(as_of, sources.rules.zone).date() + timedelta(days=1)
    call_times = array(
        *(timestamp_ntz_lit(datetime.combine(tomorrow, time(hour))) for hour in hours)
    )
    states = build_lead_states(materialize(get_active_lead_calls(sources)), sources)
    return score(
        features_at(states.withColumn("moment", explode(call_times)), "moment"), model
    )


def model_decile_migration(
    spark: SparkSession,
    location: Location,
    production: str = PRODUCTION_MODEL,
    candidate: str = CANDIDATE_MODEL,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the production-to-candidate decile migration matrix for leads both models can score."""
    sources = Sources.at(spark, location)
    models = {
        "production": load_model(sources["models"], production),
        "candidate": load_model(sources["models"], candidate),
    }
    required_inputs = sorted(
        {name for model in models.values() for name in model.inputs}
    )
    features = build_current_features(sources, as_of).filter(
        has_inputs(required_inputs)
    )
    scores = materialize(
        score_with_models(features, models).select("contact_id", *models)
    )
    production_deciles, candidate_deciles = (
        rank_by_score(
            scores.select("contact_id", score_col), score_col, "contact_id"
        ).selectExpr("contact_id", score_col, f"decile AS {score_col}_decile")
        for score_col in models
    )
    return (
        production_deciles.join(candidate_deciles, "contact_id")
        .groupBy("production_decile", "candidate_decile")
        .agg(
            *named(
                leads="count(*)",
                mean_production_score="avg(production)",
                mean_candidate_score="avg(candidate)",
            )
        )
    )


def lead_score_reasons(
    spark: SparkSession,
    location: Location,
    model_name: str = PRODUCTION_MODEL,
    as_of: datetime | None = None,
    reasons: int = 3,
) -> DataFrame:
    """Return the inputs with the largest absolute effect on each lead's score.

    An input's effect is the lead's score minus its score with only that input set to the median
    of all scored leads, in units of 0.00001. All effects are computed and ranked within each
    lead's row.
    """
    sources = Sources.at(spark, location)
    model = load_model(sources["models"], model_name)
    inputs = sorted(model.split_counts)
    scorable_leads = build_current_features(sources, as_of).filter(
        has_inputs(model.inputs)
    )
    scored = materialize(
        with_margin(scorable_leads, model).select("contact_id", "margin", *FEATURES)
    )
    input_values = scored.select(
        posexplode(input_vector(inputs)).alias("slot", "input_value")
    )
    # Safe to collect: there is only one row per model input.
    median_rows = sorted(lower_medians(input_values, "slot", "input_value").collect())
    medians = {inputs[index]: value for index, value in median_rows}

    def compute_effect(margin_delta: Column, index: Column) -> Column:
        original_score, perturbed_score = (
            logistic(col("margin") + delta) for delta in (0.0, margin_delta)
        )
        score_delta = to_scaled_score(original_score) - to_scaled_score(perturbed_score)
        return struct(
            *named(weaker=-F.abs(score_delta), slot=index, effect_points=score_delta)
        )

    effects = F.filter(
        transform("shifts", compute_effect), lambda effect: effect["effect_points"] != 0
    )
    top_effects = F.slice(sort_array(effects), 1, reasons)
    input_names = lit(list(medians)).cast("array<string>")
    median_values = lit(list(medians.values())).cast("array<double>")
    return (
        with_margin_deltas(scored, model, medians)
        .select("*", posexplode(top_effects).alias("place", "reason"))
        .select(
            "contact_id",
            *named(
                reason_rank="place + 1",
                input_name=get(input_names, "reason.slot"),
                input_value=get(input_vector(inputs), "reason.slot"),
                typical_value=get(median_values, "reason.slot"),
            ),
            "reason.effect_points",
        )
    )
