"""Feature encoding of current leads for the stored models, and input coverage reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, inline, lit, struct

from ringrank.config import PRODUCTION_MODEL
from ringrank.functions.clock import resolve_local_time, timestamp_ntz_lit
from ringrank.functions.columns import named
from ringrank.operators.encoding import DUMMY_PREFIX, input_vector, null_inputs, one_hot
from ringrank.operators.features import CHANNEL_GROUP, NUMERIC_FEATURES, features_at
from ringrank.operators.history import apply_tag_fanout
from ringrank.operators.leads import (
    active_leads,
    join_leads,
    tag_counts,
    with_lead_attributes,
)
from ringrank.operators.scoring import score
from ringrank.operators.snapshot import (
    get_active_lead_calls,
    derive_call_features,
    get_latest_calls,
)
from ringrank.plans.features import build_current_features
from ringrank.sources.literals import create_literal_df
from ringrank.sources.models import ID_COLUMNS, load_model, load_models
from ringrank.sources.tables import Location, Sources
from ringrank.storage.scratch import materialize


def roll_up_dummies(spark: SparkSession, location: Location) -> DataFrame:
    """One-hot encode each lead's channel group by the levels in the batch, dropping the first."""
    sources = Sources.at(spark, location)
    called_leads = get_active_lead_calls(sources).select("contact_id").distinct()
    channel_groups = materialize(
        with_lead_attributes(called_leads, sources).select("contact_id", CHANNEL_GROUP)
    )
    return one_hot(channel_groups).drop(CHANNEL_GROUP)


def aligned_feature_matrix(
    spark: SparkSession, location: Location, as_of: datetime | None = None
) -> DataFrame:
    """Build an input vector per stored model and lead, with elements ordered by input name."""
    sources = Sources.at(spark, location)
    vectors = [
        struct(lit(model.name), input_vector(model.inputs))
        for model in load_models(sources["models"])
    ]
    model_vectors = array(*vectors).cast(
        "array<struct<model_name:string,features:array<double>>>"
    )
    return (
        build_current_features(sources, as_of)
        .select(*ID_COLUMNS, inline(model_vectors))
        .select("model_name", *ID_COLUMNS, "features")
    )


def model_input_coverage(
    spark: SparkSession, location: Location, as_of: datetime | None = None
) -> DataFrame:
    """Classify inputs as ``used``, ``zero_filled`` or ``dropped`` for each stored model.

    Scoring silently zero-fills inputs that are missing from the data and ignores features that a
    model does not expect. This report surfaces both cases.
    """
    sources = Sources.at(spark, location)
    models = load_models(sources["models"])
    expected_inputs = create_literal_df(
        spark,
        [
            (model.name, name, model.split_counts[name])
            for model in models
            for name in model.inputs
        ],
        "model_name string, input_name string, split_count bigint",
    )
    model_names = explode(
        array(*(lit(model.name) for model in models)).cast("array<string>")
    )
    available_inputs = _profile_candidate_inputs(
        build_current_features(sources, as_of)
    ).withColumn("model_name", model_names)
    return available_inputs.join(
        expected_inputs, ["model_name", "input_name"], "full"
    ).selectExpr(
        "model_name",
        "input_name",
        "CASE WHEN split_count IS NULL THEN 'dropped' WHEN null_leads IS NULL THEN 'zero_filled' "
        "ELSE 'used' END AS state",
        "coalesce(split_count, 0) AS split_count",
        "coalesce(nonzero_leads, 0) AS nonzero_leads",
        "coalesce(null_leads, 0) AS null_leads",
    )


def unscored_leads(
    spark: SparkSession,
    location: Location,
    model_name: str = PRODUCTION_MODEL,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return active leads excluded from scoring, with a reason: ``no_calls`` or ``null_inputs``."""
    sources = Sources.at(spark, location)
    null_input_names = null_inputs(load_model(sources["models"], model_name).inputs)
    called_leads = build_current_features(sources, as_of).select(
        "contact_id", null_input_names.alias("null_inputs")
    )
    return (
        join_leads(active_leads(sources), called_leads)
        .filter("null_inputs IS DISTINCT FROM ''")
        .selectExpr("*", "if(null_inputs IS NULL, 'no_calls', 'null_inputs') AS reason")
    )


def tag_fanout_score_shift(
    spark: SparkSession,
    location: Location,
    model_name: str = PRODUCTION_MODEL,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compare each lead's score with calls counted once and with calls counted once per lead tag.

    This measures sensitivity to ``Rules.tag_fanout`` for a model whose training data is unknown.
    """
    sources = Sources.at(spark, location).with_rules(tag_fanout=False)
    model = load_model(sources["models"], model_name)
    latest_calls = with_lead_attributes(
        get_latest_calls(materialize(get_active_lead_calls(sources))), sources
    )
    fanout_variants = join_leads(latest_calls, tag_counts(sources)).withColumn(
        "tag_rows", expr("explode(array_distinct(array(0, coalesce(tag_rows, 0))))")
    )
    states = derive_call_features(apply_tag_fanout(fanout_variants), sources.rules)
    return (
        score(
            features_at(
                states, timestamp_ntz_lit(resolve_local_time(as_of, sources.rules.zone))
            ),
            model,
        )
        .groupBy("contact_id")
        .agg(
            *named(
                tag_rows="max(tag_rows)",
                score_final="min_by(score_final, tag_rows)",
                inflated_score="max_by(score_final, tag_rows)",
            )
        )
    )


def _profile_candidate_inputs(features: DataFrame) -> DataFrame:
    """Count non-zero and null values for every numeric feature and channel group."""
    features = materialize(features.selectExpr(CHANNEL_GROUP, *NUMERIC_FEATURES))
    count_exprs = ", ".join(
        f"('{name}' AS input_name, count_if({name} != 0) AS nonzero_leads, "
        f"count_if({name} IS NULL) AS null_leads)"
        for name in NUMERIC_FEATURES
    )
    numeric_counts = features.selectExpr(f"array({count_exprs}) AS counts").selectExpr(
        "inline(counts)"
    )
    channel_counts = features.groupBy(
        *named(input_name=f"'{DUMMY_PREFIX}' || {CHANNEL_GROUP}")
    ).agg(*named(nonzero_leads="count(*)", null_leads="0L"))
    return numeric_counts.unionByName(channel_counts)
