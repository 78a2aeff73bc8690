"""Fitted models outperform simple baselines on a time-based holdout set."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import spark_partition_id

from ringrank import Sources, share_call_facts
from ringrank.definitions import sql_definition
from ringrank.operators.scoring import predict
from ringrank.operators.sizing import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from ringrank.sources.literals import create_literal_df
from ringrank.sources.tables import SourceError
from ringrank.training.cc90 import (
    calibrate,
    calibrate_lead_scores,
    retrain_and_rescore_leads,
    train_cc90_model,
)
from ringrank.training.outcomes import (
    train_closing_call_model,
    train_lead_close_model,
    train_talk_time_model,
)
from ringrank.training.territories import lead_territories
from tests.support import (
    AS_OF,
    collect_by_key,
    bind_test_dates,
    read_file_contents,
    run_concurrently,
    run_sql,
    sample_folder,
    session_settings,
    write_tables,
)
from tests.worked_example import make_call


def auc(labels, scores):
    n_pos = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def split_train_holdout(predictions_df):
    pdf = predictions_df.toArrow().to_pandas()
    assert not pdf.isna().any(axis=None)
    return pdf[pdf.is_holdout == 0], pdf[pdf.is_holdout == 1]


@pytest.fixture(scope="module")
def on_the_sample(spark):
    """Provide each model's predictions for the largest sample tables, split by ``is_holdout``."""
    jobs = (
        train_cc90_model,
        train_closing_call_model,
        train_lead_close_model,
        train_talk_time_model,
    )
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: str(DEFAULT_HOT_KEY_ROWS)}):
        sources = share_call_facts(Sources(spark, sample_folder("sf0.1")))
        return run_concurrently(
            lambda train: split_train_holdout(bind_test_dates(train)(spark, sources)),
            jobs,
        )


def test_cc90_model_outperforms_production_on_holdout(on_the_sample):
    training, holdout = on_the_sample[train_cc90_model].result()
    assert auc(holdout.cc90, holdout.prob_cc90) > auc(
        holdout.cc90, holdout.production_score
    )
    assert log_loss(holdout.cc90, holdout.prob_cc90) < log_loss(
        holdout.cc90, training.cc90.mean()
    )


@pytest.mark.parametrize(
    ("train", "baseline"),
    [
        (
            train_closing_call_model,
            "SELECT call_id, talk_duration AS baseline FROM ({facts})",
        ),
        (
            train_lead_close_model,
            "SELECT contact_id, arg_min(cc90, call_id) AS baseline FROM ({facts}) GROUP BY ALL",
        ),
    ],
    ids=["closing call", "lead close"],
)
def test_purchase_models_outperform_single_feature_baseline(
    on_the_sample, train, baseline
):
    location = sample_folder("sf0.1")
    training, holdout = on_the_sample[train].result()
    label_col, prob_col = holdout.columns[-2:]
    baseline_scores = run_sql(
        baseline.format(facts=sql_definition("call_facts")), location
    ).to_pandas()
    holdout = holdout.merge(baseline_scores)
    assert auc(holdout[label_col], holdout[prob_col]) > auc(
        holdout[label_col], holdout.baseline
    )
    assert log_loss(holdout[label_col], holdout[prob_col]) < log_loss(
        holdout[label_col], training[label_col].mean()
    )


def test_talk_time_model_outperforms_mean_baseline(on_the_sample):
    training, holdout = on_the_sample[train_talk_time_model].result()
    actual = np.log1p(holdout.talk_duration_mins)
    errors = actual - np.log1p(holdout.predicted_mins)
    baseline_errors = actual - np.log1p(training.talk_duration_mins).mean()
    assert holdout.predicted_mins.min() >= 0
    assert (errors**2).mean() < (baseline_errors**2).mean()


@pytest.mark.parametrize(
    "train", [train_cc90_model, train_closing_call_model, train_talk_time_model]
)
def test_empty_training_set_falls_back_to_constant_predictions(
    spark, example, train, caplog
):
    training, holdout = split_train_holdout(bind_test_dates(train)(spark, example))
    assert "is constant" in caplog.text
    assert (len(training), len(holdout)) == (0, 2)
    assert holdout.iloc[:, -1].between(0, 1).all()


@pytest.fixture
def fitted_tasks(monkeypatch):
    """Record the training row count per partition for each ``GBTClassifier.fit`` call."""
    original_fit = GBTClassifier.fit
    counts_per_fit = []

    def record_and_fit(estimator, training_df):
        partition_counts = training_df.groupBy(spark_partition_id()).count().collect()
        counts_per_fit.append([row["count"] for row in partition_counts])
        return original_fit(estimator, training_df)

    monkeypatch.setattr(GBTClassifier, "fit", record_and_fit)
    return counts_per_fit


def test_constant_model_is_not_published(spark, example, tmp_path):
    with pytest.raises(SourceError, match="both outcomes"):
        retrain_and_rescore_leads(
            spark, example, "production", tmp_path, datetime(2030, 1, 1)
        )
    assert not read_file_contents(tmp_path)


def test_calibration_matches_isotonic_max_min_formula(spark, messy):
    history = run_sql(sql_definition("past_call_scores"), messy).to_pandas()
    totals = history.groupby("score_final").cc90.agg(["sum", "size"])
    cum_positives, cum_calls = (
        np.concatenate([[0], totals[name].cumsum()]) for name in totals
    )

    def predict_isotonic(score):
        i = max(totals.index.searchsorted(score, side="right") - 1, 0)
        return max(
            (
                (cum_positives[i + 1 :] - cum_positives[start])
                / (cum_calls[i + 1 :] - cum_calls[start])
            ).min()
            for start in range(i + 1)
        )

    calibrated_df = calibrate_lead_scores(spark, messy, as_of=AS_OF)
    current_scores = run_sql(sql_definition("score_leads"), messy).to_pylist()
    assert collect_by_key(
        calibrated_df, "contact_id", "score_final", "calibrated_score"
    ) == {
        row["contact_id"]: (
            row["score_final"],
            pytest.approx(predict_isotonic(row["score_final"])),
        )
        for row in current_scores
    }


@pytest.mark.parametrize(
    ("past", "expected"),
    [
        ([], [None] * 4),
        ([(0.5, 1), (0.5, 0)], [0.5] * 4),
        ([(0.2, 0), (0.4, 1), (0.5, 0), (0.6, 1)], [0, 0, 0.5, 1]),
    ],
)
def test_calibration_uses_step_function_without_interpolation(spark, past, expected):
    scores_df = create_literal_df(
        spark, [(0.1,), (0.39999,), (0.4,), (0.9,)], "score_final double"
    )
    calibrated_df = calibrate(
        scores_df, create_literal_df(spark, past, "score_final double, cc90 int")
    )
    assert [row.calibrated_score for row in sorted(calibrated_df.collect())] == expected


@pytest.mark.parametrize("scale", [None, "sf0.01"])
def test_territories_converge_and_assign_leads_to_nearest_centroid(spark, messy, scale):
    leads = (
        lead_territories(spark, sample_folder(scale) if scale else messy)
        .toArrow()
        .to_pandas()
    )
    points = leads[["latitude", "longitude"]].to_numpy()
    by_territory = leads.groupby("territory")
    centroids = by_territory[["centre_latitude", "centre_longitude"]].first()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert leads.contact_id.is_unique and np.abs(points).max(axis=1).min() > 0
    assert list(centroids.index) == list(range(12))
    assert (distances.argmin(axis=1) == leads.territory).all()
    means = by_territory[["latitude", "longitude"]].mean().to_numpy()
    assert np.abs(means - centroids.to_numpy()).max() < 0.1
    assert (
        distances.min(axis=1).sum() < ((points - points.mean(axis=0)) ** 2).sum() / 10
    )
    assert distances.min(axis=1).sum() <= 2 * min(
        k_means_cost(points, seed) for seed in range(10)
    )


def k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 12, replace=False)
    assignments = None
    while True:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        if np.array_equal(assignments, assignments := distances.argmin(axis=1)):
            return distances.min(axis=1).sum()
        for territory in np.unique(assignments):
            centroids[territory] = points[assignments == territory].mean(axis=0)


def test_territory_clustering_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        lead_territories(spark, sample_folder("sf0.01"), restarts=1, max_passes=1)


def test_fewer_distinct_locations_than_territories(spark, example, tmp_path):
    assert [tuple(row) for row in lead_territories(spark, example).collect()] == [
        (1, 38.6, -90.2, 0, 38.6, -90.2)
    ]
    assert lead_territories(spark, write_tables(tmp_path, {})).count() == 0
