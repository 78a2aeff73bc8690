"""Evaluation metrics comparing five-decimal scores with observed outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ringrank.functions.columns import named
from ringrank.functions.scores import SCORE_SCALE


def compute_score_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute mean score, Brier score, log loss and exact AUC of ``score_final`` against ``cc90``.

    Calls are first aggregated into a score histogram of at most 100,001 rows per group. AUC then
    needs only a cumulative count of negatives below each score, avoiding pairwise comparisons.
    """
    histogram = scored.groupBy(*group_cols, "score_final").agg(
        *named(hits="sum(cc90)", misses="sum(1 - cc90)")
    )
    cumulative_negatives = (
        f"sum(misses) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY score_final)"
    )
    call_count = "sum(hits + misses)"
    squared_errors = "hits * pow(1 - score_final, 2) + misses * pow(score_final, 2)"
    # Clip scores to 1 / SCORE_SCALE away from 0 and 1 so that log loss stays finite.
    clipped = f"least(greatest(score_final, 1 / {SCORE_SCALE}), 1 - 1 / {SCORE_SCALE})"
    return (
        histogram.selectExpr("*", f"{cumulative_negatives} - misses / 2 AS outscored")
        .groupBy(*group_cols)
        .agg(
            *named(
                calls=call_count,
                cc90s="sum(hits)",
                mean_score=f"sum((hits + misses) * score_final) / {call_count}",
                brier=f"sum({squared_errors}) / {call_count}",
                log_loss=f"-sum(hits * ln({clipped}) + misses * ln(1 - {clipped})) / {call_count}",
                auc="try_divide(sum(hits * outscored), double(sum(hits)) * sum(misses))",
            )
        )
    )
