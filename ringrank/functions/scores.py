"""Arithmetic on probabilities and five-decimal scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import exp, rint

from ringrank.functions.columns import Expression, to_column

# Fixed-point scale factor for scores, which allows at most 100,001 distinct values.
SCORE_SCALE = 100_000


def logistic(margin: Expression) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + exp(-to_column(margin)))


def round_score(probability: Expression) -> Column:
    """Round to five decimal places by scaling and rounding half to even."""
    return rint(to_column(probability) * SCORE_SCALE) / SCORE_SCALE


def to_scaled_score(score: Expression) -> Column:
    """Convert a score to a fixed-point integer so that sums and differences are exact."""
    return rint(to_column(score) * SCORE_SCALE).cast("bigint")
