"""Exact ranks, deciles and medians without moving a whole table to a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ringrank.functions.columns import named
from ringrank.functions.scores import SCORE_SCALE, to_scaled_score
from ringrank.operators.timeline import WindowFrame, Timeline, total
from ringrank.sources.literals import create_literal_df
from ringrank.storage.scratch import materialize

# Scores lie in [0, 1], so there are at most 1,001 bands regardless of row count.
_POINTS_PER_BAND = 100


def rank_by_score(scored: DataFrame, score_col: str, tie_breaker: str) -> DataFrame:
    """Add ``queue_position``, ``decile`` and ``expected_cc90s``, ranking by descending score.

    Rows are numbered within narrow score bands, then offset by the row count of all
    higher-scoring bands. ``expected_cc90s`` is the running sum of the scores.

    Args:
        scored: Should be materialized.
        score_col: A column of five-decimal scores.
        tie_breaker: A unique column used to break ties, in ascending order.
    """
    banded = scored.withColumn("points", to_scaled_score(score_col)).selectExpr(
        "*",
        "-points AS worse",
        f"({SCORE_SCALE} - points) div {_POINTS_PER_BAND} AS band",
    )
    bands = sorted(
        banded.groupBy("band").agg(*named(n="count(*)", points="sum(points)")).collect()
    )
    row_offsets = list(accumulate((band.n for band in bands), initial=0))
    point_offsets = accumulate((band.points for band in bands), initial=0)
    band_offsets = create_literal_df(
        scored.sparkSession,
        zip((band.band for band in bands), row_offsets, point_offsets, strict=False),
        "band bigint, rows_before bigint, points_before bigint",
    )
    ranked_in_band = Timeline(banded, "band", ["worse", tie_breaker]).scan(
        place=total("1"), running_points=total("points")
    )
    return ranked_in_band.join(broadcast(band_offsets), "band").selectExpr(
        *scored.columns,
        "rows_before + place AS queue_position",
        f"int((rows_before + place - 1) * 10 div {max(row_offsets[-1], 1)} + 1) AS decile",
        f"(points_before + running_points) / {SCORE_SCALE} AS expected_cc90s",
    )


def lower_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each key's exact lower median: the ``ceil(n / 2)``-th smallest of its ``n`` values."""
    counts = materialize(df.groupBy(key, value_col).agg(*named(n="count(*)")))
    running_counts = Timeline(counts, key, [value_col]).scan(
        so_far=total("n"), overall=total("n", WindowFrame.WHOLE)
    )
    return running_counts.filter(
        "2 * (so_far - n) < overall AND overall <= 2 * so_far"
    ).select(key, value_col)
