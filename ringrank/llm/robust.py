"""Per-group minimum covariance determinant (MCD) estimation using DataFrame functions.

A group's estimate is the mean and covariance of its most concentrated ``support`` fraction of
points, so the remaining points can be arbitrarily extreme without affecting it. It is computed with
the concentration steps (C-steps) of Rousseeuw and Van Driessen (Technometrics, 1999), starting from
the coordinate-wise median: select the points nearest to the current estimate, refit, and stop when
the determinant no longer decreases.

A step never sorts the points. They are aggregated map-side into narrow distance buckets (shells),
and the nearest buckets are selected, the last with a fractional weight. A group of any size thus
costs a few hundred rows per task. Matrices are also inverted in SQL, so no group is ever collected
to the driver and any number of groups is supported.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame

from ringrank.functions.columns import named
from ringrank.operators.joins import skew_join
from ringrank.storage.scratch import ScratchFolder

_SHELLS_PER_DOUBLING = 16
# Convergence tolerance: stop once no group's log determinant decreases by more than this.
_TOLERANCE = 0.01


def fit_mcd(
    points: DataFrame, min_spreads: Sequence[float], support: float = 0.75
) -> DataFrame:
    """Fit each ``peers`` group, returning ``n_points``, ``center`` and row-major ``precision``.

    Args:
        points: Materialized rows with a non-null ``peers`` key and an array ``x`` of finite
            doubles.
        min_spreads: Per-feature standard deviations that regularize the covariance diagonal.
            Without them, a feature that is constant for most points would make all others outliers.
        support: Fraction of a group's points used for its estimate.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    axes = range(len(min_spreads))
    medians = (f"percentile_approx(round(x[{i}], 2), 0.5)" for i in axes)
    diagonal = (f"{(i == j) / min_spreads[i] ** 2}D" for i, j in product(axes, axes))
    initial_estimates = points.groupBy("peers").agg(
        *named(
            center=_array_sql(medians),
            precision=_array_sql(diagonal),
            lowest_log_det="double('inf')",
        )
    )
    scratch = ScratchFolder(points.sparkSession)
    estimates = scratch.keep(initial_estimates)
    while True:
        estimates = scratch.supersede(
            _run_concentration_step(points, estimates, min_spreads, support)
        )
        if estimates.filter("improved").isEmpty():
            return estimates.select("peers", "n_points", "center", "precision")


def squared_distance(dimensions: int) -> str:
    """Build SQL for the squared Mahalanobis distance of ``x``, given ``center``, ``precision``."""
    return " + ".join(
        f"{1 if i == j else 2} * precision[{i * dimensions + j}]"
        f" * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Return the chi-square quantile: the squared distance covering that fraction of a Gaussian."""
    low, high = 0.0, 1_000.0
    for _ in range(60):
        mid = (low + high) / 2
        is_below = _chi_square_cdf(mid, dimensions) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


def _chi_square_cdf(value: float, dimensions: int) -> float:
    half, shape = value / 2, dimensions / 2
    log_terms = (
        (shape + k) * math.log(half) - half - math.lgamma(shape + k + 1)
        for k in range(1_000)
    )
    return math.fsum(map(math.exp, log_terms))


def _run_concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    min_spreads: Sequence[float],
    support: float,
) -> DataFrame:
    """Run one concentration step (C-step) for all groups."""
    n_dims = len(min_spreads)
    axes = range(n_dims)
    moments = {f"m{i}": f"x[{i}]" for i in axes} | {
        f"m{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    bucket_sql = f"floor({_SHELLS_PER_DOUBLING} * log2(greatest({squared_distance(n_dims)}, 0.001D)))"
    buckets = (
        skew_join(points, estimates, "peers")
        .groupBy("peers", "lowest_log_det", *named(shell=bucket_sql))
        .agg(
            *named(
                n="count(*)", **{name: f"sum({term})" for name, term in moments.items()}
            )
        )
    )

    support_size = f"{support}D * sum(n) OVER (PARTITION BY peers)"
    n_closer = "sum(n) OVER (PARTITION BY peers ORDER BY shell) - n"
    means = {name: f"sum(taken * {name}) / sum(taken * n)" for name in moments}
    support_moments = (
        buckets.selectExpr(
            "*", f"greatest(0, least(1, ({support_size} - ({n_closer})) / n)) AS taken"
        )
        .groupBy("peers", "lowest_log_det")
        .agg(*named(n_points="sum(n)", **means))
    )

    # Consistency correction: the innermost points of a Gaussian underestimate its covariance.
    consistency_factor = support / _chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )
    covariance = _array_sql(
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j})"
        f" + {(i == j) * min_spreads[i] ** 2}D"
        for i, j in product(axes, axes)
    )
    return support_moments.selectExpr(
        "*", f"{_invert_matrix_sql(covariance, n_dims)} AS inverse"
    ).select(
        "peers",
        "n_points",
        *named(
            center=_array_sql(f"m{i}" for i in axes),
            precision="inverse.m",
            lowest_log_det="least(lowest_log_det, inverse.log_det)",
            improved=f"inverse.log_det < lowest_log_det - {_TOLERANCE}",
        ),
    )


def _invert_matrix_sql(matrix: str, size: int) -> str:
    """Build Gauss-Jordan SQL for a positive definite matrix's inverse ``m`` and ``log_det``."""
    row = f"int(cell div {size})"
    column = f"cell % {size}"
    pivot = f"state.m[k * {size} + k]"
    return f"""aggregate(
        sequence(0, {size - 1}),
        struct({matrix} AS m, 0D AS log_det),
        (state, k) -> struct(
            transform(state.m, (value, cell) -> CASE
                WHEN {row} = k AND {column} = k THEN 1 / value
                WHEN {row} = k THEN value / {pivot}
                WHEN {column} = k THEN -value / {pivot}
                ELSE value - state.m[{row} * {size} + k] * state.m[k * {size} + {column}] / {pivot}
            END) AS m,
            state.log_det + ln({pivot}) AS log_det))"""


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
