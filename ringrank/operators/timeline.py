"""Exact window aggregates over skewed keys that may be too large for one task.

A window sends all rows of a key to a single task, and adaptive query execution cannot split them.
The catch-all contact, or the calls without a contact, can make up a third of a table. To handle
this skew, a ``Timeline``

1. detects hot keys and range-partitions each into slices of roughly equal size;
2. evaluates the window within each slice; and
3. merges the result with a single row of partial aggregates from the key's other slices.

Every other key is a single slice and costs the same as a plain window. Slice boundaries come from
a random sample, but they only affect partitioning, never the results.
"""

from __future__ import annotations

import enum
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import LongType, StructField, StructType

from ringrank.functions.columns import named
from ringrank.operators.sizing import get_hot_key_threshold

# Approximate limit on slices per table. This bounds the size of every broadcast in this module.
MAX_SLICES = 50_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32


class WindowFrame(enum.Enum):
    """The window frame over which an aggregate is computed."""

    THROUGH = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    WHOLE = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowAggregate:
    """An associative aggregate that ignores nulls and is null if its frame has no non-null values.

    Attributes:
        value: The SQL expression to aggregate.
        fold: SQL template for the aggregate function, with one placeholder for its input.
        combine: SQL template that merges a slice's ``own`` result with that of ``other`` slices.
        needs_order: Whether the aggregate depends on the order of its values.
    """

    value: str
    span: WindowFrame
    fold: str
    combine: str
    needs_order: bool = False


def total(expr: str, frame: WindowFrame = WindowFrame.THROUGH) -> WindowAggregate:
    """Return an aggregate for the sum of ``expr`` over ``frame``."""
    return WindowAggregate(
        expr, frame, "sum({})", "coalesce({own} + {other}, {own}, {other})"
    )


def max_over(expr: str, frame: WindowFrame = WindowFrame.THROUGH) -> WindowAggregate:
    """Return an aggregate for the maximum of ``expr`` over ``frame``."""
    return WindowAggregate(expr, frame, "max({})", "greatest({own}, {other})")


def min_over(expr: str, frame: WindowFrame = WindowFrame.THROUGH) -> WindowAggregate:
    """Return an aggregate for the minimum of ``expr`` over ``frame``."""
    return WindowAggregate(expr, frame, "min({})", "least({own}, {other})")


def last_non_null(
    expr: str, frame: WindowFrame = WindowFrame.THROUGH
) -> WindowAggregate:
    """Return an aggregate for the last non-null value in a ``THROUGH`` or ``BEFORE`` frame."""
    if frame is WindowFrame.WHOLE:
        raise ValueError("take the highest struct of position and value instead")
    return WindowAggregate(
        expr, frame, "last({}, true)", "coalesce({own}, {other})", needs_order=True
    )


def previous_non_null(expr: str) -> WindowAggregate:
    """Return an aggregate for the last non-null value before the current row."""
    return last_non_null(expr, WindowFrame.BEFORE)


class Timeline:
    """A skew-aware window over ``basis``, partitioned by ``key`` and ordered by ``order_by``.

    Args:
        basis: The input DataFrame. It is read several times, so should be stored or materialized.
        key: The partition column. Rows with a null key form one group.
        order_by: Sort columns that together are unique within a key.
        descending: Whether to sort each key's rows in descending order.
    """

    def __init__(
        self,
        basis: DataFrame,
        key: str,
        order_by: Sequence[str],
        descending: bool = False,
    ):
        self._basis = basis
        self._key = key
        self._order = list(order_by)
        self._descending = descending
        self._position = f"struct({', '.join(order_by)})"
        self._cuts, self._most_cuts = self._find_cuts()

    def split(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of regular keys and the rows of hot keys (``None`` if no key is hot)."""
        if self._cuts is None:
            return self._basis, None
        return self._with_cuts(self._basis, "left_anti"), self._with_cuts(
            self._basis, "left_semi"
        )

    def scan(
        self,
        df: DataFrame | None = None,
        attach: DataFrame | None = None,
        per_slice: Sequence[str] = (),
        **aggregates: WindowAggregate,
    ) -> DataFrame:
        """Add one column per window aggregate.

        Args:
            df: ``basis`` with extra columns. Aggregates may only reference columns of ``basis``.
            attach: A table with at most one row per key, to be left-joined. The join reuses the
                window's partitioning by key and slice, which avoids skew and reshuffling ``df``.
            per_slice: Extra SQL window expressions that share the shuffle, with a ``{partition}``
                placeholder for their partition columns. For hot keys they cover only the current
                slice rather than all of the key's rows.
        """
        df = self._basis if df is None else df
        if self._cuts is None:
            windowed_df = self._within(df, [self._key], aggregates, per_slice)
            return (
                windowed_df
                if attach is None
                else windowed_df.join(attach, self._key, "left")
            )

        partition_by = [self._key, "_slice"]
        windowed_df = self._within(
            self._sliced(df, "left"), partition_by, aggregates, per_slice
        )
        if attach is not None:
            windowed_df = windowed_df.join(
                self._once_per_slice(attach), partition_by, "left"
            )
        partial_cols = ", ".join(f"{name}, _other_{name}" for name in aggregates)
        merge_exprs = (
            f"{agg.combine.format(own=name, other=f'_other_{name}')} AS {name}"
            for name, agg in aggregates.items()
        )
        return windowed_df.join(
            broadcast(self._carry(aggregates)), "_slice", "left"
        ).selectExpr(f"* EXCEPT (_slice, {partial_cols})", *merge_exprs)

    def _find_cuts(self) -> tuple[DataFrame | None, int]:
        """Return each hot key's sorted boundaries and first slice id, and the max boundary count."""
        spark = self._basis.sparkSession
        row_count = self._basis.count()
        hot_key_threshold = get_hot_key_threshold(spark)
        if row_count <= hot_key_threshold:
            return None, 0

        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows_per_slice = math.ceil(
            max(
                row_count / min(num_partitions * _SLICES_PER_PARTITION, MAX_SLICES),
                hot_key_threshold / 8,
            )
        )
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        hot_keys_df = (
            self._basis.selectExpr(f"{self._key} AS _group", f"{self._position} AS _at")
            .sample(fraction=samples_per_slice / rows_per_slice, seed=0)
            .selectExpr(
                "*", "row_number() OVER (PARTITION BY _group ORDER BY _at) AS _draw"
            )
            .filter(f"_draw >= {samples_per_slice}")
            .groupBy("_group", F.expr(f"_draw div {samples_per_slice}"))
            .agg(F.expr("min(_at) AS _at"))
            .groupBy("_group")
            .agg(F.expr("sort_array(collect_list(_at)) AS _cuts"))
            .filter(f"size(_cuts) >= {hot_key_threshold // rows_per_slice}")
        )
        # Collect the boundaries to the driver so all plan branches and retries use the same values.
        boundaries = hot_keys_df.toArrow()
        if boundaries.num_rows == 0:
            return None, 0
        max_boundaries = max(map(len, boundaries["_cuts"]))
        first_slice_ids = [
            1 + index * (max_boundaries + 1) for index in range(boundaries.num_rows)
        ]
        schema = StructType([*hot_keys_df.schema, StructField("_first", LongType())])
        boundaries_df = spark.createDataFrame(
            boundaries.append_column("_first", [first_slice_ids]), schema
        )
        return broadcast(boundaries_df), max_boundaries

    def _with_cuts(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self._cuts, F.expr(f"{self._key} <=> _group"), how)

    def _sliced(self, df: DataFrame, how: str) -> DataFrame:
        """Assign slice ids by binary search over each key's boundaries. Regular keys get 0."""
        df = self._with_cuts(df, how).selectExpr("*", "0 AS _passed")
        for bit in reversed(range(self._most_cuts.bit_length())):
            probe_index = f"_passed + {1 << bit}"
            boundary_reached = (
                f"try_element_at(_cuts, {probe_index}) <= {self._position}"
            )
            df = df.withColumn(
                "_passed", F.expr(f"if({boundary_reached}, {probe_index}, _passed)")
            )
        return df.selectExpr(
            "* EXCEPT (_group, _cuts, _first, _passed)",
            "coalesce(_first + _passed, 0) AS _slice",
        )

    def _once_per_slice(self, lookup_df: DataFrame) -> DataFrame:
        slice_ids_expr = "coalesce(sequence(_first, _first + size(_cuts)), array(0L))"
        return self._with_cuts(lookup_df, "left").selectExpr(
            "* EXCEPT (_group, _cuts, _first)", f"explode({slice_ids_expr}) AS _slice"
        )

    def _within(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        aggregates: dict[str, WindowAggregate],
        per_slice: Sequence[str],
    ) -> DataFrame:
        window_spec = _window_spec_sql(partition_by, self._order, self._descending)
        window_exprs = (
            f"{agg.fold.format(agg.value)} OVER ({window_spec} {agg.span.value}) AS {name}"
            for name, agg in aggregates.items()
        )
        extra_exprs = (
            template.format(partition=", ".join(partition_by)) for template in per_slice
        )
        return df.selectExpr("*", *window_exprs, *extra_exprs)

    def _carry(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """For each slice of a hot key, compute the partial aggregates from its other slices."""
        last_value_fn = "min_by" if self._descending else "max_by"
        preceding_window, following_window = (
            f"OVER ({_window_spec_sql([self._key], ['_slice'], descending)} {WindowFrame.BEFORE.value})"
            for descending in (self._descending, not self._descending)
        )
        partial_aggs, carry_exprs = {}, []
        for name, agg in aggregates.items():
            if agg.needs_order:
                sort_key = f"if(({agg.value}) IS NULL, NULL, {self._position})"
                partial_aggs[name] = f"{last_value_fn}({agg.value}, {sort_key})"
            else:
                partial_aggs[name] = agg.fold.format(agg.value)
            agg_expr = agg.fold.format(name)
            carry_expr = f"{agg_expr} {preceding_window}"
            if agg.span is WindowFrame.WHOLE:
                carry_expr = agg.combine.format(
                    own=carry_expr, other=f"{agg_expr} {following_window}"
                )
            carry_exprs.append(f"{carry_expr} AS _other_{name}")
        return (
            self._sliced(self._basis, "inner")
            .groupBy(self._key, "_slice")
            .agg(*named(**partial_aggs))
            .selectExpr("_slice", *carry_exprs)
        )


def _window_spec_sql(
    partition_by: Sequence[str], order_by: Sequence[str], descending: bool
) -> str:
    sort_exprs = (f"{name} DESC" if descending else name for name in order_by)
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(sort_exprs)}"
