"""Skew-resistant cumulative offsets per key, in a deterministic pseudorandom row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ringrank.functions.columns import named

_SLICES_PER_PARTITION = 4


def with_offsets(
    df: DataFrame, key: str, id_columns: Sequence[str], weight: str
) -> DataFrame:
    """Add an ``offset`` column: the total ``weight`` of all preceding rows with the same key.

    Rows are ordered by a hash of ``id_columns``. The top bits of the hash split each key into
    evenly sized slices that are summed in parallel. The result does not depend on the slice count.

    Args:
        df: Input rows. Read twice, so it should be materialized.
        key: Grouping column. Must not contain nulls.
        id_columns: Columns that identify a row. Rows with equal values must be interchangeable.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = (num_partitions * _SLICES_PER_PARTITION).bit_length()
    columns = ", ".join(id_columns)
    sliced = df.selectExpr(
        "*", f"shiftright(xxhash64({columns}), {64 - slice_bits}) AS _slice"
    )
    slice_starts = (
        sliced.groupBy(key, "_slice")
        .agg(*named(total=f"sum({weight})"))
        .selectExpr(
            key,
            "_slice",
            f"sum(total) OVER (PARTITION BY {key} ORDER BY _slice) - total AS _start",
        )
    )
    local_offset_sql = (
        f"sum({weight}) OVER (PARTITION BY {key}, _slice ORDER BY xxhash64({columns}), {columns} "
        f"ROWS UNBOUNDED PRECEDING) - {weight}"
    )
    return (
        sliced.selectExpr("*", f"{local_offset_sql} AS _within")
        .join(slice_starts, [key, "_slice"])
        .selectExpr(*df.columns, "_start + _within AS offset")
    )
