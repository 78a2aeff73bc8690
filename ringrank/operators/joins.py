"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from ringrank.operators.sizing import get_hot_key_threshold, is_broadcastable
from ringrank.sources.literals import create_literal_df

# Caps the size of the hot-key broadcast. Any key beyond these has under 1/2,000 of the rows.
MAX_HOT_KEYS = 2_000
_SAMPLES_PER_HOT_KEY = 32
# Salts are hashed to partitions, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 8

# The Bloom filter is a broadcast table of 64-bit words. Its false positive rate is about 2%,
# rising once the filter hits its maximum size and reaching 50% at full capacity.
_MAX_BLOOM_WORDS = 2**20
_KEYS_PER_BLOOM_WORD = 6
_MAX_KEYS_PER_BLOOM_WORD = 32


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner", spread_by: str = "*"
) -> DataFrame:
    """Inner- or left-join ``df`` to a ``lookup`` table that has at most one row per key.

    Unless one side is broadcastable, each hot key is salted in proportion to its row count, and
    its lookup row is replicated for every salt. Hot keys are detected by sampling, which affects
    only partitioning, never the result. Both paths use a single ``skew_join``.

    Args:
        df: May be read twice, so it should be a stored or materialized table.
        spread_by: The columns of ``df`` that are hashed to assign each row's salt.
    """
    hot_keys = (
        None
        if is_broadcastable(lookup) or is_broadcastable(df)
        else _find_hot_keys(df, key)
    )
    if hot_keys is None:
        return skew_join(df, lookup, key, how)

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = side.join(hot_keys, expr(f"{key} <=> _hot_key"), "left")
        return with_salt_counts.selectExpr(
            "* EXCEPT (_hot_key, _salts)", f"{salt_expr} AS _salt"
        )

    df = add_salt(df, f"pmod(hash({spread_by}), coalesce(_salts, 1))")
    lookup = add_salt(lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return skew_join(df, lookup, key, how, also_on=["_salt"]).drop("_salt")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner or left equi-join that stays eligible for AQE skew join optimization.

    Spark broadcasts a side if it is small enough. Otherwise it splits skewed partitions, but only
    if both sides come straight from a shuffle and nothing downstream relies on the join's
    partitioning. Aggregating by the join key just before or after the join silently disables the
    optimization. Joining on a derived copy of the key stops the planner from reusing that
    partitioning. In a left join, only the left side can be split.
    """
    key_expr = f"greatest({key}, {key}) AS _join_key"
    left = left.selectExpr("*", key_expr)
    right = right.selectExpr(f"* EXCEPT ({key})", key_expr)
    return left.join(right, ["_join_key", *also_on], how).drop("_join_key")


def one_to_many_join(
    df: DataFrame, details: DataFrame, key: str, basis: DataFrame
) -> DataFrame:
    """Left-join ``details`` that may have very many rows per key, handling skew on either side.

    Hot keys in ``details`` always match, so they use an inner join, where either side can be split.

    Args:
        basis: A stored table with the same keys as ``details``, sampled to detect hot keys.
    """
    hot_keys = None if is_broadcastable(basis) else _find_hot_keys(basis, key)
    if hot_keys is None:
        return skew_join(df, details, key, "left")

    def join_subset(filter_how: str, how: str) -> DataFrame:
        sides = (
            side.join(hot_keys, expr(f"{key} = _hot_key"), filter_how)
            for side in (df, details)
        )
        return skew_join(*sides, key, how)

    return join_subset("left_anti", "left").unionByName(
        join_subset("left_semi", "inner")
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate and partition by ``key`` for a later join. Rows sharing a key must be identical.

    With string columns, deduplicating by key needs a sort aggregate, whereas ``distinct`` can use
    a hash aggregate. If there are hot keys, their duplicates are first removed map-side.
    """
    if all(dtype != "string" for _, dtype in df.dtypes):
        return df.dropDuplicates([key])
    if not is_broadcastable(df) and _find_hot_keys(df, key) is not None:
        return df.distinct()
    return df.repartition(key).distinct()


def prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` if they are broadcastable; otherwise return ``df`` unchanged.

    Use only when a downstream join would drop the unmatched rows anyway.
    """
    return (
        df.join(broadcast(keys), keys.columns, "left_semi")
        if is_broadcastable(keys)
        else df
    )


def should_use_bloom_filter(row_count: int, key_count: int) -> bool:
    """Return whether ``split_by_bloom_filter`` should save enough shuffle to justify its cost."""
    return (
        0
        < key_count
        <= min(row_count // 2, _MAX_BLOOM_WORDS * _MAX_KEYS_PER_BLOOM_WORD)
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that cannot, without shuffling it.

    Intended for key sets too large to broadcast: only a bounded-size Bloom filter is broadcast.

    Args:
        key_count: Approximate number of keys, used only to size the filter.
    """
    key_cols = ", ".join(keys.columns)
    word_index = f"pmod(xxhash64({key_cols}), {min(key_count // _KEYS_PER_BLOOM_WORD + 1, _MAX_BLOOM_WORDS)})"
    bitmask = " | ".join(
        f"shiftleft(1L, shiftright(hash({key_cols}), {shift}) & 63)"
        for shift in (0, 6, 12)
    )
    # Equal values hash identically only if they have the same data type.
    cast_keys = keys.select(
        *(col(key).try_cast(df.schema[key].dataType) for key in keys.columns)
    )
    bloom_filter = cast_keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    might_match = expr(f"{word_index} = _word AND ({bitmask} | _bits) = _bits")
    return tuple(
        df.join(broadcast(bloom_filter), might_match, how)
        for how in ("left_semi", "left_anti")
    )


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return sampled hot keys, including null, with their salt counts; None if there are none."""
    spark = df.sparkSession
    max_salts = _SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = (
        df.sample(
            fraction=min(1.0, _SAMPLES_PER_HOT_KEY / get_hot_key_threshold(spark)),
            seed=0,
        )
        .groupBy(expr(f"{key} AS _hot_key"))
        .count()
        .filter(f"count >= {_SAMPLES_PER_HOT_KEY // 2}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .selectExpr("_hot_key", f"int(least(count, {max_salts})) AS _salts")
    )
    rows = hot_keys.collect()
    return (
        broadcast(create_literal_df(spark, rows, hot_keys.schema.toDDL()))
        if rows
        else None
    )
