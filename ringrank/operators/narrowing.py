"""Prune scans of large tables to the rows that a small set of keys can match."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from ringrank.functions.columns import named
from ringrank.operators.joins import (
    prefilter,
    split_by_bloom_filter,
    should_use_bloom_filter,
)
from ringrank.operators.sizing import is_broadcastable
from ringrank.sources.schemas import TABLES
from ringrank.sources.tables import Sources

Range = tuple[int, int]

# Keys are bucketed by this many leading bits, giving fewer than 60,000 ranges in total.
_LEADING_BITS = 10
# A scan evaluates its filter on every row, so the closest ranges are merged down to this many.
_RANGES_PER_FILTER = 64
# Each range adds per-file overhead, so gaps below this fraction of the total range width are not
# worth skipping.
_MIN_GAP_FRACTION = 1 / 256


def compute_key_ranges(keys: DataFrame) -> list[Range]:
    """Return sorted, tight ranges that cover the single integer column of ``keys``."""
    return compute_key_ranges_and_count(keys)[0]


def compute_key_ranges_and_count(keys: DataFrame) -> tuple[list[Range], int]:
    """Compute the key ranges and the key count, including duplicates, in a single pass."""
    width = f"pow(2, greatest(ceil(log2(abs(double(key)))) - {_LEADING_BITS}, 0))"
    buckets = (
        keys.toDF("key")
        .dropna()
        .groupBy(*named(cell=f"floor(key / {width}) * {width}"))
    )
    bucket_stats = buckets.agg(
        *named(low="min(key)", high="max(key)", n="count(*)")
    ).collect()
    return sorted((row.low, row.high) for row in bucket_stats), sum(
        row.n for row in bucket_stats
    )


def merge_nearby_ranges(ranges: Sequence[Range]) -> list[Range]:
    """Merge sorted ``ranges`` separated by gaps too small to be worth skipping."""
    min_gap = _MIN_GAP_FRACTION * sum(high - low for low, high in ranges)
    merged: list[Range] = []
    for low, high in ranges:
        should_merge = merged and low - merged[-1][1] < min_gap
        merged.append((merged.pop()[0] if should_merge else low, high))
    return merged


def build_range_filter(column: str, ranges: Sequence[Range]) -> str:
    """Build a SQL predicate for Parquet pushdown that covers at least the sorted ``ranges``."""
    if not ranges:
        return "false"
    widest_gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = [
        0,
        *sorted(widest_gap_indices[: _RANGES_PER_FILTER - 1]),
        len(ranges),
    ]
    return " OR ".join(
        f"{column} BETWEEN {ranges[start][0]}L AND {ranges[end - 1][1]}L"
        for start, end in pairwise(split_points)
    )


def prune_sources(sources: Sources, ids: DataFrame, *roles: str) -> Sources:
    """Return sources with the named tables pruned to rows matching ``ids``, where that is cheap.

    Range filters skip most of a table stored in id order if the ids are clustered, and a Bloom
    filter handles large id sets. Unmatched rows may remain, so use this only for tables that are
    later joined on those ids.
    """
    large_tables = {
        role: table for role in roles if not is_broadcastable(table := sources[role])
    }
    if not large_tables:
        return sources
    (ranges, id_count), pruned_tables = compute_key_ranges_and_count(ids), {}
    for role, table in large_tables.items():
        key = TABLES[role].key
        filtered = table.filter(build_range_filter(key, merge_nearby_ranges(ranges)))
        keys = ids.toDF(key)
        if (
            id_count
            and not is_broadcastable(keys)
            and should_use_bloom_filter(table.count(), id_count)
        ):
            pruned_tables[role], _ = split_by_bloom_filter(filtered, keys, id_count)
        else:
            pruned_tables[role] = prefilter(filtered, keys)
    return sources.replace(**pruned_tables)


def get_party_ids(sources: Sources) -> DataFrame:
    """Return every party ``id`` referenced by an originator or dial row."""
    originators = sources["originators"].selectExpr("originator_id AS id")
    return originators.union(sources["dials"].select("dialed_id"))


def prune_sources_for_legs(sources: Sources) -> Sources:
    """Return sources with contacts pruned to those that the call legs may reference."""
    return prune_sources(sources, get_party_ids(sources), "contacts")


def prune_sources_for_calls(sources: Sources, calls: DataFrame) -> Sources:
    """Return sources pruned to ``calls``, so the cost of resolving them scales with their count."""
    sources = sources.replace(calls=calls)
    return prune_sources_for_legs(
        prune_sources(sources, calls.select("id"), "originators", "dials")
    )
