"""Data quality checks for duplicate rows, duplicate keys and orphaned foreign keys."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from ringrank.functions.columns import named

logger = logging.getLogger(__name__)


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record their occurrence counts in ``copies``. Nulls compare equal."""
    return df.groupBy(*df.columns).agg(*named(copies="count(*)"))


def audit_key(deduped_df: DataFrame, key: str, **conditions: str) -> DataFrame:
    """Return a single row of duplicate metrics for the output of ``deduplicate_with_counts``.

    A key is *repeated* if it appears in multiple rows, and *conflicting* if those rows differ.

    Args:
        conditions: Named SQL predicates. Each adds a count of the distinct rows that satisfy it,
            computed in the same pass.
    """
    extra_aggs = {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }
    per_key = deduped_df.groupBy(key).agg(
        *named(copies="sum(copies)", variants="count(*)", **extra_aggs)
    )
    return per_key.agg(
        *named(
            row_count="coalesce(sum(copies), 0)",
            distinct_rows="coalesce(sum(variants), 0)",
            null_keys=f"coalesce(sum(copies) FILTER (WHERE {key} IS NULL), 0)",
            distinct_keys=f"count({key})",
            repeated_keys=f"count({key}) FILTER (WHERE copies > 1)",
            conflicting_keys=f"count({key}) FILTER (WHERE variants > 1)",
            **{name: f"coalesce(sum({name}), 0)" for name in conditions},
        )
    )


def audit_contact_ids(deduped_df: DataFrame, **conditions: str) -> dict[str, int]:
    """Run ``audit_key`` on ``contact_id`` and log the metrics, warning on null or duplicate ids."""
    metrics = audit_key(deduped_df, "contact_id", **conditions).first().asDict()
    logger.log(
        (
            logging.WARNING
            if metrics["null_keys"] or metrics["repeated_keys"]
            else logging.INFO
        ),
        "%(row_count)d lead rows, %(distinct_rows)d after dropping repeats; "
        "%(null_keys)d null and %(repeated_keys)d repeated contact ids",
        metrics,
    )
    return metrics


def audit_foreign_key(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return one row counting ``foreign_key`` values that are null or not in ``parent_df[key]``."""
    reference_counts = df.groupBy(*named(value=foreign_key)).agg(
        *named(uses="count(*)")
    )
    parent_keys = (
        parent_df.select(key).distinct().selectExpr(f"{key} AS value", "true AS known")
    )
    is_orphan = "value IS NOT NULL AND known IS NULL"
    return reference_counts.join(parent_keys, "value", "left").agg(
        *named(
            row_count="coalesce(sum(uses), 0)",
            null_rows="coalesce(sum(uses) FILTER (WHERE value IS NULL), 0)",
            orphan_rows=f"coalesce(sum(uses) FILTER (WHERE {is_orphan}), 0)",
            orphan_keys=f"count_if({is_orphan})",
        )
    )
