"""Size thresholds for broadcast joins and hot key detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOT_KEY_ROWS_SETTING = "spark.ringrank.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 40_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count below which a key is not worth splitting across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
