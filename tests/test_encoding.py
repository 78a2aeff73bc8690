"""Tests that one-hot encoding has no limit on the number of levels."""

from ringrank.operators.encoding import one_hot
from tests.support import collect_by_key


def test_one_hot_supports_high_cardinality(spark):
    leads_df = spark.range(100_001).selectExpr(
        "id", "string(id) AS lead_source_roll_up"
    )
    encoded_df = (
        one_hot(leads_df)
        .filter("id < 2")
        .groupBy("id")
        .agg({"flag": "sum", "*": "count"})
    )
    assert collect_by_key(encoded_df, "id", "count(1)", "sum(flag)") == {
        0: (100_000, 0),
        1: (100_000, 1),
    }


def test_one_hot_uses_all_explicit_levels(spark):
    encoded_df = one_hot(spark.sql("SELECT 'a' AS lead_source_roll_up"), ["A", "a"])
    assert collect_by_key(encoded_df, "column_name", "flag") == {
        "is_lead_source_roll_up_A": 0,
        "is_lead_source_roll_up_a": 1,
    }
