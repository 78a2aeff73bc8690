"""Tests for promoting a better model to production, saving the comparison and rolling back."""

from datetime import datetime

import pytest

from ringrank.training.promotion import model_promotion_gate, restore_replaced_model
from ringrank.training.registry import ModelRegistry
from tests.support import INJECTED_FAILURE_MESSAGE, collect_by_key, write_tables
from tests.worked_example import TWO_STUMP_MODEL, make_call, make_contact, make_dial


def test_best_model_is_promoted_once_and_can_be_rolled_back(
    spark, tmp_path, monkeypatch
):
    # Every call is labeled CC90, so a higher intercept always gives a better model.
    intercepts = {
        "production": -1.0,
        "worse": -2.0,
        "better": 0.0,
        "best": 2.0,
        "twin": 2.0,
    }
    tables = {
        "calls": [
            make_call(call_id, datetime(2024, 1, 1 + call_id)) for call_id in range(12)
        ],
        "dials": [make_dial(call_id, call_id % 4) for call_id in range(12)],
        "contacts": [
            make_contact(contact_id, datetime(2024, 1, 1 + contact_id))
            for contact_id in range(4)
        ],
        "models": [
            {**TWO_STUMP_MODEL, "model_name": n, "intercept": i}
            for n, i in intercepts.items()
        ],
    }
    input_path = write_tables(tmp_path / "in", tables)
    registry = ModelRegistry(spark, tmp_path)
    original_save = ModelRegistry.save

    def save_then_fail(*args):
        original_save(*args)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(ModelRegistry, "save", save_then_fail)
        model_promotion_gate(spark, input_path, tmp_path)
    comparison_df = model_promotion_gate(spark, input_path, tmp_path)
    assert collect_by_key(comparison_df, "model_name", "passes", "is_chosen") == {
        "production": (0, 0),
        "worse": (0, 0),
        "better": (1, 0),
        "best": (1, 1),
        "twin": (1, 0),
    }
    published_intercepts = collect_by_key(
        registry.tree_table(), "model_name", "intercept"
    )
    assert published_intercepts == {"production": 2.0, "replaced": -1.0}
    assert list(tmp_path.glob("comparisons/**/*.parquet"))

    restore_replaced_model(spark, tmp_path)
    assert registry.load_trees("production").intercept == -1.0
