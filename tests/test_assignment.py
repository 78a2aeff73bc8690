"""Tests that call plans respect hourly capacity and are near-optimal."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from ringrank.definitions import sql_definition
from ringrank.operators.assignment import assign_slots, solve_assignment
from ringrank.plans.queues import daily_call_plan
from ringrank.sources.literals import create_literal_df
from tests.support import AS_OF, collect_by_key, run_sql, write_tables


def total(values, assignment):
    return values[np.arange(len(values)), assignment].sum()


@pytest.mark.parametrize("count", range(1, 9))
def test_block_solution_matches_brute_force_optimum(count):
    rng = np.random.default_rng(count)
    capacity = -(-count // 3)
    feasible_plans = [
        p
        for p in product(range(3), repeat=count)
        if max(Counter(p).values()) <= capacity
    ]
    for value_range in (2, 5, 1_000) * 5:
        values = rng.integers(0, value_range, (count, 3)) + [value_range // 2, 0, 0]
        assignment = solve_assignment(values)
        assert tuple(assignment) in feasible_plans
        assert total(values, assignment) == max(
            total(values, plan) for plan in feasible_plans
        )


def test_blockwise_assignment_is_close_to_global_optimum(spark):
    rng = np.random.default_rng(0)
    # Adjacent IDs prefer the same slot, so partitioning by ID range would give a poor assignment.
    preferred_slots = np.sort(rng.choice(5, 3_001, p=[0.4, 0.2, 0.2, 0.15, 0.05]))
    values = (
        rng.integers(0, 30, (3_001, 5)) + 100 * np.eye(5, dtype=int)[preferred_slots]
    )
    values_df = create_literal_df(
        spark, enumerate(values.tolist()), "id bigint, values array<bigint>"
    )
    plan = collect_by_key(assign_slots(values_df, 5, rows_per_slot=200), "id", "slot")
    assignment = [plan[row_id] for row_id in range(3_001)]
    baseline = values.mean(axis=1).sum()
    assert max(Counter(assignment).values()) == 601
    assert total(values, assignment) - baseline >= 0.95 * (
        total(values, solve_assignment(values)) - baseline
    )


def test_plan_assigns_every_lead_with_matching_hourly_score(spark, messy):
    hourly_scores = run_sql(sql_definition("hourly_scores"), messy).to_pandas()
    scores = hourly_scores.pivot(
        index="contact_id", columns="hr_call_made", values="score_final"
    )
    plan_df = daily_call_plan(spark, messy, as_of=AS_OF)
    assert [dtype for _, dtype in plan_df.dtypes] == ["bigint", "int", "double"]
    plan = collect_by_key(plan_df, "contact_id", "call_hour", "planned_score")
    assert plan.keys() == set(scores.index)
    assert all(
        scores.at[contact_id, hour] == score
        for contact_id, (hour, score) in plan.items()
    )
    assert max(Counter(hour for hour, _ in plan.values()).values()) <= -(
        -len(plan) // 13
    )
    scaled_scores = np.rint(scores.to_numpy() * 100_000).astype(int)
    optimal_total = total(scaled_scores, solve_assignment(scaled_scores)) / 100_000
    assert sum(score for _, score in plan.values()) == pytest.approx(optimal_total)


def test_plan_is_empty_without_leads(spark, messy_rows, tmp_path):
    folder = write_tables(tmp_path, {"models": messy_rows["models"]})
    assert daily_call_plan(spark, folder).isEmpty()
