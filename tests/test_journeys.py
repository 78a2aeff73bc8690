"""Tests that Markov attribution matches probabilities computed by fixed-point iteration."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from ringrank.definitions import sql_definition
from ringrank.plans.journeys import multi_touch_attribution, solve_markov_chain
from tests.support import collect_by_key, run_sql


def iterate_win_probabilities(transitions, removed_state=None):
    win_probs = defaultdict(float, won=1.0)
    for _ in range(3000):
        for state, target_counts in transitions.items():
            wins = sum(
                n * win_probs[target]
                for target, n in target_counts.items()
                if target != removed_state
            )
            win_probs[state] = wins / target_counts.total()
    return win_probs


def test_attribution_matches_iterative_solution_on_messy_data(spark, messy):
    paths, terminal_states = defaultdict(list), {}
    for row in (
        run_sql(sql_definition("call_history"), messy).sort_by("call_id").to_pylist()
    ):
        if row["contact_id"] is not None:
            outcome = ("missed", "short", "cc90")[row["is_answered"] + row["cc90"]]
            paths[row["contact_id"]].append(
                ("out_", "in_")[row["is_inbound"]] + outcome
            )
            terminal_states[row["contact_id"]] = ("lost", "won")[
                row["client_closed_ever"]
            ]
    transitions = defaultdict(Counter)
    for contact_id, calls in paths.items():
        for state, target in pairwise(["start", *calls, terminal_states[contact_id]]):
            transitions[state][target] += 1

    win_probs = iterate_win_probabilities(transitions)
    removal_effects = {
        state: pytest.approx(
            1
            - iterate_win_probabilities(transitions, state)["start"]
            / win_probs["start"]
        )
        for state in transitions.keys() - {"start"}
    }
    actual_df = multi_touch_attribution(spark, messy)
    assert collect_by_key(
        actual_df, "state", "visits", "win_probability", "removal_effect"
    ) == {
        state: (
            target_counts.total(),
            pytest.approx(win_probs[state]),
            removal_effects.get(state),
        )
        for state, target_counts in transitions.items()
    }


def test_removal_effect_is_none_without_wins():
    transition_counts = {("start", "out_missed"): 2, ("out_missed", "lost"): 2}
    assert solve_markov_chain(transition_counts) == [
        ("out_missed", 0.0, None),
        ("start", 0.0, None),
    ]
    assert solve_markov_chain({}) == []
