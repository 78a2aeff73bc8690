"""Multi-touch attribution of purchases to call types, using a Markov chain of call histories."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ringrank.functions.columns import named
from ringrank.operators import history
from ringrank.operators.leads import purchases
from ringrank.operators.timeline import WindowFrame, max_over, previous_non_null
from ringrank.plans.calls import materialize_facts
from ringrank.sources.literals import create_literal_df
from ringrank.sources.tables import Location, Sources
from ringrank.storage.scratch import materialize

START, WON, LOST = "start", "won", "lost"

_CALL_STATE = (
    "if(is_inbound = 1, 'in_', 'out_') || "
    "CASE WHEN cc90 = 1 THEN 'cc90' WHEN is_answered = 1 THEN 'short' ELSE 'missed' END"
)


def multi_touch_attribution(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the purchase probability and removal effect of each call state.

    A contact's path runs from ``start`` through its calls to won or lost. The removal effect is
    the fraction of all wins that would be lost if every call in that state ended its path.
    """
    transitions = materialize(count_transitions(Sources.at(spark, location)))
    # Seven transient states and two absorbing states, so this collects at most 56 rows.
    counts = {(row.state, row.next_state): row.steps for row in transitions.collect()}
    attribution = create_literal_df(
        spark,
        solve_markov_chain(counts),
        "state string, win_probability double, removal_effect double",
    )
    return (
        transitions.groupBy("state")
        .agg(*named(visits="sum(steps)"))
        .join(attribution, "state")
    )


def count_transitions(sources: Sources) -> DataFrame:
    """Count transitions from ``state`` to ``next_state`` across all contacts' paths."""
    facts = materialize_facts(
        sources, f"{_CALL_STATE} AS kind", where="contact_id IS NOT NULL"
    )
    call_history = history.timeline_by_call_id(facts).scan(
        attach=purchases(sources).select("contact_id", "client_id"),
        kind_before=previous_non_null("kind"),
        final_call_id=max_over("call_id", WindowFrame.WHOLE),
    )
    final_state_expr = (
        f"if(call_id = final_call_id, if(client_id IS NULL, '{LOST}', '{WON}'), NULL)"
    )
    transitions_expr = (
        f"stack(2, coalesce(kind_before, '{START}'), kind, kind, {final_state_expr})"
    )
    return (
        call_history.selectExpr(f"{transitions_expr} AS (state, next_state)")
        .filter("next_state IS NOT NULL")
        .groupBy("state", "next_state")
        .agg(*named(steps="count(*)"))
    )


def solve_markov_chain(
    counts: Mapping[tuple[str, str], int],
) -> list[tuple[str, float, float | None]]:
    """Return each state with its win probability and removal effect (``None`` if undefined)."""
    states = sorted({state for state, _ in counts})
    win_probs = _solve_win_probabilities(counts, states)
    results = []
    for state in states:
        removal_effect = None
        if state != START and win_probs[START] > 0:
            probs_without_state = _solve_win_probabilities(
                counts, [other for other in states if other != state]
            )
            removal_effect = max(0.0, 1 - probs_without_state[START] / win_probs[START])
        results.append((state, win_probs[state], removal_effect))
    return results


def _solve_win_probabilities(
    counts: Mapping[tuple[str, str], int], states: list[str]
) -> dict[str, float]:
    """Solve the absorbing chain over ``states``, treating any other state but ``WON`` as lost."""
    if not states:
        return {}
    outgoing_counts = [
        sum(n for (origin, _), n in counts.items() if origin == state)
        for state in states
    ]
    count_matrix = np.array(
        [[counts.get((src, dst), 0) for dst in states] for src in states], dtype=float
    )
    win_counts = np.array(
        [counts.get((state, WON), 0) for state in states], dtype=float
    )
    win_probs = np.linalg.solve(
        np.diag(outgoing_counts) - count_matrix, win_counts
    ).clip(0, 1)
    return dict(zip(states, win_probs.tolist(), strict=True))
