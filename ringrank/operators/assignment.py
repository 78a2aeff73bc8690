"""Assign rows to a small number of equal-capacity slots, approximately maximizing total value.

Rows are randomly partitioned into blocks, and each block gets a proportional share of every slot's
capacity. Each block is a small transportation problem, which is solved exactly. Since blocks are
random samples of the input, the optimality gap is small: demand for a slot within a block deviates
by only about the square root of its share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ringrank.operators.timeline import Timeline, total
from ringrank.workers import ship_package

_INFINITE_COST = 1 << 50


def assign_slots(df: DataFrame, num_slots: int, rows_per_slot: int = 500) -> DataFrame:
    """Assign each row to a slot, returning its ``id``, zero-based ``slot`` and ``value``.

    No slot gets more than an even share of the rows, rounded up.

    Args:
        df: A materialized DataFrame with a unique bigint ``id`` and a ``values`` array holding one
            integer per slot.
        rows_per_slot: Slot capacity per block. Larger blocks are closer to optimal but slower.
    """

    def solve_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        values = (
            block["values"].combine_chunks().flatten().to_numpy().reshape(-1, num_slots)
        )
        assignment = solve_assignment(values)
        assigned_values = values[np.arange(len(assignment)), assignment]
        return pa.table(
            {"id": block["id"], "slot": assignment, "value": assigned_values}
        )

    ship_package(df.sparkSession)
    hashed = df.selectExpr(
        "id", "values", "xxhash64(id) AS draw", "id IS NULL AS everyone"
    )
    return (
        Timeline(hashed, "everyone", ["draw", "id"])
        .scan(place=total("1"))
        .selectExpr(
            "id", "values", f"(place - 1) div {num_slots * rows_per_slot} AS block"
        )
        .groupBy("block")
        .applyInArrow(solve_block, "id bigint, slot bigint, value bigint")
    )


def solve_assignment(values: np.ndarray) -> np.ndarray:
    """Return each row's slot in a maximum-value assignment, using successive shortest paths.

    Every row starts in its highest-value slot. While any slot is over capacity, rows are reassigned
    along the minimum-cost path from an overloaded slot to one with spare capacity.
    """
    num_rows, num_slots = values.shape
    capacity = -(-num_rows // num_slots)
    assignment = values.argmax(axis=1)
    load = np.bincount(assignment, minlength=num_slots)
    # For each (source, target) slot pair, track the cheapest row to reassign and its cost.
    best_row = np.zeros((num_slots, num_slots), np.int64)
    edge_cost = np.full((num_slots, num_slots), _INFINITE_COST)
    changed_slots = np.flatnonzero(load).tolist()
    while load.max() > capacity:
        for slot in changed_slots:
            slot_rows = np.flatnonzero(assignment == slot)
            costs = values[slot_rows, slot, None] - values[slot_rows]
            best_row[slot], edge_cost[slot] = slot_rows[
                costs.argmin(axis=0)
            ], costs.min(axis=0)
        changed_slots = _find_shortest_path(edge_cost, load > capacity, load < capacity)
        assignment[best_row[changed_slots[:-1], changed_slots[1:]]] = changed_slots[1:]
        load[changed_slots[0]] -= 1
        load[changed_slots[-1]] += 1
    return assignment


def _find_shortest_path(
    edge_cost: np.ndarray, is_source: np.ndarray, is_sink: np.ndarray
) -> list[int]:
    """Find the minimum-cost path from any source to any sink.

    Uses Bellman-Ford because reversing an earlier reassignment has a negative cost.
    """
    dist = np.where(is_source, 0, _INFINITE_COST)
    previous = np.full(len(edge_cost), -1)
    while (shorter := (new_dist := dist[:, None] + edge_cost).min(axis=0) < dist).any():
        dist[shorter], previous[shorter] = (
            new_dist.min(axis=0)[shorter],
            new_dist.argmin(axis=0)[shorter],
        )
    path = [np.where(is_sink, dist, _INFINITE_COST).argmin()]
    while previous[path[-1]] >= 0:
        path.append(previous[path[-1]])
    return path[::-1]
