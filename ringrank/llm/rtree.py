"""An R-tree over set count vectors, used to generate candidates for set similarity search.

Tokens are hashed into buckets, and each set is represented by its token count per bucket (Zhang
et al., "A Transformation-Based Framework for KNN Set Similarity Search", TKDE 2020). Within a
bucket, two sets share at most the smaller count, so the sum of their element-wise minima is an
upper bound on their overlap. Using the upper corner of a node's bounding box gives an upper bound
on the overlap with every set in its subtree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

_FAN_OUT = 16
# Small buckets keep the overlap bound tight: for unrelated sets it is about 70% of their size.
_TOKENS_PER_GROUP = 4
_MIN_GROUPS, _MAX_GROUPS = 16, 4_096


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a count vector per set of hashed tokens, with dimensions scaled to mean set size."""
    mean_size = sum(map(len, sets)) // len(sets)
    buckets = min(max(mean_size // _TOKENS_PER_GROUP, _MIN_GROUPS), _MAX_GROUPS)
    return np.array(
        [np.bincount(tokens % buckets, minlength=buckets) for tokens in sets], np.int32
    )


def is_similar(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return whether each pair's Jaccard similarity is at least ``threshold_pct`` percent."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


class RTree:
    """An R-tree node over ``points[indices]``, bulk-loaded by tiling along the widest axis."""

    def __init__(self, points: np.ndarray, indices: np.ndarray):
        node_points = points[indices]
        sizes = node_points.sum(axis=1)
        self._first_member = indices[0]
        self._upper = node_points.max(axis=0)
        self._least_size = sizes.min()
        self._children: list[RTree] = []
        if len(indices) > 1:
            axes = np.column_stack([sizes, node_points])
            sort_order = np.argsort(
                axes[:, np.ptp(axes, axis=0).argmax()], kind="stable"
            )
            tiles = (
                len(indices)
                if len(indices) <= _FAN_OUT
                else math.ceil(len(indices) / _FAN_OUT)
            )
            parts = np.array_split(indices[sort_order], min(tiles, _FAN_OUT))
            self._children = [RTree(points, part) for part in parts]

    def search(
        self, points: np.ndarray, queries: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate's index with the indices of the ``queries`` it may match."""
        query_points = points[queries]
        overlap = np.minimum(query_points, self._upper).sum(axis=1)
        # The best possible match in the bounding box is the smallest set with this overlap.
        best_size = np.maximum(overlap, self._least_size)
        queries = queries[
            is_similar(overlap, query_points.sum(axis=1), best_size, threshold_pct)
        ]
        if len(queries) == 0:
            return
        if not self._children:
            yield self._first_member, queries
        for child in self._children:
            yield from child.search(points, queries, threshold_pct)
