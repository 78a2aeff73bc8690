"""Find passages shared by two documents by chaining and extending seed matches.

Seeds are chained as in read mapping: a chain is a series of matches that appear in the same order
in both documents. Its score is the total match length minus a penalty per gap word. Because the
penalty is linear, the best predecessor of a match is a prefix maximum, which a Fenwick tree finds
in logarithmic time (Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison",
2005). The words around each chain are then aligned to determine the exact passage boundaries.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple


class Match(NamedTuple):
    """``length`` matching words, at ``start`` in a document and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length

    def gap_to(self, next_match: Match) -> int:
        """Return the gap to a later match in words: the larger of the document and source gaps."""
        return max(
            next_match.start - self.end, next_match.source_start - self.source_end
        )


class FenwickMaximum:
    """Fenwick tree for prefix maximum queries over ``(value, index)`` entries."""

    NOTHING = (-math.inf, -1)

    def __init__(self, size: int):
        self._nodes = [self.NOTHING] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        """Update ``position`` to the maximum of its current entry and ``entry``."""
        position += 1
        while position < len(self._nodes):
            self._nodes[position] = max(self._nodes[position], entry)
            position += position & -position

    def before(self, position: int) -> tuple[float, int]:
        """Return the maximum entry strictly before ``position``."""
        best = self.NOTHING
        while position:
            best = max(best, self._nodes[position])
            position &= position - 1
        return best


def merge_seeds(seeds: Iterable[tuple[int, int]], seed_length: int) -> list[Match]:
    """Merge overlapping or adjacent ``(start, source_start)`` seeds on the same diagonal."""
    runs: list[list[int]] = []
    for diagonal, start in sorted(
        (source_start - start, start) for start, source_start in seeds
    ):
        if runs and runs[-1][0] == diagonal and start <= runs[-1][2]:
            runs[-1][2] = start + seed_length
        else:
            runs.append([diagonal, start, start + seed_length])
    return sorted(
        Match(start, start + diagonal, end - start) for diagonal, start, end in runs
    )


def score_chains(
    matches: Sequence[Match], seed_length: int, gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each sorted match, and each match's predecessor.

    A match may follow another if it starts after the start of that one's last seed in both
    documents. The penalty is ``gap_cost`` per word from that position, in each document. The first
    match in a chain has predecessor -1.
    """
    last_seeds = [
        (match.end - seed_length, match.source_end - seed_length) for match in matches
    ]
    source_positions = sorted({source_pos for _, source_pos in last_seeds})
    pending = sorted(range(len(matches)), key=last_seeds.__getitem__, reverse=True)
    tree = FenwickMaximum(len(source_positions))
    scores = []
    predecessors = []
    for match in matches:
        while last_seeds[pending[-1]][0] < match.start:
            idx = pending.pop()
            priority = scores[idx] + gap_cost * sum(last_seeds[idx])
            tree.offer(
                bisect_left(source_positions, last_seeds[idx][1]), (priority, idx)
            )
        priority, best_idx = tree.before(
            bisect_left(source_positions, match.source_start)
        )
        gain = priority - gap_cost * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(best_idx if gain > 0 else -1)
    return scores, predecessors


def find_chains(
    matches: Sequence[Match], seed_length: int, gap_cost: float, max_gap: int
) -> Iterator[list[Match]]:
    """Group sorted matches into chains, best score first, splitting at gaps over ``max_gap``."""
    scores, predecessors = score_chains(matches, seed_length, gap_cost)
    unused = set(range(len(matches)))
    for idx in sorted(unused, key=scores.__getitem__, reverse=True):
        chain: list[Match] = []
        while idx in unused and not (
            chain and matches[idx].gap_to(chain[-1]) > max_gap
        ):
            unused.remove(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def align(
    chain: Sequence[Match], words: Sequence[int], source: Sequence[int]
) -> list[Match]:
    """Extend a chain's matches in both directions and align the gaps between and around them."""
    aligned: list[Match] = []
    pos = source_pos = 0

    def align_gap(end: int, source_end: int) -> None:
        if pos < end and source_pos < source_end:
            matcher = SequenceMatcher(
                None, words[pos:end], source[source_pos:source_end], False
            )
            blocks = matcher.get_matching_blocks()[:-1]
            aligned.extend(
                Match(pos + a, source_pos + b, size) for a, b, size in blocks
            )

    for match in chain:
        diagonal = match.source_start - match.start
        min_start = max(pos, source_pos - diagonal)
        max_end = min(len(words), len(source) - diagonal)
        start, end = max(match.start, min_start), match.end
        if start >= end:
            continue
        while start > min_start and words[start - 1] == source[start - 1 + diagonal]:
            start -= 1
        while end < max_end and words[end] == source[end + diagonal]:
            end += 1
        align_gap(start, start + diagonal)
        aligned.append(Match(start, start + diagonal, end - start))
        pos, source_pos = end, end + diagonal
    align_gap(len(words), len(source))
    return aligned


def find_similar_segments(
    aligned: Sequence[Match], min_identity: float, max_gap: int
) -> Iterator[Sequence[Match]]:
    """Split an alignment into its highest-scoring segments.

    A matching word scores ``1 - min_identity`` and any other costs ``min_identity``, so a segment
    whose score never drops below zero meets the identity threshold. Each segment ends at its peak
    score, which excludes spurious trailing matches.
    """
    first = 0
    while first < len(aligned):
        score, best_score, last = 0.0, -1.0, first
        for idx in range(first, len(aligned)):
            gap = aligned[idx - 1].gap_to(aligned[idx]) if idx > first else 0
            score -= min_identity * gap
            if gap > max_gap or score < 0:
                break
            score += (1 - min_identity) * aligned[idx].length
            if score > best_score:
                best_score, last = score, idx
        yield aligned[first : last + 1]
        first = last + 1
