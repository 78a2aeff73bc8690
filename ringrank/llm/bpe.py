"""Byte-pair encoding (BPE) of pre-tokens, using dynamic programming over their prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair is *compatible*,
meaning the pair is the encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Each prefix therefore has a unique last token: the one that ends there and is
compatible with the last token of the preceding prefix. An Aho-Corasick automaton lists the tokens
ending at each byte, and backtracking through the last tokens recovers the ids. Merges are never
replayed, and the running time is linear in the length of the pre-token.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache

import numpy as np

from ringrank.llm.arrays import lengths_to_offsets

_CACHE_BITS = 21
_RESULT_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Below this many pre-tokens, vectorized encoding is slower than a plain loop.
_MIN_VECTORIZED_BATCH = 64


class FixedSizeCache:
    """Fixed-size memoization cache for a function from and to small non-negative integers."""

    def __init__(self, compute: Callable[[int], int]):
        self.one = lru_cache(maxsize=1 << 15)(compute)
        self._slots = np.full(1 << _CACHE_BITS, -1, np.int64)

    def many(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's result. A slot packs a key with its result; collisions evict it."""
        slots = (keys.view(np.uint64) * _HASH_MULTIPLIER >> (64 - _CACHE_BITS)).view(
            np.int64
        )
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries >> _RESULT_BITS != keys)
        if len(misses):
            entries[misses] = [
                key << _RESULT_BITS | self.one(key) for key in keys[misses].tolist()
            ]
            self._slots[slots[misses]] = entries[misses]
        return entries & ((1 << _RESULT_BITS) - 1)


class BytePairModel:
    """BPE model built from a vocabulary covering all 256 bytes and its merges in rank order."""

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        self._nothing = max(vocabulary.values()) + 1
        self._stride = self._nothing + 1
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            self._rank_of_pair.setdefault((vocabulary[left], vocabulary[right]), rank)

        # Skip unreachable tokens: one that is not the encoding of its own bytes is never emitted.
        self._tokens = {bytes([byte]): vocabulary[bytes([byte])] for byte in range(256)}
        self._origin = {token: (-1, token, token) for token in self._tokens.values()}
        for rank, (left, right) in enumerate(merges):
            pair_ids = self._tokens.get(left), self._tokens.get(right)
            if None not in pair_ids and self._stay_apart(*pair_ids, until=rank):
                self._tokens[left + right] = vocabulary[left + right]
                self._origin[vocabulary[left + right]] = (rank, *pair_ids)

        # An automaton state is the longest suffix of the input that is a prefix of some token. The
        # tokens ending there are its longest match, followed by successively shorter matches.
        prefixes = {text[:end] for text in self._tokens for end in range(len(text) + 1)}
        if max(len(prefixes), 4 * self._stride) >> _RESULT_BITS:
            raise ValueError("the vocabulary is too large")
        self._state_texts = sorted(prefixes)
        self._states = {text: state for state, text in enumerate(self._state_texts)}
        self._longest = np.array(
            [self._longest_match(text) for text in self._state_texts]
        )
        self._shorter, self._length = np.zeros((2, self._stride), np.int64)
        for text, token in self._tokens.items():
            self._shorter[token], self._length[token] = self._longest_match(
                text[1:]
            ), len(text)
        self._step, self._compatible = FixedSizeCache(self._follow), FixedSizeCache(
            self._test_pair
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pre-tokens delimited by ``offsets`` into flat token ids and their offsets."""
        lengths = np.diff(offsets)
        longest, remaining = np.split(np.argsort(-lengths), [_MIN_VECTORIZED_BATCH])
        token_ending_at = np.full(len(data) + 1, -1, np.int32)
        for idx in longest:
            start, end = offsets[idx : idx + 2]
            self._encode_alone(data[start:end].tobytes(), token_ending_at[start:])
        self._encode_abreast(
            data, offsets[remaining], lengths[remaining], token_ending_at
        )
        ends = np.flatnonzero(token_ending_at >= 0)
        return token_ending_at[ends], np.searchsorted(ends, offsets, "right")

    def _encode_alone(self, pretoken: bytes, token_ending_at: np.ndarray) -> None:
        last_tokens = [self._nothing]
        state = 0
        token_length = self._length.item
        for byte in pretoken:
            state = self._step.one(state * 256 + byte)
            token = self._longest.item(state)
            while not self._compatible.one(
                last_tokens[-token_length(token)] * self._stride + token
            ):
                token = self._shorter.item(token)
            last_tokens.append(token)
        end = len(pretoken)
        while end:
            token_ending_at[end] = last_tokens[end]
            end -= token_length(last_tokens[end])

    def _encode_abreast(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        token_ending_at: np.ndarray,
    ) -> None:
        """Vectorized ``_encode_alone``, one byte per step, for pre-tokens sorted longest first."""
        base_offsets = lengths_to_offsets(lengths + 1)
        last_tokens = np.full(base_offsets[-1], self._nothing)
        states = np.zeros(len(starts), np.int64)
        for step, num_active in enumerate(
            len(starts) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            states = self._step.many(
                states[:num_active] * 256 + data.take(starts[:num_active] + step)
            )
            positions = base_offsets[:num_active] + (step + 1)
            tokens = self._longest.take(states)
            while len(positions):
                last_tokens[positions] = tokens
                pair_keys = (
                    last_tokens.take(positions - self._length.take(tokens))
                    * self._stride
                    + tokens
                )
                incompatible = np.flatnonzero(self._compatible.many(pair_keys) == 0)
                positions = positions[incompatible]
                tokens = self._shorter.take(tokens[incompatible])
        active = np.flatnonzero(lengths)
        ends = lengths[active]
        while len(active):
            token_ending_at[starts[active] + ends] = tokens = last_tokens.take(
                base_offsets[active] + ends
            )
            ends = ends - self._length.take(tokens)
            active, ends = active[ends > 0], ends[ends > 0]

    def _follow(self, transition: int) -> int:
        """Return the next state for a transition encoded as ``state * 256 + byte``."""
        state, byte = divmod(transition, 256)
        text = self._state_texts[state] + bytes([byte])
        while text not in self._states:
            text = text[1:]
        return self._states[text]

    def _longest_match(self, text: bytes) -> int:
        while text and text not in self._tokens:
            text = text[1:]
        return self._tokens.get(text, self._nothing)

    def _test_pair(self, pair_key: int) -> bool:
        left, right = divmod(pair_key, self._stride)
        return left == self._nothing or self._stay_apart(left, right)

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge ranked before ``until`` crosses the boundary between two tokens.

        Undoes the merges that built both tokens in reverse order. Each pair spanning the boundary
        must rank after the merge that consumed one of its tokens; ties go to the leftmost pair.
        """
        while self._rank_of_pair.get((left, right), math.inf) >= until:
            left_rank, _, left_tail = self._origin[left]
            right_rank, right_head, _ = self._origin[right]
            if left_rank > right_rank:
                left, until = left_tail, left_rank
            elif right_rank >= 0:
                right, until = right_head, right_rank + 1
            else:
                return True
        return False
