"""Byte-level BPE tokenization of Arrow batches, configured by a tokenizer file.

Texts are split into pre-tokens (words, numbers, punctuation and whitespace) with vectorized
operations, and each distinct pre-token in a batch is encoded only once.
"""

from __future__ import annotations

import functools
import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from ringrank.llm.arrays import to_binary_array, to_flat_bytes, lengths_to_offsets
from ringrank.llm.bpe import BytePairModel

_UNKNOWN, _LETTER, _NUMBER, _MARK, _SPACE = range(5)
# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@functools.lru_cache(maxsize=1)
def load_codec(definition: str) -> ByteLevelCodec:
    """Build a codec from a tokenizer file's JSON text. Each worker caches it across tasks."""
    return ByteLevelCodec(json.loads(definition))


def validate_tokenizer_spec(spec: dict) -> None:
    """Reject tokenizer settings for which this implementation would produce the wrong ids."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token.get(flag)
            for token in spec["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class ByteLevelCodec:
    """Encodes and decodes like ``tokenizers``, without adding or skipping special tokens."""

    def __init__(self, spec: dict):
        # The file stores visible Latin-1 bytes as is and maps the rest to code points from U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = {256 + idx: byte for idx, byte in enumerate(remapped_bytes)}
        vocab = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1", "replace")
            for token in vocab
        }
        bytes_to_id = {
            token_bytes[token]: token_id for token, token_id in vocab.items()
        }
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        self._model = BytePairModel(
            bytes_to_id,
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
        )

        added_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self._added = pa.array(list(added_tokens), pa.large_binary())
        self._added_ids = to_binary_array(
            np.int32([*added_tokens.values()]), np.arange(len(added_tokens) + 1)
        )
        id_to_bytes = {
            token_id: text
            for text, token_id in [*bytes_to_id.items(), *added_tokens.items()]
        }
        self._texts = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and each text's offset into them, treating nulls as empty."""
        data, offsets = to_flat_bytes(texts)
        boundaries = self._piece_borders(data, offsets)
        pretokens = to_binary_array(data, boundaries).dictionary_encode()
        distinct = pretokens.dictionary
        encoded = to_binary_array(*self._model.encode(*to_flat_bytes(distinct)))
        encoded = pc.coalesce(
            self._added_ids.take(pc.index_in(distinct, self._added)), encoded
        )
        ids, pretoken_offsets = to_flat_bytes(encoded.take(pretokens.indices))
        return (
            ids.view(np.int32),
            pretoken_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each id list, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._texts))
        data, token_offsets = to_flat_bytes(
            self._texts.take(pa.array(flat_ids, mask=is_unknown))
        )
        boundaries = token_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(boundaries)
        ]

    def _piece_borders(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pre-token boundaries."""
        raw_bytes = data.tobytes()
        code_points = np.frombuffer(raw_bytes.decode().encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        added_spans = [
            match.span()
            for start, end in pairwise(offsets.tolist())
            for match in self._added_pattern.finditer(raw_bytes, start, end)
        ]
        added_spans = np.searchsorted(
            byte_offsets, np.array(added_spans, np.int64).reshape(-1, 2)
        )
        hard_boundaries = np.zeros(len(code_points) + 1, bool)
        hard_boundaries[np.searchsorted(byte_offsets, offsets)] = hard_boundaries[
            added_spans
        ] = True

        boundaries = _find_pretoken_starts(
            code_points, self._classify(code_points), hard_boundaries
        )
        for start, end in added_spans.tolist():
            boundaries[start + 1 : end] = False
        return byte_offsets[boundaries]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        if char_classes.all():
            return char_classes
        for code_point in np.unique(code_points[char_classes == _UNKNOWN]).tolist():
            self._kinds[code_point] = _classify_character(chr(code_point))
        return self._kinds.take(code_points)


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _MARK: "!"}
    matching_classes = (
        char_class
        for char_class, example in examples.items()
        if len(pre_tokenize(example + character)) == 1
    )
    return next(matching_classes, _SPACE)


def _find_pretoken_starts(
    code_points: np.ndarray, char_classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token start positions. No rule looks across ``hard_boundaries``."""
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]

    # The last whitespace character before non-whitespace is its own pre-token, unless it is a
    # plain space, which attaches to the next pre-token.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~hard_boundaries[1:-1]
    )
    boundaries[last_spaces] = True
    boundaries[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for step, letter in enumerate(suffix, 1):
            positions = positions[~hard_boundaries[positions + step]]
            positions = positions[code_points[positions + step] == ord(letter)]
        boundaries[positions + 1] = False
        boundaries[positions + 1 + len(suffix)] = True
    return boundaries
