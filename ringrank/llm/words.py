"""Split batches of text into 64-bit word hashes without looping over every word in Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from ringrank.llm.arrays import to_binary_array, to_flat_bytes, lengths_to_offsets

# Lookup tables of word bytes: all except ASCII whitespace, or all except ASCII non-alphanumerics.
NON_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_spans(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray = NON_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end byte offsets, given the text boundaries in ``offsets``."""
    in_word = is_word_byte[data]
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & in_word),
        np.flatnonzero(is_boundary[1:] & in_word) + 1,
    )


def hash_words(
    texts: pa.Array, is_word_byte: np.ndarray = NON_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash, after lowercasing A-Z, and the offset of each text's first word."""
    words, offsets = split_words(texts, is_word_byte)
    return hash_binary_values(words.dictionary)[words.indices.to_numpy()], offsets


def split_words(
    texts: pa.Array, is_word_byte: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words as a dictionary-encoded binary array, and each text's offset into it."""
    data, offsets = to_flat_bytes(texts)
    starts, ends = word_spans(data, offsets, is_word_byte)
    words = to_binary_array(data[is_word_byte[data]], lengths_to_offsets(ends - starts))
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


def hash_binary_values(words: pa.Array) -> np.ndarray:
    """Hash each value of a binary array after lowercasing A-Z."""
    lowercased = map(bytes.lower, words.to_numpy(zero_copy_only=False))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(words))


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise into order-sensitive pair hashes."""
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    return mixed


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every complete window of ``n`` consecutive words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams]
    for offset in range(1, n):
        ngram_hashes = combine(ngram_hashes, word_hashes[offset : offset + num_ngrams])
    return ngram_hashes
