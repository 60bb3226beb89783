"""Vectorized 64-bit hashing of words and word n-grams."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

_SPACE = 0x20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a `bytes.translate` table that lowercases A-Z and maps separators to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


# Tokenize on ASCII whitespace.
WHITESPACE_TRANSLATION = _build_translation_table(range(0x09, 0x0E))
# Tokenize on any non-alphanumeric ASCII character.
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened word hashes and offsets; text i has `hashes[offsets[i]:offsets[i + 1]]`.

    Each word is split into 8-byte chunks, which are mixed and summed to form its hash.
    A null text has no words.
    """
    byte_strings = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    buffer = b" ".join([b"", *byte_strings, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(buffer, np.uint8) != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    chunk_counts = (ends - starts + 7) >> 3
    first_chunk_idx = np.cumsum(chunk_counts) - chunk_counts
    chunk_offsets = np.repeat(
        starts - 8 * first_chunk_idx, chunk_counts
    ) + 8 * np.arange(chunk_counts.sum())
    bytes_left = np.repeat(ends, chunk_counts) - chunk_offsets
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    chunks = uint64_view[chunk_offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    hashes = np.add.reduceat(
        _mix64(chunks + bytes_left.astype(np.uint64) * _HASH_MULTIPLIER),
        first_chunk_idx,
    )

    text_ends = np.cumsum([0, *(len(text) + 1 for text in byte_strings)])
    return hashes, np.searchsorted(starts, text_ends)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each complete sliding window of `ngram_size` consecutive words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return _mix64(ngram_hashes)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
