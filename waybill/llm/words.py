"""Tokenize a batch of texts without allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from waybill.llm.batches import lengths_to_offsets

# An odd multiplier for polynomial hashes modulo 2^64: the golden ratio's first 64 fractional bits.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of the byte values that match a regular expression."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NOT_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
NOT_LINE_FEED = build_byte_mask(rb"[^\n]")
NOT_PUNCTUATION = build_byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts. Text ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    byte_starts: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.bounds])

    def numbers(self) -> np.ndarray:
        """Return each word's dictionary-encoded ID. IDs are only comparable within this batch."""
        return self.values.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        encoded = self.values.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )
        return hashes[encoded.indices.to_numpy()]

    def places_in(self, vocabulary: pa.Array, default: int) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or ``default`` if it is not found."""
        # Build the hash table on this batch's words and probe with the vocabulary to bound its size.
        encoded = self.values.dictionary_encode()
        dictionary_indices = pc.index_in(
            vocabulary, encoded.dictionary.cast(vocabulary.type)
        )
        vocab_indices = np.full(len(encoded.dictionary), default)
        vocab_indices[dictionary_indices.drop_null().to_numpy()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )
        return vocab_indices[encoded.indices.to_numpy()]


def encode_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of ``encode_utf8``."""
    buffers = pa.py_buffer(offsets.astype(np.int64, copy=False)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def split(texts: pa.Array, byte_mask: np.ndarray) -> TokenizedTexts:
    """Split texts into maximal runs matching ``byte_mask``, which must match all non-ASCII bytes."""
    data, text_offsets = encode_utf8(texts)
    is_word_byte = byte_mask.take(data)
    after_boundary = np.ones(len(data) + 1, bool)
    np.logical_not(is_word_byte, out=after_boundary[1:])
    after_boundary[text_offsets] = True
    before_boundary = np.append(~is_word_byte, True)
    before_boundary[text_offsets] = True
    starts = np.flatnonzero(is_word_byte & after_boundary[:-1])
    lengths = np.flatnonzero(is_word_byte & before_boundary[1:]) + 1 - starts
    words = decode_utf8(data[is_word_byte], lengths_to_offsets(lengths))
    return TokenizedTexts(words, starts, np.searchsorted(starts, text_offsets))


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of Unicode letters, marks and digits."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return split(pc.utf8_lower(cleaned), NOT_PUNCTUATION)


def window_coverage_mask(
    starts: np.ndarray, window_size: int, num_positions: int
) -> np.ndarray:
    """Return a mask of the positions covered by windows of ``window_size`` at ``starts``."""
    covered = np.zeros(num_positions, bool)
    for offset in range(window_size):
        covered[starts + offset] = True
    return covered


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to spread small integers over 64 bits."""
    values = values + HASH_BASE
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
