"""Tokenise batches of texts into 64-bit word and word n-gram hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dinertrail.llm.batches import lengths_to_offsets, concat_ranges, to_utf8_buffer

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class WordHashes(NamedTuple):
    """Word hashes for a batch of texts. The hashes for text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes))

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        remaining = self.remaining()
        for shift, weight in enumerate(
            mix64(np.arange(1, size, dtype=np.uint64)) | 1, start=1
        ):
            ngram_hashes[:-shift] += (
                self.hashes[shift:] * weight * (remaining[:-shift] > shift)
            )
        return mix64(ngram_hashes)


def split_words(texts: pa.Array, separators: bytes) -> WordHashes:
    """Lower-case ASCII letters, split on the ASCII ``separators`` and hash each non-empty word."""
    data, bounds = to_utf8_buffer(pc.ascii_lower(texts))
    # Delimit texts with a leading separator, and pad the end with eight so every word can be read in 8-byte chunks.
    data = np.insert(
        data, np.concatenate([bounds[:-1], bounds[-1:].repeat(8)]), separators[0]
    )
    in_word = np.frombuffer(
        data.tobytes().translate(bytes(byte not in separators for byte in range(256))),
        np.bool_,
    )
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_bounds[::2]
    lengths = word_bounds[1::2] - word_bounds[::2]
    return WordHashes(
        _hash_spans(data, starts, lengths),
        np.searchsorted(starts, bounds + np.arange(len(bounds))),
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tails = (
        chunks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tails) + offsets.astype(np.uint64)),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return mix64(hashes)
