"""Build shingle sets and MinHash signatures, and compare two blocks of texts within a task."""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dinertrail.llm.batches import split_by_text_size, lengths_to_offsets
from dinertrail.llm.words import mix64, split_words

_WHITESPACE = b" \t\n\v\f\r"


class SimilarityConfig(NamedTuple):
    """Similarity threshold and MinHash settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text is a single shingle, and a text without words has none.
        percent: Minimum Jaccard similarity between the shingle sets of two near-duplicates.
        coordinates: Signature length. Longer signatures use more space but produce fewer false positive candidates.
        miss_chance: Maximum probability that a pair at exactly ``percent`` has too few collisions to be found.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_chance: float = 1e-8

    @property
    def min_collisions(self) -> int:
        """The number of coordinates in which two signatures must agree, derived from the binomial distribution."""
        n, p = self.coordinates, self.percent / 100
        cdf = itertools.accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        threshold = sum(probability <= self.miss_chance for probability in cdf)
        if not threshold:
            raise ValueError(
                f"{n} coordinates are too few to find a similarity of {self.percent}% that reliably"
            )
        return threshold


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes."""
    words = split_words(texts, _WHITESPACE)
    ngrams = words.grams(shingle_words)
    word_counts = words.counts
    ends = words.offsets[:-1] + np.maximum(
        word_counts - shingle_words + 1, word_counts > 0
    )
    return [
        _sorted_unique(ngrams[start:end])
        for start, end in zip(words.offsets.tolist(), ends.tolist())
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), np.bool_)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def compute_signatures(
    shingle_sets: list[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Compute one MinHash signature row per set: its minimum under each permutation. An empty set yields zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    minima = np.zeros((n_permutations, len(shingle_sets)), np.uint64)
    # The shingles are already random hashes, so multiplying by an odd number is enough to permute them.
    for row, multiplier in zip(
        minima, mix64(np.arange(1, n_permutations + 1, dtype=np.uint64) << 32) | 1
    ):
        row[sizes > 0] = np.minimum.reduceat(shingles * multiplier, starts)
    return minima.T.view(np.int64)


def find_spanning_edges(
    block: pa.Table, similarity: SimilarityConfig, min_collisions: int
) -> pa.Table:
    """Return enough near-duplicate edges between a block's probe and build rows to preserve connectivity.

    ``is_host`` marks the build side. Each probe row's signature collisions are counted against every build row, and
    candidates that reach the threshold are verified on the full shingle sets. Pairs with the same ``label`` are
    already connected, so they are skipped.
    """
    nodes = block["node"].to_numpy()
    is_build_side = block["is_host"].to_numpy()
    labels = block["label"].to_numpy().copy()
    build_indices = np.flatnonzero(is_build_side)
    signatures = (
        block["signature"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    build_signatures = signatures[build_indices]
    batches = split_by_text_size(block.to_batches())
    shingle_sets = [
        shingles
        for batch in batches
        for shingles in build_shingle_sets(batch["text"], similarity.shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    shingle_sets = np.split(encoded.indices.to_numpy(), lengths_to_offsets(sizes)[1:-1])

    in_probe = np.zeros(len(encoded.dictionary), np.bool_)
    edges = []
    for probe in np.flatnonzero(~is_build_side):
        collisions = np.count_nonzero(build_signatures == signatures[probe], axis=1)
        candidates = build_indices[
            (collisions >= min_collisions) & (labels[build_indices] != labels[probe])
        ]
        if not candidates.size:
            continue
        in_probe[shingle_sets[probe]] = True
        is_shared = in_probe[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        in_probe[shingle_sets[probe]] = False
        shared_counts = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * shared_counts
            >= similarity.percent * (sizes[probe] + sizes[candidates] - shared_counts)
        ]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        edges += [(nodes[probe], node) for node in nodes[matches[first_indices]]]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
