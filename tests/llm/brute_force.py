"""Brute-force reference implementations of operators, shared by several test modules."""

from __future__ import annotations

import collections
import itertools
import re
from collections.abc import Sequence

from tests.llm.texts import ascii_lower

# Basic credential kind -> (regex whose last group captures the secret, minimum secret length).
_BASIC_CREDENTIAL_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


def find_benchmark_overlaps(
    rows: Sequence[tuple], benchmark_items: Sequence[tuple]
) -> list[tuple]:
    """Return each document's ID, total and matched word counts, matched item IDs and contamination flag.

    Checks for every benchmark n-gram at every word offset.
    """

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = collections.defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for start in range(max(len(words) - 12, 1)):
                ngram_index[words[start : start + 13]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
                is_contaminated,
            )
        )
    return results


def cluster_near_duplicates(
    rows: Sequence[tuple], shingle_size: int, min_jaccard_percent: int
) -> list[tuple]:
    """Return each document's ID, shingle count and the smallest ID in its cluster, by comparing all pairs."""
    shingle_sets = []
    for _, text in rows:
        words = re.findall(r"[^ \t-\r]+", ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {" ".join(words[start : start + shingle_size]) for start in starts}
        )
    clusters = [{index} for index in range(len(rows))]
    for a, b in itertools.combinations(
        sorted(range(len(rows)), key=lambda index: len(shingle_sets[index])), 2
    ):
        if (
            shingle_sets[a]
            and 100 * len(shingle_sets[a]) >= min_jaccard_percent * len(shingle_sets[b])
            and b not in clusters[a]
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= min_jaccard_percent * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                merged = clusters[a] | clusters[b]
                for index in merged:
                    clusters[index] = merged
    return [
        (
            doc_id,
            len(shingles),
            min({rows[index][0] for index in cluster} - {None}, default=None),
        )
        for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, clusters)
    ]


def find_basic_credentials(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each basic credential, or for its full regex match if ``whole_matches`` is set."""
    spans = [
        (kind, *match.span(0 if whole_matches else match.lastindex))
        for kind, (pattern, min_length) in _BASIC_CREDENTIAL_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[match.lastindex]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
