"""Detect benchmark passages in training documents using winnowing.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (SIGMOD 2003). Winnowing
selects the word n-gram with the minimum hash in each sliding window. Two texts that share a long enough span select
the same n-gram from it, so a join on fingerprints finds every such span. Each fingerprint stores the hashes of the
surrounding words, so a match can be extended right after the join without a second pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)

from dinertrail.llm.batches import to_list_array, split_by_text_size
from dinertrail.llm.columns import digest, document_key, let
from dinertrail.llm.sieve import (
    build_bitmap_cells,
    compute_bitmap_size,
    prefilter_by_key,
)
from dinertrail.llm.words import WordHashes, split_words
from dinertrail.operators.skew import salted_join, summarise
from dinertrail.storage.scratch import materialize, materialize_with_cleanup

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Caps the broadcast bitmap at 32 MB. An oversized benchmark only causes more false positives to reach the join.
MAX_SIEVE_BITS = 1 << 28
_BITMAP_BITS_PER_FINGERPRINT = 1024

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SEEDS_SCHEMA = "array<struct<fingerprint: bigint, position: bigint, behind: array<bigint>, ahead: array<bigint>>>"


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Compute how much of each document overlaps with the benchmark.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A window is
    ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. A document word counts
    as a hit if it falls within an occurrence of any window. Words are compared by 64-bit hash.

    Each row of ``docs`` produces one output row, including duplicates and rows with a null id. Null or empty texts on
    either side produce no hits, and neither does an empty benchmark. Items with the same id count as one. An item
    with a null id produces hits but is omitted from ``item_ids``.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns. Texts may be of any length.
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids`` that matched, the matched ``spans`` as word
        positions with an exclusive end, ``contaminated`` (true if there are hits and they cover at least ``percent``
        of the words), and the row's ``document_key``.
    """
    benchmark_seeds = materialize(_fingerprint_benchmark(benchmark, window_words))
    fingerprinted_docs = materialize(
        _fingerprint_documents(docs, benchmark_seeds, window_words).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    doc_seeds = fingerprinted_docs.select("row", inline("seeds"))
    hits = salted_join(
        doc_seeds,
        summarise(doc_seeds, ["fingerprint"]),
        ["fingerprint"],
        spread_by=["row", "position"],
        how="inner",
        refine=lambda summary: summary.join(benchmark_seeds, "fingerprint"),
    )
    start = col("position") - _common_prefix_length("behind", "item_behind")
    end = col("position") + _common_prefix_length("ahead", "item_ahead")
    matches_by_row = (
        hits.select("row", "item_id", "window", start.alias("start"), end.alias("end"))
        .filter(col("end") - col("start") >= col("window"))
        .groupBy("row")
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            collect_set("item_id").alias("item_ids"),
        )
        .select(
            "row",
            _merged(col("spans")).alias("spans"),
            sort_array("item_ids").alias("item_ids"),
        )
    )
    spans = coalesce("spans", array())
    item_ids = coalesce("item_ids", array())
    n_hit = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return fingerprinted_docs.join(matches_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        item_ids.alias("item_ids"),
        spans.alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias("contaminated"),
        "document_key",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` flags as contaminated, preserving all columns."""

    def find_contaminated_keys() -> DataFrame:
        overlap = compute_benchmark_overlap(docs, benchmark, window_words, percent)
        return overlap.filter("contaminated").select("doc_id", "document_key")

    contaminated_keys = materialize_with_cleanup(find_contaminated_keys)
    candidates, clean_docs = prefilter_by_key(
        docs.select(struct("*").alias("row"), col("doc_id").cast("bigint")),
        contaminated_keys,
        "doc_id",
    )
    keyed_candidates = candidates.select(
        "row", document_key(digest("row.text")).alias("document_key")
    )
    return (
        keyed_candidates.join(contaminated_keys, "document_key", "left_anti")
        .select("row.*")
        .union(clean_docs.select("row.*"))
    )


def winnow(
    words: WordHashes, guarantee_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the fingerprints selected by winnowing.

    Texts that share a span of ``guarantee_threshold`` words always share a fingerprint from it. If several n-grams in
    a window tie for the minimum hash, all are selected.
    """
    ngram_size = max(1, 2 * guarantee_threshold // 3)
    ngrams = words.grams(ngram_size)
    shifts = range(1, guarantee_threshold - ngram_size + 1)
    window_minima = ngrams.copy()
    for shift in shifts:
        np.minimum(window_minima[:-shift], ngrams[shift:], out=window_minima[:-shift])
    window_minima[words.remaining() < guarantee_threshold] = 0
    # An n-gram is a window minimum if and only if it equals the largest minimum of the windows that contain it.
    max_of_minima = window_minima.copy()
    for shift in shifts:
        np.maximum(
            max_of_minima[shift:], window_minima[:-shift], out=max_of_minima[shift:]
        )
    positions = np.flatnonzero(max_of_minima == ngrams)
    return positions, ngrams[positions].view(np.int64)


def _fingerprint_benchmark(benchmark: DataFrame, window_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            words = split_words(batch["text"], _SEPARATORS)
            window_sizes = np.clip(words.counts, 1, window_words)
            # Documents are winnowed once per distinct guarantee threshold, so round short items down to a power of two.
            thresholds = np.where(
                window_sizes == window_words,
                window_sizes,
                1 << np.log2(window_sizes).astype(np.int64),
            )
            fingerprints = []
            for threshold in np.unique(thresholds).tolist():
                positions, hashes = winnow(words, threshold)
                uses_threshold = np.repeat(thresholds == threshold, words.counts)[
                    positions
                ]
                fingerprints.append((positions[uses_threshold], hashes[uses_threshold]))
            seeds = _build_seeds(words, fingerprints, window_words, padding=1)
            yield pa.record_batch(
                [batch["item_id"], window_sizes, thresholds, seeds], column_names
            )

    column_names = ["item_id", "window", "guarantee", "seeds"]
    items = benchmark.select("item_id", "text")
    schema = f"item_id {items.dtypes[0][1]}, window bigint, guarantee bigint, seeds {_SEEDS_SCHEMA}"
    return (
        items.mapInArrow(fingerprint_batches, schema)
        .select("item_id", "window", "guarantee", inline("seeds"))
        .withColumnsRenamed({"behind": "item_behind", "ahead": "item_ahead"})
        .drop("position")
        .distinct()
    )


def _fingerprint_documents(
    docs: DataFrame, benchmark_seeds: DataFrame, window_words: int
) -> DataFrame:
    """Return each document's word count and the fingerprints that pass the benchmark's bitmap filter."""
    thresholds, n_fingerprints = benchmark_seeds.agg(
        collect_set("guarantee"), count("*")
    ).first()
    n_bits = compute_bitmap_size(
        n_fingerprints * _BITMAP_BITS_PER_FINGERPRINT, MAX_SIEVE_BITS
    )
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitmap(benchmark_seeds, n_bits)
    )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            words = split_words(batch["text"], _SEPARATORS)
            fingerprints = []
            for threshold in thresholds:
                positions, hashes = winnow(words, threshold)
                in_bitmap = (
                    bitmap.value[(hashes & (n_bits - 1)) >> 6] >> (hashes & 63)
                ) & 1 == 1
                fingerprints.append((positions[in_bitmap], hashes[in_bitmap]))
            seeds = _build_seeds(words, fingerprints, window_words, padding=0)
            yield batch.drop_columns("text").append_column(
                "n_words", words.counts
            ).append_column("seeds", seeds)

    keyed_docs = docs.select(
        col("doc_id").cast("bigint"),
        document_key(digest("text")).alias("document_key"),
        "text",
    )
    return keyed_docs.mapInArrow(
        fingerprint_batches,
        f"doc_id bigint, document_key binary, n_words bigint, seeds {_SEEDS_SCHEMA}",
    )


def _build_fingerprint_bitmap(benchmark_seeds: DataFrame, n_bits: int) -> np.ndarray:
    """Build a bitmap indexed by the fingerprints' low bits, to drop most corpus fingerprints before the shuffle."""
    cells = build_bitmap_cells(benchmark_seeds, col("fingerprint"), n_bits).toArrow()
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _build_seeds(
    words: WordHashes,
    fingerprints: list[tuple[np.ndarray, np.ndarray]],
    context_words: int,
    padding: int,
) -> pa.ListArray:
    """Return each text's fingerprints with the hashes of the surrounding words.

    ``behind`` holds the preceding words, nearest first, and ``ahead`` starts at the fingerprint's position. Positions
    outside the text are filled with ``padding``, which differs between documents and items so that it never matches.
    """
    positions, hashes = np.concatenate(
        [np.empty((2, 0), np.int64), *fingerprints], axis=1
    )
    order = np.argsort(positions, kind="stable")
    positions, hashes = positions[order], hashes[order]
    text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
    text_starts = words.offsets[text_indices]
    text_ends = words.offsets[text_indices + 1]

    def gather_context(offsets: np.ndarray) -> pa.ListArray:
        indices = positions[:, None] + offsets
        in_bounds = (indices >= text_starts[:, None]) & (indices < text_ends[:, None])
        context = np.where(
            in_bounds, words.hashes.view(np.int64)[indices * in_bounds], padding
        )
        return to_list_array(
            context.ravel(), np.arange(len(positions) + 1) * len(offsets)
        )

    fields = [
        hashes,
        positions - text_starts,
        gather_context(-np.arange(1, context_words)),
        gather_context(np.arange(context_words)),
    ]
    seeds = pa.StructArray.from_arrays(
        fields, ["fingerprint", "position", "behind", "ahead"]
    )
    return to_list_array(seeds, np.searchsorted(positions, words.offsets))


def _common_prefix_length(left: str, right: str) -> Column:
    return (
        array_position(
            array_append(zip_with(left, right, lambda a, b: a == b), False), False
        )
        - 1
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans."""

    def to_spans(sorted_positions: Column) -> Column:
        starts = F.filter(
            sorted_positions,
            lambda pos, index: ~get(sorted_positions, index - 1).eqNullSafe(pos - 1),
        )
        inclusive_ends = F.filter(
            sorted_positions,
            lambda pos, index: ~get(sorted_positions, index + 1).eqNullSafe(pos + 1),
        )
        return zip_with(
            starts,
            inclusive_ends,
            lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
        )

    positions = flatten(
        transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    )
    return let(sort_array(array_distinct(positions)), to_spans)
