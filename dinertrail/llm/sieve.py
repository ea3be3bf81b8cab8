"""Bitmap prefilter that avoids shuffling rows that cannot match in a join.

Selecting or dropping a few documents with a join would shuffle the text of every document. A bitmap of hashed join
keys (a single-hash Bloom filter) rules out most rows first. Its size is bounded regardless of the number of keys:
a saturated bitmap only produces more false positives, which the exact join resolves.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

# Limits the broadcast bitmap to about two million 64-bit cells.
MAX_BITS = 1 << 27
BITS_PER_KEY = 16


class PrefilterResult(NamedTuple):
    """Rows split into ``candidates`` (all matches plus false positives) and ``others`` (definite non-matches)."""

    candidates: DataFrame
    others: DataFrame


def prefilter_by_key(
    rows: DataFrame, lookup_keys: DataFrame, key: str
) -> PrefilterResult:
    """Split ``rows`` by possible key match without shuffling them. Null keys match, and duplicate rows are preserved.

    Args:
        lookup_keys: A materialized table whose ``key`` column has the same type as in ``rows``.
    """
    size = compute_bitmap_size(lookup_keys.count() * BITS_PER_KEY, MAX_BITS)
    key_hash = xxhash64(key)
    cells = build_bitmap_cells(lookup_keys, key_hash, size).toDF("_cell", "_bits")
    joined = rows.join(broadcast(cells), _cell(key_hash, size) == col("_cell"), "left")
    is_candidate = bit_get("_bits", key_hash.bitwiseAND(63).cast("int")).eqNullSafe(1)
    return PrefilterResult(
        *(
            joined.filter(cond).drop("_cell", "_bits")
            for cond in (is_candidate, ~is_candidate)
        )
    )


def compute_bitmap_size(num_bits: int, max_bits: int) -> int:
    """Return the next power of two above ``num_bits``, clamped between one 64-bit cell and ``max_bits``."""
    return min(1 << max(num_bits, 63).bit_length(), max_bits)


def build_bitmap_cells(rows: DataFrame, key_hash: Column, size: int) -> DataFrame:
    """Build a sparse bitmap indexed by the hashes' low bits: one row per non-empty ``cell`` with its 64 ``bits``."""
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    return rows.groupBy(_cell(key_hash, size).alias("cell")).agg(
        bit_or(bit).alias("bits")
    )


def _cell(key_hash: Column, size: int) -> Column:
    return shiftright(key_hash.bitwiseAND(size - 1), 6)
