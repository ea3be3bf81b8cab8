"""Split a large JSON document into chunks at commas in its top two nesting levels, without any task reading it all.

Whether a comma is structural or part of a string depends on all preceding bytes. Each byte range therefore first
computes its change in nesting depth for both possible start states (inside or outside a string). Prefix sums then
give each range its actual state, from which it finds a comma to split at. This is the two-pass method of Ge et al.,
"Speculative distributed CSV data parsing for big data analytics" (SIGMOD 2019), applied to JSON.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    last,
    lead,
    struct,
    translate,
    when,
    zeroifnull,
)

from dinertrail.operators.ordering import PRECEDING_FRAME
from dinertrail.sources.large_files import (
    BLOCK_BYTES,
    byte_range_window,
    flat_map_files,
    split_into_byte_ranges,
)

_BOUNDARY_FIELDS = ("top", "key_start", "key_end", "bracket")


def find_pieces(files: DataFrame) -> DataFrame:
    """Return byte ranges from ``start`` to ``end`` that cover each file, excluding the commas between them.

    An array is split between elements. An object is split between members, or between the items of a member's value.
    """
    preceding_window = byte_range_window().rowsBetween(*PRECEDING_FRAME)
    depth_delta = when(col("quoted"), col("if_quoted")).otherwise(col("if_unquoted"))
    ranges_with_state = (
        flat_map_files(
            split_into_byte_ranges(files),
            "quotes bigint, if_unquoted bigint, if_quoted bigint",
            _summarise_byte_range,
        )
        .withColumn(
            "quoted", zeroifnull(F.sum("quotes").over(preceding_window)) % 2 == 1
        )
        .withColumn("depth", zeroifnull(F.sum(depth_delta).over(preceding_window)))
    )
    split_point_schema = "top string, key_start bigint, key_end bigint, bracket string, outer_cut bigint, inner_cut bigint"
    is_first = col("start") == 0
    is_inner = (col("start") > 0) & isnull("outer_cut")
    unclosed_brackets = concat(when(is_inner, col("bracket")).otherwise(""), "top")
    return (
        flat_map_files(ranges_with_state, split_point_schema, _find_split_points)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(byte_range_window())
                for name in _BOUNDARY_FIELDS
            }
        )
        .filter(
            "start = 0 OR outer_cut IS NOT NULL OR (top = '{' AND key_start < key_end AND key_end < inner_cut)"
        )
        .withColumn("cut", coalesce("outer_cut", "inner_cut"))
        .select(
            *files.columns,
            when(is_first, 0).otherwise(col("cut") + 1).alias("start"),
            coalesce(lead("cut").over(byte_range_window()), "size_bytes").alias("end"),
            struct(
                when(is_first, "").otherwise(col("top")).alias("opening"),
                *[
                    when(is_inner, col(name)).otherwise(0).alias(name)
                    for name in ("key_start", "key_end")
                ],
                translate(
                    lead(unclosed_brackets, default="").over(byte_range_window()),
                    "[{",
                    "]}",
                ).alias("closing"),
            ).alias("frame"),
        )
    )


def read_json_chunks(chunks: DataFrame) -> DataFrame:
    """Add each chunk's ``content`` as a standalone document. A file is valid JSON if and only if all its chunks are."""
    return flat_map_files(chunks, "content binary", _read_chunk_as_document)


def _read_chunk_as_document(stream: pa.NativeFile, piece: dict) -> Iterator[dict]:
    opening, key_start, key_end, closing = piece["frame"].values()
    key = stream.read_at(key_end - key_start, key_start)
    body = stream.read_at(piece["end"] - piece["start"], piece["start"])
    yield {"content": opening.encode() + key + body + closing.encode()}


def _scan_structure(
    stream: pa.NativeFile, stretch: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a range's byte values (with escapes masked), running quote parity and per-byte nesting depth deltas."""
    start, backslashes = stretch["start"], 0
    while backslashes < start and stream.read_at(1, start - backslashes - 1) == b"\\":
        backslashes += 1
    lookbehind = backslashes % 2
    masked_bytes = re.sub(
        rb"(?s)\\.",
        b"__",
        stream.read_at(stretch["end"] - start + lookbehind, start - lookbehind),
    )
    byte_values = np.frombuffer(masked_bytes, np.uint8)[lookbehind:]
    delta_lookup = np.zeros(256, np.int8)
    delta_lookup[list(b"[{")], delta_lookup[list(b"]}")] = 1, -1
    return (
        byte_values,
        np.logical_xor.accumulate(byte_values == ord('"')),
        delta_lookup[byte_values],
    )


def _iter_structure_blocks(
    stream: pa.NativeFile, stretch: dict
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the start offset and ``_scan_structure`` result of each block in a byte range.

    Scanning in blocks bounds memory use, which is about 20 bytes per input byte.
    """
    carry_parity = False
    for start in range(stretch["start"], stretch["end"], BLOCK_BYTES):
        byte_values, quote_parity, depth_deltas = _scan_structure(
            stream, {"start": start, "end": min(start + BLOCK_BYTES, stretch["end"])}
        )
        quote_parity ^= carry_parity
        carry_parity = quote_parity[-1]
        yield start, byte_values, quote_parity, depth_deltas


def _summarise_byte_range(stream: pa.NativeFile, stretch: dict) -> Iterator[dict]:
    totals = {"quotes": 0, "if_unquoted": 0, "if_quoted": 0}
    for _, _, quote_parity, depth_deltas in _iter_structure_blocks(stream, stretch):
        totals["quotes"] = int(quote_parity[-1])
        totals["if_unquoted"] += int(depth_deltas[~quote_parity].sum())
        totals["if_quoted"] += int(depth_deltas[quote_parity].sum())
    yield totals


def _find_split_points(stream: pa.NativeFile, stretch: dict) -> Iterator[dict]:
    """Find a byte range's last comma at depths 1 and 2, and the offsets of its last member's key and value."""
    split_points, depth = {}, stretch["depth"]
    for start, byte_values, quote_parity, depth_deltas in _iter_structure_blocks(
        stream, stretch
    ):
        is_unquoted = quote_parity == stretch["quoted"]
        depths = depth + np.cumsum(depth_deltas * is_unquoted, dtype=np.int32)
        is_open_bracket = is_unquoted & (depth_deltas == 1)
        is_comma = is_unquoted & (byte_values == ord(","))
        block_split_points = _find_block_split_points(
            start, byte_values, depths, is_open_bracket, is_comma
        )
        split_points |= {
            name: value
            for name, value in block_split_points.items()
            if value is not None
        }
        depth = int(depths[-1])
    yield split_points


def _find_block_split_points(
    start: int,
    byte_values: np.ndarray,
    depths: np.ndarray,
    is_open_bracket: np.ndarray,
    is_comma: np.ndarray,
) -> dict:
    # Splitting drops the comma, so only split at commas between two values to avoid hiding invalid JSON.
    is_non_whitespace = byte_values > ord(" ")
    non_whitespace_bytes = byte_values[is_non_whitespace]
    is_between_values = np.zeros(len(byte_values), np.bool_)
    if len(non_whitespace_bytes) > 2:
        is_between_values[is_non_whitespace] = np.pad(
            ~np.isin(non_whitespace_bytes[:-2], list(b"[{,"))
            & ~np.isin(non_whitespace_bytes[2:], list(b"]},")),
            1,
        )

    def find_last_offset(mask: np.ndarray, shift: int = 0) -> int | None:
        return start + int(np.flatnonzero(mask)[-1]) + shift if mask.any() else None

    def find_last_bracket(depth: int) -> str | None:
        return (
            byte_values[is_open_bracket & (depths == depth)][-1:].tobytes().decode()
            or None
        )

    return {
        "top": find_last_bracket(1),
        "bracket": find_last_bracket(2),
        "key_start": find_last_offset(
            (is_open_bracket | is_comma) & (depths == 1), shift=1
        ),
        "key_end": find_last_offset(is_open_bracket & (depths == 2), shift=1),
        "outer_cut": find_last_offset(is_comma & is_between_values & (depths == 1)),
        "inner_cut": find_last_offset(is_comma & is_between_values & (depths == 2)),
    }
