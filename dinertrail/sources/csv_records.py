"""Read CSV files with differing headers together, resolving columns by each file's own header.

Spark's CSV source matches columns by position and reads a file with quoted line breaks in a single task. This module
parses the text with built-in functions instead, which handles any mix of headers in one scan. Large files are first
split at record boundaries using the two-pass method of ``json_pieces``: after a line feed, the only parser state is
whether a quote is still open.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    first,
    get,
    last,
    lead,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
    zeroifnull,
)

from dinertrail.functions.documents import decode_file_content
from dinertrail.operators.ordering import PRECEDING_FRAME, UNBOUNDED_FRAME
from dinertrail.operators.reshape import with_columns_evaluated_once, union_by_name
from dinertrail.sources.large_files import (
    split_files_by_size,
    byte_range_window,
    flat_map_files,
    read_ranges,
    split_into_byte_ranges,
)
from dinertrail.storage.scratch import materialize

# Cell values that are read as null.
NULL_CELLS = ("", "NA", "N/A", "NULL", "NaN")

# An RFC 4180 cell, quoted or unquoted. An unclosed quote is literal text. Possessive quantifiers prevent backtracking.
_CELL_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'

# A sequence of such cells ending in a line feed, with no quote left open.
_RECORD_PATTERN = rb'(?:(?:"[^"]*+")*+(?!")[^,\n]*+(?:,|(?=\n)))++\n'


def read_records(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Read the requested CSV columns as strings. ``headers`` maps output column names to CSV header names.

    Each record includes its ``object_path``, a zero-based ``row_no`` and its file's ``header``. The header line is
    returned as row -1, and a file with no lines also yields one row numbered -1. Blank lines are skipped.
    """
    small_files, large_files = split_files_by_size(files)
    whole_files = _with_records(small_files, decode_file_content()).withColumns(
        {"first_row": lit(0), "head": get("records", 0)}
    )
    chunks = union_by_name(
        [
            whole_files,
            *([] if large_files is None else [_read_chunked_records(large_files)]),
        ]
    )
    positions = [
        array_position("header", header).cast("int").alias(name)
        for name, header in headers.items()
    ]
    cells = {name: get("cells", col(name) - 1) for name in headers}
    return (
        chunks.withColumn("header", _split_record(col("head")))
        .select("object_path", "header", "first_row", "records", *positions)
        .select("*", posexplode_outer("records").alias("line", "record"))
        .withColumn("cells", _split_record(col("record")))
        .select(
            "object_path",
            coalesce(col("first_row") + col("line") - 1, lit(-1))
            .cast("bigint")
            .alias("row_no"),
            "header",
            *[
                when(~cell.isin(*NULL_CELLS), cell).alias(name)
                for name, cell in cells.items()
            ],
        )
    )


def _with_records(chunks: DataFrame, text: Column) -> DataFrame:
    records = regexp_extract_all(
        concat(text, lit("\n")), lit(rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)\r?\n")
    )
    return with_columns_evaluated_once(
        chunks, {"records": array_remove(records, "")}
    ).drop("content")


def _split_record(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        stripped = regexp_replace(cell, r'(?s)\A"(.*)"', "$1")
        return when(
            cell.startswith('"'), replace(stripped, lit('""'), lit('"'))
        ).otherwise(cell)

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL_PATTERN}),")),
        unquote,
    )


def _read_chunked_records(files: DataFrame) -> DataFrame:
    """Read large files in chunks, parsing each twice. The first pass counts records and finds each file's header."""
    text = when(col("start") == 0, decode_file_content()).otherwise(
        col("content").cast("string")
    )
    chunk_metadata = materialize(
        _with_records(read_ranges(find_pieces(files)), text)
        .select(
            *files.columns,
            "start",
            "end",
            size("records").alias("n"),
            get("records", 0).alias("head"),
        )
        .withColumn(
            "first_row",
            zeroifnull(
                F.sum("n").over(byte_range_window().rowsBetween(*PRECEDING_FRAME))
            ),
        )
        .withColumn("head", first("head", ignorenulls=True).over(byte_range_window()))
    )
    return _with_records(read_ranges(chunk_metadata), text)


def find_pieces(files: DataFrame) -> DataFrame:
    """Split each file into contiguous byte ranges, from ``start`` to ``end``, aligned to record boundaries."""
    scan_schema = "first_line bigint, last_quote bigint, open_if_closed boolean, open_if_open boolean, after_closing bigint"
    preceding_window = byte_range_window().rowsBetween(*PRECEDING_FRAME)
    flips = col("flips")
    # A byte range either resets the quote state regardless of its initial state, or propagates it, possibly inverted.
    reset_state = when(
        col("open_if_closed") == col("open_if_open"),
        col("open_if_open").cast("int") - flips,
    )
    starts_in_quote = (
        pmod(
            zeroifnull(last(reset_state, ignorenulls=True).over(preceding_window))
            + flips,
            lit(2),
        )
        == 1
    )
    has_closing_quote = F.max("last_quote").over(
        byte_range_window().rowsBetween(*UNBOUNDED_FRAME)
    ) >= col("first_line")
    return (
        flat_map_files(split_into_byte_ranges(files), scan_schema, _scan_quote_state)
        .withColumn(
            "flips",
            count_if(col("open_if_closed") & ~col("open_if_open")).over(
                preceding_window
            ),
        )
        .withColumn(
            "cut",
            when(starts_in_quote & has_closing_quote, col("after_closing")).otherwise(
                col("first_line")
            ),
        )
        .select(*files.columns, col("cut").alias("start"))
        .filter("start < size_bytes")
        .distinct()
        .withColumn(
            "end", coalesce(lead("start").over(byte_range_window()), "size_bytes")
        )
    )


def _scan_quote_state(stream: pa.NativeFile, stretch: dict) -> Iterator[dict]:
    """Scan the lines that start in the byte range, if any, and yield the final quote state for both initial states."""
    start, end = stretch["start"], stretch["end"]
    # Read from one byte before the range to detect a line that begins exactly at its start.
    buffer = (
        stream.read_at(end - start, start - 1)
        if start
        else b"\n" + stream.read_at(end - 1, 0)
    )
    if (newline_index := buffer.find(b"\n")) < 0:
        return
    parts = [buffer[newline_index + 1 :]]
    stream.seek(end - 1)
    while block := stream.read(1 << 16):
        parts += block.partition(b"\n")[:2]
        if parts[-1]:
            break
    lines = b"".join(parts)
    first_line_offset = start + newline_index

    def ends_in_quote(text: bytes) -> bool:
        return re.match(rb"(?:%s)*+" % _RECORD_PATTERN, text).end() < len(text)

    closing_match = re.match(_RECORD_PATTERN, b'"' + lines)
    yield {
        "first_line": first_line_offset,
        "last_quote": first_line_offset + lines.rfind(b'"') if b'"' in lines else None,
        "open_if_closed": ends_in_quote(lines),
        "open_if_open": ends_in_quote(b'"' + lines),
        "after_closing": (
            first_line_offset + closing_match.end() - 1 if closing_match else None
        ),
    }
