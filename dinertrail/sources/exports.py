"""Read event exports: JSON documents of the form ``{"columns": [names], "data": [[cells], ...]}``.

Small documents are parsed whole, many per task. Large ones are first split into chunks; see ``json_pieces``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    exists,
    flatten,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from dinertrail.functions.documents import (
    decode_file_content,
    is_valid_json,
    parse_strict_json,
)
from dinertrail.operators.ordering import PRECEDING_FRAME, UNBOUNDED_FRAME
from dinertrail.operators.reshape import with_columns_evaluated_once, union_by_name
from dinertrail.schemas import EVENT
from dinertrail.sources.json_pieces import find_pieces, read_json_chunks
from dinertrail.sources.large_files import (
    split_files_by_size,
    byte_range_window,
    with_sha256,
)
from dinertrail.storage.scratch import materialize

# Inclusive bounds of the years 1 to 9999, in epoch microseconds.
_TIME_RANGE = (-62_135_596_800_000_000, 253_402_300_799_999_999)

_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+(E[0-9]+)?)?\z"


def parse_exports(files: DataFrame, cell_type: str = "string") -> DataFrame:
    """Parse each file's ``content`` into ``columns`` and ``data``, setting ``error`` if parsing fails.

    A large file yields one row per chunk of ``data``. ``sha256`` and ``rows_read`` describe the whole file.
    """
    small_files, large_files = split_files_by_size(files)
    parsed = union_by_name(
        [
            _parse_whole_files(small_files, cell_type),
            *(
                []
                if large_files is None
                else [_parse_chunked_files(large_files, cell_type)]
            ),
        ]
    )
    error = (
        when(col("size_bytes") == 0, "the file is empty")
        .when(~col("complete"), "the file is not one complete JSON document")
        .when(isnull("columns"), "the document has no list 'columns'")
        .when(
            ~col("fits") | isnull("rows_read"),
            "the document has no list of rows 'data'",
        )
    )
    null_on_error = {
        name: when(isnull("error"), col(name))
        for name in ("columns", "data", "rows_read")
    }
    return (
        parsed.withColumn("error", error)
        .withColumns(null_on_error)
        .drop("complete", "fits", "bucket_root")
    )


def explode_export_rows(parsed: DataFrame) -> DataFrame:
    """Explode ``data`` into ``row_no`` and ``cells``. ``opens_file`` flags one row per file, even if it has no data."""
    position = col("position")
    return (
        parsed.drop("content")
        .select("*", posexplode_outer("data").alias("position", "cells"))
        .withColumn("row_no", col("first_row") + position)
        .withColumn("opens_file", col("opens_file") & (zeroifnull(position) == 0))
        .drop("data", "first_row", "position")
    )


def _parse_document(cell_type: str) -> Column:
    return parse_strict_json(
        decode_file_content(),
        f"struct<columns: array<string>, data: array<array<{cell_type}>>>",
    )


def _with_parse_results(contents: DataFrame, cell_type: str) -> DataFrame:
    parsed = col("parsed")
    data = col("parsed.document.data")
    result_columns = {
        "complete": parsed["complete"].isNotNull(),
        "fits": is_valid_json(parsed) & ~exists(data, isnull).eqNullSafe(True),
        "columns": parsed["document"]["columns"],
        "rows_read": array_size(data).cast("bigint"),
        "data": data,
    }
    return (
        with_columns_evaluated_once(contents, {"parsed": _parse_document(cell_type)})
        .withColumns(result_columns)
        .drop("parsed")
    )


def _parse_whole_files(files: DataFrame, cell_type: str) -> DataFrame:
    metadata_columns = {
        "sha256": sha2("content", 256),
        "first_row": lit(0).cast("bigint"),
        "opens_file": lit(True),
    }
    return _with_parse_results(files, cell_type).withColumns(metadata_columns)


def _parse_chunked_files(files: DataFrame, cell_type: str) -> DataFrame:
    """Parse chunks in two passes: first count rows and validate the whole file, then extract the data."""
    file_window = byte_range_window().rowsBetween(*UNBOUNDED_FRAME)
    column_lists = collect_list("columns").over(file_window)
    window_columns = {
        "complete": bool_and("complete").over(file_window),
        "fits": bool_and("fits").over(file_window),
        "columns": when(size(column_lists) > 0, flatten(column_lists)),
        "rows_read": F.sum("rows_read").over(file_window),
        "first_row": zeroifnull(
            F.sum("rows_read").over(byte_range_window().rowsBetween(*PRECEDING_FRAME))
        ),
        "opens_file": col("start") == 0,
    }
    chunk_metadata = (
        _with_parse_results(read_json_chunks(find_pieces(files)), cell_type)
        .drop("content", "data")
        .withColumns(window_columns)
    )
    chunks = materialize(
        chunk_metadata.join(
            with_sha256(files).select("object_path", "sha256"), "object_path"
        )
    )
    parsed = with_columns_evaluated_once(
        read_json_chunks(chunks), {"parsed": _parse_document(cell_type)}
    )
    return parsed.withColumn("data", col("parsed.document.data")).drop(
        "parsed", "start", "end", "frame"
    )


def _with_exact_timestamps(data: Column, timestamp_position: Column) -> Column:
    """Reparse cells as variants in the rare files where a timestamp contains a decimal point.

    Read as strings, ``5.0`` and ``"5.0"`` are indistinguishable, but only the number is a valid timestamp.
    """

    def has_decimal_point(cells: Column) -> Column:
        return get(cells, timestamp_position - 1).contains(".")

    def resolve_timestamp(cells: Column, variant_cells: Column) -> Column:
        timestamp = get(variant_cells, timestamp_position - 1)
        number = when(
            schema_of_variant(timestamp) != "STRING", timestamp.cast("string")
        )
        updated_cells = transform(
            cells,
            lambda cell, index: when(index == timestamp_position - 1, number).otherwise(
                cell
            ),
        )
        return when(
            has_decimal_point(cells) & timestamp.isNotNull(), updated_cells
        ).otherwise(cells)

    variant_data = _parse_document("variant")["document"]["data"]
    return when(
        exists(data, has_decimal_point),
        coalesce(zip_with(data, variant_data, resolve_timestamp), data),
    ).otherwise(data)


def _epoch_micros(cell: Column) -> Column:
    number = when(cell.rlike(_NUMBER_PATTERN), cell.try_cast("decimal(38, 19)"))
    return when(
        (number % 1 == 0) & number.between(*_TIME_RANGE), number.try_cast("bigint")
    )


def _parse_cell(name: str, cell: Column) -> Column:
    if name == "event_timestamp":
        return _epoch_micros(cell)
    opening_bracket = {"event_params": "[", "device": "{"}.get(name)
    return (
        from_json(when(cell.startswith(opening_bracket), cell), EVENT[name].dataType)
        if opening_bracket
        else cell
    )


class Exports:
    """A set of export files, parsed and materialized so that downstream actions do not reread them.

    Attributes:
        events: Raw events from the readable files. ``source_file`` is the file's path and ``event_seq`` is the
            event's position in it. Missing columns and cells missing from short rows are null.
        files: One row per file, with its ``sha256``, its ``rows_read``, and an ``error`` if it is unreadable.
    """

    def __init__(self, files: DataFrame):
        # Each column initially holds its position in the file's header and is then replaced by the parsed value.
        positions = {
            name: array_position("columns", name).cast("int") for name in EVENT.names
        }
        with_positions = parse_exports(files).withColumns(positions).drop("columns")
        rows = explode_export_rows(
            with_positions.withColumn(
                "data", _with_exact_timestamps(col("data"), col("event_timestamp"))
            )
        )
        typed_columns = {
            name: _parse_cell(name, get("cells", col(name) - 1)) for name in EVENT.names
        }
        # Partition by opens_file so that reading file metadata does not scan all events.
        materialized = materialize(
            rows.withColumns(typed_columns).drop("cells"), partition_by=["opens_file"]
        )
        self.events = materialized.filter(isnotnull("row_no")).select(
            col("row_no").alias("event_seq"),
            col("object_path").alias("source_file"),
            *EVENT.names,
        )
        self.files = materialized.filter("opens_file").select(
            "object_path",
            "size_bytes",
            "modified_sec",
            "sha256",
            zeroifnull("rows_read").alias("rows_read"),
            "error",
        )

    def readable(self) -> DataFrame:
        """Return the rows of ``files`` that have no error."""
        return self.files.filter(isnull("error"))

    def unreadable(self) -> DataFrame:
        """Return the path and error of each file that could not be parsed."""
        return self.files.filter(isnotnull("error")).select("object_path", "error")
