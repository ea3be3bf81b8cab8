"""Read order database extracts: CSV and JSON files with varying columns and column order."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    forall,
    isnotnull,
    lit,
    map_keys,
    map_values,
    regexp_extract,
    when,
)

from dinertrail.config import DEFAULT_SITE, Site
from dinertrail.functions.documents import (
    decode_file_content,
    is_valid_json,
    parse_strict_json,
)
from dinertrail.functions.ids import normalize_id, parse_bigint
from dinertrail.operators.ordering import UNBOUNDED_FRAME
from dinertrail.operators.reshape import with_columns_evaluated_once, union_by_name
from dinertrail.operators.skew import salted_semi_join
from dinertrail.schemas import ORDER_LISTING, SESSION_LISTING
from dinertrail.sources.bucket import ORDER_FOLDER, SESSION_FOLDER
from dinertrail.sources.csv_records import read_records
from dinertrail.sources.json_pieces import find_pieces, read_json_chunks
from dinertrail.sources.large_files import split_files_by_size, byte_range_window
from dinertrail.storage.loads import LOAD_ID, LoadFolder
from dinertrail.storage.scratch import materialize

# Expected columns for each extract folder.
_EXPECTED_COLUMNS = {
    f"{ORDER_FOLDER}/": ORDER_LISTING.names,
    f"{SESSION_FOLDER}/": SESSION_LISTING.names,
}
EXTRACT_FOLDERS = tuple(_EXPECTED_COLUMNS)

# If any of these is missing, no event can have an outcome in downstream analyses.
_REQUIRED_COLUMNS = ("order_id", "member_type", "session_status")

_FILE_KEY_COLUMNS = ["object_path", "size_bytes", "modified_sec"]
_PARSED_FILES = "files"
_PARSED_FILES_SCHEMA = (
    "object_path string, size_bytes bigint, modified_sec bigint, parsed_in string"
)

# Opening bracket and schema of each supported JSON layout.
_LAYOUTS = {
    "by_record": ("[", "array<map<string, variant>>"),
    "by_column": ("{", "map<string, map<string, variant>>"),
}


class Extracts:
    """Extracts parsed from a bucket's ``files``. Columns missing from a file are null.

    A JSON file must be a list of records or ``{column: {row label: value}}``; other layouts yield no rows.

    Args:
        subfolders: Also read the outdated extracts in subfolders.
        store: A cache folder for parsed extracts, so that each is parsed only once.
            An extract is reparsed if its size, its upload time or the site's headers have changed.

    Attributes:
        rows: The records from all files, each with its ``object_path``.
        orders, sessions: The records from the order folder and the session folder, respectively.
    """

    def __init__(
        self,
        files: DataFrame,
        extensions: Sequence[str] = (".csv", ".json"),
        subfolders: bool = False,
        site: Site = DEFAULT_SITE,
        store: str | None = None,
    ):
        path = col("object_path")
        self._headers = dict(site.extract_headers)
        in_order_folder, in_session_folder = (
            path.startswith(folder) for folder in EXTRACT_FOLDERS
        )
        is_current = regexp_extract(path, "(?s).*/", 0).isin(*EXTRACT_FOLDERS)
        extract_files = files.filter(
            in_order_folder | in_session_folder if subfolders else is_current
        )
        extract_files = extract_files.filter(
            regexp_extract(path, r"\.[^.]*\z", 0).isin(*extensions)
        )
        self._parsed = (
            self._parse(extract_files, extensions)
            if store is None
            else self._stored(extract_files, extensions, store)
        )
        self.rows = self._parsed.filter("is_record").select(path, *self._headers)
        self.orders, self.sessions = self.rows.filter(
            in_order_folder
        ), self.rows.filter(in_session_folder)

    def _parse(self, files: DataFrame, extensions: Sequence[str]) -> DataFrame:
        readers = {".csv": _read_csv_cells, ".json": _read_json_cells}
        path = col("object_path")
        raw_rows = union_by_name(
            readers[extension](files.filter(path.endswith(extension)), self._headers)
            for extension in extensions
        )
        numeric_columns = {
            name: parse_bigint(name) for name in ("order_id", "customer_count")
        }
        return raw_rows.withColumns(
            {**numeric_columns, "store_id": normalize_id("store_id")}
        )

    def _stored(
        self, files: DataFrame, extensions: Sequence[str], store: str
    ) -> DataFrame:
        headers_hash = hashlib.sha256(repr(self._headers).encode()).hexdigest()[:16]
        loads = LoadFolder(files.sparkSession, f"{store}/{headers_hash}")
        load_id = loads.next_id()
        cached_files = loads.read_attachments(_PARSED_FILES, _PARSED_FILES_SCHEMA)
        new_files = (
            files
            if cached_files is None
            else materialize(files.join(cached_files, _FILE_KEY_COLUMNS, "left_anti"))
        )
        if cached_files is None or not new_files.isEmpty():
            parsed_files = new_files.select(
                *_FILE_KEY_COLUMNS, lit(load_id).alias("parsed_in")
            )
            loads.commit(
                self._parse(new_files, extensions),
                load_id,
                {_PARSED_FILES: parsed_files},
            )
        rows = loads.read(loads.load_ids())
        if cached_files is None:
            return rows
        current_files = loads.read_attachments(
            _PARSED_FILES, _PARSED_FILES_SCHEMA
        ).join(files, _FILE_KEY_COLUMNS, "left_semi")
        current_files = materialize(
            current_files.withColumnRenamed("parsed_in", LOAD_ID)
        )
        return materialize(
            salted_semi_join(
                rows, current_files, ["object_path", LOAD_ID], ["order_id"]
            )
        )

    def _found_headers(self) -> DataFrame:
        known_headers = array_intersect("header", lit(list(self._headers.values())))
        return self._parsed.select(
            "object_path", explode_outer(known_headers).alias("header")
        )

    def missing_headers(self) -> DataFrame:
        """Return ``object_path`` and ``header`` for each header missing from an extract but expected for its folder."""
        expected_headers = [
            when(
                col("object_path").startswith(folder),
                lit([self._headers[name] for name in names]),
            )
            for folder, names in _EXPECTED_COLUMNS.items()
        ]
        headers_by_file = (
            self._found_headers()
            .groupBy("object_path")
            .agg(collect_set("header").alias("found"))
        )
        return headers_by_file.select(
            "object_path",
            explode(array_except(coalesce(*expected_headers), "found")).alias("header"),
        )

    def require_essential_headers(self) -> None:
        """Raise ``ValueError`` if the order ID, member type or session status header is missing from every extract."""
        (found_headers,) = self._found_headers().agg(collect_set("header")).first()
        if missing := [
            repr(self._headers[name])
            for name in _REQUIRED_COLUMNS
            if self._headers[name] not in found_headers
        ]:
            raise ValueError(
                f"no extract has the header(s) {', '.join(missing)}; check the site's extract_headers"
            )


def _read_csv_cells(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    is_record = col("row_no") >= 0
    metadata_columns = {
        "is_record": is_record,
        "header": when(~is_record, col("header")),
    }
    return read_records(files, headers).withColumns(metadata_columns).drop("row_no")


def _with_documents(chunks: DataFrame, *layouts: str) -> DataFrame:
    """Replace ``content`` with one parsed column per layout, which is null unless the content matches that layout."""
    parse_results, documents = {}, {}
    for layout in layouts:
        (opening_bracket, schema), parsed = _LAYOUTS[layout], col(layout)
        entries = (
            parsed["document"]
            if opening_bracket == "["
            else map_values(parsed["document"])
        )
        parse_results[layout] = when(
            decode_file_content().rlike(rf"\A\s*+\{opening_bracket}"),
            parse_strict_json(decode_file_content(), schema),
        )
        documents[layout] = when(
            is_valid_json(parsed) & forall(entries, isnotnull), parsed["document"]
        )
    return (
        with_columns_evaluated_once(chunks, parse_results)
        .withColumns(documents)
        .drop("content")
    )


def _read_json_cells(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    contents, large_files = split_files_by_size(files)
    if large_files is not None:
        # Chunks are parsed twice because a single malformed chunk invalidates the whole file.
        chunks = find_pieces(large_files)
        matches_layout = (isnotnull("by_record") | isnotnull("by_column")).alias("fits")
        chunk_metadata = _with_documents(read_json_chunks(chunks), *_LAYOUTS).select(
            *chunks.columns, matches_layout
        )
        valid_chunks = chunk_metadata.withColumn(
            "fits",
            bool_and("fits").over(byte_range_window().rowsBetween(*UNBOUNDED_FRAME)),
        ).filter("fits")
        contents = union_by_name(
            [contents, read_json_chunks(materialize(valid_chunks))]
        )

    exploded_records = _with_documents(contents, "by_record").select(
        "object_path", explode("by_record").alias("record")
    )
    by_record = exploded_records.select(
        "object_path",
        map_keys("record").alias("header"),
        *[
            col("record")[header].cast("string").alias(name)
            for name, header in headers.items()
        ],
    )
    matches_header = {name: col("key") == header for name, header in headers.items()}
    by_column = (
        _with_documents(contents, "by_column")
        .select("object_path", explode("by_column").alias("key", "cells"))
        .select("object_path", "key", explode("cells").alias("row_label", "value"))
        .groupBy("object_path", "row_label")
        .agg(
            array(
                *[
                    when(bool_or(matches_header[name]), header)
                    for name, header in headers.items()
                ]
            ).alias("header"),
            *[
                F.max(when(matches_header[name], col("value").cast("string"))).alias(
                    name
                )
                for name in headers
            ],
        )
    )
    records = union_by_name([by_record, by_column]).withColumn("is_record", lit(True))
    return union_by_name(
        [records, files.select("object_path", lit(False).alias("is_record"))]
    )
