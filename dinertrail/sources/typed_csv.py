"""CSV import and export for analysts. Exports round-trip losslessly when read with the table's schema."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import LongType, StructType

from dinertrail.config import EXTRACT_HEADERS
from dinertrail.functions.ids import parse_bigint
from dinertrail.operators.ordering import SortedGroups, running_sum
from dinertrail.operators.skew import GROUP_ROWS, salted_join, summarise
from dinertrail.schemas import ENRICHED_EVENT
from dinertrail.sources.bucket import Bucket
from dinertrail.sources.csv_records import read_records
from dinertrail.storage.files import Folder
from dinertrail.storage.loads import VersionedTable, format_load_id
from dinertrail.storage.scratch import materialize, unique_name

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# CSV files with quoted line breaks are not splittable on read, so cap the file size.
_ROWS_PER_FILE = 500_000

_EXPORT_PREFIX = "export_"

# Map internal column names to the headers written by the analysts' tools.
_HEADER_OVERRIDES = {
    "login_status": "loginStatus",
    "css_path": "CSS_PATH",
    "uri": "URI",
    "css_path_labeled": "CSS_PATH_labeled",
}
ANALYST_HEADERS = {
    name: (EXTRACT_HEADERS | _HEADER_OVERRIDES).get(name, name)
    for name in ENRICHED_EVENT.names
}


def export_csv(rows: DataFrame, folder: str) -> str:
    """Atomically write ``rows`` as a new numbered export in ``folder`` and return its path.

    If the DataFrame is sorted, its order is preserved within each file and across files ordered by name.
    """
    export_folder = Folder(rows.sparkSession, folder)
    staging_name = unique_name("_pending")
    writer = rows.write.options(
        **_CSV_OPTIONS, lineSep="\n", emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(export_folder.child(staging_name))
    existing_ids = [
        name.removeprefix(_EXPORT_PREFIX)
        for name in export_folder.names()
        if name.startswith(_EXPORT_PREFIX)
    ]
    name = _EXPORT_PREFIX + format_load_id(
        max(
            (int(export_id) for export_id in existing_ids if export_id.isdigit()),
            default=-1,
        )
        + 1
    )
    export_folder.rename(staging_name, name)
    return export_folder.child(name)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str | bool | None
) -> DataFrame:
    """Read CSV files with an explicit schema. IDs remain strings, and empty cells become null.

    Reading fails if a file's header does not match the schema or a cell cannot be parsed as its declared type.

    Args:
        options: Reader option overrides for files not written by ``export_csv``. ``lineSep=None`` detects
            each file's line ending, but may alter line breaks inside quotes.
    """
    strict_options = {
        "multiLine": True,
        "lineSep": "\n",
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    reader_options = {
        name: value
        for name, value in (_CSV_OPTIONS | strict_options | options).items()
        if value is not None
    }
    return spark.read.options(**reader_options).csv(path, schema)


def import_enriched_csv(
    spark: SparkSession,
    path: str,
    time_zone: str = "UTC",
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read enriched events exported by another tool, matching columns by each file's header and ignoring extra ones.

    Integers may be written as ``7.0``. The import fails on a missing header or an unparseable timestamp.

    Args:
        path: A file, or a folder whose ``.csv`` files are read.
        time_zone: The time zone for timestamps that do not specify one.
        headers: Column-to-header overrides for ``ANALYST_HEADERS``.

    Returns:
        The events with their ``source_file``, their ``row_no`` in it, and a sequential ``row_id`` ordered by both.
    """
    header_mapping = {
        name: (headers or {}).get(name, default_header)
        for name, default_header in ANALYST_HEADERS.items()
    }
    records = materialize(
        read_records(_list_csv_files(spark, path), header_mapping).withColumnRenamed(
            "object_path", "source_file"
        )
    )
    missing_headers = array_except(lit(list(header_mapping.values())), "header")
    invalid_files = records.filter(
        (col("row_no") < 0) & (size(missing_headers) > 0)
    ).select("source_file", missing_headers)
    if first_invalid := invalid_files.orderBy("source_file").first():
        raise ValueError(
            f"{first_invalid[0]} lacks the header(s) {', '.join(first_invalid[1])}; {invalid_files.count()} file(s) lack one"
        )

    rows = records.filter("row_no >= 0")
    row_counts = materialize(summarise(rows, ["source_file"]))
    cumulative_counts = SortedGroups(row_counts, [], [col("source_file")]).with_folds(
        row_counts, up_to=running_sum(col(GROUP_ROWS))
    )
    row_id_offsets = cumulative_counts.withColumn(
        "first_id", col("up_to") - col(GROUP_ROWS)
    )
    typed_columns = {
        field.name: parse_bigint(field.name)
        for field in ENRICHED_EVENT
        if field.dataType == LongType()
    }
    typed_columns |= {
        "datetime": _parse_timestamp(col("datetime"), time_zone),
        "row_id": col("first_id") + col("row_no"),
    }
    numbered_rows = salted_join(
        rows, row_id_offsets, ["source_file"], ["row_no"]
    ).withColumns(typed_columns)
    return numbered_rows.select(
        "source_file", "row_no", "row_id", *ENRICHED_EVENT.names
    )


def import_csv_table(
    spark: SparkSession,
    path: str,
    table_folder: str,
    time_zone: str = "UTC",
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the result of ``import_enriched_csv`` as a new table version that exposes the warehouse columns."""
    events = import_enriched_csv(spark, path, time_zone, headers)
    return VersionedTable(spark, table_folder).replace(
        events, notes=["source_file", "row_no"]
    )


def _list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    if not Folder(spark, path).is_file():
        return (
            Bucket(spark, path).files([""]).filter(col("object_path").endswith(".csv"))
        )
    folder, name = posixpath.split(Folder(spark, path).qualified())
    return Bucket(spark, folder).files([name]).filter(col("object_path") == name)


def _parse_timestamp(cell: Column, time_zone: str) -> Column:
    datetime_text = when(cell.contains(":"), cell).otherwise(
        concat(cell, lit(" 00:00:00"))
    )
    timestamp = coalesce(
        concat(datetime_text, lit(f" {time_zone}")).try_cast("timestamp"),
        cell.try_cast("timestamp"),
    )
    error_message = concat("source_file", lit(" holds the unreadable time "), cell)
    return when(cell.isNotNull(), coalesce(timestamp, raise_error(error_message)))
