"""Schema inference for exports with no declared schema: column names come from each file and types from the values."""

from __future__ import annotations

import functools
import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    bool_and,
    col,
    count,
    count_distinct,
    get,
    inline,
    is_variant_null,
    isnotnull,
    lit,
    schema_of_variant_agg,
    to_variant_object,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from dinertrail.functions.ids import parse_bigint
from dinertrail.operators.flatten import MAX_DISCOVERED_COLUMNS, make_names_unique
from dinertrail.operators.reshape import explode_entries, union_by_name
from dinertrail.operators.skew import salted_semi_join
from dinertrail.sources.exports import explode_export_rows, parse_exports
from dinertrail.storage.loads import LOAD_ID, LoadFolder
from dinertrail.storage.scratch import materialize

_METADATA_COLUMNS = ("source_file", "row_no", LOAD_ID)
_HEADER = "header"
_LEDGER = "exports"
_LEDGER_SCHEMA = "object_path string, sha256 string, error string"

# Numeric types, from narrowest to widest.
_LONG, _LONGER, _FRACTIONAL = _NUMBERS = (LongType(), DecimalType(38, 0), DoubleType())


def _to_storage_type(inferred_type: DataType) -> DataType | None:
    """Map an inferred type to its storage type, or return None if only nulls were seen."""
    match inferred_type:
        case NullType():
            return None
        case VariantType():
            return StringType()
        case DecimalType(scale=0):
            return _LONG if inferred_type.precision <= 18 else _LONGER
        case DecimalType():
            return _FRACTIONAL
        case ArrayType():
            return ArrayType(
                _to_storage_type(inferred_type.elementType) or StringType()
            )
        case StructType():
            fields = [
                StructField(field.name, data_type)
                for field in inferred_type
                if (data_type := _to_storage_type(field.dataType))
            ]
            return _struct_or_text(fields)
    return inferred_type


def _struct_or_text(fields: list[StructField]) -> DataType:
    """Return a struct of ``fields``, falling back to string if the struct would be unsupported.

    Parquet cannot store an empty struct, and Spark rejects field names that differ only in case.
    """
    is_supported = fields and len({field.name.lower() for field in fields}) == len(
        fields
    )
    return StructType(fields) if is_supported else StringType()


def widest(left: DataType, right: DataType) -> DataType:
    """Return a common supertype of both types, falling back to string (JSON for nested values)."""
    if left == right:
        return left
    if left in _NUMBERS and right in _NUMBERS:
        return max(left, right, key=_NUMBERS.index)
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(widest(left.elementType, right.elementType))
    if isinstance(left, StructType) and isinstance(right, StructType):
        fields = {field.name: field for field in left}
        for field in right:
            merged_type = widest(fields.get(field.name, field).dataType, field.dataType)
            fields[field.name] = StructField(
                field.name, merged_type, metadata=field.metadata
            )
        return _struct_or_text(list(fields.values()))
    return StringType()


def infer_types(
    rows: DataFrame, max_columns: int = MAX_DISCOVERED_COLUMNS
) -> dict[str, DataType]:
    """Infer the type of each header with a non-null value, scanning every row of ``columns`` and variant ``cells``.

    Numeric strings, such as visitor IDs, remain strings. They are read as numbers only when a column mixes integers
    with integer strings. Raises ``ValueError`` if there are more than ``max_columns`` headers.
    """
    text = col("cell").cast("string")
    is_integer = parse_bigint(text).cast("string").eqNullSafe(text)
    column_schemas = (
        rows.select(inline(arrays_zip("columns", "cells")).alias(_HEADER, "cell"))
        .filter(isnotnull(_HEADER) & isnotnull("cell") & ~is_variant_null("cell"))
        .groupBy(_HEADER)
        .agg(schema_of_variant_agg("cell"), bool_and(is_integer))
        .limit(max_columns + 1)
        .collect()
    )
    if len(column_schemas) > max_columns:
        raise ValueError(f"the exports have over {max_columns} different columns")
    types = {}
    for header, ddl, all_integers in sorted(column_schemas):
        ddl = (
            "BIGINT"
            if all_integers and ddl != "STRING"
            else ddl.replace("OBJECT<", "STRUCT<")
        )
        types[header] = _to_storage_type(DataType.fromDDL(ddl))
    return types


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _cast_field(field: StructField, target_type: DataType) -> Column:
    if field.dataType == target_type:
        return _quoted_column(field.name)
    is_nested = isinstance(field.dataType, StructType | ArrayType)
    return (
        (
            to_variant_object(_quoted_column(field.name))
            if is_nested
            else _quoted_column(field.name)
        )
        .cast(target_type)
        .alias(field.name)
    )


class EvolvingTable:
    """A table with schema evolution: loads can add columns and widen types. Earlier loads are never rewritten."""

    def __init__(
        self, spark: SparkSession, path: str, max_columns: int = MAX_DISCOVERED_COLUMNS
    ):
        self._loads = LoadFolder(spark, path)
        self._max_columns = max_columns
        self._schema_of = functools.cache(
            lambda load_id: self._loads.schema(load_id).toNullable().json()
        )

    def _loads_by_schema(self) -> list[tuple[StructType, list[str]]]:
        groups = defaultdict(list)
        for load_id in self._loads.load_ids():
            groups[self._schema_of(load_id)].append(load_id)
        return [
            (StructType.fromJson(json.loads(schema)), load_ids)
            for schema, load_ids in groups.items()
        ]

    def schema(self) -> StructType:
        """Return the merged schema of all loads. Each field's metadata holds its source header."""
        return functools.reduce(
            widest, [schema for schema, _ in self._loads_by_schema()], StructType()
        )

    def files(self) -> DataFrame | None:
        """Return the processed files, with an ``error`` for each unreadable one, or None before the first load."""
        return self._loads.read_attachments(_LEDGER, _LEDGER_SCHEMA)

    def load(self, files: DataFrame) -> None:
        """Append rows from exports that have not been loaded yet."""
        parsed = materialize(explode_export_rows(parse_exports(files, "variant")))
        new_files = input_files = parsed.filter("opens_file").select(
            "object_path", "sha256", "error"
        )
        if (processed_files := self.files()) is not None:
            new_files = input_files.join(
                processed_files, ["object_path", "sha256"], "left_anti"
            )
            new_file_count = new_files.count()
            if not new_file_count:
                return
            if new_file_count < input_files.count():
                parsed = salted_semi_join(
                    parsed, new_files, ["object_path"], ["row_no"]
                )
        rows = parsed.filter(isnotnull("row_no"))
        types = infer_types(rows, self._max_columns)
        column_names = self._column_names(list(types))
        typed_columns = [
            get("cells", (array_position("columns", header) - 1).cast("int"))
            .cast(data_type)
            .alias(column_names[header], metadata={_HEADER: header})
            for header, data_type in types.items()
        ]
        typed_rows = rows.select(
            col("object_path").alias("source_file"), "row_no", *typed_columns
        )
        self._loads.commit(typed_rows, self._loads.next_id(), {_LEDGER: new_files})

    def _column_names(self, headers: list[str]) -> dict[str, str]:
        """Map headers to column names, keeping existing mappings and numbering new names that collide."""
        existing_mapping = {
            field.metadata[_HEADER]: field.name
            for field in self.schema()
            if _HEADER in field.metadata
        }
        new_headers = [header for header in headers if header not in existing_mapping]
        used_names = [*_METADATA_COLUMNS, *existing_mapping.values()]
        return existing_mapping | dict(
            zip(
                new_headers,
                make_names_unique([*used_names, *new_headers])[len(used_names) :],
            )
        )

    def read(self) -> DataFrame:
        """Read all rows, cast to the current schema, each with its ``load_id``."""
        current_schema = self.schema()
        return union_by_name(
            self._loads.read(load_ids).select(
                LOAD_ID,
                *[_cast_field(f, current_schema[f.name].dataType) for f in schema],
            )
            for schema, load_ids in self._loads_by_schema()
        )

    def describe(self) -> DataFrame:
        """Return each column's type, the number of rows and exports that populate it, and the first load that did."""
        entries = []
        for column_no, field in enumerate(self.schema(), 1):
            is_not_null = _quoted_column(field.name).isNotNull()
            entries.append(
                (
                    lit(column_no),
                    lit(field.name),
                    lit(field.dataType.simpleString()),
                    is_not_null,
                )
            )
        return (
            self.read()
            .select(
                LOAD_ID,
                "source_file",
                explode_entries(
                    entries, "column_no", "column_name", "data_type", "filled"
                ),
            )
            .filter("filled")
            .groupBy("column_no", "column_name", "data_type")
            .agg(
                count("*").alias("filled_rows"),
                count_distinct("source_file").alias("exports"),
                F.min(LOAD_ID).cast("int").alias("first_load"),
            )
        )
