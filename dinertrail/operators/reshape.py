"""Helpers for building, combining and reshaping DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, stack, struct
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def explode_entries(entries: Sequence[Sequence[Column]], *column_names: str) -> Column:
    """Return a generator expression that emits one row per entry, with its values in ``column_names``."""
    return stack(
        lit(len(entries)), *[value for entry in entries for value in entry]
    ).alias(*column_names)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns with expensive expressions, evaluating each only once per row.

    With ``withColumns``, Spark inlines an expression into every filter that references it, and a generated method
    that exceeds the JVM's JIT size limit runs several times slower. A single-row generator avoids both problems.
    The trade-off is that all the columns are computed even if only some are used.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields)))) if fields else df


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan. Unlike one built from a list, it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
