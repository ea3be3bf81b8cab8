"""Test helpers for starting Spark, running the reference SQL and comparing results."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from dinertrail.analysis import journeys
from dinertrail.operators import ordering, skew
from dinertrail.plain_sql import load_sql
from dinertrail.session import build_session


def start_spark(base_dir: Path) -> SparkSession:
    """Start a local session in a time zone far from UTC, to expose results that depend on the time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return spark


def lower_group_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the salting and slicing thresholds so that small inputs exercise the code paths for skewed groups."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(skew, "MAX_SALTED_GROUPS", 5)
    monkeypatch.setattr(ordering, "MIN_ROWS_TO_SLICE", 0)
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_SLICE", 2)
    monkeypatch.setattr(ordering, "SLICES_PER_PARTITION", 40)
    monkeypatch.setattr(journeys, "STEPS_PER_PIECE", 3)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dicts, with timestamps converted to naive UTC datetimes."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in arrow_table.to_pylist()
    ]


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in records(table)]


def column(df: DataFrame, name: str, order_by: str) -> list:
    return [row[name] for row in records(df.orderBy(order_by))]


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that ``actual`` contains exactly the expected rows, in any order."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    return records(connect_duckdb(data_dir).sql(load_sql(name)).to_arrow_table())


def assert_matches_sql(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, statement: str
) -> None:
    expected = connection.sql(statement).to_arrow_table()
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert_rows(actual, to_tuples(expected))


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition whose task always fails, to simulate permanent executor loss during a write."""
    failing_df = (
        df.sparkSession.range(1)
        .filter("assert_true(id < 0, 'made-up failure') IS NULL")
        .drop("id")
    )
    return df.unionByName(failing_df, allowMissingColumns=True)
