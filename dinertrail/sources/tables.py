"""Read input tables from a data folder: plain Parquet in ``<name>.parquet``, or a versioned table in ``<name>``.

A warehouse dataset folder is also a valid data folder. Its event table is read as ``warehouse_events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinertrail.schemas import TABLES, require_columns
from dinertrail.storage.loads import VersionedTable
from dinertrail.storage.warehouse import EVENT_TABLE, read_stored_events


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns, failing if any is missing. A versioned table takes precedence."""
    table = _read_stored_table(spark, data_dir, name)
    require_columns(table, TABLES[name].names, f"table {name}")
    return table.select(*TABLES[name].names)


def _read_stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    versioned_table = VersionedTable(spark, f"{data_dir}/{name}")
    is_versioned = versioned_table.exists()
    if name == "warehouse_events":
        events = read_stored_events(
            spark, f"{data_dir}/{name if is_versioned else EVENT_TABLE}"
        )
        if events is not None:
            return events
    return (
        versioned_table.read()
        if is_versioned
        else spark.read.parquet(f"{data_dir}/{name}.parquet")
    )
