"""The warehouse: a catalog table of enriched events, partitioned by load and event date. Loads are immutable."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
)
from pyspark.sql.types import StructType

from dinertrail.functions.ids import content_digest, row_hash
from dinertrail.functions.times import utc_date
from dinertrail.operators.skew import look_up
from dinertrail.session import with_concurrent_writers
from dinertrail.storage.files import Folder
from dinertrail.storage.loads import FORMATS, LOAD_ID, LoadFolder, VersionedTable
from dinertrail.storage.scratch import get_shared_folder, unique_name

EVENT_TABLE = "events"
EVENT_DATE = "event_date"

# Optional metadata tables of a load: the exports it ingested, and the exports whose earlier rows it supersedes.
LEDGER, REPLACED = "exports", "replaced"
_METADATA_SCHEMAS = {
    LEDGER: "source_file string, digest string, loaded_in string",
    REPLACED: "source_file string, replaced_in string",
}

# Maximum number of replaced exports to broadcast when filtering out their old rows. Above this, a salted join is used.
MAX_BROADCAST_REPLACEMENTS = 100_000

_FORMAT_FILE = "_format"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _read_stored_format(folder: Folder) -> str | None:
    return folder.read_text(_FORMAT_FILE) if folder.has(_FORMAT_FILE) else None


def _exclude_replaced_rows(df: DataFrame, loads: LoadFolder) -> DataFrame:
    """Filter out rows from exports that a later load has replaced."""
    replaced = loads.read_attachments(REPLACED, _METADATA_SCHEMAS[REPLACED])
    if replaced is None:
        return df
    latest = replaced.groupBy("source_file").agg(
        F.max("replaced_in").alias("replaced_in")
    )
    if replaced.count() <= MAX_BROADCAST_REPLACEMENTS:
        joined = df.join(broadcast(latest), "source_file", "left")
    else:
        joined = look_up(df, latest, ["source_file"], ["row_id"])
    return joined.filter(
        isnull("replaced_in") | (col(LOAD_ID) >= col("replaced_in"))
    ).select(*df.columns)


def read_stored_events(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Read a warehouse table's current rows directly from its files. Returns None if there is no table at the path."""
    if file_format := _read_stored_format(Folder(spark, table_path)):
        loads = LoadFolder(spark, table_path, [EVENT_DATE], file_format=file_format)
        return _exclude_replaced_rows(loads.read(loads.load_ids()), loads)
    return None


class Warehouse:
    """The table ``dataset.table``, stored in ``root/dataset/table``.

    The files are the source of truth. The catalog entry is created or synced on first use.

    Args:
        file_format: ``parquet``, ``orc`` or ``json``. Defaults to the existing format, or Parquet for a new table.
        compression: The codec for new files. Defaults to Zstandard, or no compression for JSON.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dataset: str,
        table: str = EVENT_TABLE,
        file_format: str | None = None,
        compression: str | None = None,
    ):
        for name in (dataset, table):
            if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", name):
                raise ValueError(f"{name!r} is not a valid dataset or table name")
        self.spark = spark
        self.name = f"`{dataset}`.`{table}`"
        self._dataset = dataset
        self._dataset_path = Folder(spark, f"{root}/{dataset}").qualified()
        path = f"{self._dataset_path}/{table}"
        stored_format = _read_stored_format(Folder(spark, path))
        if stored_format and file_format and stored_format != file_format:
            raise ValueError(
                f"table {self.name} is stored as {stored_format}; migrate it to have it as {file_format}"
            )
        file_format = stored_format or file_format or "parquet"
        compression = compression or (None if file_format == "json" else "zstd")
        self._files = {"file_format": file_format, "compression": compression}
        self.loads = LoadFolder(spark, path, [EVENT_DATE], **self._files)
        self._in_catalog = False

    @classmethod
    def fresh(
        cls,
        spark: SparkSession,
        file_format: str | None = None,
        compression: str | None = None,
    ) -> Warehouse:
        """Return a warehouse in a new, uniquely named dataset under the cluster's shared folder."""
        return cls(
            spark,
            get_shared_folder(spark),
            unique_name("warehouse"),
            EVENT_TABLE,
            file_format,
            compression,
        )

    def exists(self) -> bool:
        """Return whether any load has been committed, even an empty one."""
        return bool(self.loads.load_ids())

    def beside(self, suffix: str) -> str:
        """Return the path of a sibling folder for the table's auxiliary data."""
        return f"{self.loads.folder.path}.{suffix}"

    def report(self, name: str) -> VersionedTable:
        """Return the named report table, stored alongside this table. Each job run adds a version."""
        return VersionedTable(self.spark, f"{self.beside('reports')}/{name}")

    def records(self, name: str) -> DataFrame | None:
        """Read the ``LEDGER`` or ``REPLACED`` metadata table across all loads, or return None if no load has it."""
        return self.loads.read_attachments(name, _METADATA_SCHEMAS[name])

    def create(self, schema: StructType) -> None:
        """Create the dataset and table if they do not exist, and validate the table's columns against ``schema``."""
        data_schema = StructType(
            [field for field in schema if field.name != EVENT_DATE]
        ).toNullable()
        if not self._in_catalog:
            self._enter_in_catalog(data_schema)
        table_dtypes = set(self.spark.table(self.name).drop(LOAD_ID, EVENT_DATE).dtypes)
        mismatched = sorted(
            {
                name
                for name, _ in table_dtypes
                ^ {(f.name, f.dataType.simpleString()) for f in data_schema}
            }
        )
        if mismatched:
            raise ValueError(
                f"the rows differ from table {self.name} in the column(s): {', '.join(mismatched)}"
            )

    def _enter_in_catalog(self, data_schema: StructType) -> None:
        load_ids = self.loads.load_ids()
        if load_ids:
            data_schema = StructType(
                [
                    field
                    for field in self.loads.schema(load_ids[0])
                    if field.name != EVENT_DATE
                ]
            )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self._dataset}` LOCATION {_quote_sql_string(self._dataset_path)}"
        )
        if self.spark.catalog.tableExists(self.name):
            self._check_location()
        file_format = self.loads.file_format
        if not self.loads.folder.has(_FORMAT_FILE):
            self.loads.folder.write_text(_FORMAT_FILE, file_format)
        options = ", ".join(
            f"{name} {_quote_sql_string(value)}"
            for name, value in FORMATS[file_format].items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({data_schema.toNullable().toDDL()}) "
            f"USING {file_format} {options and f'OPTIONS ({options})'} "
            f"PARTITIONED BY ({LOAD_ID} string, {EVENT_DATE} date) LOCATION {_quote_sql_string(self.loads.folder.path)}"
        )
        if load_ids:
            self.spark.catalog.recoverPartitions(self.name)
        self._in_catalog = True

    def _check_location(self) -> None:
        location = (
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
            .filter(col("col_name") == "Location")
            .first()
        )
        if (
            location is None
            or location["data_type"].rstrip("/") != self.loads.folder.path
        ):
            raise ValueError(
                f"table {self.name} already exists, but not in {self.loads.folder.path}"
            )

    def append(
        self,
        events: DataFrame,
        load_id: str,
        attachments: Mapping[str, DataFrame] | None = None,
        number_by: Sequence[str] = (),
    ) -> bool:
        """Atomically append ``events``. Returns False without adding rows if the load is already committed.

        Args:
            number_by: Sort columns for a monotonically increasing ``row_id`` that starts above those of earlier loads.
        """
        dated_events = events.withColumn(EVENT_DATE, utc_date("datetime"))
        self.create(
            (
                dated_events.withColumn("row_id", lit(0).cast("bigint"))
                if number_by
                else dated_events
            ).schema
        )
        is_new = not self.loads.has(load_id)
        # If this call is interrupted, the next one resyncs the catalog with the files.
        self._in_catalog = False
        if is_new:
            df = self._numbered(dated_events, number_by) if number_by else dated_events
            self.loads.commit(df, load_id, attachments, arranged=bool(number_by))
        self._add_partitions(load_id)
        self._in_catalog = True
        return is_new

    def _numbered(self, events: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Sort and assign ``row_id``. Delivery order is roughly by date, so this shuffle also clusters rows for writing."""
        max_ids = (
            self.loads.read([load_id]).agg(F.max("row_id")).first()[0]
            for load_id in reversed(self.loads.load_ids())
        )
        first_id = next((row_id + 1 for row_id in max_ids if row_id is not None), 0)
        return events.orderBy(*order_by).select(
            (monotonically_increasing_id() + first_id).alias("row_id"), "*"
        )

    def append_each(self, events: DataFrame, load_id: Column) -> list[str]:
        """Append a backlog as separate loads in a single pass. Returns the ids of the new loads."""
        self.create(events.schema)
        self._in_catalog = False
        required_id = coalesce(load_id, raise_error("every event needs a load id"))
        new_ids = self.loads.commit_each(
            events.withColumns({EVENT_DATE: utc_date("datetime"), LOAD_ID: required_id})
        )
        for new_id in new_ids:
            self._add_partitions(new_id)
        self._in_catalog = True
        return new_ids

    def _add_partitions(self, load_id: str) -> None:
        dates = [name.partition("=")[2] for name in self.loads.partitions(load_id)]
        values = [
            "NULL" if date == _NULL_PARTITION else _quote_sql_string(date)
            for date in dates
        ]
        partition_specs = " ".join(
            f"PARTITION ({LOAD_ID} = '{load_id}', {EVENT_DATE} = {value})"
            for value in values
        )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )

    def read(self, with_load_id: bool = False) -> DataFrame:
        """Read the table's current rows through the catalog. Filtering on ``event_date`` prunes partitions."""
        if not self._in_catalog and (load_ids := self.loads.load_ids()):
            self.create(self.loads.schema(load_ids[0]))
        df = _exclude_replaced_rows(self.spark.table(self.name), self.loads)
        return df if with_load_id else df.drop(LOAD_ID)

    def migrate(self, target: Warehouse) -> None:
        """Copy this table to a new table, optionally in another format. The source is not modified.

        Load ids and the ledger are preserved, so ingestion can resume on the target without duplicates. The copy is
        staged until it is complete and its checksums match the source. The source files already have the target's
        partitioning, so the rows are copied without a shuffle.
        """
        if target.loads.folder.has():
            raise FileExistsError(f"the target {target.name} already exists")
        dataset = Folder(self.spark, target._dataset_path)
        staging_dir = unique_name("pending")
        staged = LoadFolder(
            self.spark,
            dataset.child(staging_dir),
            [EVENT_DATE],
            rebalance=False,
            **target._files,
        )
        source_df = self.read(with_load_id=True)
        staged.commit_each(with_concurrent_writers(source_df))
        attachments = {
            name: table
            for name in _METADATA_SCHEMAS
            if (table := self.records(name)) is not None
        }
        staged.commit(
            source_df.drop(LOAD_ID).limit(0), self.loads.next_id(), attachments
        )
        staged.folder.write_text(_FORMAT_FILE, staged.file_format)

        source_digests, staged_digests = (
            table.groupBy(LOAD_ID).agg(
                content_digest(row_hash(source_df.columns)).alias("digest")
            )
            for table in (source_df, staged.read(staged.load_ids()))
        )
        if (
            mismatch := source_digests.union(staged_digests)
            .groupBy(LOAD_ID, "digest")
            .count()
            .filter("count = 1")
            .first()
        ):
            raise ValueError(
                f"the {staged.file_format} copy of {self.name} differs from it in load {mismatch[0]}"
            )
        dataset.rename(staging_dir, posixpath.basename(target.loads.folder.path))
