"""Tables updated through atomic, immutable loads.

A load is written to a hidden staging folder and then renamed to ``load_id=<id>``, so readers never see a partial
load and a retry can tell whether it was already committed. Nothing is ever overwritten or deleted. This requires a
file system with atomic folder renames, such as HDFS or an object store with a hierarchical namespace.
"""

from __future__ import annotations

import functools
import json
import operator
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from dinertrail.session import run_concurrently
from dinertrail.storage.files import Folder
from dinertrail.storage.scratch import unique_name

LOAD_ID = "load_id"
_SCHEMA_FILE = "_schema.json"
_NOTE_FILE = "_note.json"
_ATTACHMENTS = "_attachments"

# Supported file formats and the options each needs for a lossless round trip.
FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
}


def format_load_id(number: int) -> str:
    """Return a zero-padded load id, so that lexicographic order matches numeric order."""
    return f"{number:010d}"


def prune_to_batch_partitions(
    batch: DataFrame, table: DataFrame, column: str
) -> DataFrame:
    """Prune ``table`` to the partitions present in ``batch``. ``column`` must have low cardinality."""
    values = [value for (value,) in batch.select(column).distinct().collect()]
    return table.filter(
        col(column).isin(values) | (isnull(column) & lit(None in values))
    )


def _validate_load_id(load_id: str) -> None:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", load_id):
        raise ValueError(
            f"a load id may hold only letters, digits, '_', '.' and '-', unlike {load_id!r}"
        )


class LoadFolder:
    """A folder of named, immutable loads.

    With ``rebalance``, rows are shuffled by their partition columns before a write. This produces a few large files
    per partition instead of one per task, and still splits skewed partitions across tasks. ``compression`` sets the
    codec for new files; readers detect it automatically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
        file_format: str = "parquet",
        compression: str | None = None,
    ):
        if file_format not in FORMATS:
            raise ValueError(
                f"the file format must be one of {', '.join(FORMATS)}, not {file_format!r}"
            )
        self._rebalance = rebalance and bool(partition_by)
        self._codec = {"compression": compression} if compression else {}
        self.file_format = file_format
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = list(partition_by)

    def load_ids(self) -> list[str]:
        """Return the sorted ids of all committed loads."""
        return self._load_ids_in("")

    def _load_ids_in(self, subfolder: str) -> list[str]:
        prefix = f"{LOAD_ID}="
        return [
            name.removeprefix(prefix)
            for name in self.folder.names(subfolder)
            if name.startswith(prefix)
        ]

    def has(self, load_id: str) -> bool:
        """Return whether the given load has been committed."""
        return self.folder.has(f"{LOAD_ID}={load_id}")

    def next_id(self) -> str:
        """Return the next sequential load id, ignoring non-numeric ids."""
        return format_load_id(
            max(
                (int(load_id) for load_id in self.load_ids() if load_id.isdigit()),
                default=-1,
            )
            + 1
        )

    def commit(
        self,
        df: DataFrame,
        load_id: str,
        attachments: Mapping[str, DataFrame] | None = None,
        note: Mapping | None = None,
        arranged: bool = False,
    ) -> None:
        """Atomically commit ``df`` as a new load.

        Args:
            attachments: Side tables to commit atomically with the load.
            note: A small metadata mapping to store with the load as JSON.
            arranged: Skip rebalancing because each task already holds rows for only a few partitions.
        """
        _validate_load_id(load_id)
        staging_dir = unique_name("_pending")
        writes = [
            functools.partial(self._write, df, staging_dir, self.partition_by, arranged)
        ]
        for name, table in (attachments or {}).items():
            writes.append(
                functools.partial(
                    table.write.parquet,
                    self.folder.child(f"{staging_dir}/{_ATTACHMENTS}/{name}"),
                )
            )
        run_concurrently(self.spark, operator.call, writes)
        if note is not None:
            self.folder.write_text(f"{staging_dir}/{_NOTE_FILE}", json.dumps(note))
        self._reveal(staging_dir, df.schema, load_id)

    def commit_each(self, df: DataFrame) -> list[str]:
        """Write one load per ``load_id`` value in a single pass, skipping existing loads. Returns the new ids."""
        new_rows = df.filter(~col(LOAD_ID).isin(self.load_ids()))
        staging_dir = unique_name("_pending")
        self._write(new_rows, staging_dir, [LOAD_ID, *self.partition_by])
        load_ids = self._load_ids_in(staging_dir)
        for load_id in load_ids:
            _validate_load_id(load_id)
            self._reveal(
                f"{staging_dir}/{LOAD_ID}={load_id}", df.drop(LOAD_ID).schema, load_id
            )
        return load_ids

    def _write(
        self,
        df: DataFrame,
        staging_dir: str,
        partition_by: list[str],
        arranged: bool = False,
    ) -> None:
        balanced = (
            df.hint("rebalance", *partition_by)
            if self._rebalance and not arranged
            else df
        )
        writer = balanced.write.options(**FORMATS[self.file_format], **self._codec)
        writer.save(
            self.folder.child(staging_dir),
            self.file_format,
            mode="append",
            partitionBy=partition_by,
        )

    def _reveal(self, staging_dir: str, schema: StructType, load_id: str) -> None:
        self.folder.write_text(f"{staging_dir}/{_SCHEMA_FILE}", schema.json())
        self.folder.rename(staging_dir, f"{LOAD_ID}={load_id}")

    def schema(self, load_id: str) -> StructType:
        """Return a load's schema, which is available even if the load is empty."""
        return StructType.fromJson(
            json.loads(self.folder.read_text(f"{LOAD_ID}={load_id}/{_SCHEMA_FILE}"))
        )

    def note(self, load_id: str) -> dict:
        """Return the JSON metadata stored with a load."""
        return json.loads(self.folder.read_text(f"{LOAD_ID}={load_id}/{_NOTE_FILE}"))

    def partitions(self, load_id: str) -> list[str]:
        """List a load's partition folder names, such as ``event_date=2024-02-01``."""
        return [
            name for name in self.folder.names(f"{LOAD_ID}={load_id}") if "=" in name
        ]

    def read(
        self,
        load_ids: Sequence[str],
        load_partitions: Sequence[tuple[str, str]] | None = None,
    ) -> DataFrame:
        """Read the given loads using the schema of the last one, adding a ``load_id`` column.

        Args:
            load_partitions: Read only these ``(load_id, partition)`` pairs.
        """
        if not load_ids:
            raise FileNotFoundError(f"nothing has been stored in {self.folder.path}")
        if load_partitions is not None and not load_partitions:
            return self.read(load_ids[-1:]).limit(0)
        schema = self.schema(load_ids[-1]).add(LOAD_ID, "string")
        to_read = load_partitions or [(load_id, "") for load_id in load_ids]
        paths = [
            self.folder.child(f"{LOAD_ID}={load_id}/{partition}")
            for load_id, partition in to_read
        ]
        reader = self.spark.read.schema(schema).options(
            **FORMATS[self.file_format], basePath=self.folder.path
        )
        return reader.load(paths, self.file_format).to(schema.toNullable())

    def read_attachments(self, name: str, schema: str) -> DataFrame | None:
        """Read the named side table across all loads, or return None if no load has it."""
        paths = self.folder.pattern(f"{LOAD_ID}=*/{_ATTACHMENTS}/{name}")
        return self.spark.read.schema(schema).parquet(paths) if paths else None


class VersionedTable:
    """A table replaced in full or by partition. Readers see the previous version until the new one is committed."""

    # Column metadata keys that flag audit columns (notes) and the partition columns of a partial version.
    _NOTE, _PARTIAL = "note", "partial"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self._versions = LoadFolder(spark, path, partition_by, rebalance)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions.load_ids())

    def has_partitions(self) -> bool:
        """Return whether the table has stored partitions that ``replace`` can preserve."""
        return any(
            self._versions.partitions(version) for version in self._live_versions()
        )

    def replace(
        self,
        df: DataFrame,
        notes: Sequence[str] = (),
        keep_other_partitions: bool = False,
    ) -> DataFrame:
        """Commit ``df`` as the next version and read it back. ``df`` may be derived from the current version.

        Args:
            notes: Audit columns specific to this write, such as a row's change type. They are stored and returned,
                but ``read`` excludes them by default, so the table's schema stays the same.
            keep_other_partitions: Preserve partitions that have no rows in ``df``, as in a dynamic partition overwrite.
        """
        partial_columns = self._versions.partition_by if keep_other_partitions else []
        if keep_other_partitions and not (partial_columns and self.has_partitions()):
            raise ValueError(
                f"the table in {self._versions.folder.path} has no partitions to keep"
            )
        for name in {*notes, *self._versions.partition_by}:
            df = df.withMetadata(
                name,
                {self._NOTE: name in notes, self._PARTIAL: name in partial_columns},
            )
        version = self._versions.next_id()
        self._versions.commit(df, version)
        return self._versions.read([version]).drop(LOAD_ID)

    def read(self, with_notes: Sequence[str] = ()) -> DataFrame:
        """Read the latest committed snapshot, excluding audit columns not listed in ``with_notes``."""
        versions = self._live_versions()
        partition_versions = {
            name: version
            for version in versions
            for name in self._versions.partitions(version)
        }
        latest_partitions = (
            [(version, name) for name, version in partition_versions.items()]
            if len(versions) > 1
            else None
        )
        df = self._versions.read(versions, latest_partitions)
        audit_columns = {
            field.name
            for field in self._versions.schema(versions[-1])
            if field.metadata.get(self._NOTE)
        }
        return df.drop(LOAD_ID, *audit_columns.difference(with_notes))

    def _live_versions(self) -> list[str]:
        """Return the latest full version and all partial versions after it."""
        versions = self._versions.load_ids()
        start = len(versions) - 1
        while start > 0 and any(
            field.metadata.get(self._PARTIAL)
            for field in self._versions.schema(versions[start])
        ):
            start -= 1
        return versions[start:]


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the versioned table at ``path`` with ``df`` and read it back."""
    return VersionedTable(df.sparkSession, path, partition_by).replace(df)
