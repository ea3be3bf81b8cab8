"""Access to the landing bucket for event exports and order extracts."""

from __future__ import annotations

import itertools
import posixpath
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, substring_index, when
from pyspark.sql.pandas.types import from_arrow_schema

from dinertrail.operators.reshape import constant_table, union_by_name
from dinertrail.sources.large_files import (
    split_files_by_size,
    foreach_partition,
    open_task_file_system,
    with_sha256,
)
from dinertrail.storage.files import Folder
from dinertrail.storage.scratch import materialize

INBOX = "json_data/"
ARCHIVE = "past/"
ORDER_FOLDER = "csv_data/query_order"
SESSION_FOLDER = "csv_data/session_user"

_LISTING_SCHEMA = pa.schema(
    {"object_path": pa.string(), "size_bytes": pa.int64(), "modified_sec": pa.int64()}
)

# Magic bytes at the start of checksum files written by Hadoop's local file system.
_CHECKSUM_MAGIC = b"crc\0"


class Bucket:
    """A directory tree whose files are identified by ``object_path``, their path relative to the root."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path).qualified()
        if not Folder(spark, self.root).has():
            raise FileNotFoundError(f"the bucket folder {path} does not exist")

    def _entries(self, prefix: str) -> list[str]:
        """List the topmost files and directories whose paths start with ``prefix``."""
        parent, name_prefix = posixpath.split(prefix)
        folder = Folder(self.spark, self.root)
        if not name_prefix:
            return [parent] if folder.has(parent) else []
        return [
            posixpath.join(parent, name)
            for name in folder.names(parent)
            if name.startswith(name_prefix)
        ]

    def files(self, prefixes: Sequence[str]) -> DataFrame:
        """Return a materialized, recursive listing of the files whose paths start with any of the prefixes.

        A job lists the bucket once and reuses the listing to read, report and archive. Unlike Spark's file source
        listings, it includes hidden and empty files, since an empty export indicates a failed delivery.
        """
        matches = {entry for prefix in prefixes for entry in self._entries(prefix)}
        entries = sorted(
            entry
            for entry in matches
            if not any(entry.startswith(f"{other}/") for other in matches)
        )
        top_level = self._opened(
            constant_table(self.spark, zip(entries), "object_path string"),
            recursive=False,
        )
        num_partitions = self.spark.sparkContext.defaultParallelism
        all_files = self._opened(
            top_level.repartition(num_partitions, "object_path"), recursive=True
        )
        return materialize(all_files).withColumn("bucket_root", lit(self.root))

    def _opened(self, entries: DataFrame, recursive: bool) -> DataFrame:
        """Expand each directory into its contents. A row without a size may be either a file or a directory."""
        root = self.root

        def expand_directories(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, base_path = open_task_file_system(root)
            for batch in batches:
                rows = batch.to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [row for row in rows if row.get("size_bytes") is not None],
                    _LISTING_SCHEMA,
                )
                for object_path in [
                    row["object_path"] for row in rows if row.get("size_bytes") is None
                ]:
                    entry = file_system.get_file_info(
                        posixpath.join(base_path, object_path)
                    )
                    infos = (
                        [entry]
                        if entry.is_file
                        else file_system.get_file_info(
                            fs.FileSelector(entry.path, True, recursive)
                        )
                    )
                    listing = [
                        _describe_file(info, base_path)
                        for info in infos
                        if info.is_file or not recursive
                    ]
                    yield pa.RecordBatch.from_pylist(
                        _exclude_checksum_files(listing, file_system, base_path),
                        _LISTING_SCHEMA,
                    )

        return entries.mapInArrow(
            expand_directories, from_arrow_schema(_LISTING_SCHEMA)
        )

    def manifest(self, prefixes: Sequence[str]) -> DataFrame:
        """Return the path, prefix, name, size and SHA-256 of each file under the prefixes."""
        path = col("object_path")
        small_files, large_files = split_files_by_size(self.files(prefixes))
        hashed_dfs = [small_files.withColumn("sha256", sha2("content", 256))]
        if large_files is not None:
            hashed_dfs.append(with_sha256(large_files))
        return union_by_name(hashed_dfs).select(
            path,
            coalesce(
                *[when(path.startswith(prefix), prefix) for prefix in prefixes]
            ).alias("path_prefix"),
            substring_index(path, "/", -1).alias("file_name"),
            "size_bytes",
            "sha256",
        )

    def archive(self, files: DataFrame) -> None:
        """Move files from the inbox to the archive without overwriting existing files; see ``for_each_unchanged``."""

        def move_to_archive(
            file_system: fs.FileSystem, base_path: str, object_path: str
        ) -> None:
            target_path = _find_unused_path(
                file_system, f"{base_path}/{ARCHIVE}{object_path.removeprefix(INBOX)}"
            )
            file_system.create_dir(posixpath.dirname(target_path))
            file_system.move(f"{base_path}/{object_path}", target_path)

        self.for_each_unchanged(files, move_to_archive)

    def for_each_unchanged(
        self, files: DataFrame, callback: Callable[[fs.FileSystem, str, str], None]
    ) -> None:
        """Call ``callback`` with the file system, the bucket's base path and each file's ``object_path``, in parallel.

        Files re-uploaded since they were listed are skipped and left for the next load.
        """
        root = self.root

        def process_partition(rows: Iterator[dict]) -> None:
            file_system, base_path = open_task_file_system(root)
            for object_path, size_bytes, modified_sec in map(dict.values, rows):
                info = file_system.get_file_info(f"{base_path}/{object_path}")
                if info.is_file and (info.size, _modified_sec(info)) == (
                    size_bytes,
                    modified_sec,
                ):
                    callback(file_system, base_path, object_path)

        foreach_partition(files.select(*_LISTING_SCHEMA.names), process_partition)


def _describe_file(info: fs.FileInfo, base_path: str) -> dict:
    metadata = (
        {"size_bytes": info.size, "modified_sec": _modified_sec(info)}
        if info.is_file
        else {}
    )
    return {"object_path": posixpath.relpath(info.path, base_path), **metadata}


def _exclude_checksum_files(
    listing: list[dict], file_system: fs.FileSystem, base_path: str
) -> list[dict]:
    """Filter out the ``.NAME.crc`` sidecar Hadoop writes for a file ``NAME``, keeping other files named that way."""

    def is_checksum(path: str) -> bool:
        parent, name = posixpath.split(path)
        if not (name.startswith(".") and name.endswith(".crc")):
            return False
        if not all(
            info.is_file
            for info in file_system.get_file_info([path, f"{parent}/{name[1:-4]}"])
        ):
            return False
        with file_system.open_input_file(path) as stream:
            return stream.read(len(_CHECKSUM_MAGIC)) == _CHECKSUM_MAGIC

    return [
        row for row in listing if not is_checksum(f"{base_path}/{row['object_path']}")
    ]


def _modified_sec(info: fs.FileInfo) -> int:
    return info.mtime_ns // 10**9


def _find_unused_path(file_system: fs.FileSystem, path: str) -> str:
    stem, extension = posixpath.splitext(path)
    candidates = itertools.chain(
        [path], (f"{stem} ({number}){extension}" for number in itertools.count(2))
    )
    return next(
        candidate
        for candidate in candidates
        if file_system.get_file_info(candidate).type == fs.FileType.NotFound
    )
