"""Read listed files in Spark tasks: small files whole, and files too large for a single column value in chunks."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import WindowSpec

from dinertrail.session import with_settings

PIECE_BYTES = 16 * 2**20

# Approximate amount of input a Python worker holds in memory at once, regardless of the task's total input size.
BLOCK_BYTES = 2**20


def open_task_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and the path within it, for use inside a task."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def split_files_by_size(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split ``Bucket.files`` into small files with their ``content`` and large files without it (None if there are none)."""
    is_large = col("size_bytes") > 2 * PIECE_BYTES
    small_files = flat_map_files(
        files.where(~is_large),
        "content binary",
        lambda stream, _: [{"content": stream.read()}],
    )
    return small_files, (
        None if files.where(is_large).isEmpty() else files.where(is_large)
    )


def split_into_byte_ranges(files: DataFrame) -> DataFrame:
    """Return one row per fixed-size byte range of each file, with ``start`` and ``end`` offsets."""
    ranges = files.withColumn(
        "start", explode(sequence(lit(0), col("size_bytes") - 1, lit(PIECE_BYTES)))
    )
    return ranges.withColumn("end", least(col("start") + PIECE_BYTES, "size_bytes"))


def byte_range_window() -> WindowSpec:
    """Return a window partitioned by file and ordered by start offset."""
    return Window.partitionBy("object_path").orderBy("start")


def read_ranges(ranges: DataFrame) -> DataFrame:
    """Add a ``content`` column with the bytes from ``start`` to ``end``."""

    def read_range(stream: pa.NativeFile, row: dict) -> Iterator[dict]:
        yield {"content": stream.read_at(row["end"] - row["start"], row["start"])}

    return flat_map_files(ranges, "content binary", read_range)


def with_sha256(files: DataFrame) -> DataFrame:
    """Add each file's ``sha256``. SHA-256 cannot be parallelized, so a single task streams each file in chunks."""

    def hash_file(stream: pa.NativeFile, _: dict) -> Iterator[dict]:
        digest = hashlib.sha256()
        while chunk := stream.read(PIECE_BYTES):
            digest.update(chunk)
        yield {"sha256": digest.hexdigest()}

    return flat_map_files(files, "sha256 string", hash_file)


def flat_map_files(
    files: DataFrame,
    added: str,
    read_fn: Callable[[pa.NativeFile, dict], Iterable[dict]],
) -> DataFrame:
    """Open each row's file and emit the row once per ``read_fn`` result, with the columns in the DDL schema ``added``."""
    schema = StructType([*files.schema, *StructType.fromDDL(added)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file_system, base_path = open_task_file_system(row["bucket_root"])
                with file_system.open_input_file(
                    f"{base_path}/{row['object_path']}"
                ) as stream:
                    for result in read_fn(stream, row):
                        yield pa.RecordBatch.from_pylist([row | result], arrow_schema)

    # The rows are small but expensive to process, so use a fixed partition count regardless of their size.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(num_partitions).mapInArrow(read_batches, schema)


def foreach_partition(
    rows: DataFrame, partition_fn: Callable[[Iterator[dict]], None]
) -> None:
    """Call ``partition_fn`` on the rows of each partition. It must be idempotent because tasks may be retried.

    Rows are sent to Python in batches, each ending with the row that brings it to at least ``BLOCK_BYTES``.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_fn(row for batch in batches for row in batch.to_pylist())
        return iter(())

    batched_rows = with_settings(
        rows, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES)}
    )
    batched_rows.mapInArrow(process_batches, "done boolean").collect()
