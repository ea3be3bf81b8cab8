"""Helpers for Spark tasks that read and write archive files directly."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from dinertrail.llm.warc_records import decompress
from dinertrail.sources.large_files import open_task_file_system

_BATCH_BYTES = 1 << 22
_ROW_BYTES = 256


def get_task_count(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    Rows that reference file offsets are small but expensive to process, so the task count ignores their size.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def make_gzip_member_reader(path: str) -> Callable[[str, int, int], bytes]:
    """Return a function that range-reads a gzip member by file name, offset and length. Call this inside a task."""
    filesystem, base_path = open_task_file_system(path)
    open_cached = functools.lru_cache(maxsize=4)(
        lambda name: filesystem.open_input_file(f"{base_path}/{name}")
    )
    return lambda name, offset, length: decompress(
        open_cached(name).read_at(length, offset)
    )


def map_rows(
    df: DataFrame, partition_fn: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``partition_fn`` as dicts and emit the results in batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for result in partition_fn(
            row for batch in batches for row in batch.to_pylist()
        ):
            buffer.append(result)
            buffer_size += _ROW_BYTES + sum(
                len(value)
                for value in result.values()
                if isinstance(value, str | bytes)
            )
            if buffer_size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
