"""Scratch storage in the cluster's shared checkpoint folder."""

from __future__ import annotations

import contextlib
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from dinertrail.storage.files import TemporaryFolder

_application_folders: dict[str, TemporaryFolder] = {}
_block_folders: ContextVar[dict[str, TemporaryFolder]] = ContextVar("block_folders")
_folder_creation_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dinertrail-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for both folders and datasets."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs with no configured output path."""
    return f"{get_shared_folder(spark)}/{unique_name(prefix)}"


@contextlib.contextmanager
def intermediates_released() -> Iterator[None]:
    """On exit, delete the files ``materialize`` wrote inside this block, so they do not accumulate in long runs."""
    folders: dict[str, TemporaryFolder] = {}
    token = _block_folders.set(folders)
    try:
        yield
    finally:
        _block_folders.reset(token)
        for folder in folders.values():
            folder.remove()


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to shared storage once and return a DataFrame backed by those files.

    The files survive executor loss. Parquet also enables column pruning for downstream reads and gives the
    planner accurate size statistics. The files are deleted when the application ends.
    """
    spark = rows.sparkSession
    folders = _block_folders.get(_application_folders)
    app_id = spark.sparkContext.applicationId
    with _folder_creation_lock:
        if app_id not in folders:
            folders[app_id] = TemporaryFolder(spark, get_shared_folder(spark))
    path = folders[app_id].child(unique_name("rows"))
    rows.write.parquet(path, partitionBy=list(partition_by), compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute()``, then delete the intermediates that ``compute`` materialized."""
    outer_context = copy_context()
    with intermediates_released():
        return outer_context.run(materialize, compute())
