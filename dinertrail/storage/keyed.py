"""Keyed tables that streaming jobs upsert into, with one current row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from dinertrail.operators.reshape import union_by_name
from dinertrail.storage.loads import LOAD_ID, LoadFolder, format_load_id

_COMPACTED_SUFFIX = ".full"


class KeyedTable:
    """A merge-on-read table. Each numbered batch stores only changed rows, and reads return the latest row per key.

    A partition is compacted once its oldest uncompacted change is ``compact_every`` batches old. Unchanged partitions
    are never rewritten and are read without a shuffle. A key must always map to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: str | None = None,
        compact_every: int = 50,
    ):
        self._batches = LoadFolder(spark, path, [partition_by] if partition_by else [])
        self._keys = list(keys)
        self._compact_every = compact_every

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._batches.load_ids())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given batch has been committed."""
        return self._batches.has(format_load_id(batch_id))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace one row per key. Batches that are already committed are skipped."""
        if self.has_batch(batch_id):
            return
        self._batches.commit(df, format_load_id(batch_id), note=self._live_loads())
        manifest = self._live_loads()
        cutoff_id = batch_id + 1 - self._compact_every
        if to_compact := {
            name: ids
            for name, ids in manifest.items()
            if len(ids) > 1 and int(ids[1]) <= cutoff_id
        }:
            self._batches.commit(
                self.latest(self._read(to_compact)),
                format_load_id(batch_id) + _COMPACTED_SUFFIX,
                note=manifest,
            )

    def history(self) -> DataFrame:
        """Return current and superseded rows. Filter them by partition or key, then pass them to ``latest``."""
        return self._read(self._live_loads())

    def latest(self, history: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``history``. Assumes at most one row per key per batch."""
        window = Window.partitionBy(*self._keys).orderBy(desc(LOAD_ID))
        return (
            history.withColumn("_age", row_number().over(window))
            .filter("_age = 1")
            .drop("_age", LOAD_ID)
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        manifest = self._live_loads()
        uncompacted = {name: ids for name, ids in manifest.items() if len(ids) > 1}
        compacted_df = self._read(
            {name: ids for name, ids in manifest.items() if name not in uncompacted}
        ).drop(LOAD_ID)
        return (
            union_by_name([compacted_df, self.latest(self._read(uncompacted))])
            if uncompacted
            else compacted_df
        )

    def _live_loads(self) -> dict[str, list[str]]:
        """Map each partition to its active load ids. Each load's note stores this manifest as it was before that load."""
        manifest: dict[str, list[str]] = {}
        for last_id in self._batches.load_ids()[-1:]:
            manifest = self._batches.note(last_id)
            for name in (
                self._batches.partitions(last_id)
                if self._batches.partition_by
                else [""]
            ):
                manifest[name] = (
                    [last_id]
                    if last_id.endswith(_COMPACTED_SUFFIX)
                    else [*manifest.get(name, []), last_id]
                )
        return manifest

    def _read(self, manifest: Mapping[str, Sequence[str]]) -> DataFrame:
        load_partitions = [
            (load_id, name)
            for name, load_ids in manifest.items()
            for load_id in load_ids
        ]
        return self._batches.read(self._batches.load_ids(), load_partitions)
