"""Idempotent loading of exports, with change detection for redelivered exports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, when

from dinertrail.operators.skew import adaptive_semi_join
from dinertrail.storage.loads import LOAD_ID
from dinertrail.storage.scratch import materialize
from dinertrail.storage.warehouse import LEDGER, REPLACED, Warehouse

_log = logging.getLogger(__name__)


class ExportLoad:
    """An incremental load of a set of exports that skips those already in the warehouse table.

    Each load commits its ledger entries atomically with its rows, so the two are always consistent.

    Args:
        exports: One row per export, with its ``source_file`` and a ``digest`` of its content.
        replace: Whether changed content for a known ``source_file`` replaces that export's rows. If False, it is
            treated as a new export.

    Attributes:
        fates: Each ``source_file`` with its load status in ``fate``: ``new``, ``unchanged`` or ``replaced``.
        is_needed: False if the ledger shows that there is nothing to load.
        has_unchanged: Whether any export is skipped as unchanged.
    """

    def __init__(self, warehouse: Warehouse, exports: DataFrame, replace: bool = True):
        self._warehouse = warehouse
        self._load_id = warehouse.loads.next_id()
        classified = exports.withColumn("fate", lit("new"))
        counts = {"new": None}
        if (ledger := warehouse.records(LEDGER)) is not None:
            join_keys = ["source_file"] if replace else ["source_file", "digest"]
            loaded = ledger.groupBy(*join_keys).agg(
                max_by("digest", "loaded_in").alias("stored")
            )
            status = when(isnull("stored"), "new").when(
                col("stored") == col("digest"), "unchanged"
            )
            classified = materialize(
                exports.join(loaded, join_keys, "left").withColumn(
                    "fate", status.otherwise("replaced")
                )
            )
            counts = dict(classified.groupBy("fate").count().collect())
        self.fates = classified.select("source_file", "fate")
        self.is_needed = bool(counts.keys() - {"unchanged"})
        self.has_unchanged = "unchanged" in counts
        self._taken = classified.filter("fate != 'unchanged'")
        self._n_replaced = counts.get("replaced", 0)

    def new_rows(self, events: DataFrame) -> DataFrame:
        """Filter ``events`` to new and replaced exports. Skips the join in the usual case where none is unchanged."""
        return (
            adaptive_semi_join(events, self._taken, ["source_file"], ["event_seq"])
            if self.has_unchanged
            else events
        )

    def append(self, events: DataFrame, number_by: Sequence[str] = ()) -> DataFrame:
        """Atomically append the events, record their exports in the ledger and supersede any replaced rows.

        Returns the stored events. Fails if a concurrent job has committed a load, since it may have loaded the same
        exports.
        """
        load_id_col = lit(self._load_id)
        attachments = {
            LEDGER: self._taken.select(
                "source_file", "digest", load_id_col.alias("loaded_in")
            )
        }
        if self._n_replaced:
            _log.warning(
                "%d export(s) came back with other content, which replaces their rows",
                self._n_replaced,
            )
            replaced = self._taken.filter("fate = 'replaced'")
            attachments[REPLACED] = replaced.select(
                "source_file", load_id_col.alias("replaced_in")
            )
        if not self._warehouse.append(events, self._load_id, attachments, number_by):
            raise RuntimeError(
                f"another job has appended to {self._warehouse.name}; run this one again"
            )
        return self._warehouse.loads.read([self._load_id]).drop(LOAD_ID)
