"""Streaming ingestion: each incoming export is transformed independently and appended exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from dinertrail.config import DEFAULT_SITE, Site
from dinertrail.plans.batch_load import Lookups, flatten_for_load, load_flat_exports
from dinertrail.storage.scratch import materialize
from dinertrail.storage.warehouse import Warehouse
from dinertrail.streaming.runner import StreamJob


class Ingest(StreamJob):
    """Appends a stream of raw events to the warehouse. All rows of a ``source_file`` must arrive in the same batch.

    The warehouse ledger tracks loaded exports, so ingestion is idempotent even if an export is redelivered or the
    checkpoint is lost. An export redelivered with different content replaces its earlier rows. ``get_lookups`` is
    called for every batch, so a long-running job picks up new order extracts.
    """

    def __init__(
        self,
        folder: str,
        warehouse: Warehouse,
        get_lookups: Callable[[], Lookups],
        site: Site = DEFAULT_SITE,
    ):
        super().__init__(warehouse.spark, folder, site)
        self._warehouse = warehouse
        self._lookups = get_lookups

    def changes(self, raw: DataFrame) -> DataFrame:
        return flatten_for_load(raw, self.site)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        load_flat_exports(materialize(batch), self._lookups, self._warehouse, self.site)

    def read(self) -> DataFrame:
        return self._warehouse.read()
