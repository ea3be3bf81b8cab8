"""Order id propagation for sessions whose events span multiple exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftright, struct

from dinertrail.config import DEFAULT_SITE, VISITOR_ID_COLUMN, Site
from dinertrail.operators.flatten import get_declared_params, flatten_params
from dinertrail.operators.reshape import union_by_name
from dinertrail.operators.skew import salted_semi_join
from dinertrail.operators.stitching import fill_order_ids
from dinertrail.storage.keyed import KeyedTable
from dinertrail.storage.loads import prune_to_batch_partitions
from dinertrail.storage.scratch import materialize
from dinertrail.streaming.runner import StreamJob

_SESSION_KEYS = [VISITOR_ID_COLUMN, "ga_session_id"]

# The tracker uses a session's start time in seconds as its id. Shifting right by 19 bits gives six-day periods, so a
# batch touches few partitions. Other id schemes would only make partition pruning less effective.
_PERIOD_BITS = 19
_PERIODS = 256


class OrderFill(StreamJob):
    """Maintains ``order_id_filled`` for every raw event, updating stored events when late data changes their order id.

    Each batch recomputes order ids for the affected sessions, then upserts its own events and any that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        site: Site = DEFAULT_SITE,
        compact_every: int = 50,
    ):
        super().__init__(spark, folder, site)
        self._table = KeyedTable(
            spark, f"{folder}/events", ["event_seq"], "period", compact_every
        )

    def changes(self, raw: DataFrame) -> DataFrame:
        period = pmod(shiftright("ga_session_id", _PERIOD_BITS), lit(_PERIODS)).alias(
            "period"
        )
        flattened = flatten_params(
            raw, get_declared_params("ga_session_id", "current_order_id"), self.site
        )
        return flattened.select(
            "event_seq", "datetime", *_SESSION_KEYS, "current_order_id", period
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.has_batch(batch_id):
            return
        incoming = materialize(batch)
        if not self._table.exists():
            self._table.upsert(fill_order_ids(incoming), batch_id)
            return
        pruned_history = prune_to_batch_partitions(
            incoming.dropna(subset=_SESSION_KEYS), self._table.history(), "period"
        )
        existing = self._table.latest(
            salted_semi_join(pruned_history, incoming, _SESSION_KEYS, ["event_seq"])
        )
        existing = materialize(
            existing.withColumn("stored", struct("order_id_filled")).drop(
                "order_id_filled"
            )
        )
        refilled = fill_order_ids(union_by_name([incoming, existing]))
        changed = refilled.filter(
            "stored IS NULL OR NOT stored.order_id_filled <=> order_id_filled"
        )
        self._table.upsert(changed.drop("stored"), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().select("event_seq", *_SESSION_KEYS, "order_id_filled")
