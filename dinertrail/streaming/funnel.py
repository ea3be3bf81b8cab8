"""Incremental updates to the six-stage funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from dinertrail.analysis.funnel import (
    count_funnel_stages,
    merge_progress,
    compute_visitor_progress,
)
from dinertrail.config import DEFAULT_SITE, VISITOR_ID_COLUMN, Site
from dinertrail.operators.reshape import union_by_name
from dinertrail.storage.keyed import KeyedTable
from dinertrail.storage.loads import (
    LOAD_ID,
    LoadFolder,
    prune_to_batch_partitions,
    format_load_id,
)
from dinertrail.storage.scratch import materialize
from dinertrail.streaming.runner import StreamJob


class LiveFunnel(StreamJob):
    """Maintains per-visitor progress and a funnel snapshot per batch from a stream of warehouse events.

    Each batch retracts its visitors' previous counts and adds their updated counts. This lets a late scan qualify
    earlier events and a later event retract an outcome, without recounting all visitors.

    Args:
        num_buckets: Number of hash partitions in the visitor table. A batch reads and compacts only the buckets that
            contain its visitors. Set it well above the visitor count per batch, and never change it for a given folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        site: Site = DEFAULT_SITE,
        num_buckets: int = 32,
        compact_every: int = 50,
    ):
        super().__init__(spark, folder, site)
        self._bucket = pmod(F.hash(VISITOR_ID_COLUMN), lit(num_buckets))
        self._visitors = KeyedTable(
            spark, f"{folder}/visitors", [VISITOR_ID_COLUMN], "bucket", compact_every
        )
        self._funnels = LoadFolder(spark, f"{folder}/funnel")

    def changes(self, events: DataFrame) -> DataFrame:
        return events.select(
            "row_id",
            "datetime",
            "event_name",
            VISITOR_ID_COLUMN,
            "session_status",
            "uri",
            "member_type",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self._visitors.has_batch(batch_id):
            return
        progress = materialize(
            compute_visitor_progress(batch).withColumn("bucket", self._bucket)
        )
        base_counts = []
        if self._visitors.exists():
            pruned_history = prune_to_batch_partitions(
                progress, self._visitors.history(), "bucket"
            )
            previous_progress = materialize(
                self._visitors.latest(
                    pruned_history.join(progress, VISITOR_ID_COLUMN, "left_semi")
                )
            )
            progress = merge_progress(
                union_by_name([previous_progress, progress]), "bucket"
            )
            base_counts = [
                self.read(),
                count_funnel_stages(previous_progress).withColumn(
                    "counts", -col("counts")
                ),
            ]
        # Commit the funnel first, because computing it requires the visitor state from before this batch.
        if not self._funnels.has(format_load_id(batch_id)):
            funnel = (
                union_by_name([count_funnel_stages(progress), *base_counts])
                .groupBy("process")
                .agg(F.sum("counts").alias("counts"))
            )
            self._funnels.commit(funnel, format_load_id(batch_id))
        self._visitors.upsert(progress, batch_id)

    def read(self) -> DataFrame:
        return self._funnels.read(self._funnels.load_ids()[-1:]).drop(LOAD_ID)
