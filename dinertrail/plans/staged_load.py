"""Staged load that checkpoints each stage's output so an interrupted run can be inspected and resumed."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from dinertrail.config import DEFAULT_SITE, Site
from dinertrail.operators.audience import select_audience
from dinertrail.operators.reshape import union_by_name
from dinertrail.operators.stitching import PER_EXPORT, prepare_events
from dinertrail.plans.batch_load import Lookups
from dinertrail.storage.loads import VersionedTable
from dinertrail.storage.scratch import intermediates_released

STAGES = ("prepared", "audience", "enriched")

_log = logging.getLogger(__name__)


class StagedLoad:
    """A resumable load. Outputs are saved in ``checkpoint_dir/<stage>``, so new inputs need a new directory."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        site: Site = DEFAULT_SITE,
        scope: Sequence[str] = PER_EXPORT,
    ):
        self._site, self._scope = site, scope
        self.results = {
            stage: VersionedTable(spark, f"{checkpoint_dir}/{stage}")
            for stage in STAGES
        }

    def run(
        self,
        raw_events: DataFrame,
        lookups: Lookups | None = None,
        until: str = "enriched",
    ) -> DataFrame:
        """Run the pending stages through ``until`` and return its output. Only the final stage needs ``lookups``."""
        if until == "enriched" and lookups is None:
            raise ValueError(
                "the last stage needs the orders, sessions and click rules"
            )
        transforms = {
            "prepared": lambda events: prepare_events(events, self._site, self._scope),
            "audience": lambda events: select_audience(events, self._site, self._scope),
            "enriched": lambda events: lookups.enrich(events, self._scope),
        }
        events = raw_events
        for stage in STAGES[: STAGES.index(until) + 1]:
            if self.results[stage].exists():
                _log.info("stage '%s' is already finished", stage)
                events = self.results[stage].read()
            else:
                with intermediates_released():
                    events = self.results[stage].replace(transforms[stage](events))
        return events

    def account(self, raw_events: DataFrame) -> DataFrame:
        """Return each export's row counts before and after every stage, with summary metrics for its enriched rows."""
        tables = {
            "raw": raw_events,
            **{stage: result.read() for stage, result in self.results.items()},
        }
        row_counts = (
            union_by_name(
                table.select("source_file", lit(stage).alias("stage"))
                for stage, table in tables.items()
            )
            .groupBy("source_file")
            .agg(
                *[
                    count_if(col("stage") == stage).alias(f"{stage}_rows")
                    for stage in tables
                ]
            )
        )
        enriched_metrics = (
            tables["enriched"]
            .groupBy("source_file")
            .agg(
                count("order_id").alias("matched_rows"),
                count_distinct("css_path_labeled").alias("labels"),
                F.max("datetime").alias("last_datetime"),
            )
        )
        return row_counts.join(enriched_metrics, "source_file", "left").fillna(0)
