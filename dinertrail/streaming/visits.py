"""Sessionize each visitor's events into visits separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    timestamp_micros,
)

from dinertrail.config import DEFAULT_SITE, VISITOR_ID_COLUMN, Site
from dinertrail.functions.clicks import is_click
from dinertrail.functions.pages import is_scan
from dinertrail.functions.times import MICROS_PER_MINUTE, floor_micros
from dinertrail.operators.reshape import explode_entries, union_by_name
from dinertrail.storage.keyed import KeyedTable
from dinertrail.storage.scratch import materialize
from dinertrail.streaming.runner import StreamJob

_SPAN_COLUMNS = ("started", "ended")
_COUNT_COLUMNS = ("events", "click_count", "scans")


class Visits(StreamJob):
    """Maintains a visits table from a stream of raw events. A late event can extend a visit or merge two.

    A visitor's events in the same ``idle_minutes`` tumbling window always share a visit, so they are pre-aggregated
    before the shuffle. The number of rows sorted per visitor is then bounded by the time range, not the event count.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        site: Site = DEFAULT_SITE,
        idle_minutes: int = 30,
    ):
        super().__init__(spark, output_dir, site)
        self._gap = idle_minutes * MICROS_PER_MINUTE
        # Extending a visit changes its key; the old key gets a tombstone row with zero events.
        self._table = KeyedTable(
            spark, f"{output_dir}/visits", [VISITOR_ID_COLUMN, *_SPAN_COLUMNS]
        )

    def changes(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select(VISITOR_ID_COLUMN, "event_timestamp", "event_name").dropna(
            subset=[VISITOR_ID_COLUMN, "event_timestamp"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.has_batch(batch_id):
            return
        intervals_df = (
            batch_df.groupBy(
                VISITOR_ID_COLUMN,
                floor_micros(col("event_timestamp"), self._gap).alias("stretch"),
            )
            .agg(
                F.min("event_timestamp").alias("started"),
                F.max("event_timestamp").alias("ended"),
                count("*").alias("events"),
                count_if(is_click()).alias("click_count"),
                count_if(is_scan()).alias("scans"),
            )
            .select(
                VISITOR_ID_COLUMN,
                *_SPAN_COLUMNS,
                *_COUNT_COLUMNS,
                lit(True).alias("is_new"),
            )
        )
        if self._table.exists():
            intervals_df = materialize(intervals_df)
            intervals_df = union_by_name(
                [
                    intervals_df,
                    self._within_reach(intervals_df).withColumn("is_new", lit(False)),
                ]
            )
        self._table.upsert(self._merged(intervals_df), batch_id)

    def _within_reach(self, intervals_df: DataFrame) -> DataFrame:
        """Return stored visits that may merge with the intervals. The time filter lets Parquet skip older batches."""
        lower_bound, upper_bound = intervals_df.agg(
            F.min("started") - self._gap, F.max("ended") + self._gap
        ).first()
        history_df = self._table.history().filter(
            (col("ended") >= lit(lower_bound)) & (col("started") <= lit(upper_bound))
        )
        candidates_df = history_df.join(
            intervals_df.select(VISITOR_ID_COLUMN).distinct(),
            VISITOR_ID_COLUMN,
            "left_semi",
        )
        return self._table.latest(candidates_df).filter("events > 0")

    def _merged(self, intervals_df: DataFrame) -> DataFrame:
        """Merge intervals and return new or updated visits, plus tombstones for the stored visits they supersede."""
        visitor_window = Window.partitionBy(VISITOR_ID_COLUMN).orderBy(*_SPAN_COLUMNS)
        previous_max_end = F.max("ended").over(
            visitor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        visit_window = Window.partitionBy(VISITOR_ID_COLUMN, "visit_no")
        visit_aggs = [F.min("started"), F.max("ended"), *map(F.sum, _COUNT_COLUMNS)]
        sessionized_df = (
            intervals_df.withColumn(
                "opens",
                coalesce(col("started") - previous_max_end > self._gap, lit(True)),
            )
            .withColumn("visit_no", count_if("opens").over(visitor_window))
            .withColumns(
                {
                    "touched": bool_or("is_new").over(visit_window),
                    "whole": struct(
                        *[
                            agg.over(visit_window).alias(name)
                            for agg, name in zip(
                                visit_aggs, _SPAN_COLUMNS + _COUNT_COLUMNS
                            )
                        ]
                    ),
                }
            )
        )
        is_superseded = ~col("is_new") & expr(
            "started != whole.started OR ended != whole.ended"
        )
        output_entries = [
            (
                col("opens") & col("touched"),
                *[col(f"whole.{name}") for name in _SPAN_COLUMNS + _COUNT_COLUMNS],
            ),
            (
                is_superseded,
                *map(col, _SPAN_COLUMNS),
                *[lit(0).cast("bigint")] * len(_COUNT_COLUMNS),
            ),
        ]
        return (
            sessionized_df.select(
                VISITOR_ID_COLUMN,
                explode_entries(
                    output_entries, "wanted", *_SPAN_COLUMNS, *_COUNT_COLUMNS
                ),
            )
            .filter("wanted")
            .drop("wanted")
        )

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter("events > 0")
            .withColumns({name: timestamp_micros(name) for name in _SPAN_COLUMNS})
        )
