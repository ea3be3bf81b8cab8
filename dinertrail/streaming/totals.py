"""Running totals implemented as streaming aggregations. Spark keeps one small state row per key, partially
aggregates each micro-batch before the shuffle, and emits only the keys that changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
)

from dinertrail.config import DEFAULT_SITE, Site
from dinertrail.functions.aggregates import sum_engagement_msec
from dinertrail.functions.times import MICROS_PER_HOUR, floor_micros
from dinertrail.operators.flatten import get_declared_params, flatten_params
from dinertrail.operators.reshape import union_by_name
from dinertrail.session import with_settings
from dinertrail.storage.keyed import KeyedTable
from dinertrail.streaming.runner import StreamJob


class _RunningTotals(StreamJob):
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        site: Site,
        key_columns: Sequence[str],
    ):
        super().__init__(spark, output_dir, site)
        self._table = KeyedTable(spark, f"{output_dir}/totals", key_columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.has_batch(batch_id):
            # Spark commits a micro-batch's state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class HourlyEngagement(_RunningTotals):
    """Maintains event counts and engagement per UTC hour and event name from a stream of raw events.

    State grows with the time range rather than event volume, so it needs far fewer partitions than a batch load.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        site: Site = DEFAULT_SITE,
        state_partitions: int = 8,
    ):
        super().__init__(spark, output_dir, site, ["hour_start", "event_name"])
        self._state_partitions = state_partitions

    def changes(self, raw_df: DataFrame) -> DataFrame:
        hour_start = timestamp_micros(
            floor_micros(col("event_timestamp"), MICROS_PER_HOUR)
        )
        configured_df = with_settings(
            raw_df, {"spark.sql.shuffle.partitions": str(self._state_partitions)}
        )
        return (
            flatten_params(
                configured_df.filter(isnotnull("event_timestamp")),
                get_declared_params("engagement_time_msec"),
                self.site,
            )
            .groupBy(hour_start.alias("hour_start"), "event_name")
            .agg(
                count("*").alias("events"),
                count("engagement_time_msec").alias("timed_events"),
                sum_engagement_msec().alias("engagement_msec"),
                avg("engagement_time_msec").alias("mean_msec"),
            )
        )


class OrderOutcomes(_RunningTotals):
    """Maintains each order's engagement and latest outcome from streams of raw events and session snapshots.

    The streams are unioned and aggregated instead of joined. Either side can therefore arrive arbitrarily late,
    duplicate snapshots cause no fan-out, and the state is one row per order rather than every row of both streams.
    """

    def __init__(self, spark: SparkSession, output_dir: str, site: Site = DEFAULT_SITE):
        super().__init__(spark, output_dir, site, ["order_id"])

    def changes(self, raw_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
        events_df = flatten_params(
            raw_df,
            get_declared_params("current_order_id", "engagement_time_msec"),
            self.site,
        ).select(
            col("current_order_id").alias("order_id"),
            lit(True).alias("is_event"),
            "engagement_time_msec",
            "datetime",
        )
        snapshots_df = sessions_df.select(
            "order_id", struct("snapshot_date", "session_status").alias("listing")
        )
        return (
            union_by_name([events_df, snapshots_df])
            .filter(isnotnull("order_id"))
            .groupBy("order_id")
            .agg(
                count("is_event").alias("events"),
                sum_engagement_msec().alias("engagement_msec"),
                F.max("datetime").alias("last_datetime"),
                F.max("listing")["session_status"].alias("session_status"),
            )
            .filter("events > 0")
        )
