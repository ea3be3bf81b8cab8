"""Buffer events until their late-arriving order listing is available, instead of loading them unmatched.

Order extracts arrive weekly and exports daily, so an event often arrives before any record of its order.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    max_by,
    struct,
    unix_date,
    when,
)

from dinertrail.config import DEFAULT_SITE, Site
from dinertrail.operators.reshape import union_by_name
from dinertrail.operators.skew import adaptive_semi_join, salted_join, summarise
from dinertrail.operators.stitching import (
    PER_EXPORT,
    PREPARED_COLUMNS,
    prepare_audience,
)
from dinertrail.schemas import ORDER_LISTING
from dinertrail.storage.loads import LOAD_ID, LoadFolder
from dinertrail.storage.scratch import intermediates_released, materialize

_ARRIVAL_KEYS = ["order_id_filled", "export_date"]


class HeldEventStore:
    """Stores held and released events in a directory. Each run commits both atomically, so it is safe to interrupt."""

    def __init__(self, spark: SparkSession, folder: str, site: Site = DEFAULT_SITE):
        self._runs = LoadFolder(spark, folder, ["state"], rebalance=False)
        self._site = site

    def run(self, raw: DataFrame, orders: DataFrame, up_to: datetime.date) -> None:
        """Process data that arrived since the last run, through ``up_to``. An already processed date is a no-op.

        The arrival date is ``export_date`` for events and ``snapshot_date`` for listings. Each export is transformed
        independently. Held events never expire.
        """
        last_run = max(self._runs.load_ids(), default="")
        if up_to.isoformat() <= last_run:
            return
        start_date = (
            datetime.date.fromisoformat(last_run) + datetime.timedelta(days=1)
            if last_run
            else datetime.date.min
        )
        in_date_range = col("export_date").between(
            start_date.isoformat(), up_to.isoformat()
        )
        with intermediates_released():
            exports = materialize(
                raw.filter(in_date_range).select("source_file").distinct()
            )
            export_events = adaptive_semi_join(
                raw, exports, ["source_file"], ["event_seq"]
            )
            audience = prepare_audience(
                export_events, self._site, PER_EXPORT, also=["export_date"]
            ).filter(in_date_range)
            pending_events = materialize(
                union_by_name([audience, *([self.held()] if last_run else [])])
            )
            joined = _with_listing(
                pending_events, orders.filter(col("snapshot_date") <= up_to.isoformat())
            )
            state = when(
                isnotnull("order_id_filled") & isnull("released_on"), "held"
            ).otherwise("released")
            self._runs.commit(joined.withColumn("state", state), up_to.isoformat())

    def held(self) -> DataFrame:
        """Return the events still awaiting a listing, with the stage one columns and ``export_date``."""
        latest_load = self._runs.read(self._runs.load_ids()[-1:])
        return latest_load.filter("state = 'held'").select(
            *PREPARED_COLUMNS, "export_date"
        )

    def released(self) -> DataFrame:
        """Return all released events, each with its ``released_on`` date and its order listing as of that date.

        Events without an order id are released immediately and have neither.
        """
        return (
            self._runs.read(self._runs.load_ids())
            .filter("state = 'released'")
            .drop("state", LOAD_ID)
        )


def _with_listing(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each event to its order's latest listing as of its arrival date, falling back to the first later listing."""
    listing = struct(
        col("snapshot_date").alias("listing_date"), *ORDER_LISTING.names[1:]
    )
    daily_listings = orders.groupBy(
        col("order_id").alias("order_id_filled"), "snapshot_date"
    ).agg(F.max(listing).alias("own"))
    released_on = greatest("export_date", "snapshot_date")

    def join_listing_as_of(arrivals: DataFrame) -> DataFrame:
        selected_listing = max_by(
            "own", struct(-unix_date(released_on), "snapshot_date")
        )
        return (
            arrivals.join(daily_listings, "order_id_filled")
            .groupBy(*arrivals.columns)
            .agg(
                F.min(released_on).alias("released_on"),
                selected_listing.alias("chosen"),
            )
            .select(*arrivals.columns, "released_on", "chosen.*")
        )

    return salted_join(
        events,
        summarise(events, _ARRIVAL_KEYS),
        _ARRIVAL_KEYS,
        ["event_seq"],
        refine=join_listing_as_of,
    )
