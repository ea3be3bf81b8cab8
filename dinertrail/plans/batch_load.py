"""Batch job that runs all three stages of the load."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from dinertrail.analysis.funnel import compute_audience_progress, count_funnel_stages
from dinertrail.config import DEFAULT_SITE, VISITOR_ID_COLUMN, Site
from dinertrail.functions.ids import content_digest, row_hash
from dinertrail.operators.enrichment import AUDIENCE_COLUMNS, enrich_events
from dinertrail.operators.flatten import get_declared_params, flatten_params
from dinertrail.operators.labelling import ClickRule, read_rules
from dinertrail.operators.reshape import with_columns_evaluated_once
from dinertrail.operators.skew import salted_semi_join
from dinertrail.operators.stitching import (
    PER_EXPORT,
    STITCHING_PARAMS,
    prepare_audience,
    stitch_flat_events,
)
from dinertrail.schemas import EVENT, ORDER_LISTING, SESSION_LISTING, require_columns
from dinertrail.sources.tables import read_table
from dinertrail.storage.ledger import ExportLoad
from dinertrail.storage.scratch import intermediates_released, materialize
from dinertrail.storage.warehouse import Warehouse

_RAW_COLUMNS = ("event_seq", "source_file", *EVENT.names)

# Sort keys for ``row_id`` within a load. The status breaks ties when repeated listings fan one event out to many rows.
_ROW_ORDER = ("event_seq", "session_status")


@dataclass(frozen=True)
class Lookups:
    """Reference data for event enrichment: order listings, session listings and click rules."""

    orders: DataFrame
    sessions: DataFrame
    rules: Sequence[ClickRule]

    def __post_init__(self) -> None:
        require_columns(self.orders, ORDER_LISTING.names, "the order table")
        require_columns(self.sessions, SESSION_LISTING.names, "the session table")

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Lookups:
        """Read the lookups from a directory of Parquet tables."""
        table_names = ("order_status", "order_sessions", "click_rules")
        orders, sessions, rules = (
            read_table(spark, data_dir, name) for name in table_names
        )
        return cls(orders, sessions, read_rules(rules))

    def enrich(self, audience: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Run stage three (enrichment) on a materialized audience."""
        return enrich_events(audience, self.orders, self.sessions, self.rules, scope)


def transform(
    raw: DataFrame,
    lookups: Lookups,
    site: Site = DEFAULT_SITE,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Transform raw events into warehouse rows. With ``scope=PER_EXPORT``, each export is processed independently."""
    return lookups.enrich(materialize_audience(raw, site, scope), scope)


def materialize_audience(
    raw: DataFrame, site: Site = DEFAULT_SITE, scope: Sequence[str] = ()
) -> DataFrame:
    """Run the first two stages, which need no lookups, and materialize the columns that stage three reads."""
    return _stored(prepare_audience(raw, site, scope))


def _stored(audience: DataFrame) -> DataFrame:
    return materialize(audience.select(*AUDIENCE_COLUMNS), compression="zstd")


def load_all(
    raw: DataFrame, lookups: Lookups, warehouse: Warehouse, site: Site = DEFAULT_SITE
) -> None:
    """Transform all exports together, stitching sessions across files, and write them as one load.

    Previously loaded exports provide context but are not written again, while an export redelivered with different
    content replaces its rows. The job is idempotent and safe to retry, as a failed run leaves the table
    unchanged.
    """
    require_columns(raw, _RAW_COLUMNS, "the raw event table")
    with intermediates_released():
        load = ExportLoad(
            warehouse, _compute_export_digests(raw, row_hash(_RAW_COLUMNS))
        )
        if load.is_needed:
            events = (
                _select_related_events(load.new_rows(raw), raw, site)
                if load.has_unchanged
                else raw
            )
            load.append(load.new_rows(transform(events, lookups, site)), _ROW_ORDER)


def _compute_export_digests(events: DataFrame, row_hashes: Column) -> DataFrame:
    return events.groupBy("source_file").agg(content_digest(row_hashes).alias("digest"))


def _select_related_events(
    new_events: DataFrame, raw: DataFrame, site: Site
) -> DataFrame:
    """Select the raw events that can affect ``new_events``: those of the same visitors or of visitors sharing an order."""
    visitor_orders = flatten_params(
        raw, get_declared_params("current_order_id"), site
    ).select(VISITOR_ID_COLUMN, "current_order_id")
    visitor_orders = materialize(visitor_orders.dropna().distinct())
    visitors = materialize(new_events.select(VISITOR_ID_COLUMN).distinct())
    related_orders = salted_semi_join(
        visitor_orders, visitors, [VISITOR_ID_COLUMN], ["current_order_id"]
    )
    related_visitors = salted_semi_join(
        visitor_orders, related_orders, ["current_order_id"], [VISITOR_ID_COLUMN]
    ).select(VISITOR_ID_COLUMN)
    return materialize(
        salted_semi_join(
            raw,
            materialize(visitors.union(related_visitors)),
            [VISITOR_ID_COLUMN],
            ["event_seq"],
        )
    )


def load_each(
    raw: DataFrame, lookups: Lookups, warehouse: Warehouse, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Transform exports independently and write them as one load. A changed export replaces its existing rows.

    Returns each export's load outcome (``fate``), which is also written to the warehouse's ``fates`` report. ``raw`` is
    scanned more than once without being copied, so pass a materialized table.
    """
    require_columns(raw, _RAW_COLUMNS, "the raw event table")
    with intermediates_released():
        load = ExportLoad(
            warehouse, _compute_export_digests(raw, row_hash(_RAW_COLUMNS))
        )
        if load.is_needed:
            load.append(
                transform(load.new_rows(raw), lookups, site, PER_EXPORT), _ROW_ORDER
            )
        return warehouse.report("fates").replace(load.fates)


def flatten_for_load(raw: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Flatten the nested columns of batch or streaming raw events and add a ``row_hash``."""
    require_columns(raw, _RAW_COLUMNS, "the raw event table")
    hashed = with_columns_evaluated_once(raw, {"row_hash": row_hash(_RAW_COLUMNS)})
    return flatten_params(hashed, site=site).drop(
        "event_params", "event_timestamp", "device"
    )


def load_flat_exports(
    flat: DataFrame,
    get_lookups: Callable[[], Lookups],
    warehouse: Warehouse,
    site: Site,
) -> ExportLoad:
    """Load materialized ``flatten_for_load`` output as ``load_each`` would. ``get_lookups`` is called only if needed."""
    load = ExportLoad(warehouse, _compute_export_digests(flat, col("row_hash")))
    if load.is_needed:
        audience = stitch_flat_events(load.new_rows(flat), site, PER_EXPORT).filter(
            "in_audience"
        )
        load.append(get_lookups().enrich(_stored(audience), PER_EXPORT), _ROW_ORDER)
    return load


def raw_to_funnel(
    raw: DataFrame, orders: DataFrame, sessions: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute the six funnel stages directly from raw events, reading only the parameters that the funnel needs."""
    return count_funnel_stages(
        compute_audience_progress(
            prepare_audience(raw, site, params=STITCHING_PARAMS), orders, sessions
        )
    )
