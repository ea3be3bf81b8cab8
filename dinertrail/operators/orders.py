"""Merge order snapshots into each order's current state, and update and deduplicate stored events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from dinertrail.operators.reshape import union_by_name
from dinertrail.operators.skew import look_up
from dinertrail.schemas import ORDER_LISTING, SESSION_LISTING

_STATUS_VALUES = ORDER_LISTING.names[1:]
_SESSION_VALUES = SESSION_LISTING.names[1:]


def _latest_listing(date_column: str, value_columns: Sequence[str]) -> Column:
    """Select the latest snapshot, breaking ties by greatest values so the result is independent of arrival order."""
    return F.max(struct(date_column, *value_columns))


def merge_current_orders(
    orders: DataFrame, sessions: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per order with its latest status and session snapshots, merged with ``existing_df`` if given."""
    snapshots = [
        orders.withColumnRenamed("snapshot_date", "status_date"),
        sessions.withColumnRenamed("snapshot_date", "session_date"),
        *([] if existing_df is None else [existing_df]),
    ]
    return (
        union_by_name(snapshots)
        .filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            _latest_listing("status_date", _STATUS_VALUES).alias("status"),
            _latest_listing("session_date", _SESSION_VALUES).alias("session"),
        )
        .select(
            "order_id",
            *[f"status.{name}" for name in (*_STATUS_VALUES, "status_date")],
            *[f"session.{name}" for name in (*_SESSION_VALUES, "session_date")],
        )
    )


def with_current_outcomes(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Update each event's outcome and table size from its order's latest session snapshot, adding a ``changed`` flag."""
    latest_df = sessions.groupBy("order_id").agg(
        _latest_listing("snapshot_date", _SESSION_VALUES).alias("current")
    )
    joined_df = look_up(events, latest_df, ["order_id"], ["row_id"])
    updates = {
        name: when(isnull("current"), col(name)).otherwise(col(f"current.{name}"))
        for name in _SESSION_VALUES
    }
    has_changed = struct(
        *[value.alias(name) for name, value in updates.items()]
    ) != struct(*updates)
    return joined_df.withColumns({"changed": has_changed, **updates}).drop("current")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, keeping the lowest ID and the group's row count as ``copies``."""
    dedup_keys = [name for name in events.columns if name != "row_id"]
    deduplicated_df = events.groupBy(*dedup_keys).agg(
        F.min("row_id").alias("row_id"), count("*").alias("copies")
    )
    return deduplicated_df.select(*events.columns, "copies")
