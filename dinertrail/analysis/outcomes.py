"""Order outcome metrics by visitor and order segment, computed from cleaned events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    max_by,
    try_divide,
)

from dinertrail.analysis.engagement import filter_known_outcomes
from dinertrail.config import FAILED, SUCCESS, VISITOR_ID_COLUMN
from dinertrail.functions.aggregates import get_latest_non_null
from dinertrail.functions.aggregates import sum_engagement_msec
from dinertrail.functions.ids import normalize_id
from dinertrail.operators.ranking import rank_rows
from dinertrail.storage.scratch import materialize

SEGMENT_COLUMNS = ("member_type", "login_status", "customer_count", "store_id")


def get_latest_loaded_value(column: str) -> Column:
    """Return the value from an order's most recently loaded row, since rows from earlier loads may be stale."""
    return max_by(column, "row_id")


def aggregate_by_order(cleaned_events: DataFrame, **agg_exprs: Column) -> DataFrame:
    """Return one row per order with its latest ``session_status`` and segment columns, plus ``agg_exprs``."""
    latest_values = [
        get_latest_loaded_value(name).alias(name)
        for name in ("session_status", *SEGMENT_COLUMNS)
    ]
    return (
        cleaned_events.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(*latest_values, *[expr.alias(name) for name, expr in agg_exprs.items()])
        .withColumn("store_id", normalize_id("store_id"))
    )


def count_outcomes() -> list[Column]:
    """Return the ``orders``, ``succeeded`` and ``failed`` count expressions. Assumes one row per order."""
    return [
        count("*").alias("orders"),
        count_if(col("session_status") == SUCCESS).alias("succeeded"),
        count_if(col("session_status") == FAILED).alias("failed"),
    ]


def compare_segments(orders: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """Compute order outcomes and mean ``engagement_msec`` for each value of each dimension in a single pass."""
    segmented_orders = orders.select(
        "session_status",
        "engagement_msec",
        *[expr.cast("string").alias(name) for name, expr in dimensions.items()],
    )
    failure_rate = try_divide("failed", col("succeeded") + col("failed")).alias(
        "failure_rate"
    )
    return (
        segmented_orders.unpivot(
            ["session_status", "engagement_msec"], None, "dimension", "segment"
        )
        .groupBy("dimension", "segment")
        .agg(*count_outcomes(), avg("engagement_msec").alias("mean_order_msec"))
        .select(
            "dimension",
            "segment",
            "orders",
            "succeeded",
            "failed",
            failure_rate,
            "mean_order_msec",
        )
    )


def outcomes_by_segment(cleaned_events: DataFrame) -> DataFrame:
    """Compute failure rate and mean engagement per order by membership, login method, party size and store."""
    orders = aggregate_by_order(cleaned_events, engagement_msec=sum_engagement_msec())
    return compare_segments(orders, {name: col(name) for name in SEGMENT_COLUMNS})


def abandonment_points(cleaned_events: DataFrame) -> DataFrame:
    """Count orders with a known outcome by last clicked element. The label is null for orders without clicks."""
    orders = filter_known_outcomes(
        aggregate_by_order(
            cleaned_events, last_label=get_latest_non_null(col("css_path_labeled"))
        )
    )
    label_counts = materialize(orders.groupBy("last_label").agg(*count_outcomes()))
    return label_counts.withColumn(
        "share_of_failures",
        try_divide("failed", label_counts.agg(F.sum("failed")).scalar()),
    )


def visitors_by_status(cleaned_events: DataFrame) -> DataFrame:
    """Rank session statuses by distinct visitor count. A visitor can be counted under multiple statuses."""
    status_counts = (
        cleaned_events.filter(isnotnull("session_status"))
        .groupBy("session_status")
        .agg(count_distinct(VISITOR_ID_COLUMN).alias("visitors"))
    )
    ranked = rank_rows(
        status_counts, [-col("visitors"), col("session_status")], "status_rank"
    )
    return ranked.withColumn("status_rank", col("status_rank").cast("int"))
