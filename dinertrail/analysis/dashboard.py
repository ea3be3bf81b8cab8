"""Aggregate cleaned events for the attrition and engagement dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, try_divide, when

from dinertrail.config import FUNNEL_STEPS, VISITOR_ID_COLUMN
from dinertrail.functions.aggregates import sum_engagement_msec
from dinertrail.functions.ids import normalize_id
from dinertrail.functions.pages import funnel_step
from dinertrail.functions.times import utc_date
from dinertrail.operators.reshape import explode_entries

STEP_COLUMNS = dict(
    zip(("scanned", "saw_menus", "saw_tab", "reached_payment"), FUNNEL_STEPS)
)


def build_dashboard_table(events: DataFrame) -> DataFrame:
    """Compute visitors per funnel step, attrition, orders and engagement by day and store, with subtotals for each.

    Distinct counts are not additive, so each grain is aggregated per visitor and per order before counting.
    """
    step_flags = [
        bool_or(funnel_step() == step).alias(name)
        for name, step in STEP_COLUMNS.items()
    ]
    visits = events.groupBy(
        utc_date("datetime").alias("event_date"),
        "store_id",
        VISITOR_ID_COLUMN,
        "order_id",
    ).agg(*step_flags, F.sum("engagement_time_msec").alias("engagement_time_msec"))
    day = col("event_date")
    store = normalize_id("store_id")
    null_col = lit(None)
    grains = [
        (lit("day_store"), day, store),
        (lit("day"), day, null_col),
        (lit("store"), null_col, store),
        (lit("all"), null_col, null_col),
    ]
    group_keys = ["grain", "event_date", "store_id"]
    counts = (
        visits.select(
            VISITOR_ID_COLUMN,
            "order_id",
            *STEP_COLUMNS,
            "engagement_time_msec",
            explode_entries(grains, *group_keys),
        )
        .groupingSets(
            [[*group_keys, VISITOR_ID_COLUMN], [*group_keys, "order_id"]],
            *group_keys,
            VISITOR_ID_COLUMN,
            "order_id",
        )
        .agg(
            *[bool_or(name).alias(name) for name in STEP_COLUMNS],
            sum_engagement_msec().alias("engagement_msec"),
        )
        .groupBy(*group_keys)
        .agg(
            *[
                count(when(col(name), col(VISITOR_ID_COLUMN))).alias(name)
                for name in STEP_COLUMNS
            ],
            count("order_id").alias("orders"),
            F.sum(when(isnotnull(VISITOR_ID_COLUMN), col("engagement_msec"))).alias(
                "engagement_msec"
            ),
        )
    )
    attrition = try_divide(col("scanned") - col("reached_payment"), "scanned").alias(
        "attrition"
    )
    return counts.select(
        *group_keys, *STEP_COLUMNS, attrition, "orders", "engagement_msec"
    )
