"""Stage three of the load: enrich events with order data, click labels and each order's total engagement."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from dinertrail.config import VISITOR_ID_COLUMN
from dinertrail.functions.aggregates import sum_engagement_msec
from dinertrail.functions.clicks import SELECTOR_PART_COLUMNS, build_css_path
from dinertrail.functions.ids import normalize_id
from dinertrail.operators.labelling import ClickRule, label_clicks
from dinertrail.operators.skew import salted_join, summarise
from dinertrail.schemas import ENRICHED_EVENT, ORDER_LISTING, SESSION_LISTING

# The audience columns that this stage reads.
AUDIENCE_COLUMNS = (
    "event_seq",
    "source_file",
    "datetime",
    "event_name",
    VISITOR_ID_COLUMN,
    "page_location",
    "page_referrer",
    "uri",
    "ga_session_number",
    "engagement_time_msec",
    "order_id_filled",
    *SELECTOR_PART_COLUMNS,
)


def join_orders(
    events: DataFrame, orders: DataFrame, sessions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join events to the order and session listings on ``order_id_filled`` and add ``engagement_msec_total``.

    Duplicate listings fan out an order's events, and its total includes every copy. Events with no matching order
    are kept with a null ``order_id``. The totals are joined to the listings first, so the events are shuffled only
    once for both, and listings that no event references are never joined to each other.
    """
    order_keys = ["order_id_filled", *scope]

    def join_listings(totals: DataFrame) -> DataFrame:
        total_with_duplicates = F.sum("engagement_msec_total").over(
            Window.partitionBy(*order_keys)
        )
        return (
            totals.join(
                orders.select(*ORDER_LISTING.names),
                col("order_id_filled") == col("order_id"),
            )
            .join(sessions.select(*SESSION_LISTING.names), "order_id", "left")
            .withColumnRenamed("login", "login_status")
            .withColumns(
                {
                    "store_id": normalize_id("store_id"),
                    "engagement_msec_total": total_with_duplicates,
                }
            )
        )

    totals = summarise(events, order_keys, engagement_msec_total=sum_engagement_msec())
    return salted_join(events, totals, order_keys, ["event_seq"], refine=join_listings)


def enrich_events(
    audience: DataFrame,
    orders: DataFrame,
    sessions: DataFrame,
    rules: Iterable[ClickRule],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build warehouse rows from the audience's events, keeping ``event_seq`` and ``source_file``.

    Args:
        audience: The output of stage two. It is read more than once, so pass a materialised DataFrame.
        scope: Additional grouping columns for the order totals, such as ``source_file``.
    """
    events = audience.withColumns(
        {
            "css_path": build_css_path(),
            "ga_session_number": col("ga_session_number").cast("string"),
        }
    )
    enriched = label_clicks(join_orders(events, orders, sessions, scope), rules)
    return enriched.select("event_seq", "source_file", *ENRICHED_EVENT.names)


def summarise_order_engagement(audience: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate events, visitors, engagement and time span per listed order. Duplicate listings do not fan out."""
    order_metrics = (
        audience.filter(isnotnull("order_id_filled"))
        .groupBy(col("order_id_filled").alias("order_id"))
        .agg(
            count("*").alias("events"),
            count_distinct(VISITOR_ID_COLUMN).alias("visitors"),
            sum_engagement_msec().alias("engagement_msec_total"),
            F.min("datetime").alias("first_datetime"),
            F.max("datetime").alias("last_datetime"),
        )
    )
    return order_metrics.join(orders.select("order_id").distinct(), "order_id")
