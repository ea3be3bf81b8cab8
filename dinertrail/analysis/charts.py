"""Aggregate cleaned events into chart data for the site owner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayname,
    floor,
    from_utc_timestamp,
    get,
    lit,
    lpad,
    nullif,
    pmod,
    regexp_extract,
    unix_micros,
    when,
)

from dinertrail.analysis.outcomes import compare_segments, aggregate_by_order
from dinertrail.config import FUNNEL_STEPS, PAYMENT_PAGE, VISITOR_ID_COLUMN
from dinertrail.functions.aggregates import get_latest_non_null, sum_engagement_msec
from dinertrail.functions.clicks import is_click
from dinertrail.functions.ids import parse_bigint
from dinertrail.functions.pages import funnel_step, step_number
from dinertrail.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    utc_date,
)
from dinertrail.operators.reshape import explode_entries, union_by_name
from dinertrail.storage.scratch import materialize

# Matches the labels of the buttons that diners use to choose how to split the bill.
_BILL_CHOICE_PATTERN = "^diner-pay-(?!btn)(.+)"

_MINUTE_BUCKET_BOUNDS = (1, 2, 5, 10, 30)


def _bucket_minutes(minutes: Column) -> Column:
    buckets = [
        when(minutes < bound, f"under {bound:02d} min")
        for bound in _MINUTE_BUCKET_BOUNDS
    ]
    return coalesce(
        *buckets, when(minutes.isNotNull(), f"{_MINUTE_BUCKET_BOUNDS[-1]} min or more")
    )


def _build_order_charts(events: DataFrame, time_zone: str) -> DataFrame:
    bill_choice = nullif(
        regexp_extract("css_path_labeled", _BILL_CHOICE_PATTERN, 1), lit("")
    )
    orders = aggregate_by_order(
        events,
        engagement_msec=sum_engagement_msec(),
        started=F.min("datetime"),
        at_payment=F.min(when(funnel_step() == PAYMENT_PAGE, col("datetime"))),
        furthest=F.max(step_number(FUNNEL_STEPS)),
        visit_no=F.min(parse_bigint("ga_session_number")),
        bill_split=get_latest_non_null(bill_choice),
    )
    local_start = from_utc_timestamp("started", time_zone)
    hour = floor(pmod(unix_micros(local_start), lit(MICROS_PER_DAY)) / MICROS_PER_HOUR)
    charts = {
        "orders_by_day": utc_date(local_start),
        "orders_by_weekday": dayname(utc_date(local_start)),
        "orders_by_hour": lpad(hour.cast("string"), 2, "0"),
        "orders_by_login_method": col("login_status"),
        "orders_by_membership": col("member_type"),
        "orders_by_table_size": col("customer_count"),
        "orders_by_visit": when(col("visit_no") == 1, "first").when(
            col("visit_no") > 1, "returning"
        ),
        "orders_by_bill_split": col("bill_split"),
        "orders_by_furthest_step": get(lit(list(FUNNEL_STEPS)), col("furthest") - 1),
        "orders_by_time_to_payment": _bucket_minutes(
            (unix_micros("at_payment") - unix_micros("started")) / MICROS_PER_MINUTE
        ),
    }
    return compare_segments(orders, charts).withColumnsRenamed(
        {"dimension": "chart", "segment": "category"}
    )


def _build_traffic_charts(events: DataFrame, time_zone: str) -> DataFrame:
    section = regexp_extract("uri", "^[^/?]*", 0)
    day = utc_date(from_utc_timestamp("datetime", time_zone)).cast("string")
    charts = [(lit("traffic_by_section"), section), (lit("traffic_by_day"), day)]
    return (
        events.select(
            VISITOR_ID_COLUMN,
            "event_name",
            "engagement_time_msec",
            explode_entries(charts, "chart", "category"),
        )
        .groupBy("chart", "category")
        .agg(
            count_distinct(VISITOR_ID_COLUMN).alias("visitors"),
            count("*").alias("events"),
            count_if(is_click()).alias("clicks"),
            sum_engagement_msec().alias("engagement_msec"),
        )
    )


def build_chart_tables(events: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return the data for all charts in long format: ``chart``, ``category``, ``measure`` and ``value``.

    Order charts break down outcomes and engagement by order time, diner segment, payment behaviour and funnel
    progress. Traffic charts break down activity by site section and day. A null category means unknown, so every
    chart sums to the total number of orders or events. Days and hours are in ``time_zone``.
    """
    materialized_events = materialize(
        events.drop("page_location", "page_referrer", "css_path")
    )
    tables = [
        _build_order_charts(materialized_events, time_zone),
        _build_traffic_charts(materialized_events, time_zone),
    ]
    unpivoted = union_by_name(
        table.unpivot(["chart", "category"], None, "measure", "value")
        for table in tables
    )
    return unpivoted.withColumn("value", col("value").cast("double"))
