"""Aggregate events into sessions using the tracker's session IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    max_by,
    min_by,
    struct,
)

from dinertrail.config import DEFAULT_SITE, VISITOR_ID_COLUMN, Site
from dinertrail.functions.aggregates import sum_engagement_msec
from dinertrail.functions.clicks import is_click
from dinertrail.functions.pages import is_scan
from dinertrail.functions.times import timeline_sort_keys
from dinertrail.operators.flatten import (
    classify_pages,
    get_declared_params,
    flatten_params,
)


def summarise_sessions(raw: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per on-site session with its time range, activity, order count, and landing and exit pages."""
    params = get_declared_params(
        "page_location", "ga_session_id", "engagement_time_msec", "current_order_id"
    )
    sort_key = struct(*timeline_sort_keys("event_seq"))
    return (
        classify_pages(flatten_params(raw, params, site), site)
        .filter(
            isnotnull(VISITOR_ID_COLUMN) & col("on_site") & isnotnull("ga_session_id")
        )
        .groupBy(VISITOR_ID_COLUMN, "ga_session_id")
        .agg(
            F.min("datetime").alias("started"),
            F.max("datetime").alias("ended"),
            count("*").alias("events"),
            count_if(is_click()).alias("click_count"),
            sum_engagement_msec().alias("engagement_msec"),
            count_distinct("current_order_id").alias("orders"),
            bool_or(is_scan()).alias("scanned"),
            min_by("uri", sort_key).alias("landing_uri"),
            max_by("uri", sort_key).alias("exit_uri"),
        )
    )
