"""Data quality checks on the load's inputs: event validation, export health and order ID integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    timestamp_micros,
    when,
    zeroifnull,
)

from dinertrail.config import DEFAULT_SITE, VISITOR_ID_COLUMN, Site
from dinertrail.functions.ids import event_fingerprint
from dinertrail.functions.pages import is_scan
from dinertrail.functions.times import utc_date
from dinertrail.operators.audience import is_diner_device
from dinertrail.operators.flatten import get_declared_params, flatten_params
from dinertrail.operators.reshape import union_by_name
from dinertrail.operators.skew import look_up, salted_join, summarise
from dinertrail.operators.stitching import (
    PER_EXPORT,
    STITCHING_PARAMS,
    stitch_flat_events,
    stitch_raw_events,
)
from dinertrail.storage.scratch import materialize


def with_validation_errors(raw: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed validation checks, or null for valid events."""
    location_param, session_param, order_param = get_declared_params(
        "page_location", "ga_session_id", "current_order_id"
    )
    error_conditions = {
        "no_timestamp": isnull("event_timestamp"),
        "no_visitor": isnull(VISITOR_ID_COLUMN),
        "no_params": zeroifnull(array_size("event_params")) == 0,
        "no_location": isnull(location_param.column),
        "no_device": isnull("device_category"),
        "no_session": isnull(session_param.column),
        "bad_order_id": array_contains("event_params.key", order_param.key(site))
        & isnull(order_param.column),
    }
    reasons = concat_ws(
        ",",
        *[when(condition, reason) for reason, condition in error_conditions.items()],
    )
    flat_df = flatten_params(raw, [location_param, session_param, order_param], site)
    return flat_df.select(*raw.columns, nullif(reasons, lit("")).alias("reasons"))


def export_health(raw: DataFrame) -> DataFrame:
    """Count rows, visitors, missing timestamps, late arrivals and duplicates for each export."""
    delay_days = datediff("export_date", utc_date(timestamp_micros("event_timestamp")))
    exports_df = raw.groupBy("source_file").agg(
        count("*").alias("row_count"),
        count_distinct(VISITOR_ID_COLUMN).alias("visitors"),
        count_if(isnull("event_timestamp")).alias("untimed_rows"),
        count_if(delay_days > 0).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
    first_deliveries_df = (
        raw.groupBy(event_fingerprint())
        .agg(min_by("source_file", "event_seq").alias("source_file"))
        .groupBy("source_file")
        .agg(count("*").alias("first_deliveries"))
    )
    duplicate_count = (col("row_count") - zeroifnull("first_deliveries")).alias(
        "repeated_rows"
    )
    return exports_df.join(first_deliveries_df, "source_file", "left").select(
        *exports_df.columns, duplicate_count
    )


def audit_order_keys(
    raw: DataFrame, orders: DataFrame, sessions: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find order IDs that would be unmatched, cause fan-out or lack a session outcome in the load's joins."""
    events_df = flatten_params(
        raw, get_declared_params("current_order_id"), site
    ).withColumnRenamed("current_order_id", "order_id")
    tables = {"status_rows": orders, "session_rows": sessions, "event_rows": events_df}
    counts_df = (
        union_by_name(
            df.select("order_id", lit(True).alias(name)) for name, df in tables.items()
        )
        .filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(*[count(name).alias(name) for name in tables])
    )
    status_count = col("status_rows")
    session_count = col("session_rows")
    fan_out = when(status_count == 0, 1).otherwise(
        status_count * greatest(session_count, lit(1))
    )
    problem = (
        when(status_count == 0, "no_order")
        .when(fan_out > 1, "repeated")
        .when(session_count == 0, "no_session")
    )
    return counts_df.withColumns({"fan_out": fan_out, "problem": problem}).filter(
        isnotnull("problem")
    )


def load_losses(
    raw: DataFrame, orders: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count each export's events by ``fate``: the first filter that excludes them from analysis, or ``usable``."""
    load_drop_reason = (
        when(~col("on_site"), "off_site")
        .when(isnull(VISITOR_ID_COLUMN), "no_visitor")
        .when(~is_diner_device(site).eqNullSafe(True), "other_device")
        .when(~col("in_audience"), "not_a_diner")
        .when(isnull("order_id_filled"), "no_order_id")
    )
    counts_df = materialize(
        stitch_raw_events(raw, site, params=STITCHING_PARAMS)
        .groupBy(
            "source_file",
            VISITOR_ID_COLUMN,
            load_drop_reason.alias("fate"),
            col("order_id_filled").alias("order_id"),
        )
        .agg(count("*").alias("events"), bool_or(is_scan()).alias("has_scan"))
    )
    membership_df = orders.groupBy("order_id").agg(
        bool_or(isnotnull("member_type")).alias("is_known")
    )
    join_drop_reason = when(isnull("is_known"), "unlisted_order").when(
        ~col("is_known"), "unknown_membership"
    )
    joined_df = look_up(
        counts_df, membership_df, ["order_id"], ["source_file", VISITOR_ID_COLUMN]
    )
    joined_df = materialize(
        joined_df.withColumn("fate", coalesce("fate", join_drop_reason))
    )
    # A visitor qualifies only if one of their scan events passed all the earlier filters.
    visitors_df = summarise(
        joined_df,
        [VISITOR_ID_COLUMN],
        scanned=bool_or(col("has_scan") & isnull("fate")),
    )
    return (
        salted_join(
            joined_df, visitors_df, [VISITOR_ID_COLUMN], ["source_file", "order_id"]
        )
        .groupBy(
            "source_file",
            coalesce("fate", when(~col("scanned"), "no_scan"), lit("usable")).alias(
                "fate"
            ),
        )
        .agg(F.sum("events").alias("events"))
        .withColumn(
            "share",
            col("events") / F.sum("events").over(Window.partitionBy("source_file")),
        )
    )


def export_scope_differences(raw: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Find events whose order ID or audience membership changes when each export is loaded separately."""
    input_columns = [
        "event_seq",
        "source_file",
        "datetime",
        "event_name",
        VISITOR_ID_COLUMN,
        "user_id",
        "device_category",
    ]
    full_load_df = stitch_raw_events(raw, site, params=STITCHING_PARAMS).select(
        *input_columns,
        *[param.column for param in STITCHING_PARAMS],
        col("order_id_filled").alias("whole_order_id"),
        col("in_audience").alias("whole_kept"),
    )
    return (
        stitch_flat_events(materialize(full_load_df), site, PER_EXPORT)
        .withColumnsRenamed(
            {"order_id_filled": "file_order_id", "in_audience": "file_kept"}
        )
        .filter(
            "on_site AND NOT (whole_order_id <=> file_order_id AND whole_kept = file_kept)"
        )
        .select(
            "event_seq",
            "source_file",
            "whole_order_id",
            "file_order_id",
            "whole_kept",
            "file_kept",
        )
    )
