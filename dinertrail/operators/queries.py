"""Predefined queries that run the event operators on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from dinertrail.config import DEFAULT_SITE, VISITOR_ID_COLUMN, Site
from dinertrail.functions.pages import normalize_funnel_page
from dinertrail.operators import (
    cleaning,
    enrichment,
    flatten,
    labelling,
    quality,
    sessions,
    stitching,
)
from dinertrail.sources.tables import read_table


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def _read_click_rules(spark: SparkSession, data_dir: str) -> list[labelling.ClickRule]:
    return labelling.read_rules(read_table(spark, data_dir, "click_rules"))


def flatten_params(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return raw events with their declared parameters flattened into typed columns."""
    param_columns = [param.column for param in flatten.DECLARED_PARAMS]
    flat_df = flatten.flatten_params(_read_raw_events(spark, data_dir), site=site)
    return flat_df.select(
        "event_seq",
        "datetime",
        "event_name",
        VISITOR_ID_COLUMN,
        "user_id",
        "device_category",
        *param_columns,
    )


def params_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each event's parameter map into one row per key."""
    param_map_df = flatten.with_param_map(_read_raw_events(spark, data_dir))
    entries_df = param_map_df.select(
        "event_seq", explode("params").alias("param_key", "value")
    )
    return entries_df.select("event_seq", "param_key", "value.*")


def discover_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which parameter keys and value slots are present or missing in each export."""
    return flatten.discover_params(_read_raw_events(spark, data_dir))


def classify_uri(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each event's on-site flag, page name and normalized funnel page name."""
    flat_df = flatten.flatten_params(
        _read_raw_events(spark, data_dir),
        flatten.get_declared_params("page_location"),
        site,
    )
    classified_df = flatten.classify_pages(flat_df, site)
    return classified_df.select(
        "event_seq",
        "on_site",
        "uri",
        normalize_funnel_page(col("uri")).alias("funnel_uri"),
    )


def stitch_user_id(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each event with its visitor's stitched user ID and login flag."""
    stitched_df = stitching.stitch_user_id(_read_raw_events(spark, data_dir), site)
    return stitched_df.select(
        "event_seq", VISITOR_ID_COLUMN, "user_id", "was_filled", "visit_login_page"
    )


def label_clicks(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each click with its CSS path, matching rule ID and label."""
    labelled_df = labelling.label_clicks(
        labelling.extract_clicks(_read_raw_events(spark, data_dir), site),
        _read_click_rules(spark, data_dir),
    )
    return labelled_df.select("event_seq", "css_path", "rule_id", "css_path_labeled")


def click_rule_coverage(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Report which click rules are applied, shadowed by higher-priority rules or never matched."""
    return labelling.compute_rule_coverage(
        labelling.extract_clicks(_read_raw_events(spark, data_dir), site),
        _read_click_rules(spark, data_dir),
    )


def unlabelled_click_paths(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the CSS paths that match no rule, with their traffic metrics."""
    return labelling.find_unlabelled_paths(
        _read_raw_events(spark, data_dir), _read_click_rules(spark, data_dir), site
    )


def order_engagement_total(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the total engagement for each order in ``order_status``, counting every event once."""
    params = [
        *stitching.STITCHING_PARAMS,
        *flatten.get_declared_params("engagement_time_msec"),
    ]
    audience_df = stitching.prepare_audience(
        _read_raw_events(spark, data_dir), site, params=params
    )
    return enrichment.summarise_order_engagement(
        audience_df, read_table(spark, data_dir, "order_status")
    )


def session_summary(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return one summary row per on-site session."""
    return sessions.summarise_sessions(_read_raw_events(spark, data_dir), site)


def export_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late arrivals, duplicates and missing timestamps for each export."""
    return quality.export_health(_read_raw_events(spark, data_dir))


def order_key_audit(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find order IDs that would be unmatched or cause join fan-out during the load."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("raw_events", "order_status", "order_sessions")
    ]
    return quality.audit_order_keys(*tables, site)


def load_losses(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count the events that each load filter excludes from analysis, per export."""
    return quality.load_losses(
        _read_raw_events(spark, data_dir),
        read_table(spark, data_dir, "order_status"),
        site,
    )


def export_scope_differences(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find events whose results differ between a per-export load and a full load."""
    return quality.export_scope_differences(_read_raw_events(spark, data_dir), site)


def apply_row_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard modifiers to the events of known diners, without requiring a scan."""
    events_df = read_table(spark, data_dir, "warehouse_events")
    cleaned_df = cleaning.clean(
        events_df, cleaning.STANDARD_MODIFIERS, require_scan=False
    )
    return cleaned_df.select(
        "row_id", "datetime", VISITOR_ID_COLUMN, "order_id", "uri", "css_path_labeled"
    )
