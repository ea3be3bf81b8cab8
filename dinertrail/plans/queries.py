"""Query entry points that run the jobs against a directory of Parquet tables.

Each call writes its tables to a new path in the cluster's shared scratch directory. To set the output path, call the
underlying job directly.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull

from dinertrail.config import DEFAULT_SITE, VISITOR_ID_COLUMN, Site
from dinertrail.operators import stitching
from dinertrail.operators.labelling import read_rules
from dinertrail.operators.reshape import union_by_name
from dinertrail.plans import batch_load, maintenance, reporting, studies
from dinertrail.plans.batch_load import Lookups
from dinertrail.plans.held_events import HeldEventStore
from dinertrail.plans.staged_load import StagedLoad
from dinertrail.schemas import ENRICHED_EVENT, WAREHOUSE_EVENTS
from dinertrail.sources.tables import read_table
from dinertrail.sources.typed_csv import export_csv, read_csv
from dinertrail.storage.loads import publish
from dinertrail.storage.scratch import new_scratch_path
from dinertrail.storage.warehouse import EVENT_DATE, Warehouse


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def _read_warehouse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_events")


def _read_listings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_status"), read_table(
        spark, data_dir, "order_sessions"
    )


def _create_repairer(spark: SparkSession, data_dir: str) -> maintenance.Repairs:
    return maintenance.Repairs(
        _read_warehouse_events(spark, data_dir), new_scratch_path(spark, "repaired")
    )


def prepare_events(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Run stage one on all exports together and return the output saved for stage two."""
    return publish(
        stitching.prepare_events(_read_raw_events(spark, data_dir), site),
        new_scratch_path(spark, "prepared"),
    )


def select_audience(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Save the full output of stage two for stage three and return its main columns."""
    return publish(
        stitching.prepare_audience(_read_raw_events(spark, data_dir), site),
        new_scratch_path(spark, "audience"),
    ).select(
        "event_seq",
        "datetime",
        "event_name",
        VISITOR_ID_COLUMN,
        "user_id",
        "device_category",
        "uri",
        "ga_session_id",
        "engagement_time_msec",
        "order_id_filled",
    )


def enrich_events(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Run all three stages on all exports together."""
    return batch_load.transform(
        _read_raw_events(spark, data_dir), Lookups.read(spark, data_dir), site
    ).drop("source_file")


def etl_end_to_end(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Batch load all exports into a new warehouse table and return its rows."""
    warehouse = Warehouse.fresh(spark)
    batch_load.load_all(
        _read_raw_events(spark, data_dir),
        Lookups.read(spark, data_dir),
        warehouse,
        site,
    )
    return warehouse.read().select(
        "event_seq", "source_file", EVENT_DATE, *ENRICHED_EVENT.names
    )


def etl_staged_resume(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Pause a load after stage two, resume it, and return row counts per export and stage."""
    raw_events = _read_raw_events(spark, data_dir)
    stages_dir = new_scratch_path(spark, "stages")
    StagedLoad(spark, stages_dir, site).run(raw_events, until="audience")
    resumed_load = StagedLoad(spark, stages_dir, site)
    resumed_load.run(raw_events, Lookups.read(spark, data_dir))
    return resumed_load.account(raw_events)


def load_and_report(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Load a new warehouse table week by week against the merged orders and return the funnel after each load."""
    raw_events = _read_raw_events(spark, data_dir)
    lookups = Lookups.read(spark, data_dir)
    return reporting.load_weekly(
        raw_events,
        lookups,
        Warehouse.fresh(spark),
        new_scratch_path(spark, "reports"),
        site,
    )


def hold_unmatched_events(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return how long each event was held before its order appeared in a snapshot.

    Uses two runs: one up to the midpoint of the export dates and one for the remainder.
    """
    raw_events = _read_raw_events(spark, data_dir)
    orders = read_table(spark, data_dir, "order_status")
    bounds = [
        *raw_events.agg(F.min("export_date"), F.max("export_date")).first(),
        *orders.agg(F.max("snapshot_date")).first(),
    ]
    first_export, last_export, last_snapshot = (
        bound or datetime.date.min for bound in bounds
    )
    held_store = HeldEventStore(spark, new_scratch_path(spark, "waiting"), site)
    for cutoff_date in (
        first_export + (last_export - first_export) / 2,
        max(last_export, last_snapshot),
    ):
        held_store.run(raw_events, orders, cutoff_date)
    return union_by_name(
        [held_store.released().filter(isnotnull("order_id_filled")), held_store.held()]
    ).select(
        "event_seq",
        "source_file",
        "export_date",
        col("order_id_filled").alias("order_id"),
        "released_on",
        datediff("released_on", "export_date").alias("wait_days"),
        "listing_date",
        "customer_id",
        "order_status",
        "member_type",
    )


def raw_to_funnel(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute the six-stage order funnel from raw exports."""
    return batch_load.raw_to_funnel(
        _read_raw_events(spark, data_dir), *_read_listings(spark, data_dir), site
    )


def validate_events(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the quarantined raw events with their rejection reasons."""
    _, quarantined = maintenance.quarantine_events(
        _read_raw_events(spark, data_dir), new_scratch_path(spark, "validated"), site
    )
    return quarantined.select("event_seq", "source_file", "reasons")


def flatten_discovered_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an event table with one column per discovered parameter and return its columns."""
    return maintenance.write_discovered_table(
        _read_raw_events(spark, data_dir), new_scratch_path(spark, "wide_events")
    )


def upsert_order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the historical snapshots, then the latest one, and return the current row for each order."""
    orders, sessions = _read_listings(spark, data_dir)
    is_latest = col("snapshot_date").eqNullSafe(
        orders.agg(F.max("snapshot_date")).first()[0]
    )
    order_store = maintenance.OrderStateStore(spark, new_scratch_path(spark, "orders"))
    order_store.merge(orders.filter(~is_latest), sessions.filter(~is_latest))
    return order_store.merge(orders.filter(is_latest), sessions.filter(is_latest))


def merge_late_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest session extracts and return the outcome of every stored event."""
    merged = _create_repairer(spark, data_dir).merge_late_outcomes(
        read_table(spark, data_dir, "order_sessions")
    )
    return merged.select(
        "row_id", "order_id", "session_status", "customer_count", "changed"
    )


def dedupe_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the warehouse rows and return each remaining row with its original number of copies."""
    deduplicated = _create_repairer(spark, data_dir).remove_copies()
    return deduplicated.select(
        "row_id", "datetime", "event_name", VISITOR_ID_COLUMN, "order_id", "copies"
    )


def relabel_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored clicks whose label changes under the current rules."""
    return _create_repairer(spark, data_dir).relabel(
        read_rules(read_table(spark, data_dir, "click_rules"))
    )


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append monthly loads to a new warehouse table, replay the last load, and return the daily totals."""
    warehouse = Warehouse.fresh(spark)
    events = _read_warehouse_events(spark, data_dir)
    load_id = maintenance.monthly_load_id()
    if appended_ids := warehouse.append_each(events, load_id):
        warehouse.append(events.filter(load_id == appended_ids[-1]), appended_ids[-1])
    return maintenance.compute_daily_totals(warehouse)


def typed_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse table as CSV and read it back with the declared schema, as an analyst would."""
    return read_csv(
        spark,
        export_csv(
            _read_warehouse_events(spark, data_dir), new_scratch_path(spark, "csv")
        ),
        WAREHOUSE_EVENTS,
    )


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned, numbered events as CSV and return them."""
    return studies.export_clean_events(
        _read_warehouse_events(spark, data_dir), new_scratch_path(spark, "clean_events")
    )


def transition_button_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics of the page-transition button study."""
    return studies.transition_button_study(
        _read_warehouse_events(spark, data_dir),
        new_scratch_path(spark, "transition_study"),
    )


def scrolling_time_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 elements by mean engagement and the rank of menu scrolling."""
    return studies.scrolling_time_study(_read_warehouse_events(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table, aggregated by day and store with subtotals."""
    return studies.refresh_dashboard(
        _read_warehouse_events(spark, data_dir), new_scratch_path(spark, "dashboard")
    )


def approx_funnel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per funnel step by day, week and month."""
    return studies.funnel_reach_study(
        _read_warehouse_events(spark, data_dir),
        new_scratch_path(spark, "reach_sketches"),
    )


def predict_order_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of every order with a known outcome."""
    return studies.failure_prediction_study(
        _read_warehouse_events(spark, data_dir),
        new_scratch_path(spark, "failure_model"),
    )


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's activity features and behaviour segment."""
    return studies.segmentation_study(
        _read_warehouse_events(spark, data_dir), new_scratch_path(spark, "segments")
    )
