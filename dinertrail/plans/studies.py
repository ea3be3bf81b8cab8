"""Analysis jobs that read the warehouse table and write their results to a report directory as versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from dinertrail.analysis import (
    engagement,
    failure_prediction,
    funnel,
    segments,
    significance,
    sketches,
)
from dinertrail.analysis.customers import recurring_customers
from dinertrail.analysis.dashboard import STEP_COLUMNS, build_dashboard_table
from dinertrail.analysis.outcomes import visitors_by_status
from dinertrail.analysis.profile import TableProfile
from dinertrail.config import SCROLLING_LABEL
from dinertrail.operators.cleaning import clean, clean_timelines
from dinertrail.schemas import ENRICHED_EVENT
from dinertrail.session import run_concurrently
from dinertrail.sources.typed_csv import export_csv
from dinertrail.storage.loads import publish
from dinertrail.storage.scratch import materialize


def export_clean_events(events: DataFrame, output_dir: str) -> DataFrame:
    """Clean the warehouse table, export it as CSV in timeline order, and return the cleaned rows."""
    export_csv(clean_timelines(events, keep_sorted=True), output_dir)
    return clean_timelines(events)


def transition_button_study(
    events: DataFrame, report_dir: str, seed: int = 0
) -> DataFrame:
    """Test whether diners with failed orders take longer between pages, and return one row of headline metrics.

    Writes the cleaned events as CSV, the funnel, the transition button comparison and its t-test, visitors by status,
    recurring customers and a column profile to ``report_dir``. The headline metrics are derived from those outputs.
    """
    cleaned_events = materialize(clean_timelines(events))
    sample = significance.sample_per_cohort(
        significance.get_transition_observations(cleaned_events), seed=seed
    )
    analyses = {
        "funnel_counts": lambda: funnel.funnel_counts(cleaned_events),
        "funnel_report": lambda: funnel.funnel_report(cleaned_events),
        "transition_engagement_gap": lambda: engagement.compare_transition_engagement(
            cleaned_events
        ),
        "transition_ttest_sampled": lambda: significance.run_ttest(sample).drop(
            "p_greater"
        ),
        "visitors_by_status": lambda: visitors_by_status(cleaned_events),
        "recurring_customers": lambda: recurring_customers(cleaned_events),
        "profile_columns": lambda: TableProfile(
            cleaned_events.select(*ENRICHED_EVENT.names)
        ).summary(),
    }

    def publish_analysis(name: str) -> DataFrame:
        return publish(analyses[name](), f"{report_dir}/{name}")

    export_csv(clean_timelines(events, keep_sorted=True), f"{report_dir}/clean_events")
    published_tables = run_concurrently(events.sparkSession, publish_analysis, analyses)
    return publish(
        _headline(cleaned_events, dict(zip(analyses, published_tables))),
        f"{report_dir}/headline",
    )


def _headline(cleaned_events: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    stages = {**STEP_COLUMNS, "succeeded": "success", "failed": "failed"}
    stage_counts = [
        F.max(when(col("process") == stage, col("counts"))).alias(name)
        for name, stage in stages.items()
    ]
    is_largest_gap = col("is_largest_gap")
    button_metrics = struct(
        count("*").alias("buttons"),
        count_if("failed_slower").alias("slower_buttons"),
        F.max(when(is_largest_gap, col("label"))).alias("largest_gap_label"),
        F.max(when(is_largest_gap, col("gap_msec") / 1000)).alias("largest_gap_sec"),
    )
    return (
        tables["transition_ttest_sampled"]
        .withColumns(
            {
                "clean_rows": cleaned_events.agg(count("*")).scalar(),
                "lines": tables["funnel_report"].agg(struct(*stage_counts)).scalar(),
                "gaps": tables["transition_engagement_gap"]
                .agg(button_metrics)
                .scalar(),
                "recurring": tables["recurring_customers"]
                .agg(count_if("is_recurring"))
                .scalar(),
            }
        )
        .select(
            "clean_rows", "lines.*", "gaps.*", "recurring", "p_value", "reject_null"
        )
    )


def scrolling_time_study(
    events: DataFrame, top_n: int = 20, label: str = SCROLLING_LABEL
) -> DataFrame:
    """Rank elements by engagement time, overall and in failed sessions, and report the rank of ``label``."""
    return engagement.rank_labels(clean(events), top_n, label)


def refresh_dashboard(events: DataFrame, output_dir: str) -> DataFrame:
    """Replace the dashboard table. If the write fails, the dashboard keeps reading the previous version."""
    return publish(build_dashboard_table(clean(events)), output_dir)


def funnel_reach_study(events: DataFrame, sketch_dir: str) -> DataFrame:
    """Store a small sketch per day and funnel step, and estimate daily, weekly and monthly reach from the sketches."""
    return sketches.estimate_reach_by_period(
        publish(sketches.build_daily_reach_sketches(clean(events)), sketch_dir)
    )


def failure_prediction_study(events: DataFrame, report_dir: str) -> DataFrame:
    """Score every order with a known outcome, and save the model and holdout metrics to a new report directory."""
    predictions = failure_prediction.predict_failures(
        clean(events), f"{report_dir}/model"
    )
    scores = publish(predictions, f"{report_dir}/scores")
    publish(
        failure_prediction.held_out_quality(scores), f"{report_dir}/held_out_quality"
    )
    return scores


def segmentation_study(events: DataFrame, model_dir: str) -> DataFrame:
    """Assign each visitor to a behaviour segment, and save the scaling parameters and centroids for new visitors."""
    visitor_features = materialize(segments.build_visitor_features(clean(events)))
    return segments.assign_segments(
        visitor_features, publish(segments.fit_segments(visitor_features), model_dir)
    )
