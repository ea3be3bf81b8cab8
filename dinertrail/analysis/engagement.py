"""Engagement time by clicked element. All functions take cleaned events, and averages ignore null engagement times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    struct,
    when,
)

from dinertrail.config import FAILED, SCROLLING_LABEL, SUCCESS
from dinertrail.functions.clicks import is_transition, shorten_label
from dinertrail.operators.ranking import top_rows_per_group
from dinertrail.storage.scratch import materialize


def get_labelled_clicks(events: DataFrame) -> DataFrame:
    """Return events that have a click label, with the label column renamed to ``label``."""
    return events.withColumnRenamed("css_path_labeled", "label").filter(
        isnotnull("label")
    )


def transition_clicks(events: DataFrame) -> DataFrame:
    """Return labelled clicks on buttons that navigate to another page."""
    return get_labelled_clicks(events).filter(is_transition(col("label")))


def filter_known_outcomes(df: DataFrame) -> DataFrame:
    """Filter to the two comparison cohorts: failed and successful sessions."""
    return df.filter(col("session_status").isin(FAILED, SUCCESS))


def when_in_cohort(status: str, value: Column | str) -> Column:
    """Return ``value`` for rows in the given cohort and null otherwise, for conditional aggregation."""
    return when(
        col("session_status") == status, col(value) if isinstance(value, str) else value
    )


def compute_label_statistics(clicks: DataFrame) -> DataFrame:
    """Compute click counts and mean engagement per label, overall and by cohort, in a single pass."""
    return clicks.groupBy("label").agg(
        count("*").alias("click_count"),
        count("engagement_time_msec").alias("timed_clicks"),
        avg("engagement_time_msec").alias("mean_msec"),
        avg(when_in_cohort(FAILED, "engagement_time_msec")).alias("failed_msec"),
        avg(when_in_cohort(SUCCESS, "engagement_time_msec")).alias("success_msec"),
        count(when_in_cohort(FAILED, "label")).alias("failed_clicks"),
    )


def engagement_by_label(events: DataFrame) -> DataFrame:
    """Compute mean engagement per clicked element, overall and for failed sessions."""
    return compute_label_statistics(get_labelled_clicks(events)).drop(
        "success_msec", "failed_clicks"
    )


def compare_transition_engagement(events: DataFrame) -> DataFrame:
    """Compare mean engagement of failed and successful sessions per transition button, and flag the largest gap."""
    failed_mean = col("failed_msec")
    success_mean = col("success_msec")
    label = col("label")
    button_stats = materialize(
        compute_label_statistics(transition_clicks(events)).select(
            label,
            shorten_label(label).alias("short_label"),
            "click_count",
            "mean_msec",
            failed_mean,
            success_mean,
            (failed_mean > success_mean).alias("failed_slower"),
            F.abs(failed_mean - success_mean).alias("gap_msec"),
        )
    )
    largest_gap_label = (
        button_stats.filter(isnotnull("gap_msec"))
        .orderBy(desc("gap_msec"), label)
        .select(label)
        .limit(1)
    )
    return button_stats.withColumn(
        "is_largest_gap", label.eqNullSafe(largest_gap_label.scalar())
    )


def rank_labels(
    events: DataFrame, top_n: int = 20, focus_label: str = SCROLLING_LABEL
) -> DataFrame:
    """Return the ``top_n`` labels by mean engagement, overall and for failed sessions, with zero-based ranks.

    ``focus_label`` is included regardless of its rank and flagged as ``is_scrolling``. Its rank is computed by
    counting higher-ranked labels, which avoids sorting the long tail of labels.
    """
    label_means = materialize(
        compute_label_statistics(get_labelled_clicks(events))
        .withColumnsRenamed({"mean_msec": "all", "failed_msec": "failed"})
        .unpivot(["label", "failed_clicks"], ["all", "failed"], "cohort", "mean_msec")
        .filter("cohort = 'all' OR failed_clicks > 0")
        .drop("failed_clicks")
    )
    sort_cols = [isnull("mean_msec"), -col("mean_msec"), col("label")]
    sort_key = struct(*sort_cols)
    # Both broadcast tables have one row for each of the two cohorts.
    focus_rows = label_means.filter(col("label") == focus_label)
    cohort_counts = (
        label_means.join(
            broadcast(focus_rows.select("cohort", sort_key.alias("focus"))),
            "cohort",
            "left",
        )
        .groupBy("cohort")
        .agg(
            count("*").alias("label_count"),
            count_if(sort_key < col("focus")).alias("ahead_of_focus"),
        )
    )
    top_labels = top_rows_per_group(
        label_means, ["cohort"], sort_cols, top_n, "place"
    ).filter(col("label") != focus_label)
    return (
        top_labels.unionByName(focus_rows, allowMissingColumns=True)
        .join(broadcast(cohort_counts), "cohort")
        .select(
            "cohort",
            "label",
            coalesce(col("place") - 1, "ahead_of_focus").alias("label_rank"),
            "mean_msec",
            (col("mean_msec") / 1000).alias("mean_sec"),
            "label_count",
            (col("label") == focus_label).alias("is_scrolling"),
        )
    )
