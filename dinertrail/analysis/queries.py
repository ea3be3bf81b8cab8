"""Predefined analysis queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinertrail.analysis import (
    alerts,
    associations,
    bootstrap,
    charts,
    customers,
    engagement,
    exploration,
    funnel,
    journeys,
    outcomes,
    scrolling_model,
    sequences,
    significance,
    sketches,
    step_timing,
)
from dinertrail.analysis.profile import TableProfile, classify_columns
from dinertrail.config import VISITOR_ID_COLUMN
from dinertrail.operators.cleaning import clean
from dinertrail.schemas import ENRICHED_EVENT
from dinertrail.sources.tables import read_table
from dinertrail.storage.scratch import materialize

_NUMERIC_COLUMNS = ("customer_count", "engagement_msec_total", "engagement_time_msec")
_CATEGORICAL_COLUMNS = (
    "event_name",
    "order_status",
    "login_status",
    "session_status",
    "member_type",
    "store_id",
    "uri",
    "css_path_labeled",
)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_events")


def _load_cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(_read_events(spark, data_dir))


def _load_transition_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return significance.get_transition_observations(
        _load_cleaned_events(spark, data_dir)
    )


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors per page, and by outcome for visitors whose last event was on a payment page."""
    return funnel.funnel_counts(_read_events(spark, data_dir))


def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six order funnel stages by visitor count."""
    return funnel.funnel_report(_read_events(spark, data_dir))


def funnel_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the visitor drop-off rate between funnel steps."""
    return funnel.funnel_attrition(funnel.funnel_lines(_read_events(spark, data_dir)))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors who complete the funnel steps in order, and measure the duration of each step."""
    return step_timing.ordered_funnel(_read_events(spark, data_dir))


def last_event_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last event for each visitor."""
    return funnel.get_last_events(_read_events(spark, data_dir))


def engagement_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean engagement time per clicked element."""
    return engagement.engagement_by_label(_load_cleaned_events(spark, data_dir))


def transition_engagement_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare engagement between failed and successful sessions for each page-transition button."""
    return engagement.compare_transition_engagement(
        _load_cleaned_events(spark, data_dir)
    )


def sample_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 3,000 transition clicks per outcome."""
    return significance.sample_per_cohort(
        _load_transition_observations(spark, data_dir)
    )


def transition_ttest_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sided t-test on the output of ``sample_per_cohort``."""
    return significance.run_ttest(sample_per_cohort(spark, data_dir)).drop("p_greater")


def transition_ttest_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two-sided and one-sided t-tests on all transition clicks."""
    return significance.run_ttest(_load_transition_observations(spark, data_dir))


def transition_ttest_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transition t-test with orders, rather than clicks, as the independent units."""
    return significance.run_order_clustered_ttest(_load_cleaned_events(spark, data_dir))


def transition_rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare transition engagement between outcomes with a rank-sum test, which is robust to outliers."""
    return significance.run_rank_sum_test(
        _load_transition_observations(spark, data_dir)
    )


def label_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test for each clicked element, controlling the false discovery rate."""
    return significance.run_label_ttests(_load_cleaned_events(spark, data_dir))


def bootstrap_engagement_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each transition button's difference in mean engagement."""
    return bootstrap.bootstrap_mean_differences(_load_cleaned_events(spark, data_dir))


def visitors_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visitors per session status."""
    return outcomes.visitors_by_status(_load_cleaned_events(spark, data_dir))


def outcomes_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates by membership, login method, party size and store."""
    return outcomes.outcomes_by_segment(_load_cleaned_events(spark, data_dir))


def abandonment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by last clicked element, with each element's share of all failures."""
    return outcomes.abandonment_points(_load_cleaned_events(spark, data_dir))


def store_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each store's daily failures against its trailing four-week baseline."""
    return alerts.detect_store_failure_spikes(_load_cleaned_events(spark, data_dir))


def recurring_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers, flagging those who returned with a different visitor ID."""
    return customers.recurring_customers(_load_cleaned_events(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new customers."""
    return customers.compute_weekly_retention(_load_cleaned_events(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitor IDs that are linked by shared customers."""
    return customers.cluster_visitor_ids(_read_events(spark, data_dir))


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and exits."""
    return journeys.page_flow(_read_events(spark, data_dir))


def top_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common order journeys with their outcome counts."""
    return journeys.get_top_journeys(_read_events(spark, data_dir))


def click_success_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of order success after each clicked element."""
    return journeys.compute_click_success_probability(_read_events(spark, data_dir))


def frequent_click_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find click patterns that occur in at least 5% of failed orders."""
    return sequences.frequent_click_sequences(_read_events(spark, data_dir))


def scrolling_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of order failure on scrolling time and click activity."""
    return scrolling_model.scrolling_failure_model(
        _load_cleaned_events(spark, data_dir)
    )


def client_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data tables for the site owner's charts."""
    return charts.build_chart_tables(_load_cleaned_events(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct visitors, pages, labels and statuses in the cleaned events, including nulls."""
    projected = _load_cleaned_events(spark, data_dir).select(
        VISITOR_ID_COLUMN, "uri", "css_path_labeled", "session_status"
    )
    return projected.unpivot([], None, "column_name", "column_value").distinct()


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each column of the cleaned events."""
    return TableProfile(_load_cleaned_events(spark, data_dir).drop("row_id")).summary()


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values in each text column of the cleaned events."""
    text_cols = [
        name
        for name, kind in classify_columns(ENRICHED_EVENT).items()
        if kind == "text"
    ]
    return TableProfile(
        _load_cleaned_events(spark, data_dir).select(*text_cols)
    ).top_values()


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin histograms for the numeric columns of the cleaned events."""
    return TableProfile(
        _load_cleaned_events(spark, data_dir).select(*_NUMERIC_COLUMNS)
    ).histograms(_NUMERIC_COLUMNS)


def profile_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure association strength among the numeric and categorical columns of the cleaned events."""
    return associations.compute_associations(
        _load_cleaned_events(spark, data_dir), _NUMERIC_COLUMNS, _CATEGORICAL_COLUMNS
    )


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploratory report for the cleaned events, with a section per column based on its inferred role."""
    return exploration.exploratory_report(
        materialize(_load_cleaned_events(spark, data_dir).drop("row_id"))
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate engagement time quantiles per clicked element and outcome."""
    return sketches.estimate_engagement_quantiles(_load_cleaned_events(spark, data_dir))


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate profile of the uncleaned warehouse table in a single pass."""
    return sketches.build_approx_profile(_read_events(spark, data_dir).drop("row_id"))


def approx_heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency visitor IDs in the raw events, which indicate shared IDs or automated traffic."""
    return sketches.find_frequent_visitors(read_table(spark, data_dir, "raw_events"))
