"""Approximate aggregations using mergeable, bounded-size sketches, for when an exact result needs too costly a shuffle.

A large table produces too many partial sketches to merge in one task, so the larger sketches are merged in two stages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from dinertrail.analysis.engagement import filter_known_outcomes, get_labelled_clicks
from dinertrail.analysis.profile import classify_columns
from dinertrail.config import FUNNEL_STEPS, VISITOR_ID_COLUMN
from dinertrail.functions.pages import funnel_step
from dinertrail.functions.times import utc_date, week_start
from dinertrail.operators.reshape import explode_entries

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_DISTINCT_PRECISION = 14

# A KLL sketch of this size has a rank error below 0.1%. Unlike percentile_approx, it keeps bigints exact.
_QUANTILE_PRECISION = 8192

# The frequent-items sketch has a maximum count error of 3.5 / capacity, as a fraction of all rows.
_CAPACITY_PER_REPORTED_ITEM = 16

TASKS_PER_MERGE = 512


def _assign_merge_group() -> Column:
    return floor(spark_partition_id() / TASKS_PER_MERGE).alias("merge_group")


def _build_distinct_sketch(column: str) -> Column:
    """Build an HLL sketch. Values are hashed first because the sketch supports few types and ignores empty strings."""
    return hll_sketch_agg(
        when(isnotnull(column), xxhash64(column)), _DISTINCT_PRECISION
    )


def _build_quantile_sketch(column: str) -> Column:
    return kll_sketch_agg_bigint(column, _QUANTILE_PRECISION)


def _estimate_quantile(sketches: Column, probability: float) -> Column:
    return kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint(sketches, _QUANTILE_PRECISION), lit(probability)
    )


def build_daily_reach_sketches(cleaned_events: DataFrame) -> DataFrame:
    """Build an event count and a visitor sketch per day and funnel step, to store for ``estimate_reach_by_period``."""
    return (
        cleaned_events.select(
            utc_date("datetime").alias("day"),
            funnel_step().alias("step"),
            VISITOR_ID_COLUMN,
        )
        .filter(isnotnull("day") & col("step").isin(*FUNNEL_STEPS))
        .groupBy("day", "step")
        .agg(
            count("*").alias("events"),
            _build_distinct_sketch(VISITOR_ID_COLUMN).alias("visitors"),
        )
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Return the event count and estimated distinct visitors for each funnel step by day, week and month."""
    day = col("day")
    periods = [
        (lit("day"), day),
        (lit("week"), week_start(day)),
        (lit("month"), trunc(day, "month")),
    ]
    return (
        sketches.select("*", explode_entries(periods, "grain", "period_start"))
        .groupBy("grain", "period_start", "step")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("visitors"),
        )
    )


def estimate_engagement_quantiles(cleaned_events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 engagement time per label, separately for failed and successful sessions."""
    quantiles = [
        _estimate_quantile(col("sketch"), percentile / 100).alias(f"p{percentile}_msec")
        for percentile in (50, 90, 99)
    ]
    return (
        filter_known_outcomes(get_labelled_clicks(cleaned_events))
        .filter(isnotnull("engagement_time_msec"))
        .groupBy("label", "session_status", _assign_merge_group())
        .agg(
            count("*").alias("clicks"),
            _build_quantile_sketch("engagement_time_msec").alias("sketch"),
        )
        .groupBy("label", "session_status")
        .agg(F.sum("clicks").alias("timed_clicks"), *quantiles)
    )


def build_approx_profile(rows: DataFrame) -> DataFrame:
    """Profile each column: exact non-null and null counts, approximate distinct count and, if numeric, median."""
    partial_aggs = [count("*").alias("rows")]
    column_profiles = []
    for index, (name, kind) in enumerate(classify_columns(rows.schema).items()):
        partial_aggs += [
            count(name).alias(f"filled_{index}"),
            _build_distinct_sketch(name).alias(f"values_{index}"),
        ]
        non_null_count = zeroifnull(F.sum(f"filled_{index}"))
        median = lit(None).cast("bigint")
        if kind == "number":
            partial_aggs.append(_build_quantile_sketch(name).alias(f"ranks_{index}"))
            median = when(
                non_null_count > 0, _estimate_quantile(col(f"ranks_{index}"), 0.5)
            )
        column_profiles.append(
            struct(
                lit(name).alias("column_name"),
                non_null_count.alias("filled"),
                (zeroifnull(F.sum("rows")) - non_null_count).alias("missing"),
                zeroifnull(hll_sketch_estimate(hll_union_agg(f"values_{index}"))).alias(
                    "distinct_count"
                ),
                median.alias("median"),
            )
        )
    partial_df = rows.groupBy(_assign_merge_group()).agg(*partial_aggs)
    return partial_df.agg(array(*column_profiles).alias("columns")).select(
        inline("columns")
    )


def find_frequent_visitors(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every visitor with at least ``min_share`` of the events, and none with less than half that share.

    Each task emits one frequent-items sketch, which avoids a shuffle by visitor.
    """
    share_threshold = 0.75 * min_share
    max_items = math.ceil(2 / min_share)
    capacity = lit(max_items * _CAPACITY_PER_REPORTED_ITEM)
    sketch = call_function("approx_top_k_accumulate", col(VISITOR_ID_COLUMN), capacity)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), capacity)
    top_visitors = call_function("approx_top_k_estimate", col("sketch"), lit(max_items))
    return (
        events.filter(isnotnull(VISITOR_ID_COLUMN))
        .groupBy(_assign_merge_group())
        .agg(sketch.alias("sketch"), count("*").alias("events"))
        # Group by a constant so that input without visitors yields no rows instead of an untyped sketch.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("events").alias("total_events"))
        .select(inline(top_visitors).alias(VISITOR_ID_COLUMN, "events"), "total_events")
        .filter(col("events") >= col("total_events") * share_threshold)
    )
