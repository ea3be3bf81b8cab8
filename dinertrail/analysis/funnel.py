"""Order funnel analysis: code scan, menu view, open tab, payment page, then success or failure.

Functions that take ``events`` expect the uncleaned warehouse table and apply the cleaning rules themselves. They
already group by visitor, so they can identify visitors with a scan event without the join that ``clean`` requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bool_or,
    call_function,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    map_from_entries,
    max_by,
    struct,
    try_divide,
    when,
)

from dinertrail.config import (
    FUNNEL_OUTCOMES,
    FUNNEL_STEPS,
    PAYMENT_PAGE,
    SCAN_EVENT,
    VISITOR_ID_COLUMN,
)
from dinertrail.functions.clicks import normalize_label
from dinertrail.functions.pages import (
    normalize_funnel_page,
    funnel_step,
    is_scan,
    step_number,
)
from dinertrail.functions.times import timeline_sort_keys
from dinertrail.operators.cleaning import filter_known_diners
from dinertrail.operators.ranking import top_rows
from dinertrail.operators.reshape import constant_table, union_by_name
from dinertrail.operators.skew import filter_groups_by_condition, look_up
from dinertrail.storage.scratch import materialize

FUNNEL_STAGES = (*FUNNEL_STEPS, *FUNNEL_OUTCOMES)


def _build_progress_columns(sequence_col: str, outcome: Column) -> list[Column]:
    """Build the ``scanned`` flag, the ``reached`` stage bitmask and the ``ending`` struct used to find the last event."""
    at_payment = funnel_step().eqNullSafe(PAYMENT_PAGE).alias("at_payment")
    event_time, tiebreaker = timeline_sort_keys(sequence_col)
    return [
        is_scan().alias("scanned"),
        call_function("shiftleft", lit(1), step_number(FUNNEL_STAGES)).alias("reached"),
        struct(
            event_time.alias("time"),
            tiebreaker,
            outcome.alias("session_status"),
            at_payment,
        ).alias("ending"),
    ]


def merge_progress(progress: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate progress to one row per combination of visitor and ``extra_group_cols``."""
    return progress.groupBy(VISITOR_ID_COLUMN, *extra_group_cols).agg(
        bool_or("scanned").alias("scanned"),
        bit_or("reached").alias("reached"),
        F.max("ending").alias("ending"),
    )


def compute_visitor_progress(events: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute funnel progress per visitor. Results from separate batches can be combined with ``merge_progress``."""
    diner_events = filter_known_diners(events).filter(isnotnull(VISITOR_ID_COLUMN))
    steps = diner_events.select(
        VISITOR_ID_COLUMN,
        *extra_group_cols,
        *_build_progress_columns("row_id", col("session_status")),
    )
    return merge_progress(steps, *extra_group_cols)


def compute_audience_progress(
    audience: DataFrame, orders: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute visitor progress from unenriched events, avoiding an event-level join to orders.

    Events are pre-aggregated to one row per visitor and order. A row is kept if any record of its order has a known
    diner, and its outcome is the order's maximum session status.
    """
    order_id = col("order_id_filled")
    null_status = lit(None).cast("string")
    events = audience.filter(order_id.isNotNull())
    steps = events.select(
        VISITOR_ID_COLUMN,
        order_id.alias("order_id"),
        *_build_progress_columns("event_seq", null_status),
    )
    statuses = sessions.groupBy("order_id").agg(
        F.max("session_status").alias("outcome")
    )
    outcomes = (
        filter_known_diners(orders)
        .select("order_id")
        .distinct()
        .join(statuses, "order_id", "left")
    )
    matched = look_up(
        materialize(merge_progress(steps, "order_id")),
        outcomes,
        ["order_id"],
        [VISITOR_ID_COLUMN],
        "inner",
    )
    return merge_progress(
        matched.withColumn(
            "ending", col("ending").withField("session_status", col("outcome"))
        )
    )


def _get_payment_outcome() -> Column:
    """Return the lowercased order outcome if the visitor's last event was on a payment page, otherwise null."""
    return when(col("ending.at_payment"), lower("ending.session_status"))


def count_funnel_stages(progress: DataFrame) -> DataFrame:
    """Count visitors with a scan event at each of the six funnel stages, returning ``process`` and ``counts``."""
    counts = [
        (
            count_if(bit_get("reached", lit(bit)) == 1)
            + count_if(_get_payment_outcome() == stage)
        ).alias(stage)
        for bit, stage in enumerate(FUNNEL_STAGES, 1)
    ]
    return (
        progress.filter("scanned").agg(*counts).unpivot([], None, "process", "counts")
    )


def funnel_lines(events: DataFrame) -> DataFrame:
    """Count the visitors who reached each of the six funnel stages, regardless of step order."""
    return count_funnel_stages(compute_visitor_progress(events))


def funnel_report(events: DataFrame) -> DataFrame:
    """Return the six funnel stages with a ``report_rank`` by descending count."""
    return top_rows(
        funnel_lines(events),
        [-col("counts"), col("process")],
        len(FUNNEL_STAGES),
        "report_rank",
    )


def funnel_counts(events: DataFrame) -> DataFrame:
    """Count visitors for every page, and by outcome for visitors whose last event was on a payment page."""
    page_events = events.withColumns(
        {"process": normalize_funnel_page(col("uri")), "is_scan": is_scan()}
    )
    page_progress = materialize(
        compute_visitor_progress(page_events, "process", "is_scan")
    )
    pages = (
        filter_groups_by_condition(
            page_progress, [VISITOR_ID_COLUMN], col("is_scan"), ["process"]
        )
        .filter(col("process") != SCAN_EVENT)
        .select("process", when(col("is_scan"), 0).otherwise(1).alias("counts"))
    )
    scans_and_outcomes = (
        merge_progress(page_progress)
        .filter("scanned")
        .select(
            explode(array(lit(SCAN_EVENT), _get_payment_outcome())).alias("process"),
            lit(1).alias("counts"),
        )
        .filter(isnotnull("process"))
    )
    default_rows = [(stage, 0) for stage in (SCAN_EVENT, *FUNNEL_OUTCOMES)]
    zero_counts = constant_table(
        events.sparkSession, default_rows, "process string, counts bigint"
    )
    return (
        union_by_name([pages, scans_and_outcomes, zero_counts])
        .groupBy("process")
        .agg(F.sum("counts").alias("counts"))
    )


def funnel_attrition(stage_counts: DataFrame) -> DataFrame:
    """Compute conversion and attrition from the previous step. Both outcomes use the payment step as their base."""
    base_stages = (None, *FUNNEL_STEPS, PAYMENT_PAGE)
    counts = col("counts")
    rows = [
        struct(
            lit(stage).alias("process"),
            lit(step_no).alias("step_no"),
            counts[stage].alias("counts"),
            (counts[base_stage] if base_stage else lit(None).cast("bigint")).alias(
                "base_counts"
            ),
        )
        for step_no, (stage, base_stage) in enumerate(
            zip(FUNNEL_STAGES, base_stages), 1
        )
    ]
    conversion_rate = try_divide("counts", "base_counts")
    return (
        stage_counts.agg(
            map_from_entries(collect_list(struct("process", "counts"))).alias("counts")
        )
        .select(inline(array(*rows)))
        .withColumns(
            {
                "share": conversion_rate,
                "attrition": when(
                    col("step_no") <= len(FUNNEL_STEPS), 1 - conversion_rate
                ),
            }
        )
    )


def get_last_events(events: DataFrame) -> DataFrame:
    """Return the last event for each visitor with a scan event. Null timestamps sort last."""
    event_struct = struct(
        "row_id",
        "datetime",
        funnel_step().alias("step"),
        normalize_label(col("css_path_labeled")).alias("label"),
        "session_status",
    )
    return (
        filter_known_diners(events)
        .filter(isnotnull(VISITOR_ID_COLUMN))
        .groupBy(VISITOR_ID_COLUMN)
        .agg(
            bool_or(is_scan()).alias("scanned"),
            max_by(event_struct, struct(*timeline_sort_keys("row_id"))).alias("last"),
        )
        .filter("scanned")
        .select(VISITOR_ID_COLUMN, "last.*")
    )
