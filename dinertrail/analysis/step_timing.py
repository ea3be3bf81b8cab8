"""Ordered funnel analysis: a step counts only once the visitor has completed the previous step.

Like those in ``funnel``, these functions take the stored table and apply the cleaning rules themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    flatten,
    isnotnull,
    lit,
    posexplode,
    unix_micros,
    when,
    zeroifnull,
)

from dinertrail.config import FUNNEL_STEPS, VISITOR_ID_COLUMN
from dinertrail.functions.pages import is_scan, step_number
from dinertrail.functions.times import MICROS_PER_SECOND
from dinertrail.operators.cleaning import filter_known_diners
from dinertrail.operators.ordering import SLICE, SortedGroups
from dinertrail.operators.ranking import exact_quantiles
from dinertrail.operators.reshape import constant_table
from dinertrail.storage.scratch import materialize


def compute_step_times(events: DataFrame) -> DataFrame:
    """Return when each visitor completed each step in order, as epoch microseconds in ``at_1`` to ``at_4``.

    A visitor's next expected step at the start of a time slice depends on earlier slices. Each slice therefore
    computes step times for every possible starting step, giving ten candidate timestamps per slice to merge.
    """
    steps = range(1, len(FUNNEL_STEPS) + 1)
    event_time = col("time")
    step_no = col("step_no")
    step_events = (
        filter_known_diners(events)
        .select(
            VISITOR_ID_COLUMN,
            "row_id",
            is_scan().alias("scanned"),
            unix_micros("datetime").alias("time"),
            step_number(FUNNEL_STEPS).alias("step_no"),
        )
        .filter(isnotnull(VISITOR_ID_COLUMN) & (step_no > 0))
    )
    step_events = SortedGroups(
        step_events, [VISITOR_ID_COLUMN], [event_time, step_no, col("row_id")]
    ).sliced(step_events)
    slice_window = Window.partitionBy(VISITOR_ID_COLUMN, SLICE)

    def candidate_time(start_step: int, step: int) -> Column:
        is_in_order = (
            lit(True)
            if step == start_step
            else event_time >= col(f"from_{start_step}_at_{step - 1}")
        )
        return F.min(when((step_no == step) & is_in_order, event_time)).over(
            slice_window
        )

    candidate_cols = {
        step: [f"from_{start_step}_at_{step}" for start_step in range(1, step + 1)]
        for step in steps
    }
    for step, names in candidate_cols.items():
        step_events = step_events.withColumns(
            {
                name: candidate_time(start_step, step)
                for start_step, name in enumerate(names, 1)
            }
        )
    visitors = (
        step_events.groupBy(
            VISITOR_ID_COLUMN,
            SLICE,
            *[name for names in candidate_cols.values() for name in names],
        )
        .agg(bool_or("scanned").alias("scanned"))
        .groupBy(VISITOR_ID_COLUMN)
        .agg(
            bool_or("scanned").alias("scanned"),
            *[
                flatten(collect_list(array(*names))).alias(f"at_{step}")
                for step, names in candidate_cols.items()
            ],
        )
        .filter("scanned")
        .withColumn("at_1", array_min("at_1"))
    )
    for step in steps[1:]:
        visitors = visitors.withColumn(
            f"at_{step}", expr(f"array_min(filter(at_{step}, t -> t >= at_{step - 1}))")
        )
    return visitors.drop("scanned")


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count the visitors who reached each step in order, with the exact median time since the previous step."""
    numbered_steps = list(enumerate(FUNNEL_STEPS, 1))
    durations = array(
        *[
            col(f"at_{step}") - col(f"at_{max(step - 1, 1)}")
            for step, _ in numbered_steps
        ]
    )
    duration_counts = materialize(
        compute_step_times(events)
        .select(posexplode(durations).alias("index", "wait"))
        .filter(isnotnull("wait"))
        .groupBy((col("index") + 1).alias("step_no"), "wait")
        .agg(count("*").alias("frequency"))
    )
    visitor_counts = duration_counts.groupBy("step_no").agg(
        F.sum("frequency").alias("visitors")
    )
    medians = exact_quantiles(
        duration_counts.filter("step_no > 1"), "step_no", "wait", {"median": 0.5}
    )
    return (
        constant_table(events.sparkSession, numbered_steps, "step_no int, step string")
        .join(visitor_counts, "step_no", "left")
        .join(medians, "step_no", "left")
        .select(
            "step_no",
            "step",
            zeroifnull("visitors").alias("visitors"),
            (col("median") / MICROS_PER_SECOND).alias("median_sec"),
        )
    )
