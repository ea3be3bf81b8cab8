"""Diner journey analysis. Each analysis takes the uncleaned warehouse table and applies the cleaning rules itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    sort_array,
    split,
    struct,
    transform,
)

from dinertrail.analysis.engagement import filter_known_outcomes
from dinertrail.analysis.outcomes import count_outcomes
from dinertrail.config import FUNNEL_STEPS, SUCCESS, VISITOR_ID_COLUMN
from dinertrail.functions.pages import funnel_step, is_scan
from dinertrail.functions.times import timeline_sort_keys
from dinertrail.operators.absorption import DENSE_STATES, win_probabilities
from dinertrail.operators.cleaning import clean, filter_known_diners, visitor_timelines
from dinertrail.operators.ordering import (
    SLICE,
    SlicedWindowFunction,
    SortedGroups,
    lead,
    group_max,
    row_number,
)
from dinertrail.operators.ranking import top_rows
from dinertrail.operators.skew import salted_join, summarise
from dinertrail.storage.scratch import materialize

# Journeys are encoded as one digit per step: its index in this list. The names are sorted and none is a prefix of
# another, so encoded and decoded journeys have the same sort order.
JOURNEY_STEPS = sorted((*FUNNEL_STEPS, "auth"))

# Routes are aggregated in chunks of at most this many steps.
STEPS_PER_PIECE = 10_000


def page_flow(events: DataFrame) -> DataFrame:
    """Count transitions between different steps. A null ``to_step`` represents an exit."""
    steps = (
        filter_known_diners(events)
        .withColumn("from_step", funnel_step())
        .dropna(subset=[VISITOR_ID_COLUMN, "from_step"])
    )
    transitions = materialize(
        visitor_timelines(events)
        .with_folds(steps, to_step=lead(col("from_step")), scanned=group_max(is_scan()))
        .filter("scanned AND NOT from_step <=> to_step")
        .groupBy("from_step", "to_step")
        .agg(
            count("*").alias("moves"),
            count_distinct(VISITOR_ID_COLUMN).alias("visitors"),
        )
    )
    totals = summarise(transitions, ["from_step"], all_moves=F.sum("moves"))
    with_totals = salted_join(transitions, totals, ["from_step"], ["to_step"])
    return with_totals.withColumn("share", col("moves") / col("all_moves")).drop(
        "all_moves"
    )


class OrderSequences:
    """Per-order chronological sequences of an expression's non-null values, such as click labels."""

    def __init__(self, events: DataFrame, item: Column):
        def select_items(df: DataFrame) -> DataFrame:
            projected = df.select(
                "order_id", "row_id", "datetime", "session_status", item.alias("item")
            )
            return projected.filter(isnotnull("order_id"))

        self._rows = select_items(clean(events))
        # Rows with a null item can still determine the order's outcome, so keep them and sort them last.
        sort_keys = [isnull("item"), *timeline_sort_keys("row_id")]
        self.groups = SortedGroups(
            select_items(filter_known_diners(events)), ["order_id"], sort_keys
        )

    def rows(self, **window_funcs: SlicedWindowFunction) -> DataFrame:
        """Return cleaned rows with ``item``, the window function results and the order outcome as ``session_status``."""
        latest_record = group_max(struct("row_id", "session_status"))
        windowed = self.groups.with_folds(
            self.groups.sliced(self._rows), last_loaded=latest_record, **window_funcs
        )
        return windowed.withColumn(
            "session_status", col("last_loaded.session_status")
        ).drop("last_loaded")


def get_top_journeys(events: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the ``top_n`` most common routes through the funnel pages, with order counts by outcome."""
    step_to_digit = create_map(
        *[
            lit(part)
            for index, step in enumerate(JOURNEY_STEPS)
            for part in (step, str(index))
        ]
    )
    sequences = OrderSequences(events, step_to_digit[funnel_step()])
    chunks = (
        sequences.rows(place=row_number(), next_item=lead(col("item")))
        .filter("NOT item <=> next_item")
        .groupBy(
            "order_id",
            "session_status",
            SLICE,
            floor(col("place") / STEPS_PER_PIECE).alias("piece_no"),
        )
        .agg(_concat_in_order("item").alias("piece"), F.min("place").alias("place"))
    )
    if sequences.groups.has_large:
        chunks = _prune_large_orders(
            materialize(chunks), sequences.groups.is_large, top_n
        )
    step_names = transform(
        split("route", ""), lambda digit: lit(JOURNEY_STEPS)[digit.cast("int")]
    )
    return top_rows(
        _count_routes(chunks), [-col("orders"), col("route")], top_n, "journey_rank"
    ).select(
        array_join(step_names, ">").alias("journey"),
        "journey_rank",
        "orders",
        "succeeded",
        "failed",
    )


def _concat_in_order(text: str) -> Column:
    """Return an aggregate expression that concatenates a string column, ordered by ``place``."""
    return array_join(sort_array(collect_list(struct("place", text)))[text], "")


def _count_routes(chunks: DataFrame) -> DataFrame:
    routes = chunks.groupBy("order_id", "session_status").agg(
        _concat_in_order("piece").alias("route")
    )
    return routes.groupBy("route").agg(*count_outcomes())


def _prune_large_orders(chunks: DataFrame, is_large: Column, top_n: int) -> DataFrame:
    """Drop large orders that cannot affect the ranking, to avoid assembling their routes.

    A route longer than every regular order's route can only belong to large orders. It cannot rank if ``top_n`` regular
    routes each have more orders than the number of large orders, which is at most ``ordering.MAX_SLICES``.
    """
    large_orders = (
        chunks.filter(is_large)
        .groupBy("order_id")
        .agg(F.sum(length("piece")).alias("steps"))
    )
    more_common_expr = count_if(col("orders") > large_orders.count())
    num_more_common, max_length = (
        _count_routes(chunks.filter(~is_large))
        .agg(more_common_expr, F.max(length("route")))
        .first()
    )
    if num_more_common < top_n:
        return chunks
    return chunks.join(
        broadcast(large_orders.filter(col("steps") > max_length)),
        "order_id",
        "left_anti",
    )


def compute_click_success_probability(
    events: DataFrame, dense_states: int = DENSE_STATES
) -> DataFrame:
    """Compute the probability of order success from each label, treating clicks as an absorbing Markov chain."""
    clicks = filter_known_outcomes(
        OrderSequences(events, col("css_path_labeled")).rows(target=lead(col("item")))
    )
    is_terminal_success = isnull("target") & (col("session_status") == SUCCESS)
    transitions = materialize(
        clicks.filter(isnotnull("item"))
        .groupBy(col("item").alias("source"), "target")
        .agg(count("*").alias("weight"), count_if(is_terminal_success).alias("wins"))
    )
    label_totals = transitions.groupBy("source").agg(F.sum("weight").alias("moves"))
    return label_totals.join(
        win_probabilities(transitions, dense_states), "source"
    ).toDF("label", "moves", "success_probability")
