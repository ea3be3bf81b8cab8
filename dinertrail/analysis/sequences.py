"""Sequential pattern mining on the clicks of failed orders."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count_if,
    explode,
    isnotnull,
    struct,
)

from dinertrail.analysis.engagement import filter_known_outcomes
from dinertrail.analysis.journeys import OrderSequences
from dinertrail.config import SUCCESS
from dinertrail.operators.ordering import row_number
from dinertrail.operators.reshape import union_by_name
from dinertrail.operators.skew import salted_semi_join, look_up
from dinertrail.storage.scratch import materialize


def frequent_click_sequences(events: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Find sequences of two or three labels, gaps allowed, that occur in at least ``min_support`` of failed orders.

    As in PrefixSpan (Pei et al., ICDE 2001), only frequent patterns are extended, and only with frequent labels. An
    order contains an extended pattern if the new label's last click comes after the prefix's earliest end position.
    Each order is therefore represented by the first and last position of each frequent label, which avoids collecting
    its full click sequence or self-joining its clicks.

    Args:
        events: The uncleaned warehouse table.
    """
    order_events = filter_known_outcomes(
        OrderSequences(events, col("css_path_labeled")).rows(place=row_number())
    )
    succeeded = (col("session_status") == SUCCESS).alias("succeeded")
    # Keep one row for orders without clicks, since they count towards the support denominator.
    sequences = materialize(
        order_events.filter("item IS NOT NULL OR place = 1").select(
            "order_id", succeeded, col("item").alias("label"), "place"
        )
    )
    clicks = sequences.filter(isnotnull("label"))
    num_failed_orders = sequences.filter("place = 1 AND NOT succeeded").count()
    min_count = max(1, math.ceil(Fraction(str(min_support)) * num_failed_orders))

    def find_frequent_patterns(
        matches: DataFrame, pattern_cols: Sequence[str]
    ) -> DataFrame:
        """Return outcome counts for patterns that meet the minimum support. Expects one row per order and pattern."""
        return (
            matches.groupBy(*pattern_cols)
            .agg(
                count_if(~col("succeeded")).alias("failed_orders"),
                count_if("succeeded").alias("success_orders"),
            )
            .filter(col("failed_orders") >= min_count)
        )

    label_spans = clicks.groupBy("order_id", "succeeded", "label").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    # Each order's array is bounded by the number of frequent labels, regardless of its click count.
    order_spans = materialize(
        salted_semi_join(
            label_spans,
            find_frequent_patterns(label_spans, ["label"]),
            ["label"],
            ["order_id"],
        )
        .groupBy("order_id")
        .agg(collect_list(struct("label", "first", "last")).alias("spans"))
    )

    pair_cols = ["label_1", "label_2"]
    pair_matches = materialize(
        look_up(clicks, order_spans, ["order_id"], ["place"], "inner")
        .filter(array_contains("spans.label", col("label")))
        .withColumn("span", explode("spans"))
        .filter("span.first < place")
        .groupBy(
            "order_id",
            "succeeded",
            col("span.label").alias("label_1"),
            col("label").alias("label_2"),
        )
        .agg(F.min("place").alias("earliest_end"))
    )
    frequent_pairs = find_frequent_patterns(pair_matches, pair_cols)
    triple_matches = (
        salted_semi_join(pair_matches, frequent_pairs, pair_cols, ["order_id"])
        .join(order_spans, "order_id")
        .withColumn("span", explode("spans"))
        .filter("span.last > earliest_end")
        .withColumn("label_3", col("span.label"))
    )
    return union_by_name(
        [
            find_frequent_patterns(triple_matches, [*pair_cols, "label_3"]),
            frequent_pairs,
        ]
    )
