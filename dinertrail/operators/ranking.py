"""Compute ranks and exact quantiles without sorting a whole table in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    floor,
    posexplode,
    sort_array,
    struct,
    when,
)

from dinertrail.operators.ordering import SortedGroups, row_number, running_sum
from dinertrail.storage.scratch import materialize


def top_rows(
    df: DataFrame, sort_keys: Sequence[Column], limit: int, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` rows in ascending ``sort_keys`` order, with a 1-based rank."""
    aliased_keys = [key.alias(f"_k{index}") for index, key in enumerate(sort_keys)]
    entries = sort_array(
        collect_list(struct(*aliased_keys, struct(*df.columns).alias("row")))
    )
    return (
        df.orderBy(*sort_keys)
        .limit(limit)
        .agg(entries.alias("entries"))
        .select(posexplode("entries").alias("index", "entry"))
        .select("entry.row.*", (col("index") + 1).alias(rank_column))
    )


def top_rows_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank.

    Spark applies limits of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` before the shuffle, so each
    task emits at most ``limit`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*sort_keys))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= limit)


def rank_rows(
    df: DataFrame, sort_keys: Sequence[Column], rank_column: str
) -> DataFrame:
    """Add a global 1-based row number in ascending ``sort_keys`` order."""
    materialized_df = materialize(df)
    return SortedGroups(materialized_df, [], sort_keys).with_folds(
        materialized_df, **{rank_column: row_number()}
    )


def exact_quantiles(
    counts_df: DataFrame,
    group_key: str,
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles, with one row per group and one column per probability.

    Args:
        counts_df: A materialized table with the ``frequency`` of each non-null ``value_column`` value per group.
        group_key: A column with a fixed, low-cardinality set of values, such as column names or funnel steps.
    """
    sorted_groups = SortedGroups(counts_df, [group_key], [col(value_column)])
    cumulative_df = sorted_groups.with_folds(
        counts_df, rows_up_to=running_sum(col("frequency"))
    )
    totals_df = counts_df.groupBy(group_key).agg(F.sum("frequency").alias("total"))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("total") - 1) * probability
        lower, upper = (
            F.min(when(col("rows_up_to") > index, col(value_column))).cast("double")
            for index in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * (position - floor(position))

    return (
        cumulative_df.join(broadcast(totals_df), group_key)
        .groupBy(group_key, "total")
        .agg(
            *[
                interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ]
        )
        .drop("total")
    )
