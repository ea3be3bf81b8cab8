"""Skew-tolerant aggregations and joins.

One visitor id, order or export can account for a large share of all rows, and a window or a plain join on that key
would send them all to one task. Instead, ``summarise`` partially aggregates each group before the shuffle, and
``salted_join`` joins the result back to the rows, salting hot keys to distribute them across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dinertrail.functions.ids import has_non_null_keys

GROUP_ROWS = "group_rows"

ROWS_PER_SALT = 10_000
MAX_SALTS = 65_536

# Caps the broadcast table of hot keys. Any group beyond the cap has under 1/10,000 of the rows and
# is joined without salting.
MAX_SALTED_GROUPS = 10_000

# A materialized key table is broadcast if it has at most this many rows.
MAX_BROADCAST_GROUPS = 100_000


def summarise(
    rows: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Compute ``aggregations`` and the row count (``group_rows``) per group, excluding rows with a null key."""
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return (
        rows.filter(has_non_null_keys(keys))
        .groupBy(*keys)
        .agg(count("*").alias(GROUP_ROWS), *agg_exprs)
    )


def salted_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    refine: Callable[[DataFrame], DataFrame] = lambda summary: summary,
) -> DataFrame:
    """Join ``rows`` to their group summary, salting hot keys. Equivalent to ``rows.join(refine(summary), keys, how)``.

    Args:
        summary: The unfiltered result of ``summarise(rows, keys)``. A hot key must be salted even if it has no match.
        spread_by: Columns of ``rows`` that vary within a group. The salt is derived from their hash, so a retried
            task sends every row to the same partition.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        refine: Filters the summary or joins other tables to it. It must keep the join keys and ``group_rows``.
    """
    num_salts = least(ceil(col(GROUP_ROWS) / ROWS_PER_SALT), lit(MAX_SALTS))
    # Sorting by all columns prevents column pruning, so Spark computes the summary once and reuses it in both joins.
    hot_keys = (
        summary.filter(col(GROUP_ROWS) > ROWS_PER_SALT)
        .orderBy(desc(GROUP_ROWS), *summary.columns)
        .limit(MAX_SALTED_GROUPS)
        .select(*keys, num_salts.alias("_salts"))
    )
    # Rows with a null join key never match, so they can go to any partition.
    effective_num_salts = when(
        has_non_null_keys(keys), coalesce("_salts", lit(1))
    ).otherwise(MAX_SALTS)
    with_salt_counts = rows.join(broadcast(hot_keys), list(keys), "left")
    salted_rows = with_salt_counts.withColumn(
        "_salt", pmod(xxhash64(*spread_by), effective_num_salts)
    )
    replicated = (
        refine(summary)
        .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        .drop(GROUP_ROWS)
    )
    right_columns = (
        [name for name in replicated.columns if name not in (*keys, "_salt")]
        if how in ("inner", "left")
        else []
    )
    return salted_rows.join(replicated, [*keys, "_salt"], how).select(
        *rows.columns, *right_columns
    )


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run ``rows.join(table, keys, how)`` as a salted join. ``table`` must have at most one row per key."""
    return salted_join(
        rows,
        summarise(rows, keys),
        keys,
        spread_by,
        how,
        lambda summary: summary.join(table, list(keys)),
    )


def filter_groups_by_condition(
    rows: DataFrame, keys: Sequence[str], condition: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Keep all rows of the groups in which any row satisfies ``condition``. Rows with a null key are dropped.

    Uses an anti join against the failing groups: most groups are expected to pass, which keeps that side small.
    """
    keyed = rows.filter(has_non_null_keys(keys))
    groups = summarise(rows, keys, passes=bool_or(condition.eqNullSafe(True)))
    return salted_join(
        keyed,
        groups,
        keys,
        spread_by,
        "left_anti",
        lambda summary: summary.filter("NOT passes"),
    )


def salted_semi_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key occurs in ``keys_df``, salting hot keys."""
    return look_up(rows, keys_df.select(*keys).distinct(), keys, spread_by, "left_semi")


def adaptive_semi_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Semi join to ``keys_df``, broadcasting it to avoid a shuffle if it is small, else using ``salted_semi_join``.

    ``keys_df`` is counted eagerly, so it should be materialized.
    """
    if keys_df.count() > MAX_BROADCAST_GROUPS:
        return salted_semi_join(rows, keys_df, keys, spread_by)
    return rows.join(broadcast(keys_df.select(*keys)), list(keys), "left_semi").select(
        *rows.columns
    )
