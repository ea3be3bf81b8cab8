"""Pairwise association measures between columns. Each pair uses only the rows where both columns are non-null."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    ln,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from dinertrail.operators.reshape import constant_table, explode_entries, union_by_name
from dinertrail.storage.scratch import materialize

_PAIR_COLUMNS = ["column_a", "column_b"]

# A strength this close to 0 is floating-point noise.
_NOISE_TOLERANCE = 1e-7


def compute_associations(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Compute the association strength for every pair of the given columns, choosing the measure by column type.

    Numeric pairs use ``pearson`` correlation. Categorical-numeric pairs use ``correlation_ratio``, the square root of
    the fraction of variance explained by the category. Categorical pairs use ``uncertainty`` (Theil's U) in both
    directions: the fraction of the first column's entropy explained by the second. Undefined strengths are null.
    """
    pairs = [
        *((a, b, "pearson") for a, b in itertools.combinations(numeric_cols, 2)),
        *(
            (a, b, "correlation_ratio")
            for a, b in itertools.product(categorical_cols, numeric_cols)
        ),
        *(
            (a, b, "uncertainty")
            for a, b in itertools.permutations(categorical_cols, 2)
        ),
    ]
    spark = df.sparkSession
    results = [
        constant_table(
            spark,
            [],
            "column_a string, column_b string, pair_rows bigint, strength double",
        )
    ]
    if len(numeric_cols) > 1:
        results.append(_compute_correlations(df, numeric_cols))
    if categorical_cols:
        group_stats = _aggregate_by_categories(df, numeric_cols, categorical_cols)
        if numeric_cols:
            results.append(
                _compute_correlation_ratios(group_stats, numeric_cols, categorical_cols)
            )
        if len(categorical_cols) > 1:
            results.append(
                _compute_uncertainty_coefficients(group_stats, categorical_cols)
            )
    strength = when(F.abs("strength") <= _NOISE_TOLERANCE, 0.0).otherwise(
        col("strength")
    )
    return (
        constant_table(spark, pairs, "column_a string, column_b string, measure string")
        .join(union_by_name(results), _PAIR_COLUMNS, "left")
        .withColumns({"pair_rows": zeroifnull("pair_rows"), "strength": strength})
    )


def _compute_correlations(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    pairs = [
        struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            regr_count(a, b).alias("pair_rows"),
            try_divide(regr_sxy(a, b), sqrt(regr_sxx(a, b) * regr_syy(a, b))).alias(
                "strength"
            ),
        )
        for a, b in itertools.combinations(numeric_cols, 2)
    ]
    return df.agg(array(*pairs).alias("pairs")).select(inline("pairs"))


def _aggregate_by_categories(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Pre-aggregate by all categorical columns, so far fewer rows have to be exploded into column pairs."""
    moments = [
        struct(
            count(name).alias("n"),
            avg(name).alias("mean"),
            var_pop(name).alias("variance"),
        ).alias(name)
        for name in numeric_cols
    ]
    group_keys = [col(name).cast("string").alias(name) for name in categorical_cols]
    return materialize(df.groupBy(*group_keys).agg(count("*").alias("_rows"), *moments))


def _compute_correlation_ratios(
    group_stats: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    entries = [
        (lit(a), lit(b), col(a), col(b))
        for a, b in itertools.product(categorical_cols, numeric_cols)
    ]
    partial_moments = (
        group_stats.select(
            explode_entries(entries, *_PAIR_COLUMNS, "category", "moments")
        )
        .select(*_PAIR_COLUMNS, "category", "moments.*")
        .filter("category IS NOT NULL AND n > 0")
    )
    n = col("n")
    # One row per column pair, so this is small enough to broadcast.
    grand_means = partial_moments.groupBy(*_PAIR_COLUMNS).agg(
        (F.sum(n * col("mean")) / F.sum(n)).alias("centre"),
        ((F.max("variance") > 0) | (F.min("mean") < F.max("mean"))).alias("varies"),
    )
    deviation = col("mean") - col("centre")
    eta_squared = try_divide(F.sum(col("shift") * col("shift") / n), F.sum("squares"))
    return (
        partial_moments.join(broadcast(grand_means), _PAIR_COLUMNS)
        .groupBy(*_PAIR_COLUMNS, "varies", "category")
        .agg(
            F.sum(n).alias("n"),
            F.sum(n * deviation).alias("shift"),
            F.sum(n * (col("variance") + deviation * deviation)).alias("squares"),
        )
        .groupBy(*_PAIR_COLUMNS, "varies")
        .agg(
            F.sum(n).alias("pair_rows"),
            when(col("varies"), sqrt(eta_squared)).alias("strength"),
        )
        .drop("varies")
    )


def _compute_uncertainty_coefficients(
    group_stats: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    entries = [
        (lit(a), lit(b), col(a), col(b))
        for a, b in itertools.combinations(categorical_cols, 2)
    ]
    # The grouping sets produce the joint distribution and both marginals; a null marks the column that was summed out.
    frequencies = (
        group_stats.select("_rows", explode_entries(entries, *_PAIR_COLUMNS, "a", "b"))
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy(*_PAIR_COLUMNS, "a", "b")
        .agg(F.sum("_rows").alias("n"))
        .groupingSets(
            [[*_PAIR_COLUMNS, "a", "b"], [*_PAIR_COLUMNS, "a"], [*_PAIR_COLUMNS, "b"]],
            *_PAIR_COLUMNS,
            "a",
            "b",
        )
        .agg(F.sum("n").alias("n"))
    )

    def entropy(condition: Column) -> Column:
        n = when(condition, col("n"))
        return when(count(n) > 1, ln(F.sum(n)) - F.sum(n * ln(n)) / F.sum(n)).otherwise(
            0.0
        )

    entropies = frequencies.groupBy(*_PAIR_COLUMNS).agg(
        F.sum(when(isnull("b"), col("n"))).alias("pair_rows"),
        entropy(isnull("b")).alias("of_a"),
        entropy(isnull("a")).alias("of_b"),
        entropy(isnotnull("a") & isnotnull("b")).alias("joint"),
    )
    mutual_information = col("of_a") + col("of_b") - col("joint")
    directed_pairs = [
        (col("column_a"), col("column_b"), try_divide(mutual_information, "of_a")),
        (col("column_b"), col("column_a"), try_divide(mutual_information, "of_b")),
    ]
    return entropies.select(
        "pair_rows", explode_entries(directed_pairs, *_PAIR_COLUMNS, "strength")
    )
