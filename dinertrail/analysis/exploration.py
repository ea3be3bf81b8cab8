"""Exploratory data analysis report that infers each column's role and profiles it accordingly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    format_string,
    isnotnull,
    lit,
    timestamp_micros,
    xxhash64,
)

from dinertrail.analysis.associations import compute_associations
from dinertrail.analysis.profile import TableProfile
from dinertrail.functions.ids import row_hash
from dinertrail.functions.times import utc_date, week_start
from dinertrail.operators.reshape import constant_table, union_by_name

_REPORT_SCHEMA = "column_name string, section string, item string, value double"

_MAX_NUMERIC_CARDINALITY = 10
_MAX_TEXT_CARDINALITY = 100

_COUNTS = ("missing", "distinct_count")
_STATISTICS = ("min_value", "max_value", "mean", "stddev", "p25", "p50", "p75")


def infer_column_role(summary: Row) -> str:
    """Infer a column's role from its ``TableProfile.summary`` row."""
    cardinality = summary["distinct_count"]
    if cardinality <= 1:
        return "constant" if cardinality else "empty"
    if summary["kind"] == "time":
        return "time"
    if cardinality <= (
        _MAX_NUMERIC_CARDINALITY
        if summary["kind"] == "number"
        else _MAX_TEXT_CARDINALITY
    ):
        return "category"
    if summary["column_name"].endswith("_id"):
        return "identifier"
    return "measure" if summary["kind"] == "number" else "text"


def _build_section(
    df: DataFrame, section: Column | str, item: Column, value_col: str
) -> DataFrame:
    return df.select(
        "column_name",
        lit(section).alias("section"),
        item.alias("item"),
        col(value_col).alias("value"),
    )


def exploratory_report(df: DataFrame) -> DataFrame:
    """Build the report in long format: ``column_name``, ``role``, ``section``, ``item`` and ``value``.

    Table-level metrics are in ``overview``, with a null column name. Every column has ``counts``. Measures also have
    ``statistics`` and a ``histogram``, time columns have ``rows_by_week``, and other roles have ``top_values``.
    Measures and categories also list their associations, in sections named after the association measure.

    Args:
        df: Input table. It is scanned several times, so materialize it first.
    """
    spark = df.sparkSession
    profile = TableProfile(df)
    summaries = profile.summary().collect()
    roles = {
        summary["column_name"]: infer_column_role(summary) for summary in summaries
    }
    measure_cols, categorical_cols, time_cols = (
        [n for n in df.columns if roles[n] == r]
        for r in ("measure", "category", "time")
    )

    row_count = summaries[0]["row_count"]
    # Count distinct rows using two 64-bit hashes per row to avoid shuffling the full table.
    row_hashes = df.select(row_hash(df.columns), xxhash64(lit("second"), *df.columns))
    overview = {
        "rows": row_count,
        "columns": len(summaries),
        "repeated_rows": row_count - row_hashes.distinct().count(),
    }
    metrics = [
        (None, "overview", item, float(value)) for item, value in overview.items()
    ]
    for summary in summaries:
        name = summary["column_name"]
        metrics += [(name, "counts", item, float(summary[item])) for item in _COUNTS]
        if name in measure_cols:
            metrics += [
                (name, "statistics", item, float(summary[item])) for item in _STATISTICS
            ]

    is_time_value = col("column_name").isin(*time_cols) & isnotnull("number")
    weekly_counts = (
        profile.counts.filter(is_time_value)
        .groupBy(
            "column_name",
            week_start(utc_date(timestamp_micros("number"))).alias("week"),
        )
        .agg(F.sum("frequency").alias("frequency"))
    )
    top_values = profile.top_values().filter(
        ~col("column_name").isin(*measure_cols, *profile.columns_of("time"))
    )
    bin_range = format_string("%d: %.1f to %.1f", "bin", "lower_edge", "upper_edge")
    associations = compute_associations(
        df, measure_cols, categorical_cols
    ).withColumnRenamed("column_a", "column_name")
    report = union_by_name(
        [
            constant_table(spark, metrics, _REPORT_SCHEMA),
            _build_section(
                weekly_counts, "rows_by_week", col("week").cast("string"), "frequency"
            ),
            _build_section(top_values, "top_values", col("column_value"), "frequency"),
            _build_section(
                profile.histograms(measure_cols), "histogram", bin_range, "frequency"
            ),
            _build_section(associations, col("measure"), col("column_b"), "strength"),
        ]
    )
    role = create_map(*[lit(part) for entry in roles.items() for part in entry])[
        col("column_name")
    ]
    return report.select(
        "column_name",
        coalesce(role, lit("table")).alias("role"),
        "section",
        "item",
        "value",
    )
