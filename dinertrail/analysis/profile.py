"""Exact column profiling. All statistics derive from one table of value counts, so the input is scanned once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, IntegralType, StructType, TimestampType

from dinertrail.operators.ranking import exact_quantiles, top_rows_per_group
from dinertrail.operators.reshape import constant_table, explode_entries
from dinertrail.storage.scratch import materialize

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def classify_columns(schema: StructType) -> dict[str, str]:
    """Classify each column as ``number`` (integral types), ``time`` (timestamps) or ``text`` (everything else)."""

    def classify_type(data_type: DataType) -> str:
        if isinstance(data_type, IntegralType):
            return "number"
        return "time" if isinstance(data_type, TimestampType) else "text"

    return {field.name: classify_type(field.dataType) for field in schema}


def _widen_bigint(column: str) -> Column:
    """Cast a bigint column to decimal to prevent overflow in sums and differences."""
    return col(column).cast("decimal(20, 0)")


def _build_unpivot_entry(name: str, kind: str) -> tuple[Column, Column, Column]:
    value = unix_micros(name) if kind == "time" else col(name)
    text, number = (value, lit(None)) if kind == "text" else (lit(None), value)
    return lit(name), text.cast("string"), number.cast("bigint")


class TableProfile:
    """Column-level statistics for a DataFrame. Broadcast tables hold only one row per profiled column.

    Attributes:
        counts: The ``frequency`` of each value in each column. Strings are stored in ``text``, and integers and epoch
            microseconds in ``number``. Both are null for missing values.
    """

    def __init__(self, rows: DataFrame):
        self.kinds = classify_columns(rows.schema)
        entries = [
            _build_unpivot_entry(name, kind) for name, kind in self.kinds.items()
        ]
        self.counts = materialize(
            rows.select(explode_entries(entries, "column_name", "text", "number"))
            .groupBy("column_name", "text", "number")
            .agg(count("*").alias("frequency"))
        )

    def columns_of(self, kind: str) -> list[str]:
        """Return the names of the columns of the given kind."""
        return [name for name, column_kind in self.kinds.items() if column_kind == kind]

    def _numbers(self, columns: Sequence[str]) -> DataFrame:
        return self.counts.filter(
            col("column_name").isin(*columns) & isnotnull("number")
        ).drop("text")

    def summary(self) -> DataFrame:
        """Return each column's kind, null and distinct counts, plus range, moments and quartiles for integer columns."""
        frequency = col("frequency")
        is_missing = isnull("text") & isnull("number")
        column_counts = self.counts.groupBy("column_name").agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(is_missing, frequency)).alias("missing"),
            count_if(~is_missing).alias("distinct_count"),
        )
        numeric_counts = self._numbers(self.columns_of("number"))
        numeric_stats = numeric_counts.groupBy("column_name").agg(
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.sum(frequency).alias("filled"),
            F.sum(_widen_bigint("number") * frequency).alias("total"),
        )
        non_null_count = col("filled")
        deviation = (_widen_bigint("number") * non_null_count - col("total")).cast(
            "double"
        ) / non_null_count
        moments = (
            numeric_counts.join(broadcast(numeric_stats), "column_name")
            .groupBy(*numeric_stats.columns)
            .agg(
                (col("total").cast("double") / non_null_count).alias("mean"),
                sqrt(
                    try_divide(
                        F.sum(deviation * deviation * frequency), non_null_count - 1
                    )
                ).alias("stddev"),
            )
            .drop("filled", "total")
        )
        return (
            constant_table(
                self.counts.sparkSession,
                self.kinds.items(),
                "column_name string, kind string",
            )
            .join(column_counts, "column_name", "left")
            .fillna(0)
            .join(moments, "column_name", "left")
            .join(
                exact_quantiles(numeric_counts, "column_name", "number", _QUARTILES),
                "column_name",
                "left",
            )
        )

    def top_values(self, top_n: int = 10) -> DataFrame:
        """Return each column's ``top_n`` most frequent values as strings, with their share of non-null rows."""
        value_counts = self.counts.select(
            "column_name",
            coalesce("text", col("number").cast("string")).alias("column_value"),
            "frequency",
        ).filter(isnotnull("column_value"))
        non_null_counts = value_counts.groupBy("column_name").agg(
            F.sum("frequency").alias("filled")
        )
        sort_keys = [desc("frequency"), asc("column_value")]
        share = (col("frequency") / col("filled")).alias("share")
        return (
            top_rows_per_group(
                value_counts, ["column_name"], sort_keys, top_n, "value_rank"
            )
            .join(broadcast(non_null_counts), "column_name")
            .select("column_name", "value_rank", "column_value", "frequency", share)
        )

    def histograms(self, columns: Sequence[str], num_bins: int = 10) -> DataFrame:
        """Compute equal-width histograms between each column's minimum and maximum, including empty bins."""
        numeric_counts = self._numbers(columns)
        ranges = numeric_counts.groupBy("column_name").agg(
            F.min("number").alias("low"),
            (F.max(_widen_bigint("number")) - F.min(_widen_bigint("number"))).alias(
                "width"
            ),
        )
        range_width = col("width")
        bin_index = least(
            call_function(
                "div", (_widen_bigint("number") - col("low")) * num_bins, range_width
            ),
            lit(num_bins - 1),
        )
        frequencies = (
            numeric_counts.join(broadcast(ranges), "column_name")
            .groupBy(
                "column_name",
                when(range_width == 0, 0).otherwise(bin_index).cast("int").alias("bin"),
            )
            .agg(F.sum("frequency").alias("frequency"))
        )

        def get_bin_edge(index: Column) -> Column:
            return (_widen_bigint("low") * num_bins + index * range_width).cast(
                "double"
            ) / num_bins

        return (
            ranges.withColumn("bin", explode(sequence(lit(0), lit(num_bins - 1))))
            .join(frequencies, ["column_name", "bin"], "left")
            .select(
                "column_name",
                "bin",
                get_bin_edge(col("bin")).alias("lower_edge"),
                get_bin_edge(col("bin") + 1).alias("upper_edge"),
                zeroifnull("frequency").alias("frequency"),
            )
        )
