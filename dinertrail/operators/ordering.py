"""Window functions that handle data skew.

A standard window sorts each group in a single task, which becomes a bottleneck when one visitor or order accounts
for a large share of the rows. ``SortedGroups`` detects these skewed groups by sampling and splits them into
contiguous ranges (slices) that are sorted independently, even if all rows share a timestamp. The state a slice needs
from the rest of its group is pre-aggregated and added as a single carry row. Rows are therefore shuffled once and
never joined. If no group is skewed, the query plan is that of a standard window.
"""

from __future__ import annotations

import collections
import json
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    first,
    from_json,
    lit,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType
from pyspark.sql.window import WindowSpec

from dinertrail.operators.reshape import union_by_name

SLICE = "slice_no"

# Below this row count, no group is large enough to justify a second pass.
MIN_ROWS_TO_SLICE = 250_000
MIN_ROWS_PER_SLICE = 25_000

# Caps the sample size, the number of boundaries and the number of slices per group.
MAX_SLICES = 16_384

SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 20

WindowFrame = tuple[int, int]
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

_IS_EXTRA = "_is_extra"


class SlicedWindowFunction(NamedTuple):
    """A window function over ``value``, split into three phases to run per slice. Each phase takes a column name.

    Attributes:
        summarise: Computes the partial aggregate for one slice. Also receives the rows' sort key.
        carry: Computes the value of each slice's carry row over a window of the group's partial aggregates.
        finish: Computes the final result over a window of the slice's rows, with the carry row first.
    """

    value: Column
    summarise: Callable[[str, Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    finish: Callable[[str, WindowSpec], Column]


def _make_window_aggregate(
    value: Column,
    aggregate: Callable[[str], Column],
    slice_frame: WindowFrame,
    row_frame: WindowFrame,
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value,
        summarise=lambda name, _: aggregate(name),
        carry=lambda name, window: aggregate(name).over(
            window.rowsBetween(*slice_frame)
        ),
        finish=lambda name, rows: aggregate(name).over(rows.rowsBetween(*row_frame)),
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Compute the cumulative sum of ``value``, including the current row."""
    return _make_window_aggregate(value, F.sum, PRECEDING_FRAME, CUMULATIVE_FRAME)


def running_min(value: Column) -> SlicedWindowFunction:
    """Compute the cumulative minimum of ``value``, including the current row."""
    return _make_window_aggregate(value, F.min, PRECEDING_FRAME, CUMULATIVE_FRAME)


def row_number() -> SlicedWindowFunction:
    """Compute the 1-based row number within each group, as a bigint."""
    return running_sum(lit(1))


def group_max(value: Column) -> SlicedWindowFunction:
    """Compute the maximum of ``value`` over the whole group. For a boolean, this is true if any row is true."""
    return _make_window_aggregate(value, F.max, UNBOUNDED_FRAME, UNBOUNDED_FRAME)


def lead(value: Column) -> SlicedWindowFunction:
    """Get ``value`` from the next row in the group, or null for the last row."""

    def compute_lead(name: str, rows: WindowSpec) -> Column:
        is_last_in_slice = F.lead(_IS_EXTRA).over(rows).isNull()
        next_slice_first_value = first(when(col(_IS_EXTRA), col(name))).over(
            rows.rowsBetween(*CUMULATIVE_FRAME)
        )
        return when(is_last_in_slice, next_slice_first_value).otherwise(
            F.lead(name).over(rows)
        )

    return SlicedWindowFunction(
        value,
        summarise=min_by,
        carry=lambda name, window: F.lead(name).over(window),
        finish=compute_lead,
    )


def slice_summary_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each group's per-slice aggregates, ordered by slice number."""
    return Window.partitionBy(*keys).orderBy(SLICE)


class SortedGroups:
    """The grouping keys and sort order of a table, with slice boundaries for its skewed groups.

    The boundaries affect only load balancing, never results. They can be reused for any DataFrame with the same
    columns, such as a filtered version of ``rows`` that would be expensive to sample.

    Args:
        rows: Counted and sampled eagerly, so it should be materialized or otherwise cheap to scan.
        keys: The grouping columns. If empty, the whole table is a single group.
        order: Ascending sort keys (numeric, string or boolean) whose combination is unique or nearly unique.
        keep_sorted: Use range partitioning instead of hash partitioning, so the output is also sorted by group.

    Attributes:
        has_large: Whether any group is split into slices.
        is_large: A boolean column indicating whether the row's group is split into slices.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column],
        keep_sorted: bool = False,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._keep_sorted = keep_sorted
        group_hash = xxhash64(*keys) if keys else lit(0)
        sort_key = struct(
            group_hash.alias("group"),
            *[key.alias(f"k{index}") for index, key in enumerate(order)],
        )
        sort_keys_df = rows.select(sort_key.alias("position"))
        boundaries = _compute_slice_boundaries(sort_keys_df)
        self.has_large = bool(boundaries)
        self.is_large = (
            group_hash.isin(sorted({boundary["group"] for boundary in boundaries}))
            if keys
            else lit(True)
        )
        boundary_array = from_json(
            lit(json.dumps(boundaries)),
            ArrayType(sort_keys_df.schema["position"].dataType),
        )
        self._slice = when(
            self.is_large, _bisect_right(sort_key, boundary_array, len(boundaries))
        ).otherwise(0)

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``slice_no``, which is non-decreasing in each group's sort order."""
        return rows.withColumn(SLICE, self._slice)

    def with_folds(
        self, rows: DataFrame, **window_funcs: SlicedWindowFunction
    ) -> DataFrame:
        """Add a column for each window function, using a single shuffle."""
        input_columns = {name: func.value for name, func in window_funcs.items()}
        sliced_df = self.sliced(rows).withColumns(
            {**input_columns, _IS_EXTRA: lit(False)}
        )
        combined_df = (
            union_by_name([sliced_df, self._extra_rows(sliced_df, window_funcs)])
            if self.has_large
            else sliced_df
        )
        if self._keep_sorted:
            combined_df = combined_df.repartitionByRange(*self.keys, SLICE)
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(
            desc(_IS_EXTRA), *self.order
        )
        return (
            combined_df.withColumns(
                {
                    name: func.finish(name, slice_window)
                    for name, func in window_funcs.items()
                }
            )
            .filter(~col(_IS_EXTRA))
            .select(*dict.fromkeys([*rows.columns, *window_funcs]))
        )

    def _extra_rows(
        self, sliced_df: DataFrame, window_funcs: Mapping[str, SlicedWindowFunction]
    ) -> DataFrame:
        sort_key = struct(*self.order)
        summary_window = slice_summary_window(self.keys)
        return (
            sliced_df.filter(self.is_large)
            .groupBy(*self.keys, SLICE)
            .agg(
                *[
                    func.summarise(name, sort_key).alias(name)
                    for name, func in window_funcs.items()
                ]
            )
            .withColumns(
                {
                    name: func.carry(name, summary_window)
                    for name, func in window_funcs.items()
                }
            )
            .withColumn(_IS_EXTRA, lit(True))
        )


def _compute_slice_boundaries(
    sort_keys_df: DataFrame, refine: bool = True
) -> list[dict]:
    """Sample evenly spaced boundaries across all rows, keeping those of groups with more than one boundary.

    If the slice count is capped by ``MAX_SLICES``, resample only those skewed groups to get finer slices.
    """
    row_count = sort_keys_df.count()
    num_partitions = int(
        sort_keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_slices = min(
        row_count // MIN_ROWS_PER_SLICE,
        num_partitions * SLICES_PER_PARTITION,
        MAX_SLICES,
    )
    if row_count < MIN_ROWS_TO_SLICE or num_slices < 2:
        return []
    step = min(_SAMPLES_PER_SLICE, row_count // num_slices)
    boundary_array = F.filter(
        sort_array(collect_list("position")), lambda _, index: index % step == step - 1
    )
    (boundaries_json,) = (
        sort_keys_df.sample(fraction=num_slices * step / row_count, seed=0)
        .agg(to_json(boundary_array))
        .first()
    )
    boundaries = json.loads(boundaries_json)
    boundary_counts = collections.Counter(boundary["group"] for boundary in boundaries)
    skewed_groups = {group for group, count in boundary_counts.items() if count > 1}
    if refine and skewed_groups and num_slices == MAX_SLICES:
        return _compute_slice_boundaries(
            sort_keys_df.filter(col("position.group").isin(sorted(skewed_groups))),
            refine=False,
        )
    return [boundary for boundary in boundaries if boundary["group"] in skewed_groups]


def _bisect_right(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``value``, using binary search."""
    strides = lit([2**bit for bit in reversed(range(length.bit_length()))]).cast(
        "array<int>"
    )

    def search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                try_element_at(sorted_array, index + stride) <= target, index + stride
            ).otherwise(index)

        return F.aggregate(strides, lit(0), advance)

    # Bind the value to a lambda argument so it is evaluated once rather than on every iteration.
    return transform(array(value), search)[0]
