"""Bootstrap confidence intervals for the difference in mean engagement between failed and successful sessions.

A resample is fully described by how often each distinct value is drawn, so clicks are first aggregated to counts per
value. Each cohort's values are then hash-partitioned into blocks. Sampling the number of clicks per block and then the
values within each block is equivalent to sampling with replacement, and lets each block run in a separate task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    least,
    lit,
    percentile,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from dinertrail.analysis.engagement import (
    filter_known_outcomes,
    when_in_cohort,
    transition_clicks,
)
from dinertrail.config import FAILED, SUCCESS
from dinertrail.storage.scratch import materialize

_COHORT_KEYS = ["label", "session_status"]
_MAX_MATRIX_CELLS = 1_000_000


def bootstrap_mean_differences(
    events: DataFrame,
    num_resamples: int = 1_000,
    confidence: float = 0.95,
    min_sample_size: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return the mean engagement difference (failed minus successful) and its percentile interval per transition button.

    Buttons with fewer than ``min_sample_size`` timed clicks in either cohort are excluded. The result is
    deterministic for the same clicks and ``seed``.
    """
    blocks = _split_into_blocks(filter_known_outcomes(transition_clicks(events)))
    cohorts = blocks.groupBy(*_COHORT_KEYS).agg(
        sort_array(collect_list(struct("block", "clicks"))).alias("blocks")
    )
    tasks = blocks.join(cohorts, _COHORT_KEYS).select(
        *_COHORT_KEYS,
        "clicks",
        "total",
        xxhash64(lit(seed), *_COHORT_KEYS).alias("seed"),
        (array_position("blocks.block", col("block")) - 1).alias("block"),
        col("blocks.clicks").alias("block_clicks"),
        col("counts.value").alias("values"),
        col("counts.clicks").alias("value_clicks"),
    )

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [
                _resample_block_totals(batch.slice(i, 1).to_pylist()[0], num_resamples)
                for i in range(len(batch))
            ]
            output_batch = batch.select([*_COHORT_KEYS, "clicks", "total"])
            yield output_batch.append_column(
                "totals", pa.array(totals, pa.list_(pa.float64()))
            )

    def mean_diff(total_col: str) -> Column:
        failed_mean, success_mean = (
            try_divide(
                F.sum(when_in_cohort(status, total_col)),
                F.sum(when_in_cohort(status, "clicks")),
            )
            for status in (FAILED, SUCCESS)
        )
        return failed_mean - success_mean

    min_cohort_size = least(
        *[
            zeroifnull(F.sum(when_in_cohort(status, "clicks")))
            for status in (FAILED, SUCCESS)
        ]
    )
    tail_probability = (1 - confidence) / 2
    # Blocks are small but CPU-intensive, so repartition across all cores regardless of data size.
    return (
        tasks.repartition(
            events.sparkSession.sparkContext.defaultParallelism, *_COHORT_KEYS, "block"
        )
        .mapInArrow(
            resample,
            "label string, session_status string, clicks bigint, total double, totals array<double>",
        )
        .select(
            *_COHORT_KEYS,
            "clicks",
            "total",
            posexplode("totals").alias("resample", "resampled_total"),
        )
        .groupBy("label", "resample")
        .agg(
            mean_diff("total").alias("observed"),
            mean_diff("resampled_total").alias("gap"),
            min_cohort_size.alias("values"),
        )
        .filter(col("values") >= min_sample_size)
        .groupBy("label")
        .agg(
            F.min("observed").alias("gap_msec"),
            percentile("gap", tail_probability).alias("low_msec"),
            percentile("gap", 1 - tail_probability).alias("high_msec"),
        )
    )


def _split_into_blocks(clicks: DataFrame) -> DataFrame:
    """Hash-partition value counts into blocks. Block count and size both grow as O(sqrt(n)) for n distinct values."""
    value = col("engagement_time_msec")
    value_counts = materialize(
        clicks.filter(value.isNotNull())
        .groupBy(*_COHORT_KEYS, value.cast("double").alias("value"))
        .agg(count("*").alias("clicks"))
    )
    num_blocks = 1 + math.isqrt(value_counts.count()) // 32
    return materialize(
        value_counts.groupBy(
            *_COHORT_KEYS, pmod(xxhash64("value"), lit(num_blocks)).alias("block")
        ).agg(
            sort_array(collect_list(struct("value", "clicks"))).alias("counts"),
            F.sum("clicks").alias("clicks"),
            F.sum(col("value") * col("clicks")).alias("total"),
        )
    )


def _resample_block_totals(task: dict, num_resamples: int) -> np.ndarray:
    """Return one block's contribution to its cohort's total for each resample."""
    cohort_seed = task["seed"] % 2**64
    block_clicks = np.array(task["block_clicks"])
    # Every block in the cohort repeats this draw with the same seed, so per-block sample sizes match across tasks.
    sample_sizes = np.random.default_rng([cohort_seed, 0]).multinomial(
        block_clicks.sum(), block_clicks / block_clicks.sum(), num_resamples
    )
    rng = np.random.default_rng([cohort_seed, 1 + task["block"]])
    values = np.array(task["values"])
    probabilities = np.array(task["value_clicks"]) / task["clicks"]
    chunks = np.array_split(
        sample_sizes[:, task["block"]],
        min(num_resamples, 1 + num_resamples * len(values) // _MAX_MATRIX_CELLS),
    )
    return np.concatenate(
        [
            (rng.multinomial(draw_counts, probabilities) * values).sum(axis=1)
            for draw_counts in chunks
        ]
    )
