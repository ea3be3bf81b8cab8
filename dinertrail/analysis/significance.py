"""Significance tests on cleaned events that compare engagement time in failed and successful sessions.

Unlike the means in ``engagement``, these tests count a click without an engagement time as 0 ms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    xxhash64,
    zeroifnull,
)

from dinertrail.analysis.engagement import (
    filter_known_outcomes,
    when_in_cohort,
    get_labelled_clicks,
    transition_clicks,
)
from dinertrail.config import FAILED, SUCCESS
from dinertrail.functions.distributions import student_two_sided_p_value
from dinertrail.operators.ordering import (
    SortedGroups,
    row_number,
    running_min,
    running_sum,
)
from dinertrail.operators.reshape import union_by_name
from dinertrail.storage.scratch import materialize

ALPHA = 0.05
SAMPLE_SIZE = 3_000

# Smaller probabilities are reported as 0 because their digits are not numerically meaningful.
_MIN_P_VALUE = 1e-12


def _select_observations(clicks: DataFrame) -> DataFrame:
    engagement = zeroifnull("engagement_time_msec").alias("engagement_msec")
    return filter_known_outcomes(clicks).select(
        "row_id", "session_status", "label", engagement
    )


def get_transition_observations(cleaned_events: DataFrame) -> DataFrame:
    """Return the transition clicks of both cohorts with their ``engagement_msec``."""
    return _select_observations(transition_clicks(cleaned_events))


def sample_per_cohort(
    observations: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows from each cohort without replacement.

    Selects the rows with the lowest hash of ``seed`` and ``row_id``, so the sample is independent of input order
    and partitioning. Rows are pre-filtered by hash, so only a small candidate set is sorted, even for large cohorts.
    """
    materialized_df = materialize(observations)
    cohort_sizes = materialized_df.agg(
        *[count_if(col("session_status") == status) for status in (FAILED, SUCCESS)]
    ).first()
    uniform_hash = xxhash64(lit(seed), "row_id") / 2.0**64 + 0.5
    # By the Chernoff bound, the probability of getting fewer than ``sample_size`` candidates is below 1e-200.
    expected_candidates = 2 * sample_size + 1000
    return union_by_name(
        materialized_df.filter(
            (col("session_status") == status)
            & (uniform_hash * cohort_size <= expected_candidates)
        )
        .orderBy(uniform_hash, "row_id")
        .limit(sample_size)
        for status, cohort_size in zip((FAILED, SUCCESS), cohort_sizes)
    )


def _zero_tiny_probability(probability: Column) -> Column:
    return when(probability < _MIN_P_VALUE, 0.0).otherwise(probability)


def _run_grouped_ttests(
    observations: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Run Student's pooled-variance t-test per group. ``t_stat`` and ``p_value`` are null where it is undefined."""
    moments = []
    for cohort, status in (("failed", FAILED), ("success", SUCCESS)):
        engagement = when_in_cohort(status, "engagement_msec")
        moments += [
            count(engagement).alias(f"n_{cohort}"),
            avg(engagement).alias(f"{cohort}_msec"),
            (var_samp(engagement) * (count(engagement) - 1)).alias(f"{cohort}_squares"),
        ]
    n_failed = col("n_failed")
    n_success = col("n_success")
    dof = n_failed + n_success - 2
    sum_squares = col("failed_squares") + col("success_squares")
    standard_error = sqrt(sum_squares / dof * (1 / n_failed + 1 / n_success))
    return (
        observations.groupBy(*group_cols)
        .agg(*moments)
        .withColumn(
            "t_stat",
            when(
                sum_squares > 0,
                (col("failed_msec") - col("success_msec")) / standard_error,
            ),
        )
        .withColumn("p_value", student_two_sided_p_value(col("t_stat"), dof))
    )


def run_ttest(observations: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run Student's t-test on mean engagement (failed minus successful) and return one row.

    ``p_value`` is two-sided and determines ``reject_null``. ``p_greater`` is the one-sided p-value for the
    alternative that engagement time is longer in failed sessions.
    """
    two_sided = col("p_value")
    one_sided = when(col("t_stat") > 0, two_sided / 2).otherwise(1 - two_sided / 2)
    return _run_grouped_ttests(observations, []).select(
        "n_failed",
        "n_success",
        "failed_msec",
        "success_msec",
        "t_stat",
        _zero_tiny_probability(two_sided).alias("p_value"),
        _zero_tiny_probability(one_sided).alias("p_greater"),
        (two_sided < alpha).alias("reject_null"),
    )


def run_order_clustered_ttest(
    cleaned_events: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Run a t-test on transition clicks with the standard error clustered by order, and return one row.

    ``run_ttest`` assumes clicks are independent, which overstates significance if some diners are consistently
    slow. This is the cluster-robust test of Liang and Zeger (Biometrika 73, 1986), limited to clicks with an order ID.
    """
    cohorts = {"failed": FAILED, "success": SUCCESS}
    engagement_cols = {
        cohort: when_in_cohort(status, zeroifnull("engagement_time_msec"))
        for cohort, status in cohorts.items()
    }
    order_stats = materialize(
        filter_known_outcomes(transition_clicks(cleaned_events))
        .filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            *[
                count(value).alias(f"n_{cohort}")
                for cohort, value in engagement_cols.items()
            ],
            *[
                zeroifnull(F.sum(value.cast("double"))).alias(f"sum_{cohort}")
                for cohort, value in engagement_cols.items()
            ],
        )
    )
    totals = order_stats.agg(
        struct(*[F.sum(name).alias(name) for name in order_stats.columns[1:]])
    ).scalar()

    def cohort_mean(cohort: str) -> Column:
        return try_divide(f"all.sum_{cohort}", f"all.n_{cohort}")

    def cluster_influence(cohort: str) -> Column:
        return try_divide(
            col(f"sum_{cohort}") - col(f"n_{cohort}") * cohort_mean(cohort),
            f"all.n_{cohort}",
        )

    sum_squares = F.sum(
        (cluster_influence("failed") - cluster_influence("success")) ** 2
    )
    return (
        order_stats.withColumn("all", totals)
        .agg(
            count("*").alias("orders"),
            F.max(cohort_mean("failed") - cohort_mean("success")).alias("gap_msec"),
            sqrt(sum_squares * try_divide(count("*"), count("*") - 1)).alias(
                "std_error"
            ),
        )
        .withColumn("t_stat", try_divide("gap_msec", "std_error"))
        .withColumn(
            "p_value",
            _zero_tiny_probability(
                student_two_sided_p_value(col("t_stat"), col("orders") - 1)
            ),
        )
        .withColumn("reject_null", col("p_value") < alpha)
    )


def with_q_values(test_results: DataFrame, *keys: str) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value``: the minimum of ``p * num_tests / rank`` at or above each ``p_value``."""
    test_results = materialize(test_results)
    num_tests = test_results.count()
    by_p_value_desc = SortedGroups(
        test_results, [], [-col("p_value"), *[col(key).cast("string") for key in keys]]
    )
    ranked_df = by_p_value_desc.with_folds(test_results, from_top=row_number())
    scaled_p_value = col("p_value") * num_tests / (num_tests + 1 - col("from_top"))
    return by_p_value_desc.with_folds(
        ranked_df, q_value=running_min(scaled_p_value)
    ).drop("from_top")


def run_label_ttests(cleaned_events: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run a t-test for each label where it is defined, controlling the false discovery rate at ``alpha``."""
    test_results = _run_grouped_ttests(
        _select_observations(get_labelled_clicks(cleaned_events)), ["label"]
    ).filter(isnotnull("t_stat"))
    return with_q_values(
        test_results.select("label", "n_failed", "n_success", "t_stat", "p_value"),
        "label",
    ).withColumns(
        {
            "p_value": _zero_tiny_probability(col("p_value")),
            "q_value": _zero_tiny_probability(col("q_value")),
            "significant": col("q_value") < alpha,
        }
    )


def run_rank_sum_test(observations: DataFrame) -> DataFrame:
    """Run the Mann-Whitney U test with tie correction and return one row.

    ``z_stat`` is positive if failed sessions are slower. U is computed from cumulative counts over the distinct
    values, which avoids a cross join of the cohorts.
    """
    value_counts = materialize(
        observations.groupBy("engagement_msec").agg(
            count_if(col("session_status") == FAILED).alias("failed"),
            count_if(col("session_status") == SUCCESS).alias("success"),
        )
    )
    by_engagement_asc = SortedGroups(value_counts, [], [col("engagement_msec")])
    failed_count = col("failed").cast("double")
    success_count = col("success").cast("double")
    tie_count = failed_count + success_count
    totals = by_engagement_asc.with_folds(
        value_counts, success_up_to=running_sum(col("success"))
    ).agg(
        zeroifnull(F.sum("failed")).alias("n_failed"),
        zeroifnull(F.sum("success")).alias("n_success"),
        F.sum(failed_count * (col("success_up_to") - success_count / 2)).alias("u"),
        F.sum((tie_count - 1) * tie_count * (tie_count + 1)).alias("ties"),
        count("*").alias("distinct_values"),
    )
    n_pairs = col("n_failed").cast("double") * col("n_success")
    n_total = col("n_failed").cast("double") + col("n_success")
    variance = (
        n_pairs / 12 * (n_total + 1 - try_divide("ties", n_total * (n_total - 1)))
    )
    u_stat = when(n_pairs > 0, col("u"))
    return totals.select(
        "n_failed",
        "n_success",
        u_stat.alias("u_stat"),
        try_divide(u_stat, n_pairs).alias("superiority"),
        when(
            col("distinct_values") > 1, try_divide(u_stat - n_pairs / 2, sqrt(variance))
        ).alias("z_stat"),
    )
