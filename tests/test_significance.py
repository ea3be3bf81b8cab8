from __future__ import annotations

import math
import re
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dinertrail.analysis import queries, significance
from dinertrail.analysis.alerts import detect_store_failure_spikes
from dinertrail.analysis.bootstrap import bootstrap_mean_differences
from dinertrail.functions.distributions import student_two_sided_p_value
from dinertrail.operators.reshape import constant_table
from tests import brute_force
from tests.builders import make_warehouse_event, make_warehouse_events_df
from tests.support import assert_rows, records, run_reference_sql, to_tuples


def make_observations_df(spark, failed, success):
    rows = [("Failed", value) for value in failed] + [
        ("Success", value) for value in success
    ]
    return constant_table(spark, rows, "session_status string, engagement_msec bigint")


def zero_tiny_p_value(p_value):
    return 0.0 if p_value < 1e-12 else p_value


def expected_t_test(rows):
    failed, success = brute_force.split_cohorts(
        rows, lambda row: row["engagement_msec"]
    )
    t, p = brute_force.student_t_test(failed, success)
    sizes_and_means = (
        len(failed),
        len(success),
        statistics.fmean(failed),
        statistics.fmean(success),
    )
    return (
        *sizes_and_means,
        t,
        zero_tiny_p_value(p),
        zero_tiny_p_value(p / 2 if t > 0 else 1 - p / 2),
        p < 0.05,
    )


def test_ttest_matches_textbook_example(spark):
    result_df = significance.run_ttest(
        make_observations_df(spark, [1, 2, 3, 4, 5], [3, 4, 5, 6, 7])
    )
    assert_rows(
        result_df,
        [(5, 5, 3.0, 5.0, -2.0, 0.0805162379572627, 0.9597418810213687, False)],
    )


@pytest.mark.parametrize(
    ("failed", "success"),
    [([], []), ([], [1, 2]), ([1], [1, 2]), ([1], [2]), ([3, 3], [4, 4])],
)
def test_undefined_ttest_returns_nulls(spark, failed, success):
    (row,) = to_tuples(
        significance.run_ttest(make_observations_df(spark, failed, success))
    )
    assert row[:2] == (len(failed), len(success)) and row[4:] == (None,) * 4


@pytest.mark.parametrize("freedom", [10**7, 10**7 + 1, 10**12])
def test_p_value_is_accurate_for_large_degrees_of_freedom(spark, freedom):
    (p_value,) = (
        spark.range(1).select(student_two_sided_p_value(lit(2.0), lit(freedom))).first()
    )
    assert p_value == pytest.approx(math.erfc(math.sqrt(2)), rel=1e-6)


def test_ttest_on_all_transition_clicks(spark, data_dir):
    assert_rows(
        queries.transition_ttest_full(spark, data_dir),
        [expected_t_test(run_reference_sql(data_dir, "transition_clicks"))],
    )


def test_ttest_by_order_matches_regression_with_clustered_standard_errors(
    spark, data_dir
):
    order_id_by_row_id = {
        row["row_id"]: row["order_id"]
        for row in run_reference_sql(data_dir, "cleaned_events")
    }
    clicks = [
        (
            order_id_by_row_id[row["row_id"]],
            row["session_status"] == "Failed",
            row["engagement_msec"],
        )
        for row in run_reference_sql(data_dir, "transition_clicks")
        if row["session_status"] in ("Failed", "Success")
        and order_id_by_row_id[row["row_id"]] is not None
    ]
    order_ids, is_failed, times = map(np.array, zip(*clicks))
    design = np.column_stack([np.ones(len(clicks)), is_failed])
    xtx_inv = np.linalg.inv(design.T @ design)
    beta = xtx_inv @ design.T @ times
    cluster_scores = np.array(
        [
            design[order_ids == order_id].T
            @ (times - design @ beta)[order_ids == order_id]
            for order_id in set(order_ids)
        ]
    )
    num_clusters = len(cluster_scores)
    std_error = math.sqrt(
        num_clusters
        / (num_clusters - 1)
        * (xtx_inv @ cluster_scores.T @ cluster_scores @ xtx_inv)[1, 1]
    )
    p = zero_tiny_p_value(
        brute_force.two_tailed_p_value(beta[1] / std_error, num_clusters - 1)
    )
    expected = (
        num_clusters,
        float(beta[1]),
        std_error,
        float(beta[1] / std_error),
        p,
        p < 0.05,
    )
    assert_rows(queries.transition_ttest_by_order(spark, data_dir), [expected])


def test_daily_store_failures_are_compared_to_trailing_28_day_baseline(
    spark, data_root
):
    orders = []
    for rows in brute_force.group_by(
        run_reference_sql(f"{data_root}/sf0.01", "cleaned_events"), "order_id"
    ).values():
        store, timestamps = max(rows, key=lambda row: row["row_id"])["store_id"], {
            row["datetime"] for row in rows
        } - {None}
        if (
            rows[0]["outcome"] in ("Failed", "Success")
            and store is not None
            and timestamps
        ):
            orders.append(
                (
                    re.sub(r"^(\d+)\.0$", r"\1", store),
                    min(timestamps).date(),
                    rows[0]["outcome"] == "Failed",
                )
            )
    expected = []
    for (store, day), daily_orders in brute_force.group_by(
        orders, lambda order: order[:2]
    ).items():
        baseline = [
            is_failed
            for order_store, order_day, is_failed in orders
            if order_store == store and 0 < (day - order_day).days <= 28
        ]
        n, num_failed, rate = (
            len(daily_orders),
            sum(order[2] for order in daily_orders),
            (sum(baseline) + 0.5) / (len(baseline) + 1),
        )
        p = sum(
            math.comb(n, k) * rate**k * (1 - rate) ** (n - k)
            for k in range(num_failed, n + 1)
        )
        if len(baseline) >= 20:
            expected.append((store, day, n, num_failed, len(baseline), rate, p))
    assert expected
    assert_rows(
        queries.store_failure_alerts(spark, f"{data_root}/sf0.01").drop(
            "q_value", "alert"
        ),
        expected,
    )


def test_alerts_only_on_store_with_outage(spark):
    baseline_orders = [
        (store, day, "Success" if n else "Failed")
        for store in ("1", "2")
        for day in range(4)
        for n in range(10)
    ]
    anomalous_orders = [
        (None, 4, "Failed"),
        ("1", 4, "Pending"),
        ("2.0", 4, "Failed"),
    ] * 8
    rows = [
        make_warehouse_event(
            second=day * 86_400, status=status, order_id=order_id, store_id=store
        )
        for order_id, (store, day, status) in enumerate(
            baseline_orders + anomalous_orders
        )
    ]
    events_df = make_warehouse_events_df(
        spark,
        *rows,
        make_warehouse_event(second=None, status="Failed", order_id=-1, store_id="1"),
    )
    alerts_df = detect_store_failure_spikes(events_df).select(
        "store_id", F.day("order_date"), "alert"
    )
    assert_rows(
        alerts_df,
        [
            *[(store, day, False) for store in ("1", "2") for day in (3, 4)],
            ("2", 5, True),
        ],
    )


def test_sampled_ttest_uses_published_sample(spark, data_root):
    sample = records(queries.sample_per_cohort(spark, f"{data_root}/sf0.1"))
    *stats, _, reject_null = expected_t_test(sample)
    assert stats[:2] == [3000, 3000]
    assert_rows(
        queries.transition_ttest_sampled(spark, f"{data_root}/sf0.1"),
        [(*stats, reject_null)],
    )


def test_sampling_keeps_all_rows_of_small_cohorts(spark, messy_dir):
    clicks = [
        row
        for row in run_reference_sql(messy_dir, "transition_clicks")
        if row["session_status"] in ("Failed", "Success")
    ]
    sample_df = queries.sample_per_cohort(spark, messy_dir)
    assert_rows(
        sample_df, [tuple(row[name] for name in sample_df.columns) for row in clicks]
    )


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    df = spark.range(40_000).selectExpr(
        "id AS row_id", "if(id % 4 = 0, 'Failed', 'Success') AS session_status"
    )
    sample = sorted(to_tuples(significance.sample_per_cohort(df, seed=3)))
    assert sample == sorted(
        to_tuples(significance.sample_per_cohort(df.repartition(7), seed=3))
    )
    assert sample != sorted(to_tuples(significance.sample_per_cohort(df, seed=4)))
    for cohort in brute_force.group_by(sample, lambda row: row[1]).values():
        assert len(set(cohort)) == 3000
        assert (
            max(
                abs(rank / 3000 - row_id / 40_000)
                for rank, (row_id, _) in enumerate(cohort)
            )
            < 0.04
        )


def test_label_ttests_control_false_discovery_rate(spark, data_dir):
    label_results = []
    for label, rows in brute_force.group_by(
        run_reference_sql(data_dir, "cleaned_events"), "label"
    ).items():
        failed, success = brute_force.split_cohorts(
            rows, lambda row: row["engagement_time_msec"] or 0
        )
        if label is not None and (
            result := brute_force.student_t_test(failed, success)
        ):
            label_results.append((label, len(failed), len(success), *result))
    ranked_p_values = list(
        enumerate(sorted(label_result[-1] for label_result in label_results), 1)
    )
    expected = []
    for *stats, p in label_results:
        q = min(
            other_p * len(label_results) / rank
            for rank, other_p in ranked_p_values
            if other_p >= p
        )
        expected.append((*stats, zero_tiny_p_value(p), zero_tiny_p_value(q), q < 0.05))
    assert_rows(queries.label_ttests(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("failed", "success", "expected"),
    [
        ([3, 4], [1, 2], (2, 2, 4.0, 1.0, 2 / math.sqrt(5 / 3))),
        ([5, 5], [5], (2, 1, 1.0, 0.5, None)),
        ([1, 2], [], (2, 0, None, None, None)),
        ([], [], (0, 0, None, None, None)),
    ],
)
def test_rank_sum_edge_cases(spark, failed, success, expected):
    assert_rows(
        significance.run_rank_sum_test(make_observations_df(spark, failed, success)),
        [expected],
    )


def test_bootstrap_interval_matches_numpy_resampling(spark, data_dir):
    timed_clicks = [
        row
        for row in run_reference_sql(data_dir, "transition_clicks")
        if row["engagement_time_msec"] is not None
    ]
    actual_by_label = {
        row["label"]: row
        for row in records(queries.bootstrap_engagement_gap(spark, data_dir))
    }
    rng = np.random.default_rng(0)
    for label, rows in brute_force.group_by(timed_clicks, "label").items():
        failed, success = brute_force.split_cohorts(
            rows, lambda row: row["engagement_time_msec"]
        )
        if min(len(failed), len(success)) >= 10:
            means = [
                rng.choice(values, (10_000, len(values))).mean(axis=1)
                for values in (failed, success)
            ]
            bounds, row = np.percentile(
                means[0] - means[1], [1, 5, 95, 99]
            ), actual_by_label.pop(label)
            assert row["gap_msec"] == pytest.approx(
                statistics.fmean(failed) - statistics.fmean(success)
            )
            assert (
                bounds[0] <= row["low_msec"] <= bounds[1]
                and bounds[2] <= row["high_msec"] <= bounds[3]
            )
    assert not actual_by_label


def test_bootstrap_is_deterministic_and_skips_small_cohorts(spark):
    cohort_sizes = {
        ("btn_to_a", "Failed"): 10,
        ("btn_to_a", "Success"): 30,
        ("btn_to_b", "Failed"): 9,
        ("btn_to_b", "Success"): 30,
    }
    rows = [
        make_warehouse_event(label=label, status=status, msec=n * n)
        for (label, status), size in cohort_sizes.items()
        for n in range(size)
    ]
    events_df = make_warehouse_events_df(
        spark,
        *rows,
        *[make_warehouse_event(label="btn_to_c", status="Failed", msec=1)] * 20,
    )
    result = to_tuples(bootstrap_mean_differences(events_df))
    assert [row[0] for row in result] == ["btn_to_a"]
    assert (
        result
        == to_tuples(bootstrap_mean_differences(events_df.repartition(5)))
        != to_tuples(bootstrap_mean_differences(events_df, seed=1))
    )
