from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from dinertrail.analysis import failure_prediction, queries, segments
from dinertrail.analysis.scrolling_model import fit_logistic
from dinertrail.config import SCROLLING_LABEL
from dinertrail.operators.reshape import constant_table
from dinertrail.plans import studies
from dinertrail.sources.tables import read_table
from dinertrail.storage.loads import VersionedTable
from tests import brute_force
from tests.builders import make_warehouse_event, make_warehouse_events_df
from tests.support import assert_rows, records, run_reference_sql, to_tuples


def test_scrolling_model_maximises_likelihood(spark, data_dir):
    events_with_outcome = [
        row
        for row in run_reference_sql(data_dir, "cleaned_events")
        if row["outcome"] in ("Failed", "Success")
    ]
    samples = []
    for rows in brute_force.group_by(events_with_outcome, "order_id").values():
        scroll_msec = sum(
            row["engagement_time_msec"] or 0
            for row in rows
            if row["label"] == SCROLLING_LABEL
        )
        clicks = sum(row["event_name"] == "Click" for row in rows)
        samples.append(
            (
                1,
                math.log1p(max(scroll_msec, 0) / 1000),
                math.log1p(clicks),
                rows[0]["outcome"] == "Failed",
            )
        )
    features = np.array(samples)[:, :3]
    outcomes = np.array(samples)[:, 3]

    terms, coefficients, std_errors, order_counts = zip(
        *to_tuples(queries.scrolling_failure_model(spark, data_dir))
    )
    assert terms == ("intercept", "scroll", "activity") and set(order_counts) == {
        len(samples)
    }
    probabilities = 1 / (1 + np.exp(-features @ coefficients))
    assert features.T @ (outcomes - probabilities) == pytest.approx(0, abs=1e-8)
    fisher_information = (features.T * probabilities * (1 - probabilities)) @ features
    assert std_errors == pytest.approx(
        np.sqrt(np.diag(np.linalg.inv(fisher_information))), rel=1e-7
    )


@pytest.mark.parametrize(
    "cases",
    [
        pytest.param([], id="no cases"),
        pytest.param([(0.0, True), (1.0, True)], id="one outcome"),
        pytest.param([(2.0, True), (2.0, False)], id="constant input"),
        pytest.param([(0.0, False), (1.0, False), (2.0, True)], id="separable"),
        pytest.param(
            [(0.0, False), (0.0, True), (2.0, True)], id="separable but for ties"
        ),
    ],
)
def test_fit_logistic_returns_none_without_unique_finite_mle(spark, cases):
    df = constant_table(spark, cases, "x double, outcome boolean").withColumn(
        "weight", lit(1)
    )
    assert fit_logistic(df, ["x"]) is None


def test_failure_prediction_generalises_to_holdout_orders(spark, data_root, tmp_path):
    events_df = read_table(spark, f"{data_root}/sf0.1", "warehouse_events")
    holdout_df = studies.failure_prediction_study(events_df, str(tmp_path)).filter(
        "held_out"
    )
    scores, outcomes = zip(
        *to_tuples(holdout_df.select("failure_probability", "failed"))
    )
    auc = brute_force.area_under_roc(scores, outcomes)
    assert (
        len(scores) > 1000
        and auc > 0.62
        and np.mean(scores) == pytest.approx(np.mean(outcomes), abs=0.03)
    )
    (metrics,) = records(
        VersionedTable(spark, str(tmp_path / "held_out_quality")).read()
    )
    assert (metrics["orders"], metrics["area_under_roc"]) == (
        len(scores),
        pytest.approx(auc, abs=0.001),
    )


def test_every_order_with_known_outcome_is_scored(spark, messy_dir, tmp_path):
    scores_df = studies.failure_prediction_study(
        read_table(spark, messy_dir, "warehouse_events"), str(tmp_path)
    )
    expected = []
    for order_id, rows in brute_force.group_by(
        run_reference_sql(messy_dir, "cleaned_events"), "order_id"
    ).items():
        first_day = min(
            (row["datetime"].date().isoformat() for row in rows if row["datetime"]),
            default="",
        )
        if rows[0]["outcome"] in ("Failed", "Success"):
            expected.append(
                (
                    order_id,
                    rows[0]["outcome"] == "Failed",
                    first_day >= "2024-01-15",
                    True,
                )
            )
    assert_rows(
        scores_df.withColumn(
            "failure_probability", col("failure_probability").between(0, 1)
        ),
        expected,
    )


@pytest.mark.parametrize(("second", "probability"), [(0, 1.0), (30 * 86_400, 0.5)])
def test_prediction_handles_single_class_or_empty_training_set(
    spark, tmp_path, second, probability
):
    events_df = make_warehouse_events_df(
        spark, make_warehouse_event(second=second, status="Failed", order_id=1)
    )
    (row,) = records(
        failure_prediction.predict_failures(events_df, str(tmp_path / "model"))
    )
    assert row["failure_probability"] == probability


def test_order_features_ignore_later_pages(spark):
    menu_events = [
        make_warehouse_event(label=SCROLLING_LABEL, msec=900, order_id=order_id)
        for order_id in (1, 2)
    ]
    tab_event = make_warehouse_event(
        second=60,
        uri="tab",
        label=SCROLLING_LABEL,
        msec=5000,
        order_id=2,
        order_status="PAID",
    )
    assert (
        failure_prediction.build_order_features(
            make_warehouse_events_df(spark, *menu_events, tab_event)
        )
        .drop("order_id")
        .distinct()
        .count()
        == 1
    )


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, data_dir, tmp_path
):
    segmented_df = studies.segmentation_study(
        read_table(spark, data_dir, "warehouse_events"), str(tmp_path)
    )
    expected = [
        (
            visitor_id,
            sum(row["event_name"] == "Click" for row in rows),
            sum(row["label"] == SCROLLING_LABEL for row in rows),
            len({row["order_id"] for row in rows} - {None}),
            max(sum(row["engagement_time_msec"] or 0 for row in rows), 0) / 1000,
        )
        for visitor_id, rows in brute_force.group_by(
            run_reference_sql(data_dir, "cleaned_events"), "user_pseudo_id"
        ).items()
    ]
    assert_rows(segmented_df.drop("segment"), expected)

    matrix = np.array(to_tuples(segmented_df.drop("user_pseudo_id")))
    features, segment_ids = np.log1p(matrix[:, :4]), matrix[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segment_ids == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segment_ids
    ).mean() >= 0.98
    assert ((features - centroids[segment_ids]) ** 2).sum() <= 0.42 * (
        features**2
    ).sum()

    model_df = VersionedTable(spark, str(tmp_path)).read()
    assert_rows(
        segments.assign_segments(segmented_df.drop("segment"), model_df),
        to_tuples(segmented_df),
    )


def test_identical_visitors_share_one_segment(spark, tmp_path):
    events_df = make_warehouse_events_df(
        spark,
        *[make_warehouse_event("session_start", visitor_id) for visitor_id in "abc"],
    )
    assert (
        to_tuples(
            studies.segmentation_study(events_df, str(tmp_path)).select("segment")
        )
        == [(0,)] * 3
    )
