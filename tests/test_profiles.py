"""Tests for associations, sketches, the exploratory report and chart tables."""

from __future__ import annotations

import bisect
import collections
import datetime

import pytest

from dinertrail.analysis import queries, sketches
from dinertrail.analysis.charts import build_chart_tables
from dinertrail.analysis.exploration import exploratory_report
from dinertrail.analysis.profile import TableProfile
from dinertrail.config import FUNNEL_STEPS
from dinertrail.operators.reshape import constant_table
from dinertrail.plans.queries import approx_funnel_reach
from dinertrail.sources.tables import read_table
from tests import brute_force
from tests.builders import make_warehouse_event, make_warehouse_events_df
from tests.support import assert_rows, column, records, run_reference_sql, to_tuples


def assert_near_rank(values, estimate, quantile, tolerance):
    values = sorted(values)
    min_rank = bisect.bisect_left(values, estimate) + 1
    max_rank = bisect.bisect_right(values, estimate)
    rank_tolerance = tolerance * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= quantile * len(values)
        <= max_rank + rank_tolerance
    )


def test_associations_match_brute_force(spark, data_dir):
    events = run_reference_sql(data_dir, "cleaned_events")
    actual_df = queries.profile_associations(spark, data_dir)
    expected = []
    for a, b, measure in set(
        to_tuples(actual_df.select("column_a", "column_b", "measure"))
    ):
        pairs = [
            (row[a], row[b])
            for row in events
            if row[a] is not None and row[b] is not None
        ]
        expected.append(
            (a, b, measure, len(pairs), brute_force.association(measure, pairs))
        )
    assert collections.Counter(row[2] for row in expected) == {
        "pearson": 3,
        "correlation_ratio": 24,
        "uncertainty": 56,
    }
    assert_rows(actual_df, expected)


def test_profile_handles_full_bigint_range_and_degenerate_columns(spark):
    rows = [
        (-(2**63), 5, None),
        (-1, 5, None),
        (0, None, None),
        (2**63 - 1, None, None),
    ]
    profile = TableProfile(
        constant_table(spark, rows, "wide bigint, same bigint, none bigint")
    )
    histograms_df = profile.histograms(["wide", "same", "none"])
    assert column(histograms_df.filter("column_name = 'wide'"), "frequency", "bin") == [
        1,
        0,
        0,
        0,
        1,
        1,
        0,
        0,
        0,
        1,
    ]
    assert (
        column(histograms_df.filter("column_name != 'wide'"), "frequency", "bin")
        == [2] + [0] * 9
    )
    summary = {row[0]: row[2:] for row in to_tuples(profile.summary())}
    assert summary["wide"][:6] == (4, 0, 4, -(2**63), 2**63 - 1, -0.5)
    assert summary["same"] == (4, 2, 1, 5, 5, 5.0, 0.0, 5.0, 5.0, 5.0)
    assert summary["none"] == (4, 4, 0, *[None] * 7)


def test_approx_funnel_reach_is_within_tolerance(spark, data_dir):
    visitors = collections.defaultdict(list)
    for row in run_reference_sql(data_dir, "cleaned_events"):
        if row["datetime"] and row["step"] in FUNNEL_STEPS:
            day = row["datetime"].date()
            periods = {
                "day": day,
                "week": day - datetime.timedelta(day.weekday()),
                "month": day.replace(day=1),
            }
            for period in periods.items():
                visitors[*period, row["step"]].append(row["user_pseudo_id"])
    actual = {
        row[:3]: row[3:] for row in to_tuples(approx_funnel_reach(spark, data_dir))
    }
    assert actual == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.03))
        for key, ids in visitors.items()
    }


def test_approx_engagement_quantiles_are_within_rank_tolerance(spark, data_dir):
    engagement_events = [
        row
        for row in run_reference_sql(data_dir, "cleaned_events")
        if None not in (row["label"], row["engagement_time_msec"])
    ]
    groups = brute_force.group_by(
        engagement_events, lambda row: (row["label"], row["session_status"])
    )
    actual = {
        row[:2]: row[2:]
        for row in to_tuples(queries.approx_engagement_quantiles(spark, data_dir))
    }
    assert set(actual) == {key for key in groups if key[1] in ("Failed", "Success")}
    for key, (count, *estimates) in actual.items():
        assert count == len(groups[key]) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert_near_rank(
                [row["engagement_time_msec"] for row in groups[key]],
                estimate,
                quantile,
                0.002,
            )


def test_approx_profile_is_within_tolerance(spark, data_dir):
    events = records(read_table(spark, data_dir, "warehouse_events"))
    actual = to_tuples(queries.approx_profile(spark, data_dir))
    assert len(actual) == 19
    for name, non_null_count, null_count, distinct_count, median in actual:
        values = [row[name] for row in events if row[name] is not None]
        assert (non_null_count, null_count, distinct_count) == (
            len(values),
            len(events) - len(values),
            pytest.approx(len(set(values)), rel=0.03),
        )
        if values and isinstance(values[0], int):
            assert_near_rank(values, median, 0.5, 0.002)
        else:
            assert median is None


def test_sketches_stay_accurate_when_input_exceeds_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 5)
    count, offset = 2_000_000, 2**60
    ((*_, distinct_count, median),) = to_tuples(
        sketches.build_approx_profile(
            spark.range(offset + 1, offset + 2 * count, 2, 16)
        )
    )
    assert distinct_count == pytest.approx(count, rel=0.03)
    assert median % 2 == 1 and (median - offset) / 2 / count == pytest.approx(
        0.5, abs=0.001
    )

    visitor_expr = "if(id % 500 = 0, '', if(id % 1001 = 1, 'light', if(id % 3 = 1, 'shared', string(id))))"
    frequent_df = sketches.find_frequent_visitors(
        spark.range(count, numPartitions=16).selectExpr(
            f"{visitor_expr} AS user_pseudo_id"
        )
    )
    shares = {
        visitor_id: event_count / count
        for visitor_id, event_count, _ in to_tuples(frequent_df)
    }
    assert shares == pytest.approx({"": 0.002, "shared": 0.3323}, abs=0.0005)


def test_approx_heavy_visitors_finds_all_heavy_hitters(spark, data_dir):
    visitor_ids_df = (
        read_table(spark, data_dir, "raw_events").select("user_pseudo_id").dropna()
    )
    counts = collections.Counter(
        visitor_id for (visitor_id,) in to_tuples(visitor_ids_df)
    )
    actual = to_tuples(queries.approx_heavy_visitors(spark, data_dir))
    heavy_hitters = {
        visitor_id
        for visitor_id, event_count in counts.items()
        if event_count >= 0.002 * counts.total()
    }
    assert {row[0] for row in actual} >= heavy_hitters
    for visitor_id, event_count, total in actual:
        assert total == counts.total() and counts[visitor_id] >= 0.001 * total >= abs(
            event_count - counts[visitor_id]
        )


def test_exploratory_report_sections_match_column_roles(spark):
    df = spark.range(300).selectExpr(
        "id AS order_id",
        "id * id AS spend",
        "if(id < 100, 'early', 'late') AS shift",
        "id % 3 AS seats",
        "concat('note ', id % 200) AS note",
        "timestamp_seconds(1704067200 + id * 3600) AS placed",
        "'x' AS fixed",
        "string(NULL) AS unused",
    )
    report = records(exploratory_report(df.union(df.filter("order_id = 0"))))
    rows_by_column = brute_force.group_by(
        report, lambda row: (row["column_name"], row["role"])
    )
    category_sections = {"counts", "top_values", "correlation_ratio", "uncertainty"}
    assert {
        key: {row["section"] for row in rows} for key, rows in rows_by_column.items()
    } == {
        (None, "table"): {"overview"},
        ("order_id", "identifier"): {"counts", "top_values"},
        ("spend", "measure"): {"counts", "statistics", "histogram"},
        ("shift", "category"): category_sections,
        ("seats", "category"): category_sections,
        ("note", "text"): {"counts", "top_values"},
        ("placed", "time"): {"counts", "rows_by_week"},
        ("fixed", "constant"): {"counts", "top_values"},
        ("unused", "empty"): {"counts"},
    }
    values = {(row["column_name"], row["item"]): row["value"] for row in report}
    assert (
        values[None, "rows"],
        values[None, "repeated_rows"],
        values["unused", "missing"],
    ) == (301, 1, 301)
    assert (
        values["shift", "early"],
        values["placed", "2024-01-01"],
        values["spend", "p50"],
    ) == (101, 169, 149**2)


def test_chart_totals_match_order_and_event_counts(spark, data_dir):
    events = run_reference_sql(data_dir, "cleaned_events")
    expected_totals = {
        "orders": len({row["order_id"] for row in events} - {None}),
        "events": len(events),
    }
    charts_df = queries.client_chart_tables(spark, data_dir).filter(
        "measure IN ('orders', 'events')"
    )
    totals_df = charts_df.groupBy("chart", "measure").sum()
    assert [
        total == expected_totals[measure] for _, measure, total in to_tuples(totals_df)
    ] == [True] * 12


def test_charts_categorise_order_by_local_time_and_behaviour(spark):
    order_fields = {
        "order_id": 1,
        "status": "Success",
        "ga_session_number": "2.0",
        "customer_count": 4,
        "login_status": "guest",
    }
    events_df = make_warehouse_events_df(
        spark,
        make_warehouse_event("session_start", second=-3600, **order_fields),
        make_warehouse_event(
            second=-3500, uri="tab", label="diner-pay-whole_bill", **order_fields
        ),
        make_warehouse_event(
            second=-3450, uri="tab", label="diner-pay-own_share", **order_fields
        ),
        make_warehouse_event(
            second=-3400,
            uri="payments",
            label="diner-pay-btn-from_payments",
            **order_fields,
        ),
    )
    charts_df = build_chart_tables(events_df, "Asia/Singapore").filter(
        "measure = 'orders'"
    )
    assert dict(to_tuples(charts_df.select("chart", "category"))) == {
        "orders_by_day": "2024-01-01",
        "orders_by_weekday": "Mon",
        "orders_by_hour": "07",
        "orders_by_login_method": "guest",
        "orders_by_membership": "Diner",
        "orders_by_table_size": "4",
        "orders_by_visit": "returning",
        "orders_by_bill_split": "own_share",
        "orders_by_furthest_step": "payment/approval",
        "orders_by_time_to_payment": "under 05 min",
    }
