"""Skew-handling operators match plain joins and windows while distributing rows evenly across partitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lead,
    row_number,
    spark_partition_id,
    when,
)

from dinertrail.analysis.journeys import get_top_journeys
from dinertrail.operators import ordering, ranking, skew
from dinertrail.operators.stitching import stitch_flat_events
from tests.builders import make_warehouse_event, make_warehouse_events_df
from tests.support import assert_rows, to_tuples

ORDER_COLUMNS = ["time", "id"]


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows share one key and time, and a ninth have a null key."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'large' WHEN id % 9 > 1 THEN string(pmod(hash(id), 400)) END AS key",
        "CASE WHEN id % 3 = 0 THEN 50 ELSE pmod(hash(id, 1), 100) END AS time",
        "pmod(hash(id, 2), 1000) - 500 AS value",
    )


@pytest.fixture
def rows(spark, split_small_groups):
    return make_skewed_df(spark, 2_000)


@pytest.fixture
def order(spark):
    return [col(name) for name in ORDER_COLUMNS]


def get_max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, how):
    summary_df = skew.summarise(rows, ["key"], total=F.sum("value"))
    condition = "key = 'large' OR total > 0"
    joined_df = skew.salted_join(
        rows, summary_df, ["key"], ["id"], how, lambda df: df.filter(condition)
    )
    assert_rows(
        joined_df,
        to_tuples(
            rows.join(summary_df.filter(condition), "key", how).select(
                *joined_df.columns
            )
        ),
    )


def test_salted_join_distributes_hot_and_null_keys(shuffling_session):
    df = make_skewed_df(shuffling_session, 1_500_000)
    joined_df = skew.salted_join(
        df, skew.summarise(df, ["key"], total=F.sum("value")), ["key"], ["id"]
    )
    assert get_max_partition_share(joined_df) < 0.08


def test_unmatched_hot_key_is_distributed(shuffling_session):
    df = make_skewed_df(shuffling_session, 1_500_000)
    lookup_df = df.filter("key != 'large'").groupBy("key").count()
    assert get_max_partition_share(skew.look_up(df, lookup_df, ["key"], ["id"])) < 0.08
    assert (
        get_max_partition_share(
            skew.filter_groups_by_condition(df, ["key"], col("value") > 0, ["id"])
        )
        < 0.08
    )


def test_slicing_distributes_group_with_identical_timestamps(shuffling_session, order):
    df = make_skewed_df(shuffling_session, 3_000_000).dropna()
    numbered_df = ordering.SortedGroups(df, ["key"], order).with_folds(
        df, n=ordering.row_number()
    )
    assert get_max_partition_share(numbered_df.filter("n > 0")) < 0.08


def test_limited_slices_are_all_allocated_to_large_groups(spark, order, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_SLICES", 12)
    df = make_skewed_df(spark, 1_200_000).dropna()
    sliced_df = ordering.SortedGroups(df, ["key"], order).sliced(df)
    assert (
        sliced_df.filter("key = 'large'").select(ordering.SLICE).distinct().count()
        >= 12
    )


def test_folds_can_keep_sliced_groups_sorted(
    shuffling_session, split_small_groups, order
):
    df = make_skewed_df(shuffling_session, 2_000).dropna()
    groups = ordering.SortedGroups(df, ["key"], order, keep_sorted=True)
    numbered_rows = (
        groups.with_folds(df, n=ordering.row_number()).select("key", "n").collect()
    )
    assert (
        groups.has_large
        and numbered_rows == sorted(numbered_rows)
        and len(numbered_rows) == df.count()
    )


def test_only_large_groups_are_sliced(spark, order):
    df = make_skewed_df(spark, 600_000).dropna()
    sliced_df = ordering.SortedGroups(df, ["key"], order).sliced(df)
    assert_rows(
        sliced_df.filter(col(ordering.SLICE) > 0).select("key").distinct(), [("large",)]
    )
    assert not ordering.SortedGroups(
        df.filter("key != 'large'"), ["key"], order
    ).has_large


@pytest.mark.parametrize("keys", [["key"], []])
def test_folds_match_plain_window_functions(rows, order, keys):
    value = when(col("id") % 5 > 0, col("value"))
    window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    cases = {
        "total": (ordering.running_sum(value), F.sum(value).over(window)),
        "least": (ordering.running_min(value), F.min(value).over(window)),
        "place": (ordering.row_number(), row_number().over(window)),
        "greatest": (
            ordering.group_max(value),
            F.max(value).over(Window.partitionBy(*keys)),
        ),
        "next": (ordering.lead(value), lead(value).over(window)),
    }
    groups = ordering.SortedGroups(rows, keys, order)
    assert groups.sliced(rows).select(ordering.SLICE).distinct().count() > 30
    actual_df = groups.with_folds(
        rows, **{name: fold for name, (fold, _) in cases.items()}
    )
    assert_rows(
        actual_df,
        to_tuples(
            rows.withColumns(
                {name: window_expr for name, (_, window_expr) in cases.items()}
            )
        ),
    )


def test_stitching_distributes_large_session_and_null_visitor_events(shuffling_session):
    flat_df = make_skewed_df(shuffling_session, 3_000_000).selectExpr(
        "id AS event_seq",
        "timestamp_seconds(time) AS datetime",
        "key AS user_pseudo_id",
        "'Click' AS event_name",
        "string(NULL) AS user_id",
        "'mobile' AS device_category",
        "'sg.example' AS page_location",
        "1L AS ga_session_id",
        "if(id = 1500000, 7L, NULL) AS current_order_id",
    )
    counts_df = (
        stitch_flat_events(flat_df)
        .groupBy(spark_partition_id())
        .agg(F.count("*"), count_if("in_audience"))
    )
    _, partition_sizes, audience_counts = zip(*counts_df.collect())
    assert (
        max(partition_sizes) / sum(partition_sizes) < 0.08
        and sum(audience_counts) == 1_000_000
    )


@pytest.mark.usefixtures("split_small_groups")
@pytest.mark.parametrize("count", [2, 3])
def test_top_journeys_include_large_order_when_ranked_in_top_n(spark, count):
    journeys = (
        [["menus"]] * 300 + [["tab"]] * 200 + [["menus", "tab"] * 150, ["tab"] * 100]
    )
    rows = [
        make_warehouse_event(uri=page, order_id=order)
        for order, pages in enumerate(journeys)
        for page in pages
    ]
    top_df = get_top_journeys(
        make_warehouse_events_df(spark, make_warehouse_event("session_start"), *rows),
        count,
    )
    assert_rows(
        top_df.select("journey", "orders"),
        [("menus", 300), ("tab", 201), (">".join(journeys[-2]), 1)][:count],
    )


def test_rank_rows_sorts_strings_by_code_point(spark, split_small_groups):
    words = ["", "B", "a", "a b", "é", "￿", "😀", '"', "\\", "z\n"]
    df = spark.createDataFrame(zip(words), "word string")
    assert_rows(
        ranking.rank_rows(df, [col("word")], "n"),
        [(word, n) for n, word in enumerate(sorted(words), 1)],
    )


def test_exact_quantiles_match_numpy(rows):
    rows = rows.withColumn("kind", col("id") % 2)
    counts_df = rows.groupBy("kind", "value").agg(F.count("*").alias("frequency"))
    quantiles = {"least": 0.0, "low": 0.123, "median": 0.5, "most": 1.0}
    values = [
        [
            value
            for (value,) in rows.filter(col("kind") == kind).select("value").collect()
        ]
        for kind in (0, 1)
    ]
    expected = [
        (kind, *np.quantile(values[kind], list(quantiles.values())).tolist())
        for kind in (0, 1)
    ]
    assert_rows(
        ranking.exact_quantiles(counts_df, "kind", "value", quantiles), expected
    )
