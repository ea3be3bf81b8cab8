"""Check physical plans for scalability regressions."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from dinertrail.cli import QUERIES
from dinertrail.operators import flatten
from dinertrail.operators.stitching import prepare_audience
from dinertrail.sources.tables import read_table

# The JVM does not JIT-compile methods above this bytecode size, and interpreting them is several times slower.
MAX_COMPILED_METHOD_BYTES = 8000

MAP_ONLY_QUERIES = [
    "flatten_params",
    "classify_uri",
    "label_clicks",
    "params_to_map",
    "apply_row_modifiers",
]


def get_explain_output(df, mode="simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_max_method_size(df) -> int:
    return max(
        map(
            int,
            re.findall(r"maxMethodCodeSize:(\d+)", get_explain_output(df, "codegen")),
        )
    )


@pytest.mark.parametrize("name", MAP_ONLY_QUERIES)
def test_map_only_queries_avoid_shuffles_and_python_udfs(
    shuffling_session, messy_dir, name
):
    assert not re.search(
        "Exchange|Python|Arrow",
        get_explain_output(QUERIES[name](shuffling_session, messy_dir)),
    )


def test_prepare_audience_scans_shuffles_and_sorts_once(shuffling_session, messy_dir):
    plan = get_explain_output(
        prepare_audience(read_table(shuffling_session, messy_dir, "raw_events"))
    )
    assert [
        plan.count(node) for node in ("FileScan", "Exchange", "Sort [", "Join")
    ] == [1, 1, 1, 0]


def test_prepare_audience_codegen_stays_below_jit_limit(shuffling_session, data_dir):
    audience_df = prepare_audience(
        read_table(shuffling_session, data_dir, "raw_events")
    )
    assert get_max_method_size(audience_df) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    "name", ["flatten_params", "label_clicks", "enrich_events", "session_summary"]
)
def test_complex_query_codegen_stays_below_jit_limit(
    shuffling_session, data_root, name
):
    assert (
        get_max_method_size(QUERIES[name](shuffling_session, f"{data_root}/sf0.001"))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_parameter_grid_partition_count_scales_with_size(
    shuffling_session, messy_dir, monkeypatch
):
    expected = QUERIES["discover_params"](shuffling_session, messy_dir).collect()
    monkeypatch.setattr(flatten, "GRID_TILE_SIDE", 2)
    tiled_df = QUERIES["discover_params"](shuffling_session, messy_dir)
    assert (
        int(re.search(r"down#\d+, (\d+)\)", get_explain_output(tiled_df))[1])
        >= len(expected) / 4
    )
    assert sorted(tiled_df.collect()) == sorted(expected)


def test_cleaning_aggregates_visitors_once(shuffling_session, messy_dir):
    assert (
        get_explain_output(
            QUERIES["engagement_by_label"](shuffling_session, messy_dir)
        ).count("FileScan")
        == 2
    )


def test_funnel_scans_once_with_column_pruning_and_predicate_pushdown(
    shuffling_session, messy_dir
):
    plan = get_explain_output(
        QUERIES["funnel_report"](shuffling_session, messy_dir), "formatted"
    )
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert read_schema.count(":") == 7 and "IsNotNull(member_type)" in plan


@pytest.mark.parametrize(
    "name",
    ["enrich_events", "discover_params", "engagement_by_label", "order_key_audit"],
)
def test_only_bounded_inputs_are_broadcast(shuffling_session, messy_dir, name):
    plan = get_explain_output(QUERIES[name](shuffling_session, messy_dir))
    assert not re.search("CartesianProduct|NestedLoop", plan)
    assert all(
        "TakeOrdered" in child_node
        for child_node in re.findall(r"- BroadcastExchange.*\n(.*)", plan)
    )
