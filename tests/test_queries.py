"""Every built-in query handles empty tables and matches its reference SQL, where one exists."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

import dinertrail
from dinertrail.cli import QUERIES
from dinertrail.plain_sql import load_sql
from tests.builders import write_tables
from tests.support import assert_matches_sql, connect_duckdb, lower_group_limits

QUERIES_WITH_SQL = sorted(
    QUERIES.keys()
    & {path.stem for path in Path(dinertrail.__file__).parent.glob("*/sql/*.sql")}
)

# Queries that return a fixed set of rows even on empty input. All others return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_profile": 19,
    "funnel_attrition": 6,
    "funnel_counts": 3,
    "funnel_report": 6,
    "ordered_funnel": 4,
    "profile_associations": 83,
    "profile_columns": 19,
    "raw_to_funnel": 6,
    "scrolling_failure_model": 3,
    "exploratory_report": 3 + 2 * 19,
    "transition_button_study": 1,
    "transition_rank_sum_test": 1,
    "transition_ttest_by_order": 1,
    "transition_ttest_full": 1,
    "transition_ttest_sampled": 1,
}


def run_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run queries for the selected tests using this fixture. Small queries mostly wait, so run them concurrently."""
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.fixture(scope="module", params=["realistic", "messy"])
def results(request, spark, data_root, messy_dir):
    data_dir = messy_dir if request.param == "messy" else f"{data_root}/sf0.01"
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "messy":
            lower_group_limits(patch)
        return connect_duckdb(data_dir), run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def results_without_input(request, spark, tmp_path_factory):
    return run_selected_queries(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name):
    connection, futures = results
    assert_matches_sql(futures[name].result(), connection, load_sql(name))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results_without_input, name):
    assert len(results_without_input[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
