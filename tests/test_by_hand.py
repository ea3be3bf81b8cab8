"""Check queries on a small synthetic dataset against hand-computed results.

Ann orders, scrolls and fails to pay; a week later she orders again and succeeds. Bob only browses. Cy never
scanned a code, and Di's order has no member type, so the analyses exclude both.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from dinertrail.cli import QUERIES
from dinertrail.config import SCROLLING_LABEL
from dinertrail.operators.cleaning import clean
from dinertrail.plans.batch_load import Lookups, transform
from dinertrail.sources.tables import read_table
from tests.builders import (
    DAY,
    CLICK_RULES,
    timestamp_at,
    param,
    make_raw_event,
    make_warehouse_event,
    write_tables,
)
from tests.support import assert_rows

WEEK = 7 * 86_400
NEXT_MONDAY = DAY.replace(day=8)
PAY = "payment/approval"

FAILED_ORDER_FIELDS = {
    "order_id": 1,
    "status": "Failed",
    "customer_id": "a",
    "store_id": "7.0",
    "customer_count": 2,
}
SUCCESSFUL_ORDER_FIELDS = {
    "order_id": 2,
    "status": "Success",
    "customer_id": "a",
    "store_id": "7",
    "customer_count": 2,
}
BROWSING_ORDER_FIELDS = {"order_id": 3, "customer_id": "b", "store_id": "8"}
WAREHOUSE_ROWS = [
    make_warehouse_event("session_start", "ann", 0, **FAILED_ORDER_FIELDS),
    make_warehouse_event(
        "Click", "ann", 2, "menus", SCROLLING_LABEL, msec=100, **FAILED_ORDER_FIELDS
    ),
    make_warehouse_event(
        "Click", "ann", 3, "menus", "x?token=1", msec=300, **FAILED_ORDER_FIELDS
    ),
    make_warehouse_event("page_view", "ann", 7, "tab", **FAILED_ORDER_FIELDS),
    make_warehouse_event("page_view", "ann", 8, "?paid=no", **FAILED_ORDER_FIELDS),
    make_warehouse_event(
        "Click",
        "ann",
        WEEK,
        "payments",
        SCROLLING_LABEL,
        msec=700,
        **SUCCESSFUL_ORDER_FIELDS,
    ),
    make_warehouse_event("page_view", "bob", 0, "tab", **BROWSING_ORDER_FIELDS),
    make_warehouse_event("session_start", "bob", 1, **BROWSING_ORDER_FIELDS),
    make_warehouse_event("page_view", "bob", 6, "menus", **BROWSING_ORDER_FIELDS),
    make_warehouse_event("Click", "cy", 0, "search", "unseen", msec=9, order_id=4),
    make_warehouse_event("session_start", "di", 0, member_type=None),
]

SECOND_EXPORT_FIELDS = {"source_file": "export 2", "export_date": DAY.replace(day=3)}
RAW_ROWS = [
    make_raw_event("session_start", "ann", 0),
    make_raw_event("Click", "ann", 1, "search", order=1, msec=10, selector="a"),
    make_raw_event("Click", "ann", 1, "search", order=1, msec=10, selector="a"),
    make_raw_event("page_view", "ann", 5, "payments", msec=5, **SECOND_EXPORT_FIELDS),
    make_raw_event("Click", "cy", 2, order=1, selector="div#promo_1"),
    make_raw_event(
        "Click", "di", None, "search", order=2, selector="a", **SECOND_EXPORT_FIELDS
    ),
    make_raw_event(
        "scroll",
        None,
        9,
        event_params=[
            param("k", "old"),
            param("K", 1.5),
            param(None, 1),
            param("k", 2),
        ],
    ),
]

TABLES = {
    "warehouse_events": WAREHOUSE_ROWS,
    "raw_events": RAW_ROWS,
    "order_status": [
        *[
            {"order_id": 1, "member_type": member_type}
            for member_type in ("Diner", "Member")
        ],
        {"order_id": 2},
    ],
    "order_sessions": [{"order_id": 1, "session_status": "Failed"}],
    "click_rules": [rule._asdict() for rule in CLICK_RULES],
}

EXPECTED = {
    "abandonment_points": [("token", 1, 0, 1, 1.0), (SCROLLING_LABEL, 1, 1, 0, 0.0)],
    "page_flow": [
        ("session_start", "menus", 2, 2, 1.0),
        ("menus", "tab", 1, 1, 0.5),
        ("menus", None, 1, 1, 0.5),
        ("tab", PAY, 1, 1, 0.5),
        ("tab", "session_start", 1, 1, 0.5),
        (PAY, None, 1, 1, 1.0),
    ],
    "ordered_funnel": [
        (1, "session_start", 2, None),
        (2, "menus", 2, 3.5),
        (3, "tab", 1, 5.0),
        (4, PAY, 1, 1.0),
    ],
    "frequent_click_sequences": [(SCROLLING_LABEL, "token", None, 1, 0)],
    "customer_retention": [(DAY, 0, 2, 2, 1.0), (DAY, 1, 1, 2, 0.5)],
    "outcomes_by_segment": [
        ("member_type", "Diner", 3, 1, 1, 0.5, 1100 / 3),
        ("login_status", None, 3, 1, 1, 0.5, 1100 / 3),
        ("customer_count", "2", 2, 1, 1, 0.5, 550.0),
        ("customer_count", None, 1, 0, 0, None, 0.0),
        ("store_id", "7", 2, 1, 1, 0.5, 550.0),
        ("store_id", "8", 1, 0, 0, None, 0.0),
    ],
    "funnel_attrition": [
        ("session_start", 1, 2, None, None, None),
        ("menus", 2, 2, 2, 1.0, 0.0),
        ("tab", 3, 2, 2, 1.0, 0.0),
        (PAY, 4, 1, 2, 0.5, 0.5),
        ("success", 5, 1, 1, 1.0, None),
        ("failed", 6, 0, 1, 0.0, None),
    ],
    "scrolling_time_study": [
        ("all", SCROLLING_LABEL, 0, 400.0, 0.4, 2, True),
        ("all", "token", 1, 300.0, 0.3, 2, False),
        ("failed", "token", 0, 300.0, 0.3, 2, False),
        ("failed", SCROLLING_LABEL, 1, 100.0, 0.1, 2, True),
    ],
    "last_event_per_visitor": [
        ("ann", 5, timestamp_at(WEEK), PAY, SCROLLING_LABEL, "Success"),
        ("bob", 8, timestamp_at(6), "menus", None, None),
    ],
    "distinct_values": [
        *[("user_pseudo_id", visitor) for visitor in ("ann", "bob")],
        *[("uri", page) for page in ("menus", "tab", PAY)],
        *[("css_path_labeled", label) for label in (None, "token", SCROLLING_LABEL)],
        *[("session_status", status) for status in (None, "Failed", "Success")],
    ],
    "dashboard_refresh": [
        ("day_store", DAY, "7", 1, 1, 1, 1, 0.0, 1, 400),
        ("day_store", DAY, "8", 1, 1, 1, 0, 1.0, 1, 0),
        ("day_store", NEXT_MONDAY, "7", 0, 0, 0, 1, None, 1, 700),
        ("day", DAY, None, 2, 2, 2, 1, 0.5, 2, 400),
        ("day", NEXT_MONDAY, None, 0, 0, 0, 1, None, 1, 700),
        ("store", None, "7", 1, 1, 1, 1, 0.0, 2, 1100),
        ("store", None, "8", 1, 1, 1, 0, 1.0, 1, 0),
        ("all", None, None, 2, 2, 2, 1, 0.5, 3, 1100),
    ],
    "load_losses": [
        ("export 1", "usable", 3, 0.6),
        ("export 1", "no_scan", 1, 0.2),
        ("export 1", "off_site", 1, 0.2),
        ("export 2", "usable", 1, 0.5),
        ("export 2", "unknown_membership", 1, 0.5),
    ],
    "session_summary": [
        (
            "ann",
            1,
            timestamp_at(0),
            timestamp_at(5),
            4,
            2,
            25,
            1,
            True,
            "menus",
            "payments",
        ),
        (
            "cy",
            1,
            timestamp_at(2),
            timestamp_at(2),
            1,
            1,
            0,
            1,
            False,
            "menus",
            "menus",
        ),
        ("di", 1, None, None, 1, 1, 0, 1, False, "search", "search"),
    ],
    "export_health": [("export 1", 5, 2, 0, 0, 0, 1), ("export 2", 2, 2, 1, 1, 2, 0)],
    "export_scope_differences": [(3, "export 2", 1, None, True, False)],
    "unlabelled_click_paths": [("search||a", 3, 2, timestamp_at(1), 0.75)],
    "raw_to_funnel": [
        ("session_start", 1),
        ("menus", 0),
        ("tab", 0),
        (PAY, 1),
        ("success", 0),
        ("failed", 1),
    ],
    "order_engagement_total": [
        (1, 5, 2, 25, timestamp_at(0), timestamp_at(5)),
        (2, 1, 1, 0, None, None),
    ],
}

# Results too long to list in full, each with the filter that selects the listed rows.
EXPECTED_SUBSETS = {
    "params_to_map": (
        "event_seq = 6",
        [(6, "k", None, 2, None, None), (6, "K", None, None, None, 1.5)],
    ),
    "discover_params": (
        "param_key IN ('k', 'myCurrentOrderId')",
        [
            ("export 1", "k", "int_value", 1, 0.2),
            ("export 2", "k", "int_value", 0, 0.0),
            ("export 1", "myCurrentOrderId", "int_value", 3, 0.6),
            ("export 2", "myCurrentOrderId", "int_value", 1, 0.5),
        ],
    ),
}

CASES = {name: ("true", rows) for name, rows in EXPECTED.items()} | EXPECTED_SUBSETS


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("story"), TABLES)

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).filter(CASES[name][0]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in CASES}


@pytest.mark.parametrize("query", CASES)
def test_query_matches_hand_computed_result(answers, query):
    assert_rows(answers[query].result(), CASES[query][1])


def test_usable_event_counts_match_cleaned_events(spark, messy_dir):
    enriched_df = transform(
        read_table(spark, messy_dir, "raw_events"), Lookups.read(spark, messy_dir)
    )
    cleaned_df = (
        clean(enriched_df.withColumnRenamed("event_seq", "row_id"))
        .select("source_file", "row_id")
        .distinct()
    )
    usable_df = (
        QUERIES["load_losses"](spark, messy_dir)
        .filter("fate = 'usable'")
        .select("source_file", "events")
    )
    assert_rows(usable_df, cleaned_df.groupBy("source_file").count().collect())
