"""Example-based tests for the rules that transform raw events into cleaned warehouse rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from dinertrail.analysis import funnel
from dinertrail.config import Site
from dinertrail.operators import cleaning, flatten, labelling, stitching
from dinertrail.operators.audience import select_audience
from dinertrail.plans.batch_load import Lookups, transform
from dinertrail.plans.maintenance import write_discovered_table
from dinertrail.sources.tables import read_table
from dinertrail.storage.loads import VersionedTable
from tests.builders import (
    CLICK_RULES,
    make_order_status_df,
    param,
    make_raw_event,
    raw_events,
    make_order_sessions_df,
    make_warehouse_event,
    make_warehouse_events_df,
)
from tests.support import assert_rows, column, to_tuples


def test_integer_params_are_read_from_any_value_field_with_a_whole_number(spark):
    cases = [
        ("123.0", 123),
        ("-007", -7),
        ("9223372036854775807", 2**63 - 1),
        (-(2.0**63), -(2**63)),
        ({"string_value": "undefined", "float_value": 0.5, "double_value": 4.0}, 4),
        ({"string_value": "1", "int_value": 2}, 1),
        *[
            (value, None)
            for value in (
                "1.00",
                "+1",
                " 1",
                "1\n",
                "1e3",
                "",
                2.0**63,
                float("inf"),
                float("nan"),
                None,
            )
        ],
    ]
    rows = [
        make_raw_event(
            event_params=[param("ga_session_id", 99), param("ga_session_id", value)]
        )
        for value, _ in cases
    ]
    flattened_df = flatten.flatten_params(raw_events(spark, *rows))
    assert column(flattened_df, "ga_session_id", "event_seq") == [
        expected for _, expected in cases
    ]


def test_discovered_columns_are_ordered_numbered_and_typed(spark, tmp_path):
    first_params = [
        param("x", 1),
        param("x", "last"),
        param("promo.code", "A"),
        param("X_1", 1),
        param("never", None),
        None,
    ]
    second_params = [
        param("x", 2),
        param("promo.rate", 0.1),
        param("Device", "d"),
        param("table no", 4),
        param("a`b", 1),
        param(".z", 1),
    ]
    raw_df = raw_events(
        spark,
        make_raw_event(event_params=first_params),
        make_raw_event(None, event_params=second_params),
    )
    column_metadata = sorted(to_tuples(write_discovered_table(raw_df, str(tmp_path))))
    base_columns = [
        "event_seq",
        "source_file",
        "export_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "device",
    ]
    assert [row[1:] for row in column_metadata] == [
        *[
            (name, None, None, 1 if name == "event_name" else 2)
            for name in base_columns
        ],
        ("", ".z", "int_value", 1),
        ("Device_1", "Device", "string_value", 1),
        ("X_1", "X_1", "int_value", 1),
        ("a`b", "a`b", "int_value", 1),
        ("promo", "promo.code", "string_value", 1),
        ("promo_1", "promo.rate", "double_value", 1),
        ("table no", "table no", "int_value", 1),
        ("x", "x", "string_value", 1),
        ("x_2", "x", "int_value", 1),
    ]
    assert VersionedTable(spark, str(tmp_path)).read().dtypes[-2:] == [
        ("x", "string"),
        ("x_2", "bigint"),
    ]


def test_null_user_ids_are_filled_with_max_not_nearest(spark):
    rows = [
        make_raw_event(second=n, user_id=user_id)
        for n, user_id in enumerate([None, "u9", None, "u10", None])
    ]
    prepared_df = stitching.prepare_events(raw_events(spark, *rows))
    assert column(prepared_df, "user_id", "event_seq") == [
        "u9",
        "u9",
        "u9",
        "u10",
        "u9",
    ]


@pytest.mark.usefixtures("split_small_groups")
def test_order_ids_are_forward_filled_then_backward_filled(spark):
    raw_df = raw_events(
        spark,
        *[
            make_raw_event(order=order)
            for order in [None, None, 2, None, None, 1, None, None]
        ],
    )
    assert column(stitching.prepare_events(raw_df), "order_id_filled", "event_seq") == [
        2,
        2,
        2,
        2,
        2,
        1,
        1,
        1,
    ]


def test_off_site_event_propagates_user_id_but_not_order_id(spark):
    raw_df = raw_events(
        spark,
        make_raw_event(page="https://id.example.org/callback", user_id="u", order=5),
        make_raw_event(),
    )
    assert_rows(
        stitching.prepare_events(raw_df).select(
            "user_id", "visit_login_page", "order_id_filled"
        ),
        [("u", True, None)],
    )


def test_desktop_click_qualifies_mobile_events_but_staff_click_does_not(spark):
    raw_df = raw_events(
        spark,
        make_raw_event(order=1, device={"category": "desktop"}),
        make_raw_event("page_view"),
        make_raw_event(visitor="staff", page="stores/7", order=2),
        make_raw_event(visitor="anonymous"),
        make_raw_event(visitor=None, order=3),
    )
    assert_rows(stitching.prepare_audience(raw_df).select("event_seq"), [(1,)])


@pytest.mark.usefixtures("split_small_groups")
@pytest.mark.parametrize("scope", [(), stitching.PER_EXPORT])
def test_fused_stages_match_separate_stages(spark, messy_dir, scope):
    raw_df = read_table(spark, messy_dir, "raw_events")
    expected_df = select_audience(
        stitching.prepare_events(raw_df, scope=scope), scope=scope
    )
    assert_rows(
        stitching.prepare_audience(raw_df.repartition(5), scope=scope),
        to_tuples(expected_df),
    )


def test_prepare_audience_uses_custom_site_config(spark):
    site = Site.from_json(
        '{"domain_marker": "eat.test/", "host_pattern": "eat",'
        ' "page_aliases": [["cart", "tab"]], "devices": ["tablet"]}'
    )
    tablet_fields = {"order": 1, "device": {"category": "tablet"}}
    raw_df = raw_events(
        spark,
        make_raw_event(page="https://eat.test/cart?x=1", **tablet_fields),
        make_raw_event(**tablet_fields),
    )
    assert_rows(stitching.prepare_audience(raw_df, site).select("uri"), [("tab",)])


def test_duplicate_order_key_doubles_events_and_engagement_total(spark):
    raw_df = raw_events(
        spark,
        make_raw_event(order=1, msec=10),
        make_raw_event(order=2),
        make_raw_event(order=3, msec=5),
    )
    orders_df = make_order_status_df(
        spark, {"order_id": 1}, {"order_id": 1}, {"order_id": 2}, {"order_id": None}
    )
    enriched_df = transform(
        raw_df,
        Lookups(orders_df, make_order_sessions_df(spark, {"order_id": 3}), CLICK_RULES),
    )
    assert_rows(
        enriched_df.select("order_id", "engagement_msec_total"),
        [(1, 20), (1, 20), (2, 0), (None, None)],
    )


def test_lowest_matching_rule_id_takes_precedence_in_large_rule_set(spark):
    rules = [
        labelling.ClickRule(
            n, "starts", "", "tail", "starts", f"item{400 - n}", f"label {n}"
        )
        for n in range(400)
    ]
    rules.append(
        labelling.ClickRule(-1, "unknown test", "", "path", "contains", "", "never")
    )
    paths = ["p||a>item399", "p||a>item12", "p||item1>a", None]
    events_df = make_warehouse_events_df(
        spark,
        *[make_warehouse_event(css_path=path) for path in paths],
        make_warehouse_event("scroll", css_path=paths[0]),
    )
    labels = column(
        labelling.label_clicks(events_df, reversed(rules)), "css_path_labeled", "row_id"
    )
    assert labels == ["label 1", "label 388", "p||item1>a", None, None]
    assert column(
        labelling.label_clicks(events_df, []), "css_path_labeled", "row_id"
    ) == [*paths, None]


def test_default_rules_are_live_except_one_shadowed_rule(spark):
    rules = labelling.load_default_rules()
    elements = {rule.rule_id: rule.element_text for rule in rules} | {
        31: "w-full bg-[#FFF] mt-4 py-8 px-6"
    }
    clicks = [
        make_warehouse_event(css_path=f"{rule.page_text}||div#{elements[rule.rule_id]}")
        for rule in rules
    ]
    coverage_df = labelling.compute_rule_coverage(
        make_warehouse_events_df(spark, *clicks), rules
    )
    assert len(rules) == 56
    assert_rows(
        coverage_df.filter("verdict != 'live'").select("rule_id", "verdict"),
        [(41, "shadowed")],
    )


def test_clean_drops_visitor_whose_only_scan_has_null_member_type(spark):
    events_df = make_warehouse_events_df(
        spark,
        make_warehouse_event("session_start", "a", member_type=None),
        make_warehouse_event(visitor="a"),
        make_warehouse_event("session_start", "b", member_type=""),
        make_warehouse_event("session_start", None),
    )
    assert_rows(cleaning.clean(events_df).select("row_id"), [(2,)])


def test_clean_timelines_is_idempotent(spark, messy_dir):
    cleaned_df = cleaning.clean_timelines(
        read_table(spark, messy_dir, "warehouse_events")
    )
    assert_rows(cleaning.clean_timelines(cleaned_df), to_tuples(cleaned_df))


def test_modifiers_run_in_order_and_row_functions_preserve_data(spark, messy_dir):
    events_df = read_table(spark, messy_dir, "warehouse_events")
    uri_modifier = cleaning.make_row_modifier(
        lambda row: {**row, "uri": "?"}, lambda row: {**row, "uri": row["uri"] + "x"}
    )
    modified_df = cleaning.apply_modifiers(
        events_df, [uri_modifier, cleaning.merge_payment_pages]
    )
    assert_rows(
        modified_df, to_tuples(events_df.withColumn("uri", lit("payment/approval")))
    )
    assert_rows(
        cleaning.apply_modifiers(
            events_df, [cleaning.merge_payment_pages, uri_modifier]
        )
        .select("uri")
        .distinct(),
        [("?x",)],
    )


def test_outcome_counts_only_for_visitors_ending_on_payment_page(spark):
    def make_visit_events(visitor, *pages):
        scan_event = make_warehouse_event("session_start", visitor)
        return [
            scan_event,
            *[
                make_warehouse_event("page_view", visitor, n, page, status="Failed")
                for n, page in enumerate(pages, 1)
            ],
        ]

    events_df = make_warehouse_events_df(
        spark,
        *make_visit_events("a", "payments", "customer-receipt"),
        *make_visit_events("b", "?code=1"),
        *make_visit_events("z", "menus"),
    )
    expected = {
        "session_start": 3,
        "menus": 1,
        "tab": 0,
        "payment/approval": 2,
        "success": 0,
        "failed": 1,
    }
    assert_rows(funnel.funnel_lines(events_df), expected.items())
