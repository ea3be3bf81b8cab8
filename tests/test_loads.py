"""Tests for the load jobs, including interruptions, reruns and invalid input."""

from __future__ import annotations

import datetime

import pytest

from dinertrail.analysis import queries as analyses
from dinertrail.operators.labelling import ClickRule
from dinertrail.plans import maintenance, studies
from dinertrail.plans.batch_load import Lookups, load_all, load_each
from dinertrail.plans.bucket_load import load_backup, load_inbox
from dinertrail.plans.held_events import HeldEventStore
from dinertrail.plans.reporting import load_weekly
from dinertrail.plans.staged_load import StagedLoad
from dinertrail.sources.bucket import INBOX, Bucket
from dinertrail.sources.exports import Exports
from dinertrail.sources.tables import read_table
from dinertrail.storage.loads import VersionedTable
from dinertrail.storage.warehouse import Warehouse
from tests.bucket_files import (
    ALL_FILES,
    OTHER_FILES,
    VALID_EXPORTS,
    MALFORMED_EXPORTS,
    make_export_json,
    read_files,
    write_files,
)
from tests.builders import (
    DAY,
    CLICK_RULES,
    make_order_status_df,
    make_raw_event,
    raw_events,
    make_order_sessions_df,
    make_warehouse_event,
    make_warehouse_events_df,
)
from tests.support import (
    assert_rows,
    column,
    with_failing_task,
    records,
    run_reference_sql,
    to_tuples,
)


@pytest.fixture
def lookups(spark):
    return Lookups(
        make_order_status_df(spark, {"order_id": 1}),
        make_order_sessions_df(spark),
        CLICK_RULES,
    )


def stop(*_):
    raise InterruptedError


def test_inbox_load_stores_and_archives_each_readable_export_once(
    spark, tmp_path, monkeypatch
):
    bucket = Bucket(spark, write_files(tmp_path, ALL_FILES))
    warehouse = Warehouse.fresh(spark)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(bucket, "archive", stop)
        load_inbox(bucket, warehouse, CLICK_RULES)
    write_files(
        tmp_path,
        {
            "json_data/late.json": make_export_json(
                make_raw_event(second=2, user_id="u")
            )
        },
    )
    report_df = load_inbox(bucket, warehouse, CLICK_RULES)

    assert_rows(
        warehouse.read().select(
            "source_file",
            "row_no",
            "order_id",
            "session_status",
            "engagement_msec_total",
        ),
        [
            *[
                (f"json_data/{folder}site events 1.json", row_no, 1, "Success", 15)
                for folder in ("", "resent/")
                for row_no in (0, 1)
            ],
            ("json_data/site events [2] 100%.json.gz", 0, 2, "Failed", 0),
            ("json_data/_hidden/.site events.json", 0, None, None, None),
            ("json_data/late.json", 0, None, None, None),
        ],
    )
    assert_rows(
        report_df.filter("rows_loaded > 0").select("object_path"),
        [("json_data/late.json",)],
    )
    assert_rows(
        report_df.filter("status = 'failed' AND error IS NOT NULL").select(
            "object_path"
        ),
        zip(MALFORMED_EXPORTS),
    )
    assert read_files(tmp_path, "json_data") == MALFORMED_EXPORTS
    archived_files = read_files(tmp_path, "past")
    assert len(archived_files) == len(VALID_EXPORTS) + 2
    assert (
        archived_files["past/site events 1.json"]
        == OTHER_FILES["past/site events 1.json"]
    )


def test_exports_are_not_archived_before_commit(spark, tmp_path, monkeypatch):
    bucket = Bucket(spark, write_files(tmp_path, VALID_EXPORTS))
    warehouse = Warehouse.fresh(spark)
    monkeypatch.setattr(warehouse.loads.folder, "rename", stop)
    with pytest.raises(InterruptedError):
        load_inbox(bucket, warehouse, CLICK_RULES)
    assert read_files(tmp_path, "") == VALID_EXPORTS and warehouse.read().isEmpty()


def test_file_overwritten_during_load_stays_in_inbox(spark, tmp_path):
    bucket = Bucket(
        spark, write_files(tmp_path, {"json_data/a.json": make_export_json()})
    )
    exports = Exports(bucket.files([INBOX]))
    write_files(tmp_path, {"json_data/a.json": make_export_json(make_raw_event())})
    bucket.archive(exports.readable())
    assert list(read_files(tmp_path, "")) == ["json_data/a.json"]


def test_backup_load_reports_every_file_and_retires_only_stored_exports(
    spark, tmp_path
):
    bucket = Bucket(spark, write_files(tmp_path, ALL_FILES))
    warehouse = Warehouse.fresh(spark)
    retire_calls = []

    def record_retire_call(exports_df):
        retire_calls.append((exports_df.count(), warehouse.read().count()))

    expected = {
        path: ("skipped", 0, 0, 0, 0, 0) for path in VALID_EXPORTS | MALFORMED_EXPORTS
    } | {
        "json_data/site events 1.json": ("loaded", 2, 4, 1, 1, 30),
        "json_data/site events [2] 100%.json.gz": ("loaded", 1, 1, 0, 1, 0),
        "json_data/site events no rows.json": ("loaded", 0, 0, 0, 0, 0),
        "json_data/site events empty.json": ("failed", 0, 0, 0, 0, 0),
        "json_data/site events cut off.json": ("failed", 0, 0, 0, 0, 0),
    }
    report_df = load_backup(bucket, warehouse, CLICK_RULES, retire=record_retire_call)
    assert_rows(
        report_df.drop("error"),
        [(path, *load_result) for path, load_result in expected.items()],
    )
    load_backup(bucket, warehouse, CLICK_RULES, retire=record_retire_call)
    assert retire_calls == [(3, 5), (3, 5)]


def test_batch_load_is_idempotent_and_stitches_across_exports(spark, lookups):
    warehouse = Warehouse.fresh(spark)
    raw_df = raw_events(
        spark, make_raw_event(order=1), make_raw_event(second=1, source_file="export 2")
    )
    with pytest.raises(Exception, match="made-up failure"):
        load_all(with_failing_task(raw_df), lookups, warehouse)
    for batch_df in (raw_df.filter("event_seq = 0"), raw_df, raw_df):
        load_all(batch_df, lookups, warehouse)
    assert_rows(
        warehouse.read().select("source_file", "order_id"),
        [("export 1", 1), ("export 2", 1)],
    )


@pytest.mark.parametrize("load", [load_inbox, load_backup])
def test_stored_report_lists_every_malformed_export(spark, tmp_path, load):
    malformed_files = {
        f"json_data/site events {number}.json": make_export_json()[: number % 20]
        for number in range(80)
    }
    warehouse = Warehouse.fresh(spark)
    load(Bucket(spark, write_files(tmp_path, malformed_files)), warehouse, CLICK_RULES)
    failures_df = (
        warehouse.report("loads")
        .read()
        .filter("status = 'failed' AND error IS NOT NULL")
    )
    assert_rows(failures_df.select("object_path"), zip(malformed_files))


def test_load_with_missing_required_header_stores_and_moves_nothing(spark, tmp_path):
    files = {
        "json_data/a.json": make_export_json(make_raw_event(order=1)),
        "csv_data/query_order/a.csv": "orderId,Guest\n1,Diner\n",
    }
    warehouse = Warehouse.fresh(spark)
    with pytest.raises(ValueError, match="'Diner or member', 'sessionStatus'"):
        load_inbox(
            Bucket(spark, write_files(tmp_path, files)),
            warehouse,
            CLICK_RULES,
            check_headers=True,
        )
    assert read_files(tmp_path, "") == files and not warehouse.exists()


def test_backfill_completes_export_with_order_totals_across_visitors(
    spark, lookups, monkeypatch
):
    monkeypatch.setattr("dinertrail.storage.warehouse.MAX_BROADCAST_REPLACEMENTS", 0)
    other_visitor_events = [
        make_raw_event(visitor="w", order=order, msec=100, source_file="export 2")
        for order in (1, None)
    ]
    raw_df = raw_events(
        spark,
        *other_visitor_events,
        make_raw_event(order=1, msec=1),
        make_raw_event(msec=2),
    )
    warehouse = Warehouse.fresh(spark)
    for batch_df in (raw_df.filter("event_seq < 3"), raw_df):
        load_all(batch_df, lookups, warehouse)
    assert column(warehouse.read(), "engagement_msec_total", "event_seq") == [
        201,
        201,
        203,
        203,
    ]


def test_load_each_replaces_changed_exports_and_skips_unchanged_exports(spark, lookups):
    def make_batch_df(**exports: dict):
        rows = [
            make_raw_event(**{"order": 1, "msec": 1, **overrides}, source_file=name)
            for name, overrides in exports.items()
        ]
        return raw_events(spark, *rows)

    warehouse = Warehouse.fresh(spark)
    load_each(make_batch_df(same={}, edited={}, emptied={}), lookups, warehouse)
    unchanged_rows = to_tuples(
        warehouse.read(with_load_id=True).filter("source_file = 'same'")
    )
    second_batch_df = make_batch_df(
        same={}, edited={"msec": 2}, emptied={"device": None}, added={}
    )
    expected_statuses = [
        ("same", "unchanged"),
        ("edited", "replaced"),
        ("emptied", "replaced"),
        ("added", "new"),
    ]
    assert_rows(load_each(second_batch_df, lookups, warehouse), expected_statuses)
    assert set(
        column(load_each(second_batch_df, lookups, warehouse), "fate", "fate")
    ) == {"unchanged"}

    assert len(warehouse.loads.load_ids()) == 2
    assert_rows(
        warehouse.read(with_load_id=True).filter("source_file = 'same'"), unchanged_rows
    )
    current_df = warehouse.read().select("source_file", "engagement_time_msec")
    assert_rows(current_df, [("same", 1), ("edited", 2), ("added", 1)])

    orc_warehouse = Warehouse.fresh(spark, "orc")
    warehouse.migrate(orc_warehouse)
    assert_rows(
        load_each(make_batch_df(same={}, edited={"msec": 3}), lookups, orc_warehouse),
        expected_statuses[:2],
    )
    assert column(orc_warehouse.read(), "engagement_time_msec", "row_id") == [1, 1, 3]


def test_weekly_load_updates_funnel_without_rewriting_previous_week(spark, tmp_path):
    snapshots = [
        {"order_id": 1, "member_type": "Diner", "order_status": status}
        for status in ("OPEN", "PAID")
    ]
    lookups = Lookups(
        make_order_status_df(spark, *snapshots),
        make_order_sessions_df(spark),
        CLICK_RULES,
    )
    next_week = DAY + datetime.timedelta(days=7)
    late_event = make_raw_event(
        "session_start",
        order=1,
        source_file="export 2",
        export_date=next_week.replace(day=10),
    )
    raw_df = raw_events(
        spark,
        late_event,
        {**late_event, "event_name": "Click"},
        make_raw_event(order=1, page="tab"),
    )
    warehouse = Warehouse(spark, str(tmp_path), "weekly")

    load_weekly(
        raw_df.filter("event_seq = 2"), lookups, warehouse, str(tmp_path / "reports")
    )
    first_week_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("weekly/events/*/*/*.parquet")
    }
    funnels_df = load_weekly(raw_df, lookups, warehouse, str(tmp_path / "reports"))

    assert first_week_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in first_week_mtimes.items()
    )
    assert column(warehouse.read(), "event_seq", "row_id") == [2, 0, 1]
    assert_rows(
        funnels_df.filter("process = 'tab'"),
        [(DAY, "tab", 0, 1, 0), (next_week, "tab", 1, 3, 3)],
    )
    report_df = analyses.funnel_report(spark, str(tmp_path / "weekly")).filter(
        "counts > 0"
    )
    assert_rows(report_df.select("process"), zip(["session_start", "menus", "tab"]))
    assert (
        not VersionedTable(spark, str(tmp_path / "reports/dashboard")).read().isEmpty()
    )


def test_events_are_held_until_order_arrives_and_released_exactly_once(
    spark, tmp_path, monkeypatch
):
    dates = {day: DAY.replace(day=day) for day in range(1, 10)}
    arrivals = [(1, 3), (2, 3), (3, 3), (1, 6)]
    rows = [
        make_raw_event(order=order_id, export_date=dates[day], source_file=str(day))
        for order_id, day in arrivals
    ]
    raw_df = raw_events(
        spark, *rows, make_raw_event(session=2, export_date=dates[3], source_file="3")
    )
    snapshots = [
        (1, 1, "OLD"),
        (1, 2, "OPEN"),
        (1, 5, "PAID"),
        (2, 7, "A"),
        (2, 7, "B"),
        (2, 8, "LATER"),
    ]
    orders_df = make_order_status_df(
        spark,
        *[
            {"order_id": order_id, "snapshot_date": dates[day], "order_status": status}
            for order_id, day, status in snapshots
        ],
    )

    store = HeldEventStore(spark, str(tmp_path))
    store.run(raw_df, orders_df, dates[5])
    assert column(store.held(), "event_seq", "event_seq") == [1, 2]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("dinertrail.storage.files.Folder.rename", stop)
        store.run(raw_df, orders_df, dates[9])
    for cutoff_day in (9, 9, 4):
        store.run(raw_df, orders_df, dates[cutoff_day])
    assert column(store.held(), "event_seq", "event_seq") == [2]
    assert_rows(
        store.released().select("event_seq", "released_on", "order_status"),
        [
            (0, dates[3], "OPEN"),
            (1, dates[7], "B"),
            (3, dates[6], "PAID"),
            (4, None, None),
        ],
    )


def test_validation_error_lists_missing_columns(spark, lookups):
    with pytest.raises(ValueError, match="raw event table lacks .* user_id, device"):
        load_all(
            raw_events(spark).drop("device", "user_id"), lookups, Warehouse.fresh(spark)
        )
    with pytest.raises(ValueError, match="order table lacks .* login"):
        Lookups(lookups.orders.drop("login"), lookups.sessions, CLICK_RULES)


def test_staged_load_skips_completed_stages_and_reruns_partial_stage(
    spark, tmp_path, lookups, monkeypatch
):
    raw_df = raw_events(
        spark,
        make_raw_event(order=1),
        make_raw_event(visitor="other"),
        make_raw_event(page=None),
    )
    StagedLoad(spark, str(tmp_path)).run(raw_df, until="prepared")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("dinertrail.storage.files.Folder.rename", stop)
        StagedLoad(spark, str(tmp_path)).run(raw_df, lookups)
    assert list(tmp_path.glob("audience/*/*.parquet"))

    resumed_load = StagedLoad(spark, str(tmp_path))
    resumed_load.run(with_failing_task(raw_df), lookups)
    assert_rows(
        resumed_load.account(raw_df).drop("last_datetime"),
        [("export 1", 3, 2, 1, 1, 1, 1)],
    )


def test_every_event_is_either_valid_or_quarantined_unchanged(
    spark, data_root, tmp_path
):
    raw_df = read_table(spark, f"{data_root}/sf0.001", "raw_events")
    valid_df, quarantined_df = maintenance.quarantine_events(raw_df, str(tmp_path))
    assert {path.name for path in tmp_path.glob("*/verdict=*")} == {
        "verdict=valid",
        "verdict=quarantine",
    }
    assert_rows(valid_df.union(quarantined_df.drop("reasons")), to_tuples(raw_df))


def test_order_upsert_is_idempotent_and_ignores_arrival_order(
    spark, messy_dir, tmp_path
):
    orders_df, sessions_df = (
        read_table(spark, messy_dir, name)
        for name in ("order_status", "order_sessions")
    )
    store = maintenance.OrderStateStore(spark, str(tmp_path))
    for order_day, session_day in [(8, 1), (1, 8), (1, 1)]:
        store.merge(
            orders_df.filter(f"day(snapshot_date) = {order_day}"),
            sessions_df.filter(f"day(snapshot_date) = {session_day}"),
        )
    assert_rows(
        store.current.read(),
        [
            tuple(row.values())
            for row in run_reference_sql(messy_dir, "upsert_order_snapshots")
        ],
    )
    null_key_count = sum(
        df.filter("order_id IS NULL").distinct().count()
        for df in (orders_df, sessions_df)
    )
    assert store.unkeyed.read().count() == null_key_count > 0


def test_repairs_preserve_schema_and_are_idempotent(spark, messy_dir, tmp_path):
    events_df, sessions_df = (
        read_table(spark, messy_dir, name)
        for name in ("warehouse_events", "order_sessions")
    )
    repairer = maintenance.Repairs(events_df, str(tmp_path))
    outcome_columns = ("session_status", "customer_count")
    assert not repairer.merge_late_outcomes(sessions_df).filter("changed").isEmpty()
    assert repairer.merge_late_outcomes(sessions_df).filter("changed").isEmpty()
    assert_rows(
        repairer.read().drop(*outcome_columns),
        to_tuples(events_df.drop(*outcome_columns)),
    )
    assert not repairer.remove_copies().filter("copies > 1").isEmpty()
    assert repairer.remove_copies().filter("copies > 1").isEmpty()
    assert repairer.read().dtypes == events_df.dtypes


def test_late_outcome_merge_is_atomic_and_rewrites_only_affected_months(
    spark, tmp_path
):
    order_times = [(1, 0), (2, 40 * 86_400), (3, 41 * 86_400), (2, None)]
    events_df = make_warehouse_events_df(
        spark,
        *[
            make_warehouse_event(order_id=order_id, second=second)
            for order_id, second in order_times
        ],
    )
    repairer = maintenance.Repairs(events_df, str(tmp_path))
    repairer.merge_late_outcomes(
        make_order_sessions_df(spark, {"order_id": 1, "session_status": "Success"})
    )
    late_df = make_order_sessions_df(spark, {"order_id": 2, "session_status": "Failed"})
    with pytest.raises(Exception, match="made-up failure"):
        repairer.merge_late_outcomes(
            late_df.filter("assert_true(order_id < 0, 'made-up failure') IS NULL")
        )
    assert column(repairer.read(), "session_status", "row_id") == [
        "Success",
        None,
        None,
        None,
    ]
    assert_rows(
        repairer.merge_late_outcomes(late_df).select("row_id", "changed"),
        [(1, True), (2, False), (3, True)],
    )
    stored_df = VersionedTable(spark, str(tmp_path)).read()
    assert column(stored_df, "session_status", "row_id") == [
        "Success",
        "Failed",
        None,
        "Failed",
    ]


def test_relabelling_updates_only_click_events(spark, tmp_path):
    rows = [
        make_warehouse_event(name, label="old", css_path="menus||a")
        for name in ("Click", "click", None)
    ]
    repairer = maintenance.Repairs(
        make_warehouse_events_df(spark, *rows), str(tmp_path)
    )
    assert_rows(
        repairer.relabel(
            [ClickRule(1, "starts", "menus", "path", "contains", "", "new")]
        ),
        [(0, "old", "new")],
    )
    assert_rows(
        repairer.read(),
        to_tuples(
            make_warehouse_events_df(
                spark, {**rows[0], "css_path_labeled": "new"}, *rows[1:]
            )
        ),
    )


def test_transition_study_writes_tables_and_returns_matching_summary(
    spark, data_dir, tmp_path
):
    (summary,) = to_tuples(
        studies.transition_button_study(
            read_table(spark, data_dir, "warehouse_events"), str(tmp_path)
        )
    )
    table_names = (
        "funnel_counts",
        "funnel_report",
        "visitors_by_status",
        "transition_engagement_gap",
        "profile_columns",
        "recurring_customers",
    )
    expected_tables = {name: run_reference_sql(data_dir, name) for name in table_names}
    for name, rows in expected_tables.items():
        assert_rows(
            VersionedTable(spark, str(tmp_path / name)).read(),
            [tuple(row.values()) for row in rows],
        )
    assert list(tmp_path.glob("clean_events/*/*.csv"))

    (ttest,) = records(
        VersionedTable(spark, str(tmp_path / "transition_ttest_sampled")).read()
    )
    gaps = expected_tables["transition_engagement_gap"]
    (largest_gap,) = [row for row in gaps if row["is_largest_gap"]]
    assert summary == (
        expected_tables["profile_columns"][0]["row_count"],
        *[
            row["counts"]
            for row in sorted(
                run_reference_sql(data_dir, "funnel_lines"),
                key=lambda row: row["step_no"],
            )
        ],
        len(gaps),
        sum(bool(row["failed_slower"]) for row in gaps),
        largest_gap["label"],
        pytest.approx(largest_gap["gap_msec"] / 1000),
        expected_tables["recurring_customers"][0]["recurring_total"],
        ttest["p_value"],
        ttest["reject_null"],
    )
