from __future__ import annotations

import csv
import json
import os

import pytest

from dinertrail.cli import main
from dinertrail.operators.labelling import ClickRule
from dinertrail.sources.tables import read_table
from dinertrail.sources.typed_csv import ANALYST_HEADERS
from dinertrail.storage.loads import VersionedTable
from dinertrail.storage.scratch import unique_name
from dinertrail.storage.warehouse import Warehouse
from dinertrail.streaming.visits import Visits
from tests.bucket_files import ALL_FILES, CSV_EXTRACTS, make_export_json, write_files
from tests.builders import (
    DAY,
    CLICK_RULES,
    START,
    timestamp_at,
    make_raw_event,
    raw_events,
)
from tests.support import assert_rows


def test_bucket_to_analysis_end_to_end(spark, tmp_path):
    export_json = make_export_json(
        make_raw_event("session_start"),
        make_raw_event(second=1, order=1, msec=40, selector="div#promo_1"),
    )
    bucket = write_files(
        tmp_path / "bucket", {**CSV_EXTRACTS, "json_data/visit.json": export_json}
    )
    with open(tmp_path / "rules.csv", "w", newline="") as rules_file:
        csv.writer(rules_file).writerows([ClickRule._fields, *CLICK_RULES])
    target_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--dataset",
        unique_name("test"),
    ]

    main(["load-inbox", "--bucket", bucket, "--rules", rules_file.name, *target_args])
    main(["snapshot", "--data", str(tmp_path / "data"), *target_args])
    main(
        [
            "run",
            "engagement_by_label",
            "--data",
            str(tmp_path / "data"),
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert_rows(
        VersionedTable(spark, str(tmp_path / "out")).read(),
        [(CLICK_RULES[0].click_label, 1, 1, 40.0, None)],
    )


def test_renamed_and_reordered_headers_give_the_same_funnel(spark, tmp_path):
    export_json = make_export_json(
        make_raw_event("session_start"),
        make_raw_event(second=1, order=1, page="payments"),
    )
    files = {
        "json_data/visit.json": export_json.replace("example", "bistro").replace(
            "myCurrentOrderId", "ticket_no"
        ),
        "csv_data/query_order/a.csv": "Guest,Ticket\nDiner,1\n",
        "csv_data/session_user/a.csv": "Result,Ticket\nFailed,1\n",
    }
    settings = {
        "host_pattern": "order.bistro",
        "domain_marker": "bistro.com/",
        "param_keys": {"current_order_id": "ticket_no"},
        "extract_headers": {
            "order_id": "Ticket",
            "member_type": "Guest",
            "session_status": "Result",
        },
    }
    (tmp_path / "site.json").write_text(json.dumps(settings))
    bucket_args = ["--bucket", write_files(tmp_path / "bucket", files)]
    site_args = ["--site", str(tmp_path / "site.json")]
    data_args = ["--data", str(tmp_path / "data")]
    dataset = unique_name("test")

    main(["import-bucket", *bucket_args, *data_args, *site_args])
    main(
        ["run", "raw_to_funnel", *data_args, "--out", str(tmp_path / "out"), *site_args]
    )
    main(
        [
            "onboard-site",
            *bucket_args,
            "--warehouse",
            str(tmp_path),
            "--dataset",
            dataset,
            *site_args,
        ]
    )
    warehouse = Warehouse(spark, str(tmp_path), dataset)
    for funnel_table in (
        VersionedTable(spark, str(tmp_path / "out")),
        warehouse.report("funnel"),
    ):
        reached_stages_df = funnel_table.read().filter("counts = 1").select("process")
        assert_rows(
            reached_stages_df, zip(["session_start", "payment/approval", "failed"])
        )


def test_backfill_of_imported_bucket_stitches_sessions_across_exports(spark, tmp_path):
    files = {
        "past/events 2023-12-30.json": make_export_json(
            make_raw_event(order=1), make_raw_event(second=1)
        ),
        "json_data/undated.json": make_export_json(make_raw_event(second=2)),
        "json_data/broken.json": "{",
        "csv_data/query_order/orders_24-01-08.csv": "orderId,storeId\n1,7.0\n",
    }
    bucket = write_files(tmp_path / "bucket", files)
    data_dir = str(tmp_path / "data")
    dataset = unique_name("test")
    for mtime_offset, name in enumerate(files):
        os.utime(f"{bucket}/{name}", (0, START.timestamp() + mtime_offset))
    main(["import-bucket", "--bucket", bucket, "--data", data_dir])
    main(
        [
            "load-all",
            "--data",
            data_dir,
            "--warehouse",
            str(tmp_path),
            "--dataset",
            dataset,
        ]
    )
    main(
        [
            "run",
            "order_key_audit",
            "--data",
            data_dir,
            "--out",
            str(tmp_path / "audit"),
            "--format",
            "orc",
        ]
    )

    export_dates_df = read_table(spark, data_dir, "raw_events").selectExpr(
        "event_seq", "string(export_date)"
    )
    assert_rows(
        export_dates_df, [(0, "2023-12-30"), (1, "2023-12-30"), (2, "2024-01-01")]
    )
    assert_rows(
        read_table(spark, data_dir, "order_status").select("snapshot_date"),
        [(DAY.replace(day=8),)],
    )
    assert_rows(
        Warehouse(spark, str(tmp_path), dataset).read().select("order_id", "store_id"),
        [(1, "7")] * 3,
    )
    assert_rows(
        spark.read.orc(str(tmp_path / "audit")), [(1, 1, 0, 1, 1, "no_session")]
    )


def test_repair_commands_deduplicate_and_relabel_imported_csv(spark, tmp_path):
    line = '2024-01-01 08:00:01.250,Click,12.10,"a,b",,40.0,7.0,c,PAID,guest,Failed,2,search||a,1,search,Diner,3.0,80,old'
    (tmp_path / "events.csv").write_text(
        "\r\n".join([",".join(ANALYST_HEADERS.values()), line, line])
    )
    data_args = ["--data", str(tmp_path)]
    main(
        [
            "import-csv",
            "--csv",
            str(tmp_path / "events.csv"),
            "--time-zone",
            "Asia/Singapore",
            *data_args,
        ]
    )
    for command in ("repair-copies", "repair-labels"):
        main([command, *data_args, "--out", str(tmp_path / "warehouse_events")])
    events_df = read_table(spark, str(tmp_path), "warehouse_events")
    assert_rows(
        events_df.select(
            "row_id",
            "datetime",
            "user_pseudo_id",
            "order_id",
            "store_id",
            "css_path_labeled",
        ),
        [(0, timestamp_at(1.25), "12.10", 7, "3.0", "diner-search-all")],
    )


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("manifest --bucket {bucket} --out {out}", "load_id=*/*.parquet"),
        ("load-inferred --bucket {bucket} --out {out}", "load_id=*/*.parquet"),
        (
            "load-backup --bucket {bucket} --warehouse {out} --dataset backup",
            "backup/events/load_id=*/*/*.parquet",
        ),
        ("load-staged --data {data} --out {out}", "enriched/load_id=*/*.parquet"),
        (
            "load-each --data {data} --warehouse {out} --dataset each --table-format orc",
            "each/events/*/*/*.orc",
        ),
        (
            "hold-unmatched --data {data} --out {out} --up-to 2024-01-02",
            "load_id=2024-01-02/state=held/*.parquet",
        ),
        (
            "validate --data {data} --out {out}",
            "load_id=*/verdict=quarantine/*.parquet",
        ),
        ("merge-orders --data {data} --out {out}", "current/load_id=*/*.parquet"),
        (
            "repair-outcomes --data {data} --out {out}",
            "load_id=*/event_month=2024-02-01/*.parquet",
        ),
        ("export-clean --data {data} --out {out}", "export_*/*.csv"),
        (
            "scrolling-study --data {data} --out {out} --length 3 --label dish",
            "load_id=*/*.parquet",
        ),
        ("refresh-dashboard --data {data} --out {out}", "load_id=*/*.parquet"),
    ],
)
def test_command_writes_to_output_path(spark, messy_dir, tmp_path, command, written):
    paths = {
        "bucket": write_files(tmp_path / "bucket", ALL_FILES),
        "data": messy_dir,
        "out": tmp_path / "out",
    }
    main([arg.format(**paths) for arg in command.split()])
    assert list(paths["out"].glob(written))


def test_stream_stops_after_processing_available_data(spark, tmp_path):
    raw_events(spark, make_raw_event(), make_raw_event(second=9_000)).write.parquet(
        str(tmp_path / "inbox")
    )
    main(
        [
            "stream",
            "visits",
            "--inbox",
            str(tmp_path / "inbox"),
            "--out",
            str(tmp_path / "job"),
        ]
    )
    assert Visits(spark, str(tmp_path / "job")).read().count() == 2
