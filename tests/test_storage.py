"""Tests that stored tables stay consistent across failed writes, retries and restarts."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from dinertrail.operators.cleaning import with_row_ids
from dinertrail.plans.maintenance import monthly_load_id
from dinertrail.storage.keyed import KeyedTable
from dinertrail.storage.ledger import ExportLoad
from dinertrail.storage.loads import FORMATS, LoadFolder, VersionedTable
from dinertrail.storage.scratch import (
    intermediates_released,
    materialize,
    get_shared_folder,
    unique_name,
)
from dinertrail.storage.warehouse import Warehouse
from tests.builders import DAY, make_warehouse_event, make_warehouse_events_df
from tests.support import assert_rows, column, with_failing_task, to_tuples


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(with_failing_task(spark.range(100)))
    assert_rows(table.read(), [(0,), (1,), (2,)])
    table.replace(
        table.read().selectExpr("id * 2 AS id", "true AS doubled"), notes=["doubled"]
    )
    assert_rows(table.read(), [(0,), (2,), (4,)])


def test_commit_rejects_duplicate_load_id_and_path_traversal(spark, tmp_path):
    loads = LoadFolder(spark, str(tmp_path))
    loads.commit(spark.range(1), "007")
    with pytest.raises(FileExistsError):
        loads.commit(spark.range(5), "007")
    with pytest.raises(ValueError, match="load id"):
        loads.commit(spark.range(5), "x/../../y")
    assert_rows(loads.read(loads.load_ids()), [(0, "007")])


def test_keyed_table_ignores_replays_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_every=3)
    for batch_id in range(5):
        table.upsert(
            spark.range(batch_id, batch_id + 2).withColumn("batch", lit(batch_id)),
            batch_id,
        )
    table.upsert(spark.range(9).withColumn("batch", lit(-1)), 4)
    assert_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)])
    assert table.history().count() == 7


def test_warehouse_appends_idempotently_and_recovers_catalog_entry(spark, tmp_path):
    dataset = unique_name("test")
    events_df = make_warehouse_events_df(
        spark,
        make_warehouse_event(visitor="12.10"),
        make_warehouse_event(visitor="12.10"),
        make_warehouse_event(second=None),
    )
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), dataset)
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.append(with_failing_task(events_df), "first")
    assert warehouse.read().isEmpty()
    assert [
        warehouse.append(events_df, load_id) for load_id in ("first", "first", "second")
    ] == [True, False, True]

    spark.sql(f"DROP TABLE {warehouse.name}")
    reopened = Warehouse(spark, str(tmp_path / "it's here"), dataset)
    assert_rows(
        reopened.read().groupBy("event_date", "user_pseudo_id").count(),
        [(DAY, "12.10", 4), (None, "v", 2)],
    )
    assert reopened.read().filter("event_date IS NULL").count() == 2
    assert (
        column(
            with_row_ids(reopened.read(with_load_id=True)), "user_pseudo_id", "row_id"
        )
        == [
            "12.10",
            "12.10",
            "v",
        ]
        * 2
    )
    assert Warehouse(spark, str(tmp_path / "it's here"), dataset).append(
        events_df, "third"
    )


def test_backfill_appends_only_missing_monthly_loads(spark):
    warehouse = Warehouse.fresh(spark)
    events_df = make_warehouse_events_df(
        spark, *[make_warehouse_event(second=second) for second in (-0.5, 0, 0, None)]
    )
    assert warehouse.append_each(events_df.filter("row_id = 0"), monthly_load_id()) == [
        "month-2023-12"
    ]
    assert warehouse.append_each(events_df, monthly_load_id()) == [
        "month-2024-01",
        "month-unknown",
    ]
    assert warehouse.append_each(
        events_df, monthly_load_id()
    ) == [] and not warehouse.append(events_df, "month-unknown")
    assert_rows(warehouse.read().drop("event_date"), to_tuples(events_df))


def test_warehouse_rejects_schema_mismatch_and_table_location_conflict(spark, tmp_path):
    dataset = unique_name("test")
    events_df = make_warehouse_events_df(spark, make_warehouse_event())
    Warehouse(spark, str(tmp_path), dataset).append(events_df, "first")
    with pytest.raises(ValueError, match="store_id"):
        Warehouse(spark, str(tmp_path), dataset).append(
            events_df.drop("store_id"), "second"
        )
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, str(tmp_path / "elsewhere"), dataset).append(
            events_df, "second"
        )


def test_lossy_migration_fails_without_creating_table(spark, tmp_path, monkeypatch):
    source = Warehouse.fresh(spark)
    dataset = unique_name("test")
    source.append(
        make_warehouse_events_df(
            spark,
            make_warehouse_event(second=0.000_001, label=""),
            make_warehouse_event(second=None),
        ),
        "first",
    )
    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="differs from it in load first"
    ):
        patch.setitem(FORMATS, "json", {})
        source.migrate(Warehouse(spark, str(tmp_path), dataset, file_format="json"))
    assert not Warehouse(spark, str(tmp_path), dataset).exists()

    source.migrate(Warehouse(spark, str(tmp_path), dataset, file_format="json"))
    reopened = Warehouse(spark, str(tmp_path), dataset)
    assert_rows(reopened.read(), to_tuples(source.read()))
    assert list(tmp_path.glob("*/events/load_id=first/event_date=*/*.json"))
    assert not reopened.append(
        make_warehouse_events_df(spark, make_warehouse_event()), "first"
    )
    with pytest.raises(ValueError, match="stored as json"):
        Warehouse(spark, str(tmp_path), dataset, file_format="orc")


def test_second_concurrent_load_fails(spark):
    warehouse = Warehouse.fresh(spark)
    events_df = make_warehouse_events_df(spark, make_warehouse_event())
    exports_df = spark.range(1).select(
        lit("a").alias("source_file"), lit("1").alias("digest")
    )
    first_load = ExportLoad(warehouse, exports_df)
    second_load = ExportLoad(warehouse, exports_df)
    first_load.append(events_df)
    with pytest.raises(RuntimeError, match="another job"):
        second_load.append(events_df)
    assert (
        warehouse.read().count() == 1
        and not ExportLoad(warehouse, exports_df).is_needed
    )


def test_intermediates_persist_in_shared_folder_until_released(spark):
    retained_df = materialize(spark.range(2))
    with intermediates_released():
        path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            path.is_relative_to(urlparse(get_shared_folder(spark)).path)
            and path.exists()
        )
    assert not path.exists() and sorted(to_tuples(retained_df)) == [(0,), (1,)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs://cluster/shared/"
    assert get_shared_folder(session) == "hdfs://cluster/shared"
