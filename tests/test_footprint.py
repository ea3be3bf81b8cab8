"""Check that task memory is bounded and that wide rows are not shuffled, sorted or copied unnecessarily."""

from __future__ import annotations

import gzip
import json
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from dinertrail.operators import skew
from dinertrail.plans import held_events
from dinertrail.session import with_concurrent_writers
from dinertrail.sources import json_pieces, large_files
from dinertrail.sources.bucket import INBOX, Bucket
from dinertrail.sources.exports import Exports
from dinertrail.sources.large_files import foreach_partition
from dinertrail.storage.ledger import ExportLoad
from dinertrail.storage.scratch import unique_name
from dinertrail.storage.warehouse import Warehouse
from dinertrail.streaming import dedupe
from tests.bucket_files import ALL_FILES, write_files
from tests.builders import (
    DAY,
    make_order_status_df,
    make_raw_event,
    raw_events,
    make_warehouse_event,
    make_warehouse_events_df,
)
from tests.support import assert_rows, to_tuples
from tests.test_plans import get_explain_output
from tests.test_streaming import StreamingJobHarness


def test_foreach_partition_uses_bounded_memory(spark):
    def check_peak_memory(rows):
        tracemalloc.start()
        total_bytes, (_, peak_bytes) = (
            sum(len(row["text"]) for row in rows),
            tracemalloc.get_traced_memory(),
        )
        tracemalloc.stop()
        if total_bytes != 50_000_000 or peak_bytes > total_bytes / 5:
            raise ValueError(f"{peak_bytes} of {total_bytes} bytes were held at once")

    foreach_partition(
        spark.range(500, numPartitions=1).selectExpr(
            "repeat(string(id % 10), 100000) AS text"
        ),
        check_peak_memory,
    )


def test_split_point_search_memory_is_proportional_to_byte_range():
    content = b'{"data":[' + b'["a,]",1],' * 1_600_000 + b"[]]}"
    stream = pa.BufferReader(content)
    byte_range = {"start": 0, "end": len(content), "quoted": False, "depth": 0}
    tracemalloc.start()
    (split_info,), (_, peak_bytes) = (
        list(json_pieces._find_split_points(stream, byte_range)),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert (split_info["top"], split_info["key_end"], split_info["inner_cut"]) == (
        "{",
        9,
        len(content) - 5,
    )
    assert peak_bytes < 3 * len(content)


def test_export_parsing_is_independent_of_block_boundaries(
    spark, tmp_path, monkeypatch
):
    files = Bucket(spark, write_files(tmp_path / "bucket", ALL_FILES)).files([INBOX])
    unsplit_exports = Exports(files)
    monkeypatch.setattr(large_files, "PIECE_BYTES", 31)
    monkeypatch.setattr(json_pieces, "BLOCK_BYTES", 7)
    split_exports = Exports(files)
    assert_rows(split_exports.events, to_tuples(unsplit_exports.events))
    assert_rows(split_exports.readable(), to_tuples(unsplit_exports.readable()))


def test_unchanged_exports_are_skipped_without_shuffling_events(shuffling_session):
    spark = shuffling_session
    schema = "source_file string, digest string"
    warehouse = Warehouse.fresh(spark)
    ExportLoad(warehouse, spark.createDataFrame([("a", "1")], schema)).append(
        make_warehouse_events_df(spark, make_warehouse_event())
    )
    load = ExportLoad(
        warehouse, spark.createDataFrame([("a", "1"), ("b", "2")], schema)
    )
    events_df = raw_events(spark, *[make_raw_event(source_file=name) for name in "abb"])
    new_df = load.new_rows(events_df)
    assert "Exchange hashpartitioning" not in get_explain_output(new_df)
    assert_rows(new_df, to_tuples(events_df.filter("source_file = 'b'")))
    assert {path.split(".")[-2] for path in warehouse.read().inputFiles()} == {"zstd"}


@pytest.mark.parametrize("many_exports", [False, True])
def test_selecting_arrived_exports_shuffles_only_above_broadcast_limit(
    spark, tmp_path, monkeypatch, many_exports
):
    def check_input_and_abort(arrived_df, *_, **__):
        assert (
            "Exchange hashpartitioning" in get_explain_output(arrived_df)
        ) == many_exports
        assert_rows(arrived_df, to_tuples(raw_df.filter("source_file = 'a'")))
        raise InterruptedError

    future_date = DAY.replace(year=DAY.year + 1)
    arrivals = [("a", DAY), ("a", future_date), ("b", future_date)]
    raw_df = raw_events(
        spark,
        *[make_raw_event(source_file=name, export_date=day) for name, day in arrivals],
    )
    monkeypatch.setattr(held_events, "prepare_audience", check_input_and_abort)
    if many_exports:
        monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", 0)
    with pytest.raises(InterruptedError):
        held_events.HeldEventStore(spark, str(tmp_path)).run(
            raw_df, make_order_status_df(spark), DAY
        )


@pytest.mark.parametrize("full_bitmap", [False, True])
def test_only_candidate_duplicates_are_compared_in_full(
    spark, tmp_path, monkeypatch, full_bitmap
):
    df_class = type(spark.range(0))
    compared_counts = []
    drop_duplicates = df_class.dropDuplicates
    monkeypatch.setattr(
        df_class,
        "dropDuplicates",
        lambda df, keys: compared_counts.append(df.count())
        or drop_duplicates(df, keys),
    )
    if full_bitmap:
        monkeypatch.setattr(dedupe, "BITMAP_WORDS", 1)
    events = [make_raw_event(second=second) for second in range(400)]
    near_duplicate = make_raw_event(second=1, page="tab")
    harness = StreamingJobHarness(spark, tmp_path, dedupe.DistinctEvents, "raw_events")
    assert harness.deliver([*events[:200], events[0]]).count() == 200
    stored_df = harness.deliver([*events[198:], near_duplicate])
    assert stored_df.count() == stored_df.distinct().count() == 401
    assert sum(compared_counts) > 5 if full_bitmap else compared_counts == [2, 3]


def test_migration_avoids_shuffle_and_uses_target_codec(spark, tmp_path, monkeypatch):
    source = Warehouse.fresh(spark)
    dataset = unique_name("test")
    plans = []
    original_save = DataFrameWriter.save
    source.append(
        make_warehouse_events_df(
            spark,
            make_warehouse_event(second=0.000_001, label=""),
            make_warehouse_event(second=None),
        ),
        "first",
    )

    def explain_and_save(writer, *args, **kwargs):
        plans.append(get_explain_output(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    source.migrate(
        Warehouse(spark, str(tmp_path), dataset, file_format="json", compression="gzip")
    )
    assert plans and not any("Exchange" in plan for plan in plans)
    assert_rows(
        Warehouse(spark, str(tmp_path), dataset).read(), to_tuples(source.read())
    )
    files = tmp_path.glob("*/events/load_id=first/event_date=*/*.json.gz")
    lines = [
        line
        for path in files
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    assert sorted(json.loads(line)["row_id"] for line in lines) == [0, 1]


def test_concurrent_writers_avoid_sort_without_affecting_other_jobs(spark):
    input_df = spark.range(10).selectExpr("id", "id % 2 AS part")
    table = unique_name("test")
    spark.sql(
        f"CREATE TABLE {table} (id bigint) USING parquet PARTITIONED BY (part bigint)"
    )

    def write_plan_has_sort(df) -> bool:
        (plan,) = df.sparkSession.sql(
            f"EXPLAIN INSERT INTO {table} SELECT * FROM {{rows}}", rows=df
        ).first()
        assert "WriteFiles" in plan
        return "Sort [" in plan

    assert not write_plan_has_sort(
        with_concurrent_writers(input_df)
    ) and write_plan_has_sort(input_df)
