"""Tests that streaming jobs match batch results despite out-of-order data, restarts and replayed batches."""

from __future__ import annotations

import contextlib
import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dinertrail.operators.stitching import PER_EXPORT
from dinertrail.plans.batch_load import Lookups, transform
from dinertrail.schemas import EVENT, TABLES
from dinertrail.sources.tables import read_table
from dinertrail.storage.files import Folder
from dinertrail.storage.warehouse import Warehouse
from dinertrail.streaming.dedupe import DistinctEvents
from dinertrail.streaming.funnel import LiveFunnel
from dinertrail.streaming.ingest import Ingest
from dinertrail.streaming.order_fill import OrderFill
from dinertrail.streaming.runner import read_file_stream
from dinertrail.streaming.totals import HourlyEngagement, OrderOutcomes
from dinertrail.streaming.visits import Visits
from tests.brute_force import group_by
from tests.builders import (
    make_arrow_table,
    timestamp_at,
    make_dirty_tables,
    make_raw_event,
    make_warehouse_event,
)
from tests.support import assert_rows, run_reference_sql, to_tuples

DIRTY_TABLES = make_dirty_tables()


class StreamingJobHarness:
    """Writes input files for a streaming job and restarts the job for each batch."""

    def __init__(self, spark, base_dir, job_factory, *tables):
        self._spark = spark
        self._folder = base_dir
        self._make_job = job_factory
        self._tables = tables
        self._numbers = itertools.count()
        for table in tables:
            (base_dir / table).mkdir(parents=True)

    def deliver(self, *rows_per_table):
        for table, rows in zip(self._tables, rows_per_table):
            pq.write_table(
                make_arrow_table(rows, TABLES[table]),
                self._folder / table / f"{next(self._numbers)}.parquet",
            )
        job = self._make_job(self._spark, str(self._folder / "job"))
        job.catch_up(
            *[
                read_file_stream(self._spark, str(self._folder / table), TABLES[table])
                for table in self._tables
            ]
        )
        return job.read()

    def deliver_all(self, *batches_per_table):
        """Process all batches, failing the second right after its first write so that Spark replays it."""
        for batch_index, rows_per_table in enumerate(zip(*batches_per_table)):
            with (
                stop_after_first_write()
                if batch_index == 1
                else contextlib.nullcontext()
            ):
                self.deliver(*rows_per_table)
        return self.deliver()


@contextlib.contextmanager
def stop_after_first_write():
    original_rename = Folder.rename

    def rename_and_fail(*args):
        original_rename(*args)
        raise RuntimeError("made-up failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(Folder, "rename", rename_and_fail)
        yield


def make_shuffled_batches(table: str) -> list[list[dict]]:
    """Split a dirty table into three shuffled batches and one empty batch."""
    rows = [
        {"event_seq": index, "row_id": index, **row}
        for index, row in enumerate(DIRTY_TABLES[table])
    ]
    random.Random(5).shuffle(rows)
    return [rows[0::3], rows[1::3], [], rows[2::3]]


@pytest.fixture
def flat(messy_dir):
    rows = run_reference_sql(messy_dir, "flatten_params")
    return sorted(
        rows,
        key=lambda row: (
            row["datetime"] is None,
            row["datetime"] or 0,
            row["event_seq"],
        ),
    )


def get_engagement_times(rows):
    return [
        row["engagement_time_msec"]
        for row in rows
        if row["engagement_time_msec"] is not None
    ]


def test_ingest_is_idempotent_for_redelivered_exports(spark, tmp_path, messy_dir):
    warehouse = Warehouse.fresh(spark)
    lookups = Lookups.read(spark, messy_dir)
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        lambda _, job_dir: Ingest(job_dir, warehouse, lambda: lookups),
        "raw_events",
    )
    a, b, c, d, e = group_by(
        itertools.chain(*make_shuffled_batches("raw_events")), "source_file"
    ).values()
    expected_df = transform(
        read_table(spark, messy_dir, "raw_events"), lookups, scope=PER_EXPORT
    )
    assert_rows(
        harness.deliver_all([a + b, c, d + a + e]).drop("row_id", "event_date"),
        to_tuples(expected_df),
    )


def test_deduplicates_events(spark, tmp_path, messy_dir):
    result_df = StreamingJobHarness(
        spark, tmp_path, DistinctEvents, "raw_events"
    ).deliver_all(make_shuffled_batches("raw_events"))
    expected = [
        tuple(row[name] for name in EVENT.names)
        for row in run_reference_sql(messy_dir, "first_deliveries")
    ]
    assert sorted(map(repr, to_tuples(result_df))) == sorted(map(repr, expected))


def test_deduplication_distinguishes_null_and_empty_values(spark, tmp_path):
    variants = [{"device": None}, {"device": {"category": None}}, {"user_id": ""}, {}]
    variants += [
        {"event_params": params}
        for params in (None, [], [None], [{"key": None}], [{"value": {}}])
    ]
    rows = [make_raw_event(second=None, **variant) for variant in variants]
    harness = StreamingJobHarness(spark, tmp_path, DistinctEvents, "raw_events")
    assert (
        harness.deliver(rows[:5] * 2).count() == 5
        and harness.deliver(rows).count() == 9
    )


def test_live_funnel(spark, tmp_path, messy_dir):
    result_df = StreamingJobHarness(
        spark, tmp_path, LiveFunnel, "warehouse_events"
    ).deliver_all(make_shuffled_batches("warehouse_events"))
    assert_rows(
        result_df,
        [
            (stage["process"], stage["counts"])
            for stage in run_reference_sql(messy_dir, "funnel_lines")
        ],
    )


def test_late_session_start_adds_visitor_and_newer_event_retracts_outcome(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, LiveFunnel, "warehouse_events")

    def deliver_and_get_stages(event):
        return {stage for stage, count in to_tuples(harness.deliver([event])) if count}

    assert (
        deliver_and_get_stages(
            make_warehouse_event(second=5, uri="payments", status="Failed", row_id=1)
        )
        == set()
    )
    assert deliver_and_get_stages(make_warehouse_event("session_start", row_id=2)) == {
        "session_start",
        "payment/approval",
        "failed",
    }
    assert deliver_and_get_stages(
        make_warehouse_event(second=9, uri="tab", row_id=3)
    ) == {"session_start", "payment/approval", "tab"}


@pytest.mark.parametrize(
    ("job", "table", "event"),
    [
        (
            LiveFunnel,
            "warehouse_events",
            lambda key, row_id: make_warehouse_event(
                "session_start", str(key), row_id=row_id
            ),
        ),
        (
            OrderFill,
            "raw_events",
            lambda key, event_seq: make_raw_event(
                session=key << 19, order=1, event_seq=event_seq
            ),
        ),
    ],
)
def test_small_batch_and_compaction_skip_unaffected_partitions(
    spark, tmp_path, job, table, event
):
    harness = StreamingJobHarness(
        spark, tmp_path, lambda _, job_dir: job(spark, job_dir, compact_every=1), table
    )
    harness.deliver([event(key, key) for key in range(20)])
    initial_files = list(tmp_path.glob("job/*/load_id=*/*=*/*.parquet"))
    harness.deliver([event(3, 20)])
    (compacted_partition,) = tmp_path.glob("job/*/load_id=*.full/*=*")

    # Corrupt the files in other partitions so that the next batch fails if it reads any of them.
    other_partition_files = [
        path for path in initial_files if path.parent.name != compacted_partition.name
    ]
    for path in other_partition_files:
        path.write_bytes(b"made-up damage")
    harness.deliver([event(3, 21)])
    assert len(other_partition_files) > 10 and {
        path.name for path in tmp_path.glob("job/*/load_id=*2.full/*=*")
    } == {compacted_partition.name}


def test_hourly_engagement_uses_configured_state_partition_count(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        lambda _, job_dir: HourlyEngagement(spark, job_dir, state_partitions=2),
        "raw_events",
    )
    assert harness.deliver([make_raw_event()]).count() == 1
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == 2


def test_hourly_engagement(spark, tmp_path, flat):
    hourly_groups = group_by(
        [row for row in flat if row["datetime"]],
        lambda row: (
            row["datetime"].replace(minute=0, second=0, microsecond=0),
            row["event_name"],
        ),
    )
    expected = [
        (
            *key,
            len(rows),
            len(times := get_engagement_times(rows)),
            sum(times),
            sum(times) / len(times) if times else None,
        )
        for key, rows in hourly_groups.items()
    ]
    assert_rows(
        StreamingJobHarness(
            spark, tmp_path, HourlyEngagement, "raw_events"
        ).deliver_all(make_shuffled_batches("raw_events")),
        expected,
    )


def test_order_outcomes(spark, tmp_path, messy_dir, flat):
    outcomes = {
        row["order_id"]: row["session_status"]
        for row in run_reference_sql(messy_dir, "current_sessions")
    }
    expected = [
        (
            order_id,
            len(rows),
            sum(get_engagement_times(rows)),
            max(filter(None, (row["datetime"] for row in rows)), default=None),
            outcomes.get(order_id),
        )
        for order_id, rows in group_by(flat, "current_order_id").items()
        if order_id is not None
    ]
    harness = StreamingJobHarness(
        spark, tmp_path, OrderOutcomes, "raw_events", "order_sessions"
    )
    assert_rows(
        harness.deliver_all(
            make_shuffled_batches("raw_events"),
            make_shuffled_batches("order_sessions")[::-1],
        ),
        expected,
    )


@pytest.mark.usefixtures("split_small_groups")
def test_order_fill(spark, tmp_path, flat):
    expected = []
    for session_key, rows in group_by(
        flat, lambda row: (row["user_pseudo_id"], row["ga_session_id"])
    ).items():
        filled_order_id = next(
            (
                row["current_order_id"]
                for row in rows
                if row["current_order_id"] is not None
            ),
            None,
        )
        for row in rows:
            if row["current_order_id"] is not None or None in session_key:
                filled_order_id = row["current_order_id"]
            expected.append((row["event_seq"], *session_key, filled_order_id))
    assert_rows(
        StreamingJobHarness(spark, tmp_path, OrderFill, "raw_events").deliver_all(
            make_shuffled_batches("raw_events")
        ),
        expected,
    )


def test_visits(spark, tmp_path, flat):
    expected = []
    for visitor, rows in group_by(
        [row for row in flat if row["datetime"]], "user_pseudo_id"
    ).items():
        new_visit_flags = [
            (b["datetime"] - a["datetime"]).total_seconds() > 1800
            for a, b in itertools.pairwise(rows)
        ]
        for visit in group_by(
            zip(itertools.accumulate([0, *new_visit_flags]), rows), lambda pair: pair[0]
        ).values():
            event_names, timestamps = zip(
                *[(row["event_name"], row["datetime"]) for _, row in visit]
            )
            expected.append(
                (
                    visitor,
                    timestamps[0],
                    timestamps[-1],
                    len(event_names),
                    event_names.count("Click"),
                    event_names.count("session_start"),
                )
            )
    result_df = StreamingJobHarness(spark, tmp_path, Visits, "raw_events").deliver_all(
        make_shuffled_batches("raw_events")
    )
    assert_rows(result_df, [visit for visit in expected if visit[0] is not None])


def test_late_event_merges_visits_at_exact_thirty_minute_gap(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, Visits, "raw_events")
    assert (
        harness.deliver(
            [make_raw_event(second=second) for second in (0, 3600, 5400.5)]
        ).count()
        == 3
    )
    merged_df = harness.deliver([make_raw_event("session_start", second=1800)])
    assert_rows(
        merged_df,
        [
            ("v", timestamp_at(0), timestamp_at(3600), 3, 2, 1),
            ("v", timestamp_at(5400.5), timestamp_at(5400.5), 1, 1, 0),
        ],
    )
