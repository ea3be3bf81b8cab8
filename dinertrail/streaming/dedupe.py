"""Streaming event deduplication that handles arbitrarily late duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    timestamp_micros,
    xxhash64,
    zeroifnull,
)

from dinertrail.config import DEFAULT_SITE, VISITOR_ID_COLUMN, Site
from dinertrail.functions.ids import event_fingerprint
from dinertrail.functions.times import utc_date, week_start
from dinertrail.operators.reshape import union_by_name
from dinertrail.schemas import EVENT
from dinertrail.session import with_concurrent_writers
from dinertrail.storage.loads import (
    LoadFolder,
    prune_to_batch_partitions,
    format_load_id,
)
from dinertrail.storage.scratch import materialize
from dinertrail.streaming.runner import StreamJob

# Maximum size of the broadcast candidate bitmap, in 64-bit words. The denser it is, the more events need a full comparison.
BITMAP_WORDS = 2**19


class DistinctEvents(StreamJob):
    """Deduplicates raw events and appends the new ones, with their parameters, to a table.

    The table itself serves as the deduplication state, so no state accumulates on the executors. Duplicates share a
    timestamp, so a batch is compared only with the fingerprints stored in its own week partitions. An event with a
    unique combination of timestamp, name and visitor cannot be a duplicate, and is written without a shuffle or sort.
    """

    def __init__(self, spark: SparkSession, folder: str, site: Site = DEFAULT_SITE):
        super().__init__(spark, folder, site)
        self._table = LoadFolder(spark, f"{folder}/events", ["week"], rebalance=False)

    def changes(self, raw: DataFrame) -> DataFrame:
        week = week_start(utc_date(timestamp_micros("event_timestamp")))
        return with_concurrent_writers(raw).select(*EVENT.names, week.alias("week"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.has(format_load_id(batch_id)):
            return
        load_ids = self._table.load_ids()
        existing_dfs = (
            [prune_to_batch_partitions(batch, self._table.read(load_ids), "week")]
            if load_ids
            else []
        )
        bitmap = materialize(_build_candidate_bitmap(batch, *existing_dfs))
        candidates, unique_events = _split_duplicate_candidates(
            batch.withColumn("fingerprint", event_fingerprint()), bitmap
        )
        # Each task deduplicates locally before the shuffle, and the anti join below reuses that shuffle.
        deduplicated = candidates.dropDuplicates(["fingerprint"])
        for existing_df in existing_dfs:
            deduplicated = deduplicated.join(
                _split_duplicate_candidates(existing_df, bitmap)[0],
                "fingerprint",
                "left_anti",
            )
        self._table.commit(
            union_by_name([unique_events, deduplicated]), format_load_id(batch_id)
        )

    def read(self) -> DataFrame:
        return self._table.read(self._table.load_ids()).select(*EVENT.names)


def _event_fingerprint() -> Column:
    """Hash the timestamp, name and visitor id, which all duplicates share, without reading the event parameters."""
    return xxhash64("event_timestamp", "event_name", VISITOR_ID_COLUMN)


def _word_and_bit(key_hash: Column) -> tuple[Column, Column]:
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS)), mask


def _build_candidate_bitmap(batch: DataFrame, *existing_dfs: DataFrame) -> DataFrame:
    """Build a bitmap of ``(word, bits)`` rows, setting a bit for each batch key hash that repeats in the combined input."""
    events, (word_index, mask) = union_by_name(
        [batch.withColumn("arrived", lit(True)), *existing_dfs]
    ), _word_and_bit(col("outline"))
    return (
        events.groupBy(_event_fingerprint().alias("outline"))
        .agg(count("*").alias("events"), bool_or("arrived").alias("arrived"))
        .filter("arrived AND events > 1")
        .groupBy(word_index.alias("word"))
        .agg(bit_or(mask).alias("bits"))
    )


def _split_duplicate_candidates(
    events: DataFrame, bitmap: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``events`` into duplicate candidates and events known to be unique."""
    word_index, mask = _word_and_bit(_event_fingerprint())
    joined = events.join(broadcast(bitmap), word_index == col("word"), "left")
    is_candidate = zeroifnull("bits").bitwiseAND(mask) != 0
    return joined.filter(is_candidate).select(*events.columns), joined.filter(
        ~is_candidate
    ).select(*events.columns)
