"""Prepare the warehouse table for analysis."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, xxhash64

from dinertrail.config import VISITOR_ID_COLUMN
from dinertrail.functions.clicks import normalize_label
from dinertrail.functions.pages import normalize_funnel_page, is_scan
from dinertrail.functions.times import timeline_sort_keys
from dinertrail.operators.ordering import SortedGroups, group_max, row_number
from dinertrail.operators.skew import filter_groups_by_condition
from dinertrail.schemas import ENRICHED_EVENT

Modifier = Callable[[DataFrame], DataFrame]


def merge_payment_pages(events: DataFrame) -> DataFrame:
    """Normalise all payment pages to a single ``uri``."""
    return events.withColumn("uri", normalize_funnel_page(col("uri")))


def merge_sign_in_labels(events: DataFrame) -> DataFrame:
    """Normalise labels containing one-time sign-in codes to ``callback`` or ``token``."""
    return events.withColumn(
        "css_path_labeled", normalize_label(col("css_path_labeled"))
    )


STANDARD_MODIFIERS = (merge_payment_pages, merge_sign_in_labels)


def make_row_modifier(
    *transforms: Callable[[dict[str, Any]], dict[str, Any]]
) -> Modifier:
    """Build a modifier from Python functions that each take a row as a dict and return the transformed row.

    This is much slower than column expressions, so use it only for logic they cannot express. Rows are transferred
    as Arrow batches, so nulls, microseconds and 64-bit integers round-trip exactly.
    """

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for transform in transforms:
                rows = [transform(row) for row in rows]
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    return lambda events: events.mapInArrow(transform_batches, events.schema)


def apply_modifiers(events: DataFrame, modifiers: Iterable[Modifier]) -> DataFrame:
    """Apply the modifiers in order, passing the output of each to the next."""
    return functools.reduce(lambda df, modifier: modifier(df), modifiers, events)


def with_row_ids(events: DataFrame) -> DataFrame:
    """Assign the ``row_id`` used by the analyses to ``Warehouse.read(with_load_id=True)`` rows, in load order."""
    position_col = next(
        name for name in ("row_id", "event_seq", "row_no") if name in events.columns
    )
    lineage_cols = [
        col(name)
        for name in ("load_id", "source_file", position_col)
        if name in events.columns
    ]
    # The hash breaks ties between rows derived from the same event, so the ids are deterministic.
    sort_keys = [*lineage_cols, xxhash64(*ENRICHED_EVENT.names)]
    numbered = SortedGroups(events, [], sort_keys).with_folds(
        events, number=row_number()
    )
    return numbered.select(col("number").alias("row_id"), *ENRICHED_EVENT.names)


def filter_known_diners(events: DataFrame) -> DataFrame:
    """Keep the events whose order has a non-null ``member_type``."""
    return events.filter(isnotnull("member_type"))


def clean(
    events: DataFrame,
    modifiers: Iterable[Modifier] = STANDARD_MODIFIERS,
    require_scan: bool = True,
) -> DataFrame:
    """Keep known diners' events if the visitor has a QR code scan among them, then apply the modifiers."""
    filtered = filter_known_diners(events)
    if require_scan:
        filtered = filter_groups_by_condition(
            filtered, [VISITOR_ID_COLUMN], is_scan(), ["row_id"]
        )
    return apply_modifiers(filtered, modifiers)


def visitor_timelines(events: DataFrame, keep_sorted: bool = False) -> SortedGroups:
    """Group the materialised events of known diners by visitor, in chronological order."""
    visitor_events = filter_known_diners(events).filter(isnotnull(VISITOR_ID_COLUMN))
    return SortedGroups(
        visitor_events, [VISITOR_ID_COLUMN], timeline_sort_keys("row_id"), keep_sorted
    )


def clean_timelines(events: DataFrame, keep_sorted: bool = False) -> DataFrame:
    """Clean events as ``clean`` does and add ``event_no``, a 1-based chronological row number per visitor.

    Both steps share one shuffle. With ``keep_sorted``, it also sorts the result by visitor and ``event_no``.
    """
    candidates = filter_known_diners(events).filter(isnotnull(VISITOR_ID_COLUMN))
    timelines = visitor_timelines(events, keep_sorted)
    numbered = timelines.with_folds(
        candidates, event_no=row_number(), scanned=group_max(is_scan())
    )
    other_cols = [name for name in events.columns if name not in ("row_id", "event_no")]
    return apply_modifiers(
        numbered.filter("scanned").select("row_id", "event_no", *other_cols),
        STANDARD_MODIFIERS,
    )
