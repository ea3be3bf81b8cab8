"""Flatten nested event parameters into columns, either declared up front or discovered from the data."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    timestamp_micros,
    zeroifnull,
)

from dinertrail.config import DEFAULT_SITE, PARAM_KEYS, Site
from dinertrail.functions import pages
from dinertrail.functions.params import (
    as_bigint,
    as_text,
    is_last_entry,
    get_reversed_keys,
    get_last_value,
)
from dinertrail.operators.reshape import with_columns_evaluated_once
from dinertrail.schemas import SLOTS
from dinertrail.storage.scratch import materialize

# A wider table is unusable and indicates that IDs are being written into the parameter keys.
MAX_DISCOVERED_COLUMNS = 10_000

# The cross join of exports and (key, slot) pairs is split into tiles with about this many rows from each side.
GRID_TILE_SIDE = 1_000

_INTEGER_COLUMNS = (
    "ga_session_id",
    "ga_session_number",
    "engagement_time_msec",
    "current_order_id",
)


class Param(NamedTuple):
    """A declared parameter's output column and value slot parser. Its key comes from the site config."""

    column: str
    read: Callable[[Column], Column]

    def key(self, site: Site) -> str:
        """Return the key that the site's tracker uses for this parameter."""
        return dict(site.param_keys)[self.column]


DECLARED_PARAMS = tuple(
    Param(column, as_bigint if column in _INTEGER_COLUMNS else as_text)
    for column in PARAM_KEYS
)


def get_declared_params(*columns: str) -> list[Param]:
    """Return the declared parameters for the given output columns."""
    params_by_column = {param.column: param for param in DECLARED_PARAMS}
    return [params_by_column[column] for column in columns]


def _with_keys(raw: DataFrame) -> tuple[DataFrame, Column, Column]:
    params = col("event_params")
    return raw.withColumn("_keys", get_reversed_keys(params)), params, col("_keys")


def with_datetime(raw: DataFrame) -> DataFrame:
    """Add a ``datetime`` timestamp column converted from the event's epoch microseconds."""
    return raw.withColumn("datetime", timestamp_micros("event_timestamp"))


def flatten_params(
    raw: DataFrame, params: Sequence[Param] = DECLARED_PARAMS, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Add ``datetime``, ``device_category`` and one typed column per parameter. Invalid values become null.

    Every requested parameter is evaluated even if its column is unused, so request only those you need.
    """
    keyed_df, entries, keys = _with_keys(raw)
    value_columns = {
        f"_{param.column}": get_last_value(entries, keys, param.key(site))
        for param in params
    }
    typed_columns = {
        param.column: param.read(col(name))
        for param, name in zip(params, value_columns)
    }
    flat = with_columns_evaluated_once(
        keyed_df.withColumns(value_columns), typed_columns
    ).drop("_keys", *value_columns)
    return with_datetime(flat).withColumn("device_category", col("device.category"))


def classify_pages(flat: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add ``on_site`` and the page name ``uri``, both derived from ``page_location``."""
    url = col("page_location")
    columns = {
        "on_site": pages.is_on_site(url, site),
        "uri": pages.resolve_page_name(col("_rest"), site),
    }
    return with_columns_evaluated_once(
        flat.withColumn("_rest", pages.strip_domain(url, site)), columns
    ).drop("_rest")


def with_param_map(raw: DataFrame) -> DataFrame:
    """Add a ``params`` map column, keeping the last value for duplicate keys."""
    keyed_df, entries, keys = _with_keys(raw)
    deduplicated_entries = F.filter(
        entries, lambda entry, index: is_last_entry(keys, entry, index)
    )
    return with_columns_evaluated_once(
        keyed_df, {"params": map_from_entries(deduplicated_entries)}
    ).drop("_keys")


def _count_slot_usage(raw: DataFrame, *group_keys: str) -> DataFrame:
    """Count the events with a non-null value for each (key, slot) pair, omitting unused pairs."""
    keyed_df, entries, keys = _with_keys(raw)
    return (
        keyed_df.select(*group_keys, keys, posexplode(entries).alias("index", "entry"))
        .filter(is_last_entry(keys, col("entry"), col("index")))
        .groupBy(*group_keys, col("entry.key").alias("param_key"))
        .agg(*[F.count(f"entry.value.{slot}").alias(slot) for slot in SLOTS])
        .unpivot([*group_keys, "param_key"], list(SLOTS), "slot", "events")
        .filter("events > 0")
    )


def discover_params(raw: DataFrame) -> DataFrame:
    """Return per-export event counts and shares for every (key, slot) pair used in any export."""
    usage_df = materialize(_count_slot_usage(raw, "source_file"))
    slots_df = usage_df.select("param_key", "slot").distinct()
    exports_df = materialize(
        raw.groupBy("source_file").agg(F.count("*").alias("export_rows"))
    )
    num_slot_tiles, num_export_tiles = (
        df.count() // GRID_TILE_SIDE + 1 for df in (slots_df, exports_df)
    )

    def partition_by_tile(
        df: DataFrame, axis: str, num_tiles: int, other_axis: str, num_other_tiles: int
    ) -> DataFrame:
        bucketed_df = df.withColumn(axis, pmod(F.hash(*df.columns), lit(num_tiles)))
        replicated_df = bucketed_df.withColumn(
            other_axis, explode(sequence(lit(0), lit(num_other_tiles - 1)))
        )
        return replicated_df.repartition(
            num_slot_tiles * num_export_tiles, "across", "down"
        )

    join_keys = ["source_file", "param_key", "slot"]
    event_count = zeroifnull("events")
    return (
        partition_by_tile(
            exports_df, "down", num_export_tiles, "across", num_slot_tiles
        )
        .join(
            partition_by_tile(
                slots_df, "across", num_slot_tiles, "down", num_export_tiles
            ),
            ["across", "down"],
        )
        .join(usage_df, join_keys, "left")
        .select(
            *join_keys,
            event_count.alias("events"),
            (event_count / col("export_rows")).alias("share"),
        )
    )


class WideColumn(NamedTuple):
    """Metadata for a wide table column. ``key`` and ``slot`` are None for top-level event columns."""

    name: str
    key: str | None
    slot: str | None


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Add numeric suffixes to duplicate names (``x``, ``x_1``, ``x_2``), ignoring case as Spark does for columns."""
    seen: set[str] = set()
    unique_names = []
    for name in names:
        candidates = itertools.chain(
            [name], (f"{name}_{suffix}" for suffix in itertools.count(1))
        )
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names


def count_non_nulls(rows: DataFrame) -> DataFrame:
    """Return one row whose ``filled`` array holds each column's non-null count. Supports arbitrary column names."""
    renamed_df = rows.toDF(*[f"c{index}" for index in range(len(rows.columns))])
    counts = array(*[F.count(name) for name in renamed_df.columns])
    return renamed_df.agg(counts.cast("array<bigint>").alias("filled"))


def find_non_empty_columns(rows: DataFrame) -> list[str]:
    """Return the names of columns with at least one non-null value."""
    return [
        name
        for name, count in zip(rows.columns, count_non_nulls(rows).first()["filled"])
        if count
    ]


def flatten_discovered(
    raw: DataFrame, max_columns: int = MAX_DISCOVERED_COLUMNS
) -> tuple[DataFrame, list[WideColumn]]:
    """Return a wide table with one column per populated (key, slot) pair, along with its column metadata.

    Raises ``ValueError`` if there are more than ``max_columns`` pairs.
    """
    usage_rows = _count_slot_usage(raw).limit(max_columns + 1).collect()
    if len(usage_rows) > max_columns:
        raise ValueError(
            f"the events use over {max_columns} keys and slots; keep them in a map instead"
        )
    key_slots = sorted(
        ((row.param_key, row.slot) for row in usage_rows),
        key=lambda pair: (pair[0], SLOTS.index(pair[1])),
    )
    event_columns = find_non_empty_columns(raw.drop("event_params"))
    names = make_names_unique(
        [*event_columns, *(key.partition(".")[0] for key, _ in key_slots)]
    )

    keyed_df, entries, keys = _with_keys(raw)
    wide_df = keyed_df.select(
        *event_columns,
        *[get_last_value(entries, keys, key)[slot] for key, slot in key_slots],
    ).toDF(*names)
    sources = [(None, None)] * len(event_columns) + key_slots
    return wide_df, [WideColumn(name, *source) for name, source in zip(names, sources)]
