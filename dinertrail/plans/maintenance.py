"""Table maintenance jobs. Each writes a new version or load, so an interrupted job leaves the old table readable."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    format_string,
    isnotnull,
    isnull,
    lit,
    month,
    posexplode,
    trunc,
    when,
    year,
)

from dinertrail.config import DEFAULT_SITE, VISITOR_ID_COLUMN, Site
from dinertrail.functions.aggregates import sum_engagement_msec
from dinertrail.functions.clicks import is_click
from dinertrail.functions.times import utc_date
from dinertrail.operators.flatten import count_non_nulls, flatten_discovered
from dinertrail.operators.labelling import ClickRule, label_clicks
from dinertrail.operators.orders import (
    deduplicate_events,
    merge_current_orders,
    with_current_outcomes,
)
from dinertrail.operators.quality import with_validation_errors
from dinertrail.operators.reshape import constant_table, union_by_name
from dinertrail.storage.loads import VersionedTable, prune_to_batch_partitions, publish
from dinertrail.storage.warehouse import EVENT_DATE, Warehouse

_MONTH_COLUMN = "event_month"


def quarantine_events(
    raw: DataFrame, output_dir: str, site: Site = DEFAULT_SITE
) -> tuple[DataFrame, DataFrame]:
    """Split raw events into ``valid`` and ``quarantine`` partitions in one pass and one atomic write.

    Returns both as written. Quarantined events are unchanged apart from an added ``reasons`` column.
    """
    validation_status = when(isnull("reasons"), "valid").otherwise("quarantine")
    table = VersionedTable(raw.sparkSession, output_dir, ["verdict"], rebalance=False)
    stored = table.replace(
        with_validation_errors(raw, site).withColumn("verdict", validation_status)
    )
    valid = stored.filter("verdict = 'valid'")
    quarantined = stored.filter("verdict = 'quarantine'")
    return valid.select(*raw.columns), quarantined.drop("verdict")


def write_discovered_table(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write the events with a column per discovered parameter, and return column metadata with non-null counts."""
    wide_events, columns = flatten_discovered(raw)
    column_metadata = constant_table(
        raw.sparkSession,
        [(position, *column) for position, column in enumerate(columns, 1)],
        "column_no int, column_name string, param_key string, slot string",
    )
    if not columns:
        return column_metadata.withColumn("filled_rows", lit(0).cast("bigint"))
    non_null_counts = count_non_nulls(publish(wide_events, output_dir)).select(
        posexplode("filled").alias("index", "filled_rows")
    )
    return column_metadata.join(
        non_null_counts, col("column_no") == col("index") + 1
    ).drop("index")


class OrderStateStore:
    """Stores each order's current state in ``base_dir/current`` and listings with a null id in ``base_dir/unkeyed``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.current = VersionedTable(spark, f"{base_dir}/current")
        self.unkeyed = VersionedTable(spark, f"{base_dir}/unkeyed")

    def merge(self, orders: DataFrame, sessions: DataFrame) -> DataFrame:
        """Upsert orders into the current state. Extracts may arrive out of order or more than once."""
        unkeyed = [
            table.filter(isnull("order_id")).withColumn("extract", lit(name))
            for name, table in (("orders", orders), ("sessions", sessions))
        ]
        self.unkeyed.replace(
            union_by_name(
                [*unkeyed, *([self.unkeyed.read()] if self.unkeyed.exists() else [])]
            ).distinct()
        )
        existing = self.current.read() if self.current.exists() else None
        return self.current.replace(merge_current_orders(orders, sessions, existing))

    def listings(self) -> tuple[DataFrame, DataFrame]:
        """Return the current order and session listings. Joining events to them causes no fan-out."""
        current = self.current.read()
        return current.filter(isnotnull("status_date")), current.filter(
            isnotnull("session_date")
        )


class Repairs:
    """Corrects stored events. The first repair copies ``events`` into ``output_dir``, and later ones update that copy.

    The copy is a versioned table partitioned by month, so late outcomes, which affect recent orders, rewrite little data.
    """

    def __init__(self, events: DataFrame, output_dir: str):
        self._original = events
        self._table = VersionedTable(
            events.sparkSession, output_dir, [_MONTH_COLUMN], rebalance=False
        )

    def read(self) -> DataFrame:
        """Return the events with all repairs so far applied."""
        return self._table.read() if self._table.exists() else self._original

    def merge_late_outcomes(self, sessions: DataFrame) -> DataFrame:
        """Update events with their order's latest outcome. Returns the rows written, with a ``changed`` flag."""
        if not self._table.has_partitions():
            return self._store(with_current_outcomes(self.read(), sessions), "changed")
        stored = self._table.read(with_notes=[_MONTH_COLUMN])
        affected = prune_to_batch_partitions(
            with_current_outcomes(stored, sessions).filter("changed"),
            stored,
            _MONTH_COLUMN,
        )
        return self._store(
            with_current_outcomes(affected, sessions), "changed", keep_other_months=True
        )

    def remove_copies(self) -> DataFrame:
        """Deduplicate rows that differ only in ``row_id``. Returns the remaining rows with their ``copies`` count."""
        return self._store(deduplicate_events(self.read()), "copies")

    def relabel(self, rules: Iterable[ClickRule]) -> DataFrame:
        """Relabel clicks using ``rules`` and return those whose label changed."""
        labelled = label_clicks(
            self.read().withColumn("old_label", col("css_path_labeled")), rules
        ).drop("rule_id")
        label = when(is_click(), col("css_path_labeled")).otherwise(col("old_label"))
        stored = self._store(
            labelled.withColumn("css_path_labeled", label), "old_label"
        )
        changes = stored.select(
            "row_id", "old_label", col("css_path_labeled").alias("new_label")
        )
        return changes.filter("NOT old_label <=> new_label")

    def _store(
        self, events: DataFrame, audit_column: str, keep_other_months: bool = False
    ) -> DataFrame:
        with_month = events.withColumn(
            _MONTH_COLUMN, trunc(utc_date("datetime"), "month")
        )
        return self._table.replace(
            with_month, [audit_column, _MONTH_COLUMN], keep_other_months
        ).drop(_MONTH_COLUMN)


def monthly_load_id() -> Column:
    """Build a load id for ``Warehouse.append_each``: one per UTC month, plus one for events with a null timestamp."""
    event_date = utc_date("datetime")
    load_id = format_string("month-%04d-%02d", year(event_date), month(event_date))
    return when(event_date.isNull(), "month-unknown").otherwise(load_id)


def compute_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Compute warehouse totals per event date, for reconciling a load against its source."""
    return (
        warehouse.read()
        .groupBy(EVENT_DATE)
        .agg(
            count("*").alias("row_count"),
            count_distinct(VISITOR_ID_COLUMN).alias("visitors"),
            count_distinct("order_id").alias("orders"),
            sum_engagement_msec().alias("engagement_msec"),
        )
    )


def compute_export_totals(warehouse: Warehouse) -> DataFrame:
    """Compute current warehouse totals per export."""
    agg_exprs = [
        count("*").alias("row_count"),
        count_distinct("order_id").alias("orders"),
    ]
    return (
        warehouse.read()
        .groupBy("source_file")
        .agg(*agg_exprs, sum_engagement_msec().alias("engagement_msec"))
    )
